"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from reviewtide.llm.corpus import CORPUS_TABLES, read_table
from reviewtide.schemas import literal_table
from reviewtide.sources.scratch import materialize
from tests.llm.support import (
    repartition_with_extra_columns,
    replace_random_words,
    random_text,
)

CONTAMINATED_TEXT = random_text(500, 25)
CLEAN_DOCS = [
    (key, random_text(key, 150, lang), lang)
    for key, lang in enumerate(["aa", "bb", "cc"] * 8)
]
CLEAN_DOCS += [(30, random_text(30, 20_000), None), (None, random_text(31, 50), "aa")]
DROPPED_DOCS_BY_STAGE = {
    "language_id": [(100, None, "aa"), (101, "", "aa"), (102, "12345 ---", None)],
    "near_duplicates": [
        CLEAN_DOCS[0],
        (110, CLEAN_DOCS[1][1], "bb"),
        (111, replace_random_words(CLEAN_DOCS[3][1], 1, 2), "aa"),
    ],
    "decontamination": [(120, f"{random_text(120, 300)} {CONTAMINATED_TEXT}", "aa")],
}


def write_corpus(spark, folder, rows) -> str:
    tables = {
        "documents": [(*row, None, len(row[1] or "")) for row in rows],
        "benchmark": [(1, CONTAMINATED_TEXT)],
    }
    for name, table in tables.items():
        literal_table(spark, CORPUS_TABLES[name], table).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def doc_ids(rows) -> list:
    return sorted((row[0] for row in rows), key=repr)


def test_each_stage_drops_only_expected_documents(spark, tmp_path, tokenizer):
    remaining = [
        *CLEAN_DOCS,
        *(row for rows in DROPPED_DOCS_BY_STAGE.values() for row in rows),
    ]
    folder = write_corpus(spark, tmp_path, remaining)
    docs_df = input_df = repartition_with_extra_columns(
        read_table(spark, folder, "documents")
    )
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, folder))
        for row in DROPPED_DOCS_BY_STAGE.get(name, []):
            remaining.remove(row)
        assert doc_ids(docs_df.collect()) == doc_ids(remaining), name
    token_counts = {
        key: len(tokenizer.encode(text, add_special_tokens=False))
        for key, text, _ in CLEAN_DOCS
    }
    assert {row.doc_id: row.n_tokens for row in docs_df.collect()} == token_counts


@pytest.mark.parametrize(
    "rows",
    [[], DROPPED_DOCS_BY_STAGE["decontamination"] + CLEAN_DOCS[:1] * 2],
    ids=["empty", "small"],
)
def test_pipeline_end_to_end(spark, tmp_path, rows):
    assert doc_ids(
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows)).collect()
    ) == doc_ids(rows[-1:])


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("near_duplicates", [1, 4]),
        ("decontamination", [1, 1, 2, 3, 4]),
        ("bpe_encoding", [1, 1, 2, 3, 4]),
    ],
)
def test_downstream_stages_handle_null_and_blank_text_in_isolation(
    spark, tmp_path, name, kept
):
    rows = [
        (1, None, None),
        (1, None, None),
        (2, "", "aa"),
        (3, " \n", "aa"),
        (4, random_text(4, 20), None),
    ]
    folder = write_corpus(spark, tmp_path, rows)
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark,
        repartition_with_extra_columns(read_table(spark, folder, "documents")),
        folder,
    )
    assert doc_ids(result_df.collect()) == kept
