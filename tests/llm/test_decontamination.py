"""Test benchmark decontamination against a brute-force all-pairs search."""

import pytest

from reviewtide.llm import containment
from reviewtide.llm.corpus import read_table
from reviewtide.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    tune_signature_params,
)
from reviewtide.llm.queries import benchmark_contamination
from tests.llm.support import (
    documents,
    replace_random_words,
    make_edge_case_documents,
    reference_shingles,
    random_text,
)
from tests.support import collect_sorted, sort_rows, collect_tuples

SHORT = random_text(101, 14)
MEDIUM = random_text(102, 60)
LONG = random_text(103, 900)
BENCHMARK_ITEMS = [
    (1, SHORT),
    (2, MEDIUM),
    (2, MEDIUM),
    (3, LONG),
    (None, "just five words in all"),
    (5, "too few"),
    (6, None),
]
DOCS = [
    *make_edge_case_documents(),
    (100, f"{random_text(2, 20_000)} {SHORT}"),
    (101, random_text(3, 50) + ':"' + MEDIUM.upper().replace(" ", ",\n", 3)),
    (102, f"{random_text(4, 3000)} {replace_random_words(LONG, 1, 25)} {SHORT}"),
    (103, SHORT.rsplit(" ", 2)[0]),
    (104, SHORT.rsplit(" ", 3)[0]),
    (105, MEDIUM.replace(MEDIUM.split()[30], random_text(5, 4000), 1)),
    (106, "too few"),
    (106, "Just five words in all!"),
    (107, "few too many"),
    (None, MEDIUM),
    (None, MEDIUM),
]


def shingle_width(text: str | None) -> int:
    return sum(bool(reference_shingles(text, width)) for width in range(1, 6))


def brute_force_overlaps(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    overlaps = []
    for width in range(1, 6):
        item_shingles = [
            (item_id, reference_shingles(text, width))
            for item_id, text in set(items)
            if shingle_width(text) == width
        ]
        doc_shingles = [
            (doc_id, reference_shingles(text, width))
            for doc_id, text in set(docs)
            if item_shingles
        ]
        overlaps += [
            (doc_id, item_id, len(doc_set & item_set), len(item_set))
            for doc_id, doc_set in doc_shingles
            for item_id, item_set in item_shingles
        ]
    return sort_rows(
        (*overlap, overlap[2] / overlap[3])
        for overlap in overlaps
        if overlap[2] / overlap[3] >= 0.8
    )


def items(spark, rows=BENCHMARK_ITEMS):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("broadcast_limit", [containment.MAX_INDEX_BROADCAST_BYTES, 0])
def test_detects_exact_edited_split_and_threshold_matches(
    spark, at_scale, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(containment, "MAX_INDEX_BROADCAST_BYTES", broadcast_limit)
    matches = collect_sorted(find_contamination(documents(spark, DOCS), items(spark)))
    assert matches == brute_force_overlaps(DOCS, BENCHMARK_ITEMS)
    assert {row[0] for row in matches} == {100, 101, 102, 103, 105, 106, None} and (
        103,
        1,
        8,
        10,
        0.8,
    ) in matches


def test_detects_short_and_cjk_items(spark):
    question = "长江流经哪些省份？请按顺序列出。"
    benchmark = [
        (1, "Who wrote Pale Fire?"),
        (2, question),
        (3, "東京"),
        (4, "..."),
        (5, "photosynthesis"),
    ]
    contaminated = [
        (1, f"{random_text(1, 500)} who wrote\nPale fire"),
        (2, f"前文很长{question}后文也很长"),
        (3, "私は東京へ行く"),
    ]
    near_misses = [
        (4, "Who wrote about pale fire ... photosynthesised"),
        (5, "长江流经很多地方 京東"),
    ]
    matches = collect_sorted(
        find_contamination(
            documents(spark, contaminated + near_misses), items(spark, benchmark)
        )
    )
    assert matches == [(1, 1, 1, 1, 1.0), (2, 2, 10, 10, 1.0), (3, 3, 1, 1, 1.0)]


def test_contamination_matches_brute_force_on_sample(spark, sample):
    docs, benchmark = (
        collect_tuples(read_table(spark, sample, name))
        for name in ("documents", "benchmark")
    )
    expected = brute_force_overlaps([row[:2] for row in docs], benchmark)
    assert (
        expected and collect_sorted(benchmark_contamination(spark, sample)) == expected
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    expected_df = documents(
        spark,
        [*make_edge_case_documents(), *(row for row in DOCS if row[0] in (104, 107))],
    )
    actual_df = drop_contaminated(documents(spark, DOCS), items(spark))
    assert actual_df.columns == expected_df.columns and collect_sorted(
        actual_df
    ) == collect_sorted(expected_df)


def test_handles_empty_inputs(spark):
    assert find_contamination(documents(spark, []), items(spark)).isEmpty()
    assert (
        drop_contaminated(documents(spark, [(1, SHORT)]), items(spark, [])).count() == 1
    )


def test_longer_items_need_shorter_signatures():
    extra_bits = [
        tune_signature_params(size, 0.8, 1e-6).extra_bits
        for size in (1, 8, 64, 512, 2**30)
    ]
    assert extra_bits == sorted(extra_bits, reverse=True) and extra_bits[3] < 0
