"""Test BPE encoding and decoding against the tokenizers library applied to full texts."""

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, decoders

from reviewtide.llm import bpe
from reviewtide.llm.corpus import read_table
from reviewtide.llm.queries import bpe_round_trip, get_word_tokenizer_path
from reviewtide.llm.tasks import prefetch_batches
from reviewtide.llm.words import WordEncoder, lookup_word_indices
from reviewtide.schemas import literal_table
from tests.llm.support import (
    repartition_with_extra_columns,
    documents,
    make_edge_case_documents,
)
from tests.support import collect_sorted, sort_rows, physical_plan

TEXT_FRAGMENTS = [*"aZs.,' \n1İ̸́ =", "<|endoftext|>", "ᄀ", "ᅡ"]


@pytest.fixture(scope="module")
def encoder() -> WordEncoder:
    return WordEncoder(get_word_tokenizer_path())


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encoder.encode_texts(pa.array(texts, pa.string())).to_pylist() == [
        encode_text(tokenizer, text) for text in texts
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab가", max_size=2)),
    st.lists(st.text("ab가", max_size=2), unique=True),
)
def test_word_lookup_returns_row_indices(words, table):
    indices = lookup_word_indices(
        pa.array(words, pa.string()), pa.array(table, pa.string())
    )
    assert indices.tolist() == [
        table.index(word) if word in table else -1 for word in words
    ]


@pytest.mark.parametrize("broadcast_bytes", [1 << 24, 20_000, 0])
def test_token_ids_are_independent_of_broadcast_size(
    spark, at_scale, tokenizer, broadcast_bytes
):
    encoded = bpe.encode(
        documents(spark, make_edge_case_documents()),
        get_word_tokenizer_path(),
        broadcast_bytes,
    )
    expected = [
        (doc_id, encode_text(tokenizer, text))
        for doc_id, text in make_edge_case_documents()
    ]
    assert collect_sorted(encoded) == sort_rows(
        (key, len(ids), ids, np.array(ids, "<u4").tobytes()) for key, ids in expected
    )


def test_encode_rebalances_before_assembly_without_rare_words(spark):
    encoded = bpe.encode(
        documents(spark, [(1, "go go."), (2, "stop")]), get_word_tokenizer_path()
    )
    encoded.collect()
    assembly_input_plan = physical_plan(encoded).split("MapInArrow")[1]
    assert "REBALANCE_PARTITIONS_BY_COL" in assembly_input_plan


def test_decoding_materialized_table_uses_single_map_in_arrow(spark, tokenizer):
    encoded = bpe.encode_to_table(
        documents(spark, make_edge_case_documents()), get_word_tokenizer_path()
    )
    decoded = bpe.decode(encoded, get_word_tokenizer_path()).select("doc_id", "decoded")
    assert collect_sorted(decoded) == sort_rows(
        (key, tokenizer.decode(encode_text(tokenizer, text), skip_special_tokens=False))
        for key, text in make_edge_case_documents()
    )
    assert physical_plan(decoded).partition("Initial Plan")[0].count("MapInArrow") == 1


def test_decode_does_not_explode_or_shuffle(spark):
    decoded = bpe.decode(
        literal_table(spark, "ids array<int>", [(list(range(100)),)]),
        get_word_tokenizer_path(),
    )
    plan = physical_plan(decoded)
    assert "Generate" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("rows", [0, 10, 1 << 20])
def test_prefetch_consumes_all_input_before_yielding(rows):
    input_batches = [
        pa.record_batch({"noise": np.random.default_rng(seed).random(rows)})
        for seed in range(3)
    ]
    source = iter(input_batches)
    batches = prefetch_batches(source)
    first = next(batches)
    assert next(source, None) is None
    assert [first, *batches] == input_batches
    assert not list(prefetch_batches(source))


def test_word_table_has_one_row_per_word(spark, tokenizer):
    table = bpe.build_word_table(
        documents(spark, [(1, "go go."), (2, "go\nGo"), (3, None)]),
        get_word_tokenizer_path(),
    )
    counts = {".": 1, "Go": 1, "go": 3}
    assert collect_sorted(table) == [
        (word, count, encode_text(tokenizer, word)) for word, count in counts.items()
    ]


@pytest.mark.parametrize("decoder", [None, decoders.BPEDecoder()])
def test_decode_matches_tokenizer_and_preserves_other_columns(spark, tmp_path, decoder):
    tokenizer = Tokenizer.from_file(get_word_tokenizer_path())
    path = str(tmp_path / "tokenizer.json")
    tokenizer.decoder = decoder
    tokenizer.save(path)
    id_lists = [
        None,
        [],
        [49407, 320],
        [320, None, 10**6, 321],
        [10**6],
        list(range(49_000)) * 6,
        [5],
        [5],
    ]
    id_lists += [
        [10**6] * 60 + [7] + [None] * 60 + [8],
        *(list(range(300, 300 + length)) for length in range(50)),
    ]
    doc_ids = [None, *range(6), *range(5, len(id_lists))]
    df = repartition_with_extra_columns(
        literal_table(spark, "doc_id bigint, ids array<int>", zip(doc_ids, id_lists))
    )
    decoded = bpe.decode(df, path)
    assert decoded.columns == [*df.drop("ids").columns, "decoded"]
    texts = [
        tokenizer.decode(
            [n for n in ids or [] if n is not None], skip_special_tokens=False
        )
        for ids in id_lists
    ]
    assert collect_sorted(decoded.select("doc_id", "decoded")) == sort_rows(
        zip(doc_ids, texts)
    )


def test_round_trip_matches_tokenizer_on_sample(spark, small_sample, tokenizer):
    def compute_count_and_digests(text: str) -> tuple:
        ids = encode_text(tokenizer, text)
        payloads = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        return len(ids), *(hashlib.sha256(data).hexdigest() for data in payloads)

    docs = read_table(spark, small_sample, "documents").collect()
    assert collect_sorted(bpe_round_trip(spark, small_sample)) == sort_rows(
        (row.doc_id, *compute_count_and_digests(row.text)) for row in docs
    )


def test_empty_input_returns_no_rows(spark):
    assert bpe.decode(
        bpe.encode(documents(spark, []), get_word_tokenizer_path()),
        get_word_tokenizer_path(),
    ).isEmpty()


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="independently"):
        WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
