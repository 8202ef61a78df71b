"""Tests for token files: exact round trips, selective reads, zstd compatibility and corruption handling."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from reviewtide.llm.queries import get_word_tokenizer_path
from reviewtide.llm.seekable import TokenFileReader
from reviewtide.llm.token_files import read_tokens, write_tokens
from tests.llm.support import documents, make_edge_case_documents
from tests.support import collect_sorted, sort_rows, collect_tuples

MAX_FILE_BYTES = 2000


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "a [1]%20#"
    write_tokens(
        documents(spark, make_edge_case_documents()),
        str(path),
        get_word_tokenizer_path(),
        2,
        3,
        MAX_FILE_BYTES,
    )
    return path


def test_documents_round_trip_in_id_order_with_offsets(spark, folder, tokenizer):
    doc_ids, starts, counts, packed = zip(
        *collect_tuples(read_tokens(spark, str(folder)).orderBy("start"))
    )
    assert list(starts) == [0, *accumulate(counts)][:-1]
    assert doc_ids[:2] == (None, None) and list(doc_ids[2:]) == sorted(doc_ids[2:])
    expected = [
        (key, tokenizer.encode(text or "", add_special_tokens=False).ids + [2])
        for key, text in make_edge_case_documents()
    ]
    assert sort_rows(
        zip(doc_ids, (np.frombuffer(ids, "<u4").tolist() for ids in packed))
    ) == sort_rows(expected)


def test_standard_zstd_reader_decompresses_files_to_raw_token_ids(spark, folder):
    files = sorted(folder.glob("*.tokens.zst"))
    stream = zstandard.ZstdDecompressor().stream_reader(
        b"".join(file.read_bytes() for file in files)
    )
    packed = b"".join(
        row.packed_ids
        for row in read_tokens(spark, str(folder)).orderBy("start").collect()
    )
    assert np.array_equal(
        np.frombuffer(stream.readall(), "<u2"), np.frombuffer(packed, "<u4")
    )
    assert (
        len(files) > 3
        and sum(file.stat().st_size > MAX_FILE_BYTES for file in files) == 1
    )


def test_reads_only_requested_documents(spark, folder):
    requested_df = documents(
        spark, [(doc_id, "") for doc_id in (-3, 0, 5, 5, 20, 27, 1000, None)]
    )
    expected_df = read_tokens(spark, str(folder)).filter("doc_id IN (-3, 0, 5, 20, 27)")
    assert (
        collect_sorted(read_tokens(spark, str(folder), requested_df))
        == collect_sorted(expected_df)
        and expected_df.count() == 7
    )


def test_corrupt_frame_does_not_affect_other_frames(folder):
    def read_doc_ids(data: bytes, doc_ids: list[int] | None = None) -> list[int]:
        return [
            doc_id
            for doc_id, *_ in TokenFileReader(pa.BufferReader(data)).documents(doc_ids)
        ]

    intact = max(folder.glob("*.tokens.zst")).read_bytes()
    first_id, *other_ids = read_doc_ids(intact)
    # Deliberately corrupt the first frame by flipping one bit.
    corrupted = intact[:60] + bytes([intact[60] ^ 1]) + intact[61:]
    assert other_ids and read_doc_ids(corrupted, other_ids) == other_ids
    with pytest.raises(ValueError, match="damaged"):
        read_doc_ids(corrupted, [first_id])
    with pytest.raises(ValueError, match="seek table"):
        read_doc_ids(intact[:-1])


def test_large_end_of_document_id_uses_32_bit_token_ids(spark, tmp_path):
    write_tokens(
        documents(spark, [(1, "a"), (2, None)]),
        str(tmp_path),
        get_word_tokenizer_path(),
        70_000,
    )
    expected = [
        (1, 0, 2, np.array([320, 70_000], "<u4").tobytes()),
        (2, 2, 1, np.array([70_000], "<u4").tobytes()),
    ]
    assert collect_sorted(read_tokens(spark, str(tmp_path))) == expected


def test_empty_table(spark, tmp_path):
    assert write_tokens(
        documents(spark, []), str(tmp_path), get_word_tokenizer_path(), 2
    ).isEmpty()
    assert read_tokens(spark, str(tmp_path), documents(spark, [(1, "")])).isEmpty()
