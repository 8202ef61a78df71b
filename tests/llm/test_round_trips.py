"""Test the file round-trip queries against pure Python reference results on the sample data."""

import hashlib
import zlib

import numpy as np

from reviewtide.llm.corpus import read_table
from reviewtide.llm.queries import (
    END_OF_DOCUMENT,
    token_file_round_trip,
    warc_round_trip,
)
from tests.support import collect_sorted, sort_rows


def test_warc_round_trip_returns_one_record_per_page(spark, sample):
    payloads = {
        row.page_id: (row.html or "").encode()
        for row in read_table(spark, sample, "pages").collect()
    }
    original_id_by_payload = {
        payload: page_id
        for page_id, payload in sorted(payloads.items())
        if len(payload) >= 1000
    }
    expected = []
    for page_id, payload in payloads.items():
        original_id = original_id_by_payload.get(payload, page_id)
        record = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record)
        )
    assert collect_sorted(warc_round_trip(spark, sample)) == sort_rows(expected)


def test_token_file_round_trip_preserves_all_documents_in_order(
    spark, small_sample, tokenizer
):
    expected, offset = [], 0
    for row in sorted(read_table(spark, small_sample, "documents").collect()):
        token_ids = [
            *tokenizer.encode(row.text, add_special_tokens=False).ids,
            END_OF_DOCUMENT,
        ]
        expected.append(
            (
                row.doc_id,
                offset,
                len(token_ids),
                zlib.crc32(np.array(token_ids, "<u4").tobytes()),
            )
        )
        offset += len(token_ids)
    assert collect_sorted(token_file_round_trip(spark, small_sample)) == sort_rows(
        expected
    )
