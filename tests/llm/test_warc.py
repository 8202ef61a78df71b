"""Tests for WARC archives: exact round trips, deterministic output and failure recovery. All pages are synthetic."""

import gzip
import hashlib
import io
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from reviewtide.llm.warc import read_warc, write_warc
from reviewtide.llm.warc_records import RecordIdentity, format_record, parse_records
from reviewtide.sources.files import Folder
from tests.llm.support import EDGE_CASE_TEXTS, make_pages_df, random_text
from tests.support import collect_sorted, sort_rows

LARGE, SMALL = "é" * 500, "x" * 999
EMBEDDED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
PAGES = [
    *(
        (key, f"https://example.com/{key}", html)
        for key, html in enumerate(
            [*EDGE_CASE_TEXTS, EMBEDDED_WARC_HEADER, random_text(1, 30_000)]
        )
    ),
    *(
        (key, "https://example.com/copy", LARGE)
        for key in (None, *range(100, 130), 129)
    ),
    (200, None, SMALL),
    (200, "https://example.com/a b\r\nWARC-Type: x", SMALL),
]


def read_archives(folder: Path) -> dict[str, bytes]:
    return {file.name: file.read_bytes() for file in sorted(folder.glob("*.warc.gz"))}


def write(pages_df, folder: Path):
    return write_warc(
        pages_df, str(folder), datetime(2025, 1, 27), shards=3, max_file_bytes=3000
    )


def test_round_trip_stores_large_duplicates_as_revisits_of_last_copy(
    spark, at_scale, tmp_path
):
    write(make_pages_df(spark, PAGES), tmp_path)
    records_df = read_warc(spark, str(tmp_path))
    expected = []
    for index, (page_id, _, html) in enumerate(PAGES):
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 129, None)
            if html == LARGE and index != len(PAGES) - 3
            else ("response", None, payload)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields)
        )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert collect_sorted(records_df.select(*columns)) == sort_rows(expected)
    assert records_df.select("record_id").distinct().count() == len(PAGES)
    urls = {row.url for row in records_df.filter("page_id = 200").collect()}
    assert urls == {None, "https://example.com/a%20b%0D%0AWARC-Type:%20x"}


def test_files_are_deterministic_sorted_rolled_by_size_and_in_manifest(spark, tmp_path):
    manifest = write(make_pages_df(spark, PAGES), tmp_path / "first").collect()
    write(make_pages_df(spark, PAGES[::-1]).repartition(5), tmp_path / "second")
    files = read_archives(tmp_path / "first")
    assert files == read_archives(tmp_path / "second") and len(files) > 3
    assert {row.file: row.sha256 for row in manifest} == {
        name: hashlib.sha256(files[name]).hexdigest() for name in files
    }
    assert all(row.bytes <= 3000 or row.records == 1 for row in manifest)

    decompressed = gzip.decompress(b"".join(files.values()))
    records = list(parse_records(io.BytesIO(decompressed)))
    assert [record.page_id for record in records] == [
        None,
        *sorted(row[0] for row in PAGES if row[0] is not None),
    ]
    [original] = [record for record in records if record.payload == LARGE.encode()]
    assert (
        decompressed.count(f"WARC-Refers-To: {original.record_id}\r\n".encode()) == 31
    )


def test_uncommitted_write_is_unreadable_and_retryable_until_committed(spark, tmp_path):
    pages_df = make_pages_df(spark, PAGES)
    with patch.object(
        Folder, "move", side_effect=RuntimeError("stopped")
    ), pytest.raises(RuntimeError):
        write(pages_df, tmp_path)
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    uncommitted_files = read_archives(tmp_path)
    assert (
        write(pages_df, tmp_path).count() == len(uncommitted_files)
        and read_archives(tmp_path) == uncommitted_files
    )
    with pytest.raises(FileExistsError):
        write(pages_df, tmp_path)


def test_empty_table(spark, tmp_path):
    assert (
        write(make_pages_df(spark, []), tmp_path).isEmpty()
        and read_warc(spark, str(tmp_path)).isEmpty()
    )


def test_rejects_corrupt_records():
    record = format_record(
        RecordIdentity(1, "https://example.com/", "key"),
        b"payload",
        "2025-01-27T00:00:00Z",
    )
    # Deliberately corrupted for the test.
    for corrupted in (
        record.replace(b"\r\npayload", b"\r\nPayload"),
        record[:-6],
        record[1:],
    ):
        with pytest.raises(ValueError):
            list(parse_records(io.BytesIO(corrupted)))
