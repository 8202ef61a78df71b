"""Read and write pages as sharded WARC archives that are byte-for-byte reproducible."""

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewtide.llm.archive import (
    FileWriter,
    ArchiveRecord,
    open_manifest_entry,
    read_manifest,
    get_executor_filesystem,
    write_archive,
)
from reviewtide.llm.ranges import RangeShards, sort_key
from reviewtide.llm.tasks import (
    Batches,
    Columns,
    rows_to_batches,
    map_batches,
    batches_to_rows,
)
from reviewtide.llm.warc_records import (
    CAPTURE_SCHEMA,
    RecordIdentity,
    format_record,
    parse_records,
)
from reviewtide.operators.joins import lookup
from reviewtide.session import get_shuffle_partitions
from reviewtide.sources.files import Folder
from reviewtide.sources.scratch import materialize

UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)


class _WarcWriter(FileWriter):
    suffix = ".warc.gz"


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime = UNKNOWN_DATE,
    shards: int | None = None,
    max_file_bytes: int = 10**9,
    min_revisit_bytes: int = 1000,
) -> DataFrame:
    """Write a gzipped record for every row of `pages` (page_id, url, html), in id order, and return the manifest.

    The same rows and arguments produce identical files, regardless of partitioning. `shards` defaults to the session's
    shuffle partition count. A naive `captured_at` is treated as UTC.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the largest id is stored as a
    response, and all others, including its own duplicates, as revisit records that refer to it.

    Null HTML becomes an empty payload. Null ids sort first, and ties on id are broken by a content hash. A null or
    empty URL is read back as null, and whitespace and control characters in URLs are percent-encoded. Other columns
    are ignored. Empty input produces an archive with no files. HTML and URLs are never truncated, and a record is never
    split across files.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads = pages.select(
        F.col("page_id").cast("bigint"), "url", payload.alias("payload")
    )
    payloads = payloads.withColumn("key", sort_key("page_id", "url", "payload"))
    ranges = RangeShards(
        pages, "page_id", shards or get_shuffle_partitions(pages.sparkSession)
    )

    # Union in the references to originals and sort them with their pages. A join would shuffle the payloads twice.
    with_refs = payloads.unionByName(
        _find_duplicate_payloads(payloads, min_revisit_bytes), allowMissingColumns=True
    )
    original_ref = F.max("original").over(Window.partitionBy("shard", "key"))
    sharded = (
        ranges.arrange(ranges.assign(with_refs))
        .withColumn("original", original_ref)
        .filter("payload IS NOT NULL")
    )
    date = f"{captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at:%Y-%m-%dT%H:%M:%SZ}"

    def to_records(batches: Batches) -> Iterator[ArchiveRecord]:
        for key, group in groupby(
            batches_to_rows(batches, "payload"), itemgetter("key")
        ):
            for occurrence, row in enumerate(group):
                identity = RecordIdentity(row["page_id"], row["url"], key, occurrence)
                original = (
                    RecordIdentity(**row["original"]) if row["original"] else identity
                )
                raw = format_record(
                    identity,
                    row["payload"],
                    date,
                    None if original == identity else original,
                )
                yield ArchiveRecord(
                    row["shard"],
                    identity.page_id,
                    raw,
                    gzip.compress(raw, compresslevel=6, mtime=0),
                )

    return write_archive(
        sharded.sortWithinPartitions("shard", "key"),
        path,
        to_records,
        _WarcWriter,
        max_file_bytes,
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive written by `write_warc`, returning one row of `Capture` fields per record.

    Tasks stream their files record by record and verify every length and digest. Corrupt data raises an error.
    """
    uri = Folder(spark, path).uri

    def read_partition(batches: Batches) -> Iterator[Columns]:
        fs = get_executor_filesystem(uri)
        for entry in batches_to_rows(batches, "file"):
            with open_manifest_entry(
                fs, entry["file"], entry["bytes"]
            ) as file, gzip.open(file) as stream:
                yield from rows_to_batches(parse_records(stream))

    manifest = read_manifest(spark, path).repartitionById(
        get_shuffle_partitions(spark), F.col("shard") + F.col("part")
    )
    return map_batches(manifest, read_partition, CAPTURE_SCHEMA)


def _find_duplicate_payloads(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Map the `key` of each row with a duplicated payload of at least `min_bytes` to that payload's `original`."""
    large_payloads = payloads.filter(F.length("payload") >= min_bytes)
    digests = materialize(
        large_payloads.select(
            "key", "page_id", "url", F.sha2("payload", 256).alias("digest")
        )
    )
    original = F.max(F.struct("key", "page_id", "url")).alias("original")
    duplicates = (
        digests.groupBy("digest")
        .agg(original, F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return lookup(
        digests.select("key", "digest").distinct(), duplicates, "digest"
    ).select("key", "original")
