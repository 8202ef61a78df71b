"""Read and write a tokenized corpus as compressed binary files with random access to individual documents."""

from collections.abc import Iterator
from functools import partial

import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewtide.llm.archive import (
    ArchiveRecord,
    open_manifest_entry,
    read_manifest,
    get_executor_filesystem,
    write_archive,
)
from reviewtide.llm.ranges import RangeShards, search_sorted, key_prefix, sort_key
from reviewtide.llm.seekable import TokenFileReader, TokenFileWriter
from reviewtide.llm.tasks import Batches, rows_to_batches, map_batches, slice_batches
from reviewtide.llm.words import WordEncoder, pack_ids
from reviewtide.session import get_shuffle_partitions
from reviewtide.sources.files import Folder

_TEXT_SLICE_BYTES = 8 << 20


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    shards: int | None = None,
    max_file_bytes: int = 256 << 20,
) -> DataFrame:
    """Tokenize `docs` (doc_id, text), write the tokens in `doc_id` order, and return the manifest.

    Each text is encoded without truncation and terminated with `eos_id`. Token ids take two bytes if the vocabulary
    allows, and four otherwise. `shards` defaults to the session's shuffle partition count. The same rows and arguments
    produce identical files.

    Every row is written, including duplicates. A null or blank text is encoded as `eos_id` alone. Null document ids
    sort first, and ties on `doc_id` are broken by a hash of the text. Other columns are ignored. Empty input produces
    no files.
    """
    if not 0 <= eos_id < 2**32:
        raise ValueError(f"the end id must fit an unsigned 32-bit integer: {eos_id}")
    spark = docs.sparkSession
    encoder = WordEncoder(tokenizer_path)
    id_bytes = 2 if max(eos_id, *encoder.tokenizer.get_vocab().values()) < 2**16 else 4
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    eos_bytes = eos_id.to_bytes(id_bytes, "little")

    def to_records(batches: Batches) -> Iterator[ArchiveRecord]:
        compressor = zstandard.ZstdCompressor(level=3)
        for batch in slice_batches(batches, "text", _TEXT_SLICE_BYTES):
            packed = pack_ids(
                broadcast_encoder.value.encode_texts(batch["text"]), id_bytes
            )
            for shard, doc_id, ids in zip(
                batch["shard"].to_pylist(),
                batch["doc_id"].to_pylist(),
                packed.to_pylist(),
            ):
                uncompressed = ids + eos_bytes
                yield ArchiveRecord(
                    shard, doc_id, uncompressed, compressor.compress(uncompressed)
                )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )
    shard_ranges = RangeShards(docs, "doc_id", shards or get_shuffle_partitions(spark))
    sharded = shard_ranges.arrange(
        shard_ranges.assign(texts.withColumn("key", sort_key("doc_id", "text")))
    )
    return write_archive(
        sharded,
        path,
        to_records,
        partial(TokenFileWriter, id_bytes=id_bytes),
        max_file_bytes,
    )


def read_tokens(
    spark: SparkSession, path: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Read the documents written by `write_tokens`, optionally only those with a `doc_id` in `requested_ids`.

    Returns `doc_id`, `start` (the document's token offset in the corpus), `n_tokens` and `packed_ids` (little-endian
    unsigned 32-bit integers). Only files that may contain a requested document are opened, and only that document's
    frames are fetched, decompressed and verified. Null, unknown and duplicate requested ids have no effect.
    """
    uri = Folder(spark, path).uri
    # The manifest has only one row per file, so a single-partition window is acceptable.
    window = Window.orderBy("shard", "part")
    byte_offset = F.sum("plain_bytes").over(window) - F.col("plain_bytes")
    manifest = read_manifest(spark, path).withColumns(
        {"number": F.row_number().over(window), "before": byte_offset}
    )
    if requested_ids is not None:
        manifest = manifest.join(
            _build_file_requests(manifest, requested_ids), "number"
        )

    def read_documents(batches: Batches) -> Iterator[tuple]:
        fs = get_executor_filesystem(uri)
        for entry in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            with open_manifest_entry(fs, entry["file"], entry["bytes"]) as file:
                reader = TokenFileReader(file)
                for doc_id, start, ids in reader.documents(entry.get("doc_ids")):
                    yield doc_id, entry["before"] // reader.id_bytes + start, len(
                        ids
                    ), ids.astype("<u4").tobytes()

    return map_batches(
        manifest.repartitionById(get_shuffle_partitions(spark), "number"),
        lambda batches: rows_to_batches(read_documents(batches)),
        "doc_id bigint, start bigint, n_tokens bigint, packed_ids binary",
    )


def _build_file_requests(manifest: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Return (number, doc_ids) rows that map each file to the requested ids within its id range."""
    id_ranges = manifest.orderBy("number").select("first_id", "last_id").collect()
    key = sort_key("doc_id")
    upper = search_sorted([key_prefix(first_id) for first_id, _ in id_ranges], key)
    # A longer string sorts later, so this counts the files that end strictly before the id.
    lower = search_sorted([f"{key_prefix(last_id)}0" for _, last_id in id_ranges], key)
    ids = (
        requested_ids.select(F.col("doc_id").cast("bigint"))
        .dropna()
        .withColumns({"begun": upper, "ended": lower})
    )
    candidate_files = ids.filter("ended < begun").selectExpr(
        "doc_id", "explode(sequence(ended + 1, begun)) AS number"
    )
    return candidate_files.groupBy("number").agg(
        F.collect_set("doc_id").alias("doc_ids")
    )
