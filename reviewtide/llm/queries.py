"""Corpus operators exposed as (spark, data_dir) queries, where `data_dir` holds the tables defined in `corpus.py`.

Queries that write files use a scratch directory and return the data read back from it.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtide.llm import bpe
from reviewtide.llm.clustering import cluster_embeddings
from reviewtide.llm.corpus import read_table
from reviewtide.llm.decontamination import find_contamination
from reviewtide.llm.divergence import compute_source_divergence
from reviewtide.llm.jaccard_join import jaccard_join
from reviewtide.llm.language_id import identify_languages, train_language_model
from reviewtide.llm.licenses import scan_licenses
from reviewtide.llm.sharding import write_shards
from reviewtide.llm.token_files import read_tokens, write_tokens
from reviewtide.llm.warc import read_warc, write_warc
from reviewtide.schemas import literal_table
from reviewtide.sources.scratch import ScratchFolder

END_OF_DOCUMENT = 2
LANGUAGE_FOLDS = 5
SHARDS = 16
CLUSTERS, CLUSTER_SEED = 8, 3
# Equivalent DuckDB SQL for the queries, with each file named after its function.
SQL_FOLDER = Path(__file__).parent / "sql"


def get_word_tokenizer_path(folder: str | None = None) -> str:
    """Return the path of the word-level BPE tokenizer in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive and read back each page's record metadata."""
    archive_dir = ScratchFolder(spark).path
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    return read_warc(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded text."""
    encoded_df = bpe.encode(
        read_table(spark, data_dir, "documents"), get_word_tokenizer_path()
    )
    return decode_with_digests(encoded_df, get_word_tokenizer_path()).drop("packed_ids")


def decode_with_digests(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode documents and return `doc_id`, `n_tokens`, `ids_sha256`, `decoded_sha256` and `packed_ids`."""
    return bpe.decode(encoded_df, tokenizer_path).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, using a model trained without the `held_out` fold (one of five)."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % LANGUAGE_FOLDS
    docs_df = read_table(spark, data_dir, "documents").withColumn("held_out", fold == 0)
    model = train_language_model(docs_df.filter("NOT held_out"))
    return identify_languages(docs_df, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similarity links."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files and read back each document's offset, token count and token id checksum."""
    out_dir = ScratchFolder(spark).path
    write_tokens(
        read_table(spark, data_dir, "documents"),
        out_dir,
        get_word_tokenizer_path(),
        END_OF_DOCUMENT,
    )
    return read_tokens(spark, out_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("packed_ids").alias("ids_crc32")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 16 size-balanced shards and read back each document's shard, slot and text checksum.

    `law` is always `bytes`. `grown_shard` is null because changing the shard count requires a new plan.
    """
    sharded_df = write_shards(
        read_table(spark, data_dir, "documents"), ScratchFolder(spark).path, SHARDS
    )
    return sharded_df.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign valid vectors to 8 clusters, returning distances, per-cluster and total inertia, and centroid digests."""
    result = cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), CLUSTERS, seed=CLUSTER_SEED
    )
    centroid_rows = enumerate(
        ",".join(map(str, centroid)) for centroid in result.centroids
    )
    clusters_df = result.inertias().join(
        literal_table(spark, "cluster int, centroid string", centroid_rows), "cluster"
    )
    return result.assignments.join(F.broadcast(clusters_df), "cluster").select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        F.sha2("centroid", 256).alias("centroid_sha256"),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from other sources in its language and its 50 most overrepresented terms."""
    return compute_source_divergence(read_table(spark, data_dir, "documents"))
