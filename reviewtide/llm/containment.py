"""Column expressions for word shingles, and exact containment of a short query text (`needle`) in a document."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.functions.columns import ColumnOrName, evaluate_once
from reviewtide.operators.joins import lookup
from reviewtide.sources.scratch import materialize

MAX_INDEX_BROADCAST_BYTES = 128 << 20


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase alphanumeric words, so that matching ignores case, punctuation and line wrapping."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0
    )


def shingles(text_words: Column, width: int) -> Column:
    """Return all shingles of `width` words as strings, in order, or an empty array if there are too few words."""

    def build_shingles(tokens: Column) -> Column:
        # Index into the array, because slicing would copy all the words for every shingle.
        return F.transform(
            _shingle_starts(tokens, width),
            lambda first, i: F.concat_ws(
                " ", first, *(F.get(tokens, i + offset) for offset in range(1, width))
            ),
        )

    return evaluate_once(text_words, build_shingles)


def shingle_hashes(text_words: Column, width: int) -> Column:
    """Compute a 64-bit hash of each shingle without building the shingle strings."""

    def hash_shingles(word_hashes: Column) -> Column:
        return F.transform(
            _shingle_starts(word_hashes, width),
            lambda first, i: F.xxhash64(
                first, *(F.get(word_hashes, i + offset) for offset in range(1, width))
            ),
        )

    return evaluate_once(
        F.transform(text_words, lambda word: F.xxhash64(word)), hash_shingles
    )


def _shingle_starts(items: Column, width: int) -> Column:
    return F.slice(items, 1, F.greatest(F.size(items) - (width - 1), F.lit(0)))


def min_shared_shingles(size: int, threshold: float) -> int:
    """Return how many of a query's `size` shingles a document must contain to meet the threshold."""
    return max(1, math.ceil(size * threshold - 1e-9))


def join_index(
    corpus_df: DataFrame, index_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join the corpus's shingles or bands to an index of query texts.

    The corpus side is many times the size of the raw corpus, so the index is worth broadcasting well above the
    session's broadcast threshold. Its size is estimated first, and an index over `MAX_INDEX_BROADCAST_BYTES` falls back
    to a shuffle join that splits skewed keys.
    """
    index_df = materialize(index_df)
    index_bytes = (
        index_df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if index_bytes <= MAX_INDEX_BROADCAST_BYTES:
        return corpus_df.join(F.broadcast(index_df), list(keys), how)
    return lookup(corpus_df, index_df, *keys, how=how)


def verify_containment(
    candidates_df: DataFrame, found: DataFrame, queries_df: DataFrame, threshold: float
) -> DataFrame:
    """Return the candidate pairs (key, needle) that meet the threshold, with `shared`, `size` and `containment`.

    `found` holds document shingles (key, shingle), and `queries_df` holds query shingles (needle, shingles). Shingles
    are compared as strings, and duplicates count once.
    """
    deduped_df = queries_df.select(
        "needle", F.array_distinct("shingles").alias("shingles")
    )
    index_df = deduped_df.select(
        "needle",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    overlaps = join_index(found, index_df, "shingle").groupBy("key", "needle", "size")
    counts_df = overlaps.agg(F.count_distinct("shingle").alias("shared")).join(
        candidates_df, ["key", "needle"], "semi"
    )
    return counts_df.withColumn("containment", F.col("shared") / F.col("size")).filter(
        F.col("containment") >= threshold
    )
