"""Exact co-occurrence counts for keyword pairs that meet a minimum support.

Generating all keyword pairs of a review is quadratic, and review length is unbounded. Four optimizations reduce the
work without changing the result:

* A keyword in fewer than `min_support` reviews cannot be in a frequent pair, so it is pruned before pairing.
* Candidate generation skips each keyword in up to `min_support - 1` of its longest reviews, which still finds every
  frequent pair. Only long reviews are skipped, and they are then probed for the candidates from other reviews.
* The remaining keywords of a long review are split into blocks, and each pair of blocks is processed independently.
* Reviews with identical keyword sets are paired once and weighted by the number of duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.functions.columns import sum_columns
from reviewtide.operators.joins import lookup
from reviewtide.operators.keywords import KEYWORD_KEY
from reviewtide.operators.ranking import top_per_group
from reviewtide.session import get_shuffle_partitions
from reviewtide.sources.scratch import materialize

BLOCK_SIZE = 256
PAIR_COLUMNS = ["keyword_a", "keyword_b", "cnt_a", "cnt_b"]


def frequent_pairs(
    review_keywords: DataFrame, min_support: int = 3, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return frequent pairs `keyword_a < keyword_b` with review counts for each (`cnt_a`, `cnt_b`) and both (`together`).

    `review_keywords` has one row per review and keyword, and is read twice.
    """
    if min_support < 1:
        raise ValueError("min_support must be at least 1")
    counts = (
        review_keywords.groupBy("keyword")
        .agg(F.count("*").alias("cnt"))
        .filter(F.col("cnt") >= min_support)
    )
    entries = materialize(lookup(review_keywords, counts, "keyword"))
    long_reviews = (
        entries.groupBy("review_id")
        .agg(F.count("*").alias("length"))
        .filter(F.col("length") > block_size)
    )
    if long_reviews.isEmpty():
        pair_counts = _count(_pairs_within_blocks(_blocks(entries)))
    else:
        pair_counts = _count_pairs_with_long_reviews(
            entries, materialize(long_reviews), min_support, block_size
        )
    return pair_counts.filter(F.col("together") >= min_support)


def _count_pairs_with_long_reviews(
    entries: DataFrame, long_reviews: DataFrame, min_support: int, block_size: int
) -> DataFrame:
    long_entries = materialize(lookup(entries, long_reviews, "review_id"))
    skipped = top_per_group(
        long_entries, ["keyword"], [F.desc("length"), "review_id"], min_support - 1
    )
    block_id = F.pmod(F.xxhash64("keyword"), F.ceil(F.col("length") / block_size))
    long_blocks = _blocks(
        long_entries.join(skipped, KEYWORD_KEY, "anti").withColumn("block", block_id),
        "block",
    )
    short_blocks = _blocks(lookup(entries, long_reviews, "review_id", how="anti"))
    pairs = _pairs_within_blocks(short_blocks.union(long_blocks.drop("block"))).union(
        _pairs_across_blocks(long_blocks)
    )
    candidates = materialize(_count(pairs))

    def build_probes(skipped_col: str, other_col: str) -> DataFrame:
        reviews = skipped.select(F.col("keyword").alias(skipped_col), "review_id")
        return lookup(candidates, reviews, skipped_col).select(
            *PAIR_COLUMNS, "review_id", F.col(other_col).alias("keyword")
        )

    probes = build_probes("keyword_a", "keyword_b").union(
        build_probes("keyword_b", "keyword_a")
    )
    missed = (
        lookup(probes, long_entries, *KEYWORD_KEY, how="semi")
        .select(*PAIR_COLUMNS, "review_id")
        .distinct()
    )
    return (
        candidates.union(missed.select(*PAIR_COLUMNS, F.lit(1)))
        .groupBy(*PAIR_COLUMNS)
        .agg(*sum_columns("together"))
    )


def _blocks(entries: DataFrame, *block_cols: str) -> DataFrame:
    return entries.groupBy("review_id", *block_cols).agg(
        F.sort_array(F.collect_list(F.struct("keyword", "cnt"))).alias("members")
    )


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    exploded = (
        blocks.groupBy("members")
        .count()
        .select("*", F.posexplode("members").alias("index", "a"))
    )
    return exploded.selectExpr(
        "a", "explode(slice(members, index + 2, size(members))) AS b", "count"
    )


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    """Pair each block's keywords with those of earlier blocks. Joining on review and block spreads a review over tasks."""
    replicated_blocks = blocks.filter("block > 0").selectExpr(
        "review_id", "explode(sequence(0, block - 1)) AS block", "members AS visitors"
    )
    block_pairs = (
        replicated_blocks.join(blocks, ["review_id", "block"])
        .groupBy("members", "visitors")
        .count()
    )
    # An explicit partition count stops Spark from coalescing these few rows into one task before they are exploded.
    return (
        block_pairs.repartition(get_shuffle_partitions(blocks.sparkSession))
        .selectExpr("explode(members) AS member", "visitors", "count")
        .selectExpr("member", "explode(visitors) AS visitor", "count")
        .selectExpr(
            "least(member, visitor) AS a", "greatest(member, visitor) AS b", "count"
        )
    )


def _count(pairs: DataFrame) -> DataFrame:
    flattened = pairs.select("a.keyword", "b.keyword", "a.cnt", "b.cnt", "count").toDF(
        *PAIR_COLUMNS, "together"
    )
    return flattened.groupBy(*PAIR_COLUMNS).agg(*sum_columns("together"))
