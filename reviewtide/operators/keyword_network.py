"""Keyword co-occurrence analysis: frequent pairs, PageRank, theme clustering and polarity propagation."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewtide.defaults import NEGATIVE, POSITIVE
from reviewtide.functions.columns import sum_columns
from reviewtide.functions.issues import meets_ratio_threshold
from reviewtide.operators.cooccurrence import frequent_pairs
from reviewtide.operators.graph import connected_components, page_rank
from reviewtide.operators.joins import lookup
from reviewtide.operators.keywords import KEYWORD_KEY, complaint_keyword_rows
from reviewtide.sizing import choose_partition_count_by_size
from reviewtide.sources.scratch import materialize

_SIDES = ("pos", "neg")
# Larger blocks shuffle fewer copies of each score. A block's task holds a row per review and per keyword, not per edge.
_BLOCKS_PER_SPLIT = 8


def distinct_complaint_keywords(keywords: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the distinct keywords of each negative review, materialized for reuse."""
    return materialize(
        complaint_keyword_rows(keywords, reviews, min_length=0).distinct()
    )


def complaint_keyword_pairs(
    keywords: DataFrame, reviews: DataFrame, min_support: int = 3
) -> DataFrame:
    """Return keyword pairs co-occurring in at least `min_support` complaints, with `lift` (observed / expected)."""
    complaint_keywords = distinct_complaint_keywords(keywords, reviews)
    complaint_count = complaint_keywords.agg(F.count_distinct("review_id")).scalar()
    lift = (
        F.col("together").cast("double")
        * complaint_count
        / F.expr("double(cnt_a) * cnt_b")
    )
    return frequent_pairs(complaint_keywords, min_support).select(
        "keyword_a", "keyword_b", "together", "cnt_a", "cnt_b", lift.alias("lift")
    )


def complaint_keyword_rank(
    keywords: DataFrame, reviews: DataFrame, min_support: int = 3
) -> DataFrame:
    """Compute PageRank for complaint keywords, with edges weighted by co-occurrence count."""
    pairs = frequent_pairs(distinct_complaint_keywords(keywords, reviews), min_support)
    edges = materialize(
        pairs.selectExpr("keyword_a AS a", "keyword_b AS b", "together AS weight")
    )
    return page_rank(edges).withColumnRenamed("node", "keyword")


def complaint_themes(
    keywords: DataFrame,
    reviews: DataFrame,
    min_support: int = 3,
    min_jaccard: float = 0.2,
) -> DataFrame:
    """Cluster complaint keywords into themes: connected components of pairs with Jaccard similarity >= `min_jaccard`.

    Each theme is named after its first keyword and includes its keyword and complaint counts.
    """
    complaint_keywords = distinct_complaint_keywords(keywords, reviews)
    # Prune pairs whose counts differ too much before the shuffle, to avoid shuffling pairs with the most common words.
    has_similar_counts = meets_ratio_threshold(
        F.least("cnt_a", "cnt_b"), F.greatest("cnt_a", "cnt_b"), min_jaccard
    )
    meets_min_jaccard = meets_ratio_threshold(
        "together", F.expr("cnt_a + cnt_b - together"), min_jaccard
    )
    pairs = frequent_pairs(complaint_keywords, min_support).filter(
        has_similar_counts & meets_min_jaccard
    )
    themes = connected_components(
        pairs.selectExpr("keyword_a AS a", "keyword_b AS b")
    ).toDF("keyword", "theme")
    sizes = themes.groupBy("theme").agg(F.count("*").alias("theme_size"))
    review_counts = (
        lookup(complaint_keywords, themes, "keyword")
        .groupBy("theme")
        .agg(F.count_distinct("review_id").alias("theme_reviews"))
    )
    return lookup(themes, sizes.join(review_counts, "theme"), "theme").select(
        "keyword", "theme", "theme_size", "theme_reviews"
    )


def propagate_keyword_polarity(
    keywords: DataFrame, lexicon_entries: DataFrame, steps: int = 10
) -> DataFrame:
    """Compute positive and negative scores for all keywords by label propagation, using lexicon terms as seeds.

    In each step, every review takes the mean scores of its keywords, then every non-seed keyword takes the mean of its
    reviews. Propagating over the bipartite review-keyword graph keeps each step linear, as no keyword pairs are built.

    Reviews are partitioned into fixed blocks. Each step shuffles one score to, and one partial sum from, each block
    containing a keyword, regardless of the vocabulary size or how many of the block's reviews contain that keyword.
    """
    if steps < 1:
        raise ValueError("spreading takes at least one step")
    seeds = (
        lexicon_entries.filter(F.col("polarity").isin(POSITIVE, NEGATIVE))
        .groupBy(F.col("term").alias("keyword"))
        .agg(
            F.max(F.col("polarity") == POSITIVE).alias("pos_seed"),
            F.max(F.col("polarity") == NEGATIVE).alias("neg_seed"),
        )
    )
    pairs = keywords.select(*KEYWORD_KEY).dropna()
    num_blocks = choose_partition_count_by_size(pairs, _BLOCKS_PER_SPLIT)
    # Sorting makes each review's edges contiguous, so the cache stores its ID only once.
    distinct_pairs = (
        pairs.repartition(choose_partition_count_by_size(pairs), "review_id")
        .distinct()
        .sortWithinPartitions("review_id")
    )
    block_pairs = materialize(distinct_pairs).withColumn(
        "block", F.pmod(F.xxhash64("review_id"), num_blocks).cast("int")
    )
    clamped_scores = [
        f"coalesce(double({polarity}_seed), {polarity}_score) AS {polarity}_score"
        for polarity in _SIDES
    ]

    with ExitStack() as cache_stack:
        with _pinned(block_pairs.repartitionById(num_blocks, "block")) as raw_links:
            words = cache_stack.enter_context(
                _pinned(_assign_surrogate_ids(raw_links, "keyword", "word"))
            )
            encoded_links = _join_copartitioned(raw_links, words, "keyword")
            encoded_links = _join_copartitioned(
                encoded_links,
                _assign_surrogate_ids(raw_links, "review_id", "review"),
                "review_id",
            )
            links = cache_stack.enter_context(
                _pinned(encoded_links.select("block", "review", "word"))
            )
        locations = F.collect_list(F.struct("block", "word")).alias("places")
        routing_table = materialize(
            words.repartition("keyword").groupBy("keyword").agg(locations)
        )
        scores = seeds.selectExpr(
            "keyword",
            *(f"double({polarity}_seed) AS {polarity}_score" for polarity in _SIDES),
        )
        for _ in range(steps):
            block_scores = scores.join(routing_table, "keyword").select(
                F.inline("places"), "pos_score", "neg_score"
            )
            means = _propagation_step(
                links, words, block_scores.repartitionById(num_blocks, "block")
            ).join(seeds, "keyword", "left")
            scores = materialize(
                means.selectExpr(
                    "keyword",
                    "pos_seed IS NOT NULL AS is_seed",
                    "review_cnt",
                    *clamped_scores,
                )
            )
    return scores


def _propagation_step(
    links: DataFrame, words: DataFrame, scores: DataFrame
) -> DataFrame:
    """Compute each keyword's `review_cnt` and the mean scores of its reviews. Missing scores default to zero."""
    score_cols = [f"{polarity}_score" for polarity in _SIDES]
    word_scored_links = _join_copartitioned(links, scores, "word", "left")
    review_scores = word_scored_links.groupBy("block", "review").agg(
        *(F.expr(f"avg(nvl({name}, 0)) AS {name}") for name in score_cols)
    )
    review_scored_links = _join_copartitioned(links, review_scores, "review")
    partial_sums = review_scored_links.groupBy("block", "word").agg(
        F.count("*").alias("review_cnt"), *sum_columns(*score_cols)
    )
    totals = (
        _join_copartitioned(words, partial_sums, "word")
        .groupBy("keyword")
        .agg(*sum_columns("review_cnt", *score_cols))
    )
    return totals.withColumns(
        {name: F.col(name) / F.col("review_cnt") for name in score_cols}
    )


def _assign_surrogate_ids(links: DataFrame, column: str, number: str) -> DataFrame:
    """Assign an integer ID, in a column named by `number`, to each distinct value of `column` within each block.

    Integers are far cheaper to cache and join than strings.
    """
    block_window = Window.partitionBy("block").orderBy(column)
    return (
        links.select("block", column)
        .distinct()
        .withColumn(number, F.row_number().over(block_window))
    )


def _join_copartitioned(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join two DataFrames co-partitioned by block, without a shuffle or sort."""
    return rows.join(lookup_df.hint("shuffle_hash"), ["block", key], how)


@contextmanager
def _pinned(rows: DataFrame) -> Iterator[DataFrame]:
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()
