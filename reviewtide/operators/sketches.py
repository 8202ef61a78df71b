"""Approximate aggregations using sketches of bounded size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewtide.functions.calendar import day_of, monday_of, month_label, month_start
from reviewtide.functions.columns import sum_columns
from reviewtide.operators.collection import linked_items
from reviewtide.operators.joins import with_product, with_review
from reviewtide.operators.keywords import KEYWORD_KEY, complaint_keyword_rows
from reviewtide.operators.responses import with_target

# 2**14 HyperLogLog registers: at most 16 KB per sketch, for a standard error of 0.8%.
SKETCH_BITS = 14

_MERGE_BRANCHES = 256


def approx_negative_keywords(
    keywords: DataFrame, reviews: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find the keywords with at least `min_share` of all complaint keyword rows, using a frequent-items sketch.

    The count error is less than a quarter of `min_share`, so there are no false negatives and no keyword below half
    of `min_share` is reported.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError("min_share must lie between 0.0001 and 1")
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(12 / min_share)
    # Merge the per-task sketches in two levels so that no single task receives them all. Grouping by a constant
    # returns no rows for empty input, where an ungrouped combine would fail.
    merged = (
        complaint_keyword_rows(keywords, reviews)
        .withColumn("branch", F.spark_partition_id() % _MERGE_BRANCHES)
        .groupBy("branch")
        .agg(
            F.expr(f"approx_top_k_accumulate(keyword, {max_tracked}) AS sketch"),
            F.count("*").alias("total_rows"),
        )
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            *sum_columns("total_rows"),
        )
    )
    frequent_items = F.expr(f"approx_top_k_estimate(sketch, {top_k})")
    estimates = merged.select(
        F.inline(frequent_items).alias("keyword", "freq_estimate"), "total_rows"
    )
    return estimates.filter(
        F.col("freq_estimate") >= F.col("total_rows") * (0.75 * min_share)
    )


def approx_keyword_variety(
    keywords: DataFrame, reviews: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate distinct keyword and review counts by category and month, merging sketches for category totals."""
    dated_reviews = reviews.filter("review_date IS NOT NULL").select(
        "review_id", "product_id", month_start("review_date").alias("month")
    )
    with_category = with_product(
        dated_reviews, products.filter("category IS NOT NULL"), "category"
    )
    monthly = (
        with_review(
            keywords.filter("keyword IS NOT NULL").select(*KEYWORD_KEY),
            with_category,
            "category",
            "month",
        )
        .groupBy("category", "month")
        .agg(
            F.count("*").alias("keyword_rows"),
            # Hash the values first because the sketch skips empty strings.
            F.hll_sketch_agg(F.xxhash64("keyword"), SKETCH_BITS).alias("keywords"),
            F.hll_sketch_agg(F.xxhash64("review_id"), SKETCH_BITS).alias("reviews"),
        )
    )
    merged = monthly.groupingSets(
        [["category", "month"], ["category"]], "category", "month"
    ).agg(
        *sum_columns("keyword_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("keywords")).alias("keyword_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("reviews")).alias("review_estimate"),
    )
    return merged.withColumn("month", month_label("month")).withColumnRenamed(
        "month", "ym"
    )


def link_sketches(responses: DataFrame, targets: DataFrame) -> DataFrame:
    """Build one HyperLogLog `sketch` of the collected links per category and week."""
    items = linked_items(with_target(responses, targets))
    return items.groupBy("category", monday_of("fetched_at").alias("week_start")).agg(
        F.hll_sketch_agg("link", SKETCH_BITS).alias("sketch")
    )


def post_reach(sketches: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct link counts per category from the output of `link_sketches`."""
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("category").orderBy("week_start")
    )
    return sketches.select(
        "category",
        "week_start",
        F.hll_sketch_estimate("sketch").alias("week_estimate"),
        F.hll_sketch_estimate(cumulative_sketch).alias("to_date_estimate"),
    )


def collection_lag(
    reviews: DataFrame, products: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute percentiles of the lag in days between review date and collection date, per category.

    Lags are whole days, so the date range bounds the histogram size. It is as small as a quantile sketch but exact.
    """
    histogram = (
        reviews.filter("review_date IS NOT NULL")
        .groupBy(
            "product_id",
            F.datediff(day_of("collected_at"), "review_date")
            .cast("bigint")
            .alias("lag"),
        )
        .agg(F.count("*").alias("review_cnt"))
        .join(products, "product_id")
        .groupBy("category", "lag")
        .agg(*sum_columns("review_cnt"))
    )
    window = Window.partitionBy("category")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("review_cnt").over(window.orderBy("lag")),
            "total": F.sum("review_cnt").over(window),
        }
    )
    return cumulative.groupBy("category").agg(
        *sum_columns("review_cnt"),
        *(
            F.expr(f"min(if(100 * so_far >= {pct:d} * total, lag, NULL)) AS p{pct:d}")
            for pct in percentiles
        ),
        F.max("lag").alias("max_lag"),
    )
