"""Keyword trends and rankings by month, brand and category."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewtide.defaults import MIN_KEYWORD_LENGTH, NEGATIVE, SPIKE_RATIO
from reviewtide.functions.calendar import month_label, month_start
from reviewtide.functions.issues import meets_ratio_threshold
from reviewtide.functions.measures import has_sentiment, label_count, to_wide_decimal
from reviewtide.operators.joins import lookup, with_product
from reviewtide.operators.keywords import review_keywords, join_keywords_to_reviews
from reviewtide.operators.ranking import top_per_group
from reviewtide.sources.scratch import materialize


def keyword_monthly_trend(keywords: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count reviews, negative reviews and occurrences by keyword and month.

    Includes the previous month's review count and a running total. Rows are deduplicated by review and keyword,
    keeping the earliest.
    """
    dated_reviews = reviews.filter("review_date IS NOT NULL").withColumn(
        "month", month_start("review_date")
    )
    monthly = (
        join_keywords_to_reviews(keywords, dated_reviews, "month", "sentiment")
        .groupBy("review_id", "keyword", "month", "sentiment")
        .agg(F.coalesce(F.min_by("frequency", "id"), F.lit(1)).alias("frequency"))
        .groupBy("keyword", "month")
        .agg(
            F.count("*").alias("review_cnt"),
            label_count(NEGATIVE),
            F.sum("frequency").alias("occurrences"),
        )
    )
    keyword_window = Window.partitionBy("keyword").orderBy("month")
    is_consecutive_month = F.lag("month").over(keyword_window) == F.add_months(
        "month", -1
    )
    return monthly.select(
        "keyword",
        month_label("month").alias("ym"),
        "review_cnt",
        "negative_cnt",
        "occurrences",
        F.when(is_consecutive_month, F.lag("review_cnt").over(keyword_window))
        .otherwise(0)
        .alias("prev_cnt"),
        F.sum("review_cnt").over(keyword_window).alias("running_cnt"),
    )


def emerging_keywords(
    keywords: DataFrame,
    reviews: DataFrame,
    run_day: date,
    min_reviews: int = 3,
    min_ratio: float = SPIKE_RATIO,
) -> DataFrame:
    """Return keywords whose review count spiked month over month in the run month, including increases from zero."""
    month = month_start("review_date")
    run_month = month_start(F.lit(run_day))
    counts = (
        review_keywords(
            keywords,
            reviews.filter("review_date IS NOT NULL"),
            "review_date",
            "sentiment",
        )
        .groupBy("keyword")
        .agg(
            F.count_if(month == run_month).alias("latest"),
            F.count_if(month == F.add_months(run_month, -1)).alias("prev"),
            F.min("review_date").alias("first_seen"),
            F.count_if((month == run_month) & has_sentiment(NEGATIVE)).alias(
                "negative_cnt"
            ),
        )
    )
    spikes = counts.filter(
        (F.col("latest") >= min_reviews)
        & meets_ratio_threshold("latest", "prev", min_ratio)
    )
    return spikes.select(
        "keyword",
        "latest",
        "prev",
        F.try_divide("latest", "prev").alias("ratio"),
        "first_seen",
        "negative_cnt",
    )


def brand_negative_keywords(
    keywords: DataFrame,
    reviews: DataFrame,
    products: DataFrame,
    limit: int = 20,
    min_length: int = MIN_KEYWORD_LENGTH,
) -> DataFrame:
    """Return the top keywords by negative review count per brand and category, with their share of those reviews."""
    negative_reviews = reviews.filter(has_sentiment(NEGATIVE)).select(
        "review_id", "product_id"
    )
    # Wrap brand and category in a struct to make the join key null-safe.
    complaints = with_product(
        negative_reviews,
        products.withColumn("line", F.struct("brand", "category")),
        "line",
    )
    counts = (
        review_keywords(
            keywords.filter(F.length("keyword") >= min_length), complaints, "line"
        )
        .groupBy("line", "keyword")
        .agg(F.count("*").alias("review_cnt"))
    )
    top_keywords = top_per_group(
        counts, ["line"], [F.desc("review_cnt"), "keyword"], limit
    )
    return top_keywords.join(complaints.groupBy("line").count(), "line").selectExpr(
        "line.*", "place", "keyword", "review_cnt", "review_cnt / count AS share"
    )


def category_distinctive_keywords(
    keywords: DataFrame, reviews: DataFrame, products: DataFrame, limit: int = 20
) -> DataFrame:
    """Return each category's most over-represented keywords, scored as review count * ln(lift over all categories)."""
    categorized = with_product(
        reviews.select("review_id", "product_id"),
        products.filter("category IS NOT NULL"),
        "category",
    )
    ids_with_keywords = (
        keywords.filter("keyword IS NOT NULL").select("review_id").distinct()
    )
    category_counts = materialize(
        categorized.join(ids_with_keywords, "review_id")
        .groupBy("category")
        .agg(F.count("*").alias("category_cnt"))
    )
    keyword_counts = materialize(
        review_keywords(keywords, categorized, "category")
        .groupBy("category", "keyword")
        .agg(F.count("*").alias("review_cnt"))
        .withColumn(
            "total_cnt", F.sum("review_cnt").over(Window.partitionBy("keyword"))
        )
    )
    with_totals = lookup(
        keyword_counts,
        category_counts.withColumn(
            "all_cnt", category_counts.agg(F.sum("category_cnt")).scalar()
        ),
        "category",
    )
    observed = to_wide_decimal("review_cnt") * to_wide_decimal("all_cnt")
    expected = to_wide_decimal("category_cnt") * to_wide_decimal("total_cnt")
    score = F.col("review_cnt") * F.ln(
        observed.cast("double") / expected.cast("double")
    )
    scored = with_totals.filter(observed > expected).withColumn("score", score)
    top_keywords = top_per_group(
        scored, ["category"], [F.round("score", 6).desc(), "keyword"], limit
    )
    return top_keywords.select(
        "category", "place", "keyword", "review_cnt", "total_cnt", "score"
    )
