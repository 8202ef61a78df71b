"""Recurring reports and the two dashboard extracts.

Reports that need the catalog aggregate by product before joining to avoid skew: even a product with a third of all
reviews contributes only a few rows to the join. These reports exclude reviews of unknown products.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewtide.defaults import LABELS, MIN_KEYWORD_LENGTH, NEGATIVE
from reviewtide.functions.calendar import (
    day_of,
    month_label,
    month_start,
    week_label,
    week_start,
)
from reviewtide.functions.columns import sum_columns
from reviewtide.functions.measures import (
    has_sentiment,
    mean_star,
    valid_rating,
    rounded_quotient,
    star_totals,
)
from reviewtide.operators.joins import with_product, with_review
from reviewtide.operators.keywords import complaint_keyword_rows
from reviewtide.operators.ranking import top_n

RATING_TOTALS = ("star_sum", "star_cnt", "review_cnt")
INTAKE_DAYS = 14


def monthly_rating_totals(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate `RATING_TOTALS` for dated reviews by category and month. Totals are additive across batches."""
    return (
        reviews.filter("review_date IS NOT NULL")
        .groupBy("product_id", month_start("review_date").alias("month"))
        .agg(*star_totals(), F.count("*").alias("review_cnt"))
        .join(products, "product_id")
        .groupBy("category", "month")
        .agg(*sum_columns(*RATING_TOTALS))
    )


def format_rating_totals(totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Format monthly totals with the columns and sort order of `rating_trend`."""
    df = totals.select(
        "category",
        month_label("month").alias("year_month"),
        mean_star(),
        "review_cnt",
        *extra_columns,
    )
    return df.orderBy("category", "year_month")


def rating_trend(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return the mean stored rating and review count by category and month. The mean includes placeholder zeros."""
    return format_rating_totals(monthly_rating_totals(reviews, products))


def brand_sentiment(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return the count and percentage of each sentiment label per brand, excluding unlabelled reviews."""
    counts = (
        reviews.filter("sentiment IS NOT NULL")
        .groupBy("product_id", "sentiment")
        .agg(F.count("*").alias("cnt"))
        .join(products, "product_id")
        .groupBy("brand", "sentiment")
        .agg(*sum_columns("cnt"))
        .withColumn("total", F.sum("cnt").over(Window.partitionBy("brand")))
    )
    percent = rounded_quotient(F.col("cnt") * 100, "total", 1)
    return counts.select("brand", "sentiment", "cnt", percent.alias("pct")).orderBy(
        "brand", "sentiment"
    )


def sentiment_counts(reviews: DataFrame) -> DataFrame:
    """Count reviews by stored sentiment label."""
    return (
        reviews.filter("sentiment IS NOT NULL")
        .groupBy("sentiment")
        .agg(F.count("*").alias("cnt"))
    )


def top_negative_keywords(
    keywords: DataFrame,
    reviews: DataFrame,
    limit: int | None = 20,
    min_length: int = MIN_KEYWORD_LENGTH,
) -> DataFrame:
    """Return the top keywords in negative reviews, ranked by row count rather than occurrences within a review."""
    counts = (
        complaint_keyword_rows(keywords, reviews, min_length)
        .groupBy("keyword")
        .agg(F.count("*").alias("freq"))
    )
    return top_n(counts, [F.desc("freq"), "keyword"], limit)


def weekly_totals(reviews: DataFrame) -> DataFrame:
    """Return `collected` and `pending` counts and the mean stored rating by collection week. Supports streaming."""
    return (
        reviews.groupBy(week_start("collected_at").alias("first_day"))
        .agg(
            F.count("*").alias("collected"),
            F.count_if(F.isnull("sentiment")).alias("pending"),
            *star_totals(),
        )
        .select(
            week_label("first_day").alias("week"), "collected", "pending", mean_star()
        )
    )


def weekly_collection(reviews: DataFrame, num_weeks: int | None = 8) -> DataFrame:
    """Return the volume and mean rating for the latest weeks with collected reviews, newest first."""
    return top_n(weekly_totals(reviews).drop("pending"), [F.desc("week")], num_weeks)


def weekly_intake(reviews: DataFrame, products: DataFrame, run_day: date) -> DataFrame:
    """Count collected and negative reviews by category for the seven days ending on `run_day` and the previous seven.

    Reviews of unknown products are counted under a null category.
    """
    age_days = F.datediff(F.lit(run_day), day_of("collected_at"))
    conditions = {
        "collected": age_days < 7,
        "pending": (age_days < 7) & F.isnull("sentiment"),
        "negative": (age_days < 7) & has_sentiment(NEGATIVE),
        "prev_collected": age_days >= 7,
        "prev_negative": (age_days >= 7) & has_sentiment(NEGATIVE),
    }
    counts = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    by_product = (
        reviews.filter(age_days.between(0, INTAKE_DAYS - 1))
        .groupBy("product_id")
        .agg(*counts)
    )
    return (
        by_product.join(products, "product_id", "left")
        .groupBy("category")
        .agg(*sum_columns(*conditions))
    )


def run_summary(
    reviews: DataFrame, keywords: DataFrame, run_day: date, num_keywords: int = 3
) -> DataFrame:
    """Build the weekly notification row: total, run-day and per-label review counts, and the top negative keywords."""
    top_keywords = top_negative_keywords(keywords, reviews, num_keywords, min_length=0)
    ranked_keywords = F.sort_array(F.collect_list(F.struct(-F.col("freq"), "keyword")))[
        "keyword"
    ]
    totals = reviews.agg(
        F.count("*").alias("total"),
        F.count_if(day_of("collected_at") == F.lit(run_day)).alias("today_new"),
        *(F.count_if(has_sentiment(label)).alias(label) for label in LABELS),
    )
    return totals.withColumn(
        "top_neg", top_keywords.agg(F.array_join(ranked_keywords, ",")).scalar()
    )


def review_extract(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Join reviews of known products to their product details, omitting the review text."""
    review_columns = (
        "review_id",
        "star_rating",
        "sentiment",
        "review_date",
        "helpful_cnt",
    )
    product_columns = ("brand", "product_name", "category", "price")
    joined = with_product(
        reviews.select("product_id", *review_columns), products, *product_columns
    )
    return joined.select(*review_columns, *product_columns)


def keyword_extract(
    keywords: DataFrame, reviews: DataFrame, products: DataFrame
) -> DataFrame:
    """Add sentiment, date, brand and category to keyword rows of known reviews and products, without deduplicating.

    Reviews are joined to products first and then to keywords, which avoids shuffling the bucketed keyword table.
    """
    columns = ("sentiment", "review_date", "brand", "category")
    enriched = with_product(
        reviews.select("review_id", "product_id", *columns[:2]), products, *columns[2:]
    )
    return with_review(
        keywords.select("review_id", "keyword", "frequency"), enriched, *columns
    ).drop("review_id")


def dashboard_cube(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate review metrics for every subset of category, brand, month and sentiment.

    `rolled_up` is a bitmask of the omitted dimensions: category 8, brand 4, month 2, sentiment 1. A product has one
    category and one brand, so cubing month and sentiment per product first turns the distinct product count into a
    plain count, and the reviews themselves are aggregated once rather than sixteen times.
    """
    measures = ("review_cnt", "helpful_sum", "star_sum", "star_cnt")
    base_totals = reviews.groupBy(
        "product_id", month_start("review_date").alias("month"), "sentiment"
    ).agg(
        F.count("*").alias("review_cnt"),
        F.sum(F.coalesce("helpful_cnt", F.lit(0))).alias("helpful_sum"),
        F.sum(valid_rating()).alias("star_sum"),
        F.count(valid_rating()).alias("star_cnt"),
    )

    def build_partial_cube(
        df: DataFrame, keys: list[str], first_dim: str, second_dim: str
    ):
        subsets = [[first_dim, second_dim], [first_dim], [second_dim], []]
        return df.groupingSets(
            [keys + subset for subset in subsets], *keys, first_dim, second_dim
        )

    per_product = build_partial_cube(
        base_totals, ["product_id"], "month", "sentiment"
    ).agg(F.grouping_id().alias("review_code"), *sum_columns(*measures))
    cube = build_partial_cube(
        per_product.join(products, "product_id"),
        ["review_code", "month", "sentiment"],
        "category",
        "brand",
    ).agg(
        F.grouping_id().alias("product_code"),
        F.count("*").alias("product_cnt"),
        *sum_columns(*measures),
    )
    return cube.select(
        F.expr("int(4 * product_code + review_code) AS rolled_up"),
        "category",
        "brand",
        month_label("month").alias("year_month"),
        "sentiment",
        "review_cnt",
        "product_cnt",
        "helpful_sum",
        F.try_divide("star_sum", "star_cnt").alias("avg_star"),
    )
