"""Product and brand reports: scorecards, price bands, negative review spikes and mentions in blog posts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewtide.defaults import BLOG_BRAND, NEGATIVE, POSITIVE, SPIKE_RATIO
from reviewtide.functions.columns import sum_columns
from reviewtide.functions.issues import (
    DEFAULT_ISSUE_MONITOR,
    IssueMonitor,
    meets_ratio_threshold,
)
from reviewtide.functions.measures import has_sentiment, label_count, valid_rating
from reviewtide.operators.issues import review_issues
from reviewtide.operators.joins import lookup, with_product
from reviewtide.operators.word_lists import WordList
from reviewtide.sources.scratch import materialize

_REVIEW_TOTALS = ("review_cnt", "star_sum", "star_cnt", "negative_cnt", "labelled_cnt")
_PRICE_STEPS_PER_DOUBLING = 256


def _with_review_totals(products: DataFrame, reviews: DataFrame) -> DataFrame:
    totals = reviews.groupBy("product_id").agg(
        F.count("*").alias("review_cnt"),
        F.sum(valid_rating()).alias("star_sum"),
        F.count(valid_rating()).alias("star_cnt"),
        label_count(NEGATIVE),
        F.count("sentiment").alias("labelled_cnt"),
        F.max("review_date").alias("last_review"),
    )
    return products.join(totals, "product_id", "left").fillna({"review_cnt": 0})


def _review_metrics() -> list[Column]:
    return [
        F.col("review_cnt"),
        F.try_divide("star_sum", "star_cnt").alias("avg_star"),
        F.try_divide("negative_cnt", "labelled_cnt").alias("negative_share"),
    ]


def product_scorecard(
    keywords: DataFrame,
    reviews: DataFrame,
    products: DataFrame,
    monitor: IssueMonitor = DEFAULT_ISSUE_MONITOR,
) -> DataFrame:
    """Return one row per product with its review count, mean valid rating, negative share and most reported issue."""
    top_issues = (
        review_issues(keywords, reviews, monitor)
        .groupBy("product_id", "term")
        .count()
        .groupBy("product_id")
        .agg(
            F.max_by("term", F.struct("count", -monitor.position("term"))).alias(
                "top_issue"
            ),
            F.max("count").alias("top_issue_cnt"),
        )
    )
    return (
        _with_review_totals(products, reviews)
        .join(top_issues, "product_id", "left")
        .select(
            "product_id",
            "brand",
            "category",
            *_review_metrics(),
            "last_review",
            "top_issue",
            "top_issue_cnt",
        )
        .fillna({"top_issue_cnt": 0})
    )


def price_band_sentiment(
    reviews: DataFrame, products: DataFrame, num_bands: int = 4
) -> DataFrame:
    """Aggregate ratings and negative share by category and price quantile. Equal prices share a band.

    A single window per category would sort the whole category in one task. Instead, prices are ranked within narrow
    logarithmic buckets (`step`), and only the buckets (about 16,000 at most for 64-bit prices) are ranked per category.
    """
    priced_products = _with_review_totals(
        products.filter("category IS NOT NULL AND price > 0"), reviews
    )
    price_totals = materialize(
        priced_products.groupBy("category", "price")
        .agg(F.count("*").alias("product_cnt"), *sum_columns(*_REVIEW_TOTALS))
        .withColumn("step", F.floor(F.log2("price") * _PRICE_STEPS_PER_DOUBLING))
    )

    def count_preceding_products(order_col: str, *partition_cols: str) -> Column:
        return F.sum("product_cnt").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col("product_cnt")

    bucket_offsets = (
        price_totals.groupBy("category", "step")
        .agg(*sum_columns("product_cnt"))
        .select(
            "category",
            "step",
            count_preceding_products("step", "category").alias("in_lower_steps"),
            F.sum("product_cnt")
            .over(Window.partitionBy("category"))
            .alias("in_category"),
        )
    )
    return (
        price_totals.join(bucket_offsets, ["category", "step"])
        .withColumn(
            "cheaper",
            F.col("in_lower_steps")
            + count_preceding_products("price", "category", "step"),
        )
        .groupBy(
            "category",
            F.expr(f"int(1 + {num_bands:d} * cheaper div in_category)").alias("band"),
        )
        .agg(
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            *sum_columns("product_cnt", *_REVIEW_TOTALS),
        )
        .select(
            "category",
            "band",
            "product_cnt",
            "min_price",
            "max_price",
            *_review_metrics(),
        )
    )


def negative_bursts(
    reviews: DataFrame,
    baseline_weeks: int = 4,
    min_reviews: int = 3,
    ratio: float = SPIKE_RATIO,
) -> DataFrame:
    """Find days when a product's rolling 7-day negative review count spikes relative to its prior weekly mean."""
    negative_reviews = reviews.filter(has_sentiment(NEGATIVE)).filter(
        "review_date IS NOT NULL AND product_id IS NOT NULL"
    )
    window = Window.partitionBy("product_id").orderBy("day")
    daily = (
        negative_reviews.groupBy("product_id", "review_date")
        .count()
        .withColumn("day", F.unix_date("review_date"))
    )
    counts = daily.select(
        "product_id",
        "review_date",
        F.sum("count").over(window.rangeBetween(-6, 0)).alias("week_cnt"),
        F.coalesce(
            F.sum("count").over(window.rangeBetween(-6 - 7 * baseline_weeks, -7)),
            F.lit(0),
        ).alias("base_cnt"),
    )
    week_cnt = F.col("week_cnt")
    return counts.filter(
        (week_cnt >= min_reviews)
        & meets_ratio_threshold(week_cnt * baseline_weeks, "base_cnt", ratio)
    )


def brand_mentions(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Attribute blog posts, which are stored under a placeholder brand, to every catalog brand they mention."""
    is_placeholder = F.col("brand") == BLOG_BRAND
    brands = WordList(products.filter(~is_placeholder).select("brand").distinct())
    placeholders = materialize(
        products.filter(is_placeholder).select("product_id", "category")
    )
    texts = reviews.select("review_id", "product_id", "review_text", "sentiment")
    posts = with_product(texts, placeholders, "category")
    mentions = materialize(
        brands.find_all(posts, "review_text", "review_id", "brands")
        .select("category", "sentiment", F.explode_outer("brands").alias("brand"))
        .filter("brand IS NOT NULL")
        .groupBy("category", "brand")
        .agg(
            F.count("*").alias("post_cnt"), label_count(POSITIVE), label_count(NEGATIVE)
        )
    )
    # Wrap the category in a struct to make the join key null-safe.
    keyed_mentions = mentions.withColumn("market", F.struct("category"))
    totals = keyed_mentions.groupBy("market").agg(F.sum("post_cnt").alias("total"))
    return lookup(keyed_mentions, totals, "market").selectExpr(
        *mentions.columns, "post_cnt / total AS share"
    )
