"""Data integrity checks for constraints that the store does not enforce."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.functions.columns import sum_columns

CHECKS = (
    "reviews_orphan",
    "reviews_undated",
    "reviews_pending",
    "reviews_bad_rating",
    "reviews_no_keywords",
    "keywords_orphan",
    "keywords_incomplete",
    "keywords_repeated",
    "products_unreviewed",
)


def store_integrity_audit(
    keywords: DataFrame, reviews: DataFrame, products: DataFrame
) -> DataFrame:
    """Return `checked` and `failed` row counts for each of `CHECKS`. A check's prefix names the table it applies to.

    Each table is read once: counts roll up from (review, keyword) to review to product through one-to-one joins.
    """
    per_review = (
        keywords.groupBy("review_id", "keyword")
        .agg(
            F.count("*").alias("copies"),
            F.expr("count_if(keyword IS NULL OR frequency IS NULL) AS incomplete"),
        )
        .groupBy("review_id")
        .agg(
            F.expr("sum(copies) AS keywords"),
            F.expr("sum(incomplete) AS keywords_incomplete"),
            F.expr(
                "sum(if(review_id IS NULL OR keyword IS NULL, 0, copies - 1)) AS keywords_repeated"
            ),
        )
    )
    per_product = (
        reviews.withColumn("is_review", F.lit(True))
        .join(per_review, "review_id", "full")
        .groupBy("product_id")
        .agg(
            *sum_columns("keywords", "keywords_incomplete", "keywords_repeated"),
            F.expr("sum(if(is_review, 0, keywords)) AS keywords_orphan"),
            F.expr("count(is_review) AS reviews"),
            F.expr("count_if(is_review AND review_date IS NULL) AS reviews_undated"),
            F.expr("count_if(is_review AND sentiment IS NULL) AS reviews_pending"),
            F.expr("count_if(star_rating NOT BETWEEN 0 AND 5) AS reviews_bad_rating"),
            F.expr(
                "count_if(sentiment IS NOT NULL AND keywords IS NULL) AS reviews_no_keywords"
            ),
        )
    )
    totals = per_product.join(
        products.withColumn("is_product", F.lit(True)), "product_id", "full"
    ).agg(
        *sum_columns(*per_product.columns[1:]),
        F.expr("sum(if(is_product, 0, reviews)) AS reviews_orphan"),
        F.expr("count(is_product) AS products"),
        F.expr("count_if(is_product AND reviews IS NULL) AS products_unreviewed"),
    )
    stack_args = ", ".join(
        f"'{check}', {check.partition('_')[0]}, {check}" for check in CHECKS
    )
    return totals.selectExpr(
        f"stack({len(CHECKS)}, {stack_args}) AS (check_name, checked, failed)"
    ).fillna(0)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the row count, null count and exact distinct count for each column."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_cnt"),
            (F.count("*") - F.count(name)).alias("null_cnt"),
            F.count_distinct(name).alias("distinct_cnt"),
        )
        for name in df.columns
    ]
    return df.agg(F.array(*column_stats).alias("lines")).select(F.inline_outer("lines"))
