"""Row count reconciliation for landing file lines and the search items they contain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.functions.calendar import weekly_run_date
from reviewtide.operators.responses import (
    RESPONSE_KEY,
    as_posts,
    item_fields,
    page_failure_reason,
    parse_page,
    review_text,
    with_target,
)
from reviewtide.sources.landing import BROKEN, INVALID

LINE_COUNTS = ("broken_lines", "invalid_lines", "read_lines")
ITEM_COUNTS = ("off_target", "blank", "already_stored", "repeated", "inserted")


def ledger_entries(lines: DataFrame, targets: DataFrame) -> DataFrame:
    """Explode `landing.read_lines` output into one row per item in a single pass. Lines without items keep one row.

    `opens_line` flags one row per line, and `is_item` flags item rows. Item rows have the post columns, with a null
    `product_id` and text if their query is not a target. `file` and `line` are kept only for lines with a `reason`,
    and `body` only for target responses with a `failure`. Supports streaming DataFrames.
    """
    is_item = F.isnotnull("item")
    is_targeted = F.isnotnull("category")
    pages = with_target(lines, targets, "left").withColumn("page", parse_page())
    classified = pages.withColumn("failure", F.when(is_targeted, page_failure_reason()))
    exploded = classified.select(
        "*", F.posexplode_outer("page.items").alias("pos", "item")
    )
    items = exploded.select("*", *item_fields())
    error_columns = {"file": "reason", "line": "reason", "body": "failure"}
    return as_posts(
        items.withColumn("review_text", F.when(is_item & is_targeted, review_text())),
        "fetch_day",
        "search_query",
        "reason",
        "failure",
        *(
            F.when(F.isnotnull(error_column), F.col(name)).alias(name)
            for name, error_column in error_columns.items()
        ),
        (F.coalesce("pos", F.lit(0)) == 0).alias("opens_line"),
        is_item.alias("is_item"),
    ).drop("blogger")


def extract_posts(entries: DataFrame) -> DataFrame:
    """Return the entries that `normalize_reviews` would produce, with their `fetch_day`."""
    line_columns = (
        "search_query",
        "reason",
        "failure",
        "file",
        "line",
        "body",
        "opens_line",
        "is_item",
    )
    return entries.filter("review_text != ''").drop(*line_columns)


def failed_responses(entries: DataFrame) -> DataFrame:
    """Return the distinct raw target responses that have no items array, with their `run_day` and `reason`."""
    columns = (
        weekly_run_date("fetched_at").alias("run_day"),
        *RESPONSE_KEY,
        "body",
        F.col("failure").alias("reason"),
    )
    return entries.filter("failure IS NOT NULL").select(*columns).distinct()


def daily_ledger(
    entries: DataFrame, existing_ids: DataFrame, inserted: DataFrame
) -> DataFrame:
    """Count each line under one of `LINE_COUNTS` and each item under one of `ITEM_COUNTS`, per `fetch_day`.

    `existing_ids` holds the previously stored `review_id`s, and `inserted` holds the `fetch_day` of each new review.
    Any other post was dropped as a duplicate of an earlier or identical record and counts as `repeated`.
    """
    daily_counts = entries.groupBy("fetch_day").agg(
        F.count_if(F.col("reason") == BROKEN).alias("broken_lines"),
        F.count_if(F.col("reason") == INVALID).alias("invalid_lines"),
        F.count_if(F.col("opens_line") & F.isnull("reason")).alias("read_lines"),
        F.count_if(F.col("is_item") & F.isnull("product_id")).alias("off_target"),
        F.count_if(F.col("review_text") == "").alias("blank"),
        F.count_if(F.col("review_text") != "").alias("posts"),
    )
    # All posts without a link share one id, so aggregate before the join to avoid skew.
    id_counts = (
        extract_posts(entries)
        .groupBy("review_id", "fetch_day")
        .agg(F.count("*").alias("already_stored"))
    )
    counts = daily_counts.unionByName(
        id_counts.join(existing_ids, "review_id", "semi"), allowMissingColumns=True
    ).unionByName(
        inserted.selectExpr("fetch_day", "1L AS inserted"), allowMissingColumns=True
    )
    measures = [
        name for name in counts.columns if name not in ("fetch_day", "review_id")
    ]
    totals = counts.groupBy("fetch_day").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures)
    )
    reconciled = totals.withColumn(
        "repeated", F.expr("posts - already_stored - inserted")
    )
    return reconciled.select("fetch_day", *LINE_COUNTS, *ITEM_COUNTS)
