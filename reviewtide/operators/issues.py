"""Issue term monitoring: monthly counts, spike detection, rates, example reviews and context words.

Keyword rows are reduced to one row per review and issue before any join, so no review can become a hot key. Window
functions run over monthly counts, so partition size is bounded by the date range rather than the data volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewtide.defaults import NEGATIVE
from reviewtide.functions.calendar import day_of, monday_of, month_label, month_start
from reviewtide.functions.columns import sum_columns
from reviewtide.functions.issues import (
    DEFAULT_ISSUE_MONITOR,
    IssueMonitor,
    increase_label,
)
from reviewtide.functions.measures import has_sentiment, to_wide_decimal
from reviewtide.functions.text import Tokenizer, hangul_tokens
from reviewtide.operators.joins import with_product
from reviewtide.operators.ranking import top_per_group
from reviewtide.sources.scratch import materialize


def issue_mentions(
    keywords: DataFrame, monitor: IssueMonitor = DEFAULT_ISSUE_MONITOR
) -> DataFrame:
    """Return (review_id, term) for each issue term in each keyword row, keeping duplicates. Supports streaming."""
    issue_keywords = keywords.filter(monitor.any_in("keyword"))
    return issue_keywords.select(
        "review_id", F.explode(monitor.terms_in("keyword")).alias("term")
    )


def review_issues(
    keywords: DataFrame,
    reviews: DataFrame,
    monitor: IssueMonitor = DEFAULT_ISSUE_MONITOR,
) -> DataFrame:
    """Return one row per review and distinct issue `term` found in its keywords."""
    return issue_mentions(keywords, monitor).distinct().join(reviews, "review_id")


def issue_flags(
    keywords: DataFrame, monitor: IssueMonitor = DEFAULT_ISSUE_MONITOR
) -> DataFrame:
    """Return one row per review with keywords, with a `has_term` array flagging which issue terms they contain."""
    flags = F.array(*map(F.max, monitor.flags("keyword")))
    return (
        keywords.filter("keyword IS NOT NULL")
        .groupBy("review_id")
        .agg(flags.alias("has_term"))
    )


def monthly_mentions(
    mentions: DataFrame, reviews: DataFrame, *extra_keys: Column
) -> DataFrame:
    """Count mentions by term and review month. Undated reviews are grouped under a null month."""
    per_review = (
        mentions.groupBy("review_id", "term")
        .agg(F.count("*").alias("cnt"))
        .join(reviews, "review_id")
    )
    return per_review.groupBy(
        "term", month_start("review_date").alias("month"), *extra_keys
    ).agg(*sum_columns("cnt"))


def latest_two_months(counts: DataFrame, *keys: str) -> DataFrame:
    """Return one row per key with its two latest months and their `cnt`.

    The months need not be consecutive. A null month sorts as the oldest.
    """
    recency_window = Window.partitionBy(*keys).orderBy(F.desc_nulls_last("month"))
    ranked = counts.select(
        *keys,
        month_label("month").alias("latest_ym"),
        F.col("cnt").alias("latest"),
        month_label(F.lead("month").over(recency_window)).alias("prev_ym"),
        F.lead("cnt").over(recency_window).alias("prev"),
        F.row_number().over(recency_window).alias("place"),
    )
    return ranked.filter("place = 1").drop("place")


def issue_month_counts(
    keywords: DataFrame,
    reviews: DataFrame,
    monitor: IssueMonitor = DEFAULT_ISSUE_MONITOR,
    num_months: int = 3,
) -> DataFrame:
    """Count matching keyword rows in each term's latest months with mentions, regardless of review sentiment."""
    counts = monthly_mentions(issue_mentions(keywords, monitor), reviews)
    latest = top_per_group(counts, ["term"], [F.desc_nulls_last("month")], num_months)
    return latest.select(
        F.col("term").alias("keyword"), month_label("month").alias("ym"), "cnt"
    )


def issue_spikes(
    keywords: DataFrame,
    reviews: DataFrame,
    monitor: IssueMonitor = DEFAULT_ISSUE_MONITOR,
) -> DataFrame:
    """Return terms that spiked between their two latest months with mentions, in the monitor's term order.

    Compares raw counts and does not depend on the current date. Use `issue_rate_trend` to normalize by review volume,
    or `keyword_trends.emerging_keywords` to detect increases from zero.
    """
    latest_counts = latest_two_months(
        monthly_mentions(issue_mentions(keywords, monitor), reviews), "term"
    )
    spikes = latest_counts.filter(monitor.is_spike("latest", "prev")).select(
        F.col("term").alias("keyword"),
        "latest",
        "prev",
        increase_label("latest", "prev").alias("increase"),
    )
    return spikes.orderBy(monitor.position("keyword"))


def monthly_product_issues(
    keywords: DataFrame,
    reviews: DataFrame,
    monitor: IssueMonitor = DEFAULT_ISSUE_MONITOR,
) -> DataFrame:
    """Count distinct reviews (`cnt`) by product, term and month, excluding undated reviews."""
    issues = review_issues(keywords, reviews.filter("review_date IS NOT NULL"), monitor)
    return issues.groupBy(
        "product_id", "term", month_start("review_date").alias("month")
    ).agg(F.count("*").alias("cnt"))


def issue_spikes_by_product(
    keywords: DataFrame,
    reviews: DataFrame,
    products: DataFrame,
    monitor: IssueMonitor = DEFAULT_ISSUE_MONITOR,
) -> DataFrame:
    """Return (product, term) pairs whose distinct review count spiked between their two latest months."""
    latest_counts = latest_two_months(
        monthly_product_issues(keywords, reviews, monitor), "product_id", "term"
    )
    spikes = latest_counts.filter(monitor.is_spike("latest", "prev")).join(
        products, "product_id"
    )
    return spikes.select(
        "product_id",
        "term",
        "brand",
        "category",
        "latest_ym",
        "prev_ym",
        "latest",
        "prev",
    )


def issue_rate_trend(
    keywords: DataFrame,
    reviews: DataFrame,
    products: DataFrame,
    monitor: IssueMonitor = DEFAULT_ISSUE_MONITOR,
) -> DataFrame:
    """Compute each issue's monthly share of a category's reviews and flag spikes over the previous calendar month.

    Only reviews with keywords are counted, so a backlog of pending reviews does not dilute the rates.
    """
    issue_cols = [f"issue_{index}" for index in range(len(monitor.terms))]
    monthly = (
        reviews.filter("review_date IS NOT NULL")
        .join(issue_flags(keywords, monitor), "review_id")
        .groupBy("product_id", month_start("review_date").alias("month"))
        .agg(
            F.count("*").alias("review_cnt"),
            *(
                F.expr(f"count_if(has_term[{index}]) AS {name}")
                for index, name in enumerate(issue_cols)
            ),
        )
        .join(products.filter("category IS NOT NULL"), "product_id")
        .groupBy("category", "month")
        .agg(*sum_columns("review_cnt", *issue_cols))
    )
    term_counts = F.explode(
        F.map_from_arrays(monitor.all_terms(), F.array(*issue_cols))
    ).alias("term", "issue_cnt")
    prev_row = F.lag(F.struct("month", "review_cnt", "issue_cnt")).over(
        Window.partitionBy("category", "term").orderBy("month")
    )
    with_prev_month = monthly.select(
        "category", "month", "review_cnt", term_counts
    ).withColumn(
        "before", F.when(prev_row["month"] == F.add_months("month", -1), prev_row)
    )
    is_rate_spike = monitor.is_spike(
        to_wide_decimal("issue_cnt") * to_wide_decimal("before.review_cnt"),
        to_wide_decimal("before.issue_cnt") * to_wide_decimal("review_cnt"),
    )
    return with_prev_month.select(
        "category",
        "term",
        month_label("month").alias("ym"),
        "review_cnt",
        "issue_cnt",
        F.expr("issue_cnt / review_cnt AS rate"),
        F.expr("before.issue_cnt / before.review_cnt AS prev_rate"),
        ((F.col("issue_cnt") > 0) & is_rate_spike).alias("spike"),
    )


def issue_spike_replay(
    keywords: DataFrame,
    reviews: DataFrame,
    monitor: IssueMonitor = DEFAULT_ISSUE_MONITOR,
) -> DataFrame:
    """Backtest spike detection for each past Monday run, using only the reviews collected as of that day.

    The history is read once. Mentions are counted by the first Monday on or after their collection date, and each
    running total applies to all runs until it next changes.
    """
    collected_date = day_of("collected_at")
    run_days = (
        reviews.filter(F.weekday(collected_date) == 0)
        .agg(F.collect_set(collected_date))
        .scalar()
    )
    weekly_increments = monthly_mentions(
        issue_mentions(keywords, monitor),
        reviews,
        monday_of(collected_date + 6).alias("since"),
    )
    run_window = Window.partitionBy("term", "month").orderBy("since")
    running_totals = weekly_increments.withColumns(
        {
            "cnt": F.sum("cnt").over(run_window),
            "until": F.lead("since").over(run_window),
            "run_days": run_days,
        }
    )
    per_run = running_totals.withColumn("run_day", F.explode("run_days")).filter(
        "run_day >= since AND (until IS NULL OR run_day < until)"
    )
    return (
        latest_two_months(per_run, "run_day", "term")
        .filter(monitor.is_spike("latest", "prev"))
        .drop("prev_ym")
    )


def issue_evidence(
    keywords: DataFrame,
    reviews: DataFrame,
    products: DataFrame,
    monitor: IssueMonitor = DEFAULT_ISSUE_MONITOR,
    limit: int = 3,
) -> DataFrame:
    """Return the top negative reviews per category and term, ranked by helpful count and then recency.

    Review text is joined only for the selected reviews.
    """
    complaints = reviews.filter(has_sentiment(NEGATIVE)).select(
        "review_id", "product_id", "helpful_cnt", "review_date"
    )
    candidates = review_issues(
        keywords, with_product(complaints, products, "category"), monitor
    )
    order_by = [
        F.desc_nulls_last("helpful_cnt"),
        F.desc_nulls_last("review_date"),
        "review_id",
    ]
    top_reviews = materialize(
        top_per_group(candidates, ["category", "term"], order_by, limit)
    )
    return top_reviews.join(
        reviews.select("review_id", "review_text"), "review_id"
    ).select(
        "category",
        "term",
        "place",
        "review_id",
        "helpful_cnt",
        "review_date",
        "review_text",
    )


def issue_context_words(
    reviews: DataFrame,
    monitor: IssueMonitor = DEFAULT_ISSUE_MONITOR,
    tokenizer: Tokenizer = hangul_tokens,
) -> DataFrame:
    """Count occurrences and distinct reviews of each word directly before or after a token containing an issue term."""
    context_expr = "transform(tokens, (token, i) -> struct(token, get(tokens, i - 1), get(tokens, i + 1)))"
    mentions = (
        reviews.filter(monitor.any_in("review_text"))
        .select("review_id", tokenizer(F.col("review_text")).alias("tokens"))
        .select(
            "review_id",
            F.inline(F.expr(context_expr)).alias("token", "before", "after"),
        )
        .withColumn("term", F.explode(monitor.terms_in("token")))
    )
    words = mentions.unpivot(
        ["review_id", "term"], ["before", "after"], "side", "word"
    ).filter("word IS NOT NULL")
    return words.groupBy("term", "side", "word").agg(
        F.count("*").alias("mention_cnt"),
        F.count_distinct("review_id").alias("review_cnt"),
    )
