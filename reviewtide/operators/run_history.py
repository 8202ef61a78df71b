"""Point-in-time summaries of all weekly runs, computed in one pass instead of one job per week.

Rows are aggregated by week first, so the running totals use windows over weekly counts rather than raw rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewtide.defaults import LABELS, NEGATIVE
from reviewtide.functions.calendar import weekly_run_date
from reviewtide.functions.measures import has_sentiment
from reviewtide.operators.joins import with_review
from reviewtide.operators.ranking import top_per_group
from reviewtide.operators.responses import RESPONSE_KEY


def weekly_requests(entries: DataFrame) -> DataFrame:
    """Count each run's distinct target responses (`page_cnt`) and failures (`failed_cnt`) from `ledger_entries`."""
    responses = (
        entries.filter("opens_line AND target_rank IS NOT NULL")
        .select(*RESPONSE_KEY, "failure")
        .distinct()
    )
    by_run = responses.groupBy(weekly_run_date("fetched_at").alias("run_day"))
    return by_run.agg(
        F.count("*").alias("page_cnt"), F.count("failure").alias("failed_cnt")
    )


def run_history(
    requests: DataFrame, reviews: DataFrame, keywords: DataFrame, num_keywords: int = 3
) -> DataFrame:
    """Extend `weekly_requests` with each run's `inserted` count and the cumulative `run_summary` as of that run."""
    run_reviews = reviews.withColumn("run_day", weekly_run_date("collected_at"))
    label_counts = (F.count_if(has_sentiment(label)).alias(label) for label in LABELS)
    weekly_stats = (
        requests.join(
            run_reviews.groupBy("run_day").agg(
                F.count("*").alias("inserted"), *label_counts
            ),
            "run_day",
            "full",
        )
        .fillna(0, ["inserted", *LABELS])
        .join(
            _top_keyword_candidates(run_reviews, keywords, num_keywords),
            "run_day",
            "left",
        )
    )
    cumulative_window = Window.orderBy("run_day")
    ranked_candidates = F.sort_array(
        F.flatten(F.collect_list("contenders").over(cumulative_window))
    )
    return weekly_stats.select(
        *requests.columns,
        "inserted",
        F.sum("inserted").over(cumulative_window).alias("total"),
        *(F.sum(label).over(cumulative_window).alias(label) for label in LABELS),
        F.array_join(
            F.slice(F.array_distinct(ranked_candidates["keyword"]), 1, num_keywords),
            ",",
        ).alias("top_neg"),
    ).filter("page_cnt IS NOT NULL")


def _top_keyword_candidates(
    reviews: DataFrame, keywords: DataFrame, limit: int
) -> DataFrame:
    """Return the top negative keywords among those seen in each run, with their negated cumulative counts.

    Counts never decrease, so a top keyword in any later week was also a candidate in the week it last appeared.
    """
    df = keywords.filter("keyword IS NOT NULL").select("review_id", "keyword")
    counts = (
        with_review(df, reviews.filter(has_sentiment(NEGATIVE)), "run_day")
        .groupBy("keyword", "run_day")
        .count()
    )
    cumulative = counts.withColumn(
        "deficit",
        -F.sum("count").over(Window.partitionBy("keyword").orderBy("run_day")),
    )
    top_keywords = top_per_group(cumulative, ["run_day"], ["deficit", "keyword"], limit)
    return top_keywords.groupBy("run_day").agg(
        F.collect_list(F.struct("deficit", "keyword")).alias("contenders")
    )
