"""Small linear models of the issue terms, fitted from aggregates that Spark computes in one pass."""

from datetime import date
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.functions.calendar import month_start
from reviewtide.functions.issues import DEFAULT_ISSUE_MONITOR, IssueMonitor
from reviewtide.functions.measures import is_rated
from reviewtide.operators.issues import issue_flags, monthly_product_issues
from reviewtide.schemas import literal_table

BASE_TERM = "(base)"


def issue_rating_impact(
    keywords: DataFrame,
    reviews: DataFrame,
    monitor: IssueMonitor = DEFAULT_ISSUE_MONITOR,
    penalty: float = 1.0,
) -> DataFrame:
    """Estimate each issue's partial effect on the star rating using ridge regression with an unpenalised intercept.

    Rated reviews with keywords are aggregated into the normal equations, a single row whose size depends only on the
    number of terms. The penalty keeps the system solvable when terms never occur or are perfectly collinear.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    feature_names = (BASE_TERM, *monitor.terms)
    indicators = [
        "true",
        *(f"has_term[{index}]" for index in range(len(monitor.terms))),
    ]
    pattern_totals = (
        reviews.filter(is_rated())
        .join(issue_flags(keywords, monitor), "review_id")
        .groupBy("has_term")
        .agg(F.count("*").alias("reviews"), F.sum("star_rating").alias("stars"))
    )
    gram_exprs = [
        f"sum(if({a} AND {b}, reviews, 0))"
        for a, b in combinations_with_replacement(indicators, 2)
    ]
    star_exprs = [f"sum(if({indicator}, stars, 0))" for indicator in indicators]
    pair_counts, star_sums = pattern_totals.selectExpr(
        f"array({', '.join(gram_exprs)})", f"array({', '.join(star_exprs)})"
    ).first()

    rows = []
    if pair_counts[0]:
        gram = np.zeros((len(feature_names), len(feature_names)), dtype=np.int64)
        gram[np.triu_indices(len(feature_names))] = pair_counts
        gram = np.maximum(gram, gram.T)
        coefficients = np.linalg.solve(
            gram + np.diag([0.0] + [penalty] * len(monitor.terms)), star_sums
        )
        rows = list(zip(feature_names, gram.diagonal().tolist(), coefficients.tolist()))
    return literal_table(
        reviews.sparkSession, "term string, review_cnt bigint, effect double", rows
    )


def issue_volume_forecast(
    keywords: DataFrame,
    reviews: DataFrame,
    products: DataFrame,
    run_date: date,
    monitor: IssueMonitor = DEFAULT_ISSUE_MONITOR,
    months: int = 12,
) -> DataFrame:
    """Forecast review counts per category and issue for the month of `run_date`, alongside the `actual` count so far.

    The forecast extrapolates a least-squares trend fitted to the preceding months. Months without a match add nothing
    to the sums, so they count as zeros without needing explicit rows.
    """
    if months < 2:
        raise ValueError("a trend needs at least two months")
    run_month = month_start(F.lit(run_date))
    recent_reviews = reviews.filter(
        F.col("review_date").between(
            F.add_months(run_month, -months), F.last_day(run_month)
        )
    )
    mean_lag = (months + 1) / 2
    sum_of_squares = months * (months**2 - 1) / 12
    is_past = F.col("month") < run_month
    count = F.col("cnt")
    trends = (
        monthly_product_issues(keywords, recent_reviews, monitor)
        .join(products.filter("category IS NOT NULL"), "product_id")
        .groupBy("category", "term")
        .agg(
            (F.sum(F.when(is_past, count)) / months).alias("level"),
            (
                F.sum(
                    F.when(
                        is_past,
                        count * (F.months_between("month", run_month) + mean_lag),
                    )
                )
                / sum_of_squares
            ).alias("slope"),
            F.sum(F.when(is_past, 0).otherwise(count)).alias("actual"),
        )
    )
    forecast = F.greatest(F.col("level") + F.col("slope") * mean_lag, F.lit(0.0))
    return trends.filter("level IS NOT NULL").select(
        "category",
        "term",
        F.round("slope", 4).alias("slope"),
        F.round(forecast, 4).alias("forecast"),
        "actual",
    )
