"""Tests comparing sketch-based approximations with exact results."""

from collections import defaultdict

import pytest

from reviewtide.operators.sketches import approx_negative_keywords
from reviewtide.plans.rollups import ReachRollup
from reviewtide.queries import estimates
from reviewtide.queries.statements import load_reference_queries
from reviewtide.sources.snapshot import Snapshot
from tests.support import collect_sorted, run_sql, collect_tuples

SQL = load_reference_queries()


@pytest.fixture(params=["sample", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(
    estimated: list[tuple], exact: list[tuple], num_key_columns: int
) -> None:
    exact_by_key = {row[:num_key_columns]: row[num_key_columns:] for row in exact}
    assert len(estimated) == len(exact_by_key) > 0
    pairs = [
        pair
        for row in estimated
        for pair in zip(
            row[num_key_columns:], exact_by_key[row[:num_key_columns]], strict=True
        )
    ]
    assert all(
        abs(estimate - exact_count) <= max(1, 0.05 * exact_count)
        for estimate, exact_count in pairs
    )


def test_frequent_keywords(spark, folder):
    counts = {
        word: count
        for word, count in run_sql(folder, SQL["negative_keyword_counts"])[1]
        if len(word) > 1
    }
    total = sum(counts.values())
    estimated = collect_tuples(estimates.approx_negative_keywords(spark, folder))
    assert {word for word, count in counts.items() if count >= 0.002 * total} <= {
        row[0] for row in estimated
    }
    for word, estimate, total_rows in estimated:
        assert (
            total_rows == total
            and counts[word] >= 0.001 * total
            and abs(estimate - counts[word]) <= 0.001 * total
        )


def test_frequent_keywords_when_cardinality_exceeds_sketch_capacity(spark):
    keyword_expr = "CASE WHEN id % 3 = 0 THEN '소음' WHEN id % 333 = 1 THEN '고장' ELSE concat('rare', id) END"
    keywords = spark.range(300_000).selectExpr(
        "'r' AS review_id", f"{keyword_expr} AS keyword"
    )
    reviews = spark.range(1).selectExpr("'r' AS review_id", "'negative' AS sentiment")
    estimated = {
        word: count
        for word, count, _ in collect_tuples(
            approx_negative_keywords(keywords, reviews)
        )
    }
    assert estimated == pytest.approx({"소음": 100_000, "고장": 901}, abs=150)


def test_keyword_cardinality(spark, folder):
    exact_sql = """
        SELECT category, strftime(review_date, '%Y-%m') AS ym, count(*),
               count(DISTINCT keyword), count(DISTINCT review_id)
        FROM keywords JOIN reviews USING (review_id) JOIN products USING (product_id)
        WHERE keyword IS NOT NULL AND review_date IS NOT NULL AND category IS NOT NULL
        GROUP BY category, ROLLUP (ym)
    """
    assert_close_counts(
        collect_tuples(estimates.approx_keyword_variety(spark, folder)),
        run_sql(folder, exact_sql)[1],
        3,
    )


def test_post_reach(spark, folder):
    exact_sql = f"""
        WITH found AS (SELECT category, date_trunc('week', fetched_at)::DATE AS week, link FROM ({SQL["found_links"]}))
        SELECT w.category, w.week, count(DISTINCT link) FILTER (found.week = w.week), count(DISTINCT link)
        FROM (SELECT DISTINCT category, week FROM found) w
        JOIN found ON found.category = w.category AND found.week <= w.week
        GROUP BY ALL
    """
    assert_close_counts(
        collect_tuples(estimates.approx_post_reach(spark, folder)),
        run_sql(folder, exact_sql)[1],
        2,
    )


def test_reach_sketches_merge_overlapping_batches(spark, odd, tmp_path):
    responses, targets = Snapshot(spark, odd).tables(
        "search_responses", "search_targets"
    )
    rollup = ReachRollup(spark, str(tmp_path))
    for predicate in ("page_start < 600", "page_start > 300"):
        rollup.merge(responses.filter(predicate), targets)
    assert collect_sorted(rollup.reach()) == collect_sorted(
        estimates.approx_post_reach(spark, odd)
    )


def test_collection_lag(spark, folder):
    lag_sql = """
        SELECT category, collected_at::DATE - review_date AS days
        FROM reviews JOIN products USING (product_id) WHERE days IS NOT NULL ORDER BY days
    """
    lags = defaultdict(list)
    for category, days in run_sql(folder, lag_sql)[1]:
        lags[category].append(days)
    expected = {
        category: (
            len(days),
            *(
                days[(len(days) * percentile - 1) // 100]
                for percentile in (50, 90, 99, 100)
            ),
        )
        for category, days in lags.items()
    }
    assert {
        row[0]: row[1:]
        for row in collect_tuples(estimates.approx_collection_lag(spark, folder))
    } == expected
