"""Queries on monitored issues: spikes, affected products and rating impact."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reviewtide.operators import catalog, issue_models, issues, synonyms
from reviewtide.queries import SNAPSHOT_DAY
from reviewtide.sources.snapshot import Snapshot


def issue_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mentions of each issue term in its three latest months."""
    return issues.issue_month_counts(
        *Snapshot(spark, data_dir).tables("keywords", "reviews")
    )


def issue_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the issue terms whose mentions rose by at least 50% between their two latest months."""
    return issues.issue_spikes(*Snapshot(spark, data_dir).tables("keywords", "reviews"))


def issue_spikes_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return issue spikes at the product level."""
    return issues.issue_spikes_by_product(
        *Snapshot(spark, data_dir).tables("keywords", "reviews", "products")
    )


def issue_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each issue's share of a category's monthly reviews, so volume growth is not mistaken for a spike."""
    return issues.issue_rate_trend(
        *Snapshot(spark, data_dir).tables("keywords", "reviews", "products")
    )


def issue_spike_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest spike detection, returning the alerts that each past weekly run would have raised."""
    return issues.issue_spike_replay(
        *Snapshot(spark, data_dir).tables("keywords", "reviews")
    )


def issue_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most helpful negative reviews per issue and category."""
    return issues.issue_evidence(
        *Snapshot(spark, data_dir).tables("keywords", "reviews", "products")
    )


def issue_context_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words immediately before and after the mentions of each issue."""
    return issues.issue_context_words(Snapshot(spark, data_dir).spread("reviews"))


def negative_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of negative reviews per product by comparing a seven-day window with the previous four weeks."""
    return catalog.negative_bursts(Snapshot(spark, data_dir).read("reviews"))


def issue_rating_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each issue's effect on the star rating, controlling for the other issues."""
    return issue_models.issue_rating_impact(
        *Snapshot(spark, data_dir).tables("keywords", "reviews")
    )


def issue_volume_forecast(
    spark: SparkSession, data_dir: str, run_day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Forecast this month's issue volume per category from the past year's trend, alongside the month-to-date count."""
    tables = Snapshot(spark, data_dir).tables("keywords", "reviews", "products")
    return issue_models.issue_volume_forecast(*tables, run_day)


def issue_term_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words most similar in usage to each issue term, as candidates for monitoring."""
    return synonyms.issue_term_synonyms(Snapshot(spark, data_dir).spread("reviews"))
