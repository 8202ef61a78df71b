"""Queries for sketch-based approximate aggregates and model predictions."""

from pyspark.sql import DataFrame, SparkSession

from reviewtide.log import log_metrics
from reviewtide.operators import sketches, text_models
from reviewtide.plans.rollups import ReachRollup
from reviewtide.sources.scratch import ScratchFolder
from reviewtide.sources.snapshot import Snapshot


def approx_negative_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent complaint keywords with approximate counts, using memory independent of vocabulary size."""
    return sketches.approx_negative_keywords(
        *Snapshot(spark, data_dir).tables("keywords", "reviews")
    )


def approx_keyword_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct keyword count per category, by month and overall."""
    return sketches.approx_keyword_variety(
        *Snapshot(spark, data_dir).tables("keywords", "reviews", "products")
    )


def approx_post_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly and cumulative distinct post counts per category from stored weekly sketches."""
    snapshot = Snapshot(spark, data_dir)
    rollup = ReachRollup(spark, ScratchFolder(spark).path)
    rollup.merge(snapshot.spread("search_responses"), snapshot.read("search_targets"))
    return rollup.reach()


def approx_collection_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the days from review date to collection per category, to show when monthly metrics stabilize."""
    return sketches.collection_lag(
        *Snapshot(spark, data_dir).tables("reviews", "products")
    )


def sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the stored labels and predict sentiment for all reviews."""
    return _log_and_get_predictions(
        "sentiment model",
        text_models.sentiment_model(Snapshot(spark, data_dir).spread("reviews")),
    )


def star_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on shop reviews and predict ratings for all reviews, including blog posts."""
    return _log_and_get_predictions(
        "rating model",
        text_models.star_rating_model(Snapshot(spark, data_dir).spread("reviews")),
    )


def category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each review's appliance category, to classify orphaned reviews and detect miscategorized posts."""
    snapshot = Snapshot(spark, data_dir)
    fit_result = text_models.category_model(
        snapshot.spread("reviews"), snapshot.read("products")
    )
    return _log_and_get_predictions("category model", fit_result)


def _log_and_get_predictions(
    title: str, fit_result: text_models.FitResult
) -> DataFrame:
    log_metrics(title, fit_result.evaluation)
    return fit_result.predictions
