"""Queries for recurring reports, dashboard feeds and exports."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from reviewtide.operators import catalog, reports
from reviewtide.operators.sentiment import Lexicon
from reviewtide.plans import feeds, publish
from reviewtide.queries import SNAPSHOT_DAY
from reviewtide.sources.scratch import ScratchFolder
from reviewtide.sources.snapshot import Snapshot
from reviewtide.sources.store import Store

# The column summed as a control total to reconcile each output of the bundle.
_CONTROL_COLUMNS = {
    "rating_trend": "review_cnt",
    "brand_sentiment": "cnt",
    "top_negative_keywords": "freq",
    "weekly_collection": "collected",
    "issue_spikes": "latest",
    publish.REVIEWS_EXPORT: "helpful_cnt",
    publish.KEYWORDS_EXPORT: "frequency",
}


def rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating and review count per category and month."""
    return reports.rating_trend(
        *Snapshot(spark, data_dir).tables("reviews", "products")
    )


def brand_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's count and share of positive, negative and neutral reviews."""
    return reports.brand_sentiment(
        *Snapshot(spark, data_dir).tables("reviews", "products")
    )


def sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored reviews per sentiment label."""
    return reports.sentiment_counts(Snapshot(spark, data_dir).read("reviews"))


def top_negative_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 keywords in negative reviews by row count."""
    return reports.top_negative_keywords(
        *Snapshot(spark, data_dir).tables("keywords", "reviews")
    )


def weekly_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean rating of the reviews collected in each of the latest eight weeks."""
    return reports.weekly_collection(Snapshot(spark, data_dir).read("reviews"))


def weekly_intake(
    spark: SparkSession, data_dir: str, run_day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Compare the reviews collected per category in the last seven days with the previous seven days."""
    snapshot = Snapshot(spark, data_dir)
    recent_reviews = snapshot.reviews_collected(
        run_day - timedelta(reports.INTAKE_DAYS - 1), run_day
    )
    return reports.weekly_intake(recent_reviews, snapshot.read("products"), run_day)


def run_summary(
    spark: SparkSession, data_dir: str, run_day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Summarize totals, the day's new reviews, label counts and top three complaints for the weekly notification."""
    return reports.run_summary(
        *Snapshot(spark, data_dir).tables("reviews", "keywords"), run_day
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review metrics for every combination of category, brand, month and label."""
    return reports.dashboard_cube(
        *Snapshot(spark, data_dir).tables("reviews", "products")
    )


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product with its review volume, rating, complaint rate and top issue."""
    return catalog.product_scorecard(
        *Snapshot(spark, data_dir).tables("keywords", "reviews", "products")
    )


def price_band_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings and complaints by price quartile within each category."""
    return catalog.price_band_sentiment(
        *Snapshot(spark, data_dir).tables("reviews", "products")
    )


def brand_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute blog posts to the catalog brands mentioned in their text."""
    snapshot = Snapshot(spark, data_dir)
    return catalog.brand_mentions(snapshot.spread("reviews"), snapshot.read("products"))


def export_reviews_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export reviews with product details as CSV, and read them back."""
    tables = Snapshot(spark, data_dir).tables("reviews", "products")
    return publish.export_reviews(*tables, ScratchFolder(spark).path).rows


def export_keywords_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export keyword rows with review and product details as CSV, and read them back."""
    tables = Snapshot(spark, data_dir).tables("keywords", "reviews", "products")
    return publish.export_keywords(*tables, ScratchFolder(spark).path).rows


def export_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reviews, ingest both feeds, re-export under the same name, and return the changed rows."""
    snapshot = Snapshot(spark, data_dir)
    output_folder = ScratchFolder(spark).path
    store = Store.working_copy(snapshot, ("products", "reviews"))
    publish.republish_reviews(
        store.reviews.read(), store.products.read(), output_folder
    )
    feeds.append_products(store, snapshot.read("incoming_products"))
    feeds.upsert_reviews(store, snapshot.read("incoming_reviews"))
    labelled = Lexicon(snapshot.read("lexicon")).label_pending(store.reviews.read())
    return publish.republish_reviews(labelled, store.products.read(), output_folder)


def report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five reports and both exports from one store snapshot, and return row counts and control totals."""
    store = Store.working_copy(Snapshot(spark, data_dir)).compact()
    outputs = publish.report_bundle(spark, store.folder, ScratchFolder(spark).path)
    control_totals = [
        df.selectExpr(
            f"'{name}' AS report",
            "count(*) AS row_cnt",
            f"sum({_CONTROL_COLUMNS[name]}) AS measure",
        )
        for name, df in outputs.items()
    ]
    return reduce(DataFrame.union, control_totals).fillna(0)
