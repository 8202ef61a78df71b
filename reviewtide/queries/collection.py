"""Queries that convert search responses into reviews and measure search effectiveness."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtide.functions import markup
from reviewtide.operators import collection, responses
from reviewtide.operators.sentiment import Lexicon
from reviewtide.plans import collect
from reviewtide.plans.concurrency import run_concurrently
from reviewtide.queries import SNAPSHOT_DAY
from reviewtide.sources.landing import land_responses
from reviewtide.sources.scratch import ScratchFolder, materialize
from reviewtide.sources.snapshot import Snapshot
from reviewtide.sources.store import Store


def _load_search_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    snapshot = Snapshot(spark, data_dir)
    return snapshot.spread("search_responses"), snapshot.read("search_targets")


def search_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the search responses into one row per result item."""
    return responses.search_items(Snapshot(spark, data_dir).spread("search_responses"))


def response_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine responses that cannot be ingested, and return every distinct response with its status."""
    classified = collect.partition_responses_by_verdict(
        *_load_search_tables(spark, data_dir), ScratchFolder(spark).path
    )
    return classified.drop("body", "verdict")


def clean_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract plain text from full HTML pages."""
    return (
        Snapshot(spark, data_dir)
        .spread("pages")
        .select("page_id", markup.clean_html("html").alias("clean_text"))
    )


def normalize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize search items into review records with clean text, a stable id, a date and their query's category."""
    return responses.normalize_reviews(*_load_search_tables(spark, data_dir))


def category_products(
    spark: SparkSession, data_dir: str, run_day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Ensure each target category has a placeholder product, and return those products with an `inserted` flag."""
    snapshot = Snapshot(spark, data_dir)
    store = Store.working_copy(snapshot)
    targets = snapshot.read("search_targets")
    prev_version = store.products.version()
    collect.add_placeholder_products(store, targets, run_day)
    placeholder_ids = targets.select(F.col("category").alias("product_id"))
    return store.products.read_marked(prev_version, "inserted").join(
        placeholder_ids, "product_id", "semi"
    )


def collect_reviews(
    spark: SparkSession, data_dir: str, run_day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Write the responses to a landing folder, ingest the new posts, and return the inserted reviews."""
    snapshot = Snapshot(spark, data_dir)
    landing_folder = ScratchFolder(spark).path
    store, _ = run_concurrently(
        spark,
        lambda: Store.working_copy(snapshot, ("products", "reviews")),
        lambda: land_responses(snapshot.spread("search_responses"), landing_folder),
    )
    return collect.collect_reviews(
        store, landing_folder, snapshot.read("search_targets"), run_day
    ).inserted


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the search items per category, and how many of them would become new reviews."""
    search_responses, targets = _load_search_tables(spark, data_dir)
    posts = responses.normalize_reviews(search_responses, targets)
    posts = materialize(
        posts.select("review_id", "product_id", *responses.ARRIVAL_ORDER)
    )
    new_posts = responses.new_reviews(posts, Snapshot(spark, data_dir).read("reviews"))
    return responses.ingest_counts(posts, new_posts, targets)


def query_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts each search query finds, and how many are exclusive to that query."""
    return collection.query_yield(*_load_search_tables(spark, data_dir))


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's posts that were assigned to another category whose query found them first."""
    return collection.category_overlap(*_load_search_tables(spark, data_dir))


def edited_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of posts whose text changed between fetches."""
    return collection.edited_posts(Snapshot(spark, data_dir).spread("search_responses"))


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of consecutive weeks in which a search target returned no results."""
    return collection.collection_gaps(*_load_search_tables(spark, data_dir))


def blogger_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile bloggers to identify high-volume accounts that post only positive reviews."""
    lexicon = Lexicon(Snapshot(spark, data_dir).read("lexicon"))
    return collection.blogger_activity(normalize_reviews(spark, data_dir), lexicon)
