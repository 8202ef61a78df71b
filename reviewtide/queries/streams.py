"""Streaming queries, backfilled from a snapshot in several batches with a restart between batches."""

from pyspark.sql import DataFrame, SparkSession

from reviewtide.operators.keywords import with_keyword_row_count
from reviewtide.operators.sentiment import Lexicon
from reviewtide.plans.rules import Rules
from reviewtide.sizing import choose_partition_count_by_size
from reviewtide.sources.scratch import ScratchFolder
from reviewtide.sources.snapshot import Snapshot
from reviewtide.sources.store import Store
from reviewtide.streaming.aggregates import (
    BrandSentiment,
    FetchHealth,
    ReviewVersions,
    WeeklyCollection,
)
from reviewtide.streaming.complaints import (
    ComplaintAlerts,
    IssueSpikes,
    NegativeKeywords,
)
from reviewtide.streaming.ingest import IngestJob
from reviewtide.streaming.replay import ReplayFeed, ResponseFeed, replay


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and enrich responses as they land, deduplicating against all history, and return the new reviews."""
    snapshot = Snapshot(spark, data_dir)
    store = Store.working_copy(snapshot).compact()
    reviews_version = store.reviews.version()
    keywords_version = store.keywords.version()
    replay(
        IngestJob(store, Rules.from_snapshot(snapshot)),
        ResponseFeed(snapshot.spread("search_responses")),
    )
    return with_keyword_row_count(
        store.reviews.read(after=reviews_version),
        store.keywords.read(after=keywords_version),
    )


def stream_complaint_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming review that is negative and mentions an issue term."""
    deliveries, products, lexicon = Snapshot(spark, data_dir).tables(
        "incoming_reviews", "products", "lexicon"
    )
    return replay(
        ComplaintAlerts(spark, ScratchFolder(spark).path, products, Lexicon(lexicon)),
        ReplayFeed(deliveries),
    )


def stream_review_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each incoming review."""
    deliveries = Snapshot(spark, data_dir).read("incoming_reviews")
    return replay(
        ReviewVersions(spark, ScratchFolder(spark).path), ReplayFeed(deliveries)
    )


def stream_weekly_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update weekly collection counts and mean ratings as reviews are stored."""
    reviews = Snapshot(spark, data_dir).read("reviews")
    return replay(
        WeeklyCollection(spark, ScratchFolder(spark).path),
        ReplayFeed(reviews.drop("review_text")),
    )


def stream_brand_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's share of negative reviews over sliding four-week windows."""
    reviews, products = Snapshot(spark, data_dir).tables("reviews", "products")
    return replay(
        BrandSentiment(spark, ScratchFolder(spark).path, products),
        ReplayFeed(reviews.drop("review_text")),
    )


def stream_issue_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each issue term's spike status as keyword rows arrive."""
    keywords, reviews = Snapshot(spark, data_dir).tables("keywords", "reviews")
    return replay(
        IssueSpikes(spark, ScratchFolder(spark).path, reviews), ReplayFeed(keywords)
    )


def stream_negative_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top 20 complaint keywords from separate keyword and review streams."""
    keywords, reviews = Snapshot(spark, data_dir).tables("keywords", "reviews")
    job = NegativeKeywords(
        spark,
        ScratchFolder(spark).path,
        buckets=choose_partition_count_by_size(keywords, per_split=8),
    )
    return replay(job, ReplayFeed(keywords), ReplayFeed(reviews.drop("review_text")))


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each search query's collection runs, including failed and empty pages."""
    responses = Snapshot(spark, data_dir).spread("search_responses")
    return replay(FetchHealth(spark, ScratchFolder(spark).path), ReplayFeed(responses))
