"""Tests for streaming jobs with different micro-batch boundaries, late duplicates and mid-batch failures."""

from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from reviewtide.operators.keywords import with_keyword_row_count
from reviewtide.operators.sentiment import Lexicon
from reviewtide.plans.rules import Rules
from reviewtide.queries.statements import load_reference_queries
from reviewtide.queries.streams import stream_negative_keywords
from reviewtide.schemas import literal_table
from reviewtide.session import settings
from reviewtide.sizing import estimate_input_bytes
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
from reviewtide.streaming.job import Changelog
from reviewtide.streaming.replay import ReplayFeed, ResponseFeed, replay
from tests.faults import stopped_after
from tests.support import assert_matches_sql, collect_sorted, make_df, get_hash_shuffles

SQL = load_reference_queries()


def make_round_robin_feed(df) -> ReplayFeed:
    """Split rows round-robin into three batches so that duplicates arrive in different batches."""
    return ReplayFeed(df, 3, F.monotonically_increasing_id() % 3)


def build_job_and_feeds(query_name: str, snapshot: Snapshot, job_dir: str):
    spark, read = snapshot.spark, snapshot.read
    match query_name:
        case "stream_complaint_alerts":
            alerts = ComplaintAlerts(
                spark, job_dir, read("products"), Lexicon(read("lexicon"))
            )
            return alerts, make_round_robin_feed(read("incoming_reviews"))
        case "stream_review_upsert":
            return ReviewVersions(spark, job_dir), make_round_robin_feed(
                read("incoming_reviews")
            )
        case "stream_weekly_collection":
            return WeeklyCollection(spark, job_dir), make_round_robin_feed(
                read("reviews")
            )
        case "stream_brand_sentiment":
            return BrandSentiment(
                spark, job_dir, read("products")
            ), make_round_robin_feed(read("reviews"))
        case "stream_issue_spikes":
            return IssueSpikes(spark, job_dir, read("reviews")), make_round_robin_feed(
                read("keywords")
            )
        case "stream_negative_keywords":
            return (
                NegativeKeywords(spark, job_dir),
                make_round_robin_feed(read("keywords")),
                make_round_robin_feed(read("reviews")),
            )
        case "stream_fetch_health":
            return FetchHealth(spark, job_dir), make_round_robin_feed(
                read("search_responses")
            )


def run_wave(job, feeds, batch_index: int) -> None:
    for feed in feeds:
        feed.release(batch_index)
    job.start(*(feed.stream() for feed in feeds)).awaitTermination()


@pytest.mark.parametrize(
    ("name", "last_write"),
    [
        ("stream_complaint_alerts", "alerts"),
        ("stream_review_upsert", "published"),
        ("stream_weekly_collection", "published"),
        ("stream_brand_sentiment", "published"),
        ("stream_issue_spikes", "counts"),
        ("stream_negative_keywords", "counts"),
        ("stream_negative_keywords", "published"),
        ("stream_negative_keywords", "waiting"),
        ("stream_fetch_health", "published"),
    ],
)
def test_retried_batch_is_applied_exactly_once(spark, odd, tmp_path, name, last_write):
    job, *feeds = build_job_and_feeds(name, Snapshot(spark, odd), str(tmp_path))
    run_wave(job, feeds, 0)
    with stopped_after(last_write):
        run_wave(job, feeds, 1)
    run_wave(job, feeds, 2)
    assert_matches_sql(job.result(), odd, SQL[name])


@pytest.mark.parametrize("last_write", ["keywords", "reviews"])
def test_ingest_recovers_from_mid_batch_failure(spark, odd, last_write):
    snapshot = Snapshot(spark, odd)
    store = Store.working_copy(snapshot)
    rules = Rules.from_snapshot(snapshot)
    base_version = store.reviews.version()
    feeds = [ResponseFeed(snapshot.read("search_responses"))]
    run_wave(IngestJob(store, rules), feeds, 0)
    with stopped_after(last_write):
        run_wave(IngestJob(store, rules), feeds, 1)
    run_wave(IngestJob(store, rules), feeds, 2)
    inserted = with_keyword_row_count(
        store.reviews.read(after=base_version), store.keywords.read(after=base_version)
    )
    assert_matches_sql(inserted, odd, SQL["stream_ingest"])


def test_keyword_rows_are_buffered_only_until_their_review_arrives(spark, tmp_path):
    early_keywords = [("bad", "noise", 0)] * 500 + [
        ("good", "noise", 0),
        ("pending", "leak", 0),
        ("never", "leak", 0),
    ]
    late_keywords = [
        ("bad", "smell", 1),
        ("bad", "smell", 2),
        ("good", "smell", 2),
        (None, "smell", 2),
    ]
    labels = [
        ("bad", "negative", 1),
        ("good", "positive", 1),
        ("pending", None, 1),
        ("bad", "negative", 2),
    ]
    feeds = [
        ReplayFeed(
            literal_table(spark, f"review_id string, {column} string, due int", rows),
            3,
            F.col("due"),
        )
        for column, rows in (
            ("keyword", early_keywords + late_keywords),
            ("sentiment", labels),
        )
    ]
    job = NegativeKeywords(spark, str(tmp_path), buckets=2)
    assert collect_sorted(replay(job, *feeds)) == [("noise", 500, 1), ("smell", 2, 2)]
    assert collect_sorted(job.waiting.read()) == [("never", "leak", 1)]
    state = spark.read.format("statestore").load(f"{tmp_path}/progress")
    assert collect_sorted(state.select("key.review_id")) == [
        ("bad",),
        ("good",),
        ("never",),
        ("pending",),
    ]


def test_keyword_shuffle_partitions_and_buffer_buckets_scale_with_input_size(
    spark, odd
):
    two_split_conf = {
        "spark.sql.files.maxPartitionBytes": str(
            estimate_input_bytes(Snapshot(spark, odd).read("keywords")) - 1
        )
    }
    count_patch = patch.object(
        NegativeKeywords, "_count", autospec=True, side_effect=NegativeKeywords._count
    )
    with settings(spark, two_split_conf), count_patch as count_spy:
        assert_matches_sql(
            stream_negative_keywords(spark, odd), odd, SQL["stream_negative_keywords"]
        )
    job, complaints, _ = count_spy.call_args_list[0].args
    assert job.waiting.layout.buckets == 12
    assert max(partitions for _, partitions in get_hash_shuffles(complaints)) > 12


def test_late_response_merges_two_session_windows(spark, tmp_path):
    def make_timestamp(hour: int, minute: int, microsecond: int = 0) -> datetime:
        return datetime(2025, 1, 27, hour, minute, 0, microsecond)

    body = '{"items": [{}, {}]}'
    early = [
        (make_timestamp(0, 10), "q", 0, body),
        (make_timestamp(1, 10), "q", 0, None),
        (make_timestamp(1, 40, 1), "q", 0, body),
    ]
    late = [(make_timestamp(0, 40), "q", 1, '{"items": []}')]
    job = FetchHealth(spark, str(tmp_path))
    feed = ReplayFeed(
        make_df(spark, "search_responses", early + late), 2, F.col("page_start")
    )
    run_wave(job, [feed], 0)
    assert job.result().count() == 3
    assert collect_sorted(replay(job, feed)) == [
        ("q", make_timestamp(0, 10), make_timestamp(1, 10), 3, 1, 1, 2),
        ("q", make_timestamp(1, 40, 1), make_timestamp(1, 40, 1), 1, 0, 0, 2),
    ]


def test_changelog_returns_latest_row_per_key(spark, tmp_path):
    changelog = Changelog(spark, str(tmp_path), "key string, value int", ["key"])
    batches = [[("a", 1), (None, 1)], [("a", 0)], [(None, None), ("b", 3)], [("b", 4)]]
    for batch_id in (0, 1, 2, 2, 3):
        changelog.publish(
            literal_table(spark, "key string, value int", batches[batch_id]), batch_id
        )
    assert set(collect_sorted(changelog.current())) == {
        ("a", 0),
        ("b", 4),
        (None, None),
    }
    assert len(changelog.table.paths()) == len(batches)
