"""Tests that the review ID Bloom filter has no false negatives and that micro-batches avoid full history scans."""

import pytest
from pyspark.sql import functions as F

from reviewtide.plans import id_summary
from reviewtide.plans.id_summary import IdBloomFilter
from reviewtide.plans.rules import Rules
from reviewtide.sources.landing import stream_lines
from reviewtide.sources.store import Store
from reviewtide.streaming.complaints import IssueSpikes
from reviewtide.streaming.ingest import IngestJob
from tests.landed import write_landing_lines, line, make_post
from tests.support import measure_bytes_read, collect_sorted, make_numbered_reviews

HISTORY_SIZES = (100_000, 1_000_000)


@pytest.fixture(scope="module")
def stores(spark, tmp_path_factory) -> list[Store]:
    seeded_stores = [
        Store.setup(spark, str(tmp_path_factory.mktemp("store"))) for _ in HISTORY_SIZES
    ]
    for store, history_size in zip(seeded_stores, HISTORY_SIZES):
        store.reviews.replace(make_numbered_reviews(spark, history_size))
        store.keywords.replace(
            store.reviews.read().withColumn("keyword", F.lit("소음"))
        )
    return seeded_stores


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, tmp_path, monkeypatch
):
    for name, value in {
        "MIN_WORDS": 256,
        "WORDS_PER_SECTION": 256,
        "MAX_LOADS": 2,
    }.items():
        monkeypatch.setattr(id_summary, name, value)
    store = Store.setup(spark, str(tmp_path), buckets=2)
    writes = [
        ("reviews", 0, 300),
        ("keywords", 300, 350),
        ("reviews", 350, 400),
        ("reviews", 400, 3000),
    ]
    for name, start, end in writes:
        store.tables[name].append(make_numbered_reviews(spark, start, end))
        assert (
            IdBloomFilter(store)
            .possibly_stored(make_numbered_reviews(spark, end))
            .count()
            == end
        )
    assert (
        IdBloomFilter(store)
        .possibly_stored(make_numbered_reviews(spark, 3000, 23_000))
        .count()
        < 40
    )


def test_bytes_read_for_new_posts_do_not_scale_with_history_size(
    spark, stores, tmp_path
):
    def measure_second_batch_bytes(store: Store, history_size: int) -> int:
        landing = tmp_path / str(history_size)

        def run_ingest() -> None:
            IngestJob(store, Rules.default(spark)).start(
                stream_lines(spark, str(landing))
            ).awaitTermination()

        write_landing_lines(landing / "first", line(make_post("5"), make_post("first")))
        run_ingest()
        write_landing_lines(
            landing / "second", line(*(make_post(f"new {i}") for i in range(10)))
        )
        bytes_read = measure_bytes_read(spark, run_ingest)
        assert (
            store.reviews.read().count()
            == store.keywords.read().count()
            == history_size + 11
        )
        return bytes_read

    small_store_bytes, large_store_bytes = map(
        measure_second_batch_bytes, stores, HISTORY_SIZES
    )
    assert large_store_bytes < 1.5 * small_store_bytes


def test_small_issue_batch_avoids_full_reviews_scan(spark, stores, tmp_path):
    reviews = stores[-1].reviews.read()
    job = IssueSpikes(spark, str(tmp_path), reviews)
    keywords = make_numbered_reviews(spark, 2)
    bytes_read = measure_bytes_read(
        spark,
        lambda: job.commit(
            job.transform(keywords.withColumn("keyword", F.lit("소음"))), 0
        ),
    )
    assert collect_sorted(job.result().select("term", "latest")) == [("소음", 2)]
    assert (
        bytes_read
        < measure_bytes_read(spark, reviews.agg(F.max("review_id")).collect) / 10
    )
