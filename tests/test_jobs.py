"""Tests that write jobs are idempotent and recover to the same store state after an interruption."""

from datetime import date, datetime, timedelta, timezone

import pytest

from reviewtide.operators.reports import rating_trend
from reviewtide.plans import enrich, feeds
from reviewtide.plans.collect import collect_reviews, partition_responses_by_verdict
from reviewtide.plans.publish import report_bundle
from reviewtide.plans.refresh import full_refresh, incremental_refresh, utc_day
from reviewtide.plans.rollups import RatingRollup
from reviewtide.plans.rules import Rules
from reviewtide.schemas import INCOMING_REVIEWS, SEARCH_RESPONSES
from reviewtide.sources.landing import land_responses
from reviewtide.sources.outputs import VersionedOutput
from reviewtide.sources.snapshot import Snapshot
from reviewtide.sources.store import Store
from reviewtide.sources.tables import Table
from tests.faults import stopped_after
from tests.support import (
    collect_sorted,
    make_df,
    count_rows_on_disk,
    collect_store_state,
    collect_tuples,
)

RUN_TIME = datetime(2025, 1, 27, 9)


@pytest.fixture(scope="module")
def snapshot(spark, odd) -> Snapshot:
    return Snapshot(spark, odd)


@pytest.fixture(scope="module")
def jobs(spark, snapshot, tmp_path_factory) -> dict:
    landing = str(tmp_path_factory.mktemp("landing"))
    rules = Rules.from_snapshot(snapshot)
    land_responses(snapshot.read("search_responses"), landing)
    return {
        "full_refresh": lambda store: full_refresh(
            spark, landing, store.folder, RUN_TIME, rules
        ),
        "incremental_refresh": lambda store: incremental_refresh(
            spark, landing, store.folder, RUN_TIME, rules
        ),
        "append_products": lambda store: feeds.append_products(
            store, snapshot.read("incoming_products")
        ),
        "append_reviews": lambda store: feeds.append_reviews(
            store, snapshot.read("incoming_reviews")
        ),
        "upsert_reviews": lambda store: feeds.upsert_reviews(
            store, snapshot.read("incoming_reviews")
        ),
        "compact_keywords": enrich.compact_keywords,
    }


@pytest.mark.parametrize(
    ("job", "stops"),
    [
        ("full_refresh", [("products", 1), ("keywords", 1), ("reviews", 1)]),
        ("incremental_refresh", [("reviews", 1), ("keywords", 1)]),
        ("upsert_reviews", [("keywords", 1)]),
        ("append_products", []),
        ("append_reviews", []),
        ("compact_keywords", []),
    ],
)
def test_jobs_are_idempotent_and_recover_after_interruption(
    spark, snapshot, jobs, job, stops
):
    store = Store.working_copy(snapshot)
    initial_state = collect_store_state(store)
    jobs[job](store)
    expected_state = collect_store_state(store)
    assert expected_state != initial_state
    jobs[job](store)
    assert collect_store_state(store) == expected_state

    for failure_point in stops:
        store = Store.working_copy(snapshot)
        with stopped_after(*failure_point):
            jobs[job](store)
        jobs[job](Store(spark, store.folder))
        assert collect_store_state(store) == expected_state


def test_refresh_preserves_existing_keywords_and_assigns_higher_ids_to_new_rows(
    snapshot, jobs
):
    store = Store.working_copy(snapshot)
    initial_rows = set(collect_tuples(store.keywords.read()))
    jobs["incremental_refresh"](store)
    final_rows = collect_tuples(store.keywords.read())
    assert initial_rows < set(final_rows)
    assert len({row[0] for row in final_rows}) == len(final_rows)
    assert min(row[0] for row in set(final_rows) - initial_rows) > max(
        row[0] for row in initial_rows
    )
    assert store.reviews.read().filter("sentiment IS NULL").isEmpty()


def test_upsert_and_enrich_write_only_the_changed_review(spark, sample, tmp_path):
    store = Store.setup(spark, str(tmp_path))
    lexicon = Rules.default(spark).lexicon
    store.load(Snapshot(spark, sample))

    def count_rows_written(job, *args) -> list[int]:
        before = [
            count_rows_on_disk(tmp_path / name) for name in ("reviews", "keywords")
        ]
        job(store, *args)
        return [
            count_rows_on_disk(tmp_path / name) - count
            for name, count in zip(("reviews", "keywords"), before)
        ]

    pending_count = store.reviews.read().filter("sentiment IS NULL").count()
    assert count_rows_written(enrich.enrich_pending, lexicon)[0] == pending_count < 1000

    review_id = store.reviews.read().first().review_id
    update = {
        "delivery_id": 1,
        "received_at": RUN_TIME,
        "review_id": review_id,
        "review_text": "소음 고장",
    }
    assert count_rows_written(
        feeds.upsert_reviews, make_df(spark, "incoming_reviews", [update])
    ) == [1, 1]
    assert count_rows_written(enrich.enrich_pending, lexicon) == [1, 2]
    review_filter = f"review_id = '{review_id}'"
    assert collect_sorted(
        store.reviews.read().filter(review_filter).select("sentiment")
    ) == [("negative",)]
    assert collect_sorted(
        store.keywords.read().filter(review_filter).select("keyword")
    ) == [("고장",), ("소음",)]
    assert store.reviews.read().count() == 5000


def test_every_category_is_reported(spark, snapshot, caplog, tmp_path):
    targets = make_df(
        spark,
        "search_targets",
        [(f"query {rank}", rank, f"c{rank:03d}") for rank in range(300)],
    )
    collect_reviews(
        Store.working_copy(snapshot), str(tmp_path), targets, RUN_TIME.date()
    )
    categories = [*(f"c{rank:03d}" for rank in range(300)), None]
    assert caplog.messages == [
        f"collected: category={category}, parsed=0, inserted=0"
        for category in categories
    ]


def test_relabel_all_changes_only_sentiment(snapshot):
    store = Store.working_copy(snapshot)
    keywords_version = store.keywords.version()
    enrich.relabel_all(store, Rules.from_snapshot(snapshot).lexicon)
    assert collect_sorted(store.reviews.read().drop("sentiment")) == collect_sorted(
        snapshot.read("reviews").drop("sentiment")
    )
    assert store.keywords.version() == keywords_version


def test_responses_are_quarantined_with_raw_body(spark, snapshot, tmp_path):
    responses, targets = snapshot.tables("search_responses", "search_targets")
    partition_responses_by_verdict(responses, targets, str(tmp_path))
    folder = VersionedOutput(spark, str(tmp_path)).path()
    accepted, quarantined = (
        spark.read.parquet(f"{folder}/verdict={name}")
        for name in ("accepted", "quarantined")
    )
    assert {row.status for row in accepted.collect()} == {"ok", "empty_page"}
    assert {row.status for row in quarantined.collect()} == {
        "no_body",
        "bad_json",
        "no_items",
        "unknown_query",
    }
    assert collect_sorted(
        accepted.union(quarantined).select(*SEARCH_RESPONSES.names)
    ) == collect_sorted(responses.distinct())


def test_deliveries_without_an_id_are_quarantined_once_as_received(
    spark, snapshot, tmp_path
):
    deliveries = snapshot.read("incoming_reviews")
    for _ in range(2):
        feeds.validate_deliveries(deliveries, str(tmp_path))
    expected = collect_sorted(
        deliveries.filter("coalesce(review_id, '') = ''").distinct()
    )
    assert (
        expected
        and collect_sorted(Table(spark, str(tmp_path), INCOMING_REVIEWS).read())
        == expected
    )


def test_republished_bundle_replaces_previous_version_and_preserves_row_order(
    spark, snapshot, tmp_path
):
    store = Store.working_copy(snapshot)
    first, second = (
        report_bundle(spark, store.folder, str(tmp_path)) for _ in range(2)
    )
    assert [collect_sorted(df) for df in first.values()] == [
        collect_sorted(df) for df in second.values()
    ]
    assert all(
        len(VersionedOutput(spark, str(tmp_path / name)).superseded()) == 1
        for name in second
    )
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "rating_trend" / "current"))
    ) == collect_sorted(second["rating_trend"])
    file_order_df = second["rating_trend"].orderBy(
        "_metadata.file_name", "_metadata.row_index"
    )
    assert collect_tuples(file_order_df) == collect_tuples(
        rating_trend(*snapshot.tables("reviews", "products"))
    )


def test_rating_rollup_merges_each_batch_exactly_once_in_any_order(
    spark, snapshot, tmp_path
):
    reviews, products = snapshot.tables("reviews", "products")
    batches = {
        1: reviews.filter("review_id < '8'"),
        2: reviews.filter("review_id >= '8'"),
    }
    merged = [
        RatingRollup(spark, str(tmp_path)).merge(batch_id, batches[batch_id], products)
        for batch_id in (2, 1, 2)
    ]
    assert merged == [True, True, False]
    trend = RatingRollup(spark, str(tmp_path)).trend()
    assert collect_tuples(trend.drop("last_batch")) == collect_tuples(
        rating_trend(reviews, products)
    )


def test_utc_day_converts_run_time_to_utc_date():
    assert utc_day(
        datetime(2025, 1, 27, 8, tzinfo=timezone(timedelta(hours=9)))
    ) == date(2025, 1, 26)
    assert utc_day(datetime(2025, 1, 27, 8)) == date(2025, 1, 27)
