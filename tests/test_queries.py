"""Test every query that can be expressed in SQL against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reviewtide.queries.index import all_queries
from reviewtide.queries.statements import load_reference_queries
from reviewtide.schemas import TABLES
from reviewtide.session import settings
from reviewtide.sources.scratch import scratch_scope
from reviewtide.sources.snapshot import Snapshot
from reviewtide.sources.store import Store
from tests.support import LARGE_SCALE_CONF, assert_same_rows, run_sql, collect_tuples

QUERIES = all_queries()
STATEMENTS = {
    name: statement
    for name, statement in load_reference_queries().items()
    if name in QUERIES
}
ORDERED_QUERIES = {
    "rating_trend",
    "brand_sentiment",
    "top_negative_keywords",
    "weekly_collection",
    "issue_spikes",
}
EDGE_CASE_CONF = LARGE_SCALE_CONF | {
    "spark.sql.session.timeZone": "America/Los_Angeles"
}
EMPTY_INPUT_ROW_COUNTS = {
    "full_refresh": 1,
    "ingest_counts": 1,
    "run_summary": 1,
    "rating_label_agreement": 3,
    "report_bundle": 7,
    "store_integrity_audit": 9,
    "store_setup": 18,
}


@pytest.fixture(scope="module")
def odd_store(spark, odd, tmp_path_factory) -> str:
    """Load the edge-case rows into a store, upsert some reviews unchanged and symlink the remaining tables."""
    folder = tmp_path_factory.mktemp("odd_store")
    store = Store.setup(spark, str(folder))
    store.load(Snapshot(spark, odd))
    store.reviews.upsert(store.reviews.read().filter("review_id < '8'"))
    for name in TABLES.keys() - store.tables.keys():
        (folder / f"{name}.parquet").symlink_to(f"{odd}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folders(small_sample, odd, odd_store, empty) -> dict[str, str]:
    return {"sample": small_sample, "odd": odd, "odd_store": odd_store, "empty": empty}


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Run the selected cases concurrently in separate Spark sessions, since a single query leaves most cores idle."""

    def run_query(name: str, snapshot: str) -> tuple[dict[str, str], list[tuple]]:
        session = spark.newSession()
        with settings(
            session, EDGE_CASE_CONF if snapshot.startswith("odd") else {}
        ), scratch_scope():
            result = QUERIES[name](session, folders[snapshot])
            return dict(result.dtypes), collect_tuples(result)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["snapshot"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("snapshot", ["sample", "odd"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(runs, folders, name, snapshot):
    dtypes, rows = runs[name, snapshot].result()
    expected_columns, expected_rows = run_sql(folders[snapshot], STATEMENTS[name])
    assert list(dtypes) == expected_columns
    assert_same_rows(rows, expected_rows, ordered=name in ORDERED_QUERIES)


@pytest.mark.parametrize("snapshot", ["odd_store"])
@pytest.mark.parametrize(
    "name", [name for name, statement in STATEMENTS.items() if " keywords" in statement]
)
def test_query_matches_reference_sql_on_bucketed_store(runs, folders, name, snapshot):
    assert_same_rows(
        runs[name, snapshot].result()[1],
        run_sql(folders["odd"], STATEMENTS[name])[1],
        name in ORDERED_QUERIES,
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_reference_sql_returns_rows_for_at_least_one_snapshot(folders, name):
    assert any(
        run_sql(folders[snapshot], STATEMENTS[name])[1]
        for snapshot in ("odd", "sample")
    )


@pytest.mark.parametrize("snapshot", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input(runs, name, snapshot):
    dtypes, rows = runs[name, snapshot].result()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    assert all(
        value == 0
        for row in rows
        for value, dtype in zip(row, dtypes.values())
        if dtype == "bigint"
    )
