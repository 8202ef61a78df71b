"""Test ingestion from corrupt landing files, using synthetic posts and malformed lines."""

import pytest

from reviewtide.cli import main
from reviewtide.operators.ledger import ledger_entries
from reviewtide.plans.collect import collect_with_ledger
from reviewtide.sources.landing import read_lines
from reviewtide.sources.store import Store
from tests.faults import stopped_after
from tests.landed import (
    BROKEN_LINES,
    INVALID_LINES,
    BASE_LINE,
    MONDAY,
    QUERY,
    TUESDAY,
    WEDNESDAY,
    write_landing_lines,
    line,
    make_post,
)
from tests.support import collect_sorted, make_df, sort_rows, physical_plan


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store.setup(spark, str(tmp_path / "store"))


@pytest.fixture
def collect(spark, store, tmp_path):
    targets = make_df(spark, "search_targets", [(QUERY, 1, "건조기")])
    return lambda landing: collect_sorted(
        collect_with_ledger(
            store, str(landing), targets, MONDAY, str(tmp_path / "output")
        )
    )


def test_corrupt_lines_are_quarantined_verbatim_without_losing_valid_lines(
    spark, collect, tmp_path
):
    partition_dir = tmp_path / "landing" / f"fetch_day={MONDAY}"
    write_landing_lines(
        partition_dir,
        line(make_post("a")),
        *BROKEN_LINES,
        line(make_post("b")),
        *INVALID_LINES,
        line(body=None),
        line(body={"a": [1]}),
    )
    assert collect(partition_dir.parent) == [
        (MONDAY, len(BROKEN_LINES), len(INVALID_LINES), 4, 0, 0, 0, 0, 2)
    ]
    quarantined_df = spark.read.parquet(
        str(tmp_path / "output" / "unreadable_lines" / "current")
    )
    expected = [
        (raw.hex(), reason)
        for reason, lines in (("broken", BROKEN_LINES), ("invalid", INVALID_LINES))
        for raw in lines
    ]
    assert collect_sorted(
        quarantined_df.selectExpr("lower(hex(line))", "reason")
    ) == sort_rows(expected)
    assert collect_sorted(quarantined_df.select("file").distinct()) == [
        (f"file:{partition_dir}/part.json",)
    ]


def test_each_item_is_counted_once_and_rerun_inserts_nothing(store, collect, tmp_path):
    collect(write_landing_lines(tmp_path / "earlier", line(make_post("old", "처음"))))
    landing = tmp_path / "landing"
    page = line(
        5,
        make_post("old", "수정"),
        make_post("old", "<b></b>"),
        make_post("new", "월요일"),
    )
    write_landing_lines(
        landing / f"fetch_day={MONDAY}",
        page,
        page,
        line(make_post("old"), make_post("other", ""), search_query="no target"),
    )
    write_landing_lines(
        landing / f"fetch_day={TUESDAY}",
        line(make_post("new"), make_post("other", "화요일"), day=TUESDAY),
    )
    write_landing_lines(landing / f"fetch_day={WEDNESDAY}", BROKEN_LINES[0])
    corrupt_only_row = (WEDNESDAY, 1, 0, 0, 0, 0, 0, 0, 0)

    assert collect(landing) == [
        (MONDAY, 0, 0, 3, 2, 2, 2, 1, 1),
        (TUESDAY, 0, 0, 1, 0, 0, 0, 1, 1),
        corrupt_only_row,
    ]
    assert collect(landing) == [
        (MONDAY, 0, 0, 3, 2, 2, 4, 0, 0),
        (TUESDAY, 0, 0, 1, 0, 0, 2, 0, 0),
        corrupt_only_row,
    ]
    assert collect_sorted(store.reviews.read().select("review_text")) == [
        ("월요일",),
        ("처음",),
        ("화요일",),
    ]


def test_ledger_is_published_before_reviews_are_committed(spark, collect, tmp_path):
    with stopped_after("reviews"):
        collect(write_landing_lines(tmp_path / "landing", line(make_post("a"))))
    ledger_df = spark.read.parquet(
        str(tmp_path / "output" / "landing_ledger" / "current")
    )
    assert collect_sorted(ledger_df) == [(MONDAY, 0, 0, 1, 0, 0, 0, 0, 1)]


def test_lines_and_bodies_are_each_parsed_in_one_operator(spark, tmp_path):
    lines = read_lines(spark, write_landing_lines(tmp_path / "landing", BASE_LINE))
    plan = physical_plan(
        ledger_entries(lines, make_df(spark, "search_targets", [(QUERY, 1, "건조기")]))
    )
    assert (
        sum("end_marker" in op for op in plan.splitlines()) == 2
        and plan.count("FileScan") == 1
    )


def test_collect_command_includes_unpartitioned_files_in_ledger(
    spark, tmp_path, caplog
):
    landing = write_landing_lines(
        tmp_path / "landing", line(make_post("a")), BROKEN_LINES[0]
    )
    main(["collect", "--landing", landing, "--store", str(tmp_path / "store")])
    assert (
        "ledger: fetch_day=None, broken_lines=1, invalid_lines=0, read_lines=0"
        in caplog.text
    )
    assert (
        "ledger: fetch_day=2025-01-20, broken_lines=0, invalid_lines=0, read_lines=1"
        in caplog.text
    )


@pytest.mark.parametrize(
    "command", ["refresh", "update", "ingest", "collect", "backfill"]
)
def test_all_jobs_handle_corrupt_files_consistently_and_record_failures_once(
    spark, tmp_path, command
):
    corrupt_lines = [
        *BROKEN_LINES,
        *INVALID_LINES,
        BASE_LINE.replace(b'"fetched_at"', b"'fetched_at'"),
        BROKEN_LINES[0],
    ]
    failed_responses = [
        line(page_start=start, body=body)
        for start, body in ((2, None), (3, "<html>"), (3, "<html>"), (4, "{}"))
    ]
    unmatched_response = line(search_query="no target", body=None)
    landing = write_landing_lines(
        tmp_path / "landing",
        *corrupt_lines,
        line(make_post("a", "읽힘")),
        *failed_responses,
        unmatched_response,
    )
    for name in (command, "update"):
        main([name, "--landing", landing, "--store", str(tmp_path / "store")])
        store = Store(spark, str(tmp_path / "store"))
        assert collect_sorted(store.reviews.read().select("review_text")) == [("읽힘",)]
        quarantined_df = store.unreadable_lines.read().selectExpr(
            "file", "lower(hex(line))"
        )
        assert collect_sorted(quarantined_df) == sort_rows(
            (f"file:{landing}/part.json", raw.hex()) for raw in corrupt_lines
        )
        failures_df = store.failed_responses.read().select(
            "run_day", "search_query", "reason", "body"
        )
        expected_failures = [
            ("bad_json", "<html>"),
            ("no_body", None),
            ("no_items", "{}"),
        ]
        assert collect_sorted(failures_df) == [
            (MONDAY, QUERY, *failure) for failure in expected_failures
        ]
