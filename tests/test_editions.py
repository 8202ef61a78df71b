"""Tests for versioned exports behind a catalog view, change capture between versions, and weekly backfill history."""

from datetime import date, timedelta
from unittest.mock import patch

import pytest

from reviewtide.cli import main
from reviewtide.plans.backfill import backfill
from reviewtide.plans.publish import REVIEW_CHANGES, republish_reviews
from reviewtide.plans.rules import Rules
from reviewtide.sources.csv_export import CsvOutput, write_csv
from reviewtide.sources.outputs import VersionedOutput
from reviewtide.sources.scratch import ScratchFolder, scratch_scope
from reviewtide.sources.store import Store
from tests.faults import stopped_after
from tests.landed import (
    BROKEN_LINES,
    MONDAY,
    TUESDAY,
    write_landing_lines,
    line,
    make_post,
)
from tests.support import (
    collect_sorted,
    make_df,
    make_numbered_reviews,
    collect_store_state,
    collect_tuples,
)


@pytest.fixture
def database(spark):
    """Yield the name of a database that is created on first publish, and drop it on teardown."""
    yield "dashboard"
    spark.sql("DROP DATABASE dashboard CASCADE")


def test_view_returns_latest_complete_version_without_symlinks(
    spark, database, tmp_path
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.cluster.link./shared", f"file://{tmp_path}"
    )
    folder = "viewfs://cluster/shared/export"
    view_name = f"{database}.numbers"
    reader = spark.newSession()
    first_export = write_csv(spark.range(3), folder, name=view_name)
    assert collect_sorted(reader.table(view_name)) == [(0,), (1,), (2,)]

    write_csv(
        spark.range(7, 8).selectExpr("id", "'a,\"b\"\\n' AS note"),
        folder,
        name=view_name,
    )
    CsvOutput(spark, folder, view_name).stage(spark.range(100))
    with pytest.raises(Exception, match="lost"):
        write_csv(
            spark.range(3).selectExpr("if(id = 2, raise_error('lost'), id) AS id"),
            folder,
            name=view_name,
        )
    assert (
        collect_sorted(reader.table(view_name)) == [(7, 'a,"b"\n')]
        and first_export.rows.count() == 3
    )
    assert (
        not any(path.is_symlink() for path in tmp_path.rglob("*"))
        and len(spark.catalog.listTables(database)) == 2
    )

    spark.sql(f"DROP VIEW {view_name}")
    assert (
        collect_sorted(CsvOutput(spark, folder, view_name).latest())
        == collect_sorted(reader.table(view_name))
        == [(7, 'a,"b"\n')]
    )

    store = Store.setup(spark, "viewfs://cluster/shared/store", buckets=2)
    store.reviews.append(make_numbered_reviews(spark, 5))
    assert Store(spark, store.folder).reviews.read().count() == 5


def test_scratch_cleanup_drops_catalog_entries(spark, database):
    with scratch_scope():
        folder = ScratchFolder(spark) / "it's [1] ${x}"
        write_csv(spark.range(2), folder, name=f"{database}.trial")
        assert spark.table(f"{database}.trial").count() == 2
    assert spark.catalog.listTables(database) == []


def test_republish_captures_changes_between_versions_after_failed_publish(
    spark, at_scale, database, tmp_path
):
    def republish(reviews: list[tuple], product_ids: str) -> list[tuple]:
        rows = [
            dict(zip(("review_id", "product_id", "star_rating", "sentiment"), row))
            for row in reviews
        ]
        tables = make_df(spark, "reviews", rows), make_df(
            spark, "products", [{"product_id": key} for key in product_ids]
        )
        return [
            row[:5]
            for row in collect_sorted(
                republish_reviews(*tables, str(tmp_path), database)
            )
        ]

    def get_exported_ids() -> list:
        return [
            row[0]
            for row in collect_sorted(spark.table(f"{database}.export_reviews_csv"))
        ]

    initial_rows = [
        ("edit", "p", 1, None),
        ("gone", "p", 1, None),
        ("same", "p", None, ""),
        ("", "q", 2, None),
    ]
    updated_rows = [
        ("edit", "p", None, "neutral"),
        ("same", "p", None, None),
        ("", "q", 2, None),
        ("add", "q", 3, None),
    ]
    assert [row[:2] for row in republish(initial_rows, "p")] == [
        ("edit", "new"),
        ("gone", "new"),
        ("same", "new"),
    ]

    with patch.object(
        CsvOutput, "publish", side_effect=RuntimeError("stopped")
    ), pytest.raises(RuntimeError):
        republish(updated_rows, "pq")
    assert get_exported_ids() == ["edit", "gone", "same"]
    assert republish(updated_rows, "pq") == [
        ("add", "new", "", 3, None),
        ("edit", "updated", "star_rating,sentiment", None, "neutral"),
        ("gone", "removed", "", None, None),
        (None, "adopted", "", 2, None),
    ]
    assert get_exported_ids() == ["add", "edit", "same", None]
    assert (
        spark.read.parquet(
            VersionedOutput(spark, f"{tmp_path}/{REVIEW_CHANGES}").path()
        ).count()
        == 4
    )


def test_backfill_records_weekly_summaries_and_is_resumable_and_idempotent(
    spark, tmp_path
):
    archive = tmp_path / "archive"
    store = Store.setup(spark, str(tmp_path / "store"), 2)
    rules = Rules.default(spark)
    second_week, third_week = (MONDAY + timedelta(weeks=weeks) for weeks in (1, 2))
    write_landing_lines(
        archive,
        *[
            line(
                make_post("a", "고장 소음 필터 필터"),
                make_post("b", "소음 모터"),
                make_post("c", "만족"),
            )
        ]
        * 2,
        line(
            make_post("a", "만족"),
            make_post("d", "환불 필터"),
            make_post("e", "환불"),
            make_post("f", "환불"),
            day=TUESDAY,
        ),
        line(day=third_week, body="<html>"),
        line(make_post("g"), day=date(2025, 3, 3), search_query="no target"),
        BROKEN_LINES[0],
    )
    with stopped_after("keywords"):
        backfill(store, str(archive), rules, MONDAY)
    assert collect_tuples(backfill(store, str(archive), rules, MONDAY)) == [
        (MONDAY, 1, 0, 3, 3, 1, 2, 0, "소음,고장,모터"),
        (second_week, 1, 0, 3, 6, 1, 5, 0, "환불,소음,필터"),
        (third_week, 1, 1, 0, 6, 1, 5, 0, "환불,소음,필터"),
    ]
    final_state = collect_store_state(store)
    history_version = store.run_history.version()
    backfill(store, str(archive), rules, MONDAY)
    assert (
        collect_store_state(store) == final_state
        and store.run_history.version() == history_version
    )
    assert collect_sorted(
        store.failed_responses.read().select("run_day", "reason")
    ) == [(third_week, "bad_json")]
    assert store.unreadable_lines.read().count() == 1


def test_cli_lookup_and_republish(spark, odd, database, tmp_path, caplog):
    store_args = ["--store", str(tmp_path / "store")]
    main(["setup", *store_args, "--load", odd, "--buckets", "2", "--period", "year"])
    main(["republish", *store_args, "--database", database])
    exported_df = spark.table(f"{database}.export_reviews_csv")
    assert (
        f"export changes: change_type=new, count={exported_df.count()}" in caplog.text
    )

    review_id = exported_df.agg({"review_id": "max"}).first()[0]
    main(
        [
            "lookup",
            *store_args,
            "--ids",
            review_id,
            "unknown",
            "--output",
            str(tmp_path),
        ]
    )
    lookup_df = spark.read.parquet(f"{tmp_path}/review_lookup/current").select(
        "found", "review_id"
    )
    assert collect_sorted(lookup_df) == [(False, "unknown"), (True, review_id)]
