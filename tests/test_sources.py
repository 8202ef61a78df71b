"""Tests for tables, snapshots, scratch directories and CSV exports."""

import csv
import json
from pathlib import Path
from unittest.mock import Mock, patch
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from reviewtide.schemas import REVIEWS, literal_table
from reviewtide.sources.csv_export import write_csv
from reviewtide.sources.files import Folder
from reviewtide.sources.layouts import TableLayout
from reviewtide.sources.outputs import VersionedOutput
from reviewtide.sources.scratch import ScratchFolder, materialize, scratch_scope
from reviewtide.sources.snapshot import Snapshot
from reviewtide.sources.store import Store
from reviewtide.sources.tables import Table
from tests.support import collect_sorted, sort_rows, physical_plan, count_rows_on_disk


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "주간 [1] *"), "id long")


@pytest.fixture
def keyed(spark, tmp_path) -> Table:
    return Table(
        spark,
        str(tmp_path / "keyed [1]"),
        "id long, state string",
        TableLayout("id", buckets=2),
    )


def make_state_df(spark, state: str, *keys: int):
    return literal_table(spark, "id long, state string", [(key, state) for key in keys])


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def to_local_path(path: str) -> Path:
    return Path(urlparse(path).path)


def test_appends_accumulate_and_replace_supersedes_them(spark, table):
    assert ids(table.read()) == []
    table.append(spark.range(2))
    version = table.version()
    assert (
        ids(table.append(spark.range(2, 4))) == ids(table.read(after=version)) == [2, 3]
    )

    previous_df = table.read()
    previous_paths = table.paths()
    table.replace(table.read().filter("id > 2"))
    assert ids(table.read()) == [3]
    assert ids(previous_df) == [0, 1, 2, 3]
    assert table.superseded() == previous_paths


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.append(spark.range(2))
    with pytest.raises(Exception, match="lost"):
        write(
            table,
            spark.range(10, 20, numPartitions=2).selectExpr(
                "if(id = 19, raise_error('lost'), id) AS id"
            ),
            7,
        )
    assert ids(table.read()) == [0, 1] and not table.has_batch(7)
    table.append(spark.range(2, 3), batch=7)
    assert (
        ids(table.read()) == [0, 1, 2] and table.has_batch(7) and not table.has_batch(0)
    )


def test_staged_write_is_not_visible_until_committed(spark, table):
    table.append(spark.range(2))
    staged = table.draft(spark.range(5).withColumn("note", F.lit("x")))
    assert (
        ids(table.read()) == [0, 1]
        and staged.rows.columns == ["id"]
        and table.superseded() == []
    )
    assert collect_sorted(table.replace([staged])) == [(key,) for key in range(5)]


def test_update_writes_only_changed_rows(spark, keyed):
    def mark_done(df):
        return df.withColumn("state", F.lit("done"))

    keyed.replace(make_state_df(spark, "old", 1, 2, 3))
    keyed.append(make_state_df(spark, "new", 4, 5))
    keyed.prepare_update(F.col("state") == "new", mark_done)()
    assert len(keyed.paths()) == 2 and "Join" not in physical_plan(keyed.read())

    row_count_before = count_rows_on_disk(keyed.folder.path)
    keyed.prepare_update(F.col("id") == 2, mark_done)()
    assert count_rows_on_disk(keyed.folder.path) == row_count_before + 1
    assert collect_sorted(keyed.read()) == [
        (1, "old"),
        (2, "done"),
        (3, "old"),
        (4, "done"),
        (5, "done"),
    ]

    version = keyed.version()
    keyed.prepare_update(F.col("state") == "new", mark_done)()
    assert keyed.version() == version


def test_upserts_and_deletes_apply_in_order_after_link_move_and_compaction(
    spark, keyed, tmp_path
):
    keyed.replace(make_state_df(spark, "base", 1, 2, 2, 3, 4))
    keyed.upsert(make_state_df(spark, "first edit", 1, 5))
    keyed.withdraw(make_state_df(spark, "", 2, 3, 5))
    keyed.append(make_state_df(spark, "again", 3))
    keyed.upsert(make_state_df(spark, "second edit", 1))
    expected = [(1, "second edit"), (3, "again"), (4, "base")]
    clone = Table(spark, str(tmp_path / "copy"), keyed.schema, keyed.layout)
    clone.link(keyed)
    assert collect_sorted(keyed.read()) == collect_sorted(clone.read()) == expected

    moved = Table(
        spark,
        str(to_local_path(keyed.folder.path).rename(tmp_path / "moved")),
        keyed.schema,
        keyed.layout,
    )
    assert collect_sorted(moved.read()) == expected
    moved.compact()
    assert (
        collect_sorted(moved.read()) == expected
        and len(moved.paths()) == 1
        and "Join" not in physical_plan(moved.read())
    )


def test_file_operations_per_batch_do_not_grow_with_commit_log(spark, tmp_path):
    def count_existence_checks(num_commits: int) -> int:
        log_dir = tmp_path / str(num_commits) / "_commits"
        log_dir.mkdir(parents=True)
        for version in range(1, num_commits + 1):
            (log_dir / f"{version:08d}.json").write_text(
                json.dumps({"parts": [], "batches": [[1, version]], "last_id": 0})
            )
        table = Table(spark, str(log_dir.parent), "id long")
        assert table.version() == num_commits
        with (
            patch.object(
                Folder, "names", side_effect=AssertionError("the folder was listed")
            ),
            patch.object(
                Folder, "has", autospec=True, side_effect=Folder.has
            ) as exists_spy,
        ):
            assert table.has_batch(1) and not table.has_batch(num_commits + 1)
            table.append(spark.range(1), num_commits + 1)
            table.compact(beyond=32)
            assert ids(table.read()) == [0]
            return exists_spy.call_count

    assert count_existence_checks(100) == count_existence_checks(10_000) < 10


def test_compaction_limits_directory_count_and_preserves_batch_ids_and_metadata(
    spark, table
):
    for batch_id in range(8):
        table.append(spark.range(batch_id, batch_id + 1), batch_id, latest=batch_id)
        table.compact(beyond=3)
        assert len(table.paths()) <= 3 and table.notes() == {"latest": batch_id}
    assert ids(table.read()) == list(range(8)) and table.has_batch(1)


def test_setup_and_load_are_idempotent(spark, odd, tmp_path):
    snapshot = Snapshot(spark, odd)
    store = Store.setup(spark, str(tmp_path))
    assert store.reviews.read().schema == REVIEWS and store.reviews.read().isEmpty()
    for _ in range(2):
        Store.setup(spark, str(tmp_path)).load(snapshot)
    for name in Store.TABLE_NAMES:
        assert collect_sorted(
            Snapshot(spark, str(tmp_path)).read(name)
        ) == collect_sorted(snapshot.read(name))


def test_working_copy_does_not_modify_source(spark, odd):
    original_files = {path: path.read_bytes() for path in Path(odd).iterdir()}
    store = Store.working_copy(Snapshot(spark, odd))
    store.reviews.append(store.reviews.read())
    copy_of_copy = Store.working_copy(Snapshot(spark, store.folder))
    assert (
        copy_of_copy.reviews.read().count()
        == 2 * Snapshot(spark, odd).read("reviews").count()
    )
    assert {path: path.read_bytes() for path in Path(odd).iterdir()} == original_files


def test_missing_table_or_store_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="reviews"):
        Snapshot(spark, str(tmp_path)).read("reviews")
    with pytest.raises(FileNotFoundError, match="no store"):
        Store.open(spark, str(tmp_path))


def test_scratch_scope_cleans_up_only_its_own_directories(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_dir = ScratchFolder(spark)
        inner_dir.create()
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
        assert (
            to_local_path(inner_dir.path).parent == to_local_path(checkpoint_dir)
            and to_local_path(inner_dir.path).exists()
        )
    assert not to_local_path(inner_dir.path).exists()
    assert ids(outer_df) == [0, 1, 2]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ScratchFolder(mock_spark)


def test_csv_round_trips_special_values_with_spark_and_stdlib_readers(spark, tmp_path):
    names = [
        "가온",
        " 여백 ",
        "a,b",
        '12" "슬림"',
        "본체\\",
        '\\"',
        "두\n줄",
        "두\r\n줄",
        "\r",
        "#1",
        "\ufeff앞",
        "NULL",
        "",
        None,
    ]
    df = literal_table(
        spark,
        "name string, number long",
        [(name, number) for number, name in enumerate(names)],
    )
    export = write_csv(df.repartition(3), str(tmp_path))
    assert export.row_count == len(names)
    assert collect_sorted(export.rows) == sort_rows(
        (name or None, number) for number, name in enumerate(names)
    )

    records = []
    for file in to_local_path(export.path).glob("*.csv"):
        assert file.read_bytes().startswith(b"\xef\xbb\xbfname,number\n")
        with file.open(encoding="utf-8-sig", newline="") as handle:
            records += list(csv.reader(handle))[1:]
    assert sorted(records) == sorted(
        [name or "", str(number)] for number, name in enumerate(names)
    )


def test_new_export_supersedes_previous_version(spark, tmp_path):
    previous_export = write_csv(spark.range(5), str(tmp_path))
    export = write_csv(spark.range(2), str(tmp_path), byte_order_mark=False)
    assert (tmp_path / "LATEST").read_text() == export.path
    assert (
        ids(export.rows)
        == ids(spark.read.csv(str(tmp_path / "current"), "id long", header=True))
        == [0, 1]
    )
    assert VersionedOutput(spark, str(tmp_path)).superseded() == [previous_export.path]
    assert all(
        file.read_bytes().startswith(b"id\n")
        for file in to_local_path(export.path).glob("*.csv")
    )


@pytest.mark.parametrize("is_local", [True, False])
def test_failed_export_keeps_pointer_at_last_successful_version(
    spark, tmp_path, is_local
):
    with patch.object(Folder, "is_local", is_local):
        _, last_successful = (
            write_csv(spark.range(row_count), str(tmp_path)) for row_count in (5, 2)
        )
        with pytest.raises(Exception, match="lost"):
            write_csv(
                spark.range(3).selectExpr("if(id = 2, raise_error('lost'), id) AS id"),
                str(tmp_path),
            )
    assert VersionedOutput(spark, str(tmp_path)).path() == last_successful.path
