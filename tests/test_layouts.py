"""Test the store's bucketing, sorting and partitioning by checking query plans, input files and bytes read."""

import hashlib
import json
import re
from datetime import date, datetime
from itertools import takewhile
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reviewtide.operators.probes import MAX_PUSHDOWN_KEYS, KeyProbe
from reviewtide.operators.responses import find_existing_ids
from reviewtide.operators.review_lookup import look_up_reviews
from reviewtide.plans import enrich, feeds, publish
from reviewtide.queries.reports import weekly_intake
from reviewtide.schemas import literal_table
from reviewtide.session import settings
from reviewtide.sizing import is_bucketed_by
from reviewtide.sources.layouts import BucketedFiles
from reviewtide.sources.outputs import VersionedOutput
from reviewtide.sources.snapshot import Snapshot
from reviewtide.sources.store import Store
from tests.support import (
    measure_bytes_read,
    collect_sorted,
    make_df,
    make_numbered_reviews,
    physical_plan,
    count_rows_on_disk,
    get_hash_shuffles,
    collect_store_state,
)

LARGE_ROW_COUNT = 1_000_000


def id_of(number: int) -> str:
    return hashlib.md5(str(number).encode()).hexdigest()[:16]


def make_review_ids_df(spark, ids):
    return literal_table(spark, "review_id string", [(key,) for key in ids])


def column_bytes(table, *columns: str) -> int:
    footers = (
        pq.read_metadata(file)
        for file in Path(table.folder.path.removeprefix("file:")).rglob("*.parquet")
    )
    chunks = (
        chunk
        for footer in footers
        for group in footer.to_dict()["row_groups"]
        for chunk in group["columns"]
    )
    return sum(
        chunk["total_compressed_size"]
        for chunk in chunks
        if chunk["path_in_schema"] in columns
    )


def get_operators_above_scans(plan: str, column: str) -> list[list[str]]:
    """Return the ancestor operator names, from the bottom up, of each file scan that reads the column."""
    paths, ancestors = [], []
    for indent, name, details in re.findall(
        r"(?m)^([ :+-]*)(?:\*\(\d+\) )?(\w+)(.*)", plan
    ):
        ancestors = [ancestor for ancestor in ancestors if ancestor[0] < len(indent)]
        if name == "FileScan" and re.match(rf"[^\]]*[\[,]{column}#", details):
            paths.append([op for _, op in reversed(ancestors)])
        ancestors.append((len(indent), name))
    return paths


def is_joined_without_shuffle(plan: str, column: str) -> bool:
    paths = [
        path
        for path in get_operators_above_scans(plan, column)
        if any("Join" in op for op in path)
    ]
    return bool(paths) and all(
        "Exchange" not in takewhile(lambda op: "Join" not in op, path) for path in paths
    )


@pytest.fixture(scope="module")
def loaded(spark, small_sample, tmp_path_factory) -> Store:
    store = Store.setup(spark, str(tmp_path_factory.mktemp("loaded")), buckets=3)
    store.load(Snapshot(spark, small_sample))
    return store


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory) -> Store:
    store = Store.setup(spark, str(tmp_path_factory.mktemp("large")), buckets=200)
    store.reviews.replace(make_numbered_reviews(spark, LARGE_ROW_COUNT))
    store.keywords.replace(store.reviews.read().withColumn("keyword", F.lit("소음")))
    return store


@pytest.mark.parametrize("is_edited", [False, True])
def test_report_bundle_joins_keywords_to_reviews_without_shuffle(
    spark, at_scale, loaded, odd, tmp_path, is_edited
):
    store = Store.working_copy(Snapshot(spark, loaded.folder))
    staged_dfs = {}
    original_stage = VersionedOutput.stage
    if is_edited:
        store.reviews.upsert(store.reviews.read().filter("review_id < '1'"))
        store.keywords.withdraw(store.reviews.read().filter("review_id < '1'"))
        feeds.append_reviews(store, Snapshot(spark, odd).read("incoming_reviews"))

    def stage_spy(output: VersionedOutput, writer) -> str:
        staged_dfs[Path(output.folder.path).name] = writer._df
        return original_stage(output, writer)

    with patch.object(VersionedOutput, "stage", stage_spy):
        publish.report_bundle(spark, store.folder, str(tmp_path))
    plans = {name: physical_plan(df) for name, df in staged_dfs.items()}
    for name, review_column in (
        ("top_negative_keywords", "sentiment"),
        ("issue_spikes", "review_date"),
    ):
        assert is_joined_without_shuffle(
            plans[name], "keyword"
        ) and is_joined_without_shuffle(plans[name], review_column)
        assert "hashpartitioning(review_id" not in plans[name]
    [keyword_operators] = get_operators_above_scans(
        plans[publish.KEYWORDS_EXPORT], "keyword"
    )
    assert "SortMergeJoin" in keyword_operators and "Exchange" not in keyword_operators
    assert "hashpartitioning(product_id" in plans[publish.KEYWORDS_EXPORT]


def test_append_keywords_writes_rows_once_without_shuffle(spark, at_scale, loaded):
    store = Store.working_copy(Snapshot(spark, loaded.folder))
    plans = []
    original_write = BucketedFiles.write

    def write_spy(files: BucketedFiles, df, path: str) -> None:
        with settings(
            spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
        ):
            plans.append(physical_plan(df))
        original_write(files, df, path)

    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    count_before = count_rows_on_disk(checkpoint_dir)
    with patch.object(BucketedFiles, "write", write_spy):
        appended_df = enrich.append_keywords(store)
    assert "Exchange" not in plans[0] and len(appended_df.inputFiles()) == store.buckets
    assert count_rows_on_disk(checkpoint_dir) - count_before == appended_df.count() > 0


def test_keyword_ids_increase_without_scan_and_fail_on_overflow(spark, tmp_path):
    store = Store.setup(spark, str(tmp_path))
    reviews = make_numbered_reviews(spark, 100)
    store.keywords.append(make_df(spark, "keywords", [{"id": 7}]))
    first = enrich.store_keywords(store, reviews.withColumn("keyword", F.lit("a")))
    assert enrich.store_keywords(store, first).isEmpty()
    last_id = Store(spark, store.folder).keywords.notes()["last_id"]
    second = enrich.store_keywords(store, reviews.withColumn("keyword", F.lit("b")))
    first_ids, second_ids = ({row.id for row in df.collect()} for df in (first, second))
    assert (
        len(first_ids) == len(second_ids) == 100
        and 7 < min(first_ids)
        and max(first_ids) == last_id < min(second_ids)
    )

    store.keywords.append(make_df(spark, "keywords", [{"id": 2**63 - 50}]))
    with pytest.raises(Exception, match="no unique keyword id"), settings(
        spark, {"spark.sql.ansi.enabled": "false"}
    ):
        enrich.store_keywords(store, reviews.withColumn("keyword", F.lit("c")))
    assert store.keywords.read().count() == 202


def test_small_id_lookup_reads_under_ten_percent_of_id_column(spark, large):
    posts = make_review_ids_df(
        spark, map(id_of, range(LARGE_ROW_COUNT - 5, LARGE_ROW_COUNT + 5))
    )
    existing_ids = []
    bytes_read = measure_bytes_read(
        spark,
        lambda: existing_ids.extend(
            collect_sorted(find_existing_ids(posts, large.reviews.read()))
        ),
    )
    assert existing_ids == sorted(
        (id_of(number),) for number in range(LARGE_ROW_COUNT - 5, LARGE_ROW_COUNT)
    )
    assert 0 < bytes_read < column_bytes(large.reviews, "review_id") / 10


def test_id_lookup_skips_parquet_pages_within_a_bucket(spark, large, tmp_path):
    reviews = Store.setup(spark, str(tmp_path), buckets=1).reviews
    reviews.replace(large.reviews.read())
    bytes_read = measure_bytes_read(
        spark,
        find_existing_ids(
            make_review_ids_df(spark, map(id_of, range(3))), reviews.read()
        ).collect,
    )
    assert 0 < bytes_read < column_bytes(reviews, "review_id") / 10


def test_large_id_lookup_is_exact_and_does_not_shuffle_stored_ids(
    spark, at_scale, large
):
    existing_ids = find_existing_ids(
        make_numbered_reviews(
            spark, LARGE_ROW_COUNT - 30_000, LARGE_ROW_COUNT + 30_000
        ),
        large.reviews.read(),
    )
    assert is_joined_without_shuffle(physical_plan(existing_ids), "review_id")
    assert {row.review_id for row in existing_ids.collect()} == set(
        map(id_of, range(LARGE_ROW_COUNT - 30_000, LARGE_ROW_COUNT))
    )


def test_small_review_lookup_prunes_scans_and_is_read_only(spark, large):
    requested_ids = make_review_ids_df(
        spark, [id_of(1), id_of(1), id_of(LARGE_ROW_COUNT), "", None]
    )
    results = []
    versions = [table.version() for table in large.tables.values()]
    bytes_read = measure_bytes_read(
        spark,
        lambda: results.extend(look_up_reviews(requested_ids, *large.read()).collect()),
    )
    expected = [(id_of(LARGE_ROW_COUNT), False, 0, ""), (id_of(1), True, 1, "소음")]
    assert sorted((*row[:2], *row[-2:]) for row in results) == expected
    assert (
        bytes_read
        < (
            column_bytes(large.reviews, "review_id")
            + column_bytes(large.keywords, "review_id")
        )
        / 20
    )
    assert [table.version() for table in large.tables.values()] == versions


@pytest.mark.parametrize(
    "extra", [[], ["x" * 300], range(MAX_PUSHDOWN_KEYS - 9), range(MAX_PUSHDOWN_KEYS)]
)
def test_key_pushdown_and_join_fallback_select_the_same_rows(spark, tmp_path, extra):
    edge_case_ids = [
        "",
        " ",
        "a'b",
        "a\\",
        "${spark.master}",
        "소음",
        "👍",
        "a\nb",
        "\x00",
    ]
    expected_ids = [*edge_case_ids, *map(str, extra)]
    make_review_ids_df(spark, [*expected_ids, "A'B", "other", None]).write.parquet(
        str(tmp_path / "rows")
    )
    filtered_df = KeyProbe(
        make_review_ids_df(spark, [*expected_ids, *edge_case_ids, None])
    ).narrow(spark.read.parquet(str(tmp_path / "rows")))
    assert ("Join" in physical_plan(filtered_df)) == (
        len(expected_ids) > MAX_PUSHDOWN_KEYS or "x" * 300 in expected_ids
    )
    assert sorted(row.review_id for row in filtered_df.collect()) == sorted(
        expected_ids
    )


def test_date_filter_prunes_partitions(spark, loaded, small_sample):
    recent_df = loaded.reviews.read_days(date(2024, 12, 30), date(2025, 1, 6))
    assert {Path(file).parent.name for file in recent_df.inputFiles()} == {
        "period=2024-12",
        "period=2025-01",
    }
    assert len(recent_df.inputFiles()) < len(loaded.reviews.read().inputFiles()) / 5
    source_df = Snapshot(spark, small_sample).read("reviews")
    assert (
        collect_sorted(recent_df)
        == collect_sorted(
            source_df.filter("date(collected_at) BETWEEN '2024-12-30' AND '2025-01-06'")
        )
        != []
    )

    intake = weekly_intake(spark, loaded.folder)
    assert {
        Path(file).parent.name for file in intake.inputFiles() if "/reviews/" in file
    } == {"period=2025-01"}
    assert collect_sorted(intake) == collect_sorted(weekly_intake(spark, small_sample))


def test_layout_change_preserves_rows_and_applies_after_compaction(spark, loaded):
    store = Store.working_copy(Snapshot(spark, loaded.folder))
    store.reviews.upsert(store.reviews.read().filter("review_id < '1'"))
    changed = store.with_layout(buckets=2, period="year")
    assert collect_store_state(changed) == collect_store_state(
        loaded
    ) and not is_bucketed_by(changed.reviews.read(), "review_id")
    reopened = Store.setup(spark, changed.compact().folder, buckets=9)
    assert collect_store_state(reopened) == collect_store_state(
        loaded
    ) and is_bucketed_by(reopened.reviews.read(), "review_id")
    assert reopened.buckets == len(reopened.keywords.read().inputFiles()) == 2


def test_store_is_readable_without_existing_catalog_entries(spark, loaded):
    state_before = collect_store_state(loaded)
    for name in re.findall(r"reviewtide_\w+", physical_plan(loaded.keywords.read())):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    assert collect_store_state(Store.open(spark, loaded.folder)) == state_before


def test_legacy_unbucketed_store_is_readable(spark, tmp_path):
    make_df(spark, "reviews", [{"review_id": "a"}, {"review_id": "b"}]).write.parquet(
        f"{tmp_path}/reviews/1-x"
    )
    make_df(spark, "reviews", [{"review_id": "b", "star_rating": 5}]).write.parquet(
        f"{tmp_path}/reviews/2-x"
    )
    (tmp_path / "reviews" / "_commits").mkdir()
    legacy_commit = {
        "parts": [[1, "1-x", None, 0], [1, "2-x", "2-x", 1]],
        "batches": [],
        "last_id": None,
    }
    (tmp_path / "reviews" / "_commits" / "00000001.json").write_text(
        json.dumps(legacy_commit)
    )
    reviews = Store.setup(spark, str(tmp_path)).reviews
    reviews.upsert(
        make_df(
            spark,
            "reviews",
            [{"review_id": "a", "star_rating": 1, "collected_at": datetime.min}],
        )
    )
    assert collect_sorted(reviews.read().select("review_id", "star_rating")) == [
        ("a", 1),
        ("b", 5),
    ]


def test_overlapping_settings_contexts_can_exit_in_any_order(spark):
    conf_key = "spark.sql.files.openCostInBytes"
    first = settings(spark, {conf_key: "1"})
    second = settings(spark, {conf_key: "1"})
    for context in (first, second):
        context.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get(conf_key) == "1"
    second.__exit__(None, None, None)
    assert spark.conf.get(conf_key, None) is None


@pytest.mark.parametrize(("megabytes", "buckets"), [(1, 4), (320, 40), (3200, 400)])
def test_scratch_store_bucket_count_scales_with_input_size(spark, megabytes, buckets):
    store = Store.scratch(spark.range((megabytes << 20) // 8))
    assert (store.buckets, store.period) == (buckets, "year")


def test_new_keywords_are_not_reshuffled_when_stored_keywords_are_unbucketed(
    spark, at_scale, odd
):
    store = Store.working_copy(Snapshot(spark, odd))
    shuffle_keys = []
    original_write = BucketedFiles.write

    def write_spy(files, df, path):
        with settings(
            spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
        ):
            shuffle_keys.extend(
                key
                for columns, _ in get_hash_shuffles(df.select("*"))
                for key in columns
            )
        original_write(files, df, path)

    with patch.object(BucketedFiles, "write", write_spy):
        assert not enrich.append_keywords(store).isEmpty()
    assert "review_id" in shuffle_keys and "keyword" not in shuffle_keys
