"""Tests for joins and rankings on skewed data, where one hot key holds a third of the rows."""

import pytest
from pyspark.sql import functions as F

from reviewtide.operators.joins import Lookup, lookup
from reviewtide.operators.ranking import first_per_key, top_per_group
from reviewtide.session import get_conf_bytes, settings
from tests.support import collect_sorted, physical_plan

ROWS = 6000
PARTITIONS = 16


@pytest.fixture
def many_partitions(spark, at_scale):
    overrides = {
        "spark.sql.shuffle.partitions": str(PARTITIONS),
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which a third of the keys are 0 and a sixth are null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id END"
    return spark.range(ROWS).selectExpr(f"{key_expr} AS key", "id AS value")


@pytest.fixture
def table(spark):
    return spark.range(0, ROWS, 2).selectExpr("id AS key", "-id AS detail")


def max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(many_partitions, rows, table, how):
    salted = lookup(rows, table, "key", how=how)
    assert "_shard" in physical_plan(salted)
    assert collect_sorted(salted) == collect_sorted(rows.join(table, "key", how))


def test_hot_and_null_keys_are_distributed_across_partitions(
    many_partitions, rows, table
):
    assert max_partition_rows(rows.join(table, "key", "left")) >= ROWS / 3
    assert (
        max_partition_rows(lookup(rows, table, "key", how="left"))
        < 2.5 * ROWS / PARTITIONS
    )


def test_small_input_is_salted_when_exploded(spark, many_partitions, rows, table):
    exploded = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(20))))
    with settings(
        spark, {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k"}
    ):
        assert "_shard" not in physical_plan(lookup(rows, table, "key"))
        assert "_shard" in physical_plan(lookup(exploded, table, "key"))


def test_duplicate_rows_are_distributed_across_partitions(
    spark, many_partitions, table
):
    duplicates = spark.range(ROWS, numPartitions=32).select(
        F.least("id", F.lit(0)).alias("key")
    )
    assert max_partition_rows(lookup(duplicates, table, "key")) < ROWS / 3


def test_cached_rows_are_joined_without_reshuffling(many_partitions, rows, table):
    key_lookup = Lookup(rows, "key")
    with key_lookup.pinned():
        joined = key_lookup.join(table)
        assert "Exchange" not in physical_plan(joined).partition("InMemoryTableScan")[0]
        assert collect_sorted(joined) == collect_sorted(rows.join(table, "key"))


def test_small_table_is_broadcast_without_salting(spark, rows, table):
    with settings(
        spark, {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "0"}
    ):
        plan = physical_plan(lookup(rows, table, "key"))
    assert "BroadcastHashJoin" in plan and "_shard" not in plan


def test_rejects_join_types_that_would_duplicate_unmatched_lookup_rows(rows, table):
    with pytest.raises(ValueError):
        lookup(rows, table, "key", how="full")


def test_ranking_reduces_groups_before_shuffle(rows):
    def get_pre_shuffle_plan(df) -> str:
        return physical_plan(df).partition("Exchange")[2]

    assert "partial_min" in get_pre_shuffle_plan(
        first_per_key(rows, ["key"], ["value"])
    )
    assert "WindowGroupLimit" in get_pre_shuffle_plan(
        top_per_group(rows, ["key"], ["value"], 3)
    )


def test_two_stage_top_n_for_large_limit_matches_single_stage(spark, rows):
    single_stage = collect_sorted(top_per_group(rows, ["key"], [F.desc("value")], 50))
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "10"}):
        assert (
            collect_sorted(top_per_group(rows, ["key"], [F.desc("value")], 50))
            == single_stage
        )


@pytest.mark.parametrize(
    ("text", "size"),
    [("-1", -1), ("512", 512), ("10485760b", 10 << 20), ("256MB", 256 << 20)],
)
def test_get_conf_bytes_parses_size_strings(spark, text, size):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": text}):
        assert get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold") == size
