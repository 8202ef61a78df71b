"""Test the differencing method against a reference implementation, and check sharding invariants."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewtide.llm import sharding
from reviewtide.llm.corpus import read_table
from reviewtide.llm.differencing import add_to_parts, partition_by_differencing
from reviewtide.llm.queries import balanced_shards
from reviewtide.llm.sharding import assign_shards, write_shards
from reviewtide.session import settings as session_settings
from tests.llm.support import documents, make_edge_case_documents
from tests.support import collect_sorted, sort_rows


def reference_differencing(weights: list[int], num_parts: int) -> list[int]:
    partials = [[weight] + [0] * (num_parts - 1) for weight in weights]
    while len(partials) > 1:
        *partials, second, first = sorted(
            partials, key=lambda totals: max(totals) - min(totals)
        )
        partials.append(
            [a + b for a, b in zip(sorted(first), sorted(second, reverse=True))]
        )
    return sorted(partials[0], reverse=True)


def greedy_spread(weights: list[int], num_parts: int) -> int:
    totals = [0] * num_parts
    for weight in sorted(weights, reverse=True):
        totals[totals.index(min(totals))] += weight
    return max(totals) - min(totals)


def make_variable_length_docs(count: int, shortest: int = 0) -> list[tuple]:
    rng = Random(count)
    return [
        (key, f"{key} " + "가" * rng.randrange(shortest, 400)) for key in range(count)
    ]


def validate_and_measure_shards(
    assigned_df, rows: list[tuple], num_shards: int
) -> list[int]:
    """Return each shard's size in bytes, asserting that no row is lost, slots have no gaps and groups are contiguous."""
    assignments = assigned_df.select(
        "doc_id", "text", "size", "shard", "slot"
    ).collect()
    assert sort_rows(row[:3] for row in assignments) == sort_rows(
        (*row, len((row[1] or "").encode()) + 1) for row in rows
    )
    slots_by_shard = defaultdict(list)
    positions_by_text = defaultdict(list)
    totals = [0] * num_shards
    for _, text, size, shard, slot in assignments:
        slots_by_shard[shard].append(slot)
        positions_by_text[text or ""].append((shard, slot))
        totals[shard] += size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(
        max(group) == (min(group)[0], min(group)[1] + len(group) - 1)
        for group in positions_by_text.values()
    )
    return totals


def test_differencing_on_known_examples():
    assert partition_by_differencing([(8,), (7,), (6,), (5,), (4,)], 2).tolist() == [
        1,
        0,
        1,
        0,
        0,
    ]
    assert add_to_parts([0, 100, 60], [100, 40]).tolist() == [0, 2]
    assert partition_by_differencing([], 3).size == 0


@settings(deadline=None, database=None)
@given(st.integers(0, 10**6), st.integers(1, 60), st.integers(1, 7))
def test_differencing_matches_reference(seed, count, num_parts):
    weights = Random(seed).sample(range(10**12), count)
    totals = np.bincount(
        partition_by_differencing([(weight,) for weight in weights], num_parts),
        weights,
        num_parts,
    )
    assert totals.tolist() == reference_differencing(weights, num_parts)


def test_writes_edge_case_rows_and_preserves_extra_columns(spark, at_scale, tmp_path):
    docs_df = documents(spark, make_edge_case_documents()).withColumns(
        {name: F.lit(name) for name in ("group", "piece", "a.b")}
    )
    written_df = write_shards(docs_df, str(tmp_path / "shards"), 4)
    assert (
        min(validate_and_measure_shards(written_df, make_edge_case_documents(), 4)) > 0
    )
    assert collect_sorted(written_df.drop("size", "shard", "slot")) == collect_sorted(
        docs_df.drop("size", "shard")
    )
    assert sorted(path.name for path in (tmp_path / "shards").glob("shard=*")) == [
        f"shard={n}" for n in range(4)
    ]


@pytest.mark.parametrize("most_totals", [sharding.MAX_BLOCK_TOTALS, 3 * 8])
def test_multi_block_sharding_beats_greedy_and_is_order_independent(
    spark, monkeypatch, most_totals
):
    monkeypatch.setattr(sharding, "MAX_BLOCK_TOTALS", most_totals)
    rows = make_variable_length_docs(6001, shortest=20)
    forward_df, reversed_df = (
        assign_shards(documents(spark, input_rows), 8, groups_per_part=64)
        for input_rows in (rows, rows[::-1])
    )
    spread = np.ptp(validate_and_measure_shards(forward_df, rows, 8))
    assert spread <= 8 and spread < greedy_spread(
        [len(text.encode()) + 1 for _, text in rows], 8
    )
    assert collect_sorted(forward_df) == collect_sorted(reversed_df)


@pytest.mark.parametrize("copies", [300, 3000])
def test_balances_shards_around_skewed_group(spark, copies):
    rows = make_variable_length_docs(6000) + [
        (10_000 + key, "x" * 999) for key in range(copies)
    ]
    totals = sorted(
        validate_and_measure_shards(
            assign_shards(documents(spark, rows), 8, groups_per_part=64), rows, 8
        )
    )
    assert totals[-1] <= 1.0002 * max(1000 * copies, sum(totals) / 8)
    assert totals[-2] <= 1.0002 * totals[0]


def test_slot_assignment_for_skewed_group_is_distributed_across_tasks(spark, at_scale):
    rows = make_variable_length_docs(2000) + [
        (10_000 + key, "copy") for key in range(2000)
    ]
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        partition_slots = (
            assign_shards(documents(spark, rows), 4)
            .select(F.spark_partition_id(), "slot")
            .collect()
        )
    assert (
        max(Counter(partition_id for partition_id, _ in partition_slots).values())
        < len(rows) / 10
    )


@pytest.mark.parametrize("rows", [[], [(1, "a"), (2, "a"), (3, None)]])
def test_fewer_groups_than_shards(spark, tmp_path, rows):
    totals = validate_and_measure_shards(
        write_shards(documents(spark, rows), str(tmp_path / "shards"), 4), rows, 4
    )
    assert totals == ([4, 1, 0, 0] if rows else [0] * 4)


def test_sample_round_trips_through_sixteen_balanced_shards(spark, sample):
    result_df = balanced_shards(spark, sample)
    texts = {
        row.doc_id: row.text.encode()
        for row in read_table(spark, sample, "documents").collect()
    }
    expected = [
        (key, len(text) + 1, zlib.crc32(text), "bytes", None)
        for key, text in texts.items()
    ]
    assert collect_sorted(result_df.drop("shard", "slot")) == sort_rows(expected)
    joined_df = result_df.join(read_table(spark, sample, "documents"), "doc_id")
    totals = validate_and_measure_shards(
        joined_df, [(key, text.decode()) for key, text in texts.items()], 16
    )
    assert max(totals) <= 1.001 * min(totals)


def test_rejects_invalid_shard_count(spark):
    with pytest.raises(ValueError, match="number of shards"):
        assign_shards(documents(spark, []), 0)
