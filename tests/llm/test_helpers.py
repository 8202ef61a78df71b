"""Test the shared Bloom filter, range sharding and batching utilities."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reviewtide.llm import tasks
from reviewtide.llm.bloom import BlockedBloomFilter
from reviewtide.llm.ranges import RangeShards, key_prefix, sort_key
from tests.support import evaluate, collect_tuples


@pytest.mark.parametrize(
    ("max_bytes", "least", "most"), [(1 << 20, 0, 100), (640, 5000, 20_000)]
)
def test_bloom_filter_has_no_false_negatives_and_expected_false_positives(
    spark, max_bytes, least, most
):
    bloom = BlockedBloomFilter(spark.range(2000), max_bytes=max_bytes)
    df = spark.range(22_000)
    hits, misses = (
        {row.id for row in filter_fn(df).collect()}
        for filter_fn in (bloom.possible_hits, bloom.certain_misses)
    )
    assert hits >= set(range(2000)) and least <= len(hits) - 2000 <= most
    assert hits | misses == set(range(22_000)) and not hits & misses


def test_sort_keys_preserve_id_order(spark):
    ids = [None, -(2**63), -1, 0, 9, 10, 2**63 - 1]
    keys = evaluate(spark, sort_key, "id bigint", ids)
    assert keys == sorted(keys) == list(map(key_prefix, ids))


def test_range_shards_are_balanced_under_key_skew(spark):
    df = spark.range(9000).select(
        F.expr("if(id % 3 = 0, 77, id) AS doc_id"), F.col("id").alias("content")
    )
    sharded_df = RangeShards(df, "doc_id", 9).assign(
        df.withColumn("key", sort_key("doc_id", "content"))
    )
    shards = [
        shard for _, shard in sorted(collect_tuples(sharded_df.select("key", "shard")))
    ]
    assert shards == sorted(shards)
    assert len(Counter(shards)) == 9 and max(Counter(shards).values()) < 1500


def test_slice_batches_preserves_rows_and_limits_bytes():
    texts = ["a" * length for length in (3, 50, 0, 4, 4, 4, 4, 1)] + [None]
    chunks = [
        batch["text"].to_pylist()
        for batch in tasks.slice_batches(
            iter([pa.record_batch({"text": texts})]), "text", 8
        )
    ]
    assert sum(chunks, []) == texts and len(chunks) > 2
    assert all(len("".join(chunk[:-1])) <= 8 for chunk in chunks)


def test_batches_are_aligned_to_group_boundaries(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 40)
    keys = np.repeat(np.arange(6), [1, 30, 2, 2, 9, 1])
    batches = (pa.record_batch({"key": chunk}) for chunk in np.array_split(keys, 11))
    aligned = tasks.align_batches_to_groups(
        batches, lambda batch: np.diff(batch["key"].to_numpy(), prepend=-1) != 0
    )
    assert [size for _, offsets in aligned for size in np.diff(offsets)] == [
        1,
        30,
        2,
        2,
        9,
        1,
    ]
