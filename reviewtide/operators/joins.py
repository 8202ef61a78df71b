"""Many-to-one joins that handle data skew by salting hot keys.

Review data is skewed: all blog posts in a category map to one placeholder product, and one keyword appears in nearly
every review. The catalog, reviews and vocabulary all grow, so none can be assumed small enough to broadcast.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.schemas import literal_table
from reviewtide.session import get_conf_bytes, get_shuffle_partitions
from reviewtide.sizing import (
    fits_broadcast,
    choose_static_partition_count,
    estimate_input_bytes,
    inputs_fit_broadcast,
    is_bucketed_by,
    get_parallelism,
    estimate_expanded_bytes,
    choose_partition_count_by_size,
)

_SAMPLE_BYTES = 32 << 20
_MIN_SAMPLE_FRACTION = 1e-4
_SHARDS_PER_PARTITION = 8
_STREAM_SHARDS = 16


class Lookup:
    """Joins `df` to lookup tables with few rows per key. Key skew is measured once and reused across joins.

    Spark broadcasts lookup tables within the session's broadcast threshold. For larger tables, keys that would fill a
    shuffle partition on their own are salted into shards, and only their lookup rows are replicated to each shard.
    Hot keys are detected by sampling, which affects performance but never the join result.

    If `df` is bucketed by the join keys, only the lookup table is shuffled, regardless of its upstream joins.
    """

    def __init__(self, df: DataFrame, *keys: str):
        self._spark = df.sparkSession
        self._rows = df
        self._keys = list(keys)
        self._pinned: DataFrame | None = None

    def join(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the input to `lookup_df` with an inner, left, semi or anti join."""
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"a lookup cannot be a {how} join")
        if self._pinned is None and (self._is_harmless or fits_broadcast(lookup_df)):
            return self._rows.join(lookup_df, self._keys, how)
        df = self._split() if self._pinned is None else self._pinned.hint("merge")
        if self._is_sharded:
            lookup_df = self._with_shard_count(lookup_df).withColumn(
                "_shard", F.expr("explode(sequence(0, _shard - 1))")
            )
        return df.join(lookup_df, self._join_keys, how).drop("_shard")

    def join_for_grouping(self, lookup_df: DataFrame, *extra_keys: str) -> DataFrame:
        """Inner join to `lookup_df`, partitioned to bound task size when grouping by the join keys and `extra_keys`.

        By default, Spark sizes tasks by compressed bytes and never exceeds the session's shuffle partition count, so a
        high-cardinality aggregation would hold millions of rows in each task's memory.
        """
        num_partitions = choose_partition_count_by_size(self._rows)
        can_broadcast = inputs_fit_broadcast(lookup_df)
        skip_repartition = num_partitions <= get_parallelism(
            self._spark
        ) or is_bucketed_by(self._rows, *self._keys)
        if can_broadcast or skip_repartition or self._is_sharded:
            joined = (
                self._rows.join(F.broadcast(lookup_df), self._keys)
                if can_broadcast
                else self.join(lookup_df)
            )
            return (
                joined
                if skip_repartition
                else joined.repartition(num_partitions, *self._keys, *extra_keys)
            )
        df, lookup_df = (
            side.repartition(num_partitions, *self._keys)
            for side in (self._rows, lookup_df)
        )
        return df.join(lookup_df.hint("merge"), self._keys)

    @contextmanager
    def pinned(self) -> Iterator[DataFrame]:
        """Cache and yield the input, partitioned and sorted by join key.

        Repeated joins within the context then shuffle and sort only the lookup tables.
        """
        partitioned = self._split().repartition(
            choose_static_partition_count(self._rows), *self._join_keys
        )
        self._pinned = partitioned.sortWithinPartitions(*self._join_keys).persist()
        try:
            self._pinned.count()
            yield self._pinned.drop("_shard")
        finally:
            self._pinned.unpersist()
            self._pinned = None

    @cached_property
    def _is_harmless(self) -> bool:
        """Whether the input needs no shuffle, or its total size is within Spark's skewed partition threshold."""
        if self._rows.isStreaming:
            return False
        skew_threshold = get_conf_bytes(
            self._spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
        )
        return (
            is_bucketed_by(self._rows, *self._keys)
            or estimate_expanded_bytes(self._rows) <= skew_threshold
        )

    @property
    def _is_sharded(self) -> bool:
        return self._rows.isStreaming or (
            not self._is_harmless and bool(self._hot_keys)
        )

    @property
    def _join_keys(self) -> list[str]:
        return [*self._keys, "_shard"] if self._is_sharded else self._keys

    @cached_property
    def _hot_keys(self) -> dict[int, int]:
        """The shard count for each hot key's hash. There cannot be more hot keys than shuffle partitions."""
        num_partitions = get_shuffle_partitions(self._spark)
        fraction = min(
            1.0,
            max(_MIN_SAMPLE_FRACTION, _SAMPLE_BYTES / estimate_input_bytes(self._rows)),
        )
        sample = self._rows.select(*self._keys).sample(fraction, seed=0)
        counts = (
            sample.select(F.xxhash64(*self._keys).alias("key")).rollup("key").count()
        )
        top_counts = dict(counts.orderBy(F.desc("count")).take(num_partitions + 1))
        total = top_counts.pop(None, 1)
        loads = {
            key: count * num_partitions / total for key, count in top_counts.items()
        }
        return {
            key: math.ceil(load * _SHARDS_PER_PARTITION)
            for key, load in loads.items()
            if load >= 1
        }

    def _split(self) -> DataFrame:
        if not self._is_sharded:
            return self._rows
        # The salt must be deterministic across task retries, which rules out rand() and floating-point sums. Hashing
        # the input partition ID spreads exact duplicates across shards.
        hash_cols = [
            name
            for name, dtype in self._rows.dtypes
            if dtype not in ("double", "float")
        ]
        salt = F.pmod(F.xxhash64(F.spark_partition_id(), *hash_cols), "_shard")
        return self._with_shard_count(self._rows).withColumn("_shard", salt)

    def _with_shard_count(self, df: DataFrame) -> DataFrame:
        if self._rows.isStreaming:
            # A stream cannot be sampled in advance, so salt every key.
            return df.withColumn("_shard", F.lit(_STREAM_SHARDS).cast("bigint"))
        shard_counts = literal_table(
            self._spark, "_key bigint, _shard bigint", self._hot_keys.items()
        )
        hashed = df.withColumn("_key", F.xxhash64(*self._keys))
        return (
            hashed.join(F.broadcast(shard_counts), "_key", "left")
            .fillna({"_shard": 1})
            .drop("_key")
        )


def lookup(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Perform a single skew-aware join using `Lookup`."""
    return Lookup(df, *keys).join(lookup_df, how)


def with_product(
    df: DataFrame, products: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Add catalog columns to rows that have not been aggregated by product."""
    return lookup(df, products.select("product_id", *columns), "product_id", how=how)


def with_review(df: DataFrame, reviews: DataFrame, *columns: str) -> DataFrame:
    """Add review columns to keyword rows, dropping rows with no match in `reviews`."""
    lookup_df = reviews.select("review_id", *columns)
    # Spark estimates a reviews-products join by multiplying both sizes, and would broadcast the keyword rows instead.
    if inputs_fit_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), "review_id")
    return lookup(df, lookup_df, "review_id")
