"""Deterministic range partitioning, with bounds that depend only on the data.

Spark's built-in range partitioner resamples on every run, so identical input would not produce identical files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.functions.columns import ColumnOrName, as_column

_SAMPLES_PER_SHARD = 32


def sort_key(identifier: ColumnOrName, *content: ColumnOrName) -> Column:
    """Build a string key that sorts by integer id, nulls first, breaking ties by a hash of `content` if given."""
    unsigned_id = as_column(identifier).cast("bigint").bitwiseXOR(F.lit(-(2**63)))
    key = F.coalesce(_to_padded_hex(unsigned_id), F.lit(key_prefix(None)))
    return F.concat(key, _to_padded_hex(F.xxhash64(*content))) if content else key


def key_prefix(identifier: int | None) -> str:
    """Return the `sort_key` prefix for an id."""
    return "-" * 16 if identifier is None else f"{identifier + 2**63:016X}"


def _to_padded_hex(value: Column) -> Column:
    return F.lpad(F.hex(value), 16, "0")


def search_sorted(bounds: Sequence[str], key: Column) -> Column:
    """Count the sorted `bounds` that are less than or equal to `key`, using binary search."""
    if not bounds:
        return F.lit(0)
    bounds_array = F.split(F.lit(" ".join(bounds)), " ")
    steps = F.lit([1 << power for power in reversed(range(len(bounds).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + step - 1) <= key, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


class RangeShards:
    """Splits rows into `count` contiguous `sort_key` ranges of roughly equal size, sampling only the id column.

    Ids are sampled by hash, collecting about 32 per shard. A skewed id is sampled in proportion to its row count,
    and its rows are split across shards by content hash.
    """

    def __init__(self, df: DataFrame, id_column: str, count: int):
        if count < 1:
            raise ValueError(f"there must be at least one shard: {count}")
        self.count = count
        ids_df = df.select(F.col(id_column).cast("bigint").alias("id"))
        fraction = _SAMPLES_PER_SHARD * count / max(ids_df.count(), 1)
        draws = F.floor(
            F.col("count") * fraction
            + F.shiftrightunsigned(F.xxhash64("id"), 11) / 2.0**53
        ).alias("draws")
        sampled_rows = (
            ids_df.groupBy("id")
            .count()
            .select("id", draws)
            .filter("draws > 0")
            .collect()
        )
        keys = sorted(
            f"{key_prefix(identifier)}{(draw << 64) // num_draws:016X}"
            for identifier, num_draws in sampled_rows
            for draw in range(num_draws)
        )
        self._bounds = (
            [keys[shard * len(keys) // count] for shard in range(1, count)]
            if keys
            else []
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a `shard` column based on each row's sort `key`."""
        return df.withColumn("shard", search_sorted(self._bounds, F.col("key")))

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per `shard` and sort each by `key`."""
        return df.repartitionById(self.count, "shard").sortWithinPartitions(
            "shard", "key"
        )
