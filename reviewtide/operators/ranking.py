"""Select the first, last or top N rows per group without shuffling an entire group to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewtide.functions.columns import ColumnOrName
from reviewtide.session import get_shuffle_partitions


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. The remaining columns break ties, so task retries are deterministic.

    Uses an aggregate rather than a window, so each task keeps only one candidate per key before the shuffle.
    """
    return _extreme_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key. See `first_per_key`."""
    return _extreme_per_key(df, keys, order_by, F.max)


def _extreme_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    tie_breakers = [name for name in df.columns if name not in (*keys, *order_by)]
    aggregated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *tie_breakers)).alias("row")
    )
    return aggregated.select(
        *(name if name in keys else f"row.{name}" for name in df.columns)
    )


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first `limit` rows per group, with a 1-based row number in `place`.

    Spark pushes a small limit into each input task, so a group's final task receives at most `limit` rows per input
    task regardless of group size. Limits above that threshold are first applied to salted subgroups.
    """
    validate_limit(limit)
    spark = df.sparkSession

    def rank_and_limit(candidates: DataFrame, *partition_by: ColumnOrName) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return candidates.withColumn("place", row_number).filter(
            F.col("place") <= limit
        )

    if limit > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = rank_and_limit(
            df,
            *group_by,
            F.pmod(F.xxhash64(*df.columns), get_shuffle_partitions(spark)),
        )
    return rank_and_limit(df, *group_by)


def top_n(
    df: DataFrame, order_by: Sequence[ColumnOrName], limit: int | None
) -> DataFrame:
    """Sort `df` and return the first `limit` rows, or all rows if `limit` is None."""
    if limit is None:
        return df.orderBy(*order_by)
    validate_limit(limit)
    return df.orderBy(*order_by).limit(limit)


def validate_limit(limit: int) -> None:
    if limit < 0:
        raise ValueError(f"a limit cannot be negative: {limit}")
