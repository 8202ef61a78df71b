"""Partitioning and broadcast heuristics, based on the file sizes Spark has already listed for a DataFrame."""

import math

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from reviewtide.session import get_conf_bytes, get_shuffle_partitions

# Two Parquet row groups at the default size.
_SMALL_INPUT_MAX_BYTES = 256 << 20
_BYTES_PER_TEXT_TASK = 128 << 10
_EXPLODE_SIZE_FACTOR = 1000
_MAX_PARTITIONS = 100_000
_UNKNOWN_BYTES = 2**63 - 1
_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's input files. Sources of unknown size are treated as very large."""
    execution = df._jdf.queryExecution()
    size_bytes = _sum_leaf_bytes(execution.analyzed())
    # A partitioned table has size statistics only after partition pruning.
    return (
        _sum_leaf_bytes(execution.optimizedPlan())
        if size_bytes >= _UNKNOWN_BYTES and not df.isStreaming
        else size_bytes
    )


def is_bucketed_by(df: DataFrame, *keys: str) -> bool:
    """Return whether every source of the DataFrame is bucketed by exactly these columns."""

    def get_bucket_keys(leaf: JavaObject) -> str | None:
        if leaf.nodeName() != "LogicalRelation" or leaf.catalogTable().isEmpty():
            return None
        bucket_spec = leaf.catalogTable().get().bucketSpec()
        return (
            None
            if bucket_spec.isEmpty()
            else bucket_spec.get().bucketColumnNames().mkString(",")
        )

    return all(
        get_bucket_keys(leaf) == ",".join(keys)
        for leaf in _get_leaf_nodes(df._jdf.queryExecution().analyzed())
    )


def _get_leaf_nodes(plan: JavaObject) -> list[JavaObject]:
    leaves = plan.collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]


def _sum_leaf_bytes(plan: JavaObject) -> int:
    return sum(int(leaf.stats().sizeInBytes()) for leaf in _get_leaf_nodes(plan))


def estimate_expanded_bytes(df: DataFrame) -> int:
    """Return `estimate_input_bytes`, scaled up conservatively if the plan contains a generator such as explode."""
    generate_pattern = getattr(
        df.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    ).GENERATE()
    is_exploded = df._jdf.queryExecution().analyzed().containsPattern(generate_pattern)
    return estimate_input_bytes(df) * (_EXPLODE_SIZE_FACTOR if is_exploded else 1)


def is_small(df: DataFrame) -> bool:
    return estimate_input_bytes(df) <= _SMALL_INPUT_MAX_BYTES


def choose_static_partition_count(df: DataFrame) -> int:
    """Choose a partition count for stages without AQE: the session setting, capped at one per core for small inputs."""
    spark = df.sparkSession
    shuffle_partitions = get_shuffle_partitions(spark)
    return (
        min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        if is_small(df)
        else shuffle_partitions
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the default parallelism (one task per core), capped at the shuffle partition count."""
    return min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def choose_partition_count_by_size(df: DataFrame, per_split: int = 32) -> int:
    """Scale the partition count with input size, in multiples of the core count, to bound the data per task.

    Each input split is divided among `per_split` tasks. The default suits narrow rows such as keywords,
    which take tens of times their Parquet size in a sort or a hash table.
    """
    spark = df.sparkSession
    size_bytes = estimate_input_bytes(df)
    if size_bytes >= _UNKNOWN_BYTES:
        return get_shuffle_partitions(spark)
    parallelism = get_parallelism(spark)
    target_tasks = (
        per_split
        * size_bytes
        / get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    )
    return min(
        _MAX_PARTITIONS, parallelism * max(1, math.ceil(target_tasks / parallelism))
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the auto-broadcast join threshold."""
    if df.isStreaming:
        return False
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= get_conf_bytes(df.sparkSession, _BROADCAST_THRESHOLD_KEY)


def inputs_fit_broadcast(df: DataFrame) -> bool:
    """Return whether the total size of the input files is within the auto-broadcast join threshold."""
    return estimate_input_bytes(df) <= get_conf_bytes(
        df.sparkSession, _BROADCAST_THRESHOLD_KEY
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan for text processing, which costs far more per row than reading.

    A Parquet row group is read by one task, so small inputs with few files are repartitioned across the cores. Larger
    inputs already have enough splits and are not shuffled. Bucketed store tables are also left unchanged.
    """
    if is_bucketed_by(df, "review_id"):
        return df
    size_bytes = estimate_input_bytes(df)
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _BYTES_PER_TEXT_TASK,
    )
    return (
        df.repartition(num_tasks)
        if size_bytes <= _SMALL_INPUT_MAX_BYTES
        and num_tasks > max(1, len(df.inputFiles()))
        else df
    )
