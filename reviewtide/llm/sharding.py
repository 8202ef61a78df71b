"""Size-balanced sharding that co-locates duplicate texts, using two-level Karmarkar-Karp differencing.

Groups of identical texts are hash-partitioned into blocks, and one task splits each block into parts by differencing.
Only the part totals are collected to the driver, where a second differencing pass combines the parts into shards.

Individually balanced blocks could not compensate for a very large group. The few heavy groups are therefore
partitioned first, and every other block is initialized with its share of their skew so that it offsets that skew.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewtide.llm.differencing import add_to_parts, partition_by_differencing
from reviewtide.llm.tasks import Batches, Columns, map_batches, align_batches_to_groups
from reviewtide.sources.files import scan
from reviewtide.sources.scratch import materialize

MAX_SHARDS = 1024
# Maximum number of (block, shard) totals to collect and broadcast. Past this limit, blocks grow larger instead.
MAX_BLOCK_TOTALS = 1 << 18
_HEAVY_GROUPS_PER_SHARD = 256
# Salt each group into at most this many pieces so that many tasks can number and write a large group.
_PIECES_PER_GROUP = 4096
_PIECE_KEYS = ["group", "piece"]
_ADDED_COLUMNS = ("size", "shard", "slot")


def assign_shards(
    docs_df: DataFrame, shards: int, groups_per_part: int = 1024
) -> DataFrame:
    """Add `size`, `shard` and `slot` to `docs_df` (doc_id, text). Shards and slots start at 0; slots have no gaps.

    `size` is the text's UTF-8 byte length plus one for a separator. Identical texts get consecutive slots in one shard,
    and a group larger than the average shard gets a shard almost to itself. Each task partitions about
    `groups_per_part` groups per shard at a time. The result is independent of input order and partitioning.

    Null text is treated as empty, and texts are never split. Rows with null or duplicate ids each get a slot; only rows
    with the same id and text must be numbered by a single task. With fewer groups than shards, the trailing shards are
    empty, and empty input gives an empty result. Existing `size`, `shard` and `slot` columns are replaced; all other
    columns are preserved.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(
            f"the number of shards must be from 1 to {MAX_SHARDS}: {shards}"
        )
    text = F.coalesce("text", F.lit(""))
    keyed_df = docs_df.select(
        # A hash collision is harmless: it only puts two different texts in the same shard.
        F.xxhash64(text).alias("group"),
        F.pmod(F.xxhash64("doc_id"), _PIECES_PER_GROUP).cast("int").alias("piece"),
        (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.struct("*").alias("row"),
    )
    pieces_df = materialize(
        keyed_df.groupBy(_PIECE_KEYS).agg(
            F.sum("size").alias("bytes"), F.count("*").alias("rows")
        )
    )
    offset_in_piece = (
        F.row_number().over(Window.partitionBy(_PIECE_KEYS).orderBy("row.doc_id")) - 1
    )
    assigned_df = keyed_df.join(
        _plan_shards(pieces_df, shards, groups_per_part), _PIECE_KEYS
    )
    input_cols = (
        F.col("row")[name].alias(name)
        for name in docs_df.columns
        if name.lower() not in _ADDED_COLUMNS
    )
    return assigned_df.select(
        *input_cols,
        "size",
        "shard",
        (F.col("first_slot") + offset_in_piece).alias("slot"),
    )


def write_shards(docs_df: DataFrame, path: str, shards: int) -> DataFrame:
    """Write the output of `assign_shards` to a new directory as Parquet partitioned by `shard`, and read it back.

    Multiple tasks write each shard, and each file is sorted by slot.
    """
    assigned_df = assign_shards(docs_df, shards)
    assigned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path, compression="zstd")
    return scan(docs_df.sparkSession, assigned_df.schema, [path])


def _plan_shards(df: DataFrame, shards: int, groups_per_part: int) -> DataFrame:
    """Compute the `shard` and `first_slot` of each piece in `df`."""
    piece_count, total_bytes = df.selectExpr(
        "count(*)", "coalesce(sum(bytes), 0)"
    ).first()
    groups_df = df.groupBy("group").agg(F.sum("bytes").alias("bytes"))
    max_heavy = shards * min(_HEAVY_GROUPS_PER_SHARD, groups_per_part)
    heavy_keys_df = F.broadcast(
        materialize(
            groups_df.filter(F.col("bytes") > total_bytes // max_heavy).select("group")
        )
    )
    heavy_df = _partition_blocks(
        df.join(heavy_keys_df, "group", "semi"), range(1), 1, np.zeros(shards)
    )

    heavy_bytes = _block_totals(heavy_df, 1, shards)[0][0]
    num_runs = max(1, math.ceil(piece_count / (shards * groups_per_part)))
    blocks = range(1, 1 + min(num_runs, MAX_BLOCK_TOTALS // shards - 1))
    load_ratios = _initial_load_ratios(heavy_bytes, total_bytes - heavy_bytes.sum())
    parts_df = heavy_df.union(
        _partition_blocks(
            df.join(heavy_keys_df, "group", "anti"), blocks, num_runs, load_ratios
        )
    )

    shard_map_df = _combine_blocks(
        df.sparkSession, *_block_totals(parts_df, blocks.stop, shards)
    )
    first_slot = (F.col("rows_before_part") + F.col("rows_before_piece")).alias(
        "first_slot"
    )
    return parts_df.join(F.broadcast(shard_map_df), ["block", "part"]).select(
        *_PIECE_KEYS, "shard", first_slot
    )


def _initial_load_ratios(heavy_bytes: np.ndarray, light_bytes: int) -> np.ndarray:
    """Return each part's excess heavy-group load per light byte, with loads capped at the balanced target size."""
    fill_levels = (light_bytes + np.cumsum(np.sort(heavy_bytes))) / np.arange(
        1, len(heavy_bytes) + 1
    )
    return (np.minimum(heavy_bytes, fill_levels.min()) - heavy_bytes.min()) / max(
        light_bytes, 1
    )


def _partition_blocks(
    df: DataFrame, blocks: range, num_runs: int, load_ratios: np.ndarray
) -> DataFrame:
    """Add each piece's `block`, its `part` within that block and its row offset in that part (`rows_before_piece`).

    Groups are hashed into `num_runs` runs. Each block's task adds its runs to the block's parts one at a time.
    """
    parts = len(load_ratios)

    def is_run_start(batch: pa.RecordBatch) -> np.ndarray:
        return np.diff(batch["run"].to_numpy(), prepend=-1) != 0

    def assign_parts(batches: Batches) -> Iterator[Columns]:
        part_bytes, part_rows = np.zeros((2, parts), np.int64)
        for batch, offsets in align_batches_to_groups(batches, is_run_start):
            for start, stop in pairwise(offsets):
                run = batch[start:stop].drop_columns("run")
                sizes = run["bytes"].to_numpy()
                counts = run["rows"].to_numpy()
                _, starts, group_ids = np.unique(
                    run["group"].to_numpy(), return_index=True, return_inverse=True
                )
                bias = (load_ratios * (part_bytes.sum() + sizes.sum())).astype(np.int64)
                part = add_to_parts(
                    (part_bytes + bias).tolist(),
                    np.add.reduceat(sizes, starts).tolist(),
                )[group_ids]
                yield *run.columns, part, part_rows[part] + _grouped_exclusive_cumsum(
                    counts, part
                )
                np.add.at(part_bytes, part, sizes)
                np.add.at(part_rows, part, counts)

    run = F.pmod("group", F.lit(num_runs))
    bucketed_df = df.select(
        "*",
        (blocks.start + run % len(blocks)).cast("int").alias("block"),
        run.alias("run"),
    )
    sorted_df = bucketed_df.repartitionById(len(blocks), "block").sortWithinPartitions(
        "run", *_PIECE_KEYS
    )
    schema = "group bigint, piece int, bytes bigint, rows bigint, block int, part int, rows_before_piece bigint"
    return materialize(map_batches(sorted_df, assign_parts, schema))


def _grouped_exclusive_cumsum(counts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the exclusive cumulative sum of `counts` within each key, in input order."""
    order = np.argsort(keys, kind="stable")
    prefix_sums = np.cumsum(counts[order]) - counts[order]
    return (prefix_sums - prefix_sums[np.searchsorted(keys[order], keys[order])])[
        np.argsort(order)
    ]


def _block_totals(parts_df: DataFrame, num_blocks: int, parts: int) -> np.ndarray:
    """Collect the byte and row totals for each (block, part)."""
    sums = (
        parts_df.groupBy("block", "part").agg(F.sum("bytes"), F.sum("rows")).toArrow()
    )
    block, part, *measures = (column.to_numpy() for column in sums.columns)
    totals = np.zeros((2, num_blocks, parts), np.int64)
    totals[:, block, part] = measures
    return totals


def _combine_blocks(
    spark: SparkSession, part_bytes: np.ndarray, part_rows: np.ndarray
) -> DataFrame:
    """Map each (block, part) to a `shard` and a row offset in that shard (`rows_before_part`)."""
    shard = partition_by_differencing(part_bytes.tolist(), part_bytes.shape[1]).astype(
        np.int32
    )
    block, part = np.indices(part_bytes.shape, np.int32).reshape(2, -1)
    offsets = _grouped_exclusive_cumsum(part_rows.ravel(), shard)
    return spark.createDataFrame(
        pa.table(
            {"block": block, "part": part, "shard": shard, "rows_before_part": offsets}
        )
    )
