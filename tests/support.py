"""Helpers for building small tables and comparing results."""

import io
import math
import os
import re
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from reviewtide.schemas import TABLES, literal_table
from reviewtide.session import settings
from reviewtide.sources.store import Store

# Disable auto-broadcast joins and the skew join size threshold so that small data gets large-cluster query plans.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "0",
}
# Parquet's vectored reads fetch only the needed ranges but bypass the metrics. Unbuffered reads fetch the same bytes.
_READ_METRICS_CONF = {
    "parquet.hadoop.vectored.io.enabled": "false",
    "io.file.buffer.size": "512",
    "fs.file.impl.disable.cache": "true",
}


def sample_folder(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_arrow_table(name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table with the named table's schema from tuples or dicts. Missing dict keys become null."""
    schema = TABLES[name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, name: str, rows: Iterable[dict | tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def make_numbered_reviews(spark: SparkSession, *range_args: int) -> DataFrame:
    """Generate reviews collected on one day, deriving each id by hashing a number in the range as the post's link."""
    columns = (
        "left(md5(string(id)), 16) AS review_id",
        "TIMESTAMP_NTZ '2025-01-06 00:00:00' AS collected_at",
    )
    return spark.range(*range_args).selectExpr(*columns)


def write_snapshot(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write a Parquet snapshot and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in a deterministic, null-safe order. Floats may differ slightly, so they only break ties."""
    return sorted(
        rows,
        key=lambda row: (
            [repr(value) for value in row if not isinstance(value, float)],
            repr(row),
        ),
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sort_rows(collect_tuples(df))


def run_sql(folder: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against a snapshot and return the column names and rows."""
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = conn.sql(statement)
        return result.columns, result.fetchall()


def assert_same_rows(
    actual: Sequence[tuple], expected: Sequence[tuple], ordered: bool = False
) -> None:
    if not ordered:
        actual = sort_rows(actual)
        expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    result_df: DataFrame, folder: str, statement: str, ordered: bool = False
) -> None:
    columns, expected = run_sql(folder, statement)
    assert result_df.columns == columns
    assert_same_rows(collect_tuples(result_df), expected, ordered)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted


def evaluate(
    spark: SparkSession, column_fn: Callable[..., Column], schema: str, inputs: Sequence
) -> list:
    """Evaluate a column function on each input, given as a single value or a tuple of arguments."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    input_df = literal_table(spark, schema, rows)
    return [
        row[0]
        for row in input_df.select(
            column_fn(*(input_df[name] for name in input_df.columns))
        ).collect()
    ]


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_hash_shuffles(df: DataFrame) -> list[tuple[list[str], int]]:
    """Return the key columns and partition count of each hash-partitioned shuffle in the physical plan."""
    matches = re.findall(
        r"\bExchange hashpartitioning\((.*), (\d+)\), ", physical_plan(df)
    )
    return [
        (re.findall(r"(\w+)#", keys), int(partitions)) for keys, partitions in matches
    ]


def count_rows_on_disk(folder: str | Path) -> int:
    """Count the rows in all Parquet files under a local folder, including stale files."""
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(str(folder).removeprefix("file:")).rglob("*.parquet")
    )


def collect_store_state(store: Store) -> dict[str, list[tuple]]:
    """Collect each table's rows, dropping keyword ids because they depend on how the work was split."""
    return {
        name: collect_sorted(table.read().drop("id"))
        for name, table in store.tables.items()
    }


def measure_bytes_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of bytes an action reads from local files through Spark, including footers and checksums."""
    statistics = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
            "file"
        )
    )
    with settings(spark, _READ_METRICS_CONF):
        before = statistics.getLong("bytesRead")
        action()
        return statistics.getLong("bytesRead") - before
