"""Bucketed, sorted and partitioned Parquet layouts that enable shuffle-free joins and data skipping.

Spark reads bucketing metadata only from its catalog, so a table's directories are registered as partitions of one
catalog table. Registration happens on demand, so the catalog need not be persistent and can be local to the session.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewtide.functions.calendar import day_of
from reviewtide.schemas import TEXT, build_schema
from reviewtide.session import settings
from reviewtide.sources import catalog
from reviewtide.sources.files import Folder, scan
from reviewtide.sources.scratch import register_cleanup

# Partition columns: the name of the directory created by a write, and the row's year, month or day.
LOAD, PERIOD = "load_name", "period"
# Length of the ISO date prefix for each partition granularity.
PERIOD_PREFIX_LENGTHS = {
    "year": len("2025"),
    "month": len("2025-01"),
    "day": len("2025-01-27"),
}

_WRITE_SETTINGS = {
    # Otherwise Spark disables bucketed scans when no join needs them, and each task writes to many buckets.
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    # Allow bucketed joins when the bucket key is only a subset of the join keys.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.hive.gatherFastStats": "false",
}


@dataclass(frozen=True)
class TableLayout:
    """Physical table layout: bucketed and sorted by `key`, and partitioned by the `period` of `dated_by`.

    A key lookup reads one page of `page_rows` rows from one bucket's files. `then_by` lists secondary sort columns.
    """

    key: str
    buckets: int
    dated_by: str | None = None
    period: str = "month"
    page_rows: int = 512
    then_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.buckets < 1 or self.period not in PERIOD_PREFIX_LENGTHS:
            raise ValueError(
                f"a layout needs at least one bucket, and one of the periods {', '.join(PERIOD_PREFIX_LENGTHS)}"
            )

    @property
    def suffix(self) -> str:
        """The directory name suffix that identifies this layout."""
        return f"-{self.buckets}buckets" + (f"-{self.period}" if self.dated_by else "")

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition to one task per bucket. Input that is already bucketed this way is not shuffled."""
        return df.repartition(self.buckets, self.key)

    def period_of_row(self) -> Column:
        row_date = day_of(self.dated_by) if self.dated_by else F.lit(None)
        return F.coalesce(
            F.substring(row_date.cast("string"), 1, PERIOD_PREFIX_LENGTHS[self.period]),
            F.lit("undated"),
        )

    def is_between(self, start_date: date, end_date: date) -> Column:
        """Build an inclusive date range predicate that supports partition pruning."""
        period_bounds = (
            day.isoformat()[: PERIOD_PREFIX_LENGTHS[self.period]]
            for day in (start_date, end_date)
        )
        return F.col(PERIOD).between(*period_bounds) & day_of(self.dated_by).between(
            start_date, end_date
        )


class BucketedFiles:
    """Reader and writer for one table's data directories in a given layout."""

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, layout: TableLayout
    ):
        self._spark = spark
        self._root = root
        self._schema = schema
        self._layout = layout
        self._name = catalog.make_table_name(
            root, schema.json(), layout.key, layout.suffix
        )
        self._options = {
            "compression": "zstd",
            "parquet.page.row.count.limit": layout.page_rows,
            # With dictionary encoding, reading any one page would require loading the entire key dictionary.
            f"parquet.enable.dictionary#{layout.key}": "false",
            # Treat glob characters in directory names literally.
            "__globPaths__": "false",
        }
        self._declared: set[str] = set()
        self._declaring = Lock()

    def write(self, df: DataFrame, path: str) -> None:
        """Write the result of `TableLayout.arrange` to a new directory whose name ends with the layout's suffix."""
        spark = df.sparkSession
        layout = self._layout
        temp_table = f"reviewtide_{uuid.uuid4().hex}"
        writer = df.withColumn(PERIOD, layout.period_of_row()).write.options(
            **self._options
        )
        writer = (
            writer.partitionBy(PERIOD)
            .bucketBy(layout.buckets, layout.key)
            .sortBy(layout.key, *layout.then_by)
        )
        with settings(spark, _WRITE_SETTINGS):
            writer.saveAsTable(temp_table, format="parquet", path=path)
        spark.sql(f"DROP TABLE {temp_table}")

    def scan(self, paths: Sequence[str]) -> DataFrame:
        """Read directories, including the partition columns. Those in any other layout are read as plain Parquet."""
        bucketed_paths = [path for path in paths if path.endswith(self._layout.suffix)]
        scans = [
            self._plain([path], get_load_name(path))
            for path in paths
            if not path.endswith(self._layout.suffix)
        ]
        if bucketed_paths:
            self._declare(bucketed_paths)
            load_names_sql = ", ".join(
                catalog.quote_sql_string(get_load_name(path)) for path in bucketed_paths
            )
            scans.append(
                self._spark.table(self._name).filter(f"{LOAD} IN ({load_names_sql})")
            )
        return reduce(DataFrame.union, scans) if scans else self._plain([], "")

    def _plain(self, paths: list[str], load_name: str) -> DataFrame:
        partition_columns = F.lit(load_name).alias(
            LOAD
        ), self._layout.period_of_row().alias(PERIOD)
        return scan(self._spark, self._schema, paths).select(
            *self._schema.names, *partition_columns
        )

    def _declare(self, paths: list[str]) -> None:
        with self._declaring:
            if not self._declared:
                self._create_table()
            partition_specs = [
                f"PARTITION ({LOAD} = {catalog.quote_sql_string(get_load_name(path))}, {PERIOD} = '{entry.partition('=')[2]}') "
                f"LOCATION {catalog.quote_sql_string(f'{path}/{entry}')}"
                for path in set(paths) - self._declared
                for entry in Folder(self._spark, path).names(must_exist=True)
                if entry.startswith(f"{PERIOD}=")
            ]
            if partition_specs:
                self._spark.sql(
                    f"ALTER TABLE {self._name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
                )
            self._declared.update(paths)

    def _create_table(self) -> None:
        key = self._layout.key
        num_buckets = self._layout.buckets
        table_schema = StructType(
            [*self._schema, *build_schema(**{LOAD: TEXT, PERIOD: TEXT})]
        )
        self._spark.sql(
            catalog.build_create_table_sql(
                self._name, table_schema, "parquet", self._options, self._root
            )
            + f" PARTITIONED BY ({LOAD}, {PERIOD}) CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS"
        )
        register_cleanup(
            self._root, lambda: self._spark.sql(f"DROP TABLE IF EXISTS {self._name}")
        )


def get_load_name(path: str) -> str:
    return path.rpartition("/")[2]
