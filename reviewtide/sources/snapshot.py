"""A read-only folder of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reviewtide.functions.calendar import day_of
from reviewtide.schemas import TABLES
from reviewtide.sizing import spread
from reviewtide.sources.files import Folder, scan
from reviewtide.sources.store import Store
from reviewtide.sources.tables import Table


class Snapshot:
    """Reads the `schemas.TABLES` tables from one folder, as plain Parquet (NAME.parquet) or store tables (NAME)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = Folder(spark, folder)

    def source(self, name: str) -> Table | str:
        """Resolve a table name to a store table or a plain Parquet path."""
        if self._folder.has(f"{name}.parquet"):
            return self._folder / f"{name}.parquet"
        if self._folder.has(name):
            tables = Store(self.spark, self._folder.path).tables
            return tables.get(name) or Table(
                self.spark, self._folder / name, TABLES[name]
            )
        raise FileNotFoundError(f"there is no table {name} in {self._folder.path}")

    def read(self, name: str) -> DataFrame:
        source = self.source(name)
        return (
            source.read()
            if isinstance(source, Table)
            else scan(self.spark, TABLES[name], [source])
        )

    def reviews_collected(self, start_date: date, end_date: date) -> DataFrame:
        """Read the reviews collected in an inclusive date range, with partition pruning if the source is a store."""
        if isinstance(source := self.source("reviews"), Table):
            return source.read_days(start_date, end_date)
        return self.read("reviews").filter(
            day_of("collected_at").between(start_date, end_date)
        )

    def spread(self, name: str) -> DataFrame:
        """Read a table for text processing, partitioned to use all cores even if it is a single small file."""
        return spread(self.read(name))

    def tables(self, *names: str) -> list[DataFrame]:
        return [self.read(name) for name in names]
