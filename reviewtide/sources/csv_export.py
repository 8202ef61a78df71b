"""CSV exports for spreadsheet and dashboard tools."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewtide.sources import catalog
from reviewtide.sources.files import Folder, literal_path
from reviewtide.sources.outputs import VersionedOutput
from reviewtide.sources.scratch import register_cleanup

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n"}
_VERBATIM_WRITE_OPTIONS = {
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = _DIALECT | {"multiLine": "true", "mode": "FAILFAST"}
_SCHEMA_FILE = "_schema.ddl"

# Multiline CSV files are not splittable, so cap the number of rows per file.
ROWS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class CsvExport:
    """A completed export version: its path, the number of data rows written, and a DataFrame over its files."""

    path: str
    row_count: int
    rows: DataFrame


class CsvOutput:
    """A `VersionedOutput` of CSV exports that exposes the latest published one as a catalog view with a fixed `name`.

    The view needs no symlink or rename, so it works on any storage, and repointing it deletes nothing. Every session
    sharing the catalog sees the new version on its next query. By default the name is derived from the directory.
    """

    def __init__(self, spark: SparkSession, output_dir: str, name: str | None = None):
        self._spark = spark
        self.output = VersionedOutput(spark, output_dir)
        self.name = name or catalog.make_table_name(self.output.folder.path)

    def stage(self, df: DataFrame, byte_order_mark: bool = True) -> CsvExport:
        """Write a new version that is not visible to readers until it is published.

        Every file is UTF-8 with a header, and by default with the byte order mark that desktop tools need to recognise
        Hangul. Fields are quoted where needed and embedded quotes are doubled. Null and '' both become an empty field.
        """
        first_column = df.columns[0]
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        if byte_order_mark:
            observed_df = observed_df.withColumnRenamed(
                first_column, _BYTE_ORDER_MARK + first_column
            )
        writer = observed_df.write.format("csv").options(
            **_DIALECT, **_VERBATIM_WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
        )
        path = self.output.stage(writer)
        Folder(self._spark, path).write_text(
            _SCHEMA_FILE, df.schema.toNullable().toDDL()
        )
        return CsvExport(path, observation.get["rows"], self.read_edition(path))

    def publish(self, export: CsvExport) -> CsvExport:
        """Promote a staged export to the current version."""
        previous_path = self.output.path() if self.output.exists() else None
        self.output.switch_to(export.path)
        self._point_at(export.path)
        if previous_path not in (None, export.path):
            self._spark.sql(f"DROP TABLE IF EXISTS {self._table_of(previous_path)}")
        return export

    def latest(self) -> DataFrame:
        """Read the current version through its view, restoring the view if it is missing or stale."""
        self._point_at(self.output.path())
        return self._spark.table(self.name)

    def read_edition(self, path: str) -> DataFrame:
        return (
            self._spark.read.schema(self._schema_of(path))
            .options(**_READ_OPTIONS)
            .csv(literal_path(path))
        )

    def _point_at(self, path: str) -> None:
        """Point the view at a per-version table, since sessions cache table file listings but re-resolve views."""
        sql, table = self._spark.sql, self._table_of(path)
        if database := self.name.rpartition(".")[0]:
            sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        sql(
            catalog.build_create_table_sql(
                table, self._schema_of(path), "csv", _READ_OPTIONS, literal_path(path)
            )
        )
        sql(
            f"{'ALTER' if self._spark.catalog.tableExists(self.name) else 'CREATE'} VIEW {self.name} AS TABLE {table}"
        )
        register_cleanup(path, lambda: sql(f"DROP TABLE IF EXISTS {table}"))
        register_cleanup(path, lambda: sql(f"DROP VIEW IF EXISTS {self.name}"))

    def _table_of(self, path: str) -> str:
        database, dot, _ = self.name.rpartition(".")
        return database + dot + catalog.make_table_name(path, self.name)

    def _schema_of(self, path: str) -> StructType:
        return StructType.fromDDL(Folder(self._spark, path).read_text(_SCHEMA_FILE))


def write_csv(
    df: DataFrame,
    output_dir: str,
    byte_order_mark: bool = True,
    name: str | None = None,
) -> CsvExport:
    """Replace a directory's current export by staging and publishing a new `CsvOutput` version."""
    output = CsvOutput(df.sparkSession, output_dir, name)
    return output.publish(output.stage(df, byte_order_mark))
