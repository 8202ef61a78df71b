"""Versioned Parquet tables with append-only storage.

Overwriting a folder deletes its data before the new rows are durable, so each write (a "load") goes to a new subfolder
and becomes visible on commit. An interrupted job leaves the previous version readable, and a DataFrame stays pinned to
the version it was opened on. Upserts and deletes are merge-on-read: the changes are written as a load, and an anti-join
filters out the old row versions until the table is rewritten. Concurrent writers to a table are not supported.
"""

import uuid
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewtide.schemas import as_schema, conform
from reviewtide.sources.commits import CommitLog, Load, State
from reviewtide.sources.files import Folder, scan
from reviewtide.sources.layouts import LOAD, BucketedFiles, TableLayout, get_load_name


class StagedWrite(NamedTuple):
    """Rows that have been written to a table's folder but not yet committed."""

    name: str
    rows: DataFrame


class Table:
    """A table with a declared schema. Reads as empty until the first write. Updates and deletes require a `layout`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        layout: TableLayout | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = as_schema(schema)
        self.layout = layout
        self._files = layout and BucketedFiles(
            spark, self.folder.path, self.schema, layout
        )
        self._log = CommitLog(self.folder)

    def read(self, after: int = 0) -> DataFrame:
        """Read all rows, or only those appended or rewritten since version `after` (exclusive)."""
        return self._scan(
            [load for load in self._log.latest().loads if load.version > after]
        )

    def read_days(self, start_date: date, end_date: date) -> DataFrame:
        """Read the rows in an inclusive date range, using partition pruning."""
        return self._scan(
            self._log.latest().loads, self.layout.is_between(start_date, end_date)
        )

    def read_marked(self, version: int, flag: str) -> DataFrame:
        """Read all rows, with a `flag` column that is true for those added after `version`. Assumes only appends."""
        old_df = self._scan(
            [load for load in self._log.latest().loads if load.version <= version]
        )
        return old_df.withColumn(flag, F.lit(False)).union(
            self.read(after=version).withColumn(flag, F.lit(True))
        )

    def version(self) -> int:
        return self._log.latest().version

    def has_batch(self, batch: int) -> bool:
        """Return whether this batch id has been committed, so that a retried batch can be skipped."""
        return self._log.latest().has_batch(batch)

    def notes(self) -> dict:
        """Return the commit metadata that the latest data write recorded for the next writer."""
        return self._log.latest().notes

    def paths(self) -> list[str]:
        """Return the folders referenced by the current version."""
        names = (
            name
            for load in self._log.latest().loads
            for name in (load.rows, load.withdraws)
            if name
        )
        return [self._path(name) for name in dict.fromkeys(names)]

    def superseded(self) -> list[str]:
        """List folders that a retention job may delete. The library leaves them, as readers may still be using them."""
        active_paths = set(self.paths())
        next_prefix = f"{self.version() + 1:08d}"
        candidates = [
            self.folder / name
            for name in self.folder.names()
            if name[0].isdigit() and name < next_prefix
        ]
        return [path for path in candidates if path not in active_paths]

    def draft(self, df: DataFrame, is_arranged: bool = False) -> StagedWrite:
        """Stage rows for a later `append` or `replace`. Set `is_arranged` if `layout.arrange` was already applied."""
        name = f"{self.version() + 1:08d}-{uuid.uuid4().hex[:12]}"
        df = conform(df, self.schema)
        if self.layout:
            name += self.layout.suffix
            self._files.write(
                df if is_arranged else self.layout.arrange(df), self.folder / name
            )
        else:
            df.write.parquet(self.folder / name, compression="zstd")
        return StagedWrite(name, self._scan([Load(0, name)]))

    def read_drafts(self, *staged_writes: StagedWrite) -> DataFrame:
        """Read several staged writes in a single scan that preserves bucketing."""
        return self._scan([Load(0, staged.name) for staged in staged_writes])

    def append(
        self, data: DataFrame | StagedWrite, batch: int | None = None, **notes: object
    ) -> DataFrame:
        """Append rows and return them as stored."""
        state = self._log.latest()
        staged = data if isinstance(data, StagedWrite) else self.draft(data)
        self._commit(
            state, [*state.loads, Load(state.version + 1, staged.name)], batch, **notes
        )
        return staged.rows

    def replace(
        self,
        data: DataFrame | list[StagedWrite],
        batch: int | None = None,
        **notes: object,
    ) -> DataFrame:
        """Overwrite the table and return the stored rows. `data` may be derived from the table itself."""
        state = self._log.latest()
        staged_writes = data if isinstance(data, list) else [self.draft(data)]
        self._commit(
            state,
            [Load(state.version + 1, staged.name) for staged in staged_writes],
            batch,
            **notes,
        )
        return self.read()

    def compact(
        self, merge: Callable[[DataFrame], DataFrame] = lambda df: df, beyond: int = 0
    ) -> None:
        """Rewrite the table as one load in its layout, if it has more than `beyond` loads."""
        if len(self._log.latest().loads) > beyond:
            self.replace(merge(self.read()), **self.notes())

    def upsert(self, df: DataFrame) -> None:
        """Insert rows, replacing any existing rows with the same key."""
        state = self._log.latest()
        name = self.draft(df).name
        self._commit(
            state, [*state.loads, Load(state.version + 1, name, withdraws=name)]
        )

    def withdraw(self, keys: DataFrame) -> None:
        """Delete the rows with these keys by writing tombstones. Rows added later are not affected."""
        state = self._log.latest()
        name = self.draft(keys.select(self.layout.key)).name
        self._commit(
            state,
            [*state.loads, Load(state.version + 1, None, withdraws=name)],
            **state.notes,
        )

    def prepare_update(
        self, condition: Column, transform: Callable[[DataFrame], DataFrame]
    ) -> Callable[[], None]:
        """Stage the result of applying `transform` to the matching rows, and return a function that commits it.

        Keys must be unique and preserved by `transform`. Trailing loads are dropped if all their rows match, so
        labelling newly appended rows needs no tombstones.
        """
        state = self._log.latest()
        loads = list(state.loads)
        while (
            loads
            and not loads[-1].withdraws
            and self._scan(loads[-1:]).filter(~condition.eqNullSafe(True)).isEmpty()
        ):
            loads.pop()
        needs_upsert = not self._scan(loads).filter(condition).isEmpty()
        if not needs_upsert and len(loads) == len(state.loads):
            return lambda: None
        name = self.draft(
            transform(self.layout.arrange(self._scan(state.loads).filter(condition)))
        ).name
        return lambda: self._commit(
            state,
            [*loads, Load(state.version + 1, name, name if needs_upsert else None)],
        )

    def link(self, source: "Table | str") -> None:
        """Shallow-clone another table or a Parquet path into this table. Source files are never copied or modified."""
        state = self._log.latest()
        if isinstance(source, Table):
            folders = [
                (source._path(load.rows), source._path(load.withdraws))
                for load in source._log.latest().loads
            ]
        else:
            folders = [(Folder(self.spark, source).path, None)]
        self._commit(state, [Load(state.version + 1, *pair) for pair in folders])

    def _commit(
        self, base: State, loads: list[Load], batch: int | None = None, **notes: object
    ) -> None:
        state = State(base.version + 1, tuple(loads), base.batches, notes)
        self._log.commit(state if batch is None else state.with_batch(batch))

    def _path(self, name: str | None) -> str | None:
        """Resolve a load's path. The table's own loads are relative so it can be moved; linked loads are absolute."""
        return name if name is None or "/" in name else self.folder / name

    def _scan(
        self, loads: Sequence[Load], partition_filter: Column | None = None
    ) -> DataFrame:
        paths = [self._path(load.rows) for load in loads if load.rows]
        if not self.layout:
            return scan(self.spark, self.schema, paths)
        df = (
            self._files.scan(paths)
            if partition_filter is None
            else self._files.scan(paths).filter(partition_filter)
        )
        if tombstone_paths := [
            self._path(load.withdraws) for load in loads[1:] if load.withdraws
        ]:
            names = (
                get_load_name(name)
                for load in loads
                for name in (load.withdraws, load.rows)
                if name
            )
            load_index = F.array_position(
                F.split(F.lit("/".join(names)), "/"), F.col(LOAD)
            )
            tombstones = (
                self._files.scan(tombstone_paths)
                .select(self.layout.key, load_index)
                .toDF("_key", "_place")
            )
            df = df.join(
                tombstones,
                (F.col(self.layout.key) == F.col("_key"))
                & (load_index < F.col("_place")),
                "anti",
            )
        return df.select(*self.schema.names)
