"""Intermediate results, written to the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from reviewtide.sources.files import Folder, scan

_scoped_folders: ContextVar[list["ScratchFolder"]] = ContextVar("scratch folders")
_cleanup_callbacks: dict[str, list[Callable[[], object]]] = {}


class ScratchFolder(Folder):
    """A new, uniquely named folder under `spark.checkpoint.dir`: the only kind that the library ever removes."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, _make_scratch_path(spark))
        _scoped_folders.get([]).append(self)
        _cleanup_callbacks[self.path] = []

    def remove(self) -> None:
        for callback in reversed(_cleanup_callbacks.pop(self.path, [])):
            callback()
        self._files.delete(self._root, True)


def register_cleanup(path: str, callback: Callable[[], object]) -> None:
    """Run a callback (e.g. to drop a catalog entry) when the scratch folder containing `path`, if any, is deleted."""
    for folder, callbacks in list(_cleanup_callbacks.items()):
        if path.startswith(folder):
            callbacks.append(callback)


def create_session_folder(spark: SparkSession) -> Folder:
    """Return a new shared folder exempt from `scratch_scope` cleanup, for files that executors may fetch later."""
    return Folder(spark, _make_scratch_path(spark))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this context on exit. DataFrames that read them are invalid afterwards."""
    created_folders: list[ScratchFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, to truncate its lineage and give the planner its actual size."""
    spark = df.sparkSession
    path = ScratchFolder(spark).path
    df.write.parquet(path, compression=compression)
    return scan(spark, df.schema, [path])


def _make_scratch_path(spark: SparkSession) -> str:
    return f"{_get_shared_root(spark)}/reviewtide-{uuid.uuid4().hex}"


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="reviewtide-")
