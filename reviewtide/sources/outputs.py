"""Versioned outputs for reports and exports that are fully replaced on each run."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrameWriter, SparkSession

from reviewtide.sources.files import Folder

LATEST_POINTER_FILE = "LATEST"
CURRENT_PATH = "current"


class VersionedOutput:
    """An output directory with one subdirectory per run, in any file format.

    Once a run's files are complete, the `LATEST` pointer file records their path. On a local or mounted file system,
    the `current` symlink also points there, giving dashboards a stable path. Each pointer is updated atomically, so
    readers see either the old version or the new one, even if the job is interrupted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def publish(self, writer: DataFrameWriter) -> str:
        """Write to a new subdirectory, make it the current version, and return its path."""
        path = self.stage(writer)
        self.switch_to(path)
        return path

    def stage(self, writer: DataFrameWriter) -> str:
        """Write a new version without publishing it and return its path."""
        path = (
            self.folder / f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        )
        writer.save(path)
        return path

    def switch_to(self, path: str) -> None:
        """Make the staged version at `path` current."""
        self.folder.replace_text(LATEST_POINTER_FILE, path)
        if self.folder.is_local:
            self.folder.replace_link(CURRENT_PATH, path.rpartition("/")[2])

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.folder.has(LATEST_POINTER_FILE)

    def path(self) -> str:
        """Return the path of the current version."""
        return self.folder.read_text(LATEST_POINTER_FILE)

    def superseded(self) -> list[str]:
        """List older versions a retention job may delete. The library never deletes them, as they may be in use."""
        current_path = self.path()
        return [
            path
            for name in self.folder.names()
            if name[0].isdigit() and (path := self.folder / name) < current_path
        ]
