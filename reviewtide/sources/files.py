"""File utilities for any file system the Spark session can access, using the session's credentials."""

import re
import uuid
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def literal_path(path: str) -> str:
    """Escape glob characters so Spark readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def scan(spark: SparkSession, schema: StructType, paths: Sequence[str]) -> DataFrame:
    """Read Parquet files with an explicit schema. Return an empty DataFrame if no paths are given."""
    return spark.read.schema(schema).parquet(*map(literal_path, paths))


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(hadoop_path)
        self.path: str = self._root.toString()

    @property
    def uri(self) -> str:
        """The percent-encoded path, for tools that expect a URI."""
        return self._root.toUri().toASCIIString()

    @property
    def is_local(self) -> bool:
        """Whether the path is on a local or mounted file system."""
        return self.path.startswith("file:")

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def create(self, name: str = "") -> None:
        """Create the directory, or a subdirectory, if it does not exist."""
        self._files.mkdirs(self._to_path(self / name))

    def names(self, must_exist: bool = False) -> list[str]:
        """Return sorted entry names. A missing directory is treated as empty unless `must_exist` is set."""
        if not (must_exist or self._files.exists(self._root)):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._to_path(self / name))

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._files.create(self._to_path(self / name))
        try:
            stream.write(content)
        finally:
            stream.close()

    def replace_text(self, name: str, text: str) -> None:
        """Atomically replace a file's contents, so readers never see an empty or partially written file."""
        temp_name = _make_temp_name()
        if self.is_local:
            self._local(temp_name).write_text(text, encoding="utf-8")
            self._local(temp_name).replace(self._local(name))
        else:
            self.write_text(temp_name, text)
            self._rename_over(temp_name, name)

    def replace_link(self, name: str, target: str) -> None:
        """Atomically point a symlink in a local directory at a new target."""
        temp_link = self._local(_make_temp_name())
        temp_link.symlink_to(target, target_is_directory=True)
        temp_link.replace(self._local(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._to_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        if not self._files.rename(
            self._to_path(self / name), self._to_path(self / new_name)
        ):
            raise OSError(f"could not move {self / name} to {self / new_name}")

    def _local(self, name: str) -> Path:
        return Path(self._root.toUri().getPath(), name)

    def _rename_over(self, name: str, new_name: str) -> None:
        jvm = self._spark._jvm
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_cls = getattr(jvm, "org.apache.hadoop.fs.FileContext")
        file_context = file_context_cls.getFileContext(
            self._root.toUri(), self._files.getConf()
        )
        file_context.rename(
            self._to_path(self / name), self._to_path(self / new_name), options
        )


def _make_temp_name() -> str:
    return f"_{uuid.uuid4().hex}.tmp"
