"""Archives of binary files that executors write in parallel and that are committed by a manifest.

A task writes each file under a temporary name and renames it on completion. The final name ends in a content hash, so
writes are idempotent: a retried or speculative task keeps the existing file instead of overwriting it. Once all tasks
have succeeded, the manifest is renamed into place too. Readers open only the files listed in the manifest.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import count, groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, SubTreeFileSystem
from pyspark.sql import DataFrame, SparkSession

from reviewtide.llm.tasks import Batches, Columns, map_batches
from reviewtide.schemas import as_schema
from reviewtide.sources.files import Folder, scan

MANIFEST = "manifest"
MANIFEST_SCHEMA = """
    shard int, part int, file string, bytes bigint, sha256 string,
    records bigint, plain_bytes bigint, first_id bigint, last_id bigint
"""


class ArchiveRecord(NamedTuple):
    """An independently compressed record in an archive file."""

    shard: int
    id: int | None
    plain: bytes
    compressed: bytes


def get_executor_filesystem(folder_uri: str) -> FileSystem:
    """Return a PyArrow filesystem for executors, rooted at a folder on a shared mount, HDFS, S3, GCS or Azure."""
    filesystem, path = FileSystem.from_uri(folder_uri.replace("s3a://", "s3://", 1))
    return SubTreeFileSystem(path, filesystem)


class FileWriter:
    """Writes concatenated records to one file. Formats with a trailer extend `add`, `size_with` and `trailer`."""

    suffix = ""

    def __init__(self, filesystem: FileSystem):
        self._files = filesystem
        self._temporary = f"_{uuid.uuid4().hex}.tmp"
        self._stream = filesystem.open_output_stream(
            self._temporary, compression=None, buffer_size=1 << 20
        )
        self._digest = hashlib.sha256()
        self._size = self._plain_size = self.records = 0
        self._first_id = self._last_id = None

    def add(self, record: ArchiveRecord) -> None:
        self._write(record.compressed)
        self._first_id, self._last_id = (
            self._first_id if self.records else record.id
        ), record.id
        self._plain_size += len(record.plain)
        self.records += 1

    def size_with(self, record: ArchiveRecord) -> int:
        """Return the final file size in bytes if `record` were added."""
        return self._size + len(record.compressed)

    def trailer(self) -> bytes:
        return b""

    def commit(self, shard: int, part: int) -> tuple:
        """Close the file, move it to its final name and return its manifest row."""
        self._write(self.trailer())
        self._stream.close()
        digest = self._digest.hexdigest()
        name = f"{shard:06d}-{part:05d}-{digest[:16]}{self.suffix}"
        if self._files.get_file_info(name).type == FileType.NotFound:
            self._files.move(self._temporary, name)
        else:
            self._files.delete_file(self._temporary)
        return (
            shard,
            part,
            name,
            self._size,
            digest,
            self.records,
            self._plain_size,
            self._first_id,
            self._last_id,
        )

    def _write(self, data: bytes) -> None:
        self._stream.write(data)
        self._digest.update(data)
        self._size += len(data)


def write_archive(
    sharded_df: DataFrame,
    path: str,
    to_records: Callable[[Batches], Iterable[ArchiveRecord]],
    writer_factory: Callable[[FileSystem], FileWriter],
    max_file_bytes: int,
) -> DataFrame:
    """Write rows that are already partitioned and sorted by shard, and return the manifest.

    A shard rolls over to a new file before exceeding `max_file_bytes`; an oversized record gets its own file.
    Raises `FileExistsError` if the folder already has a manifest. An interrupted write is safe to rerun.
    """
    folder = Folder(sharded_df.sparkSession, path)
    if folder.has(MANIFEST):
        raise FileExistsError(f"{folder.path} holds a finished archive")
    folder.create()
    uri = folder.uri

    def write_partition(batches: Batches) -> Iterator[Columns]:
        filesystem = get_executor_filesystem(uri)
        for shard, records in groupby(to_records(batches), attrgetter("shard")):
            writer, part_numbers = writer_factory(filesystem), count()
            for record in records:
                if writer.records and writer.size_with(record) > max_file_bytes:
                    yield (
                        [value] for value in writer.commit(shard, next(part_numbers))
                    )
                    writer = writer_factory(filesystem)
                writer.add(record)
            yield ([value] for value in writer.commit(shard, next(part_numbers)))

    temp_name = f"_{uuid.uuid4().hex}.tmp"
    map_batches(sharded_df, write_partition, MANIFEST_SCHEMA).write.parquet(
        folder / temp_name
    )
    folder.move(temp_name, MANIFEST)
    return read_manifest(sharded_df.sparkSession, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest of a committed archive, with one row per file."""
    folder = Folder(spark, path)
    if not folder.has(MANIFEST):
        raise FileNotFoundError(f"{folder.path} holds no finished archive")
    return scan(spark, as_schema(MANIFEST_SCHEMA), [folder / MANIFEST])


def open_manifest_entry(
    filesystem: FileSystem, name: str, expected_size: int
) -> pa.NativeFile:
    """Open a file for random access and validate its size against the manifest."""
    file = filesystem.open_input_file(name)
    if file.size() != expected_size:
        file.close()
        raise ValueError(
            f"{name} is damaged: it does not have the {expected_size} bytes that were written"
        )
    return file
