"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import chain, pairwise
from tempfile import SpooledTemporaryFile
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewtide.schemas import as_schema
from reviewtide.sources.scratch import create_session_folder

Batches = Iterator[pa.RecordBatch]
Columns = Iterable[pa.Array | np.ndarray | list]

SLICE_BYTES = 2 << 20
_ROW_OVERHEAD_BYTES = 256
_READ_AHEAD_MEMORY_BYTES = 16 << 20
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def prepare_session(spark: SparkSession) -> None:
    """Configure a session to run this package's code on executors.

    Arrow batches are limited to 8 MB unless a limit is already configured. With Spark's default, the JVM and Python
    copies of a text batch use hundreds of megabytes of off-heap memory per core.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "8m")
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Ship the package source to the executors once per SparkContext, so it need not be installed on them."""
    with _ship_lock:
        if spark.sparkContext in _contexts_with_package:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, source in _iter_source_files(files("reviewtide"), "reviewtide"):
                archive.writestr(name, source)
        folder = create_session_folder(spark)
        folder.write_bytes("reviewtide-source.zip", zip_buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri}/reviewtide-source.zip")
        _contexts_with_package.add(spark.sparkContext)


def _iter_source_files(package: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields each output batch as columns in `schema` order."""
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(as_schema(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)
        # Free memory, as this worker may idle while others are busy. A pool only releases it while set as the default.
        for pool in (pa.system_memory_pool(), pa.default_memory_pool()):
            pa.set_memory_pool(pool)
            pool.release_unused()

    return df.mapInArrow(process_partition, schema)


def prefetch_batches(batches: Batches) -> Batches:
    """Buffer all of the task's input batches, then yield them unchanged.

    This prevents a deadlock in which Spark and a step with large output each block writing to the other. The buffer
    is compressed and spills to a temporary file beyond a few megabytes.
    """
    if (first_batch := next(batches, None)) is None:
        return
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with SpooledTemporaryFile(_READ_AHEAD_MEMORY_BYTES) as spool:
        with pa.ipc.new_stream(spool, first_batch.schema, options=options) as writer:
            for batch in chain([first_batch], batches):
                writer.write_batch(batch)
        del first_batch, batch
        spool.seek(0)
        yield from pa.ipc.open_stream(
            spool, options=pa.ipc.IpcReadOptions(use_threads=False)
        )


def slice_batches(
    batches: Batches, column: str, max_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices that hold at most `max_bytes` of `column`, plus one value.

    The column must contain strings, binary values, or integers that represent sizes in bytes.
    """
    for batch in batches:
        values = batch[column]
        sizes = values if pa.types.is_integer(values.type) else pc.binary_length(values)
        byte_offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1]
        slice_starts = np.flatnonzero(np.diff(byte_offsets // max_bytes, prepend=-1))
        for start, stop in pairwise([*slice_starts, len(batch)]):
            yield batch[start:stop]


def align_batches_to_groups(
    batches: Batches, is_group_start: Callable[[pa.RecordBatch], np.ndarray]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows so that no group of consecutive rows is split, yielding each batch with its group offsets.

    `is_group_start` returns a mask that marks the first row of each group.
    """
    buffer = []
    buffered_bytes = 0
    flush_threshold = SLICE_BYTES
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= flush_threshold:
            combined = pa.concat_batches(buffer)
            group_starts = np.flatnonzero(is_group_start(combined))
            if len(group_starts) > 1:
                yield combined[: group_starts[-1]], group_starts
            buffer = [combined[group_starts[-1] :]]
            buffered_bytes = buffer[0].nbytes
            flush_threshold = max(SLICE_BYTES, 2 * buffered_bytes)
    if buffer:
        combined = pa.concat_batches(buffer)
        yield combined, np.append(
            np.flatnonzero(is_group_start(combined)), len(combined)
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(list_array: pa.ListArray) -> np.ndarray:
    """Return the list offsets relative to the array's `flatten()` output."""
    offsets = list_array.offsets.to_numpy()
    return offsets - offsets[0]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and each text's byte offset. Texts must be non-null."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def batches_to_rows(batches: Batches, large_column: str) -> Iterator[dict]:
    """Yield rows as dicts, materializing one slice at a time."""
    for batch in slice_batches(batches, large_column):
        yield from batch.to_pylist()


def rows_to_batches(rows: Iterable[tuple]) -> Iterator[Columns]:
    """Group rows into columnar batches of about `SLICE_BYTES`. The last field is assumed to dominate row size."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += _ROW_OVERHEAD_BYTES + len(row[-1] or "")
        if buffered_bytes >= SLICE_BYTES:
            yield map(list, zip(*buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield map(list, zip(*buffer))
