"""Read and write token files in the Zstandard seekable format, with one frame per document.

    frame per document | index frame | seek table frame

The seek table stores each frame's compressed size, decompressed size and checksum. The index stores the token id width
and each frame's document id. Both are skippable frames, so any zstd tool can decompress a file to raw little-endian
token ids.
"""

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow.fs import FileSystem

from reviewtide.llm.archive import FileWriter, ArchiveRecord
from reviewtide.llm.tasks import SLICE_BYTES, lengths_to_offsets

# Magic numbers and the checksum flag of the seekable format.
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_SKIPPABLE_HEAD = struct.Struct("<II")
_SEEK_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")
_INDEX_ENTRY = struct.Struct("<q?")
_INDEX_ENTRIES = np.dtype([("id", "<i8"), ("is_null", "?")])
_EMPTY_TRAILER_BYTES = 2 * _SKIPPABLE_HEAD.size + 1 + _SEEK_ENTRY.size + _FOOTER.size


class TokenFileWriter(FileWriter):
    suffix = ".tokens.zst"

    def __init__(self, filesystem: FileSystem, id_bytes: int):
        super().__init__(filesystem)
        self._index = bytearray([id_bytes])
        self._seek_table = bytearray()

    def add(self, record: ArchiveRecord) -> None:
        super().add(record)
        self._index += _INDEX_ENTRY.pack(record.id or 0, record.id is None)
        self._seek_table += _SEEK_ENTRY.pack(
            len(record.compressed), len(record.plain), _checksum(record.plain)
        )

    def size_with(self, record: ArchiveRecord) -> int:
        entry_bytes = (self.records + 1) * (_INDEX_ENTRY.size + _SEEK_ENTRY.size)
        return super().size_with(record) + entry_bytes + _EMPTY_TRAILER_BYTES

    def trailer(self) -> bytes:
        index = _build_skippable_frame(_INDEX_MAGIC, self._index)
        entries = self._seek_table + _SEEK_ENTRY.pack(len(index), 0, _checksum(b""))
        footer = _FOOTER.pack(self.records + 1, _HAS_CHECKSUMS, _FOOTER_MAGIC)
        return index + _build_skippable_frame(_SEEK_TABLE_MAGIC, entries + footer)


class TokenFileReader:
    """Random-access token file reader. Reads only the trailer on open and raises `ValueError` on corrupt data."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - _FOOTER.size
        num_frames, _, magic = _FOOTER.unpack(file.read_at(_FOOTER.size, footer_offset))
        table_bytes = num_frames * _SEEK_ENTRY.size
        if magic != _FOOTER_MAGIC or table_bytes > footer_offset:
            raise ValueError("the token file does not end in a seek table")
        seek_table = np.frombuffer(
            file.read_at(table_bytes, footer_offset - table_bytes), "<u4"
        ).reshape(-1, 3)
        self._offsets = lengths_to_offsets(seek_table[:, 0])
        self._checksums = seek_table[:, 2]
        if self._offsets[-1] + _SKIPPABLE_HEAD.size + table_bytes != footer_offset:
            raise ValueError("the seek table of the token file is damaged")

        index = self._read_frames(num_frames - 1, num_frames)[_SKIPPABLE_HEAD.size :]
        self.id_bytes = index[0]
        self._index = np.frombuffer(index[1:], _INDEX_ENTRIES)
        self._token_starts = lengths_to_offsets(seek_table[:, 1]) // self.id_bytes

    def documents(
        self, doc_ids: Iterable[int] | None = None
    ) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Yield (document id, token offset in this file, tokens) per document, optionally filtered by `doc_ids`."""
        frames = np.arange(len(self._index))
        if doc_ids is not None:
            frames = frames[
                np.isin(self._index["id"], np.fromiter(doc_ids, np.int64))
                & ~self._index["is_null"]
            ]
        decompressor = zstandard.ZstdDecompressor()
        for frame, compressed in self._fetch(frames):
            try:
                decompressed = decompressor.decompress(compressed)
            except zstandard.ZstdError as error:
                raise ValueError(
                    f"frame {frame} of the token file is damaged"
                ) from error
            if _checksum(decompressed) != self._checksums[frame]:
                raise ValueError(
                    f"frame {frame} of the token file is damaged: it fails its checksum"
                )
            doc_id, is_null = self._index[frame].item()
            tokens = np.frombuffer(decompressed, f"<u{self.id_bytes}")
            yield None if is_null else doc_id, int(self._token_starts[frame]), tokens

    def _fetch(self, frames: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Yield (frame index, compressed bytes), coalescing adjacent reads to reduce object store requests."""
        is_boundary = (np.diff(frames) > 1) | (
            np.diff(self._offsets[frames] // SLICE_BYTES) > 0
        )
        for batch in filter(len, np.split(frames, np.flatnonzero(is_boundary) + 1)):
            data = self._read_frames(batch[0], batch[-1] + 1)
            bounds = (
                self._offsets[batch[0] : batch[-1] + 2] - self._offsets[batch[0]]
            ).tolist()
            for frame, start, stop in zip(batch.tolist(), bounds, bounds[1:]):
                yield frame, data[start:stop]

    def _read_frames(self, start: int, stop: int) -> bytes:
        return self._file.read_at(
            self._offsets[stop] - self._offsets[start], self._offsets[start]
        )


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return _SKIPPABLE_HEAD.pack(magic, len(payload)) + payload


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
