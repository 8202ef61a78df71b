"""Per-source frequencies of the common terms in each language of a corpus.

A term is a run of ASCII letters and non-ASCII characters, with only A-Z lowercased. These rules apply byte by byte, so
texts are never decoded.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewtide.llm.tasks import (
    Batches,
    Columns,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    slice_batches,
    utf8_bytes,
)
from reviewtide.sizing import spread

# Maps each byte to its case-folded value, or to 0 if it is a term separator.
_TERM_BYTE_MAP = np.array(
    [
        byte if byte > 0x7F else bytes([byte]).isalpha() * (byte | 0x20)
        for byte in range(256)
    ],
    np.uint8,
)
_CHUNK_BYTES = 16 << 20


def term_counts(docs: DataFrame, min_documents: int) -> DataFrame:
    """Count each term per source (`count`) and per language (`lang_count`) in `docs` (lang, source, text).

    The input must not contain nulls. Only terms that occur in at least `min_documents` documents of their language are
    kept. Tasks pre-aggregate 16 MB of text at a time into one row per term, so frequent terms do not skew the shuffle.
    """

    def count_partition(batches: Batches) -> Iterator[Columns]:
        for chunk in _coalesce_batches(batches):
            for batch in _count_chunk_terms(chunk).to_batches(max_chunksize=1 << 15):
                yield batch.columns

    schema = "lang string, term string, documents bigint, sources array<string>, counts array<int>"
    partials = map_batches(
        spread(docs.select("lang", "source", "text")), count_partition, schema
    )
    term_window = Window.partitionBy("lang", "term")
    common = partials.withColumn(
        "is_common", F.sum("documents").over(term_window) >= min_documents
    ).filter("is_common")
    exploded = common.select(
        "lang", "term", "counts", F.posexplode("sources").alias("place", "source")
    )
    counts = exploded.groupBy("lang", "term", "source").agg(
        F.sum(F.get("counts", "place")).alias("count")
    )
    return counts.withColumn("lang_count", F.sum("count").over(term_window))


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into terms, returning the terms in order and the index of the text each came from."""
    data, offsets = utf8_bytes(texts)
    # Insert a separator at every text boundary so that terms cannot span adjacent texts.
    normalized = np.insert(_TERM_BYTE_MAP[data], offsets, 0)
    in_term = normalized != 0
    starts, stops = np.flatnonzero(in_term[1:] != in_term[:-1]).reshape(-1, 2).T
    term_offsets = lengths_to_offsets(stops - starts).astype(np.int32)
    terms = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(term_offsets), pa.py_buffer(normalized[in_term])
    )
    terms_per_text = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    return terms, np.repeat(np.arange(len(texts), dtype=np.int32), terms_per_text)


def _coalesce_batches(batches: Batches) -> Batches:
    buffer, buffered_bytes = [], 0
    for batch in slice_batches(batches, "text"):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _count_chunk_terms(chunk: pa.RecordBatch) -> pa.Table:
    """Return one row per language and term, with its document frequency and per-source occurrence counts."""
    docs = chunk.sort_by([("lang", "ascending"), ("source", "ascending")])
    terms, doc_idx = split_terms(docs["text"])
    terms = terms.dictionary_encode()
    # Sorting by term and document makes each term's occurrences contiguous by language, source and document.
    term_idx, doc_idx = np.divmod(
        np.sort(terms.indices.to_numpy() * np.int64(len(docs)) + doc_idx), len(docs)
    )
    lang_idx, source_idx = (
        docs[name].dictionary_encode().indices.to_numpy()[doc_idx]
        for name in ("lang", "source")
    )
    is_group_start = _change_mask(term_idx) | _change_mask(lang_idx)
    group_starts = np.flatnonzero(is_group_start)
    source_starts, doc_starts = (
        np.flatnonzero(is_group_start | _change_mask(idx))
        for idx in (source_idx, doc_idx)
    )
    group_offsets = np.append(group_starts, len(term_idx))
    source_offsets = np.searchsorted(source_starts, group_offsets)
    return pa.table(
        {
            "lang": docs["lang"].take(doc_idx[group_starts]),
            "term": terms.dictionary.take(term_idx[group_starts]),
            "documents": np.diff(np.searchsorted(doc_starts, group_offsets)),
            "sources": to_list_array(
                docs["source"].take(doc_idx[source_starts]), source_offsets
            ),
            "counts": to_list_array(
                np.diff(source_starts, append=len(term_idx)).astype(np.int32),
                source_offsets,
            ),
        }
    )


def _change_mask(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=values[:1] - 1) != 0
