"""BPE encoding with a lookup table of the corpus's distinct words, and decoding with a vocabulary lookup.

Merging is the expensive part of BPE and words repeat heavily, so each distinct word is encoded once for the whole
corpus. Joining the token ids back is highly skewed, so the join is split in two. The most frequent words, up to a size
limit, are broadcast and joined map-side. Only occurrences of the remaining rare words are shuffled to the word table,
then merged back into their documents by position. For that merge, each document is shuffled as its `outline` column:
the compressed indices of its frequent words, a third the size of its text.
"""

from collections.abc import Iterator
from copy import copy
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewtide.llm.corpus import ROW_KEY_TYPE, keyed_texts
from reviewtide.llm.tasks import (
    Batches,
    Columns,
    to_list_array,
    list_offsets,
    map_batches,
    lengths_to_offsets,
    prefetch_batches,
    slice_batches,
)
from reviewtide.llm.words import (
    ID_LIST_TYPE,
    WordEncoder,
    concatenate_ids,
    pack_ids,
    lookup_word_indices,
    split_words,
)
from reviewtide.schemas import TEXT, build_schema
from reviewtide.session import settings
from reviewtide.sizing import spread
from reviewtide.sources.scratch import materialize

# A Python worker needs about 25 times the slice size in memory, outside the executor heap.
_TEXT_SLICE_BYTES = 1 << 20
_WORD_INDEX_SLICE_BYTES = 1 << 19
_ID_SLICE_BYTES = 1 << 19
_MAX_FREQUENT_WORD_BYTES = 256
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def encode(
    docs_df: DataFrame, tokenizer_path: str, broadcast_bytes: int = 24 << 20
) -> DataFrame:
    """Encode each full text in `docs_df` (doc_id, text) exactly as the tokenizer does without adding special tokens.

    Returns `doc_id`, `n_tokens`, `ids`, and the same ids as little-endian unsigned 32-bit integers in `packed_ids`.
    `broadcast_bytes` limits the size of the frequent-word broadcast and only affects performance.

    Each input row produces one output row, including duplicates and rows with a null id. Null and blank texts produce
    no token ids. Other columns are ignored, and empty input returns an empty result.
    """
    sc = docs_df.sparkSession.sparkContext
    texts_df = spread(keyed_texts(docs_df))
    words_df = _materialize_and_clean_shuffle(
        build_word_table(texts_df, tokenizer_path)
    )
    is_frequent = _frequent_word_filter(words_df, broadcast_bytes)
    frequent_table = (
        words_df.filter(is_frequent).toArrow().sort_by([("count", "descending")])
    )
    frequent_words_bc = sc.broadcast(
        frequent_table["word"].combine_chunks().cast(pa.string())
    )
    frequent_ids_bc = sc.broadcast(
        frequent_table["ids"].combine_chunks().cast(ID_LIST_TYPE)
    )

    rare_ids_df = (
        _extract_rare_words(texts_df, frequent_words_bc)
        .join(words_df.filter(~is_frequent), "word")
        .select("key", "position", "ids")
    )
    # A document's rare words are scattered across partitions, so map-side aggregation would not reduce the shuffle.
    rare_df = (
        rare_ids_df.repartition("key")
        .groupBy("key")
        .agg(F.collect_set(F.struct("position", "ids")).alias("rare"))
    )
    return _assemble_token_ids(
        _join_rare_words(
            _index_frequent_words(texts_df, frequent_words_bc),
            _materialize_and_clean_shuffle(rare_df),
        ),
        frequent_ids_bc,
    )


def encode_to_table(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Run `encode` and materialize the result in the shared scratch folder.

    This uses disk to save memory. Decoding directly from `encode` runs in the same tasks, with two Python workers each.
    """
    encoded_df = encode(docs_df, tokenizer_path)
    with settings(
        docs_df.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        return _materialize_and_clean_shuffle(encoded_df)


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace the `ids` column with `decoded` text, matching the tokenizer's output with special tokens kept.

    Ids are looked up by index in the broadcast vocabulary, in batches, with no explode or shuffle. Null and unknown
    ids are skipped, and a null or empty list decodes to an empty string. Each input row produces one output row.
    Other columns are preserved, except that an existing `decoded` column is overwritten.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    decoder = tokenizer.decoder
    id_to_piece = {token_id: piece for piece, token_id in tokenizer.get_vocab().items()}
    vocabulary = pa.array(
        map(id_to_piece.get, range(max(id_to_piece, default=0) + 1)), pa.string()
    )
    vocabulary_bc = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)
    nested_df = encoded_df.withColumn("decoded", F.lit(True)).select(
        F.struct("*").dropFields("ids").alias("row"),
        F.coalesce("ids", F.array()).alias("ids"),
        (4 * F.array_size("ids").cast("bigint")).alias("id_bytes"),
    )

    def decode_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(
            prefetch_batches(batches), "id_bytes", _ID_SLICE_BYTES
        ):
            pieces = _pieces(batch["ids"], vocabulary_bc.value)
            # Without a decoder, pieces are joined by spaces.
            texts = (
                list(map(decoder.decode, pieces.to_pylist()))
                if decoder
                else pc.binary_join(pieces, " ")
            )
            yield batch["row"], texts

    decoded_df = map_batches(
        nested_df,
        decode_batches,
        build_schema(row=nested_df.schema["row"].dataType, decoded=TEXT),
    )
    return decoded_df.select(
        F.col("row").withField("decoded", F.col("decoded")).alias("row")
    ).select("row.*")


def build_word_table(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each distinct `word` in the `text` column with its `count` and token `ids`."""
    encoder_bc = docs_df.sparkSession.sparkContext.broadcast(
        WordEncoder(tokenizer_path)
    )

    def count_words(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(prefetch_batches(batches), "text"):
            yield split_words(batch["text"])[0].value_counts().flatten()

    def encode_words(batches: Batches) -> Iterator[Columns]:
        # Use a copy so the tokenizer is freed with the task; the broadcast value stays in the worker across stages.
        task_encoder = copy(encoder_bc.value)
        for batch in slice_batches(prefetch_batches(batches), "word"):
            yield *batch.columns, task_encoder.encode_words(batch["word"])

    partial_counts_df = map_batches(
        docs_df.select("text").dropna(), count_words, "word string, count bigint"
    )
    word_counts_df = partial_counts_df.groupBy("word").agg(
        F.sum("count").alias("count")
    )
    return map_batches(
        word_counts_df, encode_words, "word string, count bigint, ids array<int>"
    )


def _pieces(ids: pa.ListArray, vocabulary: pa.Array) -> pa.ListArray:
    """Look up the vocabulary pieces for each id list, skipping null and unknown ids."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    pieces = vocabulary.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocabulary)))
    )
    valid_offsets = lengths_to_offsets(pieces.is_valid().to_numpy(zero_copy_only=False))
    return to_list_array(pieces.drop_null(), valid_offsets[list_offsets(ids)])


def _materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize `df` and immediately delete its shuffle files to free disk space."""
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def _frequent_word_filter(words_df: DataFrame, max_bytes: int) -> Column:
    """Build a predicate that selects the most frequent words whose rows total at most `max_bytes`."""
    is_short = F.octet_length("word") <= _MAX_FREQUENT_WORD_BYTES
    frequency_bucket = F.floor(8 * F.log2("count"))
    row_bytes = F.octet_length("word") + 4 * F.size("ids") + 8
    bucket_sizes = sorted(
        words_df.filter(is_short)
        .groupBy(frequency_bucket)
        .agg(F.sum(row_bytes))
        .collect(),
        reverse=True,
    )
    cutoff = np.searchsorted(
        np.cumsum([size for _, size in bucket_sizes]), max_bytes, side="right"
    )
    return (
        is_short & (frequency_bucket >= bucket_sizes[cutoff - 1][0])
        if cutoff
        else F.lit(False)
    )


def _extract_rare_words(texts_df: DataFrame, frequent_words_bc: Broadcast) -> DataFrame:
    def find_rare_words(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(
            prefetch_batches(batches), "text", _TEXT_SLICE_BYTES
        ):
            words, offsets = split_words(batch["text"])
            rare_indices = np.flatnonzero(
                lookup_word_indices(words, frequent_words_bc.value) < 0
            )
            doc_indices = np.searchsorted(offsets, rare_indices, side="right") - 1
            yield batch["key"].take(doc_indices), rare_indices - offsets[
                doc_indices
            ], words.take(rare_indices)

    return map_batches(
        texts_df, find_rare_words, f"key {ROW_KEY_TYPE}, position int, word string"
    )


def _index_frequent_words(
    texts_df: DataFrame, frequent_words_bc: Broadcast
) -> DataFrame:
    """Encode each text as compressed 1-based indices into the frequent words, with 0 for a rare word."""

    def index_words(batches: Batches) -> Iterator[Columns]:
        compressor = zstandard.ZstdCompressor(level=1)
        for batch in slice_batches(
            prefetch_batches(batches), "text", _TEXT_SLICE_BYTES
        ):
            words, offsets = split_words(batch["text"])
            word_indices = lookup_word_indices(words, frequent_words_bc.value) + 1
            # Group bytes of equal significance to improve compression.
            planes = word_indices.astype("<i4").view(np.uint8).reshape(-1, 4).T
            compressed = [
                compressor.compress(planes[:, start:stop].tobytes())
                for start, stop in pairwise(offsets)
            ]
            yield batch["key"], 4 * np.diff(offsets), compressed

    return map_batches(
        texts_df,
        index_words,
        f"key {ROW_KEY_TYPE}, unpacked_bytes bigint, outline binary",
    )


def _join_rare_words(indexed_df: DataFrame, rare_df: DataFrame) -> DataFrame:
    """Force a shuffle join so that indexing and assembly do not share a task, which would need two Python workers."""
    if rare_df.isEmpty():
        # Spark optimizes away a join with an empty table, and may remove its shuffle too.
        indexed_df = indexed_df.hint("rebalance", "key")
    return indexed_df.join(rare_df.hint("merge"), "key", "left")


def _assemble_token_ids(docs_df: DataFrame, frequent_ids_bc: Broadcast) -> DataFrame:
    def assemble_batches(batches: Batches) -> Iterator[Columns]:
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in slice_batches(
            prefetch_batches(batches), "unpacked_bytes", _WORD_INDEX_SLICE_BYTES
        ):
            index_buffers = map(decompress, batch["outline"].to_pylist())
            planes = [
                np.frombuffer(buffer, np.uint8).reshape(4, -1)
                for buffer in index_buffers
            ]
            offsets = lengths_to_offsets(np.array([plane.shape[1] for plane in planes]))
            word_indices = np.hstack(planes).T.ravel().view("<i4") - 1

            positions_in_doc, rare_ids = batch["rare"].flatten().flatten()
            rare_positions = (
                offsets[pc.list_parent_indices(batch["rare"]).to_numpy()]
                + positions_in_doc.to_numpy()
            )
            frequent_positions = np.flatnonzero(word_indices >= 0)
            id_lookup = pa.concat_arrays(
                [
                    frequent_ids_bc.value.take(word_indices[frequent_positions]),
                    rare_ids.cast(ID_LIST_TYPE),
                ]
            )
            word_indices[np.append(frequent_positions, rare_positions)] = np.arange(
                len(id_lookup)
            )
            ids = concatenate_ids(id_lookup.take(word_indices), offsets)
            yield batch["key"].field("doc_id"), ids.value_lengths(), ids, pack_ids(ids)

    return map_batches(
        docs_df,
        assemble_batches,
        "doc_id bigint, n_tokens bigint, ids array<int>, packed_ids binary",
    )
