"""Pre-tokenize texts into words that can be encoded independently, so that each distinct word is encoded only once."""

import json
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reviewtide.llm.tasks import (
    to_list_array,
    list_offsets,
    lengths_to_offsets,
    utf8_bytes,
)

ID_LIST_TYPE = pa.list_(pa.int32())

_OTHER, _SPACE, _SMALL_LETTER, _STOP = range(4)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[list(b" \t\r\n")] = _SPACE
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _SMALL_LETTER
_BYTE_CLASSES[list(b".,")] = _STOP

_PROBE_TEXT = "The cat's  hat, the dog...\n\tand 12 other things.,Été"
_WORDS_PER_CALL = 256
_MEMORY_BYTES = 24 << 20


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts into words, returning the words in order and each text's offset into them.

    Texts are split at ASCII whitespace, and between a-z and a period or comma. Unicode normalization never crosses
    these boundaries. Finer splitting is left to the tokenizer, so there is no need to match its Unicode tables here.
    """
    data, offsets = utf8_bytes(texts)
    classes = _BYTE_CLASSES[data]
    in_word = classes != _SPACE
    is_boundary = np.empty(len(data) + 1, bool)
    is_boundary[1:-1] = (in_word[:-1] != in_word[1:]) | (
        (classes[:-1] == _SMALL_LETTER) & (classes[1:] == _STOP)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    is_word = in_word[boundaries[:-1]]
    return segments.filter(is_word), np.searchsorted(boundaries[:-1][is_word], offsets)


def lookup_word_indices(words: pa.Array, vocab: pa.Array) -> np.ndarray:
    """Return each word's index in `vocab`, an array of distinct words, or -1 if it is missing.

    Arrow rebuilds its hash table for every lookup, so the small set of distinct input words is the build side and the
    large vocabulary is the probe side.
    """
    dict_encoded = words.dictionary_encode()
    matches = pc.index_in(vocab, dict_encoded.dictionary)
    vocab_indices = np.full(len(dict_encoded.dictionary), -1, np.int32)
    vocab_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
        matches.is_valid().to_numpy(zero_copy_only=False)
    )
    return vocab_indices[dict_encoded.indices.to_numpy()]


def concatenate_ids(word_ids: pa.ListArray, text_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate per-word token ids into one list per text."""
    return to_list_array(word_ids.flatten(), list_offsets(word_ids)[text_offsets])


def pack_ids(ids: pa.ListArray, id_bytes: int = 4) -> pa.Array:
    """Pack each list of token ids into a binary value of little-endian unsigned integers."""
    data = ids.flatten().to_numpy().astype(f"<u{id_bytes}")
    buffers = [
        None,
        pa.py_buffer(list_offsets(ids).astype(np.int64) * id_bytes),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(ids), buffers)


class WordEncoder:
    """Encodes text word by word with a tokenizer file from the `tokenizers` library. Designed to be broadcast.

    The tokenizer must drop whitespace and split letters from punctuation, as those with end-of-word suffixes do.
    Truncation and padding are disabled, and no special tokens are added.
    """

    def __init__(self, tokenizer_path: str):
        definition = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        self._definition = json.dumps(
            definition | {"truncation": None, "padding": None}
        )
        expected_ids = self.tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if (
            self.encode_words(split_words(pa.array([_PROBE_TEXT]))[0])
            .flatten()
            .to_pylist()
            != expected_ids
        ):
            raise ValueError(
                f"{tokenizer_path} does not encode the words of a text independently of each other"
            )

    def __getstate__(self) -> dict[str, str]:
        return {"_definition": self._definition}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word."""
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        alpha_idx = np.flatnonzero(is_alpha)
        other_idx = np.flatnonzero(~is_alpha)
        chunks = [
            *map(self._encode_together, _iter_word_batches(words.take(alpha_idx))),
            *map(self._encode_separately, _iter_word_batches(words.take(other_idx))),
        ]
        return (
            pa.chunked_array(chunks, ID_LIST_TYPE)
            .combine_chunks()
            .take(np.argsort(np.concatenate([alpha_idx, other_idx])))
        )

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. The first `_MEMORY_BYTES` of encoded words are cached per process."""
        words, offsets = split_words(texts)
        dict_encoded = words.dictionary_encode()
        cache = self._remembered
        indices = pc.index_in(dict_encoded.dictionary, cache["word"])
        misses = dict_encoded.dictionary.filter(indices.is_null())
        merged = pa.concat_batches(
            [cache, pa.record_batch({"word": misses, "ids": self.encode_words(misses)})]
        )
        indices = pc.replace_with_mask(
            indices,
            indices.is_null(),
            np.arange(len(cache), len(merged), dtype=np.int32),
        )
        if merged.nbytes <= _MEMORY_BYTES:
            self._remembered = merged
        return concatenate_ids(
            merged["ids"].take(indices).take(dict_encoded.indices), offsets
        )

    @cached_property
    def _remembered(self) -> pa.RecordBatch:
        return pa.record_batch(
            {"word": pa.array([], pa.string()), "ids": pa.array([], ID_LIST_TYPE)}
        )

    @cached_property
    def _ends_word(self) -> np.ndarray:
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocab = self.tokenizer.get_vocab()
        is_word_end = np.zeros(max(vocab.values()) + 1, bool)
        is_word_end[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        return is_word_end

    def _encode_together(self, words: list[str]) -> pa.ListArray:
        """Encode alphabetic words as one string, which is twice as fast, and split the ids at end-of-word tokens.

        Each word has at least one end-of-word token, so if the counts match, each has exactly one.
        """
        [encoding] = self.tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            to_list_array(ids, np.append(0, ends))
            if len(ends) == len(words)
            else self._encode_separately(words)
        )

    def _encode_separately(self, words: list[str]) -> pa.ListArray:
        ids = [
            self.tokenizer.encode(word, add_special_tokens=False).ids for word in words
        ]
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.int32),
            lengths_to_offsets(np.fromiter(map(len, ids), int)),
        )


def _iter_word_batches(words: pa.Array) -> Iterator[list[str]]:
    for start in range(0, len(words), _WORDS_PER_CALL):
        yield words.slice(start, _WORDS_PER_CALL).to_numpy(
            zero_copy_only=False
        ).tolist()
