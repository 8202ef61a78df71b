"""Document fingerprints that can be added and subtracted: a homomorphic hash of the multiset of paragraphs.

Each paragraph hashes to a wide vector of 32-bit lanes, and a fingerprint is the sum of those vectors modulo 2^32
(Bellare and Micciancio, 1997). Fingerprints are independent of paragraph order and can be updated incrementally
without rereading the rest of the text.

The first lane holds the paragraph count, and the uniform lanes distinguish multisets. The remaining lanes follow a
Cauchy distribution. In those lanes, the scale of the difference between two fingerprints is the number of unshared
paragraphs, whether distinct or repeated (Indyk, "Stable distributions, pseudorandom generators, embeddings", 2006).

All functions are row-wise column expressions. They require no shuffle and read no other columns, so duplicate rows get
equal values and empty input returns an empty result.
"""

from collections.abc import Callable
from hashlib import shake_128

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reviewtide.functions.columns import ColumnOrName
from reviewtide.llm.tasks import prepare_session

UNIFORM_LANES = 31
CAUCHY_LANES = 128
LANES = 1 + UNIFORM_LANES + CAUCHY_LANES
EMPTY_FINGERPRINT = bytes(4 * LANES)
_DIGEST_BYTES = 4 * UNIFORM_LANES + 2 * CAUCHY_LANES
_CAUCHY_SCALE = 64
# Inverse CDF lookup table mapping each 16-bit value to a Cauchy quantile.
_CAUCHY = np.rint(
    _CAUCHY_SCALE * np.tan(np.pi * ((np.arange(2**16) + 0.5) / 2**16 - 0.5))
).astype("<i4")
_PARAGRAPH_BATCH_SIZE = 4096


def fingerprint(text: ColumnOrName) -> Column:
    """Compute the 640-byte fingerprint of a full text.

    A paragraph is any non-empty line, with no normalization. Null and empty texts return `EMPTY_FINGERPRINT`.
    Duplicate paragraphs are counted modulo 2^32.
    """
    return _apply_arrow_udf(_fingerprint_batch, "binary", text)


def insert_paragraphs(earlier: ColumnOrName, text: ColumnOrName) -> Column:
    """Add the paragraphs of `text` to the `earlier` fingerprint. Nulls are treated as empty."""
    return _apply_arrow_udf(_insert_batch, "binary", earlier, text)


def delete_paragraphs(earlier: ColumnOrName, text: ColumnOrName) -> Column:
    """Subtract the paragraphs of `text` from the `earlier` fingerprint.

    This is the inverse of `insert_paragraphs`. Deleting an absent paragraph cancels a later insertion of it.
    """
    return _apply_arrow_udf(_delete_batch, "binary", earlier, text)


def estimate_jaccard(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Estimate the Jaccard similarity of two paragraph multisets from their fingerprints.

    Paragraphs are weighted by occurrence count. The standard error is about 0.03 at a similarity of 0.8 and at most
    0.07, for texts of up to a million paragraphs.

    The result is between 0 and 1, and is exactly 1 for equal fingerprints. Nulls are treated as empty.
    """
    return _apply_arrow_udf(_estimate_jaccard_batch, "double", first, second)


def _apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: ColumnOrName
) -> Column:
    prepare_session(SparkSession.active())
    return F.arrow_udf(func, return_type)(*columns)


def _fingerprint_batch(texts: pa.Array) -> pa.Array:
    return _pack(_sum_paragraph_vectors(texts))


def _insert_batch(earlier: pa.Array, texts: pa.Array) -> pa.Array:
    return _pack(_unpack(earlier) + _sum_paragraph_vectors(texts))


def _delete_batch(earlier: pa.Array, texts: pa.Array) -> pa.Array:
    return _pack(_unpack(earlier) - _sum_paragraph_vectors(texts))


def _estimate_jaccard_batch(first: pa.Array, second: pa.Array) -> pa.Array:
    left, right = _unpack(first), _unpack(second)
    abs_diffs = np.abs((left - right)[:, -CAUCHY_LANES:].astype(np.float64))
    # The geometric mean of absolute Cauchy samples estimates their scale parameter.
    estimate = np.exp(np.log(np.maximum(abs_diffs, 0.25)).mean(axis=1)) / _CAUCHY_SCALE
    counts = [np.maximum(lanes[:, 0], 0).astype(np.float64) for lanes in (left, right)]
    total = np.maximum(counts[0] + counts[1], 1)
    l1_distance = np.clip(estimate, np.maximum(np.abs(counts[0] - counts[1]), 1), total)
    return pa.array(
        np.where(
            (left == right).all(axis=1),
            1,
            (total - l1_distance) / (total + l1_distance),
        )
    )


def _sum_paragraph_vectors(texts: pa.Array) -> np.ndarray:
    sums = np.zeros((len(texts), LANES), "<i4")
    for total, text in zip(sums, texts.cast(pa.binary())):
        paragraphs = list(filter(None, (text.as_py() or b"").split(b"\n")))
        for start in range(0, len(paragraphs), _PARAGRAPH_BATCH_SIZE):
            total += _hash_to_vectors(
                paragraphs[start : start + _PARAGRAPH_BATCH_SIZE]
            ).sum(axis=0, dtype=np.int32)
    return sums


def _hash_to_vectors(paragraphs: list[bytes]) -> np.ndarray:
    digests = b"".join(
        [shake_128(paragraph).digest(_DIGEST_BYTES) for paragraph in paragraphs]
    )
    hashes = np.frombuffer(digests, np.uint8).reshape(-1, _DIGEST_BYTES)
    uniform = hashes[:, : 4 * UNIFORM_LANES].view("<i4")
    cauchy_indices = hashes[:, 4 * UNIFORM_LANES :].view("<u2")
    return np.concatenate(
        [np.ones((len(hashes), 1), "<i4"), uniform, _CAUCHY[cauchy_indices]], axis=1
    )


def _pack(lanes: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in lanes], pa.binary())


def _unpack(fingerprints: pa.Array) -> np.ndarray:
    values = [value or EMPTY_FINGERPRINT for value in fingerprints.to_pylist()]
    return np.frombuffer(b"".join(values), "<i4").reshape(len(values), LANES)
