"""Task-side logic for the Jaccard join: MinHash signatures, Bayesian candidate pruning and exact verification."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from reviewtide.llm.corpus import UNSPACED_SCRIPT_PATTERN, validate_fraction
from reviewtide.llm.tasks import list_offsets, lengths_to_offsets

# MinHash values are truncated to 16 bits so that a band of four packs into one 64-bit integer.
VALUES_PER_BAND = 4
_BANDS_PER_CHECK = 4
_WORDS_PER_BATCH = 1 << 20

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Text is lowercased and split on whitespace. In unspaced scripts, such as Chinese or Thai, each character is
    treated as a word. A text with fewer than `width` words produces a single shingle.

    `tolerance` is the allowed false negative probability for LSH banding and for each pruning check.
    """

    width: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        validate_fraction("threshold", self.threshold)
        validate_fraction("tolerance", self.tolerance)
        if self.width < 1:
            raise ValueError(f"a shingle needs at least one word: {self.width}")

    @cached_property
    def bands(self) -> int:
        """The number of LSH bands needed for a pair at the threshold to collide in at least one, within `tolerance`."""
        miss_prob = 1 - self.threshold**VALUES_PER_BAND
        return (
            max(1, math.ceil(math.log(self.tolerance, miss_prob))) if miss_prob else 1
        )

    def least_matches(self, num_compared: int) -> int:
        """Return the minimum matches in `num_compared` values for P(similarity >= threshold) to reach `tolerance`.

        Under a uniform prior, the similarity given m matches in n values follows Beta(m + 1, n - m + 1). Its mass above
        the threshold t equals the Binomial(n + 1, t) CDF at m (Satuluri and Parthasarathy, "Bayesian Locality Sensitive
        Hashing for Fast Similarity Search", 2012).
        """
        pmf = np.ones(1)
        for _ in range(num_compared + 1):
            pmf = np.convolve(pmf, [1 - self.threshold, self.threshold])
        return min(num_compared, int(np.searchsorted(np.cumsum(pmf), self.tolerance)))

    def sketch(self, texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Return each text's word-sequence digest, shingle count and MinHash signature packed into bands."""
        vocab, shingles, offsets = self._shingles(texts)
        vocab_bytes = vocab.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, [*vocab_bytes, b""]), np.uint64
        )
        hashes = np.zeros(len(shingles), np.uint64)
        for column in shingles.T:
            hashes = _mix_bits(hashes ^ word_hashes[column])
        digests = [
            xxhash.xxh3_128_digest(hashes[start:stop])
            for start, stop in pairwise(offsets)
        ]

        seeds = _mix_bits(
            _mix_bits(np.arange(1, self.bands * VALUES_PER_BAND + 1, dtype=np.uint64))
        )
        low = hashes.astype(np.uint32)
        high = (hashes >> 32).astype(np.uint32)
        signatures = np.empty((len(texts), len(seeds)), np.uint16)
        permuted = np.empty_like(low)
        for column, multiplier in enumerate(seeds.astype(np.uint32) | 1):
            np.multiply(low, multiplier, out=permuted)
            permuted += high
            signatures[:, column] = np.minimum.reduceat(permuted, offsets[:-1])
        return digests, np.diff(offsets), signatures.view(np.int64)

    def plausible(self, bands: np.ndarray, pairs: Pairs, band: int) -> Pairs:
        """Prune the candidate pairs that collide in `band`, skipping those that also collide in an earlier band.

        MinHash values are compared 16 at a time. A pair is dropped as soon as it is too unlikely to meet the threshold.
        """
        left, right = pairs
        for earlier_band in bands.T[:band]:
            is_new = earlier_band[left] != earlier_band[right]
            left, right = left[is_new], right[is_new]
            if not len(left):
                return left, right
        signatures, matches = bands.view(np.uint16), 0
        for start, stop, min_matches in self._looks:
            matches = matches + (
                signatures[left, start:stop] == signatures[right, start:stop]
            ).sum(axis=1)
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right

    def linked(self, texts: pa.Array, pairs: Pairs) -> Pairs:
        """Return the pairs whose exact similarity meets the threshold. Shingles are compared by value, not by hash."""
        shingle_ids, row_ids = self._shingle_sets(texts)
        left, right = pairs
        sizes = np.bincount(row_ids)
        intersection = _intersection_sizes(row_ids, shingle_ids, pairs)
        meets_threshold = (
            intersection / (sizes[left] + sizes[right] - intersection) >= self.threshold
        )
        return left[meets_threshold], right[meets_threshold]

    def near_centre(self, texts: pa.Array, votes: np.ndarray) -> np.ndarray:
        """Return a mask of the texts close enough to the consensus set that any two of them must meet the threshold.

        The consensus set holds the shingles found in a majority of the texts, weighted by `votes`. If two sets are
        missing l and m of its c shingles and have a and b extra ones, their similarity is at least
        (c - l - m) / (c + a + b). This bound lies between (c - 2l) / (c + 2a) and (c - 2m) / (c + 2b), each of which
        depends on only one text.
        """
        shingle_ids, row_ids = self._shingle_sets(texts)
        in_consensus = 2 * np.bincount(shingle_ids, votes[row_ids]) > votes.sum()
        consensus_size = in_consensus.sum()
        num_shared = np.bincount(row_ids, in_consensus[shingle_ids])
        num_missing = consensus_size - num_shared
        num_extra = np.bincount(row_ids) - num_shared
        return (consensus_size - 2 * num_missing) / (
            consensus_size + 2 * num_extra
        ) >= self.threshold

    def _shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as parallel arrays of shingle ids and row indices."""
        _, shingles, offsets = self._shingles(texts)
        packed = pa.Array.from_buffers(
            pa.binary(shingles[0].nbytes), len(shingles), [None, pa.py_buffer(shingles)]
        )
        shingle_ids = packed.dictionary_encode().indices.to_numpy().astype(np.int64)
        keys = np.sort(
            shingle_ids * len(texts)
            + np.repeat(np.arange(len(texts)), np.diff(offsets))
        )
        return np.divmod(keys[np.diff(keys, prepend=-1) > 0], len(texts))

    @cached_property
    def _looks(self) -> list[tuple[int, int, int]]:
        bounds = [
            band * VALUES_PER_BAND
            for band in (*range(0, self.bands, _BANDS_PER_CHECK), self.bands)
        ]
        return [
            (start, stop, self.least_matches(stop)) for start, stop in pairwise(bounds)
        ]

    def _shingles(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the vocabulary, a row of word ids per shingle (short texts padded with -1) and per-text offsets."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), UNSPACED_SCRIPT_PATTERN, r" \0 "
        )
        words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(normalized))
        encoded = words.flatten().dictionary_encode()
        word_offsets = list_offsets(words)
        lengths = np.diff(word_offsets)
        pad_positions = np.repeat(word_offsets[1:], np.maximum(self.width - lengths, 0))
        windows = sliding_window_view(
            np.insert(encoded.indices.to_numpy(), pad_positions, -1), self.width
        )
        counts = np.maximum(lengths - self.width + 1, 1)
        starts = np.arange(counts.sum()) + np.repeat(
            np.arange(len(texts)) * (self.width - 1), counts
        )
        return (
            encoded.dictionary,
            np.ascontiguousarray(windows[starts]),
            lengths_to_offsets(counts),
        )


def find_component_roots(num_rows: int, pairs: Pairs) -> np.ndarray:
    """Return the smallest row index in each row's connected component, treating `pairs` as edges."""
    roots = np.arange(num_rows)
    left, right = pairs
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def _intersection_sizes(
    row_ids: np.ndarray, shingle_ids: np.ndarray, pairs: Pairs
) -> np.ndarray:
    """Compute pairwise intersection sizes from distinct (row, shingle) entries, using bitsets of shared shingles."""
    is_shared = np.bincount(shingle_ids) > 1
    bit_indices = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    bitsets = np.zeros((row_ids.max() + 1, is_shared.sum() // 64 + 1), np.uint64)
    flat_indices = (
        row_ids[is_shared[shingle_ids]] * bitsets.shape[1] + bit_indices // 64
    )
    np.add.at(
        bitsets.reshape(-1),
        flat_indices,
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )
    num_batches = len(pairs[0]) * bitsets.shape[1] // _WORDS_PER_BATCH + 1
    batches = zip(*(np.array_split(side, num_batches) for side in pairs))
    return np.concatenate(
        [
            np.bitwise_count(bitsets[a] & bitsets[b]).sum(axis=1, dtype=np.int64)
            for a, b in batches
        ]
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer: multiply by 2^64 divided by the golden ratio, then xorshift."""
    product = values * np.uint64(0x9E3779B97F4A7C15)
    return product ^ (product >> 32)
