"""Exact arithmetic on integer vectors stored as bit planes.

Plane p of a vector holds bit p of each component in two's complement, with 64 components per word. A dot product is the
sum, over all pairs of planes, of the two planes' weights times the popcount of their bitwise AND.
"""

from dataclasses import dataclass

import numpy as np

DIGIT_BITS = 16


@dataclass(frozen=True)
class BitPlanes:
    """Layout of vectors with `dimensions` components of `depth` bits. Packed arrays have shape (n, depth, words)."""

    dimensions: int
    depth: int

    @property
    def words(self) -> int:
        return -(-self.dimensions // 64)

    @property
    def digits(self) -> int:
        return -(-self.depth // DIGIT_BITS)

    def integers(self, values: np.ndarray | list) -> np.ndarray:
        """Cast values to int64 if every possible distance fits, otherwise to arbitrary-precision Python integers."""
        if self.dimensions << 2 * self.depth < 2**63:
            return np.asarray(values).astype(np.int64)
        return np.frompyfunc(int, 1, 1)(np.asarray(values, object))

    def pack(self, vectors: np.ndarray) -> np.ndarray:
        bits = np.zeros((len(vectors), self.depth, 64 * self.words), np.uint8)
        for plane in range(self.depth):
            bits[:, plane, : self.dimensions] = (vectors >> plane) & 1
        return np.packbits(bits, axis=2, bitorder="little").view("<u8")

    def from_bytes(self, data: np.ndarray) -> np.ndarray:
        return data.view("<u8").reshape(-1, self.depth, self.words)

    def dot(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute dot products of packed vectors, broadcasting over the leading axes."""
        weights = self.integers(
            [2**plane for plane in range(self.depth - 1)] + [-(2 ** (self.depth - 1))]
        )
        word_weights = np.repeat(weights, self.words)
        total = 0
        for plane, weight in enumerate(weights):
            popcounts = np.bitwise_count(left[..., plane, None, :] & right)
            total = total + weight * (
                popcounts.reshape(*popcounts.shape[:-2], len(word_weights))
                @ word_weights
            )
        return total

    def digit_sums(self, packed: np.ndarray) -> np.ndarray:
        """Sum vectors per digit to avoid overflow.

        The result has shape (digits, dimensions), where digit d has weight 2^(`DIGIT_BITS` * d).
        """
        bit_counts = np.unpackbits(
            packed.view(np.uint8), axis=2, bitorder="little"
        ).sum(axis=0, dtype=np.int64)
        bit_counts[-1] *= -1
        weighted = (
            bit_counts[:, : self.dimensions]
            << (np.arange(self.depth) % DIGIT_BITS)[:, None]
        )
        return np.add.reduceat(weighted, range(0, self.depth, DIGIT_BITS))
