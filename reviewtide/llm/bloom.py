"""A blocked Bloom filter (Putze et al., 2007), built and probed with DataFrame functions.

Use it to prefilter a join so that rows that cannot match are not shuffled.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.sources.scratch import materialize

WORDS_PER_BLOCK = 8
BLOCK_BYTES = 8 * WORDS_PER_BLOCK
MAX_FILTER_BYTES = 32 << 20


class BlockedBloomFilter:
    """Bloom filter over the rows of `keys_df`. A key sets one bit in each of the eight words of one 512-bit block.

    A probe therefore needs a single lookup in the broadcast block table. At 16 bits per key, the false positive rate
    is about 0.1%. The filter size is capped at `max_bytes`: beyond that, more keys raise the false positive rate but
    never cause false negatives.
    """

    def __init__(
        self,
        keys_df: DataFrame,
        bits_per_key: int = 16,
        max_bytes: int = MAX_FILTER_BYTES,
    ):
        self._keys = keys_df.columns
        target_bytes = min(max_bytes, keys_df.count() * bits_per_key / 8)
        self._block_count = max(1, math.ceil(target_bytes / BLOCK_BYTES))
        one = F.lit(1).cast("bigint")
        words = [
            F.bit_or(F.call_function("shiftleft", one, bit)).alias(name)
            for name, bit in _word_bits().items()
        ]
        self._blocks = materialize(
            self._addressed(keys_df)
            .groupBy(F.col("_block").alias("_number"))
            .agg(*words)
        )

    def possible_hits(self, df: DataFrame) -> DataFrame:
        """Return rows whose key may be in the filter. Key column names and types must match those of `keys_df`."""
        return self._probe(df, "semi")

    def certain_misses(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is definitely not in the filter, the complement of `possible_hits`."""
        return self._probe(df, "anti")

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        bits_are_set = (F.getbit(name, bit) == 1 for name, bit in _word_bits().items())
        is_hit = reduce(and_, bits_are_set, F.col("_block") == F.col("_number"))
        return (
            self._addressed(df)
            .join(F.broadcast(self._blocks), is_hit, how)
            .drop("_block", "_pattern")
        )

    def _addressed(self, df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("_pattern", F.xxhash64(*self._keys))
        return hashed_df.withColumn(
            "_block", F.pmod(F.xxhash64("_pattern"), F.lit(self._block_count))
        )


def _word_bits() -> dict[str, Column]:
    """Map each word column of a block to the bit position selected by the key hash in `_pattern`."""
    return {
        f"_word_{word}": F.shiftright("_pattern", 6 * word).bitwiseAND(63).cast("int")
        for word in range(WORDS_PER_BLOCK)
    }
