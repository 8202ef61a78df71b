"""Detect benchmark items in training documents with size-partitioned MinHash containment search.

A short item has very low Jaccard similarity to a long document that contains it, so no single signature length suits
all pairs. As in LSH Ensemble (Zhu et al., 2016), documents and items are partitioned by size in powers of two. The size
bounds of two partitions and the containment threshold determine the required signature length.

Signatures use one permutation hashing (Li et al., 2012): the leading bits of a shingle's hash select a bin, and the
minimum hash in a bin is its MinHash value. Once sorted, a hash is its bin's minimum if it differs from its predecessor
in those bits. One sorted array therefore holds the signatures of every length, and one join covers all partitions.

Everything runs in the JVM, and no document text is shuffled to find or verify a match.
"""

import math
from collections.abc import Callable
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.functions.columns import evaluate_once
from reviewtide.llm.bloom import BlockedBloomFilter
from reviewtide.llm.containment import (
    join_index,
    min_shared_shingles,
    shingle_hashes,
    shingles,
    verify_containment,
    words,
)
from reviewtide.llm.corpus import (
    UNSPACED_SCRIPT_PATTERN,
    validate_fraction,
    keyed_rows,
    keyed_texts,
    row_key,
)
from reviewtide.sizing import spread
from reviewtide.sources.scratch import materialize

_MAX_REQUIRED_COLLISIONS = 16
# Class c covers sizes with bit length c; arrays always have fewer than 2^31 elements.
_SIZE_CLASSES = range(1, 32)

_ShingleFunction = Callable[[Column, int], Column]


class _ShingleConfig(NamedTuple):
    """Shingle `widths` in descending order: the configured width, then the word counts of any shorter items."""

    widths: list[int]

    def of_item(self, shingle_fn: _ShingleFunction) -> Column:
        return F.coalesce(
            *(
                F.when(F.size("words") >= width, shingle_fn(F.col("words"), width))
                for width in self.widths
            )
        )

    def of_document(self, shingle_fn: _ShingleFunction) -> Column:
        return evaluate_once(
            _tokenize_text(),
            lambda tokens: F.concat(
                *(shingle_fn(tokens, width) for width in self.widths)
            ),
        )


class SignatureParams(NamedTuple):
    """Documents with under 2^c shingles use 2^(c + `extra_bits`) bins; a candidate must collide in `needed` of them."""

    extra_bits: int
    needed: int


def tune_signature_params(
    item_size: int, threshold: float, miss_probability: float
) -> SignatureParams:
    """Choose the shortest signature that meets `miss_probability` for contained items of at least `item_size` shingles.

    Requiring multiple collisions filters out documents that share only a common phrase with the item.
    """
    shared = min_shared_shingles(item_size, threshold)
    min_collisions = min(math.ceil(shared / 2), _MAX_REQUIRED_COLLISIONS)

    def estimate_miss_probability(extra_bits: int) -> float:
        # At the threshold, the union of document and item is at most 1 / threshold times the document size.
        shingles_per_bin = 2.0**-extra_bits / threshold
        p_bin_min = -math.expm1(-shingles_per_bin) / shingles_per_bin
        return sum(
            math.comb(shared, hits)
            * p_bin_min**hits
            * (1 - p_bin_min) ** (shared - hits)
            for hits in range(min_collisions)
        )

    candidate_bits = count(-shared.bit_length())
    return SignatureParams(
        next(
            bits
            for bits in candidate_bits
            if estimate_miss_probability(bits) <= miss_probability
        ),
        min_collisions,
    )


def find_contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Find pairs of document (doc_id, text) and item (item_id, text) whose shingle containment meets `threshold`.

    Returns `doc_id`, `item_id`, `shared_shingles`, `item_shingles` and their exact ratio, `containment`. The false
    negative rate for a pair right at the threshold is about `miss_probability`.

    An item with fewer than `width` words is a single shingle that must match in full, so exclude trivial items like
    "Yes" from the input. In scripts without spaces, each character is a word. Null and empty texts match nothing, and
    long texts are never truncated. Rows with the same id and text count once, null ids are reported as null, and other
    columns are ignored. The result is empty if either input is empty.
    """
    return _find_matches(docs_df, items_df, width, threshold, miss_probability).select(
        "key.doc_id",
        "needle.item_id",
        F.col("shared").alias("shared_shingles"),
        F.col("size").cast("bigint").alias("item_shingles"),
        "containment",
    )


def drop_contaminated(
    docs_df: DataFrame,
    items_df: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Drop documents matched by `find_contamination`, preserving all columns and duplicates in the remaining rows."""
    contaminated_df = materialize(
        _find_matches(docs_df, items_df, width, threshold, miss_probability)
        .select("key")
        .distinct()
    )
    bloom_filter = BlockedBloomFilter(contaminated_df)
    keyed_df = keyed_rows(docs_df)
    false_positives_df = bloom_filter.possible_hits(keyed_df).join(
        contaminated_df, "key", "anti"
    )
    return (
        bloom_filter.certain_misses(keyed_df).union(false_positives_df).select("row.*")
    )


def _find_matches(
    docs_df: DataFrame,
    items_df: DataFrame,
    width: int,
    threshold: float,
    miss_probability: float,
) -> DataFrame:
    validate_fraction("threshold", threshold)
    validate_fraction("miss_probability", miss_probability)
    texts_df = keyed_texts(docs_df)
    item_words_df = items_df.select(
        row_key("item_id").alias("needle"), _tokenize_text().alias("words")
    ).distinct()
    short_lengths_df = (
        item_words_df.select(F.size("words").alias("length"))
        .filter(F.col("length").between(1, width - 1))
        .distinct()
    )
    shingle_config = _ShingleConfig(
        [
            width,
            *sorted((row.length for row in short_lengths_df.collect()), reverse=True),
        ]
    )
    candidates_df = materialize(
        _find_candidate_pairs(
            spread(texts_df), item_words_df, shingle_config, threshold, miss_probability
        )
    )

    candidate_texts_df = BlockedBloomFilter(candidates_df.select("key")).possible_hits(
        texts_df
    )
    doc_shingles_df = candidate_texts_df.select(
        "key", F.explode(shingle_config.of_document(shingles)).alias("shingle")
    )
    item_shingles_df = item_words_df.select(
        "needle", shingle_config.of_item(shingles).alias("shingles")
    )
    return verify_containment(
        candidates_df, doc_shingles_df, item_shingles_df, threshold
    )


def _tokenize_text() -> Column:
    # The first character class is a fast path that rejects code points below all the unspaced scripts.
    return words(
        F.regexp_replace(
            "text", rf"[[^\x00-\u0DFF]&&{UNSPACED_SCRIPT_PATTERN}]", " $0 "
        )
    )


def _find_candidate_pairs(
    texts_df: DataFrame,
    item_words_df: DataFrame,
    shingle_config: _ShingleConfig,
    threshold: float,
    miss_probability: float,
) -> DataFrame:
    """Return the pairs (key, needle) with at least the required number of signature collisions."""
    params = [
        tune_signature_params(2 ** (size_class - 1), threshold, miss_probability)
        for size_class in _SIZE_CLASSES
    ]
    param_arrays = {
        name: F.lit(list(values))
        for name, values in zip(SignatureParams._fields, zip(*params))
    }
    item_signatures_df = _compute_signatures(
        item_words_df,
        "needle",
        F.array_distinct(shingle_config.of_item(shingle_hashes)),
    )
    with_params_df = item_signatures_df.withColumns(
        {
            name: F.element_at(values, F.col("size_class"))
            for name, values in param_arrays.items()
        }
    )
    index_df = with_params_df.drop("size_class").withColumnRenamed("gap", "item_gap")

    max_extra_bits = F.lit(index_df.agg(F.max("extra_bits")).first()[0] or 0)
    doc_signatures_df = _compute_signatures(
        texts_df, "key", shingle_config.of_document(shingle_hashes)
    ).filter(_is_bin_minimum("gap", max_extra_bits))
    collisions_df = join_index(doc_signatures_df, index_df, "value").filter(
        _is_bin_minimum("gap", F.col("extra_bits"))
        & _is_bin_minimum("item_gap", F.col("extra_bits"))
    )
    return (
        collisions_df.groupBy("key", "needle", "needed")
        .count()
        .filter("count >= needed")
        .select("key", "needle")
    )


def _compute_signatures(df: DataFrame, key_column: str, hashes: Column) -> DataFrame:
    """Return one row per hash `value`, with its text's `size_class` and its XOR with the previous sorted hash (`gap`)."""
    hashes_df = df.select(key_column, F.sort_array(hashes).alias("hashes"))
    sized_df = hashes_df.withColumn(
        "size_class", F.coalesce(F.length(F.bin(F.size("hashes"))), F.lit(0))
    )
    # With a non-outer posexplode, Spark would infer a size filter that computes the hashes two more times.
    exploded_df = sized_df.select(
        "*", F.posexplode_outer("hashes").alias("place", "value")
    ).filter("value IS NOT NULL")
    xor_with_previous = F.coalesce(
        F.col("value").bitwiseXOR(F.get("hashes", F.col("place") - 1)), F.lit(-1)
    )
    return exploded_df.select(
        key_column, "size_class", "value", xor_with_previous.alias("gap")
    )


def _is_bin_minimum(gap_column: str, extra_bits: Column) -> Column:
    bin_bits = F.least(
        F.greatest(F.col("size_class") + extra_bits, F.lit(1)), F.lit(64)
    )
    return F.call_function("shiftrightunsigned", F.col(gap_column), 64 - bin_bits) != 0
