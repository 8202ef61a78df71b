"""Term distribution divergence between the sources of a corpus, and between each source and its language.

A term's `share` of a source or language is its smoothed frequency in integer parts per billion, so results are exact.

A term's excess share in a source depends only on its count in that source and its count in the language. Terms are
therefore grouped into cells by those counts, the cells are ranked, and only the top cells are expanded back into terms.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewtide.functions.columns import ColumnOrName, as_column
from reviewtide.llm.tasks import Batches, Columns, map_batches, align_batches_to_groups
from reviewtide.llm.term_counts import term_counts
from reviewtide.operators.joins import lookup
from reviewtide.operators.ranking import validate_limit, top_per_group
from reviewtide.sources.scratch import materialize

SHARE_SCALE = 10**9
SOURCES_PER_BLOCK = 64
COUNTS_PER_BAND = 1 << 15
_GROUP_KEYS = ["lang", "source"]
_CELL_KEYS = [*_GROUP_KEYS, "count", "lang_count"]
_TILE_KEYS = ["lang", "low_block", "high_block", "band"]


def compute_source_divergence(
    docs: DataFrame, min_documents: int = 30, smoothing: int = 5, top_terms: int = 50
) -> DataFrame:
    """Compare the sources within each language of `docs` (lang, source, text).

    A language's vocabulary is the V terms that occur in at least `min_documents` documents. A term with count c out of
    N has the share 1 + floor(10^9 (c + `smoothing`) / (N + `smoothing` V)), including when c is 0.

    Returns `lang`, `source`, `part`, `item`, `value` and `rank` (1-based, by descending value, then item byte order):

    * part `pair`: every other source in the language, with the L1 distance between the two sources' shares;
    * part `term`: the `top_terms` terms in the source whose share most exceeds their share in the language.

    Null languages, sources and texts are treated as empty strings. A source with no terms is still compared, and all
    distances are 0 in a language with an empty vocabulary. Texts are never truncated, duplicate rows are all counted,
    and other columns are ignored. Empty input returns an empty result.
    """
    validate_limit(top_terms)
    if smoothing < 1:
        raise ValueError(f"the smoothing must be at least 1: {smoothing}")
    filled = docs.select(
        *(F.coalesce(name, F.lit("")).alias(name) for name in (*_GROUP_KEYS, "text"))
    )
    counts = materialize(term_counts(filled, min_documents))
    groups = materialize(_group_totals(filled, counts, smoothing))
    pairs = _source_distances(counts, groups, smoothing).withColumn(
        "part", F.lit("pair")
    )
    terms = _rank_top_terms(counts, groups, smoothing, top_terms).withColumn(
        "part", F.lit("term")
    )
    return pairs.unionByName(terms).select(
        *_GROUP_KEYS, "part", "item", "value", F.col("rank").cast("int")
    )


def share(count: ColumnOrName, total: ColumnOrName, smoothing: int) -> Column:
    """Compute a term's share using the `vocabulary` size column. Decimals avoid 64-bit overflow at counts near 10^10."""
    numerator = (as_column(count) + smoothing).cast("decimal(20, 0)") * SHARE_SCALE
    denominator = F.greatest(
        as_column(total) + smoothing * F.col("vocabulary"), F.lit(1)
    )
    return 1 + F.call_function("div", numerator, denominator)


def _group_totals(docs: DataFrame, counts: DataFrame, smoothing: int) -> DataFrame:
    """Return each source's `total` term count, the `unused_share` of a zero-count term, and its tiling columns.

    A language's sources are hashed into `blocks` and its terms into `bands`, so that each block has at most roughly
    `COUNTS_PER_BAND` count rows per band.
    """
    padded_counts = counts.select(*_GROUP_KEYS, "count").union(
        docs.select(*_GROUP_KEYS, F.lit(0))
    )
    aggregations = F.sum("count").alias("total"), F.expr("count_if(count > 0) AS terms")
    sources = materialize(padded_counts.groupBy(_GROUP_KEYS).agg(*aggregations))
    languages = sources.groupBy("lang").agg(
        F.sum("total").alias("lang_total"),
        F.ceil(F.count("*") / SOURCES_PER_BLOCK).alias("blocks"),
    )
    vocab_sizes = counts.groupBy("lang").agg(
        F.count_distinct("term").alias("vocabulary")
    )
    enriched = lookup(
        sources,
        languages.join(vocab_sizes, "lang", "left").fillna({"vocabulary": 0}),
        "lang",
    )
    blocked = materialize(
        enriched.withColumn("block", F.pmod(F.xxhash64("source"), "blocks"))
    )
    block_sizes = blocked.groupBy("lang", "block").agg(F.sum("terms").alias("terms"))
    bands = block_sizes.groupBy("lang").agg(
        (1 + F.floor(F.max("terms") / COUNTS_PER_BAND)).alias("bands")
    )
    return (
        lookup(blocked, bands, "lang")
        .withColumn("unused_share", share(F.lit(0), "total", smoothing))
        .drop("terms")
    )


def _rank_top_terms(
    counts: DataFrame, groups: DataFrame, smoothing: int, limit: int
) -> DataFrame:
    cells = lookup(
        counts.groupBy(_CELL_KEYS).agg(F.count("*").alias("terms")),
        groups,
        *_GROUP_KEYS,
    )
    excess_share = share("count", "total", smoothing) - share(
        "lang_count", "lang_total", smoothing
    )
    by_value = Window.partitionBy(_GROUP_KEYS).orderBy(F.desc("value"))
    # Each value has at least one term, so only the top `limit` values matter. Spark applies this before the shuffle.
    candidates = cells.select(*_CELL_KEYS, "terms", excess_share.alias("value")).filter(
        "value > 0"
    )
    top_cells = candidates.withColumn("level", F.dense_rank().over(by_value)).filter(
        F.col("level") <= limit
    )
    # The window frame excludes the current value, so tied cells get the same offset and their terms rank together.
    rank_offset = F.coalesce(
        F.sum("terms").over(by_value.rangeBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    selected = materialize(
        top_cells.select(*_CELL_KEYS, "value", rank_offset.alias("ahead")).filter(
            F.col("ahead") < limit
        )
    )

    expanded = top_per_group(
        lookup(counts, selected, *_CELL_KEYS), [*_GROUP_KEYS, "value"], ["term"], limit
    )
    ranked = expanded.selectExpr(
        *_GROUP_KEYS, "term AS item", "value", "ahead + place AS rank"
    )
    return ranked.filter(F.col("rank") <= limit)


def _source_distances(
    counts: DataFrame, groups: DataFrame, smoothing: int
) -> DataFrame:
    """Compute pairwise L1 distances by summing over tiles, each covering two source blocks and one term band."""
    term_shares = lookup(counts, groups, *_GROUP_KEYS).withColumns(
        {
            "band": F.pmod(F.xxhash64("term"), "bands"),
            "share": share("count", "total", smoothing),
        }
    )
    # Null-term placeholder rows ensure each source appears in all of its tiles, even those where it has no counts.
    placeholders = groups.withColumn(
        "band", F.expr("explode(sequence(0, bands - 1))")
    ).withColumns({"term": F.lit(None).cast("string"), "share": F.col("unused_share")})
    columns = (*_GROUP_KEYS, "vocabulary", "block", "band", "term", "share")
    shares = term_shares.select(*columns, "blocks").union(
        placeholders.select(*columns, "blocks")
    )
    tiled = shares.withColumn(
        "other", F.expr("explode(sequence(0, blocks - 1))")
    ).selectExpr(
        *columns,
        "least(block, other) AS low_block",
        "greatest(block, other) AS high_block",
    )

    def compute_distances(batches: Batches) -> Iterator[Columns]:
        for rows, offsets in align_batches_to_groups(batches, _tile_start_mask):
            for start, stop in pairwise(offsets):
                yield _tile_distances(rows[start:stop])

    partitioned = tiled.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)
    partial_sums = map_batches(
        partitioned,
        compute_distances,
        "lang string, source string, item string, value bigint",
    )
    distances = partial_sums.groupBy(*_GROUP_KEYS, "item").agg(
        F.sum("value").alias("value")
    )
    by_distance = Window.partitionBy(_GROUP_KEYS).orderBy(F.desc("value"), "item")
    return distances.withColumn("rank", F.row_number().over(by_distance))


def _tile_start_mask(rows: pa.RecordBatch) -> np.ndarray:
    codes = [rows[name].dictionary_encode().indices.to_numpy() for name in _TILE_KEYS]
    return (np.diff(codes, prepend=-1) != 0).any(axis=0)


def _tile_distances(tile: pa.RecordBatch) -> Columns:
    """Compute one tile's partial L1 distance for each pair of sources.

    Band 0 adds a baseline that assumes every term has a zero count. Each band corrects it for the terms it contains.
    """
    sources = tile["source"].dictionary_encode()
    terms = tile["term"].dictionary_encode()
    source_ids = sources.indices.to_numpy()
    shares = tile["share"].to_numpy()
    has_term = terms.is_valid().to_numpy(zero_copy_only=False)
    unused_shares, blocks = np.zeros((2, len(sources.dictionary)), np.int64)
    unused_shares[source_ids[~has_term]] = shares[~has_term]
    blocks[source_ids] = tile["block"].to_numpy()
    matrix = np.repeat(
        unused_shares.astype(np.int32)[:, None], len(terms.dictionary), axis=1
    )
    matrix[source_ids[has_term], terms.indices.drop_null().to_numpy()] = shares[
        has_term
    ]

    [metadata] = tile[:1].to_pylist()
    left, right = np.nonzero(
        np.triu(
            (blocks[:, None] != blocks)
            | (metadata["low_block"] == metadata["high_block"]),
            1,
        )
    )
    used_sums = np.array(
        [np.abs(matrix[i] - matrix[j]).sum() for i, j in zip(left, right)], np.int64
    )
    unused_terms = (metadata["vocabulary"] if metadata["band"] == 0 else 0) - len(
        terms.dictionary
    )
    distances = used_sums + unused_terms * np.abs(
        unused_shares[left] - unused_shares[right]
    )
    symmetric_pairs = (
        sources.dictionary.take(np.append(*order))
        for order in ((left, right), (right, left))
    )
    return (
        pa.repeat(tile["lang"][0], 2 * len(distances)),
        *symmetric_pairs,
        np.tile(distances, 2),
    )
