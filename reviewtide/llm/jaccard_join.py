"""Self-join documents on the Jaccard similarity of their word shingles, with Bayesian candidate pruning.

1. Compute a MinHash sketch of every text and collapse exact duplicates into one row.
2. Bucket texts by MinHash band. Large buckets are split into blocks, and each pair of blocks forms a tile that fits
   in one task. Each pair of texts is assigned to the first band in which it collides.
3. Prune the candidate pairs in each tile using only the sketches.
4. Fetch only the texts that remain in a candidate pair, and verify those pairs exactly.

Pairs are never shuffled. Each tile emits an edge count per text, plus one edge that preserves its connectivity.
Pairs within a large, dense cluster are never enumerated: `cliques` proves they match and counts them. Only the
cluster's outliers are compared with all other members, and even that is skipped when only cluster membership is needed.
"""

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.llm.bloom import BlockedBloomFilter
from reviewtide.llm.cliques import count_clique_edges, assign_hubs
from reviewtide.llm.corpus import ROW_KEY_TYPE, keyed_rows, keyed_texts
from reviewtide.llm.minhash import Pairs, JaccardSimilarity, find_component_roots
from reviewtide.llm.tasks import (
    Batches,
    Columns,
    to_list_array,
    map_batches,
    slice_batches,
    align_batches_to_groups,
)
from reviewtide.operators.graph import connected_components
from reviewtide.operators.joins import lookup
from reviewtide.schemas import literal_table
from reviewtide.session import get_shuffle_partitions
from reviewtide.sizing import spread
from reviewtide.sources.scratch import materialize

BLOCK_TEXTS = 512
SHINGLES_PER_BLOCK = 400_000
_HEAVY_TILES_PER_TASK = 4
_TILE_KEYS = ("band", "value", "low_block", "high_block")


@dataclass(frozen=True)
class _EdgeFinder:
    """Finds verified edges (digest, root, links) among the `distinct` texts, fetching only the required `texts`."""

    texts: DataFrame
    distinct: DataFrame
    similarity: JaccardSimilarity

    def in_tiles(self, tiles: DataFrame) -> DataFrame:
        candidates = materialize(
            _prune(tiles.join(self.distinct.drop("size"), "digest"), self.similarity)
        )
        return materialize(
            _verify_tile_pairs(
                _repartition_by_load(self._with_text(candidates), candidates),
                self.similarity,
            )
        )

    def in_cliques(self, large_buckets: DataFrame) -> DataFrame:
        hub_members = materialize(
            assign_hubs(large_buckets).join(
                self.distinct.select("digest", "key", "copies"), "digest"
            )
        )
        return count_clique_edges(self._with_text(hub_members), self.similarity)

    def _with_text(self, rows: DataFrame) -> DataFrame:
        return rows.join(
            BlockedBloomFilter(rows.select("key").distinct())
            .possible_hits(self.texts)
            .distinct(),
            "key",
        )


def jaccard_join(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return `doc_id`, `class_id` and `n_links` for every row of `docs` (doc_id, text).

    `n_links` counts the other rows whose full text meets the similarity threshold, including exact duplicates. A class
    is a connected component of the similarity graph, identified by its minimum `doc_id`.

    Repeated rows count as duplicates. Null and blank texts have no words and also count as duplicates of each other.
    Rows with a null id are matched like any other, and a class containing only such rows has a null id. Other columns
    are ignored, and empty input produces an empty result.
    """
    members, clusters = _classes(docs, similarity, _find_all_edges)
    return lookup(members, clusters, "digest", how="left").select(
        "key.doc_id",
        F.coalesce("leader", "key")["doc_id"].alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
    )


def deduplicate_by_similarity(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the full row with the minimum id from each `jaccard_join` class, breaking ties by content hash."""
    members, clusters = _classes(docs, similarity, _find_spanning_edges)
    keep_flags = lookup(members, clusters, "digest").select(
        "key", (F.col("key") == F.col("leader")).alias("stays")
    )
    keep_flags = materialize(keep_flags.distinct())
    bloom_filter = BlockedBloomFilter(keep_flags.select("key"))
    rows = keyed_rows(docs)
    retained = bloom_filter.possible_hits(rows).join(
        keep_flags.filter("NOT stays"), "key", "anti"
    )
    deduplicated = retained.groupBy("key").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return bloom_filter.certain_misses(rows).union(deduplicated).select("row.*")


def _classes(
    docs: DataFrame,
    similarity: JaccardSimilarity,
    find_edges: Callable[[DataFrame, _EdgeFinder], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return the `key` and `digest` of every row, and the `links` count and class `leader` of each matched digest."""
    texts = keyed_texts(docs)
    sketches = materialize(_compute_sketches(spread(texts), similarity))
    by_digest = sketches.groupBy("digest").agg(
        _min_row_key().alias("key"),
        F.count("*").alias("copies"),
        *(F.any_value(name).alias(name) for name in ("size", "bands")),
    )
    distinct = materialize(by_digest)

    bucketed = distinct.select(
        "digest", "size", F.posexplode("bands").alias("band", "value")
    )
    edges = find_edges(bucketed, _EdgeFinder(texts, distinct, similarity))
    near_duplicates = (
        edges.groupBy("digest")
        .agg(F.sum("links").alias("near"))
        .join(_find_components(edges), "digest")
    )
    matched = distinct.join(near_duplicates, "digest", "left").selectExpr(
        "digest",
        "key",
        "coalesce(component, digest) AS component",
        "copies - 1 + coalesce(near, 0) AS links",
    )
    matched = materialize(matched.filter("links > 0"))
    representatives = matched.groupBy("component").agg(_min_row_key().alias("leader"))
    clusters = materialize(
        lookup(matched, representatives, "component").select(
            "digest", "links", "leader"
        )
    )
    return sketches.select("key", "digest"), clusters


def _find_all_edges(bucketed: DataFrame, search: _EdgeFinder) -> DataFrame:
    """Count every edge exactly once: directly within cliques, and by pairwise comparison in tiles otherwise."""
    blocks = materialize(_blocks(bucketed.withColumn("is_open", F.lit(True))))
    large_buckets = blocks.filter("blocks > 1")
    if large_buckets.isEmpty():
        return search.in_tiles(_expand_to_tiles(blocks))

    clique_edges = search.in_cliques(large_buckets)
    cliques = clique_edges.selectExpr("digest", "root AS clique")
    with_cliques = materialize(
        blocks.select(*bucketed.columns).join(cliques, "digest", "left")
    )
    remaining = lookup(
        with_cliques,
        _largest_group_per_bucket(with_cliques.dropna(subset="clique"), "clique"),
        "band",
        "value",
        how="left",
    )
    remaining = materialize(
        remaining.selectExpr(
            *bucketed.columns, "coalesce(clique != largest, true) AS is_open"
        )
    )
    return clique_edges.union(
        search.in_tiles(
            _expand_to_tiles(_blocks(remaining)).join(cliques, "digest", "left")
        )
    )


def _find_spanning_edges(bucketed: DataFrame, search: _EdgeFinder) -> DataFrame:
    """Find enough edges to produce the same components as `_find_all_edges`.

    The work is linear in the size of a near-duplicate cluster. Each block is first compared only with itself, which
    is enough to connect a dense cluster. Texts in a bucket's largest component then need no further comparison with
    each other.
    """
    blocks = materialize(_blocks(bucketed.withColumn("is_open", F.lit(True))))
    diagonal_tiles = blocks.selectExpr(
        "digest", "band", "value", "block", "block AS low_block", "block AS high_block"
    )
    intra_block_edges = search.in_tiles(diagonal_tiles)

    large_buckets = blocks.filter("blocks > 1").join(
        _find_components(intra_block_edges), "digest", "left"
    )
    large_buckets = materialize(
        large_buckets.selectExpr(
            *bucketed.columns, "coalesce(component, digest) AS component"
        )
    )
    largest = _largest_group_per_bucket(large_buckets, "component")
    remaining = lookup(large_buckets, largest, "band", "value").selectExpr(
        *bucketed.columns, "component != largest AS is_open"
    )
    return intra_block_edges.union(
        search.in_tiles(_expand_to_tiles(_blocks(materialize(remaining))))
    )


def _largest_group_per_bucket(bucketed: DataFrame, group_col: str) -> DataFrame:
    """Return the group with the most texts in each bucket."""
    sizes = bucketed.groupBy("band", "value", group_col).count()
    return sizes.groupBy("band", "value").agg(
        F.max(F.struct("count", group_col))[group_col].alias("largest")
    )


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges.selectExpr("digest AS a", "root AS b")).toDF(
        "digest", "component"
    )


def _min_row_key() -> Column:
    return F.min_by("key", F.struct(F.col("key.doc_id").isNull(), "key"))


def _compute_sketches(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    def sketch_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            digests, sizes, bands = similarity.sketch(batch["text"])
            yield batch["key"], digests, sizes, to_list_array(
                bands.ravel(), np.arange(len(bands) + 1) * similarity.bands
            )

    return map_batches(
        texts,
        sketch_batches,
        f"key {ROW_KEY_TYPE}, digest binary, size bigint, bands array<bigint>",
    )


def _blocks(bucketed: DataFrame) -> DataFrame:
    """Assign each text in a multi-text bucket to one of its `blocks`. Rows with `is_open` go in the first blocks."""

    def count_blocks(is_member: Column) -> Column:
        shingle_count = F.sum(F.when(is_member, F.col("size")))
        return F.ceil(
            F.greatest(
                F.count_if(is_member) / BLOCK_TEXTS, shingle_count / SHINGLES_PER_BLOCK
            )
        )

    is_open = F.col("is_open")
    buckets = bucketed.groupBy("band", "value").agg(
        F.count("*").alias("texts"),
        count_blocks(is_open).alias("open_blocks"),
        (count_blocks(is_open) + count_blocks(~is_open)).alias("blocks"),
    )
    with_counts = lookup(
        bucketed,
        buckets.filter("texts > 1 AND open_blocks > 0").drop("texts"),
        "band",
        "value",
    )
    row_hash = F.xxhash64("digest", "band")
    first_closed = F.col("open_blocks")
    closed_block = first_closed + F.pmod(row_hash, F.col("blocks") - first_closed)
    return with_counts.withColumn(
        "block", F.when(is_open, F.pmod(row_hash, first_closed)).otherwise(closed_block)
    )


def _expand_to_tiles(blocks: DataFrame) -> DataFrame:
    """Emit one row per text and tile. A tile pairs an open block with itself or another block in the same bucket."""
    paired = blocks.selectExpr(
        "*", "explode(sequence(0, if(is_open, blocks, open_blocks) - 1)) AS other"
    )
    block_exprs = (
        "least(block, other) AS low_block",
        "greatest(block, other) AS high_block",
    )
    return paired.selectExpr("digest", "band", "value", "block", *block_exprs)


def _prune(tiles: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Keep the rows that still belong to a candidate pair in their tile after pruning."""

    def prune_batches(batches: Batches) -> Iterator[Columns]:
        for rows, offsets in align_batches_to_groups(batches, _tile_start_mask):
            is_candidate = np.zeros(len(rows), bool)
            for tile, pairs in _iter_candidate_pairs(rows, offsets, similarity):
                is_candidate[tile][np.concatenate(pairs)] = True
            yield rows.filter(is_candidate).columns

    return map_batches(_repartition_by_tile(tiles), prune_batches, tiles.schema)


def _verify_tile_pairs(
    sorted_tiles: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the per-tile edge count and component root (minimum digest) of each text with a verified match."""

    def verify_batches(batches: Batches) -> Iterator[Columns]:
        for rows, offsets in align_batches_to_groups(batches, _tile_start_mask):
            copy_counts = rows["copies"].to_numpy()
            texts = rows["text"]
            roots = np.arange(len(rows))
            edge_counts = np.zeros(len(rows), np.int64)
            for tile, pairs in _iter_candidate_pairs(rows, offsets, similarity):
                left, right = similarity.linked(texts[tile], pairs)
                np.add.at(edge_counts[tile], left, copy_counts[tile][right])
                np.add.at(edge_counts[tile], right, copy_counts[tile][left])
                roots[tile] = tile.start + find_component_roots(
                    tile.stop - tile.start, (left, right)
                )
            matched = np.flatnonzero(edge_counts)
            yield rows["digest"].take(matched), rows["digest"].take(
                roots[matched]
            ), edge_counts[matched]

    return map_batches(
        sorted_tiles, verify_batches, "digest binary, root binary, links bigint"
    )


def _repartition_by_tile(tiles: DataFrame) -> DataFrame:
    return tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), *_TILE_KEYS
    ).sortWithinPartitions(*_TILE_KEYS, "digest")


def _repartition_by_load(rows: DataFrame, tiles: DataFrame) -> DataFrame:
    """Repartition expensive rows like `_repartition_by_tile`, but balance the load across partitions.

    `tiles` holds the same rows in a form that is cheap to count. Hash partitioning would cause skew by giving one task
    several large tiles, so the largest tiles (a few per task) are greedily assigned to the least loaded partition.
    Only the smaller tiles are hash partitioned.
    """
    spark = rows.sparkSession
    tile = F.xxhash64(*_TILE_KEYS).alias("tile")
    num_partitions = get_shuffle_partitions(spark)
    largest_tiles = (
        tiles.groupBy(tile)
        .count()
        .orderBy(F.desc("count"), "tile")
        .take(_HEAVY_TILES_PER_TASK * num_partitions)
    )
    loads = [(0, partition_id) for partition_id in range(num_partitions)]
    assignments = []
    for tile_id, size in largest_tiles:
        load, partition_id = heapq.heappop(loads)
        heapq.heappush(loads, (load + size, partition_id))
        assignments.append((tile_id, partition_id))
    assignments_df = F.broadcast(
        literal_table(spark, "tile bigint, task int", assignments)
    )
    assigned = rows.select("*", tile).join(assignments_df, "tile", "left")
    partitioned = assigned.repartitionById(
        num_partitions,
        F.coalesce("task", F.pmod("tile", F.lit(num_partitions)).cast("int")),
    )
    return partitioned.select(*rows.columns).sortWithinPartitions(*_TILE_KEYS, "digest")


def _tile_start_mask(rows: pa.RecordBatch) -> np.ndarray:
    tile_keys = np.stack([rows[name].to_numpy() for name in _TILE_KEYS])
    return np.append(True, (tile_keys[:, 1:] != tile_keys[:, :-1]).any(axis=0))


def _iter_candidate_pairs(
    rows: pa.RecordBatch, offsets: np.ndarray, similarity: JaccardSimilarity
) -> Iterator[tuple[slice, Pairs]]:
    """Yield each tile that has candidate pairs after pruning, with those pairs as row indices within the tile."""
    bands = rows["bands"].flatten().to_numpy().reshape(len(rows), -1)
    band, block, low, high = (
        rows[name].to_numpy() for name in ("band", "block", "low_block", "high_block")
    )
    cliques = _clique_ids(rows)
    for start, stop in pairwise(offsets.tolist()):
        tile = slice(start, stop)
        sides = np.arange(stop - start) if low[start] == high[start] else block[tile]
        cross_clique_pairs = np.nonzero(
            (sides[:, None] < sides) & (cliques[tile, None] != cliques[tile])
        )
        pairs = similarity.plausible(bands[tile], cross_clique_pairs, band[start])
        if len(pairs[0]):
            yield tile, pairs


def _clique_ids(rows: pa.RecordBatch) -> np.ndarray:
    """Return an id per row. Two rows share an id only if they are in one `clique`, which already counts their edge."""
    if "clique" not in rows.schema.names:
        return np.arange(len(rows))
    return (
        pc.coalesce(rows["clique"], rows["digest"])
        .dictionary_encode()
        .indices.to_numpy()
    )
