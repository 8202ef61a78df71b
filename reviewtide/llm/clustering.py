"""K-means on quantized embeddings, with exact distances computed from bit planes.

All arithmetic uses integers, so the result is deterministic regardless of partitioning or task retries. Vectors are
packed and materialized once. Each iteration scans them against the broadcast centroids and shuffles only one partial
sum per task, cluster and component.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.llm.bit_planes import DIGIT_BITS, BitPlanes
from reviewtide.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_batches,
    slice_batches,
    utf8_bytes,
)
from reviewtide.sources.scratch import materialize

# Limit the total size of the centroids, since they are collected and broadcast in every iteration.
MAX_CENTROID_COMPONENTS = 1 << 23


@dataclass(frozen=True)
class ClusteringResult:
    """The final `centroids`, as lists of integers, and each vector's `vec_id`, `cluster` and squared `distance`."""

    centroids: list[list[int]]
    assignments: DataFrame

    def inertias(self) -> DataFrame:
        """Return the sum of squared distances per non-empty cluster (`cluster_inertia`) and overall (`inertia`).

        A sum that overflows 64 bits is null.
        """

        def sum_or_null(column: str) -> Column:
            return F.when(F.count(column) == F.count("*"), F.try_sum(column))

        sums_df = materialize(
            self.assignments.groupBy("cluster").agg(
                sum_or_null("distance").alias("cluster_inertia")
            )
        )
        return sums_df.withColumn(
            "inertia", sums_df.agg(sum_or_null("cluster_inertia")).scalar()
        )


def cluster_embeddings(
    embeddings_df: DataFrame,
    clusters: int,
    rounds: int = 10,
    dimensions: int = 64,
    scale: int = 1024,
    seed: int = 0,
) -> ClusteringResult:
    """Cluster rows (vec_id, embedding) with Lloyd's algorithm, after quantizing each component x to floor(`scale` * x).

    Centroids are initialized to the vectors with the smallest SHA-256 of "`seed`:vec_id". Each iteration assigns every
    vector to its nearest centroid, breaking ties by lowest index, and updates each centroid to the floor of its
    cluster's mean. Centroids of empty clusters are unchanged. Vectors are reassigned after the last iteration.

    Vectors are dropped if they are null, differ in length from `dimensions`, or have a null or non-finite component.
    Arithmetic is exact for components of any size, but a distance that overflows 64 bits is reported as null. Duplicate
    rows all count, and null ids are chosen last for initialization. Fewer vectors than clusters produce fewer
    centroids, and no vectors produce an empty result. Other columns are ignored.
    """
    if not 1 <= clusters * dimensions <= MAX_CENTROID_COMPONENTS:
        raise ValueError(
            f"clusters times dimensions must be from 1 to {MAX_CENTROID_COMPONENTS}"
        )
    is_finite = F.forall(
        "embedding", lambda x: F.abs(x.cast("double") * scale) < math.inf
    )
    vectors_df = embeddings_df.select(F.col("vec_id").cast("bigint"), "embedding")
    valid_df = vectors_df.filter((F.array_size("embedding") == dimensions) & is_finite)

    bounds = valid_df.agg(
        F.min(F.array_min("embedding")), F.max(F.array_max("embedding"))
    ).first()
    planes = BitPlanes(
        dimensions, 1 + max(math.floor(scale * (x or 0)).bit_length() for x in bounds)
    )
    packed_df = materialize(_pack_embeddings(valid_df, planes, scale))
    centroids = _quantize(
        _sample_initial_centroids(valid_df, clusters, seed), planes, scale
    )
    for _ in range(rounds):
        new_centroids = _update_centroids(packed_df, planes, centroids)
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return ClusteringResult(
        centroids.tolist(), materialize(_assign_clusters(packed_df, planes, centroids))
    )


def _quantize(vectors: pa.Array, planes: BitPlanes, scale: int) -> np.ndarray:
    components = vectors.flatten().to_numpy().astype(np.float64)
    return planes.integers(np.floor(scale * components)).reshape(-1, planes.dimensions)


def _sample_initial_centroids(
    vectors_df: DataFrame, clusters: int, seed: int
) -> pa.Array:
    sort_key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    sorted_df = vectors_df.select(sort_key.alias("draw"), "embedding").orderBy(
        F.asc_nulls_last("draw"), "embedding"
    )
    return sorted_df.limit(clusters).toArrow()["embedding"].combine_chunks()


def _pack_embeddings(vectors_df: DataFrame, planes: BitPlanes, scale: int) -> DataFrame:
    def pack_batches(batches: Batches) -> Iterator[Columns]:
        row_type = pa.binary(8 * planes.depth * planes.words)
        for batch in batches:
            words = planes.pack(_quantize(batch["embedding"], planes, scale))
            yield batch["vec_id"], pa.Array.from_buffers(
                row_type, len(batch), [None, pa.py_buffer(words)]
            )

    return map_batches(vectors_df, pack_batches, "vec_id bigint, planes binary")


def _find_nearest_centroids(
    batches: Batches, planes: BitPlanes, centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each batch slice with its packed vectors, nearest centroid indices and scores.

    A score is the squared distance to the nearest centroid minus the vector's own squared norm.
    """
    squared_norms = planes.dot(centroids, centroids)
    for batch in slice_batches(
        batches, "planes", max(1, SLICE_BYTES // max(1, len(centroids)))
    ):
        vectors = planes.from_bytes(utf8_bytes(batch["planes"])[0])
        scores = squared_norms - 2 * planes.dot(vectors[:, None], centroids)
        yield batch, vectors, scores.argmin(axis=1), scores.min(axis=1)


def _update_centroids(
    packed_df: DataFrame, planes: BitPlanes, centroids: np.ndarray
) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    centroids_bc = packed_df.sparkSession.sparkContext.broadcast(planes.pack(centroids))
    # One row per cluster: its vector count, followed by the digits of its vector sum.
    shape = len(centroids), 1 + planes.digits * planes.dimensions

    def compute_partial_sums(batches: Batches) -> Iterator[Columns]:
        totals = np.zeros(shape, np.int64)
        for _, vectors, labels, _ in _find_nearest_centroids(
            batches, planes, centroids_bc.value
        ):
            for cluster in np.unique(labels):
                members = vectors[labels == cluster]
                totals[cluster] += np.append(len(members), planes.digit_sums(members))
        nonzero_indices = np.flatnonzero(totals)
        yield nonzero_indices, totals.flat[nonzero_indices]

    sums_df = (
        map_batches(
            packed_df.select("planes"), compute_partial_sums, "cell int, total bigint"
        )
        .groupBy("cell")
        .sum("total")
    )
    totals = np.zeros(shape, np.int64)
    np.put(totals, *(column.to_numpy() for column in sums_df.toArrow().columns))
    new_centroids = centroids.copy()
    for cluster in np.flatnonzero(totals[:, 0]):
        digits = totals[cluster, 1:].reshape(planes.digits, -1).astype(object)
        total = sum(
            digit << DIGIT_BITS * position for position, digit in enumerate(digits)
        )
        new_centroids[cluster] = total // int(totals[cluster, 0])
    return new_centroids


def _assign_clusters(
    packed_df: DataFrame, planes: BitPlanes, centroids: np.ndarray
) -> DataFrame:
    centroids_bc = packed_df.sparkSession.sparkContext.broadcast(planes.pack(centroids))

    def assign_batches(batches: Batches) -> Iterator[Columns]:
        for batch, vectors, labels, scores in _find_nearest_centroids(
            batches, planes, centroids_bc.value
        ):
            distances = planes.dot(vectors, vectors) + scores
            overflows = distances > np.iinfo(np.int64).max
            yield batch["vec_id"], labels, pa.array(
                np.where(overflows, 0, distances).astype(np.int64), mask=overflows
            )

    return map_batches(
        packed_df, assign_batches, "vec_id bigint, cluster int, distance bigint"
    )
