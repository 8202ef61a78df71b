"""Detect cliques in dense groups of similar texts, using one comparison per text.

Texts in oversized buckets are assigned to hubs. A small sample of each hub's texts defines a center: the shingles
present in most of the sample. Any two texts close enough to that center meet the similarity threshold, so their edges
can be counted without generating pairs. The choice of hubs and samples only affects how many texts are resolved this
way. The remaining texts still go through pairwise comparison.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewtide.llm.minhash import JaccardSimilarity
from reviewtide.llm.tasks import Batches, Columns, map_batches, align_batches_to_groups
from reviewtide.operators.joins import lookup
from reviewtide.session import get_shuffle_partitions
from reviewtide.sources.scratch import materialize

CENTER_SAMPLE_SIZE = 5
TEXTS_PER_CHUNK = 64
SHINGLES_PER_CHUNK = 200_000


def assign_hubs(oversized_buckets: DataFrame) -> DataFrame:
    """Assign a `hub` and `weight` to each text (digest, size) in buckets (band, value) that span multiple `blocks`.

    A text's weight is the total block count of its buckets, so the highest-weight text is the most representative of
    its group. A text's hub is the highest-weight text that it shares a bucket with.
    """
    weights = oversized_buckets.groupBy("digest").agg(F.sum("blocks").alias("weight"))
    weighted = materialize(
        oversized_buckets.select("digest", "size", "band", "value").join(
            weights, "digest"
        )
    )
    bucket_hubs = weighted.groupBy("band", "value").agg(
        F.max(F.struct("weight", "digest")).alias("heaviest")
    )
    hub_candidates = lookup(weighted, bucket_hubs, "band", "value")
    return hub_candidates.groupBy("digest", "size", "weight").agg(
        F.max("heaviest")["digest"].alias("hub")
    )


def count_clique_edges(
    hub_assignments: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return each clique member's `digest`, the clique's minimum digest (`root`) and its in-clique degree (`links`).

    `hub_assignments` is the output of `assign_hubs`, joined with each `text` and its number of `copies`.
    """

    def filter_near_center(batches: Batches) -> Iterator[Columns]:
        for rows, offsets in align_batches_to_groups(batches, _chunk_start_mask):
            is_sample = rows["votes"].to_numpy(zero_copy_only=False)
            chunks = (slice(start, stop) for start, stop in pairwise(offsets.tolist()))
            is_near = np.concatenate(
                [
                    similarity.near_centre(rows["text"][chunk], is_sample[chunk])
                    for chunk in chunks
                ]
            )
            yield rows.select(["hub", "digest", "copies"]).filter(
                is_near & ~is_sample
            ).columns

    near_center = materialize(
        map_batches(
            _split_into_chunks(materialize(hub_assignments)),
            filter_near_center,
            "hub binary, digest binary, copies bigint",
        )
    )
    totals = near_center.groupBy("hub").agg(
        F.min("digest").alias("root"), F.sum("copies").alias("total")
    )
    members = lookup(near_center, totals, "hub").selectExpr(
        "digest", "root", "total - copies AS links"
    )
    return materialize(members.filter("links > 0"))


def _split_into_chunks(hub_assignments: DataFrame) -> DataFrame:
    """Split each hub's texts into task-sized chunks, replicating its sample so all chunks compute the same center."""
    num_chunks = F.ceil(
        F.greatest(F.count("*") / TEXTS_PER_CHUNK, F.sum("size") / SHINGLES_PER_CHUNK)
    )
    with_chunk_counts = lookup(
        hub_assignments,
        hub_assignments.groupBy("hub").agg(num_chunks.alias("parts")),
        "hub",
    )
    weight_rank = F.row_number().over(
        Window.partitionBy("hub").orderBy(F.desc("weight"), "digest")
    )
    top_ranked = with_chunk_counts.withColumn("place", weight_rank).filter(
        f"place <= {CENTER_SAMPLE_SIZE}"
    )
    columns = ("hub", "digest", "copies", "text")
    center_samples = top_ranked.selectExpr(
        *columns, "explode(sequence(0, parts - 1)) AS part", "true AS votes"
    )
    rows = with_chunk_counts.selectExpr(
        *columns, "pmod(xxhash64(digest), parts) AS part", "false AS votes"
    ).union(center_samples)
    return rows.repartition(
        get_shuffle_partitions(rows.sparkSession), "hub", "part"
    ).sortWithinPartitions("hub", "part")


def _chunk_start_mask(rows: pa.RecordBatch) -> np.ndarray:
    hubs = rows["hub"].dictionary_encode().indices.to_numpy()
    chunk_ids = rows["part"].to_numpy()
    return np.append(True, (hubs[1:] != hubs[:-1]) | (chunk_ids[1:] != chunk_ids[:-1]))
