"""Test bit-plane arithmetic and clustering against Python's arbitrary-precision integers."""

import hashlib
import math
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewtide.llm.bit_planes import DIGIT_BITS, BitPlanes
from reviewtide.llm.clustering import cluster_embeddings
from reviewtide.llm.queries import embedding_clusters
from reviewtide.schemas import literal_table
from tests.llm.support import repartition_with_extra_columns
from tests.support import collect_sorted, sort_rows, collect_tuples

SCHEMA = "vec_id bigint, embedding array<float>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.5] * 63,
    [0.5] * 65,
    *([0.5] * 63 + [last] for last in (None, math.nan, math.inf, -math.inf)),
]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_clustering(
    rows: list[tuple],
    num_clusters: int = 8,
    num_iterations: int = 10,
    dimensions: int = 64,
) -> list[tuple]:
    vectors = [
        (key, [math.floor(1024 * x) for x in values])
        for key, values in rows
        if values
        and len(values) == dimensions
        and all(x is not None and math.isfinite(x) for x in values)
    ]
    init_candidates = sorted(
        vectors,
        key=lambda row: ("z" if row[0] is None else digest(f"3:{row[0]}"), row[1]),
    )
    centroids = [vector for _, vector in init_candidates[:num_clusters]]

    def find_nearest_centroid(vector: list[int]) -> tuple[int, int]:
        return min(
            (sum((a - b) ** 2 for a, b in zip(vector, centroid)), n)
            for n, centroid in enumerate(centroids)
        )

    def to_long_or_null(value: int) -> int | None:
        return value if value < 2**63 else None

    for _ in range(num_iterations):
        labels = [find_nearest_centroid(vector)[1] for _, vector in vectors]
        for cluster in set(labels):
            members = [
                vector
                for (_, vector), label in zip(vectors, labels)
                if label == cluster
            ]
            centroids[cluster] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    assignments = [(key, *find_nearest_centroid(vector)) for key, vector in vectors]
    inertias = [
        sum(distance for _, distance, label in assignments if label == n)
        for n in range(len(centroids))
    ]
    centroid_hashes = [digest(",".join(map(str, centroid))) for centroid in centroids]
    return sort_rows(
        (
            key,
            n,
            *map(to_long_or_null, (distance, inertias[n], sum(inertias))),
            centroid_hashes[n],
        )
        for key, distance, n in assignments
    )


def random_embeddings(count: int, dimensions: int = 64) -> list[tuple]:
    rng = Random(count)
    return [
        (key, [rng.gauss(key % 3, 1) for _ in range(dimensions)])
        for key in range(-2, count - 2)
    ]


@settings(deadline=None, database=None)
@given(
    st.integers(0, 1000),
    st.sampled_from([1, 63, 64, 65, 130]),
    st.sampled_from([1, 2, 11, 16, 17, 28, 29, 64, 70]),
)
def test_bit_plane_dot_products_and_sums_are_exact(seed, dimensions, bit_depth):
    rng = Random(seed)
    planes = BitPlanes(dimensions, bit_depth)
    bound = 2 ** (bit_depth - 1)
    vectors = [[-bound] * dimensions, [bound - 1] * dimensions]
    vectors += [
        [rng.randrange(-bound, bound) for _ in range(dimensions)] for _ in range(2)
    ]
    packed = planes.pack(planes.integers(vectors))
    products = [
        [sum(a * b for a, b in zip(left, right)) for right in vectors]
        for left in vectors
    ]
    assert planes.dot(packed[:, None], packed).tolist() == products
    digits = planes.digit_sums(packed).T.tolist()
    assert [
        sum(d << DIGIT_BITS * n for n, d in enumerate(row)) for row in digits
    ] == list(map(sum, zip(*vectors)))


CASES = {
    "odd": [
        *random_embeddings(60),
        *random_embeddings(60)[:20],
        *enumerate(INVALID_EMBEDDINGS, 100),
        (None, [0.25] * 64),
        (3, [-1e-9] * 64),
    ],
    "ties": [(key, [float(key % 3)] * 64) for key in range(30)],
    "few": [(None, [1.0] * 64), (None, [0.0] * 64), (7, [2.0] * 64)],
    "large": [*random_embeddings(30), (50, [2e6] + [0.0] * 63)],
    "beyond 64 bits": [
        (key, [3e38 / (key + 1), -(10.0**key)] + [0.5] * 62) for key in range(12)
    ],
    "nothing usable": list(enumerate(INVALID_EMBEDDINGS)),
    "empty": [],
}


@pytest.mark.parametrize("case", CASES)
def test_clustering_matches_reference(spark, tmp_path, case):
    df = literal_table(spark, SCHEMA, CASES[case])
    df.repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert collect_sorted(
        embedding_clusters(spark, str(tmp_path))
    ) == reference_clustering(collect_tuples(df))


def test_clustering_matches_reference_on_sample(spark, sample):
    result = embedding_clusters(spark, sample)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    input_rows = collect_tuples(
        spark.read.parquet(f"{sample}/embeddings.parquet").select("vec_id", "embedding")
    )
    assert collect_sorted(result) == reference_clustering(input_rows)


def test_handles_custom_parameters_and_column_name_collisions(spark):
    df = literal_table(spark, SCHEMA, random_embeddings(40, dimensions=70))
    colliding_df = repartition_with_extra_columns(df).withColumns(
        {name: F.lit(name) for name in ("planes", "cluster", "distance", "draw")}
    )
    result = cluster_embeddings(
        colliding_df, clusters=3, rounds=2, dimensions=70, seed=3
    )
    assert collect_sorted(result.assignments) == [
        row[:3] for row in reference_clustering(collect_tuples(df), 3, 2, 70)
    ]
    with pytest.raises(ValueError, match="clusters"):
        cluster_embeddings(df, clusters=0)
