"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from reviewtide.llm import jaccard_join as join
from reviewtide.llm.corpus import read_table
from reviewtide.llm.minhash import JaccardSimilarity, find_component_roots
from reviewtide.llm.queries import near_duplicate_classes
from tests.llm.support import (
    documents,
    replace_random_words,
    make_edge_case_documents,
    random_text,
)
from tests.support import collect_sorted, sort_rows, collect_tuples

UNSPACED_EDITS = (3, 1), (4, 1), (5, 30), (6, 900)


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[一-鿿]|[^\s一-鿿]+", (text or "").lower())
    return set(zip(*(words[start:] for start in range(5)))) or {tuple(words)}


def brute_force_clusters(docs: list[tuple]) -> list[tuple]:
    shingles = [shingle_set(text) for _, text in docs]
    clusters = [{index} for index in range(len(docs))]
    degrees = [0] * len(docs)
    for a, b in combinations(range(len(docs)), 2):
        overlap = len(shingles[a] & shingles[b])
        if 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                clusters[a] | clusters[b],
            )
            for member in merged:
                clusters[member] = merged
    cluster_ids = [
        min({docs[member][0] for member in members} - {None}, default=None)
        for members in clusters
    ]
    return sort_rows(zip((doc_id for doc_id, _ in docs), cluster_ids, degrees))


def random_ideographs(seed: int, length: int) -> str:
    return "".join(map(chr, Random(seed).choices(range(0x4E00, 0x5200), k=length)))


def make_corpus() -> list[tuple]:
    base = random_text(50, 200)
    chain = random_text(51, 400).split()
    boundary = random_text(52, 104).split()
    texts = [
        *(replace_random_words(base, seed, seed % 6) for seed in range(60)),
        *(" ".join(chain[start : start + 200]) for start in range(0, 200, 15)),
        *(" ".join(boundary[:length]) for length in (104, 84, 67)),
        *(f"{random_text(53, 70)} {random_text(seed, 30)}" for seed in range(200, 230)),
        replace_random_words(random_text(1, 30_000), 1, 300),
        base.upper().replace(" ", "\n "),
        *(
            random_ideographs(1, 1000)
            + random_ideographs(seed, length)
            + random_ideographs(2, 1000)
            for seed, length in UNSPACED_EDITS
        ),
    ]
    return [*make_edge_case_documents(), *zip(range(900, 0, -1), texts), (None, base)]


@pytest.mark.parametrize("block_texts", [join.BLOCK_TEXTS, 7])
def test_clusters_and_degrees_match_brute_force_across_block_sizes(
    spark, at_scale, monkeypatch, block_texts
):
    monkeypatch.setattr(join, "BLOCK_TEXTS", block_texts)
    assert collect_sorted(
        join.jaccard_join(documents(spark, make_corpus()))
    ) == brute_force_clusters(make_corpus())


def test_join_matches_brute_force_on_sample(spark, small_sample):
    expected = brute_force_clusters(
        [
            row[:2]
            for row in collect_tuples(read_table(spark, small_sample, "documents"))
        ]
    )
    assert (
        any(degree for *_, degree in expected)
        and collect_sorted(near_duplicate_classes(spark, small_sample)) == expected
    )


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    first, second, third = (random_text(seed, 120) for seed in range(3))
    expected = [
        (2, replace_random_words(first, 1, 1)),
        (9, second),
        (4, None),
        (None, third),
        (None, "alone"),
        (9, "same id"),
    ]
    duplicates = [
        (3, first),
        (None, first),
        (9, first),
        (9, second),
        (5, " "),
        (None, third),
    ]
    deduped_df = join.deduplicate_by_similarity(documents(spark, expected + duplicates))
    assert deduped_df.columns == documents(spark, []).columns and collect_sorted(
        deduped_df
    ) == collect_sorted(documents(spark, expected))


@pytest.mark.parametrize("block_texts", [2, 7])
def test_deduplication_matches_brute_force_clusters(
    spark, at_scale, monkeypatch, block_texts
):
    monkeypatch.setattr(join, "BLOCK_TEXTS", block_texts)
    docs = list(enumerate(text for _, text in make_corpus()))
    deduped_df = join.deduplicate_by_similarity(documents(spark, docs))
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(
        {cluster_id for _, cluster_id, _ in brute_force_clusters(docs)}
    )


def test_deduplicating_large_cluster_uses_one_tile_per_text_per_band(
    spark, monkeypatch
):
    tile_row_counts, original_prune = [], join._prune
    monkeypatch.setattr(join, "BLOCK_TEXTS", 20)
    monkeypatch.setattr(
        join,
        "_prune",
        lambda tiles, *args: tile_row_counts.append(tiles.count())
        or original_prune(tiles, *args),
    )
    docs = [
        (seed, replace_random_words(random_text(60, 200), seed, 2))
        for seed in range(600)
    ]
    assert [
        row.doc_id
        for row in join.deduplicate_by_similarity(documents(spark, docs)).collect()
    ] == [0]
    assert sum(tile_row_counts) <= len(docs) * JaccardSimilarity().bands


def test_dense_cluster_degrees_are_computed_without_enumerating_pairs(
    spark, monkeypatch
):
    tile_row_counts, original_prune = [], join._prune
    monkeypatch.setattr(join, "BLOCK_TEXTS", 20)
    monkeypatch.setattr(
        join,
        "_prune",
        lambda tiles, *args: tile_row_counts.append(tiles.count())
        or original_prune(tiles, *args),
    )
    core_texts = [
        replace_random_words(random_text(60, 300), seed, 2) for seed in range(600)
    ]
    outliers = [
        replace_random_words(random_text(60, 300), 1000 + edits, edits)
        for edits in (4, 5, 6, 7, 9)
    ]
    docs = list(enumerate([*core_texts, *core_texts[:40], *outliers, outliers[0]]))
    assert collect_sorted(
        join.jaccard_join(documents(spark, docs))
    ) == brute_force_clusters(docs)
    assert sum(tile_row_counts) <= 2 * len(docs) * JaccardSimilarity().bands


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_all_pairs_near_centre_meet_similarity_threshold(threshold):
    similarity = JaccardSimilarity(threshold=threshold)
    base = random_text(61, 300)
    truncated = (" ".join(base.split()[start:]) for start in range(0, 120, 3))
    extended = (f"{base} {random_text(seed, seed)}" for seed in range(1, 200, 5))
    texts = pa.array(
        [
            *(replace_random_words(base, seed, seed // 8) for seed in range(120)),
            *truncated,
            *extended,
            "",
        ]
    )
    core_indices = np.flatnonzero(
        similarity.near_centre(texts, np.arange(len(texts)) < 11)
    )
    pairs = tuple(core_indices[side] for side in np.triu_indices(len(core_indices), 1))
    assert 1 < len(core_indices) < len(texts) and len(
        similarity.linked(texts, pairs)[0]
    ) == len(pairs[0])


def test_repartition_balances_skewed_tiles_without_splitting_them(spark):
    value_expr = "if(id < 4000, id div 500, id div 2) AS value"
    tiles = spark.range(4400).selectExpr(
        "0 AS band", value_expr, "0 AS low_block", "0 AS high_block", "id AS digest"
    )
    rows = collect_tuples(
        join._repartition_by_load(tiles, tiles).selectExpr(
            "spark_partition_id()", "value"
        )
    )
    partition_sizes = Counter(partition_id for partition_id, _ in rows)
    assert len(rows) == 4400 and len(set(rows)) == 8 + 200
    assert len(partition_sizes) == 4 and max(partition_sizes.values()) < 1200


def test_no_text_is_near_centre_of_disjoint_samples():
    texts = pa.array([*(random_text(seed, 50) for seed in range(5)), ""])
    assert not JaccardSimilarity().near_centre(texts, np.arange(6) < 5).any()


def test_cjk_texts_use_character_shingles():
    texts = [
        random_ideographs(1, 1000)
        + random_ideographs(seed, length)
        + random_ideographs(2, 1000)
        for seed, length in UNSPACED_EDITS
    ]
    _, matched_indices = JaccardSimilarity().linked(
        pa.array(texts), (np.zeros(3, int), np.arange(1, 4))
    )
    assert matched_indices.tolist() == [1, 2]


def test_empty_input_returns_no_rows(spark):
    assert join.jaccard_join(documents(spark, [])).isEmpty()


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    similarity = JaccardSimilarity()
    texts = [random_text(seed, 104).split() for seed in range(300)]
    prefixes = [" ".join(words[:length]) for length in (104, 84, 34) for words in texts]
    bands = similarity.sketch(pa.array(prefixes))[2]
    full_text_indices = np.arange(300)
    signatures = bands.view(np.uint16)
    match_rates = (signatures[:300] == signatures[300:600]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.8, abs=0.01)
    assert match_rates.std() == pytest.approx(
        np.sqrt(0.8 * 0.2 / signatures.shape[1]), rel=0.2
    )
    assert (
        len(
            similarity.plausible(
                bands, (full_text_indices, full_text_indices + 300), 0
            )[0]
        )
        == 300
    )
    assert (
        len(
            similarity.plausible(
                bands, (full_text_indices, full_text_indices + 600), 0
            )[0]
        )
        == 0
    )


@pytest.mark.parametrize("compared", [16, 64, 108])
def test_pruning_threshold_matches_posterior(compared):
    grid = (np.arange(100_000) + 0.5) / 100_000

    def compute_posterior(matches: int) -> float:
        density = grid**matches * (1 - grid) ** (compared - matches)
        return density[grid >= 0.8].sum() / density.sum()

    min_matches = JaccardSimilarity().least_matches(compared)
    assert compute_posterior(min_matches - 1) < 1e-6 <= compute_posterior(min_matches)


def test_component_root_of_shuffled_chain_is_min_index():
    chain = np.random.default_rng(0).permutation(np.arange(1, 500))
    assert find_component_roots(501, (chain[:-1], chain[1:])).tolist() == [
        0,
        *[1] * 499,
        500,
    ]
