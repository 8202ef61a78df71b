"""Test keyword pair counts and graph algorithms against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import fmean
from unittest.mock import patch

import numpy as np
import pytest

from reviewtide.operators import keyword_network
from reviewtide.operators.cooccurrence import frequent_pairs
from reviewtide.operators.graph import connected_components, page_rank
from reviewtide.queries.keywords import complaint_keyword_rank
from reviewtide.queries.labels import keyword_polarity_spread
from reviewtide.queries.statements import load_reference_queries
from reviewtide.schemas import literal_table
from reviewtide.sources.scratch import materialize
from reviewtide.sources.snapshot import Snapshot
from tests.support import assert_same_rows, run_sql, collect_tuples

MEMBERSHIP_SCHEMA = "review_id string, keyword string"


@pytest.mark.parametrize(
    ("min_support", "block_size"), [(3, 100), (3, 4), (1, 4), (5, 1)]
)
def test_pair_counts_are_exact_for_any_block_size(spark, min_support, block_size):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(28)] + ["", "👍", "～"]
    reviews = [
        sorted(rng.sample(words, rng.choice([1, 2, 3, 4, 9, 9, 25]))) for _ in range(30)
    ]
    reviews += reviews[:10] * 2
    word_counts = Counter(word for review in reviews for word in review)
    pair_counts = Counter(
        pair for review in reviews for pair in combinations(review, 2)
    )
    expected = [
        (a, b, word_counts[a], word_counts[b], count)
        for (a, b), count in pair_counts.items()
        if count >= min_support
    ]

    memberships = [
        (str(i), word) for i, review in enumerate(reviews) for word in review
    ]
    pairs = frequent_pairs(
        literal_table(spark, MEMBERSHIP_SCHEMA, memberships), min_support, block_size
    )
    assert_same_rows(collect_tuples(pairs), expected)


def test_oversized_reviews_are_counted_without_pair_explosion(spark):
    """Self-joining the two oversized reviews would produce ten billion keyword pairs."""
    words = spark.range(100_000).selectExpr(
        "string(id div 2) AS review_id", "format_string('%06d', id) AS keyword"
    )
    oversized_reviews = words.selectExpr(
        "explode(array('giant', 'other giant'))", "keyword"
    )
    pairs = frequent_pairs(words.union(oversized_reviews)).selectExpr(
        "int(keyword_b) - int(keyword_a) AS gap", "together"
    )
    assert collect_tuples(pairs.groupBy("gap", "together").count()) == [(1, 3, 50_000)]


def test_connected_components_of_long_chains_cycles_and_stars(spark):
    nodes = [f"n{i:04d}" for i in range(700)]
    random.Random(2).shuffle(nodes)
    chain = nodes[:500]
    cycle = nodes[500:598]
    star = nodes[598:698]
    pair = nodes[698:]
    edges = [*zip(chain, chain[1:]), *zip(cycle, cycle[1:] + cycle[:1]), tuple(pair)]
    edges += [(star[0], leaf) for leaf in star]
    expected = [
        (node, min(component))
        for component in (chain, cycle, star, pair)
        for node in component
    ]
    assert_same_rows(
        collect_tuples(
            connected_components(literal_table(spark, "a string, b string", edges))
        ),
        expected,
    )


def assert_is_page_rank(ranks: list[tuple], edges: list[tuple]) -> None:
    nodes = {
        node: index
        for index, node in enumerate(
            sorted({node for edge in edges for node in edge[:2]})
        )
    }
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[nodes[a], nodes[b]] = weights[nodes[b], nodes[a]] = weight
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    expected_scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * weights / weights.sum(0), teleport
    )
    names, degrees, weighted_degrees, scores = zip(*sorted(ranks))
    assert names == tuple(nodes)
    assert degrees == tuple((weights > 0).sum(0)) and weighted_degrees == tuple(
        weights.sum(0)
    )
    np.testing.assert_allclose(scores, expected_scores, rtol=0.001)


def test_page_rank_converges_on_slowly_mixing_and_skewed_graphs(spark, at_scale):
    chain = [(f"chain{i}", f"chain{i + 1}", 3 * 2 ** (i % 20)) for i in range(60)]
    star = [("hub", f"leaf{i}", 3) for i in range(400)]
    edges = [*chain, *star, ("hub", "chain0", 1000), ("left", "right", 3)]
    assert_is_page_rank(
        collect_tuples(
            page_rank(literal_table(spark, "a string, b string, weight long", edges))
        ),
        edges,
    )


@pytest.mark.parametrize("snapshot", ["sample", "odd"])
def test_complaint_keyword_rank(spark, request, snapshot):
    folder = request.getfixturevalue(snapshot)
    pairs = run_sql(folder, load_reference_queries()["complaint_keyword_pairs"])[1]
    assert_is_page_rank(
        collect_tuples(complaint_keyword_rank(spark, folder)),
        [pair[:3] for pair in pairs],
    )


def reference_label_propagation(folder: str) -> list[tuple]:
    lexicon = set(
        run_sql(folder, "FROM lexicon WHERE polarity IN ('positive', 'negative')")[1]
    )
    seeds = {term for term, _ in lexicon}
    words_by_review = defaultdict(set)
    reviews_by_word = defaultdict(set)
    membership_sql = "SELECT review_id, keyword FROM keywords WHERE review_id IS NOT NULL AND keyword IS NOT NULL"
    for review, word in run_sql(folder, membership_sql)[1]:
        words_by_review[review].add(word)
        reviews_by_word[word].add(review)

    def propagate_scores(polarity: str) -> dict[str, float]:
        scores = {word: float((word, polarity) in lexicon) for word in reviews_by_word}
        for _ in range(10):
            means = {
                review: fmean(scores[word] for word in words)
                for review, words in words_by_review.items()
            }
            scores |= {
                word: fmean(means[review] for review in reviews_by_word[word])
                for word in scores.keys() - seeds
            }
        return scores

    positive = propagate_scores("positive")
    negative = propagate_scores("negative")
    return [
        (word, word in seeds, len(reviews), positive[word], negative[word])
        for word, reviews in reviews_by_word.items()
    ]


def test_polarity_propagation_matches_reference(spark, small_sample):
    assert_same_rows(
        collect_tuples(keyword_polarity_spread(spark, small_sample)),
        reference_label_propagation(small_sample),
    )


def test_polarity_propagation_matches_reference_on_edge_cases(spark, at_scale, odd):
    assert_same_rows(
        collect_tuples(keyword_polarity_spread(spark, odd)),
        reference_label_propagation(odd),
    )


def get_shuffled_columns(node):
    """Yield the columns shuffled by a plan. Cached subplans are excluded because they are not recomputed."""
    if node.nodeName() == "Exchange":
        yield from node.schema().fieldNames()
    for index in range(node.children().size()):
        yield from get_shuffled_columns(node.children().apply(index))


def test_propagation_iteration_does_not_shuffle_review_level_rows(spark, at_scale, odd):
    shuffled_columns = []

    def materialize_spy(df):
        plan = df._jdf.queryExecution().executedPlan().initialPlan()
        shuffled_columns.append(set(get_shuffled_columns(plan)))
        return materialize(df)

    with patch.object(keyword_network, "materialize", materialize_spy):
        keyword_network.propagate_keyword_polarity(
            *Snapshot(spark, odd).tables("keywords", "lexicon"), steps=2
        )
    assert "keyword" in shuffled_columns[-1] and not shuffled_columns[-1] & {
        "review",
        "review_id",
    }
