"""Iterative algorithms on undirected graphs, represented as an edge list with one row (a, b) per edge."""

import math
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.operators.joins import Lookup, lookup
from reviewtide.sources.scratch import materialize

STEPS_PER_CHECKPOINT = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with its `component`, identified by the component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). They shorten paths geometrically, so a chain of a million nodes converges in tens of iterations.
    """
    oriented_edges = materialize(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)))
    return oriented_edges.toDF("node", "component").union(
        oriented_edges.select("low").distinct().select("low", "low")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return (
        lookup(edges, min_neighbours, "low", how="left")
        .selectExpr("high", "coalesce(least, low) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_neighbour = lookup(edges, _min_neighbours(edges), "high")
    return with_min_neighbour.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(points_down) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return each `node` with its `neighbours`, `strength` and weighted PageRank `score`, within relative `tolerance`.

    `edges` needs a positive `weight`. An undirected graph has real eigenvalues, which allows Chebyshev acceleration
    with about a third of the shuffles of power iteration. Stops when the residual error bound is within `tolerance`.
    """
    if not (0 < damping < 1 and 1e-9 <= tolerance < 1):
        raise ValueError(
            "damping must lie between 0 and 1, and tolerance between 1e-9 and 1"
        )
    directed_edges = edges.selectExpr(
        "stack(2, a, b, b, a) AS (node, target)", "weight"
    )
    # Zero-weight self-loops carry each node's previous values forward, so each iteration needs only one join.
    self_loops = (
        directed_edges.select("node")
        .distinct()
        .selectExpr("node", "node AS target", "0 AS weight")
    )
    all_edges = materialize(directed_edges.union(self_loops))
    num_nodes, total_weight = all_edges.selectExpr(
        "count_if(weight = 0)", "sum(weight)"
    ).first()
    teleport = (1 - damping) / max(num_nodes, 1)

    # A node's value is its score divided by its strength. The initial value is exact when there is no teleportation.
    initial_value = F.lit(1 / (total_weight or 1))
    state = all_edges.filter("weight = 0").select(
        "node", initial_value.alias("value"), initial_value.alias("earlier")
    )
    edge_lookup = Lookup(all_edges, "node")
    momenta = _chebyshev_momenta(damping)
    convergence_rate = (1 + math.sqrt(1 - damping**2)) / damping
    steps = STEPS_PER_CHECKPOINT
    with edge_lookup.pinned():
        while steps:
            for momentum in islice(momenta, steps):
                state = _page_rank_step(
                    edge_lookup.join(state), teleport, damping, momentum
                )
            state = materialize(state)
            error_ratio = _error_bound(state, teleport, damping) / tolerance
            steps = (
                0
                if error_ratio <= 1
                else math.ceil(
                    min(
                        STEPS_PER_CHECKPOINT,
                        math.log(2 * error_ratio, convergence_rate),
                    )
                )
            )
    return state.select("node", "neighbours", "strength", "score")


def _chebyshev_momenta(damping: float) -> Iterator[float]:
    yield 1.0
    momentum = 2.0
    while True:
        momentum = 1 / (1 - damping**2 * momentum / 4)
        yield momentum


def _page_rank_step(
    messages: DataFrame, teleport: float, damping: float, momentum: float
) -> DataFrame:
    """Compute `score` with one power iteration, then extrapolate the next `value` using the value two steps back."""
    score = f"({teleport}D + {damping}D * sum(weight * value))"
    current_value, previous_value = (
        f"max(if(weight = 0, {name}, NULL))" for name in ("value", "earlier")
    )
    return messages.groupBy(F.expr("target AS node")).agg(
        F.expr("count(*) - 1 AS neighbours"),
        F.expr("sum(weight) AS strength"),
        F.expr(f"{score} AS score"),
        F.expr(
            f"{previous_value} + {momentum}D * ({score} / sum(weight) - {previous_value}) AS value"
        ),
        F.expr(f"{current_value} AS earlier"),
    )


def _error_bound(state: DataFrame, teleport: float, damping: float) -> float:
    """Return an upper bound on the relative error of every score.

    The system matrix has a non-negative inverse. It maps residuals proportional to the teleport term to errors
    proportional to the scores, and residuals proportional to strength to errors proportional to strength.
    """
    min_value = state.agg(F.greatest(F.min("earlier"), F.lit(0.0))).scalar()
    residual_scale = teleport + (1 - damping) * min_value * F.col("strength")
    residuals = state.select(
        (F.abs(F.expr("score - earlier * strength")) / residual_scale).alias("residual")
    )
    max_residual = residuals.agg(F.max("residual")).first()[0] or 0.0
    if not math.isfinite(max_residual):
        raise ValueError("PageRank diverged: the weights must be positive and finite")
    return 2 * max_residual / (1 - max_residual) if max_residual < 1 else math.inf
