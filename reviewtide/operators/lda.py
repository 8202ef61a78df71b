"""Latent Dirichlet allocation (LDA) using online variational Bayes, vectorized across the documents in each task.

Spark ML's `LDA` runs inference one document at a time, which is several times slower. This implementation uses the
same updates and random draws, so both produce the same topics for a given seed.
"""

import struct
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtide.sizing import get_parallelism

Batches = Iterator[pa.RecordBatch]

# To keep unused features from dominating a small corpus, the first pass almost entirely replaces the random
# initialization, and each topic's prior sums to 1.
_LEARNING_OFFSET = 1e-6
_LEARNING_DECAY = 0.51
_INIT_GAMMA_SHAPE = 100.0
# A fitted Spark ML model uses this seed for inference, regardless of its training seed.
_INFERENCE_SEED = 1421925485
_TOLERANCE = 1e-3
_MIN_LIKELIHOOD = 1e-100
_CHUNK_BYTES = 4 << 20
_BLOCK_CELLS = 1 << 17
_STEPS_PER_SWEEP = 6


def fit_topics(
    documents: DataFrame, topics: int, vocab_size: int, passes: int, seed: int
) -> np.ndarray:
    """Fit the topic-term weight matrix from the `features` column, which must hold non-empty sparse count vectors.

    Each pass samples the full corpus with replacement. Only model-sized aggregates are collected to the driver.
    """
    if topics < 2 or passes < 0:
        raise ValueError(f"cannot fit {topics} topics in {passes} passes")
    spark = documents.sparkSession
    rng = spark._jvm.java.util.Random(seed)
    seeds = deque(rng.nextLong() for _ in range(1 + 2 * passes))
    model = _sample_initial_weights(
        spark, seeds.popleft(), 1, topics * vocab_size
    ).reshape(topics, vocab_size)
    corpus = _unpack_features(
        documents.select(F.monotonically_increasing_id().alias("document"), "features")
    ).persist()
    try:
        num_partitions, num_updates = corpus.rdd.getNumPartitions(), 0
        corpus.count()
        for _ in range(passes):
            sampled_docs = corpus.sample(True, 1.0, seeds.popleft())
            init_gammas = _sample_initial_weights(
                spark, seeds[0], num_partitions, topics
            )
            # A tiny corpus can yield an empty sample, which neither counts as an update nor consumes the init seed.
            if (
                expected_counts := _expected_counts(sampled_docs, model, init_gammas)
            ) is not None:
                seeds.popleft()
                num_updates += 1
                learning_rate = (_LEARNING_OFFSET + num_updates) ** -_LEARNING_DECAY
                model = (1 - learning_rate) * model + learning_rate * (
                    expected_counts + 1 / vocab_size
                )
    finally:
        corpus.unpersist()
    return model


def with_topic_weights(documents: DataFrame, model: np.ndarray) -> DataFrame:
    """Replace each document's `features` with `weights`, its topic distribution, which sums to 1."""
    spark = documents.sparkSession
    iter_chunks, exp_dirichlet_expectation, infer_gamma = _build_solver()
    beta_broadcast = spark.sparkContext.broadcast(
        np.ascontiguousarray(exp_dirichlet_expectation(model.T).T)
    )
    [init_gamma] = _sample_initial_weights(spark, _INFERENCE_SEED, 1, len(model))

    def infer_topic_weights(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            gamma = infer_gamma(chunk, beta_broadcast.value, init_gamma)
            weights = pa.FixedSizeListArray.from_arrays(
                (gamma / gamma.sum(axis=0)).T.ravel(), len(init_gamma)
            )
            yield chunk.drop_columns(["ids", "counts"]).append_column(
                "weights", weights.cast(pa.list_(pa.float64()))
            )

    output_template = documents.drop("features").withColumn(
        "weights", F.lit(None).cast("array<double>")
    )
    return _unpack_features(documents).mapInArrow(
        infer_topic_weights, output_template.schema
    )


def _unpack_features(documents: DataFrame) -> DataFrame:
    vector = F.unwrap_udt("features")
    return documents.withColumns(
        {"ids": vector["indices"], "counts": vector["values"]}
    ).drop("features")


def _sample_initial_weights(
    spark: SparkSession, first_seed: int, count: int, size: int
) -> np.ndarray:
    """Sample one row of Gamma-distributed values with mean 1 for each of `count` consecutive seeds."""
    rng_cls = getattr(spark._jvm, "org.apache.commons.math3.random.MersenneTwister")
    basis, gamma = (
        getattr(spark._jvm, f"breeze.stats.distributions.{name}")
        for name in ("RandBasis", "Gamma")
    )
    # Pass each seed as two 32-bit halves; otherwise a small value would be treated as a 32-bit seed.
    seed_halves = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    weights = []
    for seed in range(first_seed, first_seed + count):
        seed_halves[0], seed_halves[1] = struct.unpack(
            ">ii", (seed % 2**64).to_bytes(8)
        )
        samples = gamma(
            _INIT_GAMMA_SHAPE, 1 / _INIT_GAMMA_SHAPE, basis(rng_cls(seed_halves))
        ).sample(size)
        weights.append(samples.mkString(" ").split())
    return np.array(weights, float)


def _expected_counts(
    sampled_docs: DataFrame, model: np.ndarray, init_gammas: np.ndarray
) -> np.ndarray | None:
    """Compute the expected topic-term counts (the E-step), or return None if the sample is empty.

    All documents in a partition are initialized from the same row of `init_gammas`.
    """
    spark, (topics, vocab_size) = sampled_docs.sparkSession, model.shape
    iter_chunks, exp_dirichlet_expectation, infer_gamma = _build_solver()
    exp_elog_beta = np.ascontiguousarray(exp_dirichlet_expectation(model.T).T)
    beta_broadcast = spark.sparkContext.broadcast(exp_elog_beta)
    columns = [f"topic_{topic}" for topic in range(topics)]

    def sum_stats(batches: Batches) -> Batches:
        stats = np.zeros((topics, vocab_size))
        init_gamma = init_gammas[TaskContext.get().partitionId()]
        for chunk in iter_chunks(batches):
            _, first_idx, sample_counts = np.unique(
                chunk["document"].to_numpy(), return_index=True, return_counts=True
            )
            docs = chunk.take(first_idx)
            exp_elog_theta = exp_dirichlet_expectation(
                infer_gamma(docs, beta_broadcast.value, init_gamma)
            )
            ids, lengths = docs["ids"].flatten().to_numpy().astype(np.intp), np.diff(
                docs["ids"].offsets
            )
            doc_idx = np.repeat(np.arange(len(docs)), lengths)
            phi_norm = sum(
                theta[doc_idx] * beta[ids]
                for theta, beta in zip(exp_elog_theta, beta_broadcast.value)
            )
            scaled_counts = (
                sample_counts[doc_idx]
                * docs["counts"].flatten().to_numpy()
                / (phi_norm + _MIN_LIKELIHOOD)
            )
            for topic, theta in enumerate(exp_elog_theta):
                stats[topic] += np.bincount(
                    ids, theta[doc_idx] * scaled_counts, vocab_size
                )
        feature_ids = np.flatnonzero(stats.any(axis=0))
        yield pa.record_batch(
            [feature_ids, *stats[:, feature_ids]], ["feature", *columns]
        )

    stats_df = sampled_docs.mapInArrow(
        sum_stats, ", ".join(["feature bigint", *(f"{col} double" for col in columns)])
    )
    feature_ids, *by_topic = (
        stats_df.groupBy("feature")
        .sum(*columns)
        .coalesce(get_parallelism(spark))
        .toArrow()
        .columns
    )
    beta_broadcast.destroy()
    if not len(feature_ids):
        return None
    totals = np.zeros_like(model)
    totals[:, feature_ids.to_numpy()] = [column.to_numpy() for column in by_topic]
    return totals * exp_elog_beta


def _build_solver() -> tuple[Callable, Callable, Callable]:
    """Build the executor-side functions as closures, so executors do not need this package installed."""

    def iter_chunks(batches: Batches) -> Batches:
        """Concatenate batches into chunks of a few megabytes, so each has many documents of the same length."""
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(part.nbytes for part in buffer) >= _CHUNK_BYTES:
                yield pa.concat_batches(buffer)
                buffer = []
        if buffer:
            yield pa.concat_batches(buffer)

    def digamma(values: np.ndarray) -> np.ndarray:
        """Compute digamma by shifting each value above 5 with the recurrence, then applying the asymptotic series."""
        shifted = values.copy()
        correction = np.zeros_like(values)
        for _ in range(5):
            step = (shifted <= 5).astype(float)
            correction += step / shifted
            shifted += step
        inverse_square = 1 / (shifted * shifted)
        series = np.zeros_like(values)
        for coefficient in (
            3617 / 8160,
            -1 / 12,
            691 / 32760,
            -1 / 132,
            1 / 240,
            -1 / 252,
            1 / 120,
            -1 / 12,
        ):
            series += coefficient
            series *= inverse_square
        # Match Spark ML's digamma, which uses a shorter series from 49 upward. Its error of up to 3e-9 would otherwise
        # make the results diverge over the passes.
        inv_sq_49 = 1 / np.square(np.maximum(values, values + np.ceil(49 - values)))
        return (
            np.log(shifted)
            - correction
            - 0.5 / shifted
            + series
            + inv_sq_49 * inv_sq_49 * (inv_sq_49 / 126 - 1 / 60)
        )

    def exp_dirichlet_expectation(parameters: np.ndarray) -> np.ndarray:
        """Compute exp(E[log X]) for the Dirichlet distribution parameterized by each column."""
        digammas = digamma(np.vstack([parameters, parameters.sum(axis=0)]))
        return np.exp(digammas[:-1] - digammas[-1])

    def infer_gamma(
        chunk: pa.RecordBatch, exp_elog_beta: np.ndarray, init_gamma: np.ndarray
    ) -> np.ndarray:
        """Infer a column of Dirichlet parameters per document, freezing each as soon as it converges.

        Each sweep runs a few more iterations on the unconverged documents, in padded blocks of bounded size.
        """
        ids, counts = (chunk[name].flatten().to_numpy() for name in ("ids", "counts"))
        lengths = np.diff(chunk["ids"].offsets)
        offsets = np.cumsum(lengths) - lengths
        gamma = np.repeat(init_gamma[:, None], len(chunk), axis=1)
        pending = np.argsort(-lengths, kind="stable")
        while len(pending):
            unconverged = []
            while len(pending):
                positions = np.arange(lengths[pending[0]])[:, None]
                block, pending = np.split(
                    pending,
                    [1 + _BLOCK_CELLS // (len(init_gamma) * (len(positions) + 1))],
                )
                flat_idx = offsets[block] + positions
                block_beta = exp_elog_beta.take(ids.take(flat_idx, mode="clip"), axis=1)
                term_counts = counts.take(flat_idx, mode="clip") * (
                    positions < lengths[block]
                )
                block_gamma = gamma.take(block, axis=1)
                is_active = np.ones(len(block), bool)
                for _ in range(_STEPS_PER_SWEEP):
                    block_theta = exp_dirichlet_expectation(block_gamma)
                    scaled_counts = term_counts / (
                        np.einsum("twd,td->wd", block_beta, block_theta)
                        + _MIN_LIKELIHOOD
                    )
                    next_gamma = block_theta * np.einsum(
                        "twd,wd->td", block_beta, scaled_counts
                    ) + 1 / len(init_gamma)
                    mean_change = np.abs(next_gamma - block_gamma).mean(axis=0)
                    block_gamma = np.where(is_active, next_gamma, block_gamma)
                    is_active &= mean_change > _TOLERANCE
                gamma[:, block] = block_gamma
                unconverged.append(block[is_active])
            pending = np.concatenate(unconverged)
        return gamma

    return iter_chunks, exp_dirichlet_expectation, infer_gamma
