"""Language identification with a recurrent network whose per-byte predictions are pooled per document.

Texts are split into 64-byte segments, which a bidirectional GRU processes in batches. Time and memory per byte are
therefore independent of document length.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.llm.adam import minimize
from reviewtide.llm.gru import PADDING, BiGru
from reviewtide.llm.tasks import lengths_to_offsets, prepare_session, utf8_bytes
from reviewtide.operators.ranking import top_per_group
from reviewtide.schemas import literal_table
from reviewtide.sizing import spread

UNDETERMINED = "und"
SEGMENT_BYTES = 64
_LETTER = r"\p{L}"
_INFERENCE_BATCH_SIZE = 512
_TRAINING_BATCH_SIZE = 96
# Position of the score threshold between random chance (0) and the language's mean training score (1).
_MIN_CONFIDENCE = 0.2


@dataclass(frozen=True)
class LanguageModel:
    """A network, its language labels, and each language's mean score on its own training data."""

    languages: tuple[str, ...]
    network: BiGru
    usual_scores: tuple[float, ...]

    def least_scores(self) -> list[float]:
        """Return each language's score threshold. Scores decrease as languages are added, and so do the thresholds."""
        chance = 1 / max(len(self.languages), 1)
        return [
            chance + _MIN_CONFIDENCE * (mean_score - chance)
            for mean_score in self.usual_scores
        ]

    def pooled_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each language for each text, averaged over all the text's bytes."""
        data, offsets = utf8_bytes(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for text_indices, starts in _iter_segment_starts(offsets):
            symbols = _extract_segments(data, starts, offsets[text_indices + 1])
            np.add.at(
                totals,
                text_indices,
                (self.network.probabilities(symbols) * (symbols != PADDING))
                .sum(axis=1)
                .T,
            )
        return np.minimum(totals / np.maximum(np.diff(offsets), 1)[:, None], 1)


def train_language_model(
    labelled: DataFrame,
    sample_size: int = 4000,
    units: int = 8,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on documents (text, lang), skipping those with a null `lang` or no letters.

    Training runs in a single process, on at most `sample_size` distinct texts split evenly across languages. Training
    segments are sampled from any position in the full text. Sampling depends only on the texts, so the same input
    produces the same model. Eight hidden `units` are enough for a few languages; more languages need more. With no
    usable training data, the model has no languages.
    """
    segments = sample_training_segments(
        labelled, sample_size, steps * _TRAINING_BATCH_SIZE, seed
    )
    languages, labels = np.unique(segments["lang"].to_numpy(), return_inverse=True)
    texts = segments["segment"].combine_chunks()
    data, offsets = utf8_bytes(texts)
    rng = np.random.default_rng(seed)
    network = BiGru.untrained(units, len(languages), rng)

    def compute_gradients() -> BiGru:
        indices = rng.integers(len(labels), size=_TRAINING_BATCH_SIZE)
        return network.gradients(
            _extract_segments(data, offsets[indices], offsets[indices + 1]),
            labels[indices],
        )

    if len(languages) > 1:
        minimize(network, compute_gradients, steps, learning_rate=0.08)
    model = LanguageModel(tuple(languages), network, ())
    mean_scores = (
        model.pooled_probabilities(texts.filter(labels == label))[:, label].mean()
        for label in range(len(languages))
    )
    return replace(model, usual_scores=tuple(map(float, mean_scores)))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of each row's full `text`, and `score`, its probability.

    Texts that are null or have no letters get `und` with score 0, as do all texts if the model has no languages.
    Ties are broken by language name. Duplicate rows get identical predictions. Other columns pass through unused,
    except that existing `lang_pred` and `score` columns are replaced. Empty input produces an empty result.
    """
    predictions = _with_predictions(docs, model)
    passthrough_cols = (
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("lang_pred", "score")
    )
    return predictions.select(*passthrough_cols, "prediction.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float | None = None
) -> DataFrame:
    """Return the unmodified rows for which `identify_languages` detects a language scoring at least `min_score`.

    `min_score` defaults to the model's `least_scores` threshold for the predicted language.
    """
    if min_score is None:
        thresholds = F.map_from_arrays(
            F.lit([*model.languages]).cast("array<string>"), F.lit(model.least_scores())
        )
        min_score = F.try_element_at(thresholds, "prediction.lang_pred")
    # With a plain filter, predicate pushdown would move inference below the repartition that parallelizes small inputs.
    is_accepted = (F.col("prediction.lang_pred") != UNDETERMINED) & (
        F.col("prediction.score") >= min_score
    )
    return _with_predictions(docs, model).select(
        F.inline(F.when(is_accepted, F.array("row")))
    )


def _with_predictions(docs: DataFrame, model: LanguageModel) -> DataFrame:
    prepare_session(docs.sparkSession)
    text = F.when(F.col("text").rlike(_LETTER), F.col("text")).otherwise("")
    return spread(docs).select(
        F.struct("*").alias("row"), _predict_language(text, model).alias("prediction")
    )


def _predict_language(text: Column, model: LanguageModel) -> Column:
    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        probabilities = model.pooled_probabilities(texts)
        scores = probabilities.max(axis=1)
        labels = np.where(
            scores > 0, probabilities.argmax(axis=1), len(model.languages)
        )
        names = pa.array([*model.languages, UNDETERMINED]).take(labels)
        return pa.StructArray.from_arrays([names, scores], ["lang_pred", "score"])

    return predict(text)


def sample_training_segments(
    labelled: DataFrame, size: int, wanted: int, seed: int = 0
) -> pa.Table:
    """Sample about `wanted` rows (lang, segment) from at most `size` texts.

    Row order is deterministic. Segments can start at any byte offset.
    """
    valid_docs = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    )
    hashed = valid_docs.select(
        "lang",
        "text",
        F.shiftrightunsigned(F.xxhash64("text", F.lit(seed)), 1).alias("draw"),
    )
    counts = hashed.groupBy("lang").agg(F.approx_count_distinct("draw")).take(size + 1)
    if len(counts) > size:
        raise ValueError(
            f"there are more languages than a sample of {size} documents can hold"
        )
    quota = size // max(len(counts), 1)

    # Downsample each language to about twice its quota first to keep the ranking cheap.
    fractions = [(lang, 2 * quota / num_texts) for lang, num_texts in counts]
    with_fractions = hashed.join(
        F.broadcast(
            literal_table(labelled.sparkSession, "lang string, share double", fractions)
        ),
        "lang",
    )
    candidates = (
        with_fractions.filter(F.col("draw") / 2.0**63 <= F.col("share"))
        .select("lang", "draw", "text")
        .distinct()
    )
    sampled = top_per_group(candidates, ["lang"], ["draw", "text"], quota)

    segments_per_text = math.ceil(
        wanted / max(1, sum(min(quota, num_texts) for _, num_texts in counts))
    )
    start = 1 + F.pmod(F.xxhash64("draw", "number"), F.octet_length("text")).cast("int")
    segment = F.substr(F.col("text").cast("binary"), start, F.lit(SEGMENT_BYTES)).alias(
        "segment"
    )
    numbered = sampled.withColumn(
        "number", F.explode(F.sequence(F.lit(1), F.lit(max(segments_per_text, 1))))
    )
    sort_cols = ("lang", "place", "number")
    return (
        numbered.select(*sort_cols, segment)
        .toArrow()
        .sort_by([(name, "ascending") for name in sort_cols])
    )


def _iter_segment_starts(
    offsets: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and start offset of each segment, one inference batch at a time."""
    segment_offsets = lengths_to_offsets(-(-np.diff(offsets) // SEGMENT_BYTES))
    for batch_start in range(0, segment_offsets[-1], _INFERENCE_BATCH_SIZE):
        segment_indices = np.arange(
            batch_start, min(batch_start + _INFERENCE_BATCH_SIZE, segment_offsets[-1])
        )
        text_indices = (
            np.searchsorted(segment_offsets, segment_indices, side="right") - 1
        )
        yield text_indices, offsets[text_indices] + (
            segment_indices - segment_offsets[text_indices]
        ) * SEGMENT_BYTES


def _extract_segments(
    data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(SEGMENT_BYTES)[:, None]
    return np.where(
        positions < text_ends,
        data.take(positions, mode="clip").astype(np.int16),
        PADDING,
    )
