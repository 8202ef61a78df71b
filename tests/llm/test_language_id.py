"""Test language identification: gradients, held-out accuracy and edge cases."""

import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from reviewtide.llm.corpus import read_table
from reviewtide.llm.gru import PADDING, BiGru
from reviewtide.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
    sample_training_segments,
)
from reviewtide.llm.queries import document_languages
from reviewtide.schemas import literal_table
from tests.llm.support import (
    SYLLABLES,
    repartition_with_extra_columns,
    documents,
    random_text,
)
from tests.support import collect_sorted

EXAMPLES = [
    (random_text(seed, 30, language), language)
    for language in SYLLABLES
    for seed in range(40)
]
INVALID_EXAMPLES = [(None, "dd"), ("123", "dd"), (random_text(0, 30), None)]


def make_labelled_df(spark, rows):
    return repartition_with_extra_columns(
        literal_table(spark, "text string, lang string", rows)
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_labelled_df(spark, EXAMPLES + INVALID_EXAMPLES), steps=60
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = BiGru(
        *(3 * weights.astype(float) for weights in BiGru.untrained(3, 2, rng))
    )
    symbols = np.array([[1, 2], [2, 2], [3, PADDING], [1, PADDING]], np.int16)
    labels = np.array([0, 1])

    def compute_loss(weights: BiGru) -> float:
        return -np.log(
            weights.probabilities(symbols)[labels, :, [0, 1]].T[symbols != PADDING]
        ).mean()

    for name, gradient in network.gradients(symbols, labels)._asdict().items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                network._replace(**{name: getattr(network, name) + sign * step})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_held_out_accuracy_on_sample(spark, sample):
    rows = (
        document_languages(spark, sample)
        .join(read_table(spark, sample, "documents"), "doc_id")
        .collect()
    )
    held_out_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert (
        len(rows) == 1000
        and 150 < len(held_out_correct) < 250
        and np.mean(held_out_correct) > 0.97
    )
    assert all(0 < row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )


def test_handles_edge_case_rows_and_scores_full_text(spark, model):
    mixed_language_text = (
        f"{random_text(90, 5000, 'aa')} {random_text(91, 15_000, 'bb')}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 !"),
        (4, mixed_language_text),
        (None, random_text(92, 3, "cc")),
        (6, "shikaku"),
    ] * 2
    predictions_df = identify_languages(documents(spark, rows), model)
    assert predictions_df.columns == [
        *documents(spark, []).drop("score").columns,
        "lang_pred",
        "score",
    ]
    predictions = collect_sorted(predictions_df.select("doc_id", "lang_pred", "score"))
    assert predictions[::2] == predictions[1::2]
    assert [row[1] for row in predictions[::2]] == [
        "und",
        "und",
        "und",
        "bb",
        "aa",
        "cc",
    ]
    assert [row[2] for row in predictions[:8:2]] == [
        0,
        0,
        0,
        pytest.approx(0.8, abs=0.08),
    ]

    filtered_df = filter_by_language_score(documents(spark, rows), model, min_score=0.9)
    assert collect_sorted(filtered_df) == collect_sorted(
        documents(spark, [row for row in rows if row[0] in (None, 6)])
    )


def test_predictions_are_independent_of_batching(model):
    texts = [random_text(seed, seed * 90, "bb") for seed in range(12)]
    unbatched = np.vstack(
        [model.pooled_probabilities(pa.array([text])) for text in texts]
    )
    np.testing.assert_allclose(
        model.pooled_probabilities(pa.array(texts)), unbatched, atol=1e-6
    )


def test_training_sample_is_bounded_and_independent_of_row_order(spark):
    first, second = (
        train_language_model(make_labelled_df(spark, rows), sample_size=30, steps=2)
        for rows in (EXAMPLES, EXAMPLES[::-1] * 2)
    )
    assert first.languages == ("aa", "bb", "cc") and all(
        map(np.array_equal, first.network, second.network)
    )
    with pytest.raises(ValueError, match="more languages"):
        train_language_model(make_labelled_df(spark, EXAMPLES), sample_size=2)


@pytest.mark.parametrize(
    ("examples", "answer"), [([], ("und", 0.0)), (EXAMPLES[:1], ("aa", 1.0))]
)
def test_handles_fewer_than_two_training_languages(spark, examples, answer):
    model = train_language_model(make_labelled_df(spark, examples))
    assert collect_sorted(
        identify_languages(documents(spark, [(1, "word")]), model).select(
            "lang_pred", "score"
        )
    ) == [answer]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_training_segments_are_sampled_across_long_text(spark):
    text = "".join(letter * 20_000 for letter in "abcdefghij")
    segments = sample_training_segments(
        make_labelled_df(spark, [(text, "aa")] * 2), size=10, wanted=1000
    )["segment"].to_pylist()
    prefix_counts = Counter(segment[:1] for segment in segments)
    assert (
        len(segments) == 1000
        and len(prefix_counts) == 10
        and min(prefix_counts.values()) > 60
    )


def test_filter_keeps_clean_documents_with_many_similar_languages(spark):
    rng, rows = Random(0), []
    for lang_index in range(30):
        syllables = [
            rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(25)
        ]
        words = [
            "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(500)
        ]
        rows += [
            (" ".join(rng.choices(words, k=150)), f"l{lang_index}") for _ in range(20)
        ]
    model = train_language_model(make_labelled_df(spark, rows))
    assert min(model.usual_scores) < 0.4
    assert filter_by_language_score(
        make_labelled_df(spark, rows), model
    ).count() >= 0.99 * len(rows)


def test_forward_pass_matches_per_byte_reference():
    network = BiGru.untrained(3, 2, np.random.default_rng(1))
    text_bytes = list("ab 가".encode())

    def compute_hidden_states(direction: int, symbols: list[int]) -> list[np.ndarray]:
        states = [np.zeros(3)]
        for symbol in symbols:
            input_proj, hidden_proj = (
                network.embedding[:, symbol + 257 * direction],
                states[-1] @ network.recurrent[:, direction],
            )
            update, reset = (
                0.5 + 0.5 * x / (1 + abs(x)) for x in input_proj[:2] + hidden_proj[:2]
            )
            x = input_proj[2] + reset * hidden_proj[2]
            states.append((1 - update) * states[-1] + update * x / (1 + abs(x)))
        return states[1:]

    state_pairs = zip(
        compute_hidden_states(0, text_bytes),
        compute_hidden_states(1, text_bytes[::-1])[::-1],
    )
    exp_logits = np.exp(
        [
            network.output[0] @ forward
            + network.output[1] @ backward
            + network.bias.ravel()
            for forward, backward in state_pairs
        ]
    )
    actual = network.probabilities(np.array(text_bytes)[:, None])[..., 0].T
    np.testing.assert_allclose(
        actual, exp_logits / exp_logits.sum(axis=1, keepdims=True), atol=1e-6
    )
