"""Test aspect sentiment on hand-written synthetic reviews and against a pure Python reference implementation."""

import re
from collections import defaultdict
from functools import partial

import pytest

from reviewtide.operators import aspects, sentiment
from reviewtide.operators.word_lists import WordList
from reviewtide.queries.labels import aspect_sentiment
from tests.support import (
    assert_same_rows,
    physical_plan,
    run_sql,
    collect_tuples,
    write_snapshot,
)


def reference_aspect_counts(folder: str) -> list[tuple]:
    terms = run_sql(
        folder, "SELECT DISTINCT term, polarity FROM lexicon WHERE term <> ''"
    )[1]
    nouns = {
        noun for (noun,) in run_sql(folder, "FROM noun_dictionary WHERE noun <> ''")[1]
    }
    noun_lengths = sorted({len(noun) for noun in nouns}, reverse=True)

    def score_sentiment(text: str) -> int:
        return sum(
            {"positive": 1, "negative": -1}.get(polarity, 0)
            for term, polarity in terms
            if term in text
        )

    def extract_nouns(text: str) -> set[str]:
        tokens = set()
        while text:
            token = next(
                (text[:length] for length in noun_lengths if text[:length] in nouns),
                text[0],
            )
            tokens.add(token)
            text = text[len(token) :]
        return {noun for noun in tokens if len(noun) > 1}

    mentions = defaultdict(list)
    reviews_sql = "SELECT review_id, category, coalesce(review_text, '') FROM reviews JOIN products USING (product_id)"
    for review_id, category, text in run_sql(folder, reviews_sql)[1]:
        for clause in re.split(r"[\n\r.,;!?~]", text):
            for noun in extract_nouns(clause):
                mentions[category, noun].append(
                    (review_id, score_sentiment(clause), score_sentiment(text))
                )

    def aggregate_mentions(rows: list[tuple]) -> tuple:
        positive = sum(clause_score > 0 for _, clause_score, _ in rows)
        negative = sum(clause_score < 0 for _, clause_score, _ in rows)
        review_ids = {row[0] for row in rows}
        hidden_negative = sum(
            clause_score < 0 <= review_score for _, clause_score, review_score in rows
        )
        return (
            len(review_ids),
            len(rows),
            positive,
            negative,
            hidden_negative,
            (positive - negative) / len(rows),
        )

    return [(*key, *aggregate_mentions(rows)) for key, rows in mentions.items()]


def test_scores_clauses_independently(spark, tmp_path):
    texts = [
        ("p", "필터 만족 최고, 모터 고장!모터 고장\r\n필터 필터"),
        ("p", "모터 고장~물통"),
        ("p", "물 1.5리터。만족"),
        ("p", None),
        ("no category", "..필터망 고장?만족"),
        ("unknown", "필터 고장"),
        (None, "필터 고장"),
    ]
    folder = write_snapshot(
        tmp_path,
        reviews=[
            {"review_id": str(n), "product_id": key, "review_text": text}
            for n, (key, text) in enumerate(texts)
        ],
        products=[{"product_id": "p", "category": "A"}, {"product_id": "no category"}],
        lexicon=[("만족", "positive"), ("최고", "positive"), ("고장", "negative")],
        noun_dictionary=zip(
            [
                "필터",
                "필터",
                "필터망",
                "모터",
                "물",
                "물통",
                "1.5리터",
                "리터",
                ".",
                "",
                None,
            ]
        ),
    )
    expected = [
        ("A", "필터", 1, 2, 1, 0, 0, 0.5),
        ("A", "모터", 2, 3, 0, 3, 2, -1.0),
        ("A", "물통", 1, 1, 0, 0, 0, 0.0),
        ("A", "리터", 1, 1, 1, 0, 0, 1.0),
        (None, "필터망", 1, 1, 0, 1, 1, -1.0),
    ]
    assert_same_rows(collect_tuples(aspect_sentiment(spark, folder)), expected)


@pytest.mark.parametrize("snapshot", ["sample", "odd"])
def test_counts_match_reference(spark, request, snapshot):
    folder = request.getfixturevalue(snapshot)
    expected = reference_aspect_counts(folder)
    assert expected
    assert_same_rows(collect_tuples(aspect_sentiment(spark, folder)), expected)


def test_counts_match_reference_when_word_lists_are_too_large_to_broadcast(
    spark, odd, at_scale, monkeypatch
):
    for module in (aspects, sentiment):
        monkeypatch.setattr(module, "WordList", partial(WordList, max_bytes=0))
    assert_same_rows(
        collect_tuples(aspect_sentiment(spark, odd)), reference_aspect_counts(odd)
    )


def test_shuffles_only_aggregated_counts(spark, small_sample):
    plan = physical_plan(aspect_sentiment(spark, small_sample))
    assert re.findall(r"\bExchange \w+\((\w+)", plan) == ["category"]
