"""Tests comparing the three term-matching strategies with pure-Python reference implementations."""

import random
from collections import Counter

import pytest

from reviewtide.functions.term_search import MAX_TERM_LENGTH
from reviewtide.operators.sentiment import Lexicon
from reviewtide.operators.word_lists import WordList
from reviewtide.queries.keywords import dictionary_noun_keywords
from reviewtide.queries.statements import load_reference_queries
from reviewtide.schemas import literal_table
from reviewtide.sources.snapshot import Snapshot
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    run_sql,
    collect_tuples,
)

METHODS = {"inline": {}, "automaton": {"max_inline": 0}, "join": {"max_bytes": 0}}
ALPHABET = "가나aA%_.👍\n "


def random_words(seed: int, count: int, max_length: int) -> list[str | None]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(ALPHABET, k=rng.randint(1, max_length)))
        for _ in range(count)
    ] + ["", None]


TERMS = random_words(1, 50, 3)
TEXTS = random_words(2, 80, 30)


def longest_matches(text: str | None, terms: set[str]) -> list[str]:
    matches, remaining, max_length = [], text or "", max(map(len, terms))
    while remaining:
        match = next(
            (
                remaining[:length]
                for length in range(max_length, 0, -1)
                if remaining[:length] in terms
            ),
            None,
        )
        matches += [match] if match else []
        remaining = remaining[len(match or " ") :]
    return matches


def make_word_list(spark, terms, **limits) -> WordList:
    return WordList(
        literal_table(spark, "term string", [(term,) for term in terms]), **limits
    )


def texts(spark, values):
    return literal_table(spark, "key int, text string", enumerate(values))


@pytest.mark.parametrize("method", METHODS)
def test_find_all(spark, method):
    result = make_word_list(spark, TERMS, **METHODS[method]).find_all(
        texts(spark, TEXTS), "text", "key", "found"
    )
    expected = [
        sorted({term for term in TERMS if term and term in (text or "")})
        for text in TEXTS
    ]
    assert [sorted(row.found) for row in result.orderBy("key").collect()] == expected


@pytest.mark.parametrize(
    ("max_inline", "searches"),
    [(10_000, "regexp_extract_all"), (64, "ArrowEvalPython")],
)
def test_large_lexicon_with_nested_terms_scores_both_polarities_in_one_pass(
    spark, small_sample, max_inline, searches
):
    reviews, draft_lexicon = Snapshot(spark, small_sample).tables(
        "reviews", "lexicon_draft"
    )
    scores = Lexicon(draft_lexicon, max_inline).score(reviews)
    plan = physical_plan(scores)
    assert plan.count(searches) == 1 and plan.count("find(") == plan.count(
        "Python"
    ) == (max_inline == 64)
    reference_sql = f"WITH lexicon AS (FROM lexicon_draft) FROM ({load_reference_queries()['sentiment_labels']})"
    assert_matches_sql(scores, small_sample, reference_sql)


def test_regex_escapes_special_characters_and_handles_deeply_nested_prefixes(spark):
    chars = [
        chr(code)
        for code in (
            *range(1, 0x180),
            0xD7FF,
            0xE000,
            0xFFFF,
            0x10000,
            0x1F44D,
            0x10FFFF,
        )
    ]
    terms = sorted(
        {
            *chars,
            *(f"^{char}" for char in chars[::2]),
            *("a" * n for n in range(1, MAX_TERM_LENGTH + 1)),
        }
    )
    values = ["^".join(chars), "a" * 5000, "\U0001f44e 가"]
    result = make_word_list(spark, terms, max_inline=len(terms)).find_all(
        texts(spark, values), "text", "key", "found"
    )
    assert "Python" not in physical_plan(result)
    assert [sorted(row.found) for row in result.collect()] == [
        [term for term in terms if term in text] for text in values
    ]


@pytest.mark.parametrize("method", ["automaton", "join"])
def test_segment(spark, method):
    result = make_word_list(spark, TERMS, **METHODS[method]).segment(
        texts(spark, TEXTS), "text", "key", "found"
    )
    expected = [longest_matches(text, set(filter(None, TERMS))) for text in TEXTS]
    assert [row.found for row in result.orderBy("key").collect()] == expected


def test_empty_word_list_returns_no_matches(spark):
    empty_word_list = make_word_list(spark, ["", None])
    for search in (empty_word_list.find_all, empty_word_list.segment):
        assert [
            row.found
            for row in search(
                texts(spark, ["가", None]), "text", "key", "found"
            ).collect()
        ] == [[], []]


@pytest.mark.parametrize(("max_bytes", "is_joined"), [(3003, False), (3002, True)])
def test_join_strategy_depends_only_on_byte_size_of_distinct_terms(
    spark, max_bytes, is_joined
):
    long_term = "가" * 1000
    word_list = make_word_list(
        spark, [long_term, *["나"] * 60_000], max_bytes=max_bytes
    )
    result = word_list.find_all(
        texts(spark, [f"a{long_term}a"]), "text", "key", "found"
    )
    assert ("Join" in physical_plan(result)) == is_joined
    assert result.first().found == [long_term]


@pytest.mark.parametrize("snapshot", ["small_sample", "odd"])
def test_dictionary_keywords(spark, request, snapshot):
    snapshot_dir = request.getfixturevalue(snapshot)
    nouns = {
        noun
        for (noun,) in run_sql(snapshot_dir, "FROM noun_dictionary WHERE noun <> ''")[1]
    }
    expected = [
        (review_id, noun, frequency)
        for review_id, text in run_sql(
            snapshot_dir, "SELECT review_id, review_text FROM reviews"
        )[1]
        for noun, frequency in Counter(longest_matches(text, nouns)).items()
        if len(noun) > 1
    ]
    assert expected
    assert_same_rows(
        collect_tuples(dictionary_noun_keywords(spark, snapshot_dir)), expected
    )
