"""Tests on eight synthetic reviews with hand-computed expected labels, keywords and reports."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from reviewtide.operators import issues, reports
from reviewtide.operators.keywords import keyword_frequencies
from reviewtide.operators.sentiment import Lexicon
from reviewtide.schemas import PRODUCTS, conform
from tests.support import collect_sorted, make_df, sort_rows, collect_tuples

REVIEWS = [
    (
        "r1",
        "prod1",
        5,
        "정말 만족 추천 추천",
        None,
        date(2022, 12, 20),
        0,
        datetime(2022, 12, 31, 12),
    ),
    ("r2", "prod1", 2, "소음 고장", None, date(2022, 12, 28), 0, datetime(2023, 1, 1)),
    (
        "r3",
        "prod1",
        4,
        "소음이 없고 조용",
        None,
        date(2022, 12, 30),
        0,
        datetime(2023, 1, 2),
    ),
    (
        "r4",
        "prod2",
        1,
        "소음 소음이 최악 환불",
        None,
        date(2023, 2, 3),
        0,
        datetime(2023, 2, 6),
    ),
    (
        "r5",
        "prod2",
        2,
        "소음 소음 고장 AS 불량",
        None,
        date(2023, 2, 4),
        0,
        datetime(2023, 2, 6, 23, 59, 59),
    ),
    ("r6", "prod2", 0, "비추천", None, date(2023, 2, 5), 0, datetime(2023, 2, 6, 9)),
    (
        "r7",
        "prod3",
        None,
        "디자인 최고",
        None,
        None,
        0,
        datetime(2023, 2, 5, 23, 59, 59),
    ),
    ("r8", "prod9", 3, "환불 문제", None, date(2023, 2, 1), 0, datetime(2023, 2, 6, 9)),
]


@pytest.fixture(scope="module")
def products(spark):
    rows = [
        ("prod1", "가온", "에어A", "공기청정기", 300000, date(2022, 12, 1)),
        ("prod2", "누리", "로봇B", "로봇청소기", 500000, date(2022, 12, 1)),
        ("prod3", None, "건조C", "건조기", 900000, date(2022, 12, 1)),
        ("prod4", "가온", "건조D", "건조기", 800000, date(2022, 12, 1)),
    ]
    return make_df(spark, "products", rows)


@pytest.fixture(scope="module")
def lexicon(spark):
    return Lexicon.default(spark)


@pytest.fixture(scope="module")
def reviews(spark, lexicon):
    return lexicon.label_pending(make_df(spark, "reviews", REVIEWS))


@pytest.fixture(scope="module")
def keywords(reviews):
    return keyword_frequencies(reviews)


def test_labels(reviews):
    labels = [row.sentiment for row in reviews.orderBy("review_id").collect()]
    assert labels == [
        "positive",
        "negative",
        "neutral",
        "negative",
        "negative",
        "neutral",
        "positive",
        "negative",
    ]


def test_label_is_based_on_distinct_term_counts(spark, lexicon):
    cases = {
        "추천 추천 추천 고장 소음": (1, 2, "negative"),
        "별로 만족": (1, 1, "neutral"),
        "불만족": (1, 1, "neutral"),
        "잘 돼요": (1, 0, "positive"),
        None: (0, 0, "neutral"),
    }
    df = make_df(
        spark, "reviews", [{"review_id": text, "review_text": text} for text in cases]
    )
    assert {row[0]: row[1:] for row in collect_tuples(lexicon.score(df))} == cases


def test_only_relabelling_overwrites_existing_label(spark, lexicon):
    labelled_df = make_df(
        spark,
        "reviews",
        [{"review_id": "r", "review_text": "고장", "sentiment": "positive"}],
    )
    assert lexicon.label_pending(labelled_df).first().sentiment == "positive"
    assert lexicon.label(labelled_df).first().sentiment == "negative"


def test_keywords(keywords):
    assert tuple(keywords.agg(F.count("*"), F.sum("frequency")).first()) == (19, 21)
    assert collect_sorted(keywords.filter("review_id = 'r5'")) == [
        ("r5", "고장", 1),
        ("r5", "불량", 1),
        ("r5", "소음", 2),
    ]


def test_keyword_frequencies_do_not_truncate_long_text(spark):
    words = [chr(0xB000 + i // 300) + chr(0xB000 + i % 300) for i in range(90_000)]
    frequencies = keyword_frequencies(
        make_df(
            spark, "reviews", [{"review_id": "r", "review_text": " ".join(words * 2)}]
        )
    )
    assert collect_tuples(frequencies.groupBy("frequency").count()) == [(2, len(words))]


def test_rating_trend(reviews, products):
    expected = [("공기청정기", "2022-12", 3.67, 3), ("로봇청소기", "2023-02", 1.0, 3)]
    assert collect_tuples(reports.rating_trend(reviews, products)) == expected


def test_brand_sentiment(reviews, products):
    assert collect_tuples(reports.brand_sentiment(reviews, products)) == [
        (None, "positive", 1, 100.0),
        ("가온", "negative", 1, 33.3),
        ("가온", "neutral", 1, 33.3),
        ("가온", "positive", 1, 33.3),
        ("누리", "negative", 2, 66.7),
        ("누리", "neutral", 1, 33.3),
    ]


def test_top_negative_keywords_count_reviews_and_not_occurrences(keywords, reviews):
    expected = [
        ("소음", 3),
        ("고장", 2),
        ("환불", 2),
        ("문제", 1),
        ("불량", 1),
        ("소음이", 1),
        ("최악", 1),
    ]
    assert (
        collect_tuples(reports.top_negative_keywords(keywords, reviews, limit=None))
        == expected
    )
    assert (
        collect_tuples(reports.top_negative_keywords(keywords, reviews, limit=2))
        == expected[:2]
    )
    with pytest.raises(ValueError):
        reports.top_negative_keywords(keywords, reviews, limit=-1)


def test_weekly_collection_splits_week_at_year_boundary(reviews):
    assert collect_tuples(reports.weekly_collection(reviews)) == [
        ("2023-W06", 4, 1.5),
        ("2023-W05", 1, None),
        ("2023-W01", 1, 4.0),
        ("2023-W00", 1, 2.0),
        ("2022-W52", 1, 5.0),
    ]


def test_issue_month_counts(keywords, reviews):
    february = [
        ("고장", "2023-02", 1),
        ("환불", "2023-02", 2),
        ("소음", "2023-02", 3),
        ("불량", "2023-02", 1),
    ]
    december = [("고장", "2022-12", 1), ("소음", "2022-12", 2)]
    assert collect_sorted(issues.issue_month_counts(keywords, reviews)) == sort_rows(
        february + december
    )


def test_spike_at_exact_threshold_is_detected_across_empty_month(keywords, reviews):
    assert collect_tuples(issues.issue_spikes(keywords, reviews)) == [
        ("소음", 3, 2, "+50%")
    ]


def test_spike_baseline_falls_back_to_undated_mentions_without_prior_month(spark):
    dated_review = {"review_id": "dated", "review_date": date(2024, 5, 1)}
    reviews = make_df(spark, "reviews", [dated_review, {"review_id": "undated"}])
    rows = [("dated", "고장")] * 3 + [("undated", "고장")] * 2 + [("dated", "소음")] * 9
    keywords = make_df(
        spark,
        "keywords",
        [(keyword_id, *row, 1) for keyword_id, row in enumerate(rows)],
    )
    assert collect_tuples(issues.issue_spikes(keywords, reviews)) == [
        ("고장", 3, 2, "+50%")
    ]


def test_run_summary(reviews, keywords):
    assert collect_tuples(reports.run_summary(reviews, keywords, date(2023, 2, 6))) == [
        (8, 4, 2, 4, 2, "소음,고장,환불")
    ]


def test_extracts_exclude_reviews_without_matching_product(keywords, reviews, products):
    assert reports.review_extract(reviews, products).count() == 7
    assert reports.keyword_extract(keywords, reviews, products).count() == 17


def test_defaults_fill_missing_columns_but_not_nulls(products):
    partial = products.filter("brand IS NULL").selectExpr(
        "brand", "product_id", "int(price)"
    )
    conformed = conform(partial, PRODUCTS, brand=F.lit("가온"), category=F.lit("기타"))
    assert conformed.dtypes == products.dtypes
    assert collect_tuples(conformed) == [("prod3", None, None, "기타", 900000, None)]
