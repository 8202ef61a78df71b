"""Test model quality on held-out sample data and recovery of known patterns in synthetic reviews."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewtide.defaults import ISSUE_TERMS, LABELS
from reviewtide.operators import text_models
from reviewtide.operators.morphology import learn_vocabulary, morphological_keywords
from reviewtide.operators.synonyms import issue_term_synonyms
from reviewtide.operators.topics import complaint_topics
from reviewtide.queries import estimates
from reviewtide.queries.issues import issue_rating_impact
from reviewtide.queries.keywords import morphological_noun_keywords
from reviewtide.sources.snapshot import Snapshot
from tests.odd_rows import to_nfd
from tests.support import collect_sorted, make_df, run_sql, collect_tuples


def accuracy_gain(rows: list[tuple]) -> float:
    """Return held-out accuracy minus the training majority-class baseline for (id, held_out, label, prediction) rows."""
    labelled = [row for row in rows if row[2] is not None]
    [(majority_class, _)] = Counter(
        row[2] for row in labelled if not row[1]
    ).most_common(1)
    return np.mean(
        [(row[2] == row[3]) - (row[2] == majority_class) for row in labelled if row[1]]
    )


def test_sentiment_model_beats_majority_class_baseline(spark, sample):
    result = text_models.sentiment_model(Snapshot(spark, sample).read("reviews"))
    gain = accuracy_gain(collect_tuples(result.predictions))
    metrics = result.evaluation.first()
    assert gain > 0.25
    assert metrics.accuracy - metrics.baseline_accuracy == pytest.approx(gain)


def test_category_model_beats_majority_class_baseline(spark, sample, caplog):
    assert accuracy_gain(collect_tuples(estimates.category_model(spark, sample))) > 0.6
    assert "baseline_accuracy=" in caplog.text


def test_rating_model_beats_mean_baseline(spark, sample):
    result = text_models.star_rating_model(Snapshot(spark, sample).read("reviews"))
    rated = result.predictions.where("star_rating BETWEEN 1 AND 5").toPandas()
    test = rated[rated.held_out]
    train_mean = rated[~rated.held_out].star_rating.mean()
    rmses = [
        np.sqrt(((predicted - test.star_rating) ** 2).mean())
        for predicted in (test.predicted_star, train_mean)
    ]
    assert rmses[0] < 0.8 * rmses[1]
    assert tuple(result.evaluation.first()) == pytest.approx((len(test), *rmses))


def test_predictions_depend_only_on_text_and_training_rows(spark, odd):
    reviews = Snapshot(spark, odd).read("reviews")
    masked_label = F.when(text_models.is_held_out(), "neutral").otherwise(
        F.col("sentiment")
    )
    masked_reviews = reviews.withColumn("sentiment", masked_label)
    first, second = (
        text_models.sentiment_model(df).predictions.drop("sentiment")
        for df in (reviews, masked_reviews.repartition(3))
    )
    assert collect_sorted(first) == collect_sorted(second)
    by_text = (
        first.join(reviews, "review_id")
        .select("review_text", "predicted", "confidence")
        .distinct()
    )
    assert by_text.count() == reviews.select("review_text").distinct().count()


def test_every_edge_case_review_gets_a_valid_prediction(spark, odd):
    ids = sorted(key for (key,) in run_sql(odd, "SELECT review_id FROM reviews")[1])
    labels, ratings, categories = (
        model(spark, odd).collect()
        for model in (
            estimates.sentiment_model,
            estimates.star_rating_model,
            estimates.category_model,
        )
    )
    for rows in (labels, ratings, categories):
        assert sorted((row.review_id, row.held_out) for row in rows) == [
            (key, key[-1] in "012") for key in ids
        ]
    assert all(row.predicted in LABELS and 0 <= row.confidence <= 1 for row in labels)
    assert all(1 <= row.predicted_star <= 5 for row in ratings)
    train_categories = {
        row.known_category for row in categories if not row.held_out
    } - {None}
    assert {row.predicted_category for row in categories} <= train_categories


def test_models_fall_back_to_defaults_without_training_rows(spark):
    reviews = make_df(
        spark,
        "reviews",
        [{"review_id": "a0", "sentiment": "negative", "star_rating": 1}],
    )
    assert collect_tuples(text_models.sentiment_model(reviews).predictions) == [
        ("a0", True, "negative", "neutral", 1.0)
    ]
    assert collect_tuples(text_models.star_rating_model(reviews).predictions) == [
        ("a0", True, 1, 3.0)
    ]
    empty_products = make_df(spark, "products", [])
    assert collect_tuples(
        text_models.category_model(reviews, empty_products).predictions
    ) == [("a0", True, None, None)]


def test_category_model_handles_over_a_thousand_categories(spark):
    words = [chr(ord("가") + i) * 2 for i in range(1001)]
    products = make_df(
        spark,
        "products",
        [{"product_id": word, "category": f"{word}류"} for word in words],
    )
    ids = [(word + suffix, word) for word in words for suffix in "0f"]
    rows = [
        {"review_id": key, "product_id": word, "review_text": f"{word} 후기"}
        for key, word in ids
    ]
    metrics = text_models.category_model(
        make_df(spark, "reviews", rows), products
    ).evaluation.first()
    assert (metrics.held_out_cnt, metrics.accuracy) == (1001, 1)


@pytest.mark.parametrize("snapshot", ["small_sample", "odd"])
def test_issue_rating_impact_matches_ridge_regression(spark, request, snapshot):
    folder = request.getfixturevalue(snapshot)
    statement = """
        SELECT star_rating, string_agg(translate(keyword, 'as', 'AS'), '|')
        FROM reviews JOIN keywords USING (review_id)
        WHERE star_rating BETWEEN 1 AND 5 AND keyword IS NOT NULL GROUP BY review_id, star_rating
    """
    ratings, keyword_texts = zip(*run_sql(folder, statement)[1])
    design_matrix = np.array(
        [[True, *(term in text for term in ISSUE_TERMS)] for text in keyword_texts]
    )
    expected_coefficients = np.linalg.lstsq(
        np.vstack([design_matrix, np.eye(8)[1:]]), [*ratings, *[0] * 7]
    )[0]

    terms, counts, coefficients = zip(
        *collect_tuples(issue_rating_impact(spark, folder))
    )
    assert terms == ("(base)", *ISSUE_TERMS) and counts == tuple(design_matrix.sum(0))
    np.testing.assert_allclose(coefficients, expected_coefficients, atol=1e-9)


def texts(spark, values):
    return make_df(
        spark,
        "reviews",
        [
            {"review_id": str(key), "review_text": text}
            for key, text in enumerate(values)
        ],
    )


def test_noun_extraction_strips_particles_and_endings(spark):
    cases = {
        "소음이 소음도 정말 시끄럽네요": {"소음": 2},
        "고양이 고양이가 고양이는": {"고양이": 3},
        "지도를 지도 필터에서는 필터로": {"지도": 2, "필터": 2},
        "배송을 확인했어요 깔끔합니다 튼튼해요": {"배송": 1, "확인": 1},
        "문제네요 문제가 물이 물도": {"문제": 2},
        "AS가 AS를 very good": {"AS": 2},
        "만족해요고양이필터소음": {"만족": 1, "고양이": 1, "필터": 1, "소음": 1},
        to_nfd("소음은") + " 필\u200b터가": {"소음": 1, "필터": 1},
        " ": {},
        None: {},
    }
    expected = {
        (str(key), noun): count
        for key, nouns in enumerate(cases.values())
        for noun, count in nouns.items()
    }
    assert {
        row[:2]: row[2]
        for row in collect_tuples(morphological_keywords(texts(spark, cases)))
    } == expected


def test_nouns_are_extracted_from_a_single_review(spark):
    text = "공기청정기가 고장났어요. 식기세척기를 샀는데 느린 로봇청소기 배터리가 빨리 닳고 AS"
    nouns = {
        row.keyword for row in morphological_keywords(texts(spark, [text])).collect()
    }
    assert nouns == {"공기청정기", "고장", "식기세척기", "로봇청소기", "배터리", "AS"}


def test_noun_extraction_with_fixed_vocabulary_is_independent_of_batching(
    spark, small_sample
):
    reviews = Snapshot(spark, small_sample).read("reviews")
    vocabulary = learn_vocabulary(reviews.where("review_id < '8'"))
    unbatched, *batches = (
        collect_tuples(morphological_keywords(reviews.where(predicate), vocabulary))
        for predicate in ("true", "review_id < 'f'", "review_id >= 'f'")
    )
    assert sorted(unbatched) == sorted(sum(batches, []))


def test_grammar_extracts_nouns_from_unseen_sentences_without_vocabulary(spark):
    """These held-out sentences were written and annotated after the grammar. Do not tune the grammar on them."""
    annotated = {
        "세탁기 문이 잘 안 닫혀서 기사님을 불렀습니다": "세탁기 기사님",
        "냉장고 안쪽에 성에가 자꾸 생겨서 걱정이에요": "냉장고 안쪽 성에 걱정",
        "리모컨 버튼이 작아서 부모님께서 쓰기 힘들어 하세요": "리모컨 버튼 부모님",
        "전기 요금이 지난달보다 많이 나왔네요": "전기 요금 지난달",
        "포장은 꼼꼼했지만 설명서가 빠져 있었어요": "포장 설명서",
        "아침마다 커피를 내리는데 향이 오래 갑니다": "아침 커피",
        "먼지통을 비울 때마다 바닥에 가루가 떨어져요": "먼지통 바닥 가루",
        "고객센터에 전화했더니 상담원이 친절하게 알려줬어요": "고객센터 전화 상담원 친절",
        "와이파이 연결이 끊기면 앱을 다시 설치해야 합니다": "와이파이 연결 설치",
        "여름에는 습도가 높아서 제습기를 하루 종일 틀어요": "여름 습도 제습기 하루 종일",
        "뚜껑이 헐거워서 국물이 새고 손잡이도 뜨거워요": "뚜껑 국물 손잡이",
        "할인 쿠폰으로 싸게 샀고 사은품까지 받았습니다": "할인 쿠폰 사은품",
        "침실에 두기에는 불빛이 너무 밝은 편입니다": "침실 불빛",
        "카펫 위에서는 바퀴가 헛돌고 문턱을 못 넘어요": "카펫 바퀴 문턱",
        "보증 기간이 끝나자마자 모터에서 타는 냄새가 났어요": "보증 기간 모터 냄새",
        "USB 케이블로 충전되니까 캠핑 갈 때 편해요": "USB 케이블 충전 캠핑",
        "수건은 뽀송한데 니트가 줄어들어서 속상합니다": "수건 니트",
        "필터 교체 주기를 화면에 표시해 주면 좋겠어요": "필터 교체 주기 화면 표시",
        "이사하면서 에어컨과 실외기를 함께 옮겼습니다": "이사 에어컨 실외기",
        "가격 대비 성능은 괜찮은데 마감이 거칠어요": "가격 대비 성능 마감",
    }
    expected = {
        (str(key), noun)
        for key, nouns in enumerate(annotated.values())
        for noun in nouns.split()
    }
    empty_vocabulary = learn_vocabulary(texts(spark, []))
    extracted = {
        row[:2]
        for row in collect_tuples(
            morphological_keywords(texts(spark, annotated), empty_vocabulary)
        )
    }
    assert len(extracted & expected) > 0.8 * len(extracted) and len(
        extracted & expected
    ) > 0.9 * len(expected)


def test_extracted_nouns_agree_with_stored_keywords(spark, sample):
    """The stored keywords come from another analyzer that misses many nouns. They are not used for training."""
    statement = "SELECT review_id, keyword FROM keywords SEMI JOIN reviews USING (review_id) WHERE length(keyword) > 1"
    stored = set(run_sql(sample, statement)[1])
    extracted = {
        row[:2] for row in collect_tuples(morphological_noun_keywords(spark, sample))
    }
    vocabulary = {noun for _, noun in stored}
    assert len(extracted & stored) > 0.93 * len(stored)
    assert sum(noun in vocabulary for _, noun in extracted) > 0.88 * len(extracted)


def test_word_sharing_context_with_issue_term_is_top_synonym(spark):
    rng = random.Random(3)
    complaints = [
        f"밤마다 {rng.choice(['소음', '굉음'])}{rng.choice('이은도')} 시끄럽네요"
        for _ in range(40)
    ]
    positive_texts = [
        f"{rng.choice(['밤마다', '볼수록'])} {rng.choice(['색상', '화면'])}{rng.choice('이은도')} 예뻐요"
        for _ in range(40)
    ]
    suggestions = issue_term_synonyms(
        texts(spark, [*complaints, *positive_texts, None, "", "소음"])
    )
    [(term, is_watched, _, word, similarity)] = collect_tuples(
        suggestions.where("place = 1")
    )
    assert (term, is_watched, word) == ("소음", False, "굉음") and 0.9 < similarity <= 1


def test_suggested_synonyms_are_overrepresented_in_negative_reviews(spark, sample):
    reviews = Snapshot(spark, sample).read("reviews")
    synonyms = {
        row.word
        for row in issue_term_synonyms(reviews).where("NOT is_watched").collect()
    }
    labelled = collect_tuples(
        reviews.selectExpr("review_text", "sentiment = 'negative'").dropna()
    )
    base_negative_rate = np.mean([is_negative for _, is_negative in labelled])
    assert synonyms
    for word in synonyms:
        assert (
            np.mean([is_negative for text, is_negative in labelled if word in text])
            > 1.4 * base_negative_rate
        ), word


def test_topic_model_finds_rare_keyword_topic_and_counts_all_complaints(spark):
    rng = random.Random(5)
    core = ["배송", "파손", "택배", "지연", "상자", "기사"]
    rare = [f"희귀{i}" for i in range(300)]
    common = [f"흔함{i}" for i in range(4200)]
    documents = [
        [*rng.sample(core, 3), common[key % 4200], common[key * 11 % 4199]]
        for key in range(3 * 4200)
    ]
    for shuffled in (rng.sample(rare, len(rare)) for _ in range(4)):
        documents += [shuffled[start::5] for start in range(5)]
    documents += [[], ["물"]]
    memberships = [
        (str(key), word) for key, document in enumerate(documents) for word in document
    ]
    keywords = make_df(
        spark, "keywords", [(i, *row, 1) for i, row in enumerate(memberships)]
    )
    reviews = make_df(
        spark,
        "reviews",
        [
            {"review_id": str(key), "sentiment": "negative"}
            for key in range(len(documents))
        ],
    )

    topics = complaint_topics(keywords, reviews).collect()
    assert sum(row.review_cnt for row in topics) == len(documents)
    assert [(row.top_keywords, row.review_cnt) for row in topics if row.topic == 0] == [
        ("", 2)
    ]
    assert any(set(row.top_keywords.split(",")) <= set(rare) for row in topics)


def test_topic_model_recovers_synthetic_topics_by_month(spark):
    rng = random.Random(4)
    words_by_month = {
        1: ["소음", "진동", "모터", "굉음"],
        2: ["배송", "파손", "택배", "지연"],
    }
    months = [1] * 100 + [2] * 100
    reviews = [
        {
            "review_id": str(key),
            "sentiment": "negative",
            "review_date": date(2024, month, 1),
        }
        for key, month in enumerate(months)
    ]
    documents = [
        [*rng.sample(words_by_month[month], 3), "후기", None] for month in months
    ]
    memberships = [
        (str(key), word) for key, document in enumerate(documents) for word in document
    ]
    keywords = make_df(
        spark, "keywords", [(i, *row, 1) for i, row in enumerate(memberships * 2)]
    )

    topics = complaint_topics(
        keywords, make_df(spark, "reviews", reviews), topics=2, words=4
    ).collect()
    dominant_topics = {
        row.ym: (set(row.top_keywords.split(",")), row.review_cnt)
        for row in topics
        if row.share > 0.7
    }
    assert dominant_topics == {
        "2024-01": (set(words_by_month[1]), 100),
        "2024-02": (set(words_by_month[2]), 100),
    }
    assert sum(row.share for row in topics) == pytest.approx(2)
