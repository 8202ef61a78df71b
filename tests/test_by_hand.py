"""Query tests on small synthetic datasets with hand-computed results, covering ties, null groups and thresholds."""

import hashlib
import json
import math
from datetime import date, datetime
from itertools import count

import pytest

from reviewtide.queries.index import all_queries
from tests.odd_rows import to_nfd
from tests.support import assert_same_rows, collect_tuples, write_snapshot

POS, NEG, NEU = "positive", "negative", "neutral"
OCT = date(2024, 10, 31)
DEC = date(2024, 12, 31)
JAN = date(2025, 1, 1)
LEXICON = [("만족", POS), ("최고", POS), ("고장", NEG), ("고장", NEG), ("소음", NEG)]
TARGETS = [("a1", 1, "A"), ("b1", 2, "B"), ("a2", 3, "A")]
_id_counter = count()


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a query on the given tables, deriving keyword rows from each review's `words`."""

    def run_query(name: str, reviews: list[dict] = (), **tables) -> list[tuple]:
        review_rows = [{"review_id": f"r{next(_id_counter)}"} | row for row in reviews]
        words = [
            (row["review_id"], word)
            for row in review_rows
            for word in row["words"].split()
        ]
        keywords = [(keyword_id, *pair, 1) for keyword_id, pair in enumerate(words)]
        folder = write_snapshot(
            tmp_path, **({"reviews": review_rows, "keywords": keywords} | tables)
        )
        return collect_tuples(all_queries()[name](spark, folder))

    return run_query


def make_review(
    words="", product=None, label=None, day=None, star=None, text=None, **overrides
) -> dict:
    fields = {
        "product_id": product,
        "sentiment": label,
        "review_date": day,
        "star_rating": star,
        "review_text": text,
    }
    return {"words": words, **fields, **overrides}


def make_product(product_id, category=None, brand=None, price=None) -> dict:
    return {
        "product_id": product_id,
        "category": category,
        "brand": brand,
        "price": price,
    }


def make_response(
    day: int, search_query: str, *items: str | dict, body: str | None = None
) -> tuple:
    page = {
        "items": [item if isinstance(item, dict) else {"link": item} for item in items]
    }
    return datetime(2025, 1, day), search_query, 1, body or json.dumps(page)


def test_dashboard_cube(query):
    reviews = [
        make_review(product="p", label=POS, day=JAN, star=5, helpful_cnt=2),
        make_review(product="p", star=0),
        make_review(product="q", label=POS, day=JAN, star=2, helpful_cnt=1),
        make_review(product="unknown", star=1),
    ]
    rows = query(
        "dashboard_cube",
        reviews,
        products=[make_product("p", "A", "x"), make_product("q", "A")],
    )
    expected = [
        (3, "A", "x", None, None, 2, 1, 2, 5.0),
        (3, "A", None, None, None, 1, 1, 1, 2.0),
        (12, None, None, "2025-01", POS, 2, 2, 3, 3.5),
        (12, None, None, None, None, 1, 1, 0, None),
        (15, None, None, None, None, 3, 2, 3, 3.5),
    ]
    assert_same_rows([row for row in rows if row[0] in (3, 12, 15)], expected)
    assert [
        sum(row[5] for row in rows if row[0] == grouping_id)
        for grouping_id in range(16)
    ] == [3] * 16


def test_keyword_monthly_trend(query):
    days = {"a": OCT, "b": DEC, "c": DEC, "d": JAN, "undated": None}
    reviews = [
        make_review(review_id=key, day=day, label=NEG if key == "b" else None)
        for key, day in days.items()
    ]
    mentions = [
        (2, "a", 9),
        (1, "a", 4),
        (3, "b", None),
        (4, "b", 7),
        (5, "c", 2),
        (6, "d", 1),
        (7, "undated", 1),
    ]
    keywords = [
        (keyword_id, key, "w", frequency) for keyword_id, key, frequency in mentions
    ] + [(8, "a", None, 1)]
    expected = [
        ("w", "2024-10", 1, 0, 4, 0, 1),
        ("w", "2024-12", 2, 1, 3, 0, 3),
        ("w", "2025-01", 1, 0, 1, 2, 4),
    ]
    assert_same_rows(
        query("keyword_monthly_trend", reviews, keywords=keywords), expected
    )


def test_emerging_keywords(query):
    reviews = [
        *[make_review("exact new flat few few", day=JAN)] * 2,
        make_review("exact new flat", day=JAN, label=NEG),
        *[make_review("exact flat", day=DEC, label=NEG)] * 2,
        make_review("flat", day=DEC),
        make_review("new", day=OCT),
        make_review("few"),
    ]
    assert_same_rows(
        query("emerging_keywords", reviews),
        [("exact", 3, 2, 1.5, DEC, 1), ("new", 3, 0, None, OCT, 1)],
    )


def test_brand_negative_keywords(query):
    tied_words = [f"w{i:02d}" for i in range(20)]
    reviews = [
        make_review(" ".join([*tied_words, "zz", "물"]), "p", NEG),
        make_review("zz zz", "p", NEG),
        *[make_review("", "p", NEG)] * 2,
        make_review("w19", "p", POS),
        make_review("aa Bb", "q", NEG),
    ]
    expected = [
        ("x", "A", rank, word, 1, 0.25) for rank, word in enumerate(tied_words[:19], 2)
    ]
    expected += [
        ("x", "A", 1, "zz", 2, 0.5),
        (None, None, 1, "Bb", 1, 1.0),
        (None, None, 2, "aa", 1, 1.0),
    ]
    products = [make_product("p", "A", "x"), make_product("q")]
    assert_same_rows(
        query("brand_negative_keywords", reviews, products=products), expected
    )


def test_category_distinctive_keywords(query):
    reviews = [
        make_review("own own even b a", "p"),
        make_review("own", "p"),
        make_review("even", "q"),
        make_review("z", "q"),
    ]
    reviews += [make_review("", "p"), make_review("own", "none")]
    products = [make_product("p", "A"), make_product("q", "B"), make_product("none")]
    idf = math.log(2)
    expected = [
        ("A", 1, "own", 2, 2, 2 * idf),
        ("A", 2, "a", 1, 1, idf),
        ("A", 3, "b", 1, 1, idf),
    ]
    rows = query("category_distinctive_keywords", reviews, products=products)
    assert_same_rows(rows, [*expected, ("B", 1, "z", 1, 1, idf)])


def test_brand_mentions(query):
    products = [
        make_product("blog", "A", "블로그"),
        make_product("loose", None, "블로그"),
    ]
    products += [
        make_product(brand, "A", brand) for brand in ("가온", "가온홈", "N+", "")
    ]
    reviews = [
        make_review(product="blog", label=POS, text="가온홈 가온 블로그"),
        make_review(product="blog", label=NEG, text="가온 n+ NN"),
        make_review(product="blog"),
        make_review(product="loose", text="N+"),
        make_review(product="가온", text="가온"),
    ]
    expected = [
        ("A", "가온", 2, 1, 1, 2 / 3),
        ("A", "가온홈", 1, 1, 0, 1 / 3),
        (None, "N+", 1, 0, 0, 1.0),
    ]
    assert_same_rows(query("brand_mentions", reviews, products=products), expected)


def test_product_scorecard(query):
    reviews = [
        make_review("반품 반품비", "p", NEG, DEC, 1),
        make_review("환불", "p", POS, JAN, 4),
        make_review("", "p", star=0),
    ]
    reviews += [make_review("", "pending", star=6)]
    products = [
        make_product("p", "A", "x"),
        make_product("pending"),
        make_product("unreviewed"),
    ]
    expected = [
        ("p", "x", "A", 3, 2.5, 0.5, JAN, "환불", 1),
        ("pending", None, None, 1, None, None, None, None, 0),
        ("unreviewed", None, None, 0, None, None, None, None, 0),
    ]
    assert_same_rows(query("product_scorecard", reviews, products=products), expected)


def test_price_band_sentiment(query):
    products = [
        make_product(product_id, "A", price=price)
        for product_id, price in zip("abcdef", (10, 10, 20, 30, 0, None))
    ]
    reviews = [
        make_review("", "a", NEG, star=1),
        make_review("", "b", POS, star=4),
        make_review("", "b", star=0),
        make_review("", "c"),
    ]
    expected = [("A", 1, 2, 10, 10, 3, 2.5, 0.5), ("A", 3, 1, 20, 20, 1, None, None)]
    expected += [("A", 4, 1, 30, 30, 0, None, None)]
    assert_same_rows(
        query(
            "price_band_sentiment",
            reviews,
            products=[*products, make_product("g", price=5)],
        ),
        expected,
    )


def test_negative_bursts(query):
    def make_negative_reviews(product_id: str | None, *days_before: int) -> list[dict]:
        return [
            make_review("", product_id, NEG, date.fromordinal(JAN.toordinal() - days))
            for days in days_before
        ]

    baseline_offsets = [7, 14, 14, 21, 21, 28, 28, 34]
    reviews = [
        *make_negative_reviews("exact", 0, 0, 6, *baseline_offsets, 35),
        *make_negative_reviews("below", 0, 0, 6, *baseline_offsets, 7),
        *make_negative_reviews("short", 0, 0, 7),
        *make_negative_reviews("fresh", 0, 0, 0),
        *make_negative_reviews(None, 0, 0, 0),
    ]
    rows = [row for row in query("negative_bursts", reviews) if row[1] == JAN]
    assert_same_rows(rows, [("exact", JAN, 3, 8), ("fresh", JAN, 3, 0)])


def test_issue_spikes_by_product(query):
    reviews = [
        *[make_review("as센터 고장 소음", "p", day=JAN)] * 3,
        *[make_review("AS As 고장", "p", day=OCT)] * 2,
        make_review("고장", "p", day=OCT),
        make_review("소음", "p"),
    ]
    rows = query("issue_spikes_by_product", reviews, products=[make_product("p", "A")])
    assert rows == [("p", "AS", None, "A", "2025-01", "2024-10", 3, 2)]


def test_issue_rate_trend(query):
    monthly_counts = {OCT: (1, 1), DEC: (1, 5), JAN: (3, 10)}
    reviews = [
        make_review("고장 잔고장" if i < issue_count else "후기", "p", day=day)
        for day, (issue_count, total) in monthly_counts.items()
        for i in range(total)
    ]
    rows = query(
        "issue_rate_trend",
        [*reviews, make_review("", "p", day=JAN)],
        products=[make_product("p", "A")],
    )
    expected = [
        ("A", "고장", "2024-10", 1, 1, 1.0, None, False),
        ("A", "고장", "2024-12", 5, 1, 0.2, None, False),
        ("A", "고장", "2025-01", 10, 3, 0.3, 0.2, True),
    ]
    assert_same_rows([row for row in rows if row[1] == "고장"], expected)
    assert len(rows) == 21 and ("A", "소음", "2025-01", 10, 0, 0.0, 0.0, False) in rows


def test_issue_spike_replay(query):
    def make_collected_review(day: int, words: str, review_date: date | None) -> dict:
        return make_review(
            words, day=review_date, collected_at=datetime(2025, 1, day, 23, 59)
        )

    reviews = [
        make_collected_review(2, "고장 고장", None),
        make_collected_review(6, "고장 고장 잔고장", DEC),
        make_collected_review(7, "고장", JAN),
    ]
    reviews += [
        make_collected_review(13, "", None),
        make_collected_review(20, "고장 고장 고장 고장", JAN),
        make_collected_review(21, "고장", DEC),
    ]
    expected = [
        (date(2025, 1, 6), "고장", "2024-12", 3, 2),
        (date(2025, 1, 20), "고장", "2025-01", 5, 3),
    ]
    assert_same_rows(query("issue_spike_replay", reviews), expected)


def test_issue_evidence(query):
    sort_keys = {
        "e": (1, DEC),
        "d": (1, DEC),
        "f": (1, JAN),
        "b": (1, None),
        "a": (None, JAN),
    }
    reviews = [
        make_review("고장 잔고장", "p", NEG, day, review_id=key, helpful_cnt=n)
        for key, (n, day) in sort_keys.items()
    ]
    reviews += [
        make_review("고장", "p", POS, helpful_cnt=9),
        make_review("고장환불", "p", NEG, text=" 글 ", review_id="z"),
    ]
    expected = [
        (None, "고장", rank, key, *sort_keys[key], None)
        for rank, key in enumerate("fde", 1)
    ]
    rows = query("issue_evidence", reviews, products=[make_product("p")])
    assert_same_rows(rows, [*expected, (None, "환불", 1, "z", None, None, " 글 ")])


def test_issue_context_words(query):
    reviews = [
        make_review(text=text)
        for text in (
            "모터 정말 소음, 또 모터 소음이",
            "모터 소음",
            "고장환불 접수",
            "오류",
            None,
        )
    ]
    expected = [("소음", "before", "모터", 3, 2), ("소음", "after", "모터", 1, 1)]
    expected += [(term, "after", "접수", 1, 1) for term in ("고장", "환불")]
    assert_same_rows(query("issue_context_words", reviews), expected)


def test_issue_volume_forecast(query):
    reviews = [
        make_review("고장 잔고장", "p", day=DEC),
        make_review("소음", "p", day=date(2024, 1, 1)),
    ]
    reviews += [
        make_review("고장 오류", "p", day=JAN),
        make_review("환불", "p", day=date(2023, 12, 31)),
    ]
    # Slope is +/-5.5 / 143: the first and last months are 5.5 from the mean, and the squared deviations sum to 143.
    expected = [("A", "고장", 0.0385, 0.3333, 1), ("A", "소음", -0.0385, 0.0, 0)]
    assert_same_rows(
        query("issue_volume_forecast", reviews, products=[make_product("p", "A")]),
        expected,
    )


def test_lexicon_change_impact(query):
    reviews = [
        make_review("", "p", NEG, text=text) for text in ("만족", "불만족", "최고")
    ] + [make_review("", "unknown")]
    draft = [
        ("만족", POS),
        ("불만", NEG),
        ("불만족", NEG),
        ("최고", POS),
        ("최고", NEG),
        ("", NEG),
        (None, POS),
    ]
    rows = query(
        "lexicon_change_impact",
        reviews,
        products=[make_product("p", "A")],
        lexicon=LEXICON,
        lexicon_draft=draft,
    )
    assert_same_rows(
        rows,
        [
            *(("A", POS, label, 1, 1 / 3) for label in (POS, NEG, NEU)),
            (None, NEU, NEU, 1, 1.0),
        ],
    )


def test_lexicon_term_usage(query):
    reviews = [
        make_review(text="만족 최고", star=5),
        make_review(text="만족 고장 고장", star=2),
        make_review(text="만족", star=0),
    ]
    expected = [
        ("만족", POS, 3, 2, 3.5),
        ("최고", POS, 1, 0, 5.0),
        ("고장", NEG, 1, 1, 2.0),
        ("소음", NEG, 0, 0, None),
    ]
    assert_same_rows(query("lexicon_term_usage", reviews, lexicon=LEXICON), expected)


def test_lexicon_candidates(query):
    reviews = [make_review("누수 잔고장 드묾 드묾", star=star) for star in (1, 1, 2, 2)]
    reviews += [
        make_review("누수 잔고장", star=4),
        make_review(star=5),
        make_review(star=5),
        make_review("누수 드묾", star=3),
    ]
    expected = [("누수", 4, 1, (4.5 / 0.5) / (1.5 / 2.5))]
    assert_same_rows(query("lexicon_candidates", reviews, lexicon=LEXICON), expected)


def test_rating_label_agreement(query):
    rated_texts = [
        (5, "만족"),
        (4, None),
        (2, "만족"),
        (1, "만족 고장"),
        (0, "고장"),
        (6, "고장"),
    ]
    rows = query(
        "rating_label_agreement",
        [make_review(star=star, text=text) for star, text in rated_texts],
        lexicon=LEXICON,
    )
    assert_same_rows(
        rows,
        [
            (POS, 2, 2, 1, 0.5, 0.5),
            (NEG, 2, 0, 0, None, 0.0),
            (NEU, 0, 2, 0, 0.0, None),
        ],
    )


def test_label_audit_sample(query):
    keys = [str(i) for i in range(25)]
    reviews = [make_review("", "p", NEG, review_id=key) for key in keys]
    reviews += [
        make_review("", "p", POS, text="글", review_id="only"),
        make_review("", "p"),
        make_review("", "unknown", POS),
    ]
    sampled_keys = sorted(
        keys, key=lambda key: hashlib.md5(f"audit:{key}".encode()).hexdigest()
    )[:20]
    expected = [
        (key, None, NEG, rank, None, 1.25) for rank, key in enumerate(sampled_keys, 1)
    ]
    rows = query("label_audit_sample", reviews, products=[make_product("p")])
    assert_same_rows(rows, [*expected, ("only", None, POS, 1, "글", 1.0)])


def test_query_yield(query):
    responses = [
        *[make_response(2, "a1", "tie", "late", "own", "own", "")] * 2,
        make_response(3, "a1", body="<html>"),
        make_response(1, "b1", "late"),
        make_response(2, "b1", "tie"),
        make_response(1, "no target", "own"),
    ]
    expected = [
        ("a1", "A", 2, 5, 3, 1, 2),
        ("b1", "B", 2, 2, 2, 0, 1),
        ("a2", "A", 0, 0, 0, 0, 0),
    ]
    assert_same_rows(
        query("query_yield", search_responses=responses, search_targets=TARGETS),
        expected,
    )


def test_category_overlap(query):
    responses = [
        make_response(1, "a1", "x", "a", ""),
        make_response(1, "b1", "x", "y", "y", ""),
        make_response(1, "a2", "y", "a"),
    ]
    rows = query("category_overlap", search_responses=responses, search_targets=TARGETS)
    assert_same_rows(rows, [("A", "B", 1, 1 / 2), ("B", "A", 1, 1 / 3)])


def test_collection_gaps(query):
    responses = [
        make_response(5, "a1", "x"),
        *[make_response(6, "a1")] * 2,
        make_response(19, "a1", body="{"),
    ]
    responses += [make_response(20, "a1", "x"), make_response(27, "other")]
    rows = query(
        "collection_gaps", search_responses=responses, search_targets=TARGETS[:2]
    )
    expected = [
        ("a1", date(2025, 1, 6), date(2025, 1, 13), 2, 2),
        ("a1", date(2025, 1, 27), date(2025, 1, 27), 1, 0),
        ("b1", date(2024, 12, 30), date(2025, 1, 27), 5, 0),
    ]
    assert_same_rows(rows, expected)


def test_blogger_activity(query):
    def make_post(link: str, blogger: str, title: str, day: str = "") -> dict:
        return {"link": link, "bloggername": blogger, "title": title, "postdate": day}

    responses = [
        make_response(
            1,
            "a1",
            make_post("1", "김", "만족", "20241231"),
            make_post("2", "김", "고장", "20241231"),
            make_post("3", "", "글"),
        ),
        make_response(
            1,
            "b1",
            make_post("1", "복사", "글"),
            make_post("4", "김", "최고", "20250101"),
            make_post("5", "김 ", "글"),
        ),
        make_response(
            2, "b1", make_post("6", "김 ", "글"), make_post("7", "김", "<b></b>")
        ),
    ]
    rows = query(
        "blogger_activity",
        search_responses=responses,
        search_targets=TARGETS,
        lexicon=LEXICON,
    )
    assert_same_rows(
        rows, [("김", 3, 2, 2, 1, DEC, JAN, 2), ("김 ", 2, 1, 0, 0, None, None, 0)]
    )


def test_complaint_themes(query):
    # Jaccard similarity over negative reviews is 3/15 for (c, d) and 3/16 for (e, f).
    # g and h always co-occur, but in only 2 negative reviews.
    review_counts = {
        "a b": 3,
        "b c": 3,
        "c d": 3,
        "d": 9,
        "e f": 3,
        "f": 13,
        "g h h": 2,
    }
    reviews = [
        make_review(words, label=NEG)
        for words, copies in review_counts.items()
        for _ in range(copies)
    ]
    rows = query("complaint_themes", [*reviews, make_review("g h", label=POS)])
    assert_same_rows(rows, [(word, "a", 4, 18) for word in "abcd"])


def test_enrichment_counts(query):
    reviews = [
        make_review(label=POS, text="고장 소음"),
        make_review(text="정말 고장 고장 소음이"),
        make_review(label=NEG),
        make_review(),
    ]
    expected = [(POS, 1, 0, 0), (NEG, 2, 1, 2), (NEU, 1, 1, 0)]
    assert_same_rows(query("enrichment_counts", reviews, lexicon=LEXICON), expected)


def test_missing_products(query):
    first = datetime(2025, 1, 1)
    second = datetime(2025, 1, 2)
    review_data = [
        ("soon", NEG, second),
        ("soon", None, first),
        ("lost", POS, second),
        ("p", NEG, first),
        ("", NEG, first),
    ]
    reviews = [
        make_review("", product_id, label, collected_at=ts)
        for product_id, label, ts in review_data
    ]
    rows = query(
        "missing_products",
        reviews,
        products=[make_product("p")],
        incoming_products=[{"product_id": "soon"}] * 2,
    )
    assert_same_rows(rows, [("soon", 2, 1, first, True), ("lost", 1, 0, second, False)])


def test_stale_prices(query):
    received_at = datetime(2025, 1, 1)
    price_updates = [
        ("raised", "10"),
        ("raised", "12"),
        ("raised", "1,300"),
        ("back", "12"),
        ("back", "10"),
        ("unset", "7"),
    ]
    deliveries = [
        {
            "delivery_id": delivery_id,
            "received_at": received_at,
            "product_id": product_id,
            "price": price,
        }
        for delivery_id, (product_id, price) in enumerate(
            [*price_updates, ("unset", "0"), ("new", "5")]
        )
    ]
    products = [
        make_product("raised", "A", price=10),
        make_product("back", price=10),
        make_product("unset"),
    ]
    rows = query("stale_prices", products=products, incoming_products=deliveries)
    assert_same_rows(
        rows,
        [("raised", "A", 10, 12, received_at), ("unset", None, None, 7, received_at)],
    )


def test_brand_spellings(query):
    brands = [
        "가온",
        "가온",
        "가 온",
        to_nfd("가온"),
        "nuri",
        "Nuri",
        "alone",
        "",
        " ",
        None,
    ]
    products = [make_product(str(i), brand=brand) for i, brand in enumerate(brands)]
    expected = [
        ("가온", "가온", 2, 2),
        ("가 온", "가온", 1, 0),
        (to_nfd("가온"), "가온", 1, 0),
    ]
    rows = query(
        "brand_spellings",
        [make_review(product=product_id) for product_id in "014"],
        products=products,
    )
    assert_same_rows(rows, [*expected, ("nuri", "Nuri", 1, 1), ("Nuri", "Nuri", 1, 0)])
