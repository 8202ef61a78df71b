"""A small snapshot of edge-case rows. All data is synthetic, including the malformed JSON and markup.

Values are sampled from short lists, so ties, duplicates and hot keys are common.
"""

import hashlib
import json
import random
import unicodedata
from datetime import date, datetime, timedelta

from reviewtide.defaults import NEGATIVE_TERMS, POSITIVE_TERMS


def to_nfd(text: str) -> str:
    return unicodedata.normalize("NFD", text)


WORDS = [
    "고장",
    "고장이",
    "소음",
    "소음이",
    "고장환불",
    "반품",
    "불량",
    "오류",
    "as센터",
    "AS",
    "ＡＳ",
    "basic",
    "aſ",
    "비추천",
    "만족",
    "불만족",
    "잘 돼요",
    "최고",
    "정말",
    "정말로",
    "로봇청소기에서",
    "물",
    "가온",
    "가온홈",
    "Nuri+",
    "100%",
    "👍",
    "～",
    to_nfd("소음"),
    "고\u200b장",
]
KEYWORDS = [*WORDS, "", " 소음", "a,b", '"', None]
HTML = [
    "<b>소음</b>이",
    "A&amp;B &lt;b&gt; &amp;lt;",
    "1 < 2 > 0",
    "<!-- 고장 -->",
    "<!-- 열린",
    "<SCRIPT>환불</script >",
    "<style>불량",
    "<scripted>만족</script>",
    "&#xB9CC;&#51313;",
    "&#128077;",
    "&#0;&#xD800;&#99999999999;&#12",
    "&amp",
    "&nbsp;",
    "\t\u3000",
    "<b></b>",
    "&#38;lt;",
    "<a\nhref='x'>추천</a>",
    "고장 최악",
    "",
]
BAD_BODIES = [
    None,
    "",
    " ",
    "null",
    "5",
    "{}",
    "[]",
    '{"items": null}',
    '{"items": []}',
    '{"items": "[]"}',
    '{"items": {}}',
    '{"Items": [{"title": "고장"}]}',
    '[{"items": [{"title": "고장"}]}]',
    '{"items": [{"title": "고장"}]} trailing',
    '{"items": [{"title": "고장"}]}]',
    '{"items": [{"title": "고장"}]},{}',
    '{"items": [{"title": "고장"}], "total":',
    '{"items": [{"title": "고장"}',
    "{'items': [{'title': '고장'}]}",
    "<html>502</html>",
]
NUMBERS = [
    "1",
    "5",
    "05",
    "-1",
    "-0",
    "4.5",
    " 4",
    "4\n",
    "+4",
    "1,204",
    "٤",
    "9" * 18,
    "9" * 19,
    "",
    None,
]
DAYS = [
    "2024-02-29",
    "2025-01-05",
    "2024-02-30",
    "2024-11-5",
    "2024-11-05\n",
    "0000-01-01",
    "1500-03-01",
    "--",
    "",
    None,
]
POSTDATES = [
    "20240229",
    "20250120",
    "20250121",
    "20240230",
    "2024021",
    "2024-02-29",
    "00000101",
    "",
    None,
]
BRANDS = ["가온", "가온 ", "가온홈", to_nfd("가온"), "Nuri+", "nuri+", "", None]
CATEGORIES = ["건조기", "세탁기", "", None]
NAMES = [
    "에어, 화이트",
    '12" "슬림"',
    "본체\\",
    "두\n줄",
    "두\r\n줄",
    " 여백 ",
    "#1",
    "",
    None,
]
QUERIES = [
    "건조기 후기",
    "건조기 후기",
    "건조기 단점",
    "세탁기 후기",
    "제습기 후기",
    "건조기 후기 ",
    "",
]
LINKS = [f"https://blog.example.com/{number}" for number in range(25)]
LAST_MONDAY = datetime(2025, 1, 27)


def make_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = random.Random(seed)
    pick = rng.choice

    def make_text() -> str | None:
        return (
            pick([None, "", " \u3000"])
            if rng.random() < 0.1
            else pick("  \n").join(rng.choices(WORDS, k=5))
        )

    def make_timestamp(lookback_days: int) -> datetime:
        offset = pick(
            [
                timedelta(0),
                timedelta(microseconds=-1),
                timedelta(minutes=30),
                timedelta(minutes=60),
            ]
        )
        return (
            LAST_MONDAY
            - timedelta(days=pick([0, 7, 26, 27, 28, rng.randrange(lookback_days)]))
            + offset
        )

    def pick_skewed(hot_key: object, candidates: list) -> object:
        return hot_key if rng.random() < 1 / 3 else pick(candidates)

    def make_search_item() -> object:
        fields = {
            "title": pick([*HTML, None]),
            "description": pick(
                [" ".join(rng.choices(HTML, k=2)), make_text(), "", ""]
            ),
            "link": pick_skewed(LINKS[-1], [*LINKS, "", None]),
            "postdate": pick(POSTDATES),
            "bloggername": pick(["살림", "살림 ", "<b>Log</b>", "", None]),
            "thumbnail": {"items": []},
        }
        sampled_fields = {
            name: value for name, value in fields.items() if rng.random() < 0.9
        }
        return pick([None, 7, "text", []]) if rng.random() < 0.05 else sampled_fields

    def add_duplicates(rows: list) -> list:
        all_rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(all_rows, len(all_rows))

    product_ids = [f"P{number}" for number in range(14)]
    prices = [None, 0, -5, 1000, 1000, 1001, 2000, 90000, 2**62]
    listing_date = date(2024, 1, 1)
    products = [
        (key, pick(BRANDS), pick(NAMES), pick(CATEGORIES), pick(prices), listing_date)
        for key in product_ids
    ]
    products += [
        ("건조기", "블로그", "건조기", "건조기", 0, listing_date),
        ("", "블로그", None, None, 0, listing_date),
    ]
    product_refs = [*product_ids[:-2], "", "unknown", "N1", None]

    review_ids = [
        hashlib.md5(f"https://blog.example.com/{n}".encode()).hexdigest()[:16]
        for n in range(-110, 8)
    ]
    review_dates = [
        None,
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 10, 31),
        date(2025, 2, 1),
    ]
    review_dates += [
        date(2025, 1, 27) - timedelta(days=days)
        for days in (0, 0, 1, 6, 7, 26, 27, 34, 35)
    ]
    reviews = [
        (
            key,
            pick_skewed("건조기", product_refs),
            pick([None, -7, 0, 1, 2, 3, 4, 5, 10]),
            make_text(),
            pick(
                [
                    "negative",
                    "negative",
                    "negative",
                    "positive",
                    "neutral",
                    "Negative",
                    "",
                    None,
                ]
            ),
            pick(review_dates),
            pick([None, 0, 0, 3, -1]),
            make_timestamp(400),
        )
        for key in review_ids[:-3]
    ]
    keywords = [
        (
            row_id,
            pick_skewed(review_ids[0], [*review_ids, None]),
            pick_skewed("소음", KEYWORDS),
            pick([1, 1, 2, 0, None]),
        )
        for row_id in rng.sample(range(-100, 2000), 900)
    ]

    bodies = BAD_BODIES + [
        json.dumps(
            {"items": [make_search_item() for _ in range(4)]}, indent=pick([None, 1])
        )
        for _ in range(40)
    ]
    responses = {
        (make_timestamp(70), pick(QUERIES), 1 + 100 * rng.randrange(9)): body
        for body in bodies
    }

    incoming_ids = [*review_ids[-12:], "new", "NEW", "", None]
    incoming_reviews = [
        (
            row_id,
            make_timestamp(60),
            pick(incoming_ids),
            pick(product_refs),
            pick(NUMBERS),
            make_text(),
            pick(DAYS),
            pick(NUMBERS),
        )
        for row_id in range(60)
    ]
    for row_id, (key, product_id, rating, review_text, _, _, votes, _) in enumerate(
        reviews[:12], 60
    ):
        incoming_reviews.append(
            (
                row_id,
                make_timestamp(60),
                key,
                product_id,
                str(rating),
                review_text,
                None,
                pick([str(votes), "8"]),
            )
        )
    incoming_products = [
        (
            row_id,
            make_timestamp(60),
            pick([*product_refs, "n1"]),
            pick(BRANDS),
            pick(NAMES),
            pick(CATEGORIES),
            pick(NUMBERS),
        )
        for row_id in range(50)
    ]

    lexicon = [(term, "positive") for term in POSITIVE_TERMS] + [
        (term, "negative") for term in NEGATIVE_TERMS
    ]
    draft_terms = [
        *WORDS,
        "_",
        "%",
        ".",
        "(",
        "고",
        "",
        None,
        *(f"없는말{number}" for number in range(200)),
    ]
    pages = [None, *HTML, *("".join(rng.choices(HTML, k=4)) for _ in range(60))]
    return {
        "products": products,
        "reviews": reviews,
        "keywords": keywords,
        "search_responses": add_duplicates(
            [(*key, body) for key, body in responses.items()]
        ),
        "search_targets": [
            ("건조기 후기", 7, "건조기"),
            ("건조기 단점", 2, "건조기"),
            ("세탁기 후기", 3, "세탁기"),
            ("제습기 후기", -1, "제습기"),
            ("가습기 후기", 9, "가습기"),
        ],
        "incoming_reviews": add_duplicates(incoming_reviews),
        "incoming_products": add_duplicates(incoming_products),
        "lexicon": add_duplicates(
            [*lexicon, ("최고", "negative"), ("가온", "neutral")]
        ),
        "lexicon_draft": [
            (term, pick(["positive", "negative", "other", None]))
            for term in draft_terms * 2
        ],
        "noun_dictionary": [
            (noun,) for noun in [*KEYWORDS, "로봇", "로봇청소기", "청소", "고"]
        ],
        "pages": [(page_id, None, html) for page_id, html in enumerate(pages)],
    }
