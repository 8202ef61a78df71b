"""Tests for column functions, mostly using the Python standard library as the reference implementation."""

import random
import re
import sys
import time
import unicodedata
import uuid
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from reviewtide.functions.calendar import monday_of, time_bucket, week_label, week_start
from reviewtide.functions.issues import IssueMonitor, increase_label
from reviewtide.functions.korean import compose_hangul, written_words
from reviewtide.functions.markup import clean_html
from reviewtide.functions.measures import rounded_quotient
from reviewtide.functions.parsing import parse_day, parse_number
from reviewtide.functions.text import (
    extractor_tokenizer,
    hangul_tokens,
    regex_tokenizer,
    strip_space,
)
from reviewtide.session import settings
from tests.support import evaluate


def assert_expression_results(
    spark, expression, cases: dict, schema: str = "text string"
) -> None:
    assert dict(zip(cases, evaluate(spark, expression, schema, list(cases)))) == cases


def test_markup_is_removed_without_a_separator(spark):
    # The malformed markup is synthetic test data.
    cases = {
        "<b>소음</b>이": "소음이",
        "1 < 2 > 0": "1 < 2 > 0",
        "<!DOCTYPE html><P\nclass=a>x<br/>y": "xy",
        "a<!-- <b> \n-->b<!-- open": "ab<!-- open",
        '<SCRIPT src=x>var t="</p>";</script >a<style>p{}</STYLE>': "a",
        "<script>never closed": "never closed",
        "<script-like>kept</script>": "kept",
        "<script><!--</script>a-->": "a-->",
        "<소음> <b": "<소음> <b",
        " \n": " \n",
        None: "",
    }
    assert_expression_results(spark, clean_html, cases)


def test_entities_are_decoded_once(spark):
    cases = {
        "A&amp;B &lt;b&gt; &amp;lt; &#38;gt;": "A&B <b> &lt; &gt;",
        "&#xB9CC;&#51313;&#128077;&#X41;&#0065;&#xFEFF;": "만족👍AA\ufeff",
        "&quot;&apos;&nbsp;&middot;&copy;&hellip;": "\"'\xa0·©…",
        "&&#108;t;": "&lt;",
        "&l<b>t;": "<",
        "&amp &#65 &#0; &#xD800; &#1114112; &#x; &unknown;": "&amp &#65 &#0; &#xD800; &#1114112; &#x; &unknown;",
    }
    assert_expression_results(spark, clean_html, cases)


def test_long_text_is_cleaned_without_truncation(spark):
    page = "<script>" + "x" * 200_000 + "</script>" + "<b>소음</b>&amp;" * 20_000
    assert evaluate(spark, clean_html, "html string", [page]) == ["소음&" * 20_000]


def test_large_unclosed_markup_is_cleaned_within_time_limit(spark):
    # Map each deliberately malformed fragment to its expected cleaned text.
    fragments = {
        "a<b ": "a<b ",
        "<!-- ": "<!-- ",
        "<!-- > ": "<!-- > ",
        "<script>a": "a",
        "<STYLE x>a</script>": "a",
    }
    pages = [
        "<!-- --><style></style>" + fragment * (10**6 // len(fragment))
        for fragment in fragments
    ]
    start_time = time.monotonic()
    cleaned = evaluate(spark, clean_html, "html string", pages)
    assert time.monotonic() - start_time < 30
    assert cleaned == [
        text * (10**6 // len(fragment)) for fragment, text in fragments.items()
    ]


def test_long_fuzzed_markup_is_parsed_left_to_right(spark):
    fragments = "< > <b <!-- --> <!--> <script <SCRIPT> </script </script> <style> </style > ! - s b é \x01 \x01b".split()
    markup_pattern = re.compile(
        r"(?is)<(?:!--.*?-->|(script|style)(?=[\s/>])[^>]*>.*?</\1(?=[\s/>])[^>]*>|[/!]?[a-z][^>]*>)"
    )
    rng = random.Random(0)
    pages = [
        "글\n" * 400 + "".join(rng.choices(fragments, k=rng.randint(0, 25)))
        for _ in range(1500)
    ]
    assert evaluate(spark, clean_html, "html string", pages) == [
        markup_pattern.sub("", page) for page in pages
    ]


def test_strip_space_matches_python_strip(spark):
    spaces = [chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()]
    texts = [f"{space}가{space}나{space}\n" for space in spaces] + [
        "".join(spaces),
        "",
        "\u200b가\ufeff",
        " 👍 ",
    ]
    assert_expression_results(
        spark, strip_space, {text: text.strip() for text in texts}
    )


def test_week_labels_match_strftime(spark):
    days = [date(1995, 1, 1) + timedelta(days=offset) for offset in range(40 * 366)]
    assert_expression_results(
        spark,
        lambda day: week_label(week_start(day)),
        {day: day.strftime("%Y-W%W") for day in days},
        "day date",
    )


def test_time_buckets_ignore_the_session_time_zone(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    timestamps = [
        dst_gap_time + timedelta(minutes=minutes)
        for minutes in (-1, 0, 29, 30, 21 * 60 + 30)
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        buckets = evaluate(
            spark, lambda ts: time_bucket(ts, 30), "moment timestamp_ntz", timestamps
        )
        mondays = evaluate(spark, monday_of, "moment timestamp_ntz", timestamps)
    assert [bucket - buckets[0] for bucket in buckets] == [0, 1, 1, 2, 44]
    assert mondays == [date(2024, 3, 4)] * 4 + [date(2024, 3, 11)]


def test_numbers_are_parsed_strictly(spark):
    rejected = dict.fromkeys(
        ["4.5", " 4", "4\n", "+4", "1,204", "٤", "9" * 19, "-", "", None]
    )
    assert_expression_results(
        spark, parse_number, {"05": 5, "-1": -1, "9" * 18: 10**18 - 1} | rejected
    )


def test_dates_are_parsed_strictly(spark):
    rejected = [
        "2023-02-29",
        "2024-11-5",
        "2024-11-05 ",
        "0000-01-01",
        "2024",
        "20240229",
        "--",
        "",
        None,
    ]
    assert_expression_results(
        spark, parse_day, {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(rejected)
    )
    compact_cases = {
        "20240229": date(2024, 2, 29),
        "20240230": None,
        "2024021": None,
        "2024-02-29": None,
    }
    assert_expression_results(
        spark, lambda text: parse_day(text, separator=""), compact_cases
    )


def test_quotients_are_rounded_exactly(spark):
    pairs = [
        (total, count) for count in (1, 3, 8, 40, 200) for total in range(-250, 250)
    ]
    pairs += [(1_024_999_999_999_999, 10**15), (10**18 - 1, 1)]
    expected = {
        (a, b): float((Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for a, b in pairs
    }
    assert_expression_results(
        spark,
        lambda a, b: rounded_quotient(a, b, 2),
        expected | {(None, 0): None, (0, 0): None},
        "a long, b long",
    )


def test_increases_are_rounded_half_to_even(spark):
    pairs = [
        (latest, earlier) for earlier in range(1, 41) for latest in range(earlier, 120)
    ]
    expected = {
        (latest, earlier): f"+{(latest / earlier - 1) * 100:.0f}%"
        for latest, earlier in pairs
    }
    assert expected[13, 8] == "+62%"
    assert_expression_results(
        spark, increase_label, expected, "latest long, earlier long"
    )


def test_issue_terms_are_literal_and_ignore_only_ascii_case(spark):
    monitor = IssueMonitor(("고장", "AS", "환불", "a.b", "É"))
    cases = {
        "as센터": ["AS"],
        "환불고장": ["고장", "환불"],
        "ＡＳ aſ é axb": [],
        "A.B": ["a.b"],
        None: [],
    }
    assert_expression_results(spark, monitor.terms_in, cases)
    assert_expression_results(
        spark,
        monitor.any_in,
        {text: bool(terms) for text, terms in cases.items() if text},
    )


@pytest.mark.parametrize(
    "arguments",
    [{"terms": ()}, {"terms": ("",)}, {"terms": ("a", "a")}, {"ratio": 0.5}],
)
def test_issue_monitor_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        IssueMonitor(**arguments)


def test_tokenizers_extract_syllable_sequences_and_remove_stopwords(spark):
    cases = {
        "공기청정기를 로봇청소기에서 AS 가 정말로 정말": [
            "공기청정기",
            "로봇청소기",
            "에서",
            "정말로",
        ],
        "소음 소음": ["소음", "소음"],
        None: None,
    }
    assert_expression_results(spark, hangul_tokens, cases)
    assert_expression_results(
        spark, regex_tokenizer("([a-z])+", stopwords=()), {"the fan": ["the", "fan"]}
    )


def test_extractor_tokenizer_accepts_any_callable(spark):
    assert_expression_results(
        spark,
        extractor_tokenizer(lambda: str.split),
        {"정말 물 소음": ["정말", "소음"], "": [], None: []},
    )


def test_extractor_is_built_once_per_task(spark):
    def build_extractor():
        instance_id = uuid.uuid4().hex
        return lambda text: [instance_id]

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        ids_df = spark.range(60, numPartitions=3).select(
            extractor_tokenizer(build_extractor)(F.expr("string(id)"))
        )
        assert ids_df.distinct().count() == 3


def test_compose_hangul_matches_nfc_normalization(spark):
    syllables = "".join(map(chr, range(0xAC00, 0xD7A4, 7))) + " a\n👍"
    assert_expression_results(
        spark,
        compose_hangul,
        {
            unicodedata.normalize("NFD", syllables): syllables,
            "소음": "소음",
            None: None,
        },
    )


def test_words_split_at_polite_endings_but_not_at_zero_width_characters(spark):
    assert_expression_results(
        spark,
        written_words,
        {
            "좋아요배송이 고\u200b장 AS가, 요리": [
                "좋아요",
                "배송이",
                "고장",
                "AS가",
                "요리",
            ]
        },
    )
