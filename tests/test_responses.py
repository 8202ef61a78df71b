"""Tests for parsing and deduplicating search responses. All bodies, including malformed ones, are synthetic."""

import json
from datetime import date, datetime

from reviewtide.operators.collection import edited_posts
from reviewtide.operators.responses import (
    ingest_counts,
    item_count,
    new_reviews,
    normalize_reviews,
    search_items,
)
from reviewtide.plans.rules import Rules
from reviewtide.sources.landing import land_responses, read_responses
from tests.odd_rows import BAD_BODIES
from tests.support import collect_sorted, evaluate, make_df, sort_rows, collect_tuples

MONDAY = datetime(2025, 1, 27, 0, 0, 0, 123456)
LINK = "https://blog.example.com/1"


def make_response_body(*items: object) -> str:
    return json.dumps({"items": items})


def test_item_count_requires_complete_json_object(spark):
    valid_body = json.dumps(
        {
            "total": 2,
            "items": [{"title": 'a "]}'}, {"link": None}],
            "next": {"items": []},
        }
    )
    prefixes = [valid_body[:length] for length in range(len(valid_body) + 1)]
    bodies = (
        BAD_BODIES
        + prefixes
        + [valid_body + suffix for suffix in (" \n", "}", "]", ",", ",1", valid_body)]
    )
    bodies += [
        f"{valid_body},{marker}] junk"
        for marker in ('{"is_marker":true}', '{"end_marker":true}', "{}")
    ]

    def expected_count(body: str | None) -> int | None:
        try:
            items = json.loads(body)["items"]
        except (ValueError, TypeError, KeyError):
            return None
        return len(items) if isinstance(items, list) else None

    assert evaluate(spark, item_count, "body string", bodies) == [
        expected_count(body) for body in bodies
    ]


def test_skipping_invalid_items_preserves_positions(spark):
    body = make_response_body(7, {"title": "a"}, None, "text", {"link": None})
    responses = make_df(spark, "search_responses", [(MONDAY, "q", 1, body)])
    assert collect_tuples(search_items(responses).select("pos", "title", "link")) == [
        (1, "a", ""),
        (4, "", ""),
    ]


def test_fallback_parser_handles_duplicate_keys_and_json_in_strings(spark):
    embedded_json = json.dumps(json.dumps({"link": "inside a string"}))
    escapes = '"\\' * 50_000
    elements = [
        "1",
        '{"link":"a","x":1,"x":2}',
        embedded_json,
        '[{"link":"nested"}]',
        json.dumps({"link": escapes}),
    ]
    body = '{"items":[' + ",".join(elements) + "]}"
    responses = make_df(spark, "search_responses", [(MONDAY, "q", 1, body)])
    assert collect_tuples(search_items(responses).select("pos", "link")) == [
        (1, "a"),
        (4, escapes),
    ]


def test_deduplication_keeps_first_non_blank_post_per_link(spark):
    targets = Rules.default(spark).targets
    blank = {"title": "<b></b>", "description": "\t\u3000", "link": LINK}
    first = {"title": "첫", "description": "글", "link": LINK, "postdate": "20240229"}
    responses = [
        (
            MONDAY,
            "로봇청소기 후기",
            1,
            make_response_body(
                {"title": "낮은 순위", "link": LINK},
                {"title": "링크 없음"},
                {"title": "또 없음"},
            ),
        ),
        (
            MONDAY,
            "공기청정기 후기",
            101,
            make_response_body(blank, first, {"title": "나중", "link": LINK}),
        ),
        (
            MONDAY,
            "공기청정기",
            1,
            make_response_body({"title": "대상 아님", "link": LINK}),
        ),
    ]
    posts = normalize_reviews(make_df(spark, "search_responses", responses), targets)
    inserted = new_reviews(posts, make_df(spark, "reviews", []))
    assert collect_sorted(inserted) == [
        (
            "bf65f6f205d4229c",
            "공기청정기",
            0,
            "첫 글",
            None,
            date(2024, 2, 29),
            0,
            MONDAY,
        ),
        ("d41d8cd98f00b204", "로봇청소기", 0, "링크 없음", None, None, 0, MONDAY),
    ]
    expected_counts = [
        ("공기청정기", 2, 1),
        ("로봇청소기", 3, 1),
        ("건조기", 0, 0),
        (None, 5, 2),
    ]
    assert collect_sorted(ingest_counts(posts, inserted, targets)) == sort_rows(
        expected_counts
    )


def test_post_versions_are_numbered_across_time_buckets(spark):
    def make_response(minute: int, *texts: str) -> tuple:
        return (
            MONDAY.replace(minute=minute),
            "q",
            1,
            make_response_body(*({"title": text, "link": LINK} for text in texts)),
        )

    history = [
        make_response(0, "a", "b"),
        make_response(5, "b"),
        make_response(5, "b"),
        make_response(9, "b", "a", "a"),
        make_response(20, "c"),
    ]
    versions = edited_posts(make_df(spark, "search_responses", history))
    summary = versions.selectExpr(
        "version", "review_text", "minute(first_seen)", "minute(last_seen)", "sightings"
    )
    assert collect_sorted(summary) == [
        (1, "a", 0, 0, 1),
        (2, "b", 0, 9, 3),
        (3, "a", 9, 9, 2),
        (4, "c", 20, 20, 1),
    ]


def test_landed_responses_round_trip_and_malformed_lines_are_skipped(spark, tmp_path):
    rows = [
        (MONDAY, "건조기 후기 ", start, body)
        for start, body in enumerate([*BAD_BODIES, '{\n\t"items": []\r\n}'])
    ]
    land_responses(make_df(spark, "search_responses", rows), str(tmp_path))
    valid_line = '{"fetched_at": "2025-01-27T09:00:00", "search_query": "q", "page_start": 1, "body": "{}"}'
    (tmp_path / "fetcher.json").write_text(
        f'{valid_line}\n{{"fetched_at": "2025-01\n{{"body": "{{}}"}}\n'
    )
    assert collect_sorted(read_responses(spark, str(tmp_path))) == sort_rows(
        [*rows, (datetime(2025, 1, 27, 9), "q", 1, "{}")]
    )


def test_land_responses_compresses_and_limits_records_per_file(spark, tmp_path):
    body = json.dumps({"items": [{"title": "건조기 후기", "link": LINK}]})
    rows = [(MONDAY, "q", start, body) for start in range(10_001)]
    land_responses(
        make_df(spark, "search_responses", rows).coalesce(1),
        str(tmp_path),
        compress=True,
    )
    sizes = [file.stat().st_size for file in tmp_path.glob("part-*")]
    assert len(sizes) == 2 and sum(sizes) < len(rows) * len(body) / 4
    assert collect_sorted(read_responses(spark, str(tmp_path))) == sort_rows(rows)
