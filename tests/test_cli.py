"""End-to-end CLI tests against a new store, using synthetic posts."""

import json
import os

import pytest

from reviewtide.cli import main
from reviewtide.queries.index import all_queries
from reviewtide.sources.store import Store
from tests.support import collect_sorted, collect_tuples


def write_response(
    folder, name: str, title: str, query: str = "의류건조기 후기"
) -> None:
    body = json.dumps(
        {
            "items": [
                {
                    "title": title,
                    "link": f"https://blog.example.com/{name}",
                    "postdate": "20250120",
                }
            ]
        }
    )
    response = {
        "fetched_at": "2025-01-27T00:05:00",
        "search_query": query,
        "page_start": 1,
        "body": body,
    }
    folder.mkdir(exist_ok=True)
    (folder / f"{name}.json").write_text(json.dumps(response))


def test_refresh_ingest_and_query(spark, tmp_path, caplog):
    landing = tmp_path / "landing"
    store = str(tmp_path / "store")
    output = str(tmp_path / "output")
    common_args = [
        "--landing",
        str(landing),
        "--store",
        store,
        "--run-time",
        "2025-01-27",
    ]
    write_response(landing, "first", "<b>소음</b> 고장")
    main(["refresh", *common_args])
    assert (
        "run summary: total=1, today_new=1, positive=0, negative=1, neutral=0, top_neg=고장,소음"
        in caplog.text
    )
    assert "collected: category=건조기, parsed=1, inserted=1" in caplog.text

    main(["ingest", *common_args])
    write_response(landing, "restored", "만족")
    os.utime(landing / "restored.json", (1e9, 1e9))
    main(["ingest", *common_args])
    main(
        [
            "query",
            "run_summary",
            "--data",
            store,
            "--run-time",
            "2025-01-28",
            "--output",
            output,
        ]
    )
    assert collect_tuples(spark.read.parquet(f"{output}/run_summary/current")) == [
        (2, 0, 1, 1, 0, "고장,소음")
    ]
    assert Store(spark, store).products.read().count() == 3


@pytest.mark.parametrize(
    ("method", "expected"),
    [("tokens", "반품비가"), ("nouns", "반품비"), ("dictionary", "반품")],
)
def test_update_uses_selected_keyword_method(spark, odd, tmp_path, method, expected):
    landing = tmp_path / "landing"
    store = str(tmp_path / "store")
    write_response(landing, "first", "반품비가", query="건조기 후기")
    main(
        [
            "update",
            "--landing",
            str(landing),
            "--store",
            store,
            "--rules",
            odd,
            "--keywords",
            method,
        ]
    )
    assert collect_tuples(
        Store(spark, store).keywords.read().select("keyword", "frequency")
    ) == [(expected, 1)]


def test_learned_nouns_are_stored_for_later_batches(spark, tmp_path):
    store = str(tmp_path / "store")
    for name, title in (("first", "고양이가 고양이는 고양이를"), ("second", "고양이")):
        write_response(tmp_path / name, name, title)
        main(
            [
                "update",
                "--landing",
                str(tmp_path / name),
                "--store",
                store,
                "--keywords",
                "nouns",
            ]
        )
        main(["learn-nouns", "--store", store])
    assert collect_sorted(
        Store(spark, store).keywords.read().select("keyword", "frequency")
    ) == [("고양이", 1), ("고양이", 3)]


def test_screen_counts_and_quarantines_malformed_lines(spark, tmp_path, caplog):
    write_response(tmp_path / "landing", "good", "소음")
    # Deliberately malformed lines.
    malformed = [
        '{"body": "{}"}',
        '{"fetched_at": "2025-01',
        '{"fetched_at": "x", "search_query": "q", "page_start": 1}',
    ]
    (tmp_path / "landing" / "broken.json").write_text("\n \n".join(malformed))
    main(
        [
            "screen",
            "--landing",
            str(tmp_path / "landing"),
            "--store",
            str(tmp_path / "store"),
        ]
    )
    quarantined = spark.read.parquet(
        str(tmp_path / "store" / "unreadable_lines" / "current")
    ).collect()
    assert sorted(row.line for row in quarantined) == malformed and all(
        row.file.endswith("/broken.json") for row in quarantined
    )
    assert (
        "unreadable lines: rows=3" in caplog.text
        and "responses: status=ok, count=1" in caplog.text
    )


def test_feed_and_maintenance_commands(spark, odd, tmp_path):
    store_args = ["--store", str(tmp_path)]
    feed_args = [
        "--products",
        f"{odd}/incoming_products.parquet",
        "--reviews",
        f"{odd}/incoming_reviews.parquet",
    ]
    for command in (
        ["setup", "--load", odd],
        ["feed", *feed_args, "--upsert"],
        ["enrich", "--rules", odd],
        ["compact"],
    ):
        main([*command, *store_args])
    audit_df = all_queries()["store_integrity_audit"](spark, str(tmp_path))
    passed_checks = {row.check_name for row in audit_df.filter("failed = 0").collect()}
    assert passed_checks == {
        "keywords_repeated",
        "reviews_no_keywords",
        "reviews_pending",
    }


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(all_queries()) and not any(
        line.endswith("None") for line in lines
    )
