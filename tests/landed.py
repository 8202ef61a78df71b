"""Helpers for writing landing files. The posts and corrupt lines are synthetic test data."""

import json
from datetime import date
from pathlib import Path

QUERY = "의류건조기 후기"
MONDAY, TUESDAY, WEDNESDAY = (date(2025, 1, day) for day in (20, 21, 22))


def line(*items: object, day: date = MONDAY, **overrides: object) -> bytes:
    response = {"fetched_at": f"{day}T09:00:00", "search_query": QUERY, "page_start": 1}
    return json.dumps(
        response | {"body": json.dumps({"items": items})} | overrides
    ).encode()


def make_post(link: str, title: str = "소음") -> dict:
    return {"link": link, "title": title}


def write_landing_lines(folder: Path, *lines: bytes) -> str:
    folder.mkdir(parents=True)
    (folder / "part.json").write_bytes(b"\n".join(lines) + b"\n")
    return str(folder)


BASE_LINE = line(make_post("lost"))
BROKEN_LINES = [
    *(BASE_LINE[:length] for length in (-1, 100, 0)),
    *(BASE_LINE + suffix for suffix in (b" junk", BASE_LINE, b"," + BASE_LINE)),
    *(b"[%s]" % BASE_LINE, b"5", b"null", b"\xff{"),
]
INVALID_LINES = [
    b"{}",
    *(
        line(make_post("lost"), fetched_at=value)
        for value in (None, "", "unknown", "2025-02-30T00:00:00", 5, [1], {"a": 1})
    ),
    *(
        line(make_post("lost"), search_query=value)
        for value in (None, 5, True, [QUERY], {"a": 1})
    ),
    *(
        line(make_post("lost"), page_start=value)
        for value in (None, "", "1", 1.5, 2**64, [1])
    ),
]
