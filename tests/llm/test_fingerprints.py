"""Test fingerprints against a reference implementation and check their algebraic properties."""

import math
import struct
from hashlib import shake_128

import pytest

from reviewtide.llm.fingerprints import (
    EMPTY_FINGERPRINT,
    delete_paragraphs,
    fingerprint,
    insert_paragraphs,
    estimate_jaccard,
)
from tests.llm.support import documents, make_edge_case_documents, random_text
from tests.support import collect_sorted, evaluate, sort_rows


def reference_fingerprint(text: str | None) -> bytes:
    lanes = [0] * 160
    for paragraph in filter(None, (text or "").split("\n")):
        hashes = struct.unpack("<31I128H", shake_128(paragraph.encode()).digest(380))
        cauchy = [
            round(64 * math.tan(math.pi * ((value + 0.5) / 2**16 - 0.5)))
            for value in hashes[31:]
        ]
        lanes = [sum(pair) % 2**32 for pair in zip(lanes, [1, *hashes[:31], *cauchy])]
    return struct.pack("<160I", *lanes)


def random_paragraphs(seeds: range) -> str:
    return "\n".join(random_text(seed, 8) for seed in seeds)


def test_fingerprint_matches_reference(spark):
    rows = [*make_edge_case_documents(), (99, random_paragraphs(range(5000)))]
    actual_df = documents(spark, rows).select("doc_id", fingerprint("text"))
    assert collect_sorted(actual_df) == sort_rows(
        (doc_id, reference_fingerprint(text)) for doc_id, text in rows
    )
    assert documents(spark, []).select(fingerprint("text")).isEmpty()


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    texts = ["a\nb", "b\n\na\n", "a\nb\nb", "a b", None]
    original, reordered, repeated, merged, null = evaluate(
        spark, fingerprint, "text string", texts
    )
    assert (
        original == reordered
        and len({original, repeated, merged, null}) == 4
        and null == EMPTY_FINGERPRINT
    )


def test_fingerprint_supports_incremental_updates(spark):
    def apply_edit(previous, removed, added):
        return insert_paragraphs(delete_paragraphs(previous, removed), added)

    edits = [
        (reference_fingerprint("a\nb\nb\nc"), "b\nc", "d"),
        (None, None, "a"),
        (reference_fingerprint("a"), "absent", "absent"),
    ]
    expected = [reference_fingerprint(text) for text in ("d\na\nb", "a", "a")]
    assert (
        evaluate(
            spark, apply_edit, "earlier binary, removed string, added string", edits
        )
        == expected
    )


def test_jaccard_estimate_approximates_paragraph_overlap(spark):
    shifted_pairs = [
        (random_paragraphs(range(90)), random_paragraphs(range(shift, shift + 90)))
        for shift in (0, 10, 30, 90)
    ]
    cases = [*shifted_pairs, (None, ""), (None, "a")]
    estimates = evaluate(
        spark,
        lambda a, b: estimate_jaccard(fingerprint(a), fingerprint(b)),
        "a string, b string",
        cases,
    )
    assert estimates == [
        1,
        *(pytest.approx(similarity, abs=0.12) for similarity in (0.8, 0.5, 0)),
        1,
        0,
    ]


def test_large_repeat_counts_do_not_collide(spark):
    fingerprints = evaluate(
        spark,
        fingerprint,
        "text string",
        ["a\n" * count for count in (0, 1, 2**16, 2**16 + 1)],
    )
    assert len(set(fingerprints)) == 4


@pytest.mark.parametrize(
    ("separators", "own", "error"), [(30, 70, 0.08), (80, 10, 0.04)]
)
def test_jaccard_estimate_weights_lines_by_frequency(spark, separators, own, error):
    texts = [
        "---\n" * separators + random_paragraphs(range(start, start + own))
        for start in range(0, 20_000, 100)
    ]
    pairs = list(zip(texts[::2], texts[1::2]))
    estimates = evaluate(
        spark,
        lambda a, b: estimate_jaccard(fingerprint(a), fingerprint(b)),
        "a string, b string",
        pairs,
    )
    residuals = [
        estimate - separators / (separators + 2 * own) for estimate in estimates
    ]
    assert (
        abs(sum(residuals)) / len(residuals) < 0.02
        and math.hypot(*residuals) / math.sqrt(len(residuals)) < error
    )
