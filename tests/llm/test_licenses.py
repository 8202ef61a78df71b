"""Test the license scan against labelled notices and a brute-force comparison of every span with every template."""

import math
import re
from collections import Counter
from collections.abc import Iterator

import pytest

from reviewtide.llm.corpus import read_table
from reviewtide.llm.license_templates import LicenseTemplate, default_templates
from reviewtide.llm.licenses import STRIDE, WINDOW, choose_banding_params, scan_licenses
from reviewtide.llm.queries import document_licenses
from tests.llm.support import (
    documents,
    replace_random_words,
    make_edge_case_documents,
    random_text,
)
from tests.support import collect_sorted, sort_rows, collect_tuples


def shingle_list(text: str | None) -> list[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(words, words[1:], words[2:]))


def find_matching_runs(
    doc_shingles: list[tuple], template_set: set[tuple], span: int
) -> Iterator[tuple[int, list[int]]]:
    """Yield (max shared shingles per span, hit positions) for each run of overlapping spans that match a template."""
    runs = []
    window_counts = Counter(
        shingle for shingle in doc_shingles[:span] if shingle in template_set
    )
    for start, shingle in enumerate(doc_shingles):
        if shingle in template_set:
            if len(window_counts) / len(template_set) >= 0.8:
                run_start, _, max_shared = (
                    runs.pop() if runs and start < runs[-1][1] else (start, 0, 0)
                )
                runs.append(
                    (run_start, start + span, max(max_shared, len(window_counts)))
                )
            window_counts[shingle] -= 1
            if not window_counts[shingle]:
                del window_counts[shingle]
        window_counts.update(
            template_set.intersection(doc_shingles[start + span : start + span + 1])
        )
    for run_start, run_end, max_shared in runs:
        yield max_shared, [
            pos
            for pos, shingle in enumerate(doc_shingles[run_start:run_end], run_start)
            if shingle in template_set
        ]


def check_hit_positions(
    doc_shingles: list[tuple], positions: list[int], template_shingles: list[tuple]
) -> list[bool]:
    before = {
        shingle: offset
        for offset, shingle in reversed(list(enumerate(template_shingles)))
    }
    after = {
        shingle: len(template_shingles) - 1 - offset
        for offset, shingle in enumerate(template_shingles)
    }
    first = positions[0] - len(template_shingles) // 4
    last = positions[-1] + len(template_shingles) // 4
    return [
        first + before[doc_shingles[pos]] <= pos <= last - after[doc_shingles[pos]]
        for pos in positions
    ]


def brute_force_license_matches(docs: list[tuple]) -> list[tuple]:
    shingled_templates = [
        (name, kind, shingle_list(template_text))
        for name, kind, template_text in default_templates()
    ]
    templates = [
        (name, kind, set(shingles), shingles)
        for name, kind, shingles in shingled_templates
    ]
    best_containment = {}
    for doc_id, text in docs:
        doc_shingles = shingle_list(text)
        hits = []
        best_score_by_pos = {}
        doc_set = set(doc_shingles)
        for name, kind, template_set, template_shingles in templates:
            if len(template_set & doc_set) / len(template_set) >= 0.8:
                for shared, positions in find_matching_runs(
                    doc_shingles, template_set, len(template_shingles) * 5 // 4
                ):
                    for pos, in_bounds in zip(
                        positions,
                        check_hit_positions(doc_shingles, positions, template_shingles),
                    ):
                        score = in_bounds, 2 * shared - len(template_set)
                        hits.append(
                            (
                                (doc_id, text, name, kind),
                                shared / len(template_set),
                                score,
                                pos,
                            )
                        )
                        best_score_by_pos[pos] = max(
                            best_score_by_pos.get(pos, score), score
                        )
        for key, containment, score, pos in hits:
            if best_score_by_pos[pos] == score:
                best_containment[key] = max(best_containment.get(key, 0), containment)
    return sort_rows(
        (doc_id, name, kind, containment)
        for (doc_id, _, name, kind), containment in best_containment.items()
    )


def get_full_license_text(name: str) -> str:
    return max(
        (template.text for template in default_templates() if template.license == name),
        key=len,
    )


def test_detects_licenses_in_hand_labelled_notices(spark):
    header = """# This program is free software; you can redistribute it and/or
        # modify it under the terms of the GNU {}General Public License
        # as published by the Free Software Foundation; either version {}
        # of the License, or (at your option) any later version."""
    # The copyright holder is fictional.
    custom_bsd = "Copyright 2020 Acme. " + re.sub(
        "(?i)the copyright holders?", "Acme Inc", get_full_license_text("BSD-3-Clause")
    )
    standalone_licenses = "MPL-2.0 GPL-2.0 GPL-3.0 LGPL-2.0 LGPL-2.1 LGPL-3.0 GFDL-1.2 GFDL-1.3 BSD-2-Clause BSD-3-Clause".split()
    cases = [
        *((get_full_license_text(name), {name}) for name in standalone_licenses),
        (
            replace_random_words(get_full_license_text("Apache-2.0"), 1, 40),
            {"Apache-2.0"},
        ),
        (get_full_license_text("MPL-2.0") * 3, {"MPL-2.0"}),
        (custom_bsd, {"BSD-3-Clause"}),
        (
            f"{get_full_license_text('BSD-2-Clause')} {custom_bsd}",
            {"BSD-2-Clause", "BSD-3-Clause"},
        ),
        (
            f"{get_full_license_text('MPL-2.0')} The icons are under the MIT License.",
            {"MPL-2.0", "MIT"},
        ),
        (
            f"{header.format('Affero ', 3)} {get_full_license_text('GPL-3.0')}",
            {"AGPL-3.0", "GPL-3.0"},
        ),
        (header.format("", 2), {"GPL-2.0"}),
        (header.format("", 3), {"GPL-3.0"}),
        (header.format("Lesser ", 2.1), {"LGPL-2.1"}),
        (header.format("Affero ", 3), {"AGPL-3.0"}),
        ("// SPDX-License-Identifier: GPL-3.0-or-later", {"GPL-3.0"}),
        ("/* SPDX-License-Identifier: BSD-3-Clause */", {"BSD-3-Clause"}),
        ("# SPDX-License-Identifier: AGPL-3.0", {"AGPL-3.0"}),
        ("# SPDX-License-Identifier: MIT-0", {"MIT-0"}),
        ("Text: CC BY-SA 3.0. Photo: CC BY-ND 4.0.", {"CC-BY-SA-3.0", "CC-BY-ND-4.0"}),
        ("https://creativecommons.org/licenses/by-nc-sa/2.5/", {"CC-BY-NC-SA-2.5"}),
        (
            "a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License",
            {"CC-BY-NC-ND-3.0"},
        ),
        (
            "They studied under the MIT professor whose car had the MIT license plate.",
            set(),
        ),
        (
            " ".join(
                f"{line} {random_text(1, 30)}"
                for line in get_full_license_text("BSD-2-Clause").splitlines()[2:]
            ),
            set(),
        ),
    ]
    matches = collect_sorted(
        scan_licenses(documents(spark, enumerate(text for text, _ in cases)))
    )
    assert [
        {row[1] for row in matches if row[0] == doc_id} for doc_id in range(len(cases))
    ] == [expected for _, expected in cases]


def test_detects_all_templates_and_short_templates_at_every_window_offset(spark):
    # One offset is enough for a long template: its hundreds of passages cannot all be missed, wherever it starts.
    texts = [
        f"{random_text(offset, offset)} {template.text}\n{random_text(0, offset * 3)}"
        for template in default_templates()
        for offset in (range(WINDOW + 1) if len(template.text) < 2000 else [3])
    ]
    docs = list(enumerate(texts))
    matches = collect_sorted(scan_licenses(documents(spark, docs)))
    assert matches == brute_force_license_matches(docs) and {
        row[0] for row in matches
    } == set(range(len(docs)))


def test_handles_edge_cases_edited_notices_and_near_misses(spark, at_scale):
    grant = get_full_license_text("MIT").partition(", including")[0]
    docs = [
        *make_edge_case_documents(),
        (100, f"{random_text(7, 25_000)} ALL RIGHTS\n * RESERVED"),
        (101, replace_random_words(grant, 3, 1)),
        (
            102,
            "the GNU General Public License, version 2, or the Apache License, Version 2.0",
        ),
        (103, "all rights are reserved under the license"),
        (None, "CC BY-NC 4.0"),
        (None, "CC BY-NC 4.0"),
    ]
    matches = collect_sorted(scan_licenses(documents(spark, docs)))
    assert matches == brute_force_license_matches(docs)
    expected = [
        (100, "All-Rights-Reserved"),
        (101, "MIT"),
        (102, "Apache-2.0"),
        (102, "GPL-2.0"),
        (None, "CC-BY-NC-4.0"),
    ]
    assert [row[:2] for row in matches] == expected


def test_scan_matches_brute_force_on_sample(spark, sample):
    expected = brute_force_license_matches(
        [row[:2] for row in collect_tuples(read_table(spark, sample, "documents"))]
    )
    assert expected and collect_sorted(document_licenses(spark, sample)) == expected


def test_returns_empty_without_documents_or_usable_templates(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    assert scan_licenses(documents(spark, [(1, "under the MIT License")]), []).isEmpty()
    assert scan_licenses(
        documents(spark, [(1, "MIT License")]),
        [LicenseTemplate("MIT", "short", "MIT License")],
    ).isEmpty()


@pytest.mark.parametrize("size", range(1, STRIDE + 1))
def test_banding_params_meet_false_negative_bound(size):
    rows_per_band, bands = choose_banding_params(size, 0.8, 1e-6)
    shared = math.ceil(size * 4 / 5)
    assert (1 - (shared / (WINDOW + size - shared)) ** rows_per_band) ** bands <= 1e-6
