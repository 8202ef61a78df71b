"""Test the source divergence audit against Python and SQL reference implementations."""

import re
from collections import Counter, defaultdict
from random import Random

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewtide.llm import divergence
from reviewtide.llm.divergence import compute_source_divergence, share
from reviewtide.llm.queries import SQL_FOLDER, source_divergence
from reviewtide.llm.term_counts import split_terms
from reviewtide.queries.statements import load_reference_queries
from reviewtide.schemas import literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    repartition_with_extra_columns,
    random_text,
)
from tests.support import collect_sorted, sort_rows


def extract_terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_audit(
    rows: list[tuple], min_documents: int, top_terms: int
) -> list[tuple]:
    term_counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        for source_key in (source or "", None):
            term_counts[lang or "", source_key].update(extract_terms(text))
        doc_freqs[lang or ""].update(set(extract_terms(text)))

    def compute_shares(lang: str, source: str | None) -> dict[str, int]:
        smoothed = {
            term: term_counts[lang, source][term] + 5
            for term, n in doc_freqs[lang].items()
            if n >= min_documents
        }
        total = sum(smoothed.values())
        return {term: 1 + 10**9 * count // total for term, count in smoothed.items()}

    results = []
    group_shares = {
        group: compute_shares(*group) for group in term_counts if group[1] is not None
    }
    for (lang, source), shares in group_shares.items():
        other_sources = {
            name: other
            for (other_lang, name), other in group_shares.items()
            if other_lang == lang and name != source
        }
        distances = {
            name: sum(abs(shares[term] - other[term]) for term in shares)
            for name, other in other_sources.items()
        }
        deltas = {
            term: shares[term] - baseline
            for term, baseline in compute_shares(lang, None).items()
            if term_counts[lang, source][term]
        }
        overrepresented = {term: delta for term, delta in deltas.items() if delta > 0}
        for part, values, limit in (
            ("pair", distances, None),
            ("term", overrepresented, top_terms),
        ):
            ranked = sorted(
                values.items(), key=lambda entry: (-entry[1], entry[0].encode())
            )[:limit]
            results += [
                (lang, source, part, *entry, rank)
                for rank, entry in enumerate(ranked, 1)
            ]
    return sort_rows(results)


def make_corpus_df(spark, rows: list[tuple]):
    colliding_columns = {
        name: F.lit(name) for name in ("term", "item", "part", "rank", "total", "block")
    }
    return repartition_with_extra_columns(
        literal_table(spark, "lang string, source string, text string", rows)
    ).withColumns(colliding_columns)


def make_edge_case_corpus() -> list[tuple]:
    rng = Random(0)
    sources = ["hot"] * 6 + [None, "", "Hot", "가", "\uffff", "😀", *"abcdef"]
    rows = [
        (lang, rng.choice(sources), random_text(n, 60, lang))
        for n, lang in enumerate(["aa", "bb", "cc"] * 30)
    ]
    rows += [
        (lang, source, text)
        for text in EDGE_CASE_TEXTS
        for lang, source in ((None, "a"), ("", None), ("", "a"))
    ]
    rows += [
        ("aa", "silent", None),
        ("aa", "digits", "1 2"),
        ("aa", "long", random_text(1, 30_000)),
        *rows[:5],
    ]
    rows += [("no terms", "a", "once"), ("no terms", "b", None)]
    return [*rows, ("one source", "a", "x"), ("one source", "a", "X")]


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text("aAzZ@[`{ \x00\x7f\x80éÉ"), max_size=5))
def test_split_terms_matches_reference_regex(texts):
    terms, row_indices = split_terms(pa.array(["skipped", *texts])[1:])
    expected = [
        (index, term)
        for index, text in enumerate(texts)
        for term in extract_terms(text)
    ]
    assert list(zip(row_indices, terms.to_pylist())) == expected


@pytest.mark.parametrize(
    ("sources", "counts"),
    [(divergence.SOURCES_PER_BLOCK, divergence.COUNTS_PER_BAND), (3, 40)],
)
def test_edge_cases_match_reference_across_tile_sizes(
    spark, at_scale, monkeypatch, sources, counts
):
    monkeypatch.setattr(divergence, "SOURCES_PER_BLOCK", sources)
    monkeypatch.setattr(divergence, "COUNTS_PER_BAND", counts)
    expected = reference_audit(make_edge_case_corpus(), 2, 7)
    assert (
        collect_sorted(
            compute_source_divergence(
                make_corpus_df(spark, make_edge_case_corpus()),
                min_documents=2,
                top_terms=7,
            )
        )
        == expected
    )
    assert ("no terms", "a", "pair", "b", 0, 1) in expected


def test_top_terms_break_ties_across_count_pairs_in_byte_order(spark):
    # Smoothed totals are 50 (source) and 100 (language), so count pairs (1, 2) and (2, 4) both have a 5% excess share.
    source_counts = {"b": 1, "\uffff": 1, "a": 2, "😀": 2, "rest": 19}
    other_counts = {"b": 1, "\uffff": 1, "a": 2, "😀": 2, "rest": 44}
    rows = [
        ("aa", name, " ".join(Counter(counts).elements()))
        for name, counts in (("own", source_counts), ("other", other_counts))
    ]
    audit_df = compute_source_divergence(
        make_corpus_df(spark, rows), min_documents=1, top_terms=3
    )
    top_terms_df = audit_df.filter("source = 'own' AND part = 'term'").select(
        "rank", "item", "value"
    )
    assert collect_sorted(top_terms_df) == [
        (rank, term, 50_000_000) for rank, term in enumerate(["a", "b", "\uffff"], 1)
    ]


def test_share_avoids_int64_overflow(spark):
    count = 7 * 10**12
    total = 2 * 10**13 + 1
    vocab_size = 10**8
    df = literal_table(
        spark,
        "count bigint, total bigint, vocabulary bigint",
        [(count, total, vocab_size)],
    )
    assert df.select(share("count", "total", 5)).first()[0] == 1 + 10**9 * (
        count + 5
    ) // (total + 5 * vocab_size)


def test_divergence_matches_reference_sql_on_sample(spark, sample):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        reference = conn.sql(load_reference_queries(SQL_FOLDER)["source_divergence"])
        columns = reference.columns
        expected = sort_rows(reference.fetchall())
    audit_df = source_divergence(spark, sample)
    assert audit_df.dtypes == list(zip(columns, ["string"] * 4 + ["bigint", "int"]))
    assert collect_sorted(audit_df) == expected and {row[2] for row in expected} == {
        "pair",
        "term",
    }


def test_empty_input_returns_no_rows(spark):
    assert compute_source_divergence(make_corpus_df(spark, [])).isEmpty()
