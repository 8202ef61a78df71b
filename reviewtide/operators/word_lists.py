"""Substring matching against word lists, scaling from ten terms to ten million."""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.functions.columns import evaluate_once
from reviewtide.functions.term_search import MAX_TERM_LENGTH, is_in_terms, terms_in
from reviewtide.functions.text import NounExtractor, extractor_tokenizer
from reviewtide.operators.joins import lookup

MAX_INLINE_TERMS = 64
MAX_SHIPPED_BYTES = 4 << 20
_SAMPLE_ROWS = 50_000
_SAMPLE_BYTES_PER_ROW = 400


class WordList:
    """The distinct, non-empty strings of a one-column table, matched literally and case-sensitively.

    The list's measured size selects one of three strategies, which all give the same result:

    * a list of up to `max_inline` terms is compiled into one regex and matched in the JVM;
    * a longer list is shipped to the tasks, which scan each text once with an Aho-Corasick automaton;
    * a list larger than `max_bytes` in total remains a DataFrame and is joined with the texts' substrings.

    Only the join strategy shuffles or uses `key`, which must uniquely identify a row. The regex also handles thousands
    of terms and needs no Python on the executors, but the automaton is several times faster at that size.
    """

    def __init__(
        self,
        entries: DataFrame,
        max_inline: int = MAX_INLINE_TERMS,
        max_bytes: int = MAX_SHIPPED_BYTES,
    ):
        terms_df = entries.toDF("term").filter("term != ''")
        self.table = terms_df.distinct()
        self._terms = _collect_terms_if_small(terms_df, max_bytes)
        self._max_inline = max_inline

    def find_all(self, df: DataFrame, text: str, key: str, into: str) -> DataFrame:
        """Add a non-null array of the distinct terms in each text, including overlapping matches."""
        if self._terms is None:
            matches = (
                self._occurrences(df, text, key)
                .groupBy(key)
                .agg(F.collect_set("term").alias(into))
            )
            return _join_matches(df, matches, key, into)
        return match_word_lists(df, text, key, **{into: self})

    def segment(self, df: DataFrame, text: str, key: str, into: str) -> DataFrame:
        """Add an array of the non-overlapping terms in each text, using leftmost-longest matching."""
        if self._terms is None:
            longest = (
                self._occurrences(df, text, key)
                .groupBy(key, "start")
                .agg(F.max("term").alias("term"))
            )
            sorted_matches = F.sort_array(F.collect_list(F.struct("start", "term")))
            return _join_matches(
                df,
                longest.groupBy(key).agg(_without_overlaps(sorted_matches).alias(into)),
                key,
                into,
            )
        return df.withColumn(
            into,
            extractor_tokenizer(_make_segmenter_factory(self._terms), 1)(F.col(text)),
        )

    def _occurrences(self, df: DataFrame, text: str, key: str) -> DataFrame:
        """Return every (key, start, term) match, using an equi-join on substrings of each distinct term length."""
        term_lengths = self.table.agg(F.collect_set(F.length("term"))).scalar()
        with_lengths = df.select(
            key, F.col(text).alias("_text"), term_lengths.alias("_widths")
        )
        ngram_pattern = F.format_string("(?s)(?=(.{%d})).", "_width")
        substrings = with_lengths.withColumn("_width", F.explode("_widths")).select(
            key,
            F.posexplode(F.regexp_extract_all("_text", ngram_pattern, 1)).alias(
                "start", "term"
            ),
        )
        return lookup(substrings, self.table, "term", how="semi")


def match_word_lists(
    df: DataFrame, text: str, key: str, /, **lists: WordList
) -> DataFrame:
    """Apply `find_all` for several word lists, naming each output column after its keyword argument.

    Each text is scanned once unless a list requires the join strategy.
    """
    term_lists = [word_list._terms for word_list in lists.values()]
    if None in term_lists:
        return reduce(
            lambda acc, into: lists[into].find_all(acc, text, key, into), lists, df
        )
    fits_inline = all(
        len(word_list._terms) <= word_list._max_inline for word_list in lists.values()
    )
    all_terms_short = all(
        len(term) <= MAX_TERM_LENGTH for terms in term_lists for term in terms
    )
    matches = (
        _match_with_regex if fits_inline and all_terms_short else _match_with_automaton
    )(F.col(text), term_lists)
    columns = {
        into: F.col("_found")[f"list_{index}"] for index, into in enumerate(lists)
    }
    return df.withColumn("_found", matches).withColumns(columns).drop("_found")


def _collect_terms_if_small(terms_df: DataFrame, max_bytes: int) -> list[str] | None:
    """Collect the distinct terms to the driver, or return None if their total size exceeds `max_bytes`.

    A bounded sample is enough to decide for most lists.
    """
    sample = terms_df.selectExpr(
        f"if(octet_length(term) <= {_SAMPLE_BYTES_PER_ROW}, term, NULL)"
    ).take(_SAMPLE_ROWS)
    terms = {row[0] for row in sample}
    if len(sample) < _SAMPLE_ROWS and None not in terms:
        return (
            sorted(terms)
            if sum(len(term.encode()) for term in terms) <= max_bytes
            else None
        )
    if terms_df.distinct().selectExpr("sum(octet_length(term))").first()[0] > max_bytes:
        return None
    return sorted(row[0] for row in terms_df.distinct().collect())


def _join_matches(df: DataFrame, matches: DataFrame, key: str, into: str) -> DataFrame:
    return df.join(matches, key, "left").withColumn(
        into, F.coalesce(into, F.array().cast("array<string>"))
    )


def _without_overlaps(matches: Column) -> Column:
    """Greedily select non-overlapping terms from matches sorted by start position."""

    def iter_non_overlapping(text_matches: Iterable[dict]) -> Iterator[str]:
        end = 0
        for match in text_matches:
            if match["start"] >= end:
                end = match["start"] + len(match["term"])
                yield match["term"]

    @F.arrow_udf("array<string>")
    def drop_overlaps(batch: pa.Array) -> pa.Array:
        return pa.array(
            [list(iter_non_overlapping(row.as_py())) for row in batch],
            pa.list_(pa.string()),
        )

    return drop_overlaps(matches)


def _match_with_regex(text: Column, lists: list[list[str]]) -> Column:
    """Return a struct with one array of matched terms per list, using a single regex."""

    def split_by_list(matches: Column) -> Column:
        def filter_matches(terms: list[str]) -> Column:
            return F.filter(matches, lambda term: is_in_terms(term, terms))

        return F.struct(
            *(
                filter_matches(terms).alias(f"list_{index}")
                for index, terms in enumerate(lists)
            )
        )

    return evaluate_once(terms_in(text, sorted(set().union(*lists))), split_by_list)


def _match_with_automaton(text: Column, lists: list[list[str]]) -> Column:
    """Return a struct with one array of matched terms per list, using a single Aho-Corasick automaton."""
    field_names = [f"list_{index}" for index in range(len(lists))]
    term_sets = [frozenset(terms) for terms in lists]
    build_matcher = _make_matcher_factory(sorted(set().union(*lists)))
    matcher_cache = []

    @F.arrow_udf(", ".join(f"{name} array<string>" for name in field_names))
    def find_terms(texts: pa.Array) -> pa.Array:
        if not matcher_cache:
            matcher_cache.append(build_matcher())
        matches = [
            {term for _, term in matcher_cache[0](text or "")}
            for text in texts.to_pylist()
        ]
        arrays = (
            pa.array(
                [list(terms & term_set) for terms in matches], pa.list_(pa.string())
            )
            for term_set in term_sets
        )
        return pa.StructArray.from_arrays(list(arrays), field_names)

    return find_terms(text)


def _make_matcher_factory(
    terms: list[str],
) -> Callable[[], Callable[[str], Iterable[tuple[int, str]]]]:
    """Return a factory for a per-task Aho-Corasick matcher that yields (last index, term) for each match.

    The factory is a closure, so executors do not need this package installed.
    """

    def build_matcher():
        import ahocorasick

        if not terms:
            return lambda text: ()
        automaton = ahocorasick.Automaton()
        for term in terms:
            automaton.add_word(term, term)
        automaton.make_automaton()
        return automaton.iter

    return build_matcher


def _make_segmenter_factory(terms: list[str]) -> Callable[[], NounExtractor]:
    build_matcher = _make_matcher_factory(terms)

    def build_segmenter() -> NounExtractor:
        matcher = build_matcher()

        def iter_longest_terms(text):
            # Matches are ordered by end position, so the last match for each start position is the longest.
            longest_by_start = {
                last_index + 1 - len(term): term for last_index, term in matcher(text)
            }
            end = 0
            for start, term in sorted(longest_by_start.items()):
                if start >= end:
                    end = start + len(term)
                    yield term

        return iter_longest_terms

    return build_segmenter
