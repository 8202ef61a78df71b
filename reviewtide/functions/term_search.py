"""Single-pass matching of multiple literal terms using Java regular expressions.

A plain alternation would try every term at every position. Instead, the terms are compiled into a trie, so shared
prefixes are matched once. Nodes with many branches are split by character range, so each position needs only a
logarithmic number of comparisons.
"""

import re
from collections.abc import Sequence
from itertools import groupby, pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewtide.functions.columns import ColumnOrName, evaluate_once

# Limits recursion depth: matching recurses once per trie node on a term's path.
MAX_TERM_LENGTH = 100
_MAX_LINEAR_BRANCHES = 16
_RANGE_FANOUT = 3


def terms_in(text: ColumnOrName, terms: Sequence[str]) -> Column:
    """Return an array of the distinct terms found in the text, or an empty array for null text.

    `terms` must be sorted, distinct, non-empty strings. A lookahead captures the longest term at each position, so
    overlapping matches are found. Shorter terms at the same position are recovered from that match's prefixes.
    """
    if not terms:
        return F.array().cast("array<string>")
    lookahead_pattern = F.lit(f"(?=({trie_pattern(terms)}))(?s:.)")
    longest_matches = F.array_distinct(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), lookahead_pattern, 1)
    )
    prefix_terms = [
        term for term, next_term in pairwise(terms) if next_term.startswith(term)
    ]
    if not prefix_terms:
        return longest_matches
    prefix_lengths = F.lit(sorted(set(map(len, prefix_terms))))

    def add_prefix_matches(matches: Column) -> Column:
        prefixes = F.transform(
            matches,
            lambda term: F.transform(
                prefix_lengths, lambda length: F.left(term, length)
            ),
        )
        return F.array_union(
            matches,
            F.filter(
                F.flatten(prefixes), lambda prefix: is_in_terms(prefix, prefix_terms)
            ),
        )

    return evaluate_once(longest_matches, add_prefix_matches)


def is_in_terms(word: Column, terms: Sequence[str]) -> Column:
    """Check whether a word is in `terms`, which must be sorted, distinct, non-empty strings."""
    # Inside a lambda, `rlike` would decode the whole pattern again for every word.
    return F.regexp_extract(word, rf"\A{trie_pattern(terms)}\z", 0) != ""


def trie_pattern(terms: Sequence[str]) -> str:
    """Build a Java regex matching the longest term at the current position. `terms` must be sorted and distinct."""
    groups = groupby((term for term in terms if term), key=lambda term: term[0])
    branches = [
        (char, _escape_char(char) + trie_pattern([term[1:] for term in group]))
        for char, group in groups
    ]
    if not branches:
        return ""
    return (
        f"(?:{_build_alternation(branches)}|)"
        if "" in terms
        else _build_alternation(branches)
    )


def _build_alternation(branches: list[tuple[str, str]]) -> str:
    """Build a regex alternation from (first character, pattern) pairs."""
    if len(branches) == 1:
        return branches[0][1]
    if len(branches) <= _MAX_LINEAR_BRANCHES:
        return f"(?:{'|'.join(pattern for _, pattern in branches)})"
    chunk_size = -(-len(branches) // _RANGE_FANOUT)
    chunks = (
        branches[start : start + chunk_size]
        for start in range(0, len(branches), chunk_size)
    )
    range_patterns = (
        f"(?=[{_escape_char(chunk[0][0])}-{_escape_char(chunk[-1][0])}]){_build_alternation(chunk)}"
        for chunk in chunks
    )
    return f"(?:{'|'.join(range_patterns)})"


def _escape_char(character: str) -> str:
    return character if re.fullmatch(r"\w", character) else f"\\x{{{ord(character):x}}}"
