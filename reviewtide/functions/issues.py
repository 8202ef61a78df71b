"""Issue term matching and spike detection."""

import re
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewtide.defaults import ISSUE_TERMS, SPIKE_RATIO
from reviewtide.functions.columns import ColumnOrName, as_column


def meets_ratio_threshold(
    latest: ColumnOrName, earlier: ColumnOrName, ratio: float
) -> Column:
    """Check `latest >= ratio * earlier`, using integer arithmetic so that values exactly at the threshold pass."""
    exact_ratio = Fraction(str(ratio))
    return (
        as_column(latest) * exact_ratio.denominator
        >= as_column(earlier) * exact_ratio.numerator
    )


@dataclass(frozen=True)
class IssueMonitor:
    """A short list of issue terms and a spike threshold. Terms match as literal substrings, ignoring ASCII case."""

    terms: tuple[str, ...] = ISSUE_TERMS
    ratio: float = SPIKE_RATIO

    def __post_init__(self) -> None:
        if (
            not self.terms
            or not all(self.terms)
            or len(set(self.terms)) < len(self.terms)
        ):
            raise ValueError(
                "issue terms must be one or more distinct, non-empty strings"
            )
        if self.ratio < 1:
            raise ValueError("the spike ratio must be at least 1")

    def any_in(self, text: ColumnOrName) -> Column:
        """Check whether the text contains any issue term. Use as a cheap prefilter before `terms_in`."""
        return as_column(text).rlike("(?i)" + "|".join(map(re.escape, self.terms)))

    def flags(self, text: ColumnOrName) -> list[Column]:
        """Return one boolean match column per term. Java's (?i) case-folds ASCII letters only, unlike `lower`."""
        text = as_column(text)
        return [
            (
                text.rlike("(?i)" + re.escape(term))
                if re.search("[A-Za-z]", term)
                else text.contains(term)
            )
            for term in self.terms
        ]

    def terms_in(self, text: ColumnOrName) -> Column:
        """Return the issue terms found in the text, in the order of `terms`."""
        matches = [
            F.when(flag, term).otherwise("")
            for term, flag in zip(self.terms, self.flags(text))
        ]
        return F.array_remove(F.array(*matches), "")

    def all_terms(self) -> Column:
        return F.lit(list(self.terms))

    def position(self, term: ColumnOrName) -> Column:
        """Return the 1-based position of a term in `terms`."""
        return F.array_position(self.all_terms(), as_column(term))

    def is_spike(self, latest: ColumnOrName, earlier: ColumnOrName) -> Column:
        """Check whether the increase meets the spike threshold. Return false, not null, if there is no baseline."""
        return F.coalesce(
            meets_ratio_threshold(latest, earlier, self.ratio), F.lit(False)
        )


DEFAULT_ISSUE_MONITOR = IssueMonitor()


def increase_label(latest: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Format the percentage increase as '+N%', rounded half to even: 8 to 13 gives +62%."""
    percent = F.bround((as_column(latest) / as_column(earlier) - 1) * 100)
    return F.format_string("+%d%%", percent.cast("bigint"))
