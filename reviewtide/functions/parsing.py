"""Strict parsers for unvalidated strings. Malformed input returns null instead of raising, and is never trimmed."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewtide.functions.columns import ColumnOrName, as_column, evaluate_once

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_number(text: ColumnOrName) -> Column:
    """Parse an optional minus sign and 1 to 18 ASCII digits as bigint. A plain cast would also accept ' 4' and '+4'."""
    text = as_column(text)
    return F.when(text.rlike(r"\A-?[0-9]{1,18}\z"), text.try_cast("bigint"))


def parse_day(text: ColumnOrName, separator: str = "-") -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format, using the given separator."""
    text = as_column(text)
    pattern = rf"\A(?!0000)([0-9]{{4}})\Q{separator}\E([0-9]{{2}})\Q{separator}\E([0-9]{{2}})\z"
    return F.when(
        text.rlike(pattern),
        F.regexp_replace(text, pattern, "$1-$2-$3").try_cast("date"),
    )


def parse_object(
    text: ColumnOrName, fields: str, func: Callable[[Column], Column]
) -> Column:
    """Parse exactly one complete JSON object into a struct of `fields` and apply `func`. Other input returns null.

    `from_json` ignores trailing content after the first value, so the text is wrapped in an array that must end with
    a sentinel. The sentinel is the text's own digest, so the input cannot forge it.
    """

    def parse(digest: Column) -> Column:
        wrapped_json = F.concat(
            F.lit("["), text, F.lit(',{"end_marker":"'), digest, F.lit('"}]')
        )
        values = F.from_json(
            wrapped_json, f"array<struct<{fields}, end_marker: string>>", STRICT_JSON
        )

        def apply_if_valid(parsed: Column) -> Column:
            record = F.get(parsed, 0)
            sentinel = F.get(parsed, 1)
            return F.when(
                (F.size(parsed) == 2)
                & (sentinel["end_marker"] == digest)
                & record.isNotNull(),
                func(record),
            )

        return evaluate_once(values, apply_if_valid)

    return evaluate_once(F.md5(text), parse)


def is_non_empty(text: ColumnOrName) -> Column:
    """Return false for null or empty strings, and true otherwise."""
    text = as_column(text)
    return text.isNotNull() & (text != "")
