"""Spark catalog helpers. All tables are external, so dropping one never deletes its files."""

import hashlib

from pyspark.sql.types import StructType


def make_table_name(*key_parts: str) -> str:
    """Generate a table name that is stable across sessions and unique to each directory or layout."""
    return f"reviewtide_{hashlib.sha256(repr(key_parts).encode()).hexdigest()[:24]}"


def quote_sql_string(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def build_create_table_sql(
    name: str,
    schema: StructType,
    file_format: str,
    options: dict[str, object],
    location: str,
) -> str:
    """Build a CREATE TABLE statement over existing files. Callers may append further clauses."""
    options_sql = ", ".join(
        f"{quote_sql_string(key)} {quote_sql_string(str(value))}"
        for key, value in options.items()
    )
    return (
        f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING {file_format} "
        f"OPTIONS ({options_sql}) LOCATION {quote_sql_string(location)}"
    )
