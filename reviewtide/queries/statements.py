"""Reference DuckDB SQL that defines each query's expected result, written for clarity rather than scale.

The tests compare each query with the SQL file of the same name. `${name}` includes another file as a subquery.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_reference_queries(sql_dir: Path = SQL_FOLDER) -> dict[str, str]:
    """Load a directory's queries by name, with includes expanded. They read views named after the snapshot tables."""
    return {
        path.stem: _expand_sql_includes(path) for path in sorted(sql_dir.glob("*.sql"))
    }


def _expand_sql_includes(path: Path) -> str:
    sql = path.read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{_expand_sql_includes(SQL_FOLDER / f'{match[1]}.sql')})",
        sql,
    )
