"""Reference DuckDB SQL that documents each query's result and is used to test the Spark implementation.

Each statement is a `.sql` file next to the code it describes. `$name` expands to the statement of that name, and
`source` refers to the input events: the daily shards, unless the statement redefines it.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Return the named statement as a single query over the site's tables."""
    return render_sql(f"SELECT * FROM ${name}")


def render_sql(sql: str) -> str:
    """Expand `$name` references and add the default `source` CTE."""
    return f"WITH source AS (SELECT * FROM daily_events)\nSELECT * FROM (\n{_expand_references(sql)}\n)"


def _expand_references(sql: str) -> str:
    return re.sub(
        r"\$([a-z]\w+)",
        lambda match: f"(\n{_expand_references(_SQL_FILES[match[1]].read_text('utf-8'))})",
        sql,
    )
