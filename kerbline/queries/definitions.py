"""Reference definitions of the queries, written in DuckDB SQL over views named after the input tables.

The statements favour simplicity over scalability. ``$name`` is a placeholder for another file's result.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def list_sql_definitions() -> list[str]:
    return sorted(entry.name.removesuffix(".sql") for entry in _SQL_FOLDER.iterdir())


def load_sql_definition(name: str) -> str:
    """Load ``sql/<name>.sql``, recursively inlining referenced definitions as subqueries."""
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
