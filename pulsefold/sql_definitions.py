"""DuckDB reference queries that define each job's output, stored as `.sql` files next to the jobs.

They favor readability over performance, and the tests validate job output against them.
A `{{name}}` placeholder expands to `name.sql` as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def sql_files() -> dict[str, Path]:
    """Return the path of every SQL definition in the package, keyed by name."""
    return {file.stem: file for file in Path(__file__).parent.rglob("*.sql")}


def load_sql_definition(name: str) -> str:
    """Load the query `name` and recursively expand its placeholders.

    The query expects views named after the input tables.
    """
    template = sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_definition(match[1])})", template
    )
