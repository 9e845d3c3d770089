"""Reference SQL definitions of the job results, for validating them on another engine.

Each package stores them in its `sql` directory. They use the DuckDB dialect, query views named after
the input tables, and favour clarity over scalability. `${name}` inlines another statement as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def names() -> list[str]:
    """Return the names of all statements, including those used only as subqueries."""
    return list(_find_sql_files())


def load_statement(name: str) -> str:
    """Return the SQL for statement `name`, with all includes expanded recursively."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)
