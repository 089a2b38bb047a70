"""Reference SQL definitions of the queries.

Most queries have an adjacent ``.sql`` file with a brute-force DuckDB equivalent, written for clarity rather than scale.
The files document the queries and provide expected results for the tests; no job runs them.
A file can include another as a subquery with ``{{its_name}}``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether ``name`` has a SQL file. Estimates and iteratively fitted models have none."""
    return name in _find_sql_files()


def load_sql_definition(name: str) -> str:
    """Return the SQL for ``name`` with includes expanded. It expects views named after the input tables."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
