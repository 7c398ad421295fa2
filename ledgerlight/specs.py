"""Reference SQL queries, in the DuckDB dialect, that specify what the jobs compute.

The queries live in ``sql/`` directories next to the jobs and are written for clarity, not speed. Only the
tests run them, comparing each job's output with its reference query. A ``-- uses: a, b`` line makes
``a.sql`` and ``b.sql`` available as common table expressions.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.*)$", _load_statements()[name], re.MULTILINE)
    direct_deps = uses_match.group(1).split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            [
                *(
                    dep
                    for direct_dep in direct_deps
                    for dep in _resolve_dependencies(direct_dep)
                ),
                name,
            ]
        )
    )


def has_spec(name: str) -> bool:
    return name in _load_statements()


def build_spec_sql(name: str) -> str:
    """Build a self-contained query over the input tables, with dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
