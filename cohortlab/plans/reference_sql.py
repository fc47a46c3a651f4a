"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``sql/<job>.sql`` file states what one job returns, over the raw tables
(``student_years``, ``schools``, ``college_records``, ``excluded_students``)
and the results of other jobs, referred to by their names. ``reference_sql``
inlines those upstream results as common table expressions, giving one
self-contained statement per job.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


@lru_cache(maxsize=None)
def _sources() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


def _depends(name: str) -> list[str]:
    text = _sources()[name]
    return [other for other in _sources()
            if other != name and re.search(rf"\b{re.escape(other)}\b", text)]


def available() -> list[str]:
    """Names of the jobs with reference SQL."""
    return list(_sources())


def reference_sql(name: str) -> str:
    """One self-contained statement computing job ``name``."""
    order: list[str] = []

    def visit(n: str, path: tuple[str, ...]) -> None:
        if n in order:
            return
        if n in path:
            raise ValueError(f"cycle in reference SQL: {path + (n,)}")
        for dep in _depends(n):
            visit(dep, path + (n,))
        order.append(n)

    visit(name, ())
    body = _strip(_sources()[name])
    ctes = [f"{n} AS (\n{_strip(_sources()[n])}\n)" for n in order if n != name]
    if not ctes:
        return body
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{body}\n)"


def _strip(sql: str) -> str:
    lines = [ln for ln in sql.strip().splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).rstrip().rstrip(";")
