"""Reference SQL for the jobs, as an independent statement of what each returns.

Each ``sql/<job>.sql`` file computes the same result as the job of that name, in plain SQL over
the source tables registered as views under their own names. The test suite runs them in
DuckDB and compares. ``{name}`` inside a file stands for the body of ``name.sql``, e.g. the shared daily totals.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
# Files that only serve as shared parts of other statements.
_INCLUDES = ("daily_totals", "gateway_fields")
_INCLUDE = re.compile(r"\{([a-z0-9_]+)\}")


def _body(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``, with ``{part}`` references filled in."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    while _INCLUDE.search(text):
        text = _INCLUDE.sub(lambda m: _body(m.group(1)), text)
    return text


def reference_names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in _INCLUDES)
