"""Reference SQL for the reports whose result can be stated exactly.

Each `<report>.sql` file beside the operator that computes the report states
its result independently, over the raw tables registered under their own
names (creators, podcasts, episodes, creator_events, listening_events,
revenue_events, categories). The tests run it on DuckDB and compare it with
the Spark result.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Report name -> SQL text, for every reference SQL file in the package."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}
