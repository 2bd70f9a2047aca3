"""Reference SQL for the jobs, in DuckDB's dialect, used to check their results.

``sql/reference/clean_layers.sql`` rebuilds the clean and modelled layers
from the landed raw_* tables; each ``sql/reference/<job>.sql`` is the final
SELECT of one job. ``reference_sql(job)`` joins the two into one statement.
"""

from __future__ import annotations

from pathlib import Path

REFERENCE_DIR = Path(__file__).with_name("sql") / "reference"
BASE = "clean_layers"


def reference_jobs() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in REFERENCE_DIR.glob("*.sql") if p.stem != BASE)


def reference_sql(job: str) -> str:
    """One DuckDB statement computing the job's result from the raw_* tables."""
    base = (REFERENCE_DIR / f"{BASE}.sql").read_text()
    body = (REFERENCE_DIR / f"{job}.sql").read_text()
    lines = [ln for ln in base.splitlines() if not ln.startswith("--")]
    head = "WITH " + "\n".join(lines)
    if body.lstrip().upper().startswith("WITH "):
        # The job's own CTEs continue the shared list.
        return head + ",\n" + body.lstrip()[5:]
    return head + "\n" + body
