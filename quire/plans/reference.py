"""Reference SQL of the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes what the job of that name returns, over
the site tables registered as views under their own names (DuckDB dialect).
Tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("quire.plans").joinpath("sql")
    return {f.name[:-4]: f.read_text(encoding="utf-8") for f in folder.iterdir() if f.name.endswith(".sql")}
