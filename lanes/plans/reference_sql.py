"""Reference SQL (DuckDB dialect) stating what some jobs return, kept beside the jobs in
``sql/<job>.sql``; the test suite runs each one over the same tables and compares."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``sql/*.sql`` file."""
    folder = resources.files("lanes.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}
