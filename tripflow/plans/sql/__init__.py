"""Reference SQL (DuckDB dialect) stating what each query returns, one file per query.

Tests run each file over the same tables, registered as views under their
names, and compare the result with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text, for every query that has a ``<name>.sql`` file here."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
