"""Reference SQL, one file per query in ``sql/``, written for DuckDB.

Each file states what a query returns over the raw tables (registered as
views under their table names) in the plainest single-node SQL, with none of
the distributed plan. The test suite compares every query with its file.
Queries whose result is approximate or depends on a stored side effect have
no file.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``sql/<name>.sql`` in this package."""
    folder = resources.files("gridsentry.plans") / "sql"
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return out
