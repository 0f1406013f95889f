"""Plain-SQL statements of what some jobs return, written for DuckDB over the same tables.

Each ``<name>.sql`` file states the result of the job of that name as a self-join or
aggregate over the input tables (registered as views under their table names), with no
candidate pruning, so it shares no logic with the Spark plans it is compared with.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """``{job name: SQL}`` for every statement in this folder."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
