"""Jobs over a folder of exports.

Each job takes a Spark session and the folder holding the five tables
(``accounts.parquet``, ``subscriptions.parquet`` and so on), loads them
with the typed loaders and returns the lazy result of one analysis.

Several jobs ship a reference statement in plain SQL beside their code
(``<job>.sql``), which states the same result over the five raw tables
registered as views; :func:`reference_sql` returns it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL text of job ``name``, or None when it has none."""
    path = resources.files(__name__).joinpath(f"{name}.sql")
    return path.read_text() if path.is_file() else None


def reference_sql_names() -> list[str]:
    """Names of the jobs that carry a reference SQL statement."""
    return sorted(p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
