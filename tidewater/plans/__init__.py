"""Whole jobs: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations


from importlib import resources


def reference_sql(name: str) -> str | None:
    """The DuckDB statement that states what job ``name`` returns, if any.

    These statements are plain SQL over the raw tables registered under
    their own names; the test suite runs them to check the Spark jobs.
    """
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
