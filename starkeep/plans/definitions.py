"""Reference SQL for each plan's result, in the DuckDB dialect, for independent verification."""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def get_definition_file(plan: Callable) -> Traversable:
    """Return the `.sql` file named after `plan`, located in the same package as its module."""
    return files(plan.__module__.rpartition(".")[0]) / f"{plan.__name__}.sql"


def read_sql_definition(plan: Callable) -> str:
    """Return the query equivalent to `plan`. It reads from views named after the input tables."""
    return get_definition_file(plan).read_text(encoding="utf-8")
