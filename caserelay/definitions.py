"""Access to the DuckDB SQL files that define job results, stored next to each job's module."""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_definition_path(job: Callable) -> Path:
    """Return the path to a job's SQL file. Estimation and model jobs have no such file."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def read_definition(job: Callable) -> str:
    """Read the SQL that defines a job's result under its default settings.

    The query expects views named after the source tables.
    """
    return get_definition_path(job).read_text(encoding="utf-8")
