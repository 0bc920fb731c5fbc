"""SQL statements of job results, kept beside the jobs as an independent check.

Each ``.sql`` file in this package computes one job's result over tables
registered as views under their export names; the tests run it with DuckDB.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The text of ``<name>.sql`` in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
