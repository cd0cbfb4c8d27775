"""Predefined queries over an export directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries with an exact result have a DuckDB reference implementation in a ``.sql`` file of the same name, in the
same package. The tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Query]:
    """Return all public query functions defined in the subpackages, keyed by name."""
    module_infos = pkgutil.iter_modules(__path__, f"{__name__}.")
    subpackages = [
        importlib.import_module(info.name) for info in module_infos if info.ispkg
    ]
    return {
        name: query
        for subpackage in subpackages
        for name, query in inspect.getmembers(subpackage, inspect.isfunction)
        if query.__module__ == subpackage.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB statement that reproduces ``query`` from the export tables, or None if there is none."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        with_shared_views(sql_path.read_text(encoding="utf-8"), sql_path.parent)
        if sql_path.exists()
        else None
    )


def with_shared_views(statement: str, *folders: Path) -> str:
    """Prefix ``statement`` with the views from ``shared_views.sql`` in this package and in ``folders``."""
    paths = (
        folder / "shared_views.sql" for folder in (Path(__file__).parent, *folders)
    )
    views = ",\n".join(
        path.read_text(encoding="utf-8") for path in paths if path.exists()
    )
    return f"{views}\nSELECT * FROM (\n{statement})"
