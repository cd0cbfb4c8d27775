"""Helpers for comparing Spark results with reference SQL run by DuckDB on the same exports."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa

from tests.awkward import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each export table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def assert_matches_sql(actual_table: pa.Table, query: str, data_dir: str) -> None:
    """Assert that ``actual_table`` has the same schema and rows, including duplicates, as the result of ``query``."""
    with connect(data_dir) as connection:
        connection.sql(query).create("expected")
        expected = connection.table("expected")
        actual = connection.from_arrow(actual_table)
        assert list(zip(actual.columns, actual.types)) == list(
            zip(expected.columns, expected.types)
        )
        extra_rows = actual.except_(expected).limit(3).fetchall()
        missing_rows = expected.except_(actual).limit(3).fetchall()
        assert (
            not extra_rows and not missing_rows
        ), f"surplus rows: {extra_rows}\nlacking rows: {missing_rows}"
        assert len(actual) == len(expected)
