"""Helpers for writing Parquet and collecting write metrics without rescanning the output."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# These columns are nearly unique, so Parquet would build a dictionary for each only to discard it.
_HIGH_CARDINALITY_COLUMNS = (
    "audit_id",
    "stay_id",
    "guest_id",
    "record_no",
    "line_no",
    "checkin_datetime",
    "checkout_datetime",
    "guest_full_name",
    "email",
    "phone_number",
    "address_line1",
    "id_proof_number",
)
WRITE_OPTIONS = {
    f"parquet.enable.dictionary#{column}": "false"
    for column in _HIGH_CARDINALITY_COLUMNS
}

# For full deliveries and tables, where better compression justifies a slower codec.
TABLE_OPTIONS = WRITE_OPTIONS | {"compression": "zstd"}


class WriteResult(NamedTuple):
    """The DataFrame read back from the output, its row count, and the metrics observed during the write."""

    rows: DataFrame
    row_count: int
    figures: dict[str, Any]


def write_parquet(
    rows: DataFrame, folder: str, options: Mapping[str, str] = WRITE_OPTIONS
) -> DataFrame:
    """Write ``rows`` to a Parquet folder, which must not already exist, and read them back."""
    rows.write.options(**options).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def write_with_metrics(rows: DataFrame, folder: str, **metrics: Column) -> WriteResult:
    """Call :func:`write_parquet`, collecting the row count and the aggregate ``metrics`` during the write."""
    return observe_write(
        rows, lambda observed_df: write_parquet(observed_df, folder), **metrics
    )


def observe_write(
    rows: DataFrame, write_fn: Callable[[DataFrame], DataFrame], **metrics: Column
) -> WriteResult:
    """Run ``write_fn(rows)`` and return its result with the row count and the aggregate ``metrics``.

    Metrics are collected in the write stage, where Spark counts each task once regardless of retries.
    """
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    written_df = write_fn(
        rows.observe(observation, F.count(F.lit(1)).alias("row_count"), *aggregates)
    )
    observed_metrics = observation.get
    return WriteResult(written_df, observed_metrics.pop("row_count"), observed_metrics)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).filter(F.lit(False))
