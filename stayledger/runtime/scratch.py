"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from stayledger.runtime.files import Location, TemporaryFolder
from stayledger.runtime.parquet import (
    WRITE_OPTIONS,
    WriteResult,
    write_with_metrics,
    write_parquet,
)
from stayledger.runtime.sizes import fits_broadcast, is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder under the cluster's checkpoint directory.

    It is deleted when the enclosing :func:`scratch_scope` exits, or at application exit if there is no scope.
    """
    folder = TemporaryFolder(spark, _get_scratch_root(spark), purpose)
    if scope := _scope.get():
        scope.callback(folder.remove)
    return str(folder)


def create_application_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Create a shared scratch file that is kept until application exit, so executors added later can read it."""
    file = Location(
        spark, f"{TemporaryFolder(spark, _get_scratch_root(spark), 'file')}/{name}"
    )
    file.write_bytes(content)
    return file.absolute


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the ``with`` block on exit, so they do not accumulate in long runs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def write_scratch(rows: DataFrame, **metrics: Column) -> WriteResult:
    """Write ``rows`` to a scratch folder using :func:`~stayledger.runtime.parquet.write_with_metrics`."""
    return write_with_metrics(rows, _create_step_folder(rows.sparkSession), **metrics)


def materialize(
    rows: DataFrame, options: Mapping[str, str] = WRITE_OPTIONS
) -> DataFrame:
    """Compute ``rows`` once into scratch storage, truncating lineage and giving the optimizer an accurate size."""
    return write_parquet(rows, _create_step_folder(rows.sparkSession), options)


def materialize_for_size_estimate(summary: DataFrame) -> DataFrame:
    """Materialize a summary of a large table for an accurate size estimate, unless it can already be broadcast.

    Spark estimates a filtered or aggregated table to be about as large as its input. Writing it out exposes its
    actual size, so Spark can broadcast it if it is small enough.
    """
    return summary if fits_broadcast(summary) else materialize(summary)


def _create_step_folder(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'step')}/rows"


def _get_scratch_root(spark: SparkSession) -> str:
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()
