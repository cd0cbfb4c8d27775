"""Checkpointing for long-running jobs, so that completed steps are skipped on restart."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stayledger.runtime.files import Location
from stayledger.runtime.parquet import write_with_metrics
from stayledger.runtime.scratch import scratch_scope

log = logging.getLogger(__name__)


def run_with_checkpoint(
    spark: SparkSession, step_dir: str, source: str, step: Callable[[], DataFrame]
) -> DataFrame:
    """Read the output of ``step()`` from Parquet under ``step_dir``, computing it only if no earlier run completed.

    Each attempt writes to its own subdirectory, then commits its name and row count to the ``finished.json``
    manifest, so partial output from a failed attempt is never read. Raises ``ValueError`` if the checkpoint was
    built from a different ``source``. The step's intermediate tables are released as soon as its output is written.
    """
    manifest_path = Location(spark, f"{step_dir}/finished.json")
    if not manifest_path.exists():
        attempt_dir = f"rows-{uuid.uuid4().hex}"
        with scratch_scope():
            metrics = write_with_metrics(step(), f"{step_dir}/{attempt_dir}")
        manifest_path.publish_text(
            json.dumps(
                {"source": source, "folder": attempt_dir, "rows": metrics.row_count}
            )
        )
    manifest = json.loads(manifest_path.read_text())
    if manifest["source"] != source:
        raise ValueError(
            f"{step_dir} holds rows made from {manifest['source']}, not from {source}"
        )
    log.info("%s holds %d rows", step_dir, manifest["rows"])
    return spark.read.parquet(f"{step_dir}/{manifest['folder']}")
