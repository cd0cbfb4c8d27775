"""Load reconciliation: the outcome of each input stay line, and the differences between two final tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.money import sum_or_zero
from stayledger.plans.tables import GUEST_STAY, QUARANTINE, REJECTED_LINES, STAGING
from stayledger.runtime.scratch import write_scratch
from stayledger.schemas import FILE_POSITION_SCHEMA, STAY
from stayledger.sources.csv_lines import REJECTED_FILE
from stayledger.sources.warehouse import Snapshot

log = logging.getLogger(__name__)

DIFF_TYPES = ("main_only", "bulk_only", "differs")


def line_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return one row per stay line ingested since the last full load, with its ``outcome``.

    The outcome is ``rejected_file``, ``rejected_line``, ``dropped`` (with ``reasons``), ``loaded`` if the row in the
    final table came from this line, or ``superseded`` otherwise.
    """
    join_keys = FILE_POSITION_SCHEMA.names
    staged = snapshot.read(STAGING[STAY])
    dropped = snapshot.read(QUARANTINE).select(*join_keys, "reasons").distinct()
    loaded = snapshot.read_for(GUEST_STAY, staged).select(
        *join_keys, F.lit("loaded").alias("outcome")
    )
    outcome = F.coalesce(
        F.when(F.col("reasons").isNotNull(), "dropped"), "outcome", F.lit("superseded")
    )
    classified = (
        staged.join(dropped, join_keys, "left")
        .join(loaded, join_keys, "left")
        .withColumn("outcome", outcome)
    )
    outcomes = classified.select(
        *join_keys,
        "outcome",
        "reasons",
        "stay_id",
        "guest_id",
        "room_id",
        "total_amount",
    )
    rejection = (
        F.when(F.col("reason") == REJECTED_FILE, REJECTED_FILE)
        .otherwise("rejected_line")
        .alias("outcome")
    )
    return outcomes.unionByName(
        snapshot.read(REJECTED_LINES[STAY]).select(*join_keys, rejection),
        allowMissingColumns=True,
    )


def compare_final_tables(main: Snapshot, bulk: Snapshot) -> DataFrame:
    """Return stays that exist in only one of two final tables or whose own columns differ. Neither table is modified.

    Guest details, room details and durations are ignored. Logs each table's row count and revenue, and the diff counts.
    """
    value_columns = [name for name in STAY.columns if name != STAY.key]
    sides = []
    for side, stays in {
        "main": main.read(GUEST_STAY),
        "bulk": bulk.read(GUEST_STAY),
    }.items():
        row_count, revenue = stays.agg(
            F.count("*"), sum_or_zero("total_amount")
        ).first()
        log.info(
            "the %s table has %d stays and a revenue of %s", side, row_count, revenue
        )
        sides.append(stays.select("stay_id", F.struct(*value_columns).alias(side)))
    main_row, bulk_row = F.col("main"), F.col("bulk")
    diff_columns = F.concat_ws(
        ",",
        *(
            F.when(~main_row[name].eqNullSafe(bulk_row[name]), name)
            for name in value_columns
        ),
    )
    conditions = (bulk_row.isNull(), main_row.isNull(), main_row != bulk_row)
    diffs = (
        sides[0]
        .join(sides[1], "stay_id", "full")
        .filter(~main_row.eqNullSafe(bulk_row))
        .select(
            "stay_id",
            F.coalesce(*map(F.when, conditions, DIFF_TYPES)).alias("finding"),
            F.when(main_row != bulk_row, diff_columns).alias("differing_columns"),
            main_row["total_amount"].alias("main_total_amount"),
            bulk_row["total_amount"].alias("bulk_total_amount"),
        )
    )
    result = write_scratch(
        diffs,
        **{
            diff_type: F.count_if(F.col("finding") == diff_type)
            for diff_type in DIFF_TYPES
        },
    )
    log.info(
        "stays per finding: %s",
        ", ".join(
            f"{diff_type} {count}" for diff_type, count in result.figures.items()
        ),
    )
    return result.rows
