"""Expose warehouse tables as SQL views and KPI records as table functions.

With ``header_names``, view columns follow the naming style of the CSV headers, such as ``TotalAmount``.
"""

from __future__ import annotations

import re

from stayledger.plans.publish import read_report_inputs
from stayledger.plans.tables import GUEST_STAY, STAGING
from stayledger.reports.daily import ARRIVAL_KPIS, IN_HOUSE_KPIS
from stayledger.runtime.files import Location
from stayledger.schemas import ROOM
from stayledger.sources.warehouse import Snapshot, Table


def publish_to_session(snapshot: Snapshot, header_names: bool = False) -> None:
    """Create session-scoped temporary views and functions."""
    for name in snapshot.tables:
        df = snapshot.read(name)
        df.toDF(
            *(_format_column_name(column, header_names) for column in df.columns)
        ).createOrReplaceTempView(name)
    for kpis in (IN_HOUSE_KPIS, ARRIVAL_KPIS):
        kpis.register(*read_report_inputs(snapshot))


def publish_to_catalog(
    snapshot: Snapshot, database: str, header_names: bool = False
) -> None:
    """Create persistent views and functions in ``database``, visible to every session that shares the catalog.

    They read the snapshot's files in place and do not depend on this library. Republish after each load.
    Spark resolves table functions only in the current database, so callers must ``USE`` it first.
    """
    spark = snapshot.spark
    for name in (database, f"{database}_folders"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
    for name, table in snapshot.tables.items():
        columns = ", ".join(
            _format_column_name(column, header_names) for column in table.schema.names
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{name} ({columns}) AS {_build_select_sql(snapshot, table, database)}"
        )
    stays_sql, rooms_sql = (
        f"({_build_select_sql(snapshot, table, database)})"
        for table in (GUEST_STAY, STAGING[ROOM])
    )
    for kpis in (IN_HOUSE_KPIS, ARRIVAL_KPIS):
        spark.sql(
            f"CREATE OR REPLACE FUNCTION {database}.{kpis.definition(stays_sql, rooms_sql)}"
        )


def _build_select_sql(snapshot: Snapshot, table: Table, database: str) -> str:
    """Build a SELECT for ``table``, registering a keyed table's folders as tables in ``<database>_folders``."""
    scans = []
    for folder in snapshot.folders.get(table.name, []):
        if table.key:
            scans.append(f"{database}_folders.{re.sub('[/-]', '_', folder['path'])}")
            table.buckets(folder["buckets"]).declare(
                snapshot.spark, scans[-1], snapshot.path_of(folder), table.schema
            )
        else:
            scans.append(
                f"parquet.`{Location(snapshot.spark, snapshot.path_of(folder)).absolute}`"
            )
    if not scans:
        null_columns = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in table.schema
        )
        return f"SELECT {', '.join(null_columns)} WHERE false"
    if table.key and len(scans) > 1:
        scans[0] += f" ANTI JOIN {scans[1]} USING ({', '.join(table.key)})"
    return " UNION ALL ".join(
        f"SELECT {', '.join(table.schema.names)} FROM {scan}" for scan in scans
    )


def _format_column_name(column: str, header_names: bool) -> str:
    """Optionally convert to header style (``stay_id`` to ``StayID``), except load timestamps, which no CSV contains."""
    if not header_names or column.endswith("load_timestamp"):
        return column
    return "".join(
        "ID" if word == "id" else word.capitalize() for word in column.split("_")
    )
