"""Load a backlog of nightly exports."""

from __future__ import annotations

import logging
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.clock import date_literal
from stayledger.plans.load import (
    DEFAULT_LOAD_OPTIONS,
    LoadOptions,
    LoadSummary,
    apply_load,
    get_last_run_time,
)
from stayledger.plans.staging import Feed
from stayledger.plans.tables import LAST_EXPORT_KEY
from stayledger.schemas import STAY
from stayledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# A nightly export reflects the source data as of the end of its export date.
EXPORT_TIME = time(23, 59, 59)


def catch_up(
    warehouse: Warehouse,
    updates: DataFrame,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
    skip_covered: bool = True,
) -> list[LoadSummary]:
    """Run one incremental load per pending ``export_date``, using the staged master tables.

    Exports taken before the last run are already covered by it and would overwrite newer records with stale ones, so
    they are skipped unless ``skip_covered`` is false. Each run commits its tables atomically with the bookmarks for
    the next run, so a restart after a failure resumes from the failed export.
    """
    snapshot, summaries = warehouse.snapshot(), []
    if (last_run_time := get_last_run_time(snapshot)) is None:
        raise ValueError(f"{warehouse.root} needs a full load before it can catch up")
    for export_date in list_export_dates(
        updates, after=snapshot.bookmarks.get(LAST_EXPORT_KEY)
    ):
        run_time = datetime.combine(export_date, EXPORT_TIME)
        if skip_covered and run_time <= last_run_time:
            log.info(
                "skipped the export of %s, which the load of %s covers",
                export_date,
                last_run_time,
            )
            continue
        feed = Feed.from_records(
            STAY, updates.filter(F.col("export_date") == date_literal(export_date))
        )
        with warehouse.transaction() as transaction:
            summaries.append(
                apply_load(
                    transaction,
                    [feed],
                    run_time,
                    get_last_run_time(transaction),
                    options,
                )
            )
            transaction.bookmarks[LAST_EXPORT_KEY] = export_date.isoformat()
    return summaries


def list_export_dates(updates: DataFrame, after: str | None) -> list[date]:
    """Return the sorted distinct export dates, limited to those later than the ISO date ``after`` if given."""
    export_dates = updates.select("export_date")
    if after:
        export_dates = export_dates.filter(
            F.col("export_date") > date_literal(date.fromisoformat(after))
        )
    return sorted(row.export_date for row in export_dates.distinct().collect())
