"""The main load: stage, validate, quarantine invalid stays, enrich, upsert and audit in a single transaction."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime, time
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stayledger.operators.changes import filter_stale_updates
from stayledger.operators.cleaning import (
    filter_valid_rows,
    with_missing_flags,
    get_rejected_rows,
)
from stayledger.operators.enrich import build_final_rows
from stayledger.operators.quality import compute_quality_metrics, has_billing_mismatch
from stayledger.plans.audit_log import audit_upsert
from stayledger.plans.staging import (
    Feed,
    StagingResult,
    apply_incremental_filter,
    stage_all,
)
from stayledger.plans.tables import (
    ALL_TABLES,
    GUEST_STAY,
    LAST_RUN_KEY,
    LOAD_RUNS,
    QUARANTINE,
    STAGING,
    STAY_COUNT_KEY,
)
from stayledger.runtime.scratch import scratch_scope
from stayledger.runtime.session import run_concurrently
from stayledger.schemas import GUEST, ROOM, STAY, Entity
from stayledger.sources.warehouse import Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)

# Step names passed to the ``on_step`` callback as each step completes.
STAGED = "staged"
UPSERTED = "upserted"
AUDITED = "audited"


@dataclass(frozen=True)
class LoadOptions:
    """Options that override the default load behavior.

    With ``take_late_rows``, an incremental load also includes rows that are undated or not dated after the last
    run, unless the stored stay is newer. The run fails if the fraction of invalid stay rows exceeds ``max_dropped``
    or, with ``require_readable``, if a master has no rows or every stay line is rejected. ``on_step`` is called
    after each step and may raise to abort the load.
    """

    take_late_rows: bool = False
    max_dropped: float = 1.0
    require_readable: bool = False
    on_step: Callable[[str], None] = log.debug


DEFAULT_LOAD_OPTIONS = LoadOptions()


@dataclass(frozen=True)
class LoadSummary:
    """Stay line counts, row counts and check results for one run; also stored as a row in ``load_runs``."""

    run_time: datetime
    last_run: datetime | None
    lines_in_rejected_files: int
    lines_rejected: int
    rows_read: int
    rows_extracted: int
    rows_dropped: int
    rows_superseded: int
    stays_upserted: int
    audit_inserts: int
    audit_updates: int
    stored_stays: int
    total_discrepancies: int
    checks: list[dict[str, Any]]

    def to_json(self) -> str:
        """Serialize the summary as a JSON object."""
        return json.dumps(asdict(self), default=lambda timestamp: timestamp.isoformat())


def run_load(
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    run_time: datetime,
    last_run: datetime | date | None = None,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> LoadSummary:
    """Load ``feeds`` in full or, if ``last_run`` is given, only the stays changed after that time or date.

    ``feeds`` must include stays; an omitted master keeps its staged rows. A failed run commits nothing,
    so it is safe to retry.
    """
    if last_run and not isinstance(last_run, datetime):
        last_run = datetime.combine(last_run, time.max)
    try:
        with warehouse.transaction() as transaction:
            return apply_load(transaction, feeds, run_time, last_run, options)
    except Exception as error:
        log.error("the load of %s failed and published nothing: %s", run_time, error)
        raise


@scratch_scope()
def apply_load(
    transaction: Transaction,
    feeds: Sequence[Feed],
    run_time: datetime,
    last_run: datetime | None,
    options: LoadOptions,
) -> LoadSummary:
    """Run the steps of :func:`run_load` in a caller-managed transaction."""
    cutoff = None if options.take_late_rows else last_run
    transaction.create(*ALL_TABLES)
    staged = stage_all(
        transaction,
        apply_incremental_filter(feeds, cutoff),
        run_time,
        append_stays=last_run is not None,
    )
    if options.require_readable:
        _require_readable(staged)
    extracted = staged[STAY]
    write_quarantine = transaction.append if last_run else transaction.replace
    options.on_step(STAGED)

    guests = transaction.read(STAGING[GUEST])
    rooms = transaction.read(STAGING[ROOM])
    existing_stays = transaction.read_for(GUEST_STAY, extracted.rows)
    buckets = transaction.buckets_for(GUEST_STAY, extracted.rows)
    flagged = with_missing_flags(extracted.rows, guests, rooms)
    valid_stays = filter_valid_rows(flagged)
    if options.take_late_rows:
        valid_stays = filter_stale_updates(valid_stays, existing_stays, buckets)
    batch = build_final_rows(
        valid_stays, guests, rooms, run_time, origin=extracted.rows, buckets=buckets
    )
    upsert_result, quality, _ = run_concurrently(
        transaction.spark,
        lambda: transaction.upsert(
            GUEST_STAY, batch, misbilled=F.count_if(has_billing_mismatch())
        ),
        lambda: run_quality_checks(flagged),
        lambda: write_quarantine(QUARANTINE, get_rejected_rows(flagged)),
    )
    if quality.faulty_rows > options.max_dropped * extracted.row_count:
        raise ValueError(
            f"{quality.faulty_rows} of {extracted.row_count} stay rows are faulty"
        )
    options.on_step(UPSERTED)

    audit_result = audit_upsert(
        transaction, existing_stays, upsert_result.rows, run_time
    )
    options.on_step(AUDITED)

    insert_count = audit_result.figures["inserts"]
    summary = LoadSummary(
        run_time=run_time,
        last_run=last_run,
        lines_in_rejected_files=extracted.lines_in_rejected_files,
        lines_rejected=extracted.lines_rejected,
        rows_read=extracted.rows_read,
        rows_extracted=extracted.row_count,
        rows_dropped=quality.faulty_rows,
        rows_superseded=extracted.row_count
        - quality.faulty_rows
        - upsert_result.row_count,
        stays_upserted=upsert_result.row_count,
        audit_inserts=insert_count,
        audit_updates=audit_result.row_count - insert_count,
        stored_stays=transaction.bookmarks[STAY_COUNT_KEY],
        total_discrepancies=upsert_result.figures["misbilled"],
        checks=[check.asDict() for check in quality.checks],
    )
    _record_load_run(transaction, summary)
    return summary


def get_last_run_time(snapshot: Snapshot) -> datetime | None:
    """Return the run time of the last successful load, or None if there has not been one."""
    bookmark = snapshot.bookmarks.get(LAST_RUN_KEY)
    return datetime.fromisoformat(bookmark) if bookmark else None


def run_quality_checks(flagged: DataFrame) -> Row:
    """Run and log the six checks. Returns the row from :func:`~stayledger.operators.quality.compute_quality_metrics`."""
    quality = compute_quality_metrics(flagged).first()
    for check in quality.checks:
        log.log(
            logging.INFO if check.passed else logging.WARNING,
            "%s: %d rows",
            check.check_name,
            check.issue_count,
        )
    return quality


def _require_readable(staged: Mapping[Entity, StagingResult]) -> None:
    """Raise on an unreadable feed, since continuing would drop every stay and still advance the last-run bookmark."""
    for entity, result in staged.items():
        rejected_count = result.lines_in_rejected_files + result.lines_rejected
        if not result.rows_read and (rejected_count or entity is not STAY):
            raise ValueError(
                f"no {entity.name} row could be read; {rejected_count} lines were rejected"
            )


def _record_load_run(transaction: Transaction, summary: LoadSummary) -> None:
    run = F.from_json(F.lit(summary.to_json()), LOAD_RUNS.schema).alias("run")
    transaction.append(
        LOAD_RUNS,
        transaction.spark.range(1, numPartitions=1).select(run).select("run.*"),
    )
    transaction.bookmarks[LAST_RUN_KEY] = summary.run_time.isoformat()
    log.info(
        "rejected %(lines_rejected)d stay lines and %(lines_in_rejected_files)d more with their files; "
        "read %(rows_read)d rows, extracted %(rows_extracted)d, dropped %(rows_dropped)d, "
        "superseded %(rows_superseded)d, upserted %(stays_upserted)d stays; %(stored_stays)d are stored",
        asdict(summary),
    )
    if summary.total_discrepancies:
        log.warning(
            "%d totals differ from the recomputed ones and are kept as billed",
            summary.total_discrepancies,
        )
