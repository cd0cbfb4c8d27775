"""Definitions of the tables maintained by the load jobs."""

from __future__ import annotations

from pyspark.sql.types import ArrayType

from stayledger.operators.quality import CHECK_RESULT_SCHEMA
from stayledger.schemas import (
    CHANGE_TIME_SCHEMA,
    DATE,
    ENRICHED_STAY_SCHEMA,
    ENTITIES,
    FILE_POSITION_SCHEMA,
    GUEST,
    TIMESTAMP_NTZ,
    LONG,
    ROOM,
    STAY,
    STAY_CHANGE_SCHEMA,
    STAY_VERSION_SCHEMA,
    TEXT,
    build_schema,
)
from stayledger.sources.warehouse import Table

# Source rows, typed but not cleaned.
STAGING = {
    GUEST: Table(
        "stg_guest_master",
        build_schema(FILE_POSITION_SCHEMA, GUEST.schema, load_timestamp=TIMESTAMP_NTZ),
    ),
    ROOM: Table(
        "stg_room_master",
        build_schema(FILE_POSITION_SCHEMA, ROOM.schema, load_timestamp=TIMESTAMP_NTZ),
    ),
    STAY: Table(
        "stg_checkin_checkout",
        build_schema(
            FILE_POSITION_SCHEMA,
            STAY.schema,
            CHANGE_TIME_SCHEMA,
            load_timestamp=TIMESTAMP_NTZ,
        ),
    ),
}

# CSV lines rejected during staging.
REJECTED_LINES = {
    entity: Table(
        f"rejected_{entity.name}_lines",
        build_schema(
            FILE_POSITION_SCHEMA,
            line_text=TEXT,
            reason=TEXT,
            load_timestamp=TIMESTAMP_NTZ,
        ),
    )
    for entity in ENTITIES
}

# Staged stay rows that failed validation and await replay, and the outcomes of the released rows.
QUARANTINE = Table(
    "quarantined_stays", build_schema(STAGING[STAY].schema, reasons=TEXT)
)
QUARANTINE_RELEASES = Table(
    "released_stays",
    build_schema(FILE_POSITION_SCHEMA, stay_id=LONG, released_on=DATE, outcome=TEXT),
)

# The final table: one enriched row per stay, with lineage to its source line.
GUEST_STAY = Table(
    "guest_stay",
    build_schema(
        ENRICHED_STAY_SCHEMA,
        build_schema(etl_load_timestamp=TIMESTAMP_NTZ, last_day=DATE),
        STAY_VERSION_SCHEMA,
    ),
    key=("stay_id",),
    sorted_by=("last_day",),
)

# One entry per new stay and per status or total change. Entries from streamed exports include their export date.
AUDIT_ENTRY_SCHEMA = build_schema(
    build_schema(
        audit_id=LONG, stay_id=LONG, changed_at=TIMESTAMP_NTZ, changed_by=TEXT
    ),
    STAY_CHANGE_SCHEMA,
)
AUDIT_LOG = Table(
    "guest_stay_audit",
    build_schema(AUDIT_ENTRY_SCHEMA, export_date=DATE),
    bucketed_by=("stay_id",),
)

# One row per successful run of the main load.
LOAD_RUNS = Table(
    "load_runs",
    build_schema(
        run_time=TIMESTAMP_NTZ,
        last_run=TIMESTAMP_NTZ,
        lines_in_rejected_files=LONG,
        lines_rejected=LONG,
        rows_read=LONG,
        rows_extracted=LONG,
        rows_dropped=LONG,
        rows_superseded=LONG,
        stays_upserted=LONG,
        audit_inserts=LONG,
        audit_updates=LONG,
        stored_stays=LONG,
        total_discrepancies=LONG,
        checks=ArrayType(CHECK_RESULT_SCHEMA),
    ),
)

ALL_TABLES = (
    *STAGING.values(),
    *REJECTED_LINES.values(),
    QUARANTINE,
    GUEST_STAY,
    AUDIT_LOG,
    LOAD_RUNS,
)

# Bookmark keys. Bookmarks are committed in the same transaction as the tables.
LAST_RUN_KEY = "last_run"
LAST_EXPORT_KEY = "last_export"
LAST_MASTER_EXPORT_KEY = "last_master_export"
LAST_FILE_ID_KEYS = {entity: f"last_file_id:{entity.name}" for entity in ENTITIES}
STAY_COUNT_KEY = "stored_stays"
