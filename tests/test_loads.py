"""Tests for the batch jobs, using a small hotel dataset with hand-calculated expected values."""

from __future__ import annotations

import json
import logging
from datetime import date, datetime

import pytest

from stayledger.plans import (
    catch_up,
    csv_jobs,
    load,
    masters,
    outcomes,
    publish,
    reload,
    replay,
    sql_access,
)
from stayledger.plans.tables import (
    AUDIT_LOG,
    GUEST_STAY,
    LOAD_RUNS,
    QUARANTINE,
    REJECTED_LINES,
    STAGING,
)
from stayledger.schemas import GUEST, ROOM, STAY, STAY_CHANGE_SCHEMA
from stayledger.sources.exports import STAY_UPDATE_SCHEMA, get_update_schema
from stayledger.sources.warehouse import Warehouse
from tests import hotel
from tests.hotel import NEXT_RUN_TIME, RUN_DATE, RUN_TIME, stay, values

FIRST_RUN_AUDIT_ENTRIES = [
    (1, "INSERT", None, "CheckedOut", None, 201),
    (2, "INSERT", None, "CheckedIn", None, 200),
    (3, "INSERT", None, "CheckedOut", None, 450),
    (4, "INSERT", None, "Cancelled", None, 200),
    (8, "INSERT", None, "CheckedOut", None, 70),
]
NEXT_RUN_AUDIT_ENTRIES = [
    (2, "UPDATE", "CheckedIn", "CheckedOut", 200, 200),
    (11, "INSERT", None, "CheckedIn", None, 100),
]


def audit_entries(warehouse: Warehouse) -> list[tuple]:
    audit_df = warehouse.read(AUDIT_LOG).orderBy("changed_at", "stay_id")
    return values(audit_df, "stay_id", *STAY_CHANGE_SCHEMA.names)


def stored(warehouse: Warehouse, *columns: str) -> list[tuple]:
    return values(warehouse.read(GUEST_STAY).orderBy("stay_id"), *columns)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> tuple[Warehouse, csv_jobs.CsvLoadSummary]:
    """Run the main job and return its warehouse and load summary, for read-only tests."""
    base_dir = tmp_path_factory.mktemp("loaded")
    csv_input = hotel.write_csv_input(base_dir / "input", hotel.STAYS)
    (base_dir / "input" / "stays" / "2.csv").write_text("not,a,header\n1,2,3\n")
    warehouse = Warehouse(spark, base_dir / "warehouse")
    return warehouse, csv_jobs.load_from_csv(
        spark, csv_input, warehouse.root, RUN_TIME, list_lines=True
    )


def test_main_job_counts_read_dropped_and_stored_rows(loaded):
    warehouse, summary = loaded
    assert (summary.rows_read, summary.rows_dropped, summary.stays_upserted) == (
        11,
        5,
        5,
    )
    assert [check["issue_count"] for check in summary.checks] == [1, 1, 1, 1, 1, 2]
    assert summary.total_discrepancies == 1
    assert values(warehouse.read(LOAD_RUNS), "run_time", "stored_stays") == [
        (RUN_TIME, 5)
    ]
    assert values(warehouse.read(REJECTED_LINES[STAY])) == [
        (2, 2, "1,2,3", "rejected_file", RUN_TIME)
    ]
    assert [warehouse.read(table).count() for table in STAGING.values()] == [5, 4, 11]


def test_main_job_reports_every_line_outcome_and_unknown_ids(spark, loaded):
    warehouse, summary = loaded
    reasons = [
        "missing_guest",
        "missing_room",
        "null_checkin",
        "negative_total",
        "null_total",
    ]
    assert sorted(values(warehouse.read(QUARANTINE), "line_no", "reasons")) == list(
        enumerate(reasons, start=8)
    )
    unknown_ids_df = spark.read.parquet(f"{summary.reports}/unknown_ids")
    assert sorted(values(unknown_ids_df)) == [
        ("guest_id", 5, 1, 1),
        ("room_id", 199, 1, 1),
    ]
    assert dict(
        spark.read.parquet(f"{summary.reports}/line_outcomes")
        .groupBy("outcome")
        .count()
        .collect()
    ) == {
        "rejected_file": summary.lines_in_rejected_files,
        "dropped": summary.rows_dropped,
        "superseded": summary.rows_superseded,
        "loaded": summary.stays_upserted,
    }
    assert (summary.lines_rejected, summary.kpis["total_revenue"]) == (0, 400)


def test_main_job_enriches_and_audits_clean_stays(loaded):
    warehouse, _ = loaded
    assert stored(
        warehouse,
        "stay_id",
        "guest_full_name",
        "room_type",
        "amenities",
        "stay_duration_days",
    ) == [
        (1, "Asha Rao", "Deluxe", 'WiFi, 40" TV', 1.88),
        (2, "Ben Cole", "Suite", "", 0.13),
        (3, "Unknown", "Unknown", "", 8),
        (4, "Eve Two", "Deluxe", 'WiFi, 40" TV', 2),
        (8, "Ben Cole", "Suite", "", -0.17),
    ]
    assert audit_entries(warehouse) == FIRST_RUN_AUDIT_ENTRIES


@pytest.mark.parametrize(
    ("name", "rows"),
    {
        "daily_kpis_arrivals": [(4, 3, 75, 400, 2, 133.33)],
        "daily_summary_arrivals": [(4, 2, 50, 400, 200)],
        "room_type_performance_clean": [
            ("Unknown", 1, 1, 450, 50),
            ("Deluxe", 2, 1, 401, 100),
            ("Suite", 2, 1, 270, 135),
        ],
        "stay_duration_summary_clean": [(3, 0.13, 8, 13)],
        "high_value_guests_clean": [
            (3, "Unknown", 450, 1, 450),
            (2, "Ben Cole", 270, 2, 135),
            (1, "Asha Rao", 201, 1, 201),
            (4, "Eve Two", 200, 1, 200),
        ],
    }.items(),
)
def test_main_job_writes_reports(spark, loaded, name, rows):
    report_df = spark.read.parquet(f"{loaded[1].reports}/{name}")
    assert values(report_df.drop("record")) == rows


def test_publish_to_session_exposes_tables_and_kpi_functions(spark, loaded):
    sql_access.publish_to_session(loaded[0].snapshot())
    assert values(spark.sql("SELECT * FROM daily_kpis('2026-05-28')")) == [
        (4, 3, 75, 851, 3, 2, 283.67)
    ]
    assert values(spark.sql("SELECT * FROM daily_kpis(DATE '2026-05-27')")) == [
        (4, 2, 50, 651, 2, 0, 325.5)
    ]
    assert values(
        spark.sql("SELECT * FROM daily_kpis_arrivals(DATE '2020-01-01')")
    ) == [(4, 0, 0, 0, 0, 0)]
    assert values(spark.sql("SELECT sum(total_amount) FROM guest_stay")) == [(1_121,)]

    sql_access.publish_to_session(loaded[0].snapshot(), header_names=True)
    statement = "SELECT GuestFullName, ETL_LOAD_TIMESTAMP FROM GUEST_STAY JOIN GUEST_STAY_AUDIT USING (StayID)"
    assert values(spark.sql(f"{statement} WHERE NewTotalAmount = 70")) == [
        ("Ben Cole", RUN_TIME)
    ]


def test_publish_to_catalog_is_visible_to_other_sessions(spark, warehouse):
    for rows in (
        hotel.STAYS,
        hotel.NEXT_RUN_STAYS,
        [stay(2, total=1), stay(4, total=2)],
    ):
        load.run_load(warehouse, hotel.create_feeds(spark, rows), RUN_TIME)
    sql_access.publish_to_catalog(warehouse.snapshot(), "hotel")
    other_session = spark.newSession()
    for name in warehouse.snapshot().tables:
        published = other_session.table(f"hotel.{name}").collect()
        expected = warehouse.read(name).collect()
        assert sorted(published, key=str) == sorted(expected, key=str)
    other_session.sql("USE hotel")
    assert values(other_session.sql("SELECT * FROM daily_kpis(DATE '2026-05-28')")) == [
        (4, 2, 50, 654, 4, 2, 327)
    ]


def test_rerun_overwrites_only_reports_for_its_date(spark, loaded, warehouse, tmp_path):
    reports_dir = str(tmp_path / "reports")
    other_day = date(2026, 5, 27)
    for day in (RUN_DATE, other_day):
        publish.export_report_pack(warehouse, day, reports_dir)
    assert sorted(
        values(publish.export_report_pack(loaded[0], RUN_DATE, reports_dir))
    ) == [
        ("booking_source", 3, 1_121),
        ("daily_summary", 1, 851),
        ("payment_mode", 3, 1_121),
        ("room_type", 3, 1_121),
        ("stay_duration", 1, None),
        ("top_guests", 4, 1_121),
    ]
    summaries = [
        spark.read.parquet(f"{reports_dir}/{day}/daily_summary_in_house")
        for day in (RUN_DATE, other_day)
    ]
    assert [values(summary) for summary in summaries] == [
        [(4, 3, 75, 851, 283.67)],
        [(0, 0, None, 0, None)],
    ]


def test_incremental_load_is_atomic_and_idempotent(spark, warehouse):
    load.run_load(warehouse, hotel.create_feeds(spark, hotel.STAYS), RUN_TIME)
    before = stored(warehouse)
    nightly_feeds = hotel.create_feeds(spark, hotel.NEXT_RUN_STAYS)

    for last_step in (load.STAGED, load.UPSERTED, load.AUDITED):

        def interrupt_after_step(step: str, last_step: str = last_step) -> None:
            if step == last_step:
                raise InterruptedError

        with pytest.raises(InterruptedError):
            load.run_load(
                warehouse,
                nightly_feeds,
                NEXT_RUN_TIME,
                RUN_DATE,
                load.LoadOptions(on_step=interrupt_after_step),
            )
        assert (stored(warehouse), audit_entries(warehouse)) == (
            before,
            FIRST_RUN_AUDIT_ENTRIES,
        )

    reopened_warehouse = Warehouse(spark, warehouse.root)
    summary = load.run_load(
        reopened_warehouse,
        nightly_feeds,
        NEXT_RUN_TIME,
        load.get_last_run_time(reopened_warehouse.snapshot()),
    )
    assert (
        summary.rows_read,
        summary.rows_extracted,
        summary.audit_updates,
        summary.stored_stays,
    ) == (4, 3, 1, 6)
    assert [warehouse.read(STAGING[entity]).count() for entity in (GUEST, STAY)] == [
        5,
        14,
    ]
    assert stored(
        warehouse, "stay_id", "payment_mode", "total_amount", "etl_load_timestamp"
    )[2:5] == [
        (3, "Cash", 450, NEXT_RUN_TIME),
        (4, "UPI", 200, RUN_TIME),
        (8, "Cash", 70, RUN_TIME),
    ]

    after = stored(warehouse)
    load.run_load(warehouse, nightly_feeds, NEXT_RUN_TIME, RUN_DATE)
    assert (stored(warehouse), audit_entries(warehouse)) == (
        after,
        FIRST_RUN_AUDIT_ENTRIES + NEXT_RUN_AUDIT_ENTRIES,
    )


def test_load_exceeding_drop_threshold_commits_nothing(spark, warehouse):
    with pytest.raises(ValueError, match="5 of 11"):
        load.run_load(
            warehouse,
            hotel.create_feeds(spark, hotel.STAYS),
            RUN_TIME,
            options=load.LoadOptions(max_dropped=0.4),
        )
    assert warehouse.latest_version() == 0


def test_catch_up_resumes_from_failed_export_and_skips_loaded_exports(
    spark, warehouse, monkeypatch
):
    export_dates = [date(2026, 5, 29), date(2026, 5, 31)]
    rows = [
        {
            **stay(11, total=export_date.day, updated=f"05-{export_date.day}"),
            "export_date": export_date,
        }
        for export_date in export_dates
    ]
    updates_df = hotel.create_df(
        spark, STAY_UPDATE_SCHEMA, hotel.add_record_numbers(rows)
    )
    with pytest.raises(ValueError, match="full load"):
        catch_up.catch_up(warehouse, updates_df)
    load.run_load(warehouse, hotel.create_feeds(spark, hotel.STAYS), RUN_TIME)

    def fail_on_second_export(*args):
        summary = load.apply_load(*args)
        if summary.run_time.date() == export_dates[1]:
            raise InterruptedError
        return summary

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(catch_up, "apply_load", fail_on_second_export)
        catch_up.catch_up(warehouse, updates_df)
    assert load.get_last_run_time(warehouse.snapshot()).date() == export_dates[0]
    assert [
        summary.last_run.date() for summary in catch_up.catch_up(warehouse, updates_df)
    ] == export_dates[:1]
    assert catch_up.catch_up(warehouse, updates_df) == []
    assert [entry[-2:] for entry in audit_entries(warehouse)[5:]] == [
        (None, 29),
        (29, 31),
    ]


def test_catch_up_after_newer_full_load_leaves_stays_unchanged(spark, warehouse):
    load.run_load(
        warehouse,
        hotel.create_feeds(spark, [stay(1, total=999, updated="06-02")]),
        datetime(2026, 6, 3),
    )
    rows = [
        {**stay(1, total=day, updated=f"05-{day}"), "export_date": date(2026, 5, day)}
        for day in (29, 30)
    ]
    assert (
        catch_up.catch_up(
            warehouse,
            hotel.create_df(spark, STAY_UPDATE_SCHEMA, hotel.add_record_numbers(rows)),
        )
        == []
    )
    assert (
        stored(warehouse, "total_amount"),
        load.get_last_run_time(warehouse.snapshot()).day,
    ) == ([(999,)], 3)


def create_master_updates(
    spark, guests_by_day: dict[int, dict], rooms_by_day: dict[int, dict]
) -> masters.MasterUpdates:
    """Build guest and room master updates from records keyed by their export day in May 2026."""

    def create_updates_df(entity, records_by_day: dict[int, dict]):
        rows = [
            {**record, "export_date": date(2026, 5, day)}
            for day, record in records_by_day.items()
        ]
        return hotel.create_df(
            spark, get_update_schema(entity), hotel.add_record_numbers(rows)
        )

    return {
        GUEST: create_updates_df(GUEST, guests_by_day),
        ROOM: create_updates_df(ROOM, rooms_by_day),
    }


def test_replay_releases_quarantined_rows_as_ids_arrive_and_preserves_newer_versions(
    spark, warehouse
):
    rows = [
        stay(1),
        stay(1, 5, total=1, updated="05-27"),
        stay(2, updated="05-27"),
        stay(2, 5, total=2),
    ]
    load.run_load(
        warehouse,
        hotel.create_feeds(spark, [*rows, stay(3, 5, 199), stay(4, 5, total=-4)]),
        RUN_TIME,
    )
    late_arriving_guest = {"guest_id": 5, "first_name": "Lee", "last_name": "Late"}
    updates = create_master_updates(
        spark, {29: late_arriving_guest}, {30: {"room_id": 199}}
    )
    assert [summary[1:] for summary in replay.replay_exports(warehouse, updates)] == [
        (2, 2),
        (1, 1),
    ]
    quarantined_df = replay.get_quarantine_outcomes(warehouse.snapshot()).orderBy(
        "stay_id"
    )
    replay_outcomes = values(quarantined_df, "outcome", "stored_total_amount")
    assert replay_outcomes == [
        ("superseded", 100),
        ("replaced", 2),
        ("inserted", 100),
        ("held", None),
    ]
    assert values(warehouse.read(QUARANTINE), "reasons") == [("negative_total",)]
    assert stored(warehouse, "guest_full_name") == [
        ("Asha Rao",),
        ("Lee Late",),
        ("Lee Late",),
    ]

    before = stored(warehouse), audit_entries(warehouse)
    assert [entry[:2] for entry in before[1][2:]] == [(2, "UPDATE"), (3, "INSERT")]
    with warehouse.transaction() as transaction:
        assert replay.replay_quarantine(transaction, datetime(2026, 6, 1))[1:] == (0, 1)
    assert replay.replay_exports(warehouse, updates) == []
    assert (stored(warehouse), audit_entries(warehouse)) == before


def test_refresh_timestamps_only_changed_stays_and_is_idempotent(spark, warehouse):
    load.run_load(warehouse, hotel.create_feeds(spark, hotel.STAYS), RUN_TIME)
    durations = stored(warehouse, "stay_duration_hours")
    updates = create_master_updates(
        spark,
        {29: hotel.GUESTS[0], 30: {"guest_id": 2, "city": "Aton"}},
        {29: hotel.ROOMS[2]},
    )
    assert masters.refresh_stays(warehouse, updates, NEXT_RUN_TIME) == 2
    assert masters.refresh_stays(warehouse, updates, datetime(2026, 6, 1)) == 0
    refreshed_df = (
        warehouse.read(GUEST_STAY)
        .filter("etl_load_timestamp >= '2026-05-29'")
        .orderBy("stay_id")
    )
    assert values(refreshed_df, "stay_id", "guest_full_name", "city", "country") == [
        (stay_id, "Unknown", "Aton", None) for stay_id in (2, 8)
    ]
    assert (stored(warehouse, "stay_duration_hours"), audit_entries(warehouse)) == (
        durations,
        FIRST_RUN_AUDIT_ENTRIES,
    )
    assert values(warehouse.read(STAGING[GUEST]).filter("guest_id = 2"), "city") == [
        ("Aton",)
    ]


def test_compare_final_tables_uses_only_stay_columns(spark, loaded, warehouse, caplog):
    caplog.set_level(logging.INFO, "stayledger")
    changed_stay = {**hotel.CLEAN_STAYS[2], "payment_mode": None, "room_id": 101}
    reload.merge_feeds(
        warehouse,
        hotel.create_feeds(spark, [changed_stay, *hotel.CLEAN_STAYS[3:], stay(20)]),
        NEXT_RUN_TIME,
    )
    assert sorted(
        values(
            outcomes.compare_final_tables(loaded[0].snapshot(), warehouse.snapshot())
        )
    ) == [
        (1, "main_only", None, 201, None),
        (2, "differs", "room_id,payment_mode", 200, 200),
        (20, "bulk_only", None, None, 100),
    ]
    assert (
        "5 stays and a revenue of 1121.00" in caplog.text
        and "main_only 1, bulk_only 1, differs 1" in caplog.text
    )


def test_bulk_job_runs_stage_by_stage_and_keeps_invalid_stays(
    spark, warehouse, tmp_path
):
    csv_input = hotel.write_csv_input(tmp_path / "input", hotel.STAYS)
    row_counts = []
    for stage in csv_jobs.RELOAD_STAGES:
        csv_jobs.reload_from_csv(spark, csv_input, warehouse.root, RUN_TIME, [stage])
        row_counts.append(
            [
                warehouse.read(table).count()
                for table in (STAGING[STAY], GUEST_STAY, AUDIT_LOG)
            ]
        )
    assert row_counts == [
        [11, 0, 0],
        [11, 0, 0],
        [11, 10, 0],
        [11, 10, 10],
        [11, 10, 10],
    ]
    assert reload.backfill_audit(warehouse, NEXT_RUN_TIME).row_count == 0
    kpis = spark.read.parquet(
        f"{csv_jobs.get_reports_folder(warehouse.root)}/{RUN_DATE}/daily_kpis"
    ).first()
    assert json.loads(kpis.record)["avg_revenue_per_room"] == 283.67
    with pytest.raises(ValueError, match="unknown stages"):
        csv_jobs.reload_from_csv(spark, csv_input, warehouse.root, RUN_TIME, ["vacuum"])


def test_reconcile_audit_logs_merged_changes_once(spark, warehouse):
    reload.merge_feeds(warehouse, hotel.create_feeds(spark, hotel.STAYS), RUN_TIME)
    reload.merge_feeds(
        warehouse, hotel.create_feeds(spark, hotel.NEXT_RUN_STAYS), NEXT_RUN_TIME
    )
    new_entries_df = reload.reconcile_audit(warehouse, NEXT_RUN_TIME).rows
    assert sorted(
        values(new_entries_df, "stay_id", "old_total_amount", "new_total_amount")
    ) == [(2, 200, 200), (8, 70, 75)]
    assert reload.reconcile_audit(warehouse, NEXT_RUN_TIME).row_count == 0
