"""End-to-end CLI tests, from CSV files and exports to printed output."""

from __future__ import annotations

import json

import pytest

from stayledger.cli import main
from stayledger.plans.tables import AUDIT_LOG, GUEST_STAY
from tests import awkward, hotel


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args: object) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def exports(tmp_path) -> str:
    stay_updates = [
        {**row, "export_date": hotel.NEXT_RUN_TIME.date()}
        for row in hotel.NEXT_RUN_STAYS
    ]
    tables = {
        "guest_master": hotel.GUESTS,
        "room_master": hotel.ROOMS,
        "stay_records": hotel.STAYS,
    }
    tables["guest_updates"] = [
        {**row, "export_date": hotel.NEXT_RUN_TIME.date()} for row in hotel.GUESTS
    ]
    numbered = {
        name: hotel.add_record_numbers(rows)
        for name, rows in {**tables, "stay_updates": stay_updates}.items()
    }
    return awkward.write_exports(tmp_path / "exports", numbered)


def test_maintenance_and_reporting_commands_after_two_loads(
    spark, run, warehouse, tmp_path
):
    for rows, run_time, expected in (
        (hotel.STAYS, hotel.RUN_TIME, 11),
        (hotel.NEXT_RUN_STAYS, hotel.NEXT_RUN_TIME, 3),
    ):
        input_dir = hotel.write_csv_input(tmp_path / str(run_time.date()), rows)
        summary = json.loads(
            run(
                "load",
                input_dir,
                warehouse.root,
                "--incremental",
                "--run-time",
                run_time,
            )
        )
        assert summary["rows_extracted"] == expected

    run("compact", warehouse.root)
    assert len(warehouse.snapshot().folders[GUEST_STAY.name]) == 1
    assert run("unused", warehouse.root).count("/guest_stay/") == 2
    daily_kpis = run(
        "kpis", warehouse.root, "--date", "2026-05-27", "--until", "2026-05-29"
    ).splitlines()
    assert [json.loads(line)["rooms_occupied"] for line in daily_kpis] == [2, 3, 2]
    assert (
        json.loads(run("kpis", warehouse.root, "--date", "2026-05-28", "--arrivals"))[
            "total_revenue"
        ]
        == 400
    )
    assert "1221.00" in run("reports", warehouse.root, "--date", "2026-05-28")
    revenue_query = "SELECT sum(TotalAmount) FROM GUEST_STAY"
    assert "1121.00" in run(
        "sql", warehouse.root, revenue_query, "--header-names", "--version", 1
    )
    for _ in range(2):
        run("publish", warehouse.root, "desk", "--header-names")
    assert spark.sql("SELECT sum(TotalAmount) FROM desk.guest_stay").first()[0] == 1_221


def test_reload_runs_selected_stages_and_reconcile_backfills_audit_log(
    run, warehouse, tmp_path
):
    input_dir = hotel.write_csv_input(tmp_path / "input", hotel.STAYS)
    summary = json.loads(
        run("reload", input_dir, warehouse.root, "--stages", "stage", "merge")
    )
    assert (list(summary["staged_rows"].values()), summary["stored_stays"]) == (
        [5, 4, 11],
        10,
    )
    assert warehouse.read(AUDIT_LOG).count() == 0
    run("reconcile", warehouse.root)
    assert warehouse.read(AUDIT_LOG).count() == 10


def test_catch_up_starts_with_full_export(run, warehouse, exports):
    with pytest.raises(SystemExit, match="--taken-at"):
        run("catch-up", exports, warehouse.root)
    runs = run(
        "catch-up",
        exports,
        warehouse.root,
        "--taken-at",
        hotel.RUN_TIME,
        "--take-late-rows",
    ).splitlines()
    assert [
        (result["stored_stays"], result["audit_updates"])
        for result in map(json.loads, runs)
    ] == [(5, 0), (6, 2)]
    assert run("catch-up", exports, warehouse.root) == ""


def test_inspect_reports_files_and_unparseable_cells(spark, run, tmp_path):
    input_dir = hotel.write_csv_input(
        tmp_path, [hotel.stay(1), {**hotel.stay(2), "total_amount": "1,000"}]
    )
    output = run("inspect", input_dir).replace(" ", "")
    assert "|1|standard|2|2|0|" in output and "|TotalAmount|2|0|1|" in output
    run("inspect", input_dir, "--output", tmp_path / "found")
    assert [
        spark.read.parquet(f"{tmp_path}/found/{name}").count()
        for name in ("files", "cells")
    ] == [3, 38]


def test_fully_rejected_master_commits_nothing_unless_allowed(
    run, warehouse, exports, tmp_path
):
    input_dir = hotel.write_csv_input(tmp_path / "input", hotel.CLEAN_STAYS)
    guests_path = tmp_path / "input" / "guests" / "1.csv"
    guests_path.write_text(guests_path.read_text().replace("Email", "EMail"))
    with pytest.raises(ValueError, match="no guest row could be read"):
        run("load", input_dir, warehouse.root)
    assert warehouse.latest_version() == 0
    assert (
        json.loads(run("load", input_dir, warehouse.root, "--allow-unreadable"))[
            "rows_dropped"
        ]
        == 6
    )

    assert json.loads(run("refresh", exports, warehouse.root)) == {"stays_refreshed": 0}
    assert json.loads(run("replay", warehouse.root))["rows_released"] == 6
    assert (
        json.loads(run("replay", warehouse.root, "--exports", exports))["rows_released"]
        == 0
    )
    assert "_only" not in run("compare", warehouse.root, warehouse.root)


def test_same_day_incremental_load_extracts_only_new_changes(run, warehouse, tmp_path):
    rows = [
        {
            **hotel.stay(hour, source="By\nphone"),
            "last_updated": f"28.05.2026 {hour}:00",
        }
        for hour in (10, 12, 14)
    ]
    options = ("--incremental", "--multiline", "--date-format", "dd.MM.yyyy HH:mm")
    for hour, expected in ((12, 2), (16, 1)):
        input_dir = hotel.write_csv_input(
            tmp_path / str(hour), [row for row in rows if row["stay_id"] <= hour]
        )
        summary = run(
            "load",
            input_dir,
            warehouse.root,
            *options,
            "--run-time",
            f"2026-05-28 {hour}:00",
        )
        assert json.loads(summary)["rows_extracted"] == expected
    assert (
        hotel.values(warehouse.read(GUEST_STAY), "booking_source")
        == [("By\nphone",)] * 3
    )


def test_rejects_uninitialized_warehouse(run, tmp_path):
    with pytest.raises(SystemExit, match="nothing has been loaded"):
        run("kpis", tmp_path)


def test_query_prints_or_writes_results(run, exports, tmp_path):
    assert "Walk-in" in run("query", exports, "booking_source_distribution")
    run(
        "query",
        exports,
        "payment_mode_analysis",
        "--output",
        tmp_path / "modes",
        "--format",
        "csv",
    )
    assert "UPI,1,200.00,200.00" in next((tmp_path / "modes").glob("*.csv")).read_text()


@pytest.mark.parametrize(
    ("job", "inbox", "table", "rows"),
    [
        ("upsert", "stay_records", "guest_stay", 5),
        ("audit", "stay_updates", "guest_stay_audit", 3),
        ("quality", "stay_updates", "quality_counts", 6),
        ("in-house", "stay_records", "in_house_board", 1),
    ],
)
def test_each_streaming_job_populates_its_table(
    run, warehouse, exports, job, inbox, table, rows
):
    run("watch", f"{exports}/{inbox}.parquet", exports, warehouse.root, job)
    assert warehouse.read(table).count() == rows
