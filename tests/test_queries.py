"""Tests comparing each query with its reference SQL on sample, edge-case and empty exports."""

from __future__ import annotations

import logging
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stayledger.queries import (
    audit,
    catalogue,
    ingest,
    loads,
    get_reference_sql,
    quality,
    reports,
    with_shared_views,
)
from stayledger.reports.revenue import compute_booking_pace
from stayledger.schemas import STAY
from stayledger.sources.exports import CSV_LINE_NAMES, Exports
from tests import hotel
from tests.duck import assert_matches_sql

# Stored audit entries have a generated ID and user, which the reference SQL cannot reproduce.
AUDIT_SQL_BY_QUERY = {
    "audit_backfill": audit.BACKFILLED_ENTRIES_SQL,
    "load_restart_after_stop": loads.BASELINE_AUDIT_SQL,
}
QUERIES = {
    name: query
    for name, query in catalogue().items()
    if get_reference_sql(query) or name in AUDIT_SQL_BY_QUERY
}

SORT_COLUMN_BY_QUERY = {
    "room_type_performance": "total_revenue",
    "room_type_performance_clean": "revenue",
    "high_value_guests": "total_revenue_per_guest",
    "high_value_guests_clean": "total_revenue_per_guest",
    "booking_source_distribution": "total_bookings",
    "payment_mode_analysis": "total_amount_collected",
    "top_guests_by_name": "revenue",
}


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_reference_sql(query)]
)
def test_query_matches_reference_sql(query_runs, name):
    exports_dir, results = query_runs
    assert_matches_sql(
        results[name].result(), get_reference_sql(QUERIES[name]), exports_dir
    )


@pytest.mark.parametrize("name", AUDIT_SQL_BY_QUERY)
def test_stored_audit_entries_match_reference_sql_except_id_and_user(query_runs, name):
    exports_dir, results = query_runs
    audit_table = results[name].result()
    assert_matches_sql(
        audit_table.drop_columns(["audit_id", "changed_by"]),
        with_shared_views(AUDIT_SQL_BY_QUERY[name]),
        exports_dir,
    )
    sorted_by_id = audit_table.sort_by("audit_id").to_pydict()
    assert len(set(sorted_by_id["audit_id"])) == audit_table.num_rows
    assert sorted_by_id["changed_at"] == sorted(sorted_by_id["changed_at"])
    assert all(sorted_by_id["changed_by"])


@pytest.mark.parametrize(("name", "column"), SORT_COLUMN_BY_QUERY.items())
def test_rankings_are_sorted_descending_with_nulls_last(
    spark, awkward_exports, name, column
):
    amounts = [row[column] for row in QUERIES[name](spark, awkward_exports).collect()]
    assert len(amounts) > 2
    assert amounts == sorted(
        amounts, key=lambda amount: (amount is None, -(amount or 0))
    )


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in catalogue() if f"| `{name}` |" not in docs] == []


def test_daily_kpis_match_single_day_range_and_sql_function(spark, awkward_exports):
    day = date(2026, 1, 31)
    kpis = reports.daily_kpis(spark, awkward_exports, day).first()
    assert kpis.active_stays > 0
    assert reports.daily_kpis_range(spark, awkward_exports, day, day).drop(
        "run_date"
    ).collect() == [kpis]
    assert spark.sql("SELECT * FROM daily_kpis(DATE '2026-01-31')").collect() == [kpis]


def test_daily_kpis_range_rejects_end_before_start(spark, awkward_exports):
    with pytest.raises(ValueError, match="before it begins"):
        reports.daily_kpis_range(
            spark, awkward_exports, date(2026, 2, 2), date(2026, 2, 1)
        )


def test_incremental_extract_without_last_run_returns_all_rows(spark, awkward_exports):
    extracted_df = ingest.incremental_extract(spark, awkward_exports, last_run=None)
    assert extracted_df.count() == Exports(spark, awkward_exports).updates.count()


@pytest.mark.parametrize(
    ("sources", "finds_any"), [([" WALK-IN"], True), (["Fax"], False), ([], False)]
)
def test_online_sources_are_configurable(spark, awkward_exports, sources, finds_any):
    online_df = reports.online_offline_bookings(spark, awkward_exports, sources).filter(
        F.col("channel") == "Online"
    )
    assert online_df.isEmpty() != finds_any


def test_booking_pace_covers_every_month_end_and_treats_undated_versions_as_oldest(
    spark,
):
    def create_booking(
        stay_id: int, total: int, updated: str | None, status: str = "Reserved"
    ) -> dict:
        return hotel.stay(
            stay_id, checkin="06-10 14:00", total=total, status=status, updated=updated
        )

    rows = [
        create_booking(1, 100, "01-15"),
        create_booking(1, 100, "04-02", "Cancelled"),
        create_booking(2, 20, None),
    ]
    rows += [create_booking(3, 3, None), create_booking(3, 5, "03-31")]
    pace = hotel.values(
        compute_booking_pace(hotel.records(spark, STAY, rows))
        .orderBy("as_of")
        .drop("arrival_month")
    )
    assert pace == [
        (date(2026, 1, 31), 3, 123, 3, 123),
        (date(2026, 2, 28), 3, 123, 0, 0),
        (date(2026, 3, 31), 3, 125, 0, 2),
        (date(2026, 4, 30), 2, 25, -1, -100),
    ]


@pytest.mark.parametrize(
    ("query", "message"),
    [
        (quality.clean_stays, "dropped {others} stay rows; {rows} remain"),
        (ingest.incremental_extract, "extracted {rows} rows"),
        (quality.dq_total_discrepancy, "{rows} totals differ"),
        (audit.audit_backfill, "appended {rows} entries"),
    ],
)
def test_logged_counts_match_result(spark, awkward_exports, caplog, query, message):
    caplog.set_level(logging.INFO, "stayledger")
    row_count = query(spark, awkward_exports).count()
    expected = message.format(
        rows=row_count, others=Exports(spark, awkward_exports).stays.count() - row_count
    )
    assert row_count and any(
        log_message.startswith(expected) for log_message in caplog.messages
    )


def test_quarantine_folder_contains_rejected_lines_unchanged(
    spark, awkward_exports, tmp_path
):
    report_df = ingest.csv_file_report(spark, awkward_exports, str(tmp_path / "lines"))
    quarantined_lines = hotel.values(
        spark.read.parquet(str(tmp_path / "lines")).drop("reason")
    )
    raw_lines_by_name = {
        name: Exports(spark, awkward_exports).csv_lines(entity)
        for entity, name in CSV_LINE_NAMES.items()
    }
    assert set(quarantined_lines) <= {
        (name, *line)
        for name, lines_df in raw_lines_by_name.items()
        for line in lines_df.collect()
    }
    assert (
        0
        < len(quarantined_lines)
        == len(set(quarantined_lines))
        == report_df.agg(F.sum("rejected_lines")).first()[0]
    )
