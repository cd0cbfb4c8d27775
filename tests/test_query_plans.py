"""Tests for the physical plan properties that determine whether a job scales."""

from __future__ import annotations

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.operators.changes import (
    build_upsert_audit_entries,
    build_backfill_audit_entries,
)
from stayledger.operators.cleaning import clean
from stayledger.operators.enrich import build_enriched_stays, build_final_rows
from stayledger.plans.csv_jobs import load_from_csv
from stayledger.plans.load import run_load
from stayledger.plans.tables import AUDIT_LOG, GUEST_STAY
from stayledger.queries import guests, ingest, records, reports
from stayledger.queries.defaults import RUN_TIME
from stayledger.reports import daily, rooms
from stayledger.runtime.scratch import materialize
from stayledger.sources.exports import Exports
from tests import hotel


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 2_000)

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def exports(spark, sample_exports) -> Exports:
    return Exports(spark, sample_exports)


def test_deduplication_shuffles_once_after_partial_group_limit(
    spark, sample_exports, plan_of
):
    plan = plan_of(records.dedup_stays(spark, sample_exports))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_country_ranking_applies_group_limit_before_shuffle(
    spark, sample_exports, plan_of
):
    plan = plan_of(guests.top_guests_per_country(spark, sample_exports))
    assert re.search(r"WindowGroupLimit \[country.*, 10, Partial", plan)


def test_report_prunes_unused_columns(spark, sample_exports, plan_of):
    plan = plan_of(reports.booking_source_distribution(spark, sample_exports))
    columns = re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
    assert columns == [
        "stay_id",
        "booking_source",
        "total_amount",
        "last_updated",
        "record_no",
    ]


def test_incremental_filter_is_pushed_down_to_scan(spark, sample_exports, plan_of):
    assert "GreaterThan(last_updated,2026-05-28)" in plan_of(
        ingest.incremental_extract(spark, sample_exports)
    )


def test_final_table_supports_data_skipping_for_daily_reports(
    exports, warehouse, plan_of
):
    for batch_df in (exports.stays, exports.updates):
        with warehouse.transaction() as transaction:
            transaction.upsert(
                GUEST_STAY,
                build_final_rows(batch_df, exports.guests, exports.rooms, RUN_TIME),
            )
    stays_df = warehouse.read(GUEST_STAY)
    for file in stays_df.inputFiles():
        days = pq.read_table(file, columns=["last_day"])["last_day"].to_pylist()
        assert days == sorted(days)
    for report in (
        daily.IN_HOUSE_KPIS.on,
        daily.in_house_summary,
        daily.arrivals_summary,
    ):
        plan = plan_of(report(stays_df, exports.rooms, date(2026, 5, 28)))
        assert plan.count("GreaterThanOrEqual(last_day,2026-05-28)") == 2


def test_large_master_tables_use_salted_joins_instead_of_broadcast(
    exports, as_if_large, plan_of
):
    plan = plan_of(
        build_enriched_stays(exports.stays, exports.guests, exports.rooms, RUN_TIME)
    )
    assert "Broadcast" not in plan
    assert re.search(r"hashpartitioning\(guest_id#\d+L, _salt", plan)


def test_cleaning_with_large_master_table_does_not_shuffle_stays(
    exports, configure, plan_of
):
    configure("spark.sql.autoBroadcastJoinThreshold", 5_000)
    plan = plan_of(clean(exports.stays, exports.guests, exports.rooms))
    assert "guest_master" not in plan
    assert re.findall(r"\w+Join", plan) == ["BroadcastHashJoin"] * 2


def test_small_batch_prefilters_stored_table_before_shuffle(
    exports, warehouse, configure, plan_of
):
    with warehouse.transaction() as transaction:
        transaction.upsert(
            GUEST_STAY,
            build_final_rows(exports.stays, exports.guests, exports.rooms, RUN_TIME),
        )
    configure("spark.sql.autoBroadcastJoinThreshold", 5_000)
    batch_df = materialize(exports.updates.filter("record_no < 20"))
    plan = plan_of(
        build_upsert_audit_entries(
            warehouse.snapshot().read_for(GUEST_STAY, batch_df), batch_df
        )
    )
    assert re.search(
        r"BroadcastHashJoin.*LeftSemi.*\n(.*Filter.*\n)?.*FileScan.*guest_stay", plan
    )


def get_operators_from_scan_to_join(plan: str, table_dir: str) -> list[str]:
    """Return the chain of operators after each scan of ``table_dir``, up to and including the first join."""
    nodes = [
        (re.search("[A-Z]", line).start(), line)
        for line in plan.splitlines()
        if re.search("[A-Z]", line)
    ]
    operator_chains = []
    for index, (depth, line) in enumerate(nodes):
        if "FileScan" in line and table_dir in line:
            chain = ""
            for candidate_depth, candidate_line in reversed(nodes[:index]):
                if candidate_depth < depth and "Join" not in chain:
                    depth = candidate_depth
                    chain = f"{chain} {candidate_line[candidate_depth:].split()[0]}"
            operator_chains.append(chain)
    return operator_chains


def test_stored_history_is_not_shuffled_even_for_large_batches(
    spark, warehouse, as_if_large, plan_of
):
    batches = [
        [hotel.stay(stay_id) for stay_id in range(200)],
        hotel.NEXT_RUN_STAYS,
        [hotel.stay(7, total=7)],
    ]
    for rows in batches:
        run_load(warehouse, hotel.create_feeds(spark, rows), RUN_TIME)
    snapshot = warehouse.snapshot()
    batch_df = materialize(hotel.create_feeds(spark, hotel.NEXT_RUN_STAYS)[-1].rows)
    assert [folder["rows"] for folder in snapshot.folders[GUEST_STAY.name]] == [200, 5]
    stays_df = snapshot.read(GUEST_STAY)
    for query_df in (
        rooms.room_type_performance(stays_df),
        build_upsert_audit_entries(snapshot.read_for(GUEST_STAY, batch_df), batch_df),
        build_backfill_audit_entries(stays_df, *snapshot.parts(AUDIT_LOG)),
    ):
        operator_chains = get_operators_from_scan_to_join(
            plan_of(query_df), f"{warehouse.root}/guest_stay"
        )
        assert any("Join" in chain for chain in operator_chains)
        assert not any(
            "Exchange" in chain and "Join" in chain for chain in operator_chains
        )
    assert "Exchange" not in plan_of(
        build_backfill_audit_entries(stays_df, *snapshot.parts(AUDIT_LOG))
    )
    assert "hashpartitioning" not in plan_of(stays_df.agg(F.count_distinct("stay_id")))


@pytest.mark.parametrize(
    "last_run", [None, date(2026, 5, 27)], ids=["full", "incremental"]
)
def test_load_scans_csv_twice_and_splits_lines_once(
    spark, warehouse, tmp_path, configure, monkeypatch, last_run
):
    configure("spark.sql.maxMetadataStringLength", 2_000)
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(action):
        def wrapper(df: DataFrame):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df)

        return wrapper

    monkeypatch.setattr(
        df_class, "write", property(with_plan_capture(df_class.write.fget))
    )
    for name in ("collect", "count", "isEmpty"):
        monkeypatch.setattr(df_class, name, with_plan_capture(getattr(df_class, name)))
    load_from_csv(
        spark,
        hotel.write_csv_input(tmp_path / "input", hotel.STAYS),
        warehouse.root,
        RUN_TIME,
        last_run,
    )
    csv_scan_plans = "".join(
        plan for plan in plans if f"{tmp_path}/input/stays" in plan
    )
    assert (
        csv_scan_plans.count("FileScan text"),
        csv_scan_plans.count("split(line_text"),
    ) == (2, 1)
