"""Tests for shuffles during loads when master tables are too large to broadcast. Guests and stays are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import DataFrame

from stayledger.operators.joins import bucketed_lookup_join
from stayledger.plans import reload
from stayledger.plans.masters import refresh_stays
from stayledger.plans.staging import build_export_feeds
from stayledger.plans.tables import AUDIT_LOG, GUEST_STAY
from stayledger.queries import audit, loads
from stayledger.runtime.buckets import BUCKET_ROWS_SETTING, BucketSpec
from stayledger.runtime.scratch import materialize
from stayledger.schemas import STAY
from stayledger.sources.exports import Exports
from stayledger.streaming.loads import upsert_stays
from tests import awkward, hotel


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    def make_updates(rows: list[dict]) -> list[dict]:
        return hotel.add_record_numbers(
            [{**row, "export_date": date(2026, 5, 29)} for row in rows], 100
        )

    tables = {
        "guest_master": hotel.add_record_numbers(hotel.GUESTS),
        "room_master": hotel.add_record_numbers(hotel.ROOMS),
        "stay_records": hotel.add_record_numbers(hotel.STAYS),
        "stay_updates": make_updates(hotel.NEXT_RUN_STAYS),
        "guest_updates": make_updates(
            [{"guest_id": 5, "first_name": "Noor", "last_name": "Late"}]
        ),
        "room_updates": make_updates([{"room_id": 199, "room_type": "Loft"}]),
    }
    return awkward.write_exports(tmp_path_factory.mktemp("exports"), tables)


@pytest.fixture
def shuffles(spark, configure, monkeypatch) -> list[set[str]]:
    """Capture the input columns of each shuffle in the test's DataFrame writes.

    The few unmatched IDs fit under the broadcast threshold, but the guest attributes do not.
    """
    configure("spark.sql.autoBroadcastJoinThreshold", 1_000)
    configure("spark.sql.shuffle.partitions", 2)
    captured_shuffles = []
    df_class = type(spark.range(0))
    original_write = df_class.write.fget

    def write_spy(df: DataFrame):
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        for columns in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan):
            captured_shuffles.append(set(re.findall(r"(\w+)#", columns)))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(write_spy))
    return captured_shuffles


def classify_stay_shuffles(shuffles: list[set[str]]) -> list[str]:
    """Classify each shuffle of full stay rows as ``raw`` or ``enriched``."""
    return [
        "enriched" if "email" in columns else "raw"
        for columns in shuffles
        if "payment_mode" in columns
    ]


@pytest.mark.parametrize("hot_rows", [0, 150])
def test_bucketed_lookup_join_matches_left_join(spark, as_if_large, hot_rows):
    pairs = (
        [(n, n % 40 or None) for n in range(60)]
        + [(n, 7) for n in range(hot_rows)]
        + [(3, 3), (3, 4)]
    )
    source_df = materialize(
        hotel.create_df(spark, "id long, guest long", [*pairs, (5, 9), (999, 1)])
    )
    left_df = hotel.create_df(spark, source_df.schema, pairs)
    bucket_spec = BucketSpec(3, ["id"])
    lookup_rows = [(n, str(n) if n % 5 else None) for n in range(30)] + [
        (None, "nobody")
    ]
    lookup_df = hotel.create_df(spark, "guest int, name string", lookup_rows)
    joined_df = bucketed_lookup_join(
        bucket_spec.deal(left_df), lookup_df, "guest", source_df, bucket_spec
    )
    assert Counter(hotel.values(joined_df)) == Counter(
        hotel.values(left_df.join(lookup_df, "guest", "left"))
    )


def test_stay_and_audit_log_bucket_counts_scale_with_stay_count(
    spark, warehouse, configure
):
    def get_bucket_counts() -> list[int]:
        return [
            warehouse.snapshot().buckets_of(table).number
            for table in (GUEST_STAY, AUDIT_LOG)
        ]

    configure("spark.sql.shuffle.partitions", 2)
    configure(BUCKET_ROWS_SETTING, 10)
    reload.merge_feeds(
        warehouse,
        hotel.create_feeds(spark, [hotel.stay(n % 30) for n in range(50)]),
        hotel.RUN_TIME,
    )
    assert get_bucket_counts() == [5, 5]
    with warehouse.transaction() as transaction:
        transaction.compact(GUEST_STAY)
        transaction.compact(AUDIT_LOG)
    assert get_bucket_counts() == [3, 3]
    assert all(
        file.endswith(".zstd.parquet")
        for file in warehouse.read(GUEST_STAY).inputFiles()
    )


def test_raw_rows_are_not_bucketed_when_stay_id_is_skewed(
    spark, warehouse, as_if_large
):
    def get_bucket_spec(stay_id: int | None) -> BucketSpec | None:
        batch_df = materialize(
            hotel.records(spark, STAY, hotel.STAYS + [hotel.stay(stay_id)] * 100)
        )
        return warehouse.begin().buckets_for(GUEST_STAY, batch_df)

    assert (get_bucket_spec(1), get_bucket_spec(None)) == (None, GUEST_STAY.buckets(8))


def test_refresh_does_not_shuffle_stored_stays(spark, folder, warehouse, shuffles):
    exports = Exports(spark, folder)
    reload.merge_feeds(
        warehouse, build_export_feeds(exports, exports.stays), hotel.RUN_TIME
    )
    assert [
        refresh_stays(warehouse, exports.master_updates, hotel.NEXT_RUN_TIME)
        for _ in range(2)
    ] == [2, 0]
    stays_df = (
        warehouse.read(GUEST_STAY)
        .filter("etl_load_timestamp > '2026-05-29'")
        .orderBy("stay_id")
    )
    refreshed = hotel.values(stays_df, "stay_id", "guest_full_name", "room_type")
    assert refreshed == [(5, "Noor Late", "Suite"), (6, "Asha Rao", "Loft")]
    assert classify_stay_shuffles(shuffles) == ["raw"]


def test_each_micro_batch_is_shuffled_once(spark, folder, warehouse, shuffles):
    exports = Exports(spark, folder)
    job = upsert_stays(exports.stays, exports.guests, exports.rooms)
    for batch_id, batch_df in enumerate([exports.stays, exports.updates]):
        job.commit_once(warehouse, batch_df, batch_id)
    assert classify_stay_shuffles(shuffles) == ["raw"] * 2


def test_interrupted_restarted_and_repeated_loads_shuffle_stays_once(
    spark, folder, shuffles
):
    loads.load_restart_after_stop(spark, folder)
    assert classify_stay_shuffles(shuffles) == ["raw"] * 4


def test_each_merge_shuffles_stays_once(spark, folder, shuffles):
    loads.staged_merge_load(spark, folder)
    assert classify_stay_shuffles(shuffles) == ["raw"] * 2


def test_reconcile_shuffles_audit_log_once(spark, folder, shuffles, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BUCKET_ROWS_SETTING, 4)
    assert sorted(hotel.values(audit.audit_reconcile(spark, folder), "stay_id")) == [
        (2,),
        (8,),
    ]
    assert classify_stay_shuffles(shuffles) == ["raw"] * 2
    audit_shuffles = [
        cols
        for cols in shuffles
        if cols & {"audit_id", "before"} and "changed_by" not in cols
    ]
    assert audit_shuffles == [{"audit_id", "stay_id", "new_status", "new_total_amount"}]


def test_late_arriving_rows_add_no_extra_stay_shuffle(
    spark, folder, shuffles, configure
):
    configure(BUCKET_ROWS_SETTING, 4)
    loads.late_changes_load(spark, folder)
    assert classify_stay_shuffles(shuffles) == ["raw"] * 2


def test_full_and_incremental_loads_shuffle_stays_once(spark, folder, shuffles):
    loads.incremental_load(spark, folder)
    assert classify_stay_shuffles(shuffles) == ["raw"] * 2


def test_report_pack_shuffles_stays_once(spark, folder, shuffles):
    loads.report_pack_export(spark, folder)
    assert classify_stay_shuffles(
        [columns for columns in shuffles if "stay_id" in columns]
    ) == ["raw"]


def test_quarantine_replay_does_not_shuffle_enriched_stays(spark, folder, shuffles):
    inserted_df = loads.quarantine_replay(spark, folder).filter("outcome = 'inserted'")
    assert sorted(hotel.values(inserted_df, "stay_id")) == [(5,), (6,)]
    assert set(classify_stay_shuffles(shuffles)) == {"raw"}


def test_each_nightly_load_shuffles_stays_once(spark, folder, shuffles):
    loads.nightly_loads_catch_up(spark, folder)
    assert classify_stay_shuffles(shuffles) == ["raw"] * 2
