"""Tests for the number of rows shuffled by the load steps. All guests and stays are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.operators.cleaning import with_missing_flags
from stayledger.operators.enrich import with_guest
from stayledger.operators.sieve import build_bloom_filter
from stayledger.runtime.scratch import materialize
from stayledger.runtime.skew import HOT_KEY_ROWS_SETTING
from stayledger.schemas import GUEST
from tests.hotel import create_df, values

NUM_GUESTS = 10_000


@pytest.fixture(autouse=True)
def small_broadcasts(configure) -> None:
    """Limit broadcasts to 125 IDs, and disable adaptive query execution so that every plan node can be traversed."""
    configure("spark.sql.autoBroadcastJoinThreshold", 1_000)
    configure("spark.sql.adaptive.enabled", "false")


@pytest.fixture
def guests(spark) -> DataFrame:
    """Return a guest master table with permuted IDs, since Spark would group a plain range without a shuffle."""
    null_columns = {field.name: F.lit(None).cast(field.kind) for field in GUEST.fields}
    guest_id = F.col("id") * 7 % NUM_GUESTS
    populated_columns = {
        "guest_id": guest_id,
        "record_no": F.col("id"),
        "city": guest_id.cast("string"),
    }
    return (
        spark.range(NUM_GUESTS).withColumns(null_columns | populated_columns).drop("id")
    )


def run(df: DataFrame, column: str) -> tuple[Counter, int]:
    """Collect ``df`` and return its rows as a multiset, with the number of shuffled rows that include ``column``."""

    def count_shuffled_rows(node) -> int:
        shuffles_column = node.nodeName() == "Exchange" and column in list(
            node.schema().fieldNames()
        )
        upstream_count = sum(
            count_shuffled_rows(node.children().apply(i))
            for i in range(node.children().size())
        )
        return upstream_count + (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )

    return Counter(map(tuple, df.collect())), count_shuffled_rows(
        df._jdf.queryExecution().executedPlan()
    )


@pytest.mark.parametrize("size", [8, 100, 100_000])
def test_bloom_filter_of_any_size_splits_rows_without_false_negatives(
    spark, configure, size
):
    configure("spark.sql.autoBroadcastJoinThreshold", size)
    ids = [(n,) for n in [*range(-200, 200), 3, 3, None, None, 2**62]]
    member_ids = [(n,) for n in range(-99, 99, 3)]
    df = create_df(spark, "id long", ids)
    bloom_filter = build_bloom_filter(
        df, create_df(spark, "id int", member_ids), ["id"]
    )
    possible_matches = values(bloom_filter.caught(df))
    non_matches = values(bloom_filter.passed(df))
    assert Counter(possible_matches + non_matches) == Counter(ids)
    assert not set(non_matches) & set(member_ids)


def test_bloom_filter_is_skipped_for_string_keys_or_disabled_broadcasts(
    spark, configure
):
    ids_df = spark.range(10)
    assert (
        build_bloom_filter(ids_df, create_df(spark, "id string", [("007",)]), ["id"])
        is None
    )
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert build_bloom_filter(ids_df, ids_df, ["id"]) is None


def test_batch_above_broadcast_threshold_does_not_shuffle_entire_master_table(
    spark, guests
):
    batch_df = spark.range(0, NUM_GUESTS + 1, 20).toDF("guest_id")
    actual, shuffled_count = run(
        with_guest(batch_df, guests).select("guest_id", "city"), "city"
    )
    assert actual == Counter(
        (n, str(n) if n < NUM_GUESTS else None) for n in range(0, NUM_GUESTS + 1, 20)
    )
    assert 0 < shuffled_count < NUM_GUESTS / 10


@pytest.mark.parametrize("hot_key_rows", [20, 20_000], ids=["salted", "plain"])
def test_unknown_ids_above_broadcast_threshold_do_not_shuffle_all_stays(
    spark, guests, configure, hot_key_rows
):
    configure(HOT_KEY_ROWS_SETTING, hot_key_rows)
    known_ids = range(NUM_GUESTS)
    stays = (
        [(n, n, n - 300) for n in range(NUM_GUESTS + 300)]
        + [(1, None, 1), (2, 2, None)] * 2
        + [(None, -1, 5)] * 400
    )
    stays_df = materialize(
        create_df(spark, "stay_id long, guest_id long, room_id long", stays)
    )
    actual, shuffled_count = run(
        with_missing_flags(stays_df, guests, spark.range(NUM_GUESTS).toDF("room_id")),
        "stay_id",
    )
    assert actual == Counter(
        (
            stay_id,
            guest_id,
            room_id,
            guest_id not in known_ids,
            room_id not in known_ids,
        )
        for stay_id, guest_id, room_id in stays
    )
    assert 0 < shuffled_count < len(stays) / 5


def test_validating_small_batch_does_not_shuffle_all_ids_of_wide_master_table(
    spark, guests, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", 10 * NUM_GUESTS)
    batch_df = spark.range(NUM_GUESTS - 5, NUM_GUESTS + 5).select(
        F.col("id").alias("guest_id"), F.lit(0).alias("room_id")
    )
    actual, shuffled_count = run(
        with_missing_flags(batch_df, guests, spark.range(1).toDF("room_id")), "guest_id"
    )
    assert actual == Counter(
        (n, 0, n >= NUM_GUESTS, False) for n in range(NUM_GUESTS - 5, NUM_GUESTS + 5)
    )
    assert shuffled_count <= 20
