"""Tests comparing the generic operators with brute-force results on data with nulls, duplicates and hot keys."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayledger.operators.calendar import explode_day_mask, explode_by_month
from stayledger.operators.cleaning import clean, quarantine
from stayledger.operators.components import connected_components
from stayledger.operators.dedup import get_latest_stays
from stayledger.operators.joins import skew_safe_join, prefilter_by_keys
from stayledger.operators.ordered import with_preceding_max, with_rank
from stayledger.runtime.skew import find_hot_keys
from stayledger.sources.exports import Exports
from tests.hotel import create_df, values

NUM_ROWS = 6_000


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(df.collect())


def get_max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def skewed(spark, as_if_large, configure) -> DataFrame:
    """Return a DataFrame with key 0 in a third of the rows and a null key in about a tenth.

    Partition coalescing is disabled so that tests can measure partition skew.
    """
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 16)
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 7 != 0, F.col("id") % 500)
    return spark.range(NUM_ROWS, numPartitions=24).select(
        "id", key.alias("key"), (F.hash("id") % 1_000).alias("value")
    )


def test_finds_hot_keys_including_null(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert {row.key for row in skewed.filter(hot_keys.match()).collect()} == {0, None}
    assert find_hot_keys(skewed, ["id"]) is None


def test_finds_hot_keys_in_broadcastable_table(spark):
    assert find_hot_keys(
        spark.range(90_000).withColumn("key", F.col("id") % 2), ["key"]
    )
    assert (
        find_hot_keys(spark.range(900).withColumn("key", F.col("id") % 2), ["key"])
        is None
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_safe_join_matches_plain_join(spark, skewed, how):
    master_df = spark.range(0, 400, 2).select(
        F.col("id").cast("int").alias("key"), (-F.col("id")).alias("label")
    )
    assert collect_multiset(
        skew_safe_join(skewed, master_df, ["key"], how)
    ) == collect_multiset(skewed.join(master_df, "key", how))


def test_skew_safe_join_distributes_duplicates_across_partitions(spark, skewed):
    duplicates_df = skewed.select("key")
    master_df = spark.range(500).select(F.col("id").alias("key"), "id")
    assert (
        get_max_partition_fraction(duplicates_df.join(master_df, "key", "left")) > 1 / 3
    )
    assert (
        get_max_partition_fraction(skew_safe_join(duplicates_df, master_df, ["key"]))
        < 1 / 6
    )


def test_prefilter_by_keys_applies_only_for_small_batches(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", 1_000)
    df = spark.range(1_000)
    assert prefilter_by_keys(df, spark.range(995, 1_005), ["id"]).count() == 5
    assert prefilter_by_keys(df, spark.range(500), ["id"]) is df


def test_preceding_max_matches_window_max_without_skew(skewed):
    df = skewed.dropna().withColumn("day", F.nullif(F.col("value") % 5, F.lit(0)))
    window = (
        Window.partitionBy("key")
        .orderBy("day", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    value_expr = F.struct("day", F.col("id") + F.col("value"))
    result_df = with_preceding_max(df, "highest", value_expr, "key", ["day", "id"])
    assert collect_multiset(result_df) == collect_multiset(
        df.withColumn("highest", F.max(value_expr).over(window))
    )
    assert get_max_partition_fraction(result_df) < 1 / 6


def test_preceding_max_distributes_duplicates_and_is_null_once_per_key(skewed):
    duplicates_df = skewed.dropna().select("key", F.lit(1).alias("day"))
    result_df = with_preceding_max(
        duplicates_df, "previous", F.col("day"), "key", ["day"]
    )
    assert collect_multiset(
        result_df.filter(F.col("previous").isNull()).select("key")
    ) == collect_multiset(duplicates_df.select("key").distinct())
    assert get_max_partition_fraction(result_df) < 1 / 6


@pytest.mark.parametrize("keys", [[], ["group"]])
def test_with_rank_matches_window_rank(skewed, keys):
    amount = (
        F.when(F.col("key") == 0, 0).otherwise(F.col("value") / 4).cast("decimal(20,2)")
    )
    df = skewed.select("id", (F.col("id") % 2).alias("group"), amount.alias("amount"))
    expected_df = df.withColumn(
        "rank", F.rank().over(Window.partitionBy(*keys).orderBy(F.desc("amount")))
    )
    assert collect_multiset(
        with_rank(df, "rank", "amount", keys, band_width=10)
    ) == collect_multiset(expected_df)


@pytest.mark.parametrize("shape", ["chain", "star", "random", "loops only"])
def test_connected_components_match_union_find(spark, as_if_large, shape):
    rng = Random(3)
    nodes = rng.sample(range(-50, 1_000), 120)
    edges = {
        "chain": list(zip(nodes, nodes[1:])),
        "star": [(max(nodes), node) for node in nodes],
        "random": [(rng.choice(nodes), rng.choice(nodes)) for _ in range(70)] * 2,
        "loops only": [(1, 1), (2, None)],
    }[shape]
    roots = {node: node for node in nodes}
    for left, right in edges:
        roots_to_merge = {roots.get(left), roots.get(right)} - {None}
        roots = {
            node: min(roots_to_merge) if root in roots_to_merge else root
            for node, root in roots.items()
        }
    components_df = connected_components(
        create_df(spark, "a long, b long", edges), "a", "b"
    )
    assert sorted(values(components_df)) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_month_masks_contain_exactly_the_days_in_period(spark):
    period_start = date(2024, 1, 15)
    period_end = date(2024, 4, 10)
    endpoints = [
        None,
        date(1970, 1, 1),
        period_start,
        date(2024, 1, 31),
        date(2024, 2, 29),
        date(2024, 3, 1),
        period_end,
        date.max,
    ]
    date_ranges = [(start, end) for start in endpoints for end in endpoints]
    period_days = [
        period_start + timedelta(days=offset)
        for offset in range((period_end - period_start).days + 1)
    ]
    expected = [
        (start, end, day)
        for start, end in date_ranges
        for day in period_days
        if start and start <= day <= (end or period_end)
    ]
    exploded_df = explode_day_mask(
        explode_by_month(
            create_df(spark, "a date, b date", date_ranges),
            F.col("a"),
            F.col("b"),
            period_start,
            period_end,
        )
    )
    assert Counter(values(exploded_df, "a", "b", "day")) == Counter(expected)


def test_union_of_clean_and_quarantined_rows_equals_input(spark, awkward_exports):
    exports = Exports(spark, awkward_exports)
    stays_df = exports.stays
    master_dfs = (exports.guests, exports.rooms)
    clean_df = clean(stays_df, *master_dfs)
    assert collect_multiset(clean_df) + collect_multiset(
        quarantine(stays_df, *master_dfs).drop("reasons")
    ) == collect_multiset(stays_df)
    assert collect_multiset(clean(clean_df, *master_dfs)) == collect_multiset(clean_df)


def test_get_latest_stays_is_idempotent_and_ignores_order_and_duplicates(
    spark, awkward_exports
):
    stays_df = Exports(spark, awkward_exports).stays
    latest_df = get_latest_stays(stays_df)
    assert (
        collect_multiset(get_latest_stays(stays_df.union(stays_df).repartition(5)))
        == collect_multiset(get_latest_stays(latest_df))
        == collect_multiset(latest_df)
    )
