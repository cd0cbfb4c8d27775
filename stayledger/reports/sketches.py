"""Approximate reports based on mergeable sketches, for metrics whose exact values need another large shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.money import or_zero
from stayledger.functions.stay import checkin_month, has_checkin

# 2^14 registers give a standard error below 1% in about 16 KB per sketch.
_REGISTER_BITS = 14
_MERGE_GROUPS = 256


def monthly_summaries(stays: DataFrame) -> DataFrame:
    """Compute the stay count and HyperLogLog sketches of guest and room ids per check-in month."""
    return (
        stays.filter(has_checkin())
        .groupBy(checkin_month().alias("month_start"))
        .agg(
            F.count("*").alias("stays"),
            F.hll_sketch_agg("guest_id", _REGISTER_BITS).alias("guests"),
            F.hll_sketch_agg("room_id", _REGISTER_BITS).alias("rooms"),
        )
    )


def estimate_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Estimate distinct guests and rooms for each month in ``summaries`` and across all months (period 'all')."""
    monthly = summaries.select(
        F.date_format("month_start", "yyyy-MM").alias("period"),
        "stays",
        "guests",
        "rooms",
    )
    overall = summaries.select(
        F.lit("all"),
        or_zero(F.sum("stays")),
        F.hll_union_agg("guests"),
        F.hll_union_agg("rooms"),
    )
    return monthly.union(overall).select(
        "period",
        "stays",
        F.hll_sketch_estimate("guests").alias("approx_guests"),
        F.hll_sketch_estimate("rooms").alias("approx_rooms"),
    )


def estimate_stay_quantiles(
    stays: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 1_000
) -> DataFrame:
    """Estimate duration and spend percentiles of enriched stays per room type, with rank error <= 1/``accuracy``."""
    duration_days = F.col("stay_duration_days")
    measures = stays.select(
        "room_type",
        F.when(duration_days > 0, duration_days).alias("days"),
        "total_amount",
    )
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        measures.unpivot("room_type", ["days", "total_amount"], "measure", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("room_type", "measure")
        .agg(
            F.count("*").alias("stays"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("values"),
        )
        .select("*", F.explode("values").alias("percentile", "approx_value"))
        .select("room_type", "measure", "percentile", "stays", "approx_value")
    )


def find_frequent_guests(raw_stays: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find guest ids whose fraction of the raw stay rows is at least ``min_support``.

    False positives are possible, but none below half of ``min_support``. A frequent-items sketch of size M has an
    error of at most 3.5/M of the rows; M is chosen to keep that under a quarter of ``min_support``. Only sketches
    are shuffled, and they are merged in two stages.
    """
    sketch_size = math.ceil(16 / min_support)
    cutoff = 0.75 * min_support
    partial_sketches = (
        raw_stays.filter(F.col("guest_id").isNotNull())
        .select(
            "guest_id", (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", "guest_id", F.lit(sketch_size)
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant, because an ungrouped merge fails in tasks that have no input sketch.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", "sketch", F.lit(sketch_size)).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_rows"),
    )
    # No more than 1/cutoff ids can reach the cutoff.
    top_k = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(math.ceil(2 / min_support))
    )
    estimates = merged_sketch.select(
        F.inline(top_k).alias("guest_id", "approx_rows"), "total_rows"
    )
    return estimates.filter(F.col("approx_rows") >= F.col("total_rows") * cutoff)
