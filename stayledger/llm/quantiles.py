"""Mergeable quantile sketches, stored as DataFrames of counts per logarithmic bucket.

See Masson, Rim and Lee, "DDSketch" (VLDB 2019). Quantiles have a relative error of at most 1%. Merging sums counts,
so sketches support map-side aggregation, and the result is independent of partitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``count`` per key and ``bucket`` of the non-negative ``value_col``. Zero maps to the null bucket."""
    bucket = F.ceil(F.log(_BUCKET_GROWTH_FACTOR, value_col)).alias("bucket")
    return df.filter(F.col(value_col).isNotNull()).groupBy(*keys, bucket).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll sketches up to coarser ``keys``, or merge a union of sketches built at different times."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return the ``count`` of values per key, plus one quantile column for each named probability.

    Each quantile is the smallest value whose cumulative fraction reaches that probability.
    """
    key_window = Window.partitionBy(*keys)
    cumulative = sketches.select(
        *keys,
        F.coalesce(
            F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") * (1 - RELATIVE_ERROR),
            F.lit(0.0),
        ).alias("value"),
        F.sum("count").over(key_window.orderBy("bucket")).alias("up_to"),
        F.sum("count").over(key_window).alias("total"),
    )
    candidates = (
        F.when(F.col("up_to") >= p * F.col("total"), F.col("value"))
        for p in probabilities.values()
    )
    quantile_cols = (
        F.min(values).alias(name) for name, values in zip(probabilities, candidates)
    )
    return cumulative.groupBy(*keys).agg(F.max("total").alias("count"), *quantile_cols)
