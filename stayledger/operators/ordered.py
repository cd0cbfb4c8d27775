"""Skew-safe window calculations that avoid processing a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.operators.joins import skew_safe_join
from stayledger.runtime.scratch import materialize, materialize_for_size_estimate
from stayledger.runtime.skew import find_hot_keys


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    value: Column,
    key: str,
    order_by: Sequence[str],
    origin: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col``: the maximum ``value`` over preceding rows with the same ``key``, sorted by ``order_by``.

    Nulls sort first, and ``key`` must not be null. If ``value`` is a struct that starts with the ``order_by``
    columns, the result is the previous row.

    Non-hot keys use a single window. Hot keys are range partitioned and processed in parallel, and each partition
    is combined with the maximum of the preceding ones. See :func:`~stayledger.operators.joins.skew_safe_join` for
    ``origin``.
    """
    hot_keys = find_hot_keys(
        (df if origin is None else origin).filter(F.col(key).isNotNull()), [key]
    )
    if hot_keys is None:
        return df.withColumn(output_col, _preceding_max(value, [key], order_by))

    # The input partition id is a tiebreaker that splits identical rows. Materializing pins the range boundaries.
    hot_rows = df.filter(hot_keys.match()).withColumn("_slice", F.spark_partition_id())
    hot_rows = hot_rows.repartitionByRange(hot_keys.pieces, key, *order_by, "_slice")
    partitioned = materialize(hot_rows.withColumn("_slice", F.spark_partition_id()))
    # At most MAX_HOT_KEYS + MAX_SALT_BUCKETS rows, because the range partitions are contiguous across keys.
    preceding_maxima = (
        partitioned.groupBy(key, "_slice")
        .agg(F.max(value).alias("_highest"))
        .select(
            key,
            "_slice",
            _preceding_max(F.col("_highest"), [key], ["_slice"]).alias("_carried"),
        )
    )
    hot_result = partitioned.join(
        F.broadcast(preceding_maxima), [key, "_slice"]
    ).select(
        *df.columns,
        F.greatest("_carried", _preceding_max(value, [key, "_slice"], order_by)).alias(
            output_col
        ),
    )
    return (
        df.filter(~hot_keys.match())
        .withColumn(output_col, _preceding_max(value, [key], order_by))
        .unionByName(hot_result)
    )


def with_rank(
    df: DataFrame,
    output_col: str,
    value_col: str,
    keys: Sequence[str] = (),
    band_width: int = 500,
) -> DataFrame:
    """Add the rank as ``output_col``: 1 plus the number of rows with the same ``keys`` and a greater ``value_col``.

    ``value_col`` is a decimal; neither it nor the keys may be null. ``df`` is read twice and should be materialized.

    Rows are counted per distinct value, and the values are ranked within bands of ``band_width``. The fixed decimal
    scale bounds the number of values per band. Only per-band totals are gathered into one task, never the input rows.
    """
    value_counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("_rows"))
    value_counts = value_counts.withColumn(
        "_band", F.floor(F.col(value_col) / band_width)
    )
    # Add an offset row per band with the row count of all higher bands. Its value is null, so it sorts first.
    band_offsets = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn("_rows", _count_higher_rows(keys, "_band"))
    )
    ranks = (
        value_counts.unionByName(band_offsets, allowMissingColumns=True)
        .select(
            *keys,
            value_col,
            (_count_higher_rows([*keys, "_band"], value_col) + 1).alias(output_col),
        )
        .filter(F.col(value_col).isNotNull())
    )
    return skew_safe_join(
        df, materialize_for_size_estimate(ranks), [*keys, value_col]
    ).select(*df.columns, output_col)


def _preceding_max(
    value: Column, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    return F.max(value).over(
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _count_higher_rows(keys: Sequence[str], value_col: str) -> Column:
    return F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy(F.desc_nulls_first(value_col))
    ) - F.col("_rows")
