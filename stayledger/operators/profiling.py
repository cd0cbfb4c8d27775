"""Source data profiling, used to decide on quality checks and load settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.money import percent, sum_or_zero
from stayledger.functions.text import normalize_code, strip
from stayledger.schemas import TEXT, Entity, Field

CODE_COLUMNS = ("status", "booking_source", "payment_mode")


def column_profile(rows: DataFrame, entity: Entity) -> DataFrame:
    """Profile all columns in one scan: null counts, blank and padded counts for text, and min/max for other types."""

    def profile_field(field: Field) -> Column:
        null_text = F.lit(None).cast(TEXT)
        text = F.col(field.name) if field.kind == TEXT else null_text
        min_value, max_value = (
            null_text if field.kind == TEXT else agg_fn(field.name).cast(TEXT)
            for agg_fn in (F.min, F.max)
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(field.name)).alias("null_values"),
            F.count_if(strip(text) == "").alias("blank_values"),
            F.count_if(strip(text) != text).alias("padded_values"),
            min_value.alias("lowest"),
            max_value.alias("highest"),
        )

    return rows.agg(
        F.array(*map(profile_field, entity.fields)).alias("columns")
    ).select(F.inline("columns"))


def overlong_text(rows: DataFrame, entity: Entity) -> DataFrame:
    """For each text column, count the values exceeding its declared length and report the maximum length found."""
    length_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.max_length).alias("declared_length"),
            F.count_if(F.length(field.name) > field.max_length).alias("too_long"),
            F.max(F.length(field.name)).alias("longest"),
        )
        for field in entity.fields
        if field.max_length
    ]
    return rows.agg(F.array(*length_stats).alias("columns")).select(F.inline("columns"))


def repeated_keys(rows: DataFrame, entity: Entity) -> DataFrame:
    """Find duplicate keys. ``distinct_versions`` is 1 when the rows are exact duplicates."""
    versions = (
        rows.filter(F.col(entity.key).isNotNull())
        .groupBy(*entity.columns)
        .agg(F.count("*").alias("copies"))
    )
    return (
        versions.groupBy(F.col(entity.key).alias("key_value"))
        .agg(
            F.sum("copies").alias("row_count"), F.count("*").alias("distinct_versions")
        )
        .filter(F.col("row_count") > 1)
    )


def find_code_variants(
    stays: DataFrame, columns: Sequence[str] = CODE_COLUMNS
) -> DataFrame:
    """Find codes that differ from their most frequent spelling only in case or padding, with stay counts and revenue.

    Reports compare codes exactly, so these stays appear as separate report rows or are not counted as in house.
    """
    frequency_window = Window.partitionBy(
        "column_name", normalize_code("spelling")
    ).orderBy(F.desc("stays"), "spelling")
    combinations = stays.groupBy(*columns).agg(
        F.count("*").alias("stays"), F.sum("total_amount").alias("revenue")
    )
    return (
        combinations.unpivot(
            ["stays", "revenue"], list(columns), "column_name", "spelling"
        )
        .groupBy("column_name", "spelling")
        .agg(
            F.sum("stays").alias("stays"), sum_or_zero("revenue").alias("total_revenue")
        )
        .withColumn("usual_spelling", F.first("spelling").over(frequency_window))
        .filter(F.col("spelling") != F.col("usual_spelling"))
        .select("column_name", "spelling", "usual_spelling", "stays", "total_revenue")
    )


def summarize_delivery_lag(updates: DataFrame) -> DataFrame:
    """Count rows per nightly export by the days between update and delivery. The lag is null for undated rows.

    ``covered_pct`` is the percentage of the export that a load picks up with a lookback window of that many days.
    """
    export_window = Window.partitionBy("export_date")
    cumulative_rows = F.sum("stay_rows").over(
        export_window.orderBy(F.asc_nulls_last("days_late"))
    )
    cumulative_pct = percent(cumulative_rows, F.sum("stay_rows").over(export_window))
    return (
        updates.groupBy(
            "export_date", F.datediff("export_date", "last_updated").alias("days_late")
        )
        .agg(F.count("*").alias("stay_rows"))
        .withColumn(
            "covered_pct", F.when(F.col("days_late").isNotNull(), cumulative_pct)
        )
    )
