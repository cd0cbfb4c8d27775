"""Parse numbered CSV lines into typed rows and rejected lines, and build data quality reports.

Most functions here take *bound* lines: ``file_id``, ``line_no``, ``line_text`` and the ``layout`` of
their file, which holds the expected field count and the position of each standard column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.csv_cells import (
    is_null_marker,
    parse_timestamp,
    split_fields,
    parse_cell,
    unquoted,
)
from stayledger.functions.money import or_zero
from stayledger.operators.joins import skew_safe_join
from stayledger.runtime.scratch import materialize_for_size_estimate
from stayledger.schemas import STAY, Entity

# Rejection reason for the lines of a file without a valid header.
REJECTED_FILE = "rejected_file"


class ColumnBinding(Enum):
    """How CSV fields map to columns: by header name, or by position in standard order, ignoring the header."""

    BY_NAME = "name"
    BY_POSITION = "position"


@dataclass(frozen=True)
class Dialect:
    """Parsing options for a source whose files differ from the standard format.

    ``date_formats`` lists additional date and timestamp formats as Spark patterns, such as ``dd-MMM-yyyy HH:mm``.
    If one matches a stay's ``LastUpdated``, it is also used to parse the change time. ``multiline`` allows quoted
    fields to span lines.
    """

    date_formats: tuple[str, ...] = ()
    multiline: bool = False


STANDARD_DIALECT = Dialect()


def with_layout(
    headers_df: DataFrame, entity: Entity, binding: ColumnBinding
) -> DataFrame:
    """Replace ``header``, the file's first line, with ``layout``, which is null if the file must be rejected."""
    if binding is ColumnBinding.BY_POSITION:
        return headers_df.withColumn("layout", _standard_layout(entity)).drop("header")
    names = F.transform(
        split_fields(F.col("header")), lambda field: F.trim(unquoted(field))
    )
    positions = F.transform(
        F.lit(entity.headers),
        lambda name: (F.array_position("names", name) - 1).cast("int"),
    )
    layout = F.when(
        F.array_min("places") >= 0,
        F.struct(F.array_size("names").alias("width"), "places"),
    )
    layout_df = (
        headers_df.withColumn("names", names)
        .withColumn("places", positions)
        .withColumn("layout", layout)
    )
    return layout_df.drop("header", "names", "places")


def bind_columns(df: DataFrame, entity: Entity) -> DataFrame:
    """Add the layout parsed from each file's header to the already numbered lines of a CSV archive."""
    headers_df = df.filter(F.col("line_no") == 1).select(
        "file_id", F.col("line_text").alias("header")
    )
    return skew_safe_join(
        df,
        materialize_for_size_estimate(
            with_layout(headers_df, entity, ColumnBinding.BY_NAME)
        ),
        ["file_id"],
    )


def parse_lines(
    bound_df: DataFrame, entity: Entity, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse each data line into its file id, line number and typed values, splitting it only once.

    Invalid cells become null. A rejected line has null values but keeps its ``line_text`` and rejection ``reason``.
    """
    values = [
        parse_cell(F.col(field.name), field, date_formats).alias(field.name)
        for field in entity.fields
    ]
    if entity is STAY:
        values.append(
            parse_timestamp(F.col(entity.recency), date_formats).alias("change_time")
        )
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("line_text")).alias(
        "line_text"
    )
    return _extract_cells(bound_df, entity).select(
        "file_id", "line_no", *values, rejected_text, "reason"
    )


def rejected_lines(bound_df: DataFrame) -> DataFrame:
    """Return the data lines that fail validation, unchanged, with their rejection ``reason``."""
    return (
        _validate_lines(bound_df)
        .filter(F.col("reason").isNotNull())
        .select("file_id", "line_no", "line_text", "reason")
    )


def build_file_report(
    bound_df: DataFrame, rejected_df: DataFrame, entity: Entity
) -> DataFrame:
    """Report each file's line counts and header state: ``standard``, a valid ``variant`` or ``rejected``.

    ``rejected_df`` is the output of :func:`rejected_lines`. Pass the stored copy to avoid splitting the lines again.
    """
    layout = F.col("layout")
    rejected_count = or_zero("count")
    header_state = F.when(layout.isNull(), "rejected").when(
        layout == _standard_layout(entity), "standard"
    )
    return (
        bound_df.groupBy(
            "file_id", header_state.otherwise("variant").alias("header_state")
        )
        .agg(F.count_if(F.col("line_no") != 1).alias("data_lines"))
        .join(rejected_df.groupBy("file_id").count(), "file_id", "left")
        .withColumns(
            {
                "accepted_lines": F.col("data_lines") - rejected_count,
                "rejected_lines": rejected_count,
            }
        )
        .drop("count")
    )


def build_cell_report(bound_df: DataFrame, entity: Entity) -> DataFrame:
    """Count the cells, null markers and parse failures in each standard column of the accepted lines."""
    column_stats = []
    for field in entity.fields:
        cell = F.col(field.name)
        cell_count = F.count("*")
        null_marker_count = F.count_if(is_null_marker(cell))
        column_stats.append(
            F.struct(
                F.lit(field.header).alias("column_name"),
                cell_count.alias("cells"),
                null_marker_count.alias("null_markers"),
                (
                    cell_count - null_marker_count - F.count(parse_cell(cell, field))
                ).alias("bad_cells"),
            )
        )
    accepted_df = _extract_cells(bound_df, entity).filter(F.col("reason").isNull())
    return accepted_df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def _standard_layout(entity: Entity) -> Column:
    num_fields = len(entity.fields)
    return F.struct(
        F.lit(num_fields).alias("width"),
        F.sequence(F.lit(0), F.lit(num_fields - 1)).alias("places"),
    )


def _validate_lines(bound_df: DataFrame) -> DataFrame:
    """Split the data lines into ``fields`` and add a rejection ``reason``, which is null for valid lines."""
    # Wrap the split in a generator so the optimizer does not inline it into every filter that references it.
    fields = F.explode_outer(F.array(split_fields(F.col("line_text"))))
    reason = (
        F.when(F.col("layout").isNull(), REJECTED_FILE)
        .when(F.col("fields").isNull(), "malformed")
        .when(F.array_size("fields") != F.col("layout.width"), "field_count")
    )
    return (
        bound_df.filter(F.col("line_no") != 1)
        .withColumn("fields", fields)
        .withColumn("reason", reason)
    )


def _extract_cells(bound_df: DataFrame, entity: Entity) -> DataFrame:
    """Validate the lines and extract the unquoted text of each standard column, or null for rejected lines."""
    fields = F.when(F.col("reason").isNull(), F.col("fields"))
    positions = F.col("layout.places")
    df = _validate_lines(bound_df).withColumns(
        {name: fields[positions[i]] for i, name in enumerate(entity.columns)}
    )
    return df.withColumns({name: unquoted(F.col(name)) for name in entity.columns})
