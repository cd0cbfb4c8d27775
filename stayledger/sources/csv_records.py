"""Reassemble CSV records whose quoted fields span lines, without processing a whole file in one task.

A line's ending quote state depends on earlier lines only through its initial state: outside or inside quotes. Each
chunk of lines is evaluated for both initial states at once, then one summary row per chunk resolves the actual state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stayledger.functions.csv_cells import has_unclosed_quote, is_well_formed
from stayledger.operators.joins import skew_safe_join
from stayledger.runtime.scratch import materialize

CHUNK_LINES = 100_000

# A quote left open for more lines than this is treated as malformed input.
MAX_RECORD_LINES = 100_000

_BOUND_LINE_COLUMNS = ("file_id", "line_no", "line_text", "layout")


def merge_multiline_records(bound_df: DataFrame) -> DataFrame:
    """Merge each record into one bound line, joined with line feeds and keeping its first line number.

    Lines that do not form a well-formed record stay separate, so a line truncated inside quotes affects no others.
    """
    lines_df = _with_record_start(bound_df.filter(F.col("line_no") != 1))
    first_line = F.col("first_line")
    segment = F.floor((F.col("line_no") - first_line) / MAX_RECORD_LINES).alias("piece")
    records_df = lines_df.groupBy("file_id", "layout", first_line, segment).agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line_text"))).alias("lines")
    )
    merged_text = F.array_join("lines.line_text", "\n")
    merged_record = F.array(
        F.struct(first_line.alias("line_no"), merged_text.alias("line_text"))
    )
    output_lines = F.when(
        (F.col("piece") == 0) & is_well_formed(merged_text), merged_record
    ).otherwise(F.col("lines"))
    return records_df.select("file_id", F.inline(output_lines), "layout")


def _with_record_start(bound_df: DataFrame) -> DataFrame:
    """Add ``first_line``, the line number at which each line's record starts.

    Intermediate arrays hold one value per initial quote state: outside quotes (0) and inside quotes (1).
    """
    text = F.col("line_text")
    prefixed = F.concat(F.lit('"'), "line_text")
    may_continue = has_unclosed_quote(prefixed) | is_well_formed(prefixed)
    end_states = F.array(
        has_unclosed_quote(text),
        has_unclosed_quote(F.when(may_continue, prefixed).otherwise(text)),
    )
    chunk_window = Window.partitionBy("file_id", "chunk").orderBy("line_no")

    def find_record_start(initial_state: int) -> Column:
        continues = (
            F.lag(F.col("inside")[initial_state], default=bool(initial_state)).over(
                chunk_window
            )
            & may_continue
        )
        return F.max(F.when(~continues, F.col("line_no"))).over(chunk_window)

    lines_df = materialize(
        bound_df.withColumns(
            {"chunk": F.floor(F.col("line_no") / CHUNK_LINES), "inside": end_states}
        )
        .withColumn("inside", _cumulative_quote_state(chunk_window))
        .withColumn("starts", F.array(find_record_start(0), find_record_start(1)))
    )
    file_window = Window.partitionBy("file_id").orderBy("chunk")
    record_start = F.col("starts")[F.col("case")]
    chunks_df = (
        lines_df.groupBy("file_id", "chunk")
        .agg(*(F.max_by(name, "line_no").alias(name) for name in ("inside", "starts")))
        .withColumn("inside", _cumulative_quote_state(file_window))
        .withColumn(
            "case",
            F.lag(F.col("inside")[0], default=False).over(file_window).cast("int"),
        )
        .withColumn(
            "carried",
            F.max(record_start).over(
                file_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
    )
    resolved_df = skew_safe_join(
        lines_df, materialize(chunks_df.drop("inside", "starts")), ["file_id", "chunk"]
    )
    return resolved_df.select(
        *_BOUND_LINE_COLUMNS, F.coalesce(record_start, "carried").alias("first_line")
    )


def _cumulative_quote_state(order: WindowSpec) -> Column:
    """Compose the ``inside`` transitions through the current row. Each row preserves, toggles or resets the state."""
    from_outside = F.col("inside")[0]
    from_inside = F.col("inside")[1]
    is_toggled = F.count_if(from_outside & ~from_inside).over(order) % 2 == 1
    reset_state = F.last(
        F.when(from_outside == from_inside, from_outside != is_toggled),
        ignorenulls=True,
    ).over(order)
    return F.array(
        *(
            F.coalesce(reset_state, F.lit(initial_state)) != is_toggled
            for initial_state in (False, True)
        )
    )
