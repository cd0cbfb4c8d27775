"""Read a folder of CSV files as numbered lines, each with its file's column layout.

Each file has a unique ``file_id``, and later files have higher ids. Ids follow the natural sort order of the full
file names (digit sequences compare numerically), with ties broken by folder. A very large file may arrive as a
subfolder like ``file_id=7``, which sets its id explicitly and holds its consecutive parts; only the first has a header.

Files are split across tasks like any text input. A first scan counts the lines in each block and extracts the
headers. Joining this small index back to the lines numbers them without sorting or shuffling them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayledger.runtime.files import get_stream_options
from stayledger.runtime.parquet import create_empty_df
from stayledger.runtime.scratch import materialize
from stayledger.schemas import LONG, Entity
from stayledger.sources.csv_lines import ColumnBinding, with_layout

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_TEXT_SCHEMA = "value string"
_MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"
_BLOCK_KEYS = ["path", "block_start"]


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    entity: Entity,
    binding: ColumnBinding = ColumnBinding.BY_NAME,
    last_id: int = 0,
) -> DataFrame:
    """Recursively read the files in ``folder`` as bound lines (see :mod:`~stayledger.sources.csv_lines`).

    ``folder`` may be a glob pattern. Files without an explicit id get ids above ``last_id`` and all explicit ids.
    """
    df = _with_block(
        _get_fixed_split_session(spark)
        .read.schema(_TEXT_SCHEMA)
        .options(**_TEXT_OPTIONS)
        .text(folder)
    )
    # Union with an empty DataFrame to attach the scan to the caller's session.
    return number_lines(
        create_empty_df(spark, df.schema).union(df), entity, binding, last_id
    )


def stream_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the files that arrive in ``folder``. Pass each micro-batch to :func:`number_lines`."""
    options = _TEXT_OPTIONS | get_stream_options(spark)
    return _with_block(
        spark.readStream.schema(_TEXT_SCHEMA).options(**options).text(folder)
    )


def number_lines(
    text_df: DataFrame, entity: Entity, binding: ColumnBinding, last_id: int
) -> DataFrame:
    """Convert the scanned text of complete files to bound lines. Spark broadcasts the index if it is small enough."""
    lines_df = text_df.withColumn("serial", F.monotonically_increasing_id())
    index_df = materialize(
        with_layout(_build_block_index(lines_df, entity, last_id), entity, binding)
    )
    offset = F.col("serial") - F.col("first_serial")
    line_no = F.when(
        offset.between(0, F.col("lines") - 1), F.col("lines_before") + offset + 1
    ).otherwise(
        F.raise_error(
            F.concat(F.lit("file or split size changed while reading "), "path")
        )
    )
    return lines_df.join(index_df, _BLOCK_KEYS, "left").select(
        "file_id", line_no.alias("line_no"), "line_text", "layout"
    )


def _get_fixed_split_session(spark: SparkSession) -> SparkSession:
    """Return a session configured like ``spark`` whose file splits do not depend on the number of active executors."""
    session = spark.newSession()
    for name, value in {
        _MIN_SPLITS_SETTING: spark.sparkContext.defaultParallelism,
        **spark.conf.getAll,
    }.items():
        # File system settings have no "spark." prefix, and application-wide settings are already shared.
        if not name.startswith("spark.") or spark.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def _with_block(df: DataFrame) -> DataFrame:
    """Return each line without its line ending (LF or CRLF), along with its source file path and block offset."""
    line = F.col("value")
    line_text = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
        line
    )
    return df.select(
        line_text, "_metadata.file_path", "_metadata.file_block_start"
    ).toDF("line_text", *_BLOCK_KEYS)


def _build_block_index(lines_df: DataFrame, entity: Entity, last_id: int) -> DataFrame:
    """Return one row per block: file id, file header, first serial number, line count and line offset in the file."""
    # A valid header contains the id column name. Keeping only the text of such lines makes this hash aggregation cheap.
    is_header_candidate = (F.col("block_start") == 0) & F.col("line_text").contains(
        entity.headers[0]
    )
    blocks_df = (
        lines_df.groupBy(
            *_BLOCK_KEYS,
            F.when(is_header_candidate, F.col("line_text")).alias("opening"),
        )
        .agg(F.count("*").alias("lines"), F.min("serial").alias("serial"))
        .groupBy(*_BLOCK_KEYS)
        .agg(
            F.sum("lines").alias("lines"),
            F.min("serial").alias("first_serial"),
            F.min_by("opening", "serial").alias("opening"),
        )
        .withColumn("file", F.regexp_replace("path", r"(/file_id=-?\d+)/.*", "$1"))
    )
    file_window = Window.partitionBy("file").orderBy(F.length("path"), *_BLOCK_KEYS)
    return blocks_df.select(
        *_BLOCK_KEYS,
        "first_serial",
        "lines",
        _assign_file_id(F.col("file"), last_id).alias("file_id"),
        (F.sum("lines").over(file_window) - F.col("lines")).alias("lines_before"),
        F.first("opening").over(file_window).alias("header"),
    )


def _assign_file_id(file_uri: Column, last_id: int) -> Column:
    """Return the explicit id, or the next unused id in name order. The global window holds only one row per block."""
    path = F.url_decode(F.replace(file_uri, F.lit("+"), F.lit("%2B")))
    name = F.substring_index(path, "/", -1)
    explicit_id = F.regexp_extract(name, "^file_id=(.*)", 1).try_cast(LONG)
    name_window = Window.orderBy(
        explicit_id.isNotNull(),
        _natural_sort_key(name),
        _natural_sort_key(path),
        file_uri,
    )
    unbounded_window = name_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    max_used_id = F.greatest(F.max(explicit_id).over(unbounded_window), F.lit(last_id))
    return F.coalesce(explicit_id, max_used_id + F.dense_rank().over(name_window))


def _natural_sort_key(name: Column) -> Column:
    """Return a sort key that compares digit sequences of any length numerically."""
    tokens = F.regexp_extract_all(name, F.lit(r"(?:0(?=[0-9]))*+([0-9]+|[^0-9])"), 1)
    return F.transform(
        tokens,
        lambda token: F.struct(
            F.regexp_replace(token, "[0-9]+", "0"), F.length(token), token
        ),
    )
