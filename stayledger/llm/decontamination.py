"""Detect and drop documents that contain an exact or near-duplicate copy of a benchmark item.

Every document window with the size of some item is fingerprinted and looked up in a Hamming index of the items
(:mod:`~stayledger.llm.window_index`). Candidates are verified by weighted containment of the item's shingles. Case and
punctuation are ignored. Texts and items that are null or have no words never match, and a text shorter than an item is
compared in full. An item shorter than a shingle would occur by chance, so it must match the entire document.

Items are broadcast in size-bounded blocks, one scan per block, so documents are never shuffled. Blocks are staged in
shared scratch space. Each block's result is materialized and its broadcast released before the next is loaded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from stayledger.llm.batches import make_text_udf
from stayledger.llm.expressions import sanitize_text
from stayledger.llm.window_index import MatchConfig, WindowIndex
from stayledger.runtime.files import Location
from stayledger.runtime.scratch import materialize, create_scratch_folder, write_scratch

BLOCK_BYTES = 16 << 20

# Per-item overhead added to the text size, which also bounds the number of items in a block.
_ITEM_OVERHEAD_BYTES = 1_000
_SLICE_BITS = 16
_MATCH_FIELDS = {
    "first_word": pa.int64(),
    "n_words": pa.int64(),
    "distance": pa.int32(),
    "similarity": pa.float64(),
}


class _BenchmarkBlock(NamedTuple):
    item_ids: list
    index: WindowIndex
    result: pa.DataType

    def matches(self, texts: pa.Array) -> pa.Array:
        matches = self.index.search(texts)
        return pa.array(
            [
                [(self.item_ids[match.item], *match[1:]) for match in row]
                for row in matches
            ],
            self.result,
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per matching pair of a ``docs`` row and a ``benchmark`` row (``item_id``, ``text``).

    The output has ``doc_id``, ``item_id``, the zero-based ``first_word`` and ``n_words`` of the most similar window,
    the fingerprint ``distance`` and the ``similarity``. Clean documents produce no rows, and the result is empty if
    either input is. Null and duplicate ids are passed through, and other columns are ignored.
    """
    dfs = _scan_blocks(
        benchmark,
        matching,
        block_bytes,
        lambda matches: docs.select("doc_id", F.inline(matches)),
    )
    return reduce(DataFrame.unionByName, dfs)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` that match no benchmark item, unchanged. Rows are filtered by text, not by id."""

    def filter_clean_docs(matches: Column) -> DataFrame:
        return docs.where(F.size(matches) == 0)

    for clean_docs in _scan_blocks(benchmark, matching, block_bytes, filter_clean_docs):
        docs = clean_docs
    return docs


def _scan_blocks(
    benchmark: DataFrame,
    matching: MatchConfig,
    block_bytes: int,
    scan_fn: Callable[[Column], DataFrame],
) -> Iterator[DataFrame]:
    """Yield ``scan_fn`` applied to each block's column of matches. All results but the last are materialized."""
    spark = benchmark.sparkSession
    items = benchmark.select("item_id", sanitize_text().alias("text"))
    return_type = pa.list_(
        pa.struct({"item_id": to_arrow_type(items.schema[0].dataType), **_MATCH_FIELDS})
    )
    blocks = _split_into_blocks(items, block_bytes)
    for block in blocks:
        rows = block.select("item_id", "text").collect()
        index = WindowIndex(pa.array([text for _, text in rows], pa.string()), matching)
        broadcast = spark.sparkContext.broadcast(
            _BenchmarkBlock([item_id for item_id, _ in rows], index, return_type)
        )
        result = scan_fn(
            make_text_udf(spark, _BenchmarkBlock.matches, broadcast, return_type)(
                sanitize_text()
            )
        )
        if block is not blocks[-1]:
            result = materialize(result)
            broadcast.destroy()
        yield result


def _split_into_blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Stage ``items`` as one or more blocks, each exceeding ``block_bytes`` by at most one item."""
    spark = items.sparkSession
    item_bytes = F.octet_length("text").cast("long") + _ITEM_OVERHEAD_BYTES
    staged = write_scratch(
        items.withColumn("position", F.monotonically_increasing_id()),
        size=F.sum(item_bytes),
    )
    if (staged.figures["size"] or 0) <= block_bytes:
        return [staged.rows]
    # Compute the running size within slices of consecutive items, so only slice totals go to a single partition.
    sliced = staged.rows.withColumns(
        {"size": item_bytes, "slice": F.shiftright("position", _SLICE_BITS)}
    )
    totals = sliced.groupBy("slice").agg(F.sum("size").alias("size"))
    starts = totals.select(
        "slice",
        (F.sum("size").over(Window.orderBy("slice")) - F.col("size")).alias("start"),
    )
    offset = (
        F.col("start")
        + F.sum("size").over(Window.partitionBy("slice").orderBy("position"))
        - F.col("size")
    )
    with_block = sliced.join(starts, "slice").select(
        *items.columns, F.floor(offset / block_bytes).alias("block")
    )
    folder = f"{create_scratch_folder(spark, 'benchmark')}/blocks"
    with_block.write.partitionBy("block").parquet(folder)
    return [
        spark.read.schema(items.schema).parquet(f"{folder}/{name}")
        for name in Location(spark, folder).names()
    ]
