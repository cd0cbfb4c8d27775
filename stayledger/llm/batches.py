"""Run NumPy and Arrow code in Spark tasks, processing text in chunks to bound worker memory."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from stayledger.runtime.scratch import create_application_file

MAX_CHUNK_BYTES = 2 << 20

Model = TypeVar("Model")
Batches = Iterator[pa.RecordBatch]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def make_text_udf(
    spark: SparkSession,
    func: Callable[[Model, pa.Array], pa.Array],
    model: Model | Broadcast[Model],
    return_type: pa.DataType,
    by_length: bool = False,
) -> Callable[[Column], Column]:
    """Create a UDF that calls ``func(model, texts)`` and returns one ``return_type`` value per non-null text.

    ``model`` is broadcast and must have a bounded size. Workers reuse it across tasks, so it may hold caches.
    ``texts`` totals at most ``MAX_CHUNK_BYTES`` or is a single oversized text; ``by_length`` groups texts of similar
    length. To release the model afterwards, pass in your own broadcast variable.
    """
    broadcast_model = (
        model if isinstance(model, Broadcast) else spark.sparkContext.broadcast(model)
    )

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in filter(len, batches):
            chunks = list(
                chunk_indices(
                    pc.binary_length(texts).to_numpy(), MAX_CHUNK_BYTES, by_length
                )
            )
            results = (
                func(broadcast_model.value, texts.take(indices).cast(pa.string())).cast(
                    return_type
                )
                for indices in chunks
            )
            if by_length:
                yield pa.concat_arrays(results).take(np.argsort(np.concatenate(chunks)))
            else:
                yield from results

    return make_batch_udf(spark, process_batches, return_type)


def make_batch_udf(
    spark: SparkSession,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    return_type: pa.DataType,
):
    """Ship this package to the executors and wrap ``func`` in an ``arrow_udf`` that iterates over a task's batches."""
    _ship_package(spark)
    return F.arrow_udf(func, from_arrow_type(return_type))


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Ship this package to the executors and apply ``transform`` with ``df.mapInArrow``."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(transform, from_arrow_schema(schema))


def chunk_indices(
    sizes: np.ndarray, limit: int, by_size: bool = False
) -> Iterator[np.ndarray]:
    """Yield index chunks whose sizes total at most ``limit``, in input or size order. Oversized items get their own."""
    order = np.argsort(sizes, kind="stable") if by_size else np.arange(len(sizes))
    prefix_sums, start = offsets(sizes[order]), 0
    while start < len(order):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + limit, side="right"))
            - 1,
        )
        yield order[start:stop]
        start = stop


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum ``values[bounds[i]:bounds[i + 1]]`` for each ``i``. Empty segments sum to zero."""
    is_nonempty = np.diff(bounds) > 0
    sums = np.add.reduceat(values, bounds[:-1][is_nonempty], axis=0)
    totals = np.zeros((len(is_nonempty), *values.shape[1:]), sums.dtype)
    totals[is_nonempty] = sums
    return totals


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array without nulls."""
    _, offsets_buffer, data = values.buffers()
    if data is None or not len(values):
        return np.empty(0, np.uint8), np.zeros(len(values) + 1, np.int32)
    bounds = np.frombuffer(offsets_buffer, np.int32, len(values) + 1, 4 * values.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def from_byte_buffers(
    data_type: pa.DataType, values: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Build a string or binary array whose element ``i`` shares the memory of ``values[bounds[i]:bounds[i + 1]]``."""
    byte_offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        data_type,
        len(bounds) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def to_list_array(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build a list array whose element ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def _ship_package(spark: SparkSession) -> None:
    """Ship the library's modules to the executors once per SparkContext, so it need not be installed there."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(__file__).parents[1]
        zip_buffer = io.BytesIO()
        # If this is not a directory, the package was imported from an archive submitted with the application.
        if package_dir.is_dir():
            with zipfile.ZipFile(zip_buffer, "w") as archive:
                for module in sorted(package_dir.rglob("*.py")):
                    archive.writestr(
                        module.relative_to(package_dir.parent).as_posix(),
                        module.read_bytes(),
                    )
            spark.sparkContext.addPyFile(
                create_application_file(
                    spark, f"{package_dir.name}-modules.zip", zip_buffer.getvalue()
                )
            )
        _shipped_contexts.add(spark.sparkContext)
