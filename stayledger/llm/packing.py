"""Pack documents into training sequences with best-fit decreasing, splitting only those longer than a sequence.

See Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024). The steps are :func:`tokenize_and_split`,
:func:`pack_pieces` and, to build a trainer's input, :func:`assemble_sequences`. Token ids are stored in binary columns
as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stayledger.llm.batches import (
    make_batch_udf,
    from_byte_buffers,
    to_list_array,
    offsets,
    ranges,
    to_byte_buffers,
    make_text_udf,
)
from stayledger.llm.byte_bpe import (
    PLAIN_WORD,
    ByteBpe,
    BoundedCache,
    build_byte_translation_table,
)
from stayledger.llm.expressions import sanitize_text

_PIECES_TYPE = pa.list_(
    pa.struct(
        [("start", pa.int64()), ("length", pa.int64()), ("token_ids", pa.binary())]
    )
)
_PLACEMENT_TYPE = pa.struct([("sequence_id", pa.int64()), ("offset", pa.int64())])
_SEQUENCE_BITS = 36


def tokenize_and_split(
    docs: DataFrame, tokenizer: ByteBpe, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of ``capacity`` tokens; only the first may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``token_ids``.
    A null or empty text produces one piece containing only ``end_id``. Each row is split independently, even if its id
    is null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    split_udf = make_text_udf(
        docs.sparkSession,
        _DocumentSplitter.cut,
        _DocumentSplitter(tokenizer, capacity, end_id),
        _PIECES_TYPE,
    )
    return docs.select(
        "doc_id", F.posexplode(split_udf(sanitize_text())).alias("piece", "cut")
    ).select("doc_id", "piece", "cut.*")


def shard_count(docs: DataFrame, docs_per_shard: int = 20_000) -> int:
    """Return the number of shards for packing ``docs``. Each shard leaves about one sequence partially filled."""
    return max(1, math.ceil(docs.count() / docs_per_shard))


def pack_pieces(pieces: DataFrame, capacity: int, shards: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset``, replacing any columns with those names.

    Pieces are hash-partitioned into ``shards``, so each shard has the corpus's length distribution. Spark sorts each
    shard by descending length, breaking ties by ``doc_id`` and ``piece``, and Python streams through the lengths,
    keeping only the open sequences in memory. The result does not depend on how the input is partitioned. A ``length``
    that is null or outside 1 to ``capacity`` fails the job.
    """

    def assign_placements(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        current_shard, sequences = None, None
        for batch in batches:
            placements = []
            for shard_id, length in zip(
                *(field.to_pylist() for field in batch.flatten())
            ):
                if shard_id != current_shard:
                    current_shard = shard_id
                    sequences = OpenSequences(
                        capacity, first_id=shard_id << _SEQUENCE_BITS
                    )
                placements.append(sequences.place(length))
            yield pa.array(placements, _PLACEMENT_TYPE)

    shard = F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(shards))
    sorted_pieces = (
        pieces.drop(*_PLACEMENT_TYPE.names)
        .select(shard.alias("shard"), F.struct("*").alias("row"))
        .repartitionById(shards, F.col("shard").cast("int"))
        .sortWithinPartitions("shard", F.desc("row.length"), "row.doc_id", "row.piece")
    )
    # Placement depends on preceding rows. Mark the UDF nondeterministic so that the optimizer
    # does not remove the sort or push filters below it.
    placement_udf = make_batch_udf(
        pieces.sparkSession, assign_placements, _PLACEMENT_TYPE
    ).asNondeterministic()
    return sorted_pieces.withColumn(
        "place", placement_udf(F.struct("shard", "row.length"))
    ).select("row.*", "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' ``doc_ids``, ``offsets`` and concatenated ``token_ids``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
        )
    )


class OpenSequences:
    """Partially filled sequences, indexed by free space in a segment tree.

    Leaf ``r`` holds ``r`` if some sequence has exactly ``r`` tokens free, and 0 otherwise; an internal node holds the
    maximum of its children. Descending left whenever the left child is large enough finds the best fit in
    ``log(capacity)`` steps.
    """

    def __init__(self, capacity: int, first_id: int = 0):
        self._capacity, self._next_id = capacity, first_id
        self._leaves = 1 << (capacity - 1).bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Add a piece to the best-fit sequence, or to a new one if none fits. Return the sequence id and offset."""
        if length is None or not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens does not suit sequences of {self._capacity}"
            )
        if self._tree[1] < length:
            sequence_id = self._next_id
            free_space = self._capacity
            self._next_id += 1
        else:
            free_space = self._tightest(length)
            sequence_id = self._with_room[free_space].pop()
            self._refresh(free_space)
        if free_space > length:
            self._with_room[free_space - length].append(sequence_id)
            self._refresh(free_space - length)
        return sequence_id, self._capacity - free_space

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def _refresh(self, free_space: int) -> None:
        tree, node = self._tree, self._leaves + free_space
        tree[node] = free_space if self._with_room[free_space] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


class _DocumentSplitter:
    """Tokenize and split documents on a worker, caching the token ids of each text chunk."""

    def __init__(self, tokenizer: ByteBpe, capacity: int, end_id: int):
        self._tokenizer = tokenizer
        self._capacity = capacity
        self._end_id = end_id

    def cut(self, texts: pa.Array) -> pa.Array:
        ids, token_counts = self._encode(texts)
        piece_counts = -(-token_counts // self._capacity)
        ends = np.repeat(token_counts, piece_counts) + self._capacity * ranges(
            1 - piece_counts, piece_counts
        )
        starts = np.maximum(ends - self._capacity, 0)
        fields = [
            starts,
            ends - starts,
            from_byte_buffers(pa.binary(), ids, offsets(ends - starts)),
        ]
        return to_list_array(
            pa.StructArray.from_arrays(fields, fields=list(_PIECES_TYPE.value_type)),
            offsets(piece_counts),
        )

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id after each text, and the token count per text."""
        chunks = self._tokenizer.chunks(texts)
        encoded_chunks = pa.array(
            list(map(self._chunk_ids.__getitem__, chunks.vocabulary.to_numpy(False))),
            pa.binary(),
        )
        data, bounds = to_byte_buffers(
            pc.binary_join(
                to_list_array(encoded_chunks.take(chunks.ids), chunks.bounds), b""
            )
        )
        bounds = bounds.astype(np.int64) // 4
        return (
            np.insert(data.view("<u4"), bounds[1:], self._end_id),
            np.diff(bounds) + 1,
        )

    @cached_property
    def _chunk_ids(self) -> BoundedCache:
        tokenizer = Tokenizer.from_str(self._tokenizer.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        apply_bpe = tokenizer.model.tokenize
        translation_table = build_byte_translation_table()

        def encode(chunk: str) -> bytes:
            if PLAIN_WORD.fullmatch(chunk):
                ids = [
                    token.id for token in apply_bpe(chunk.translate(translation_table))
                ]
            else:
                ids = tokenizer.encode(chunk, add_special_tokens=False).ids
            return pack(f"<{len(ids)}I", *ids)

        return BoundedCache(encode)
