"""Count BPE tokens without materializing them: the token count is the byte count minus the merges applied."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from stayledger.llm.batches import segment_sums, make_text_udf
from stayledger.llm.byte_bpe import (
    PLAIN_WORD,
    ByteBpe,
    BoundedCache,
    build_byte_translation_table,
)
from stayledger.llm.expressions import sanitize_text


def count_tokens(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full ``text``, overwriting existing columns with those names.

    Counts match the tokenizer's output without BOS or EOS tokens; a special string in the text counts as one token.
    Null and empty texts count as 0. Rows are counted independently, regardless of other columns or duplicates, and
    empty input produces empty output. Requires no shuffle.
    """
    count_udf = make_text_udf(
        docs.sparkSession, _TokenCounter.count, _TokenCounter(tokenizer), pa.int64()
    )
    return docs.withColumns(
        {
            "n_bytes": F.octet_length(sanitize_text()).cast("long"),
            "n_tokens": count_udf(sanitize_text()),
        }
    )


def merged_length(symbols: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Return the number of symbols left after applying all BPE merges, lowest rank first and leftmost on ties.

    Symbols are stored in a linked list and their pairs in a heap, so ``n`` symbols take ``O(n log n)`` time. Stale
    heap entries, whose pair has changed since they were pushed, are skipped.
    """
    remaining, get_rank = len(symbols), ranks.get
    # The empty string never merges, so it is both the sentinel at each end and the tombstone for merged symbols.
    tokens = [*symbols, ""]
    next_idx = list(range(1, remaining + 2))
    prev_idx = list(range(-1, remaining))
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, zip(symbols, symbols[1:])))
        if rank is not None
    ]
    heapify(heap)
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        if get_rank((tokens[left], tokens[right])) != rank:
            continue
        merged = tokens[left] = tokens[left] + tokens[right]
        tokens[right] = ""
        successor = next_idx[left] = next_idx[right]
        prev_idx[successor] = left
        remaining -= 1
        if (rank := get_rank((tokens[prev_idx[left]], merged))) is not None:
            heappush(heap, (rank, prev_idx[left]))
        if (rank := get_rank((merged, tokens[successor]))) is not None:
            heappush(heap, (rank, left))
    return remaining


class _TokenCounter:
    """Per-worker token counter that caches the merge ranks and the token count of each chunk."""

    def __init__(self, tokenizer: ByteBpe):
        self._tokenizer = tokenizer

    def count(self, texts: pa.Array) -> pa.Array:
        chunks = self._tokenizer.chunks(texts)
        lengths = np.fromiter(
            map(self._chunk_lengths.__getitem__, chunks.vocabulary.to_numpy(False)),
            np.int64,
        )
        return pa.array(segment_sums(lengths[chunks.ids], chunks.bounds))

    @cached_property
    def _chunk_lengths(self) -> BoundedCache:
        merges = json.loads(self._tokenizer.definition)["model"]["merges"]
        ranks = {
            tuple(pair.split(" ") if isinstance(pair, str) else pair): rank
            for rank, pair in enumerate(merges)
        }
        special_tokens = sorted(self._tokenizer.special_strings, key=len, reverse=True)
        split_on_special_tokens = re.compile(
            "|".join(map(re.escape, special_tokens)) or "(?!)"
        ).split
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        translation_table = build_byte_translation_table()

        def count_chunk_tokens(chunk: str) -> int:
            if PLAIN_WORD.fullmatch(chunk):
                return merged_length(chunk.translate(translation_table), ranks)
            segments = split_on_special_tokens(chunk)
            words = [
                symbols for segment in segments for symbols, _ in pre_tokenize(segment)
            ]
            return (
                len(segments)
                - 1
                + sum([merged_length(symbols, ranks) for symbols in words])
            )

        return BoundedCache(count_chunk_tokens)
