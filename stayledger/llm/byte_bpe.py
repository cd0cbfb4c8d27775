"""Load byte-level BPE tokenizer files and split texts into short chunks that can be tokenized independently."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from stayledger.llm.batches import from_byte_buffers, to_byte_buffers
from stayledger.llm.words import Words
from stayledger.runtime.files import Location

# Pre-tokenization never splits a Latin-script word, so it only needs mapping with :func:`build_byte_translation_table`.
PLAIN_WORD = re.compile(" ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f]+")

# UTF-8 lead bytes of all possible whitespace characters.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)

_CUT_BEFORE, _CUT_BETWEEN = 1, 2
_MEMO_ENTRIES = 650_000
_MAX_CACHE_KEY_LENGTH = 48


@dataclass(frozen=True)
class ByteBpe:
    """The content of a ``tokenizers`` JSON file that holds a plain byte-level BPE."""

    definition: str
    special_strings: tuple[str, ...]

    @classmethod
    def load(cls, spark: SparkSession, path: str | os.PathLike) -> ByteBpe:
        """Load from a local file or a Spark-accessible URI. Raise ``ValueError`` for unsupported tokenizer types."""
        definition = (
            Location(spark, str(path)).read_text()
            if "://" in str(path)
            else Path(path).read_text("utf-8")
        )
        config = json.loads(definition)
        if not _is_plain_byte_bpe(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        return cls(
            definition, tuple(token["content"] for token in config["added_tokens"])
        )

    def chunks(self, texts: pa.Array) -> Words:
        """Split ``texts`` before a word's leading space, and between a letter and punctuation.

        No token spans these boundaries, and most chunks recur, so their tokens can be cached.
        """
        data, bounds = to_byte_buffers(texts)
        special_tokens = [token.encode() for token in self.special_strings]
        punctuation_bytes = list(set(punctuation.encode()).difference(*special_tokens))
        split_table = np.zeros((256, 256), np.uint8)
        split_table[ord(" ")] = _CUT_BEFORE
        split_table[
            ord(" "), [*_WHITESPACE_LEAD_BYTES, *(token[0] for token in special_tokens)]
        ] = 0
        split_table[np.ix_(list(ascii_letters.encode()), punctuation_bytes)] = (
            _CUT_BETWEEN
        )
        split_types = split_table.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = split_types == _CUT_BEFORE
        is_boundary[1:-1] |= split_types == _CUT_BETWEEN
        is_boundary[bounds] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        encoded = from_byte_buffers(
            pa.string(), data, chunk_offsets
        ).dictionary_encode()
        return Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(chunk_offsets, bounds),
        )


def build_byte_translation_table() -> list[str]:
    """Build a ``str.translate`` table that maps ``PLAIN_WORD`` characters to their byte-level BPE symbols."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return [pre_tokenize(chr(code_point))[0][0] for code_point in range(0x250)]


class BoundedCache(dict):
    """A size-limited cache where ``cache[text]`` returns ``compute(text)``. Only short texts are cached."""

    def __init__(self, compute: Callable[[str], object]):
        super().__init__()
        self._compute = compute

    def __missing__(self, text: str) -> object:
        value = self._compute(text)
        if len(self) >= _MEMO_ENTRIES:
            # Frequent texts tend to be cached early, so evict the newest entries.
            for _ in range(_MEMO_ENTRIES // 4):
                self.popitem()
        if len(text) <= _MAX_CACHE_KEY_LENGTH:
            self[text] = value
        return value


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config["added_tokens"]
    return (
        model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(" " in token["content"] for token in added_tokens)
        and not any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
    )
