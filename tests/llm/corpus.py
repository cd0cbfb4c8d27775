"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS ",
    "12 345 !!!",
    "ÉCOLE école\u00a0naïve\u2003İstanbul\u0085ΣΟΦΌΣ e\u0301",
    "漢字とかな、空白なし。😀 emoji\x00nul \ufeffmark",
    "same line\nsame line\n\n \nsame line\r\nsame line",
    "x" * 30_000,
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row key group spans candidate slot words parts lines count word label score kept n_words n_tokens fingerprint "
    "piece length offset shard content first payload thresholds copy dotted.name"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ren", "tu", "sa", "bel", "o"),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of ID, text and, optionally, language and source."""
    full_rows = [
        (*row, *("xx", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in full_rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(3)


def make_edge_case_rows(first_id: int = 9_000) -> list[tuple]:
    """Build rows with the edge-case texts, a very long text, a duplicate row and ID, and nulls in every column."""
    duplicate_row = (first_id + 50, generate_text(-1, 40))
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        (first_id + 40, generate_text(-2, 40_000)),
        duplicate_row,
        duplicate_row,
        (first_id + 50, generate_text(-3, 40)),
        (None, generate_text(-4, 40), None, None),
        (None, None, None, None),
        (-7, generate_text(-5, 40)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def to_sorted_tuples(rows: Iterable) -> list[tuple]:
    """Return the rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)
