"""An inverted index from trigrams to documents, and Boolean queries on it. Built-in functions only.

A posting is a ``trigram``, a ``block`` of 64 consecutive document ids, and the bitmap ``docs`` of those that have
the trigram. Postings are intersected block by block, so a trigram that is in every document makes no hot key.
Rows with one id share their postings, and a null id counts as 0; either can only add candidates.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.expressions import sanitize_text
from stayledger.llm.trigram_queries import AllOf, Query, trigrams_of
from stayledger.runtime.scratch import materialize

# The candidates are broadcast in at most this many rows, each with 8 bytes per query.
BROADCAST_BLOCKS = 1 << 20


def build_index(docs: DataFrame, trigrams: Collection[str] | None = None) -> DataFrame:
    """The postings of ``trigrams`` in the lower-cased texts; by default of all trigrams, to serve any later query."""
    text = F.col("text")
    lowered = docs.select(
        _numeric_doc_id(F.col("doc_id")).alias("number"),
        F.lower(sanitize_text()).alias("text"),
    )
    if trigrams is None:
        present = F.array_distinct(
            F.regexp_extract_all(text, F.lit(r"(?=([\x20-\x7E]{3}))"), 1)
        )
    else:
        present = F.filter(
            F.lit(sorted(trigrams)).cast("array<string>"),
            lambda trigram: text.contains(trigram),
        )
    number = F.col("number")
    occurrences = lowered.select(
        F.explode(present).alias("trigram"), _block_id(number).alias("block"), number
    )
    return occurrences.groupBy("trigram", "block").agg(
        F.bit_or(_bit(number)).alias("docs")
    )


def flag_candidates(
    rows: DataFrame,
    doc_id: Column,
    index: DataFrame,
    queries: Sequence[Query],
    blocks: int = BROADCAST_BLOCKS,
) -> DataFrame:
    """``rows`` with ``candidate``, an array that says for each query whether the document may satisfy it.

    The answers are sent to the documents, which are never shuffled. To bound that broadcast, ids that are a multiple
    of ``64 * blocks`` apart share their answers, which adds candidates and loses none.
    """
    wanted = index.filter(
        F.col("trigram").isin(sorted(set().union(*map(trigrams_of, queries))))
    )
    names = [f"query_{position}" for position in range(len(queries))]
    answers = wanted.groupBy("block").agg(
        *(_evaluate(query).alias(name) for query, name in zip(queries, names))
    )
    folded = answers.groupBy(F.pmod("block", F.lit(blocks)).alias("slot")).agg(
        F.array(*map(F.bit_or, names)).alias("bitmaps")
    )
    slotted = rows.withColumn(
        "slot", F.pmod(_block_id(_numeric_doc_id(doc_id)), F.lit(blocks))
    )
    own_bits = (
        F.col("bitmaps")[position].bitwiseAND(_bit(_numeric_doc_id(doc_id)))
        for position in range(len(queries))
    )
    candidate = F.array(*(F.coalesce(bit != 0, F.lit(False)) for bit in own_bits))
    joined = slotted.join(F.broadcast(materialize(folded)), "slot", "left")
    return joined.select(*rows.columns, candidate.alias("candidate"))


def _evaluate(query: Query) -> Column:
    """An aggregate over one block's postings: the bitmap of the documents that satisfy ``query``."""
    if isinstance(query, str):
        return F.bit_or(F.when(F.col("trigram") == query, F.col("docs")).otherwise(0))
    combine = "bitwiseAND" if isinstance(query, AllOf) else "bitwiseOR"
    parts = sorted(query.parts, key=lambda part: sorted(trigrams_of(part)))
    return reduce(
        lambda left, right: getattr(left, combine)(right), map(_evaluate, parts)
    )


def _numeric_doc_id(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("long"), F.lit(0))


def _block_id(number: Column) -> Column:
    return F.shiftright(number, 6)


def _bit(number: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), number.bitwiseAND(63).cast("int")
    )
