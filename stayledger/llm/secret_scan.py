"""Finding and redacting credentials through a trigram index. Built-in functions only.

Each rule's pattern gives a Boolean query on trigrams. Only the documents whose postings satisfy it are searched with
that pattern; a rule that implies no trigram is run on every document.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.expressions import let, prefix_scan, sanitize_text
from stayledger.llm.trigram_index import build_index, flag_candidates
from stayledger.llm.trigram_queries import ANY_TEXT, required_trigrams, trigrams_of

MASK = "[REDACTED]"


class Rule(NamedTuple):
    """A ``kind`` of secret: the leftmost, non-overlapping matches of a Java ``pattern`` that cannot match nothing.

    A match whose ``group`` has fewer than ``min_length`` characters is dropped, but has still used up its text.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to a secret-sounding name, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)

# Publicly documented formats of keys and tokens.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(?:-----END [A-Z ]{0,60}-----)?",
    ),
    Rule("forge_token", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", "xox[a-z]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]*"),
    Rule("bearer", r"Bearer\x20+(?=[A-Za-z._~+/-]*+[0-9])[A-Za-z0-9._~+/-]{20,}=*"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
)

_SPANS_TYPE = "array<struct<start:bigint,rule:int,end:bigint>>"


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Per row of ``docs``, its ``doc_id`` and ``spans``: the ``kind``, ``start`` and ``end`` of each secret.

    Positions are code points from 0, the end exclusive. Spans are ordered by start and then as the rules are, and
    may overlap across kinds. A null or empty text has none. Rows with null or repeated ids each get their own spans.
    Texts are searched whole, other columns are ignored, and no rows give no rows.

    ``index`` is a stored :func:`~stayledger.llm.trigram_index.build_index` of all ``docs``. Without one, the postings
    of just the trigrams that the rules ask for are built.
    """
    kinds = F.lit([rule.kind for rule in rules])

    def named(span: Column) -> Column:
        return F.struct(
            kinds[span["rule"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        )

    return _scan(docs, rules, index).select(
        "row.doc_id", F.transform("spans", named).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """``docs`` with each secret, or run of overlapping ones, replaced by ``MASK``. Other texts, and nulls, stay."""
    text = F.when(
        F.size("spans") > 0, _mask_spans(F.col("text"), F.col("spans"))
    ).otherwise(F.col("row.text"))
    columns = (
        text.alias(name) if name == "text" else F.col("row")[name].alias(name)
        for name in docs.columns
    )
    return _scan(docs, rules, index).select(*columns)


def _scan(docs: DataFrame, rules: Sequence[Rule], index: DataFrame | None) -> DataFrame:
    queries = {
        position: required_trigrams(rule.pattern) for position, rule in enumerate(rules)
    }
    indexed = {
        position: query for position, query in queries.items() if query != ANY_TEXT
    }
    rows = docs.select(F.struct("*").alias("row"), sanitize_text().alias("text"))
    if indexed:
        if index is None:
            index = build_index(docs, set().union(*map(trigrams_of, indexed.values())))
        rows = flag_candidates(rows, F.col("row.doc_id"), index, list(indexed.values()))
    is_candidate = {
        position: F.col("candidate")[place] for place, position in enumerate(indexed)
    }
    text = F.col("text")
    nothing = F.array().cast(_SPANS_TYPE)
    verified = (
        F.when(
            is_candidate.get(position, F.lit(True)) & text.rlike(rule.pattern),
            _find_rule_spans(text, rule, position),
        )
        for position, rule in enumerate(rules)
    )
    spans = F.concat(nothing, *(found.otherwise(nothing) for found in verified))
    return rows.select("row", "text", F.sort_array(spans).alias("spans"))


def _find_rule_spans(text: Column, rule: Rule, position: int) -> Column:
    """The rule's matches in ``text``. Each ends where the lengths of all matches and gaps up to it add up to."""

    def lengths(texts: Column) -> Column:
        return F.transform(texts, lambda part: F.length(part).cast("long"))

    def located(steps: Column) -> Column:
        ends = prefix_scan(
            F.transform(steps, lambda step: step["gap"] + step["match"]), operator.add
        )
        return F.array_compact(F.zip_with(steps, ends, span))

    def span(step: Column, end: Column) -> Column:
        fields = (
            (end - step["match"]).alias("start"),
            F.lit(position).alias("rule"),
            end.alias("end"),
        )
        return F.when(step["group"] >= rule.min_length, F.struct(*fields))

    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        lengths(F.split(text, pattern)).alias("gap"),
        lengths(F.regexp_extract_all(text, pattern, 0)).alias("match"),
        lengths(F.regexp_extract_all(text, pattern, rule.group)).alias("group"),
    )
    return let(F.filter(parts, lambda step: step["match"].isNotNull()), located)


def _mask_spans(text: Column, spans: Column) -> Column:
    """``text`` cut around ``spans``. It is cut as UTF-32, in which finding a position takes constant time."""

    def rebuild(wide: Column, reach: Column) -> Column:
        def mask_and_gap(end: Column, at: Column) -> Column:
            following = F.coalesce(
                F.get(spans, at + 1)["start"], F.shiftright(F.octet_length(wide), 2)
            )
            gap = F.substring(
                wide, (4 * end + 1).cast("int"), (4 * (following - end)).cast("int")
            )
            return F.when(
                following >= end,
                F.decode(F.concat(F.lit(MASK.encode("utf-32-be")), gap), "UTF-32"),
            )

        return F.concat(
            F.left(text, spans[0]["start"].cast("int")),
            F.array_join(F.transform(reach, mask_and_gap), ""),
        )

    reaches = prefix_scan(spans["end"], F.greatest)
    return let(
        F.encode(text, "UTF-32"),
        lambda wide: let(reaches, lambda reach: rebuild(wide, reach)),
    )
