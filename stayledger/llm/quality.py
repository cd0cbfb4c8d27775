"""Quality rules whose thresholds follow what is usual for each language and source. Built-in functions only.

Two base rules hold everywhere: a document needs ``MIN_WORDS`` words, and at most ``MAX_REPEAT_PERCENT`` of them may
lie in repeated windows. Every other signal is sketched over all documents of a language and source, and a document
fails if it lies far from that group's median. So a source of code may have symbols that would condemn prose.

A null or blank text has no words and fails the base rules. A null language or source is a group like any other.
Each row is judged by its own whole text, whatever its id and however often it is repeated, and a value exactly on a
threshold passes. Other columns play no part, whatever their names, and no rows give no rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm import quantiles
from stayledger.llm.expressions import let, sanitize_text
from stayledger.operators.joins import skew_safe_join
from stayledger.runtime.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Signal(NamedTuple):
    """A ratio of two counts. Deviations within ``tolerance`` never matter, however alike a group's documents are."""

    name: str
    numerator: str
    denominator: str
    tolerance: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        """The ratio for a measured document; null if it has no words."""
        return F.try_divide(self.numerator, self.denominator)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", tolerance=2.0, two_sided=True),
    Signal("symbols", "n_symbols", "word_chars", tolerance=0.03),
    Signal("capitals", "n_capitals", "word_chars", tolerance=0.2),
    Signal("non_letters", "n_non_letters", "word_chars", tolerance=0.3),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", tolerance=0.5),
    Signal("echoed_words", "n_echoes", "n_words", tolerance=0.25),
)


@dataclass(frozen=True)
class QualityRules:
    """A threshold lies ``spreads`` interquartile ranges from the median, or a signal's tolerance if that is more.

    The range is taken as twice the distance to the opposite quartile, which junk cannot widen until it is half the
    group. A group of under ``min_group_docs`` uses the merged sketch of its language, or else that of the corpus.
    """

    signals: tuple[Signal, ...] = SIGNALS
    spreads: float = 8.0
    min_group_docs: int = 50


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the ``COUNTS``, ``base_failed``, ``kept`` and the ``failed_signals``."""
    measured = materialize(_compute_metrics(docs, F.col("doc_id")))
    judged = _apply_thresholds(
        measured, _compute_thresholds(measured, rules), rules, origin=measured
    )
    return judged.select(
        F.col("row").alias("doc_id"),
        *COUNT_COLUMNS,
        "base_failed",
        _passes_quality_checks().alias("kept"),
        "failed_signals",
    )


def drop_rejected(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``docs`` that :func:`assess` keeps, unchanged. Texts are read twice, to spare them a join by id."""
    measured = _compute_metrics(docs, F.struct("*"))
    return (
        _apply_thresholds(
            measured,
            _compute_thresholds(measured, rules),
            rules,
            docs.select(_group_key()),
        )
        .filter(_passes_quality_checks())
        .select("row.*")
    )


def thresholds(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The ``low`` and ``high`` threshold of each ``lang``, ``source`` and ``signal``, for review."""
    per_signal = _compute_thresholds(
        _compute_metrics(docs, F.col("doc_id")), rules
    ).select("group.*", F.explode("thresholds"))
    return per_signal.select("lang", "source", F.col("key").alias("signal"), "value.*")


def _group_key() -> Column:
    return F.struct(
        *(F.col(name).cast("string").alias(name) for name in ("lang", "source"))
    ).alias("group")


def _compute_metrics(docs: DataFrame, carried: Column) -> DataFrame:
    """Per document its ``group`` and all counts, with ``carried`` as ``row``."""
    text, parts, words, lines = map(F.col, ("text", "parts", "words", "lines"))
    split = docs.select(
        carried.alias("row"), _group_key(), sanitize_text().alias("text")
    ).withColumns(
        {
            "parts": F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
            ),
            # Most of a text is in none of the counted classes, and goes in this one pass.
            "unusual": F.regexp_replace(text, r"[a-z\x20]++", ""),
        }
    )
    return split.withColumn("words", F.array_remove(parts, "")).select(
        "row",
        "group",
        *(
            count.cast("long").alias(name)
            for name, count in {
                "n_words": F.size(words),
                "word_chars": F.length(text) - (F.size(parts) - 1),
                "n_symbols": F.regexp_count("unusual", F.lit("[#*$%&|<>]")),
                "n_capitals": F.regexp_count("unusual", F.lit(r"\p{Lu}")),
                "n_non_letters": F.regexp_count(
                    "unusual", F.lit(r"[^\p{L}\p{M}\x09-\x0D]")
                ),
                "n_lines": F.size(lines),
                "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
                "n_echoes": F.size(
                    F.filter(words, lambda word, at: word == F.get(words, at - 1))
                ),
                "n_repeat_words": F.when(
                    F.size(words) > REPEAT_WINDOW, _count_repeated_words(words)
                ).otherwise(0),
            }.items()
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in a window that occurs more than once.

    Hashes rule out most texts and, in the others, most windows. The few that are left are compared word by word.
    """

    def suspects(hashes: Column) -> Column:
        # Half a hash and a position make one number, which sorts far faster than a pair.
        packed = F.transform(
            hashes, lambda own, at: F.shiftleft(F.shiftright(own, 32), 32).bitwiseOR(at)
        )
        twins = let(
            F.sort_array(packed),
            lambda ordered: _filter_adjacent_duplicates(
                ordered, lambda own: F.shiftright(own, 32)
            ),
        )
        return F.transform(twins, lambda own: own.bitwiseAND(0x7FFF_FFFF).cast("int"))

    def spelt(start: Column) -> Column:
        window = F.concat_ws(
            " ", *(words[start + step] for step in range(REPEAT_WINDOW))
        )
        return F.struct(window.alias("window"), start.alias("start"))

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts,
            lambda start, at: F.least(
                F.lit(REPEAT_WINDOW), F.get(starts, at + 1) - start
            ),
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(hashes: Column) -> Column:
        windows = F.sort_array(F.transform(suspects(hashes), spelt))
        repeated = let(
            windows,
            lambda ordered: _filter_adjacent_duplicates(
                ordered, lambda own: own["window"]
            ),
        )
        may_repeat = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            may_repeat, let(F.sort_array(repeated["start"]), covered)
        ).otherwise(0)

    return let(_window_hashes(words, REPEAT_WINDOW), count)


def _filter_adjacent_duplicates(
    ordered: Column, key: Callable[[Column], Column]
) -> Column:
    """The elements of a sorted array that have the same ``key`` as a neighbour."""
    return F.filter(
        ordered,
        lambda own, at: key(own).isin(
            key(F.get(ordered, at - 1)), key(F.get(ordered, at + 1))
        ),
    )


def _window_hashes(words: Column, width: int) -> Column:
    """A hash of each run of ``width`` words, a power of two, made from those of two runs of half the width."""
    if width == 1:
        return F.transform(words, lambda word: F.xxhash64(word))
    half = width // 2

    def pair_up(halves: Column) -> Column:
        backs = F.slice(halves, 1 + half, F.size(halves))
        return F.transform(
            backs, lambda back, at: halves[at].bitwiseXOR(F.shiftleft(back, half))
        )

    return let(_window_hashes(words, half), pair_up)


def _compute_thresholds(measured: DataFrame, rules: QualityRules) -> DataFrame:
    """Per ``group``, a map ``thresholds`` from each signal to its ``low`` and ``high``."""
    values = (
        F.struct(F.lit(signal.name).alias("signal"), signal.value.alias("value"))
        for signal in rules.signals
    )
    observed = measured.select("group.*", F.inline(F.array(*values)))
    sketches = materialize(
        quantiles.sketch(observed, ["lang", "source", "signal"], "value")
    )
    # As structs, null languages and sources join like other values.
    sketches = sketches.select(
        _group_key(), F.struct("lang").alias("language"), "signal", "bucket", "count"
    )
    own = _compute_iqr_bounds(
        sketches, ["group", "language", "signal"], "own", rules.min_group_docs, rules
    )
    of_language = _compute_iqr_bounds(
        sketches, ["language", "signal"], "of_language", rules.min_group_docs, rules
    )
    of_corpus = _compute_iqr_bounds(sketches, ["signal"], "of_corpus", 0, rules)
    # The corpus has one row per signal.
    candidates = skew_safe_join(own, of_language, ["language", "signal"]).join(
        F.broadcast(of_corpus), "signal"
    )
    chosen = F.struct("signal", F.coalesce("own", "of_language", "of_corpus"))
    return materialize(
        candidates.groupBy("group").agg(
            F.map_from_entries(F.collect_list(chosen)).alias("thresholds")
        )
    )


def _compute_iqr_bounds(
    sketches: DataFrame, keys: list[str], name: str, min_docs: int, rules: QualityRules
) -> DataFrame:
    quartiles = quantiles.quantiles(
        quantiles.merge(sketches, keys), keys, lower=0.25, median=0.5, upper=0.75
    )
    tolerances = F.create_map(
        *(
            F.lit(part)
            for signal in rules.signals
            for part in (signal.name, signal.tolerance)
        )
    )
    median = F.col("median")
    tolerance = tolerances[F.col("signal")]
    low = median - F.greatest(2 * rules.spreads * (F.col("upper") - median), tolerance)
    high = median + F.greatest(2 * rules.spreads * (median - F.col("lower")), tolerance)
    fences = F.struct(low.alias("low"), high.alias("high"))
    return quartiles.select(
        *keys, F.when(F.col("count") >= min_docs, fences).alias(name)
    )


def _apply_thresholds(
    measured: DataFrame, per_group: DataFrame, rules: QualityRules, origin: DataFrame
) -> DataFrame:
    def failure(signal: Signal) -> Column:
        fences = F.col("thresholds")[signal.name]
        too_low = (signal.value < fences["low"]) & F.lit(signal.two_sided)
        return F.when(too_low | (signal.value > fences["high"]), signal.name)

    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    return skew_safe_join(measured, per_group, ["group"], origin=origin).withColumns(
        {
            "base_failed": (F.col("n_words") < MIN_WORDS) | repetitive,
            "failed_signals": F.array_compact(F.array(*map(failure, rules.signals))),
        }
    )


def _passes_quality_checks() -> Column:
    # Not a conjunction, or the optimizer would move the base rules below the join and split each text again.
    return F.size("failed_signals") + F.col("base_failed").cast("int") == 0
