"""Word-level and document-level language identification, with support for code-switched text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.batches import to_list_array, segment_sums, make_text_udf
from stayledger.llm.chains import SequenceBatch
from stayledger.llm.expressions import sanitize_text
from stayledger.llm.word_crf import LEXICON_GRADES, LEXICON_SLOTS, WordCrf, letters_of
from stayledger.llm.words import Words, partial_word_counts

UNDETERMINED = "und"

# A passage starts at a letter and has at most 280 characters.
_PASSAGE_PATTERN = r"(?s)\p{L}.{0,239}\S{0,40}"
_SAMPLING_RANGE = 1 << 50
_RATE_UNITS = 1_000_000
_SPAN_TYPE = pa.struct(
    [("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]
)
_PREDICTION_TYPE = pa.struct(
    [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("spans", pa.list_(_SPAN_TYPE)),
    ]
)


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits for the broadcast model and its training sample.

    The lexicon is built from all words in all labelled texts. The weights are fitted on at most ``sample_passages``
    passages, roughly balanced across languages and sampled by hash from anywhere in the texts. More than
    ``max_languages`` distinct labels raise an error.
    """

    sample_passages: int = 4_000
    max_languages: int = 256
    steps: int = 150
    seed: int = 0


@dataclass(frozen=True)
class LanguageIdentifier:
    """The learned ``languages``, sorted by name, and the CRF (``field``) that labels words with a language index."""

    languages: tuple[str, ...]
    field: WordCrf


def fit_identifier(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageIdentifier:
    """Train on the rows that have a non-null ``lang`` and at least one letter in ``text``.

    If there are no such rows, the model predicts ``UNDETERMINED`` for every text.
    """
    labelled = docs.select(
        F.col("lang").cast("string").alias("lang"), sanitize_text().alias("text")
    )
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    doc_counts = dict(
        sorted(labelled.groupBy("lang").count().take(config.max_languages + 1))
    )
    if len(doc_counts) > config.max_languages:
        raise ValueError(
            f"the documents have more than {config.max_languages} languages"
        )
    if doc_counts:
        label = F.array_position(F.lit(list(doc_counts)), F.col("lang")).cast("int") - 1
        texts = labelled.select(label.alias("label"), "text")
        lexicon = _build_lexicon(texts, list(doc_counts.values()))
        passages, labels = _sample_passages(
            texts, list(doc_counts.values()), config.sample_passages
        )
    else:
        passages = pa.array([], pa.string())
        labels = np.empty(0, np.int64)
        lexicon = np.zeros(LEXICON_SLOTS, np.int32)
    languages = tuple(doc_counts) or (UNDETERMINED,)
    crf = WordCrf.train(
        passages, labels, len(languages), lexicon, config.steps, config.seed
    )
    return LanguageIdentifier(languages, crf)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` for each row, predicted from its full ``text`` only.

    ``spans`` are runs of words with the same most likely language: ``lang``, zero-based ``first_word`` and ``n_words``.
    ``lang_pred`` is the language with the largest expected fraction of the letters, with ties broken by name, and
    ``score`` is that fraction. A text that is null or has no letters is ``UNDETERMINED``, with score 0 and no spans.
    Null and duplicate ids are passed through, other columns are ignored, and empty input gives empty output.
    """
    predict_udf = make_text_udf(
        docs.sparkSession, _predict_batch, identifier, _PREDICTION_TYPE, by_length=True
    )
    return docs.select("doc_id", predict_udf(sanitize_text()).alias("labels")).select(
        "doc_id", "labels.*"
    )


def _build_lexicon(texts: DataFrame, doc_counts: list[int]) -> np.ndarray:
    """Encode each hash slot's dominant language, graded by its share of the slot's per-document word frequency."""
    word_counts = partial_word_counts(texts, letters_of).filter(F.col("word") != "")
    slot = F.pmod(F.xxhash64("word"), F.lit(LEXICON_SLOTS)).cast("int").alias("slot")
    # Pack the integer rate with the label as its lowest digit, so one max gives the argmax regardless of row order.
    rate = F.ceil(F.sum("count") / F.lit(doc_counts)[F.col("label")] * _RATE_UNITS)
    rates = word_counts.groupBy(slot, "label").agg(rate.alias("rate"))
    language = F.max(F.col("rate") * len(doc_counts) + F.col("label")) % len(doc_counts)
    grade = F.floor(
        F.round(F.pow(F.max("rate") / F.sum("rate"), 2), 1) * (LEXICON_GRADES - 1)
    )
    slots, entries = (
        rates.groupBy("slot")
        .agg((1 + language * LEXICON_GRADES + grade).cast("int"))
        .toArrow()
        .columns
    )
    lexicon = np.zeros(LEXICON_SLOTS, np.int32)
    lexicon[slots.to_numpy()] = entries.to_numpy()
    return lexicon


def _sample_passages(
    texts: DataFrame, doc_counts: list[int], limit: int
) -> tuple[pa.Array, np.ndarray]:
    """Sample up to ``limit`` distinct passages with their labels. The result does not depend on partitioning."""
    quota = max(1, limit // len(doc_counts))
    label = F.col("label")

    def sample_key(column: str, scales: list[int]) -> Column:
        """Hash ``column`` uniformly into ``[0, scales[label])``, so each language has about as many low keys."""
        return (
            F.pmod(F.xxhash64(column, label), F.lit(_SAMPLING_RANGE))
            / _SAMPLING_RANGE
            * F.lit(scales)[label]
        )

    passages = (
        texts.filter(sample_key("text", doc_counts) < quota)
        .select(
            label,
            F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE_PATTERN), 0)).alias(
                "passage"
            ),
        )
        .distinct()
    )
    sample = (
        passages.orderBy(
            sample_key("passage", [min(count, quota) for count in doc_counts])
        )
        .limit(limit)
        .toArrow()
    )
    return (
        sample["passage"].combine_chunks().cast(pa.string()),
        sample["label"].to_numpy(),
    )


def _predict_batch(identifier: LanguageIdentifier, texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    languages = pa.array([*identifier.languages, UNDETERMINED])
    spellings = letters_of(words.vocabulary)
    marginals = identifier.field.marginals(
        spellings, SequenceBatch(words.ids, words.bounds)
    )
    letter_counts = pc.utf8_length(spellings).to_numpy()[words.ids]
    expected_letters = segment_sums(marginals * letter_counts[:, None], words.bounds)
    has_letters = expected_letters.any(axis=1)

    word_labels = marginals.argmax(axis=1)
    boundaries = np.union1d(np.flatnonzero(np.diff(word_labels)) + 1, words.bounds)
    doc_idx = np.searchsorted(words.bounds, boundaries[:-1], side="right") - 1
    starts, lengths, doc_idx = (
        arr[has_letters[doc_idx]]
        for arr in (boundaries[:-1], np.diff(boundaries), doc_idx)
    )
    spans = [
        languages.take(word_labels[starts]),
        starts - words.bounds[doc_idx],
        lengths,
    ]
    columns = [
        languages.take(
            np.where(has_letters, expected_letters.argmax(axis=1), len(languages) - 1)
        ),
        expected_letters.max(axis=1)
        / np.where(has_letters, expected_letters.sum(axis=1), 1),
        to_list_array(
            pa.StructArray.from_arrays(spans, fields=list(_SPAN_TYPE)),
            np.searchsorted(starts, words.bounds),
        ),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_PREDICTION_TYPE))
