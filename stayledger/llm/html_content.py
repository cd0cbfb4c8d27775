"""Extract the main text of a web page as its maximum-scoring span of tokens.

See Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence Segmentation" (WWW 2009).
A word's score is the fraction of words of its kind that were content in labelled pages. A tag's penalty is ``tag_cost``
times the fraction of tags of its kind outside the content. One linear scan then finds the span with the highest sum.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.llm.batches import Batches, map_batches, make_text_udf
from stayledger.llm.expressions import sanitize_text
from stayledger.llm.html_tokens import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    UNMARKED,
    Token,
    tokenize,
)

_COUNTS_SCHEMA = pa.schema(
    [
        ("zone", pa.string()),
        ("is_word", pa.bool_()),
        ("element", pa.string()),
        ("linked", pa.bool_()),
        ("furniture", pa.bool_()),
        ("dense", pa.bool_()),
        ("content", pa.int64()),
        ("seen", pa.int64()),
    ]
)

# Each page contributes a fixed number of votes per token kind it contains. The prior has the weight of five pages.
_VOTES_PER_PAGE = 1_000
_PRIOR_VOTES = 5 * _VOTES_PER_PAGE


class Kind(NamedTuple):
    """The features of tokens that share a weight. All fields are categorical, giving fewer than 4,000 kinds.

    ``zone`` is ``inside`` or ``outside`` the page's declared content element, or ``unmarked`` if the page declares
    none. ``element`` is a tag's name, or a word's enclosing block. ``furniture`` flags boilerplate. ``dense`` tokens
    are in the container whose own paragraphs have the most words.
    """

    zone: str
    is_word: bool
    element: str
    linked: bool
    furniture: bool
    dense: bool

    def expected_share(self) -> float:
        """Return the prior probability that a token of this kind is content."""
        if self.zone == "outside" or (
            self.furniture and (self.is_word or self.zone == "unmarked")
        ):
            return 0.001
        if self.zone == "inside":
            return 0.999
        if not self.dense:
            return 0.9 if self.element == "h1" else 0.15
        return (
            0.4
            if self.linked or (self.element in CONTAINER_TAGS and not self.is_word)
            else 0.95
        )


@dataclass(frozen=True)
class ContentWeights:
    """Content votes and total votes per token kind, aggregated over the labelled pages."""

    counts: dict[Kind, tuple[int, int]]
    tag_cost: float

    def score(self, kind: Kind) -> float:
        """Return the smoothed score of ``kind``: positive for a word, negative for a tag."""
        content_votes, total_votes = self.counts.get(kind, (0, 0))
        content_prob = (content_votes + _PRIOR_VOTES * kind.expected_share()) / (
            total_votes + _PRIOR_VOTES
        )
        return content_prob if kind.is_word else self.tag_cost * (content_prob - 1)


def fit_weights(
    pages: DataFrame, label: str | None = None, tag_cost: float = 3.25
) -> ContentWeights:
    """Count how often each token kind is content across all labelled ``pages``, weighting pages equally.

    ``label`` names a column with each page's main text, one block per line. If it is omitted or the value is null,
    labels come from the page's ``article`` or ``main`` element, and pages with neither are skipped. Each page is
    also counted as ``unmarked`` to train the weights for pages that declare no content element. Without labelled
    pages, every kind falls back to its prior.
    """

    def count_votes(batches: Batches) -> Batches:
        content, total = Counter(), Counter()
        for html, main_text in (
            page for batch in batches for page in zip(*batch.columns)
        ):
            page_counts = defaultdict(lambda: [0, 0])
            for kind, size, is_content in _label_tokens(
                tokenize(html.as_py()), main_text.as_py()
            ):
                if size:
                    page_counts[kind][is_content] += size
            for kind, (n_other, n_content) in page_counts.items():
                total[kind] += _VOTES_PER_PAGE
                content[kind] += _VOTES_PER_PAGE * n_content // (n_content + n_other)
        rows = [
            (zone, *kind[1:], content[kind], total[kind])
            for kind in total
            for zone in {kind[0], "unmarked"}
        ]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(_COUNTS_SCHEMA.names, row)) for row in rows], _COUNTS_SCHEMA
        )

    examples = pages.select(
        sanitize_text("html"), (F.col(label) if label else F.lit(None)).cast("string")
    )
    totals = (
        map_batches(examples, count_votes, _COUNTS_SCHEMA)
        .groupBy(*Kind._fields)
        .sum("content", "seen")
    )
    return ContentWeights(
        {Kind(*row[:-2]): tuple(row[-2:]) for row in totals.collect()}, tag_cost
    )


def extract_text(pages: DataFrame, weights: ContentWeights) -> DataFrame:
    """Add or replace the ``text`` column of ``pages`` with the main text extracted from the full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    Ads, forms and other marked boilerplate inside the best span are removed. Ties go to the first span. A page that
    is null, empty or has no content gives an empty string. Rows are processed independently, regardless of other
    columns or duplicates, and empty input gives empty output. No shuffle is required.
    """
    return pages.withColumn(
        "text",
        make_text_udf(pages.sparkSession, _extract_batch, weights, pa.string())(
            sanitize_text("html")
        ),
    )


def find_max_subarray(scores: Sequence[float]) -> slice:
    """Return the first maximum-sum slice of ``scores`` (Kadane's algorithm); empty if no score is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    current_sum = 0.0
    for position, score in enumerate(scores):
        if current_sum <= 0:
            start, current_sum = position, 0.0
        current_sum += score
        if current_sum > best_sum:
            best_span = slice(start, position + 1)
            best_sum = current_sum
    return best_span


def _extract_batch(weights: ContentWeights, pages: pa.Array) -> pa.Array:
    scores, texts = {}, []
    for html in pages.to_pylist():
        tokens = tokenize(html)
        kinds = _classify_tokens(tokens)
        scores.update(
            {
                kind: weights.score(Kind(*kind))
                for kind, _ in kinds
                if kind not in scores
            }
        )
        content_tokens = tokens[
            find_max_subarray([scores[kind] * size for kind, size in kinds])
        ]
        texts.append("\n".join(text for text, _ in _iter_text_blocks(content_tokens)))
    return pa.array(texts, pa.string())


def _classify_tokens(tokens: Sequence[Token]) -> list[tuple[tuple, int]]:
    """Return each token's :class:`Kind` fields and its word or tag count."""
    sizes = [1 if token.tag else _word_count(token.text) for token in tokens]
    word_contexts = (
        token.context for token, size in zip(tokens, sizes) if size and not token.tag
    )
    max_marking = max(
        (ctx.marking for ctx in word_contexts if not ctx.furniture), default=UNMARKED
    )
    densest = _find_densest_container(tokens, sizes)
    kinds = []
    for position, (tag, _, (block, linked, is_boilerplate, marking), _) in enumerate(
        tokens
    ):
        zone = (
            "unmarked"
            if max_marking == UNMARKED
            else "inside" if marking >= max_marking else "outside"
        )
        kinds.append(
            (zone, not tag, tag or block, linked, is_boilerplate, position in densest)
        )
    return list(zip(kinds, sizes))


def _find_densest_container(tokens: Sequence[Token], sizes: Sequence[int]) -> range:
    """Return the token range of the container with the most unlinked words, excluding nested containers.

    Words placed directly in a container, with no paragraph, also count at half weight towards its parent container.
    """
    starts = [0]
    word_counts = [0.0]
    max_count = -1.0
    densest = range(0)
    for position, (tag, _, context, depth) in enumerate(
        [*tokens, ("end", "", None, -1)]
    ):
        while len(starts) > depth + 1:
            start, count = starts.pop(), word_counts.pop()
            if count > max_count:
                max_count, densest = count, range(start, position)
        if depth == len(starts):
            starts.append(position + 1)
            word_counts.append(0.0)
        elif not (tag or context.furniture or context.linked):
            word_counts[-1] += sizes[position]
            if depth and context.block in CONTAINER_TAGS:
                word_counts[-2] += sizes[position] / 2
    return densest


def _word_count(text: str) -> int:
    """Count words, estimating one per 12 characters for scripts written without spaces."""
    words = text.split()
    return max(len(words), len(words[0]) // 12) if words else 0


def _iter_text_blocks(tokens: Sequence[Token]) -> Iterator[tuple[str, list[int]]]:
    """Yield the text of each non-empty block, excluding boilerplate, with the indices of its text tokens."""
    indices: list[int] = []
    for position, (tag, _, context, _) in enumerate([*tokens, ("p", "", None, 0)]):
        if not tag and not context.furniture:
            indices.append(position)
        elif indices and tag in BLOCK_TAGS:
            if text := " ".join("".join(tokens[i].text for i in indices).split()):
                yield text, indices
            indices = []


def _label_tokens(
    tokens: Sequence[Token], main_text: str | None
) -> Iterator[tuple[tuple, int, bool]]:
    """Yield ``(kind, size, is_content)`` for each token, or nothing for an unlabelled page."""
    kinds = _classify_tokens(tokens)
    if main_text is None:
        for kind, size in kinds:
            zone, is_word, _, _, is_boilerplate, _ = kind
            if zone != "unmarked":
                yield kind, size, zone == "inside" and not (is_word and is_boilerplate)
        return
    lines = {" ".join(line.split()) for line in main_text.split("\n")}
    content_indices = {
        i
        for text, indices in _iter_text_blocks(tokens)
        if text in lines
        for i in indices
    }
    content_span = range(
        min(content_indices, default=0), max(content_indices, default=0)
    )
    for position, (kind, size) in enumerate(kinds):
        yield kind, size, position in (
            content_span if tokens[position].tag else content_indices
        )
