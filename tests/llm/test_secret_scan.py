"""Test detected secret spans against a Python regex reference. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from stayledger.llm import queries
from stayledger.llm.secret_scan import MASK, RULES, Rule, find_secrets, redact_secrets
from stayledger.llm.trigram_index import build_index, flag_candidates
from stayledger.llm.trigram_queries import ANY_TEXT, AllOf, required_trigrams
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    with_conflicting_columns,
)

# Maps each secret kind to (pattern, capture group, minimum length of that group).
REFERENCE_RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    *"=: '\"\né😀\ufeff",
    "token",
    "Api_Key",
    "PASSWD",
    "to\u212aen",
    "AKIA",
    "MADEUP00",
    "0123abcdef45",
    "=x",
]
OTHER_SECRET_SAMPLES = {
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==\n-----END TEST PRIVATE KEY-----",
    "forge_token": "ghp_" + "Z" * 36,
    "chat_token": "xoxb-made-up-for-a-test",
    "web_token": "eyJMADEUPONE.eyJMADEUPTWO.none",
    "bearer": "Bearer made.up.for.test.number.1",
    "url_password": "://someone:madeup@",
}


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_redaction(text: str | None) -> str | None:
    parts, cursor = [], 0
    for _, start, end in reference_spans(text):
        if start >= cursor:
            parts += [text[cursor:start], MASK]
        cursor = max(cursor, end)
    return text and "".join(parts) + text[cursor:]


def matches_query(text: str, query) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(text, part) for part in query.parts
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(FRAGMENTS, [1] * 14 + [4] * 3, k=30)) for _ in range(1_500)
    ]
    texts += ["token=token: abcdefg", "é token=madeup " * 5_000]
    return [*make_edge_case_rows(), *enumerate(texts), (None, "secret:madeup")]


@pytest.mark.parametrize(
    "pattern",
    [
        "abc|cab",
        "a?bca",
        "(ab|c)(ca|b)a",
        "[ab]bc+ab",
        "(abc)+a",
        "(?i)AB[Cc]a{2}",
        "^ab(?=c)c.b",
        "(abc)*b",
    ],
)
def test_trigram_query_has_no_false_negatives(pattern):
    query = required_trigrams(pattern)
    rng = random.Random(0)
    texts = ["".join(rng.choices("abc", k=7)) for _ in range(3_000)]
    assert all(matches_query(text, query) for text in texts if re.search(pattern, text))


def test_only_patterns_without_required_trigrams_need_full_scan():
    assert [
        rule.kind for rule in RULES if required_trigrams(rule.pattern) == ANY_TEXT
    ] == ["hex"]
    assert required_trigrams("AKIA[A-Z0-9]+") == AllOf(frozenset({"aki", "kia"}))
    assert {
        required_trigrams(pattern) for pattern in (r"\p{L}abc", "[a[bc]]def", "abc|x")
    } == {ANY_TEXT}


@pytest.mark.parametrize("blocks", [1 << 20, 2])
def test_index_selects_candidates_and_block_collisions_only_add_false_positives(
    spark, rows, blocks
):
    docs = documents(spark, [row for row in rows if row[0] in range(1_500)])
    query = required_trigrams("(?i)token=x")
    flagged_rows = flag_candidates(
        docs, docs.doc_id, build_index(docs), [query], blocks
    ).collect()
    flag_diffs = {
        row.candidate[0] - matches_query(row.text, query) for row in flagged_rows
    }
    assert flag_diffs == ({0, 1} if blocks == 2 else {0})


def test_detects_and_redacts_secrets_in_edge_case_rows(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    actual = [
        (row.doc_id, list(map(tuple, row.spans)))
        for row in find_secrets(docs).collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (row[0], reference_spans(row[1])) for row in rows
    )
    assert {kind for _, spans in actual for kind, _, _ in spans} == set(REFERENCE_RULES)
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    expected = [(row[0], reference_redaction(row[1])) for row in rows]
    assert to_sorted_tuples(
        redacted_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(expected)


def test_other_secret_kinds_and_custom_rules_with_prebuilt_index(spark):
    docs = documents(
        spark,
        enumerate(
            f"sée {secret} here"
            for secret in (*OTHER_SECRET_SAMPLES.values(), "badge#42")
        ),
    )
    actual = (
        find_secrets(docs, [*RULES, Rule("badge", r"badge#\d+")], build_index(docs))
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        [(kind, 4, 4 + len(secret))]
        for kind, secret in (*OTHER_SECRET_SAMPLES.items(), ("badge", "badge#42"))
    ]
    assert [list(map(tuple, row.spans)) for row in actual] == expected


def test_sample_corpus(spark, sample_exports, sample_texts):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in reference_spans(text)
        )
        return (
            doc_id,
            *map(serialized_spans.count, REFERENCE_RULES),
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    result = queries.secret_spans(spark, sample_exports)
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    assert to_sorted_tuples(result.collect()) == to_sorted_tuples(
        build_expected_row(*row) for row in sample_texts.items()
    )


def test_empty_input(spark):
    assert find_secrets(documents(spark, [])).collect() == []
