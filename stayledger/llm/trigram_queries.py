"""Compile a regular expression to a Boolean trigram query that every matching text satisfies.

See Cox, "Regular Expression Matching with a Trigram Index" (2012). A query is a single trigram, or an AND or OR of
subqueries. Trigrams are lowercase printable ASCII. Unsupported regex syntax adds no constraints, so a query may
produce false positives but never false negatives.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax
from typing import NamedTuple

# A subpattern that matches more than this many exact strings is represented by its trigram query only.
_MAX_EXACT_STRINGS = 32


@dataclass(frozen=True)
class AllOf:
    """A conjunction (AND) of the subqueries in ``parts``."""

    parts: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    """A disjunction (OR) of the subqueries in ``parts``."""

    parts: frozenset[Query]


Query = str | AllOf | AnyOf

ANY_TEXT = AllOf(frozenset())


class _PatternInfo(NamedTuple):
    """The result of analyzing a subpattern.

    ``spellings`` is the exact set of matching strings if that set is small. Otherwise it is None, and ``query`` is a
    trigram query that every match satisfies.
    """

    spellings: frozenset[str] | None
    query: Query = ANY_TEXT

    def as_query(self) -> Query:
        if self.spellings is None:
            return self.query
        return _any_of(
            _all_of(text[i : i + 3] for i in range(len(text) - 2))
            for text in self.spellings
        )


_UNKNOWN = _PatternInfo(None)
_EMPTY = _PatternInfo(frozenset({""}))


def required_trigrams(pattern: str) -> Query:
    """Return a query satisfied by every text containing a match of the Java regex, falling back to ``ANY_TEXT``."""
    try:
        with warnings.catch_warnings(action="error"):
            return _analyze_sequence(syntax.parse(pattern)).as_query()
    except (re.error, FutureWarning):
        return ANY_TEXT


def trigrams_of(query: Query) -> set[str]:
    """Return all trigrams referenced by ``query``."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.parts))
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> _PatternInfo:
    current, conjuncts = _EMPTY, []
    for info in (_analyze_node(*node) for node in nodes):
        if info.spellings is None:
            conjuncts += [current.as_query(), info.query]
            current = _EMPTY
        elif len(current.spellings) * len(info.spellings) > _MAX_EXACT_STRINGS:
            conjuncts.append(current.as_query())
            current = info
        else:
            current = _PatternInfo(
                frozenset(
                    left + right
                    for left in current.spellings
                    for right in info.spellings
                )
            )
    return (
        _PatternInfo(None, _all_of([*conjuncts, current.as_query()]))
        if conjuncts
        else current
    )


def _analyze_node(opcode: object, argument: object) -> _PatternInfo:
    match opcode:
        case syntax.LITERAL:
            return _analyze_char_class([(opcode, argument)])
        case syntax.IN:
            if any(member == (syntax.LITERAL, ord("[")) for member in argument):
                raise re.error("Java reads a nested class where Python reads a bracket")
            return _analyze_char_class(argument)
        case syntax.SUBPATTERN:
            return _analyze_sequence(argument[-1])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body_info = *argument[:2], _analyze_sequence(
                argument[2]
            )
            if min_repeats == 0:
                return (
                    _analyze_alternation([body_info, _EMPTY])
                    if max_repeats == 1
                    else _UNKNOWN
                )
            return (
                body_info
                if max_repeats == 1
                else _PatternInfo(None, body_info.as_query())
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return _EMPTY
    return _UNKNOWN


def _analyze_char_class(members: list[tuple]) -> _PatternInfo:
    if all(
        opcode == syntax.LITERAL and 0x20 <= code_point < 0x7F
        for opcode, code_point in members
    ):
        return _PatternInfo(
            frozenset(chr(code_point).lower() for _, code_point in members)
        )
    return _UNKNOWN


def _analyze_alternation(branches: list[_PatternInfo]) -> _PatternInfo:
    if all(branch.spellings is not None for branch in branches):
        return _PatternInfo(
            frozenset().union(*(branch.spellings for branch in branches))
        )
    return _PatternInfo(None, _any_of(branch.as_query() for branch in branches))


def _conjuncts(query: Query) -> frozenset[Query]:
    return query.parts if isinstance(query, AllOf) else frozenset({query})


def _all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset().union(*map(_conjuncts, queries))
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    """Combine ``queries`` with OR, dropping any alternative that is subsumed by a less restrictive one."""
    unique = set(queries)
    parts = frozenset(
        query
        for query in unique
        if not any(_conjuncts(other) < _conjuncts(query) for other in unique)
    )
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)
