"""Extract the trigrams a text must contain to match a regular expression (based on Cox, 2012).

A query is a list of clauses. A text can match only if, after ASCII lowercasing, it contains at
least one trigram from every clause. Unsupported syntax adds no constraints, so a query never
produces false negatives.
"""

import re
from itertools import product, zip_longest
from re import _constants as syntax
from re import _parser as regex_parser

Clause = frozenset[str]

# A subpattern that matches more strings than this is treated as matching anything.
MAX_EXACT_STRINGS = 16
_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
# Java and Python parse nested or intersected character classes and these escapes differently.
_DIALECT = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\\[v0-9]")


def build_trigram_query(pattern: str) -> list[Clause]:
    """Return the clauses every match of ``pattern`` satisfies, or [] if no trigram is required."""
    if _DIALECT.search(pattern):
        return []
    try:
        parsed = regex_parser.parse(pattern, re.ASCII)
    except (re.error, ValueError):
        return []
    return sorted(
        set(_analyze_sequence(parsed)[1]),
        key=lambda clause: (len(clause), sorted(clause)),
    )


def _analyze_sequence(nodes: list) -> tuple[set[str] | None, list[Clause]]:
    """Return the exact match set (None if unknown) and clauses for the concatenated ``nodes``."""
    current_strings, clauses, is_exact = {""}, [], True
    for opcode, argument in nodes:
        exact_strings, node_clauses = _node(opcode, argument)
        if (
            exact_strings is not None
            and len(current_strings) * len(exact_strings) <= MAX_EXACT_STRINGS
        ):
            current_strings = {
                prefix + suffix
                for prefix, suffix in product(current_strings, exact_strings)
            }
        else:
            clauses += _clauses_from_strings(current_strings) + node_clauses
            current_strings, is_exact = exact_strings or {""}, False
    return current_strings if is_exact else None, clauses + _clauses_from_strings(
        current_strings
    )


def _node(opcode: int, argument) -> tuple[set[str] | None, list[Clause]]:
    if opcode is syntax.LITERAL:
        return _expand_character_class([(opcode, argument)]), []
    if opcode is syntax.IN:
        return _expand_character_class(argument), []
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}, []
    if opcode is syntax.SUBPATTERN and not argument[1] & re.UNICODE:
        return _analyze_sequence(argument[-1])
    if opcode is syntax.BRANCH:
        exact_strings, queries = zip(*map(_analyze_sequence, argument[1]))
        return (
            None if None in exact_strings else set().union(*exact_strings)
        ), _or_queries(queries)
    if opcode in _REPEATS:
        min_count, max_count, body = argument
        exact_strings, clauses = _analyze_sequence(
            list(body) * min(max(min_count, 1), 3)
        )
        if min_count == 0:
            return (
                exact_strings | {""} if max_count == 1 and exact_strings else None
            ), []
        return exact_strings if min_count == max_count <= 3 else None, clauses
    return None, []


def _expand_character_class(members: list) -> set[str] | None:
    code_points = set()
    for opcode, argument in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return None
        low, high = argument if opcode is syntax.RANGE else (argument, argument)
        if high > 0x7F:
            return None
        code_points.update(range(low, high + 1))
    characters = {chr(code_point).lower() for code_point in code_points}
    return characters if len(characters) <= MAX_EXACT_STRINGS else None


def _clauses_from_strings(strings: set[str]) -> list[Clause]:
    trigram_lists = [
        [text[i : i + 3] for i in range(len(text) - 2)] for text in sorted(strings)
    ]
    return _or_queries(
        [[Clause([trigram]) for trigram in trigrams] for trigrams in trigram_lists]
    )


def _or_queries(queries: list[list[Clause]]) -> list[Clause]:
    """Return clauses implied by the OR of ``queries``, each a union of one clause per query."""
    if not all(queries):
        return []
    return [
        Clause().union(
            *[clause or query[-1] for clause, query in zip(clauses, queries)]
        )
        for clauses in zip_longest(*queries)
    ]
