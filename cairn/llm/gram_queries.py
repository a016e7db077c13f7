"""Trigrams that a text must contain for a regular expression to match it.

A query is a list of clauses that all must hold; a clause is a set of branches of which one
must hold; a branch is a set of trigrams that all must occur. Texts are lower-cased before
they are compared with trigrams, so the queries also serve patterns that ignore case.
"""

from __future__ import annotations

import re._constants as op
import re._parser as parser
from itertools import product

Clause = frozenset[frozenset[str]]

#: Most strings that one part of a pattern is written out into.
MOST_STRINGS = 64


def _clauses(strings: set[str]) -> list[Clause]:
    """What holds for a text that contains one of the strings; nothing if one is too short."""
    branches = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
    if frozenset() in branches:
        return []
    return [frozenset(b for b in branches if not any(other < b for other in branches))]


def _characters(items: list) -> set[str] | None:
    """The ASCII characters of a class, in lower case; None for a large or open one."""
    out: set[str] = set()
    for kind, value in items:
        if kind is op.LITERAL:
            out.add(chr(value))
        elif kind is op.RANGE and value[1] - value[0] < MOST_STRINGS:
            out.update(map(chr, range(value[0], value[1] + 1)))
        else:
            return None
    return {c.lower() for c in out} if all(map(str.isascii, out)) and len(out) <= 16 else None


def _part(kind, value) -> tuple[set[str] | None, list[Clause]]:
    """All strings that a part can match, if they are few, and the clauses it adds."""
    if kind is op.LITERAL:
        return _characters([(kind, value)]), []
    if kind is op.IN:
        return _characters(value), []
    if kind in (op.AT, op.ASSERT, op.ASSERT_NOT):
        return {""}, []
    if kind is op.SUBPATTERN:
        return _sequence(value[3])
    if kind is op.ATOMIC_GROUP:
        return _sequence(value)
    if kind is op.BRANCH:
        parts = [_sequence(sequence) for sequence in value[1]]
        if all(strings is not None for strings, _ in parts):
            return set().union(*(strings for strings, _ in parts)), []
        needed = [clauses or _clauses(strings or {""}) for strings, clauses in parts]
        return None, [frozenset().union(*(clauses[0] for clauses in needed))] if all(needed) else []
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
        least, most, inner = value
        strings, clauses = _sequence(inner)
        if least == 0:
            return ({""} | strings if most == 1 and strings is not None else None), []
        if strings is not None and least == most == 1:
            return strings, clauses
        return None, clauses or _clauses(strings or {""})
    return None, []


def _sequence(parts) -> tuple[set[str] | None, list[Clause]]:
    """Neighbouring parts with few strings are joined; any other part ends the run before it."""
    run, clauses, whole = {""}, [], True
    for kind, value in parts:
        strings, more = _part(kind, value)
        clauses += more
        if strings is not None and len(run) * len(strings) <= MOST_STRINGS:
            run = {a + b for a, b in product(run, strings)}
            continue
        clauses += _clauses(run)
        whole, run = False, strings if strings is not None and len(strings) <= MOST_STRINGS else {""}
    return (run, clauses) if whole else (None, clauses + _clauses(run))


def trigram_query(pattern: str) -> list[Clause]:
    """The clauses of a pattern; an empty list if it has no mandatory trigrams."""
    strings, clauses = _sequence(parser.parse(pattern))
    return list(dict.fromkeys(clauses if strings is None else clauses + _clauses(strings)))
