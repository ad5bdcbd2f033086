"""Compile a regular expression into a Boolean query over the trigrams any match must contain (based on Cox, 2012).

Queries use lowercase ASCII trigrams. They may produce false positives, but never false negatives.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as opcodes
from re import _parser

# Above this many alternatives, fall back from an exact string set to its trigram query.
MAX_STRINGS = 16
MAX_CLASS_SIZE = 6

_REPEAT_OPCODES = (opcodes.MAX_REPEAT, opcodes.MIN_REPEAT, opcodes.POSSESSIVE_REPEAT)
_ZERO_WIDTH_OPCODES = (opcodes.AT, opcodes.ASSERT, opcodes.ASSERT_NOT)


@dataclass(frozen=True)
class AllOf:
    terms: tuple["Query", ...]


@dataclass(frozen=True)
class AnyOf:
    terms: tuple["Query", ...]


Query = str | AllOf | AnyOf

MATCH_ALL = AllOf(())


def build_trigram_query(pattern: str) -> Query:
    """Return the pattern's trigram query, or ``MATCH_ALL`` if it has no required trigram."""
    return _to_query(_analyse_sequence(_parser.parse(pattern)))


def trigrams_in(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.terms))
    )


def _all_of(terms: Iterable[Query]) -> Query:
    required = tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    return required[0] if len(required) == 1 else AllOf(required)


def _any_of(terms: Iterable[Query]) -> Query:
    alternatives = tuple(dict.fromkeys(terms))
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return alternatives[0] if len(alternatives) == 1 else AnyOf(alternatives)


def _to_query(known: set[str] | Query) -> Query:
    """Convert a pattern's exact set of matching strings to a query. Return an existing query unchanged."""
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(text[start : start + 3] for start in range(len(text) - 2))
        for text in sorted(known)
    )


def _analyse_sequence(nodes: Iterable[tuple]) -> set[str] | Query:
    required, strings = [], {""}
    for opcode, argument in nodes:
        node_result = _analyse_node(opcode, argument)
        if not isinstance(node_result, set):
            required += [_to_query(strings), node_result]
            strings = {""}
        elif len(strings) * len(node_result) > MAX_STRINGS:
            required.append(_to_query(strings))
            strings = node_result
        else:
            strings = {prefix + suffix for prefix in strings for suffix in node_result}
    return _all_of([*required, _to_query(strings)]) if required else strings


def _analyse_node(opcode, argument) -> set[str] | Query:
    if opcode in _ZERO_WIDTH_OPCODES:
        return {""}
    if opcode is opcodes.LITERAL:
        return _analyse_char_class([(opcode, argument)])
    if opcode is opcodes.IN:
        return _analyse_char_class(argument)
    if opcode is opcodes.SUBPATTERN:
        return _analyse_sequence(argument[-1])
    if opcode is opcodes.BRANCH:
        alternatives = [_analyse_sequence(branch) for branch in argument[-1]]
        if all(isinstance(alternative, set) for alternative in alternatives):
            return set().union(*alternatives)
        return _any_of(map(_to_query, alternatives))
    if opcode in _REPEAT_OPCODES:
        return _analyse_repeat(*argument)
    return MATCH_ALL


def _analyse_repeat(
    min_repeats: int, max_repeats: int, body: Iterable[tuple]
) -> set[str] | Query:
    if min_repeats:
        return _to_query(_analyse_sequence(list(body) * min(min_repeats, 3)))
    body_result = _analyse_sequence(body)
    return (
        body_result | {""}
        if max_repeats == 1 and isinstance(body_result, set)
        else MATCH_ALL
    )


def _analyse_char_class(members: Iterable[tuple]) -> set[str] | Query:
    characters = set()
    for opcode, argument in members:
        if opcode not in (opcodes.LITERAL, opcodes.RANGE):
            return MATCH_ALL
        low, high = argument if opcode is opcodes.RANGE else (argument, argument)
        if not chr(high).isascii():
            return MATCH_ALL
        characters |= {chr(code).lower() for code in range(low, high + 1)}
    return characters if len(characters) <= MAX_CLASS_SIZE else MATCH_ALL
