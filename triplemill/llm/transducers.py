"""Deterministic weighted finite-state transducers, and an abusive-clause grammar built by composing them.

Weights multiply along a path. Each transducer reads one symbol per token and emits one as input to the next transducer.
"""

from collections.abc import Callable, Hashable, Iterator, Sequence
from enum import IntEnum
from functools import reduce
from typing import NamedTuple


class Symbol(IntEnum):
    """Token category. ``ABUSE`` and ``THREAT`` are only emitted by transducers and appear in no word list."""

    WORD = 0
    INSULT = 1
    INTENSIFIER = 2
    INTENT = 3
    VIOLENCE = 4
    TARGET = 5
    NEGATION = 6
    REPORT = 7
    QUOTE = 8
    PAUSE = 9
    STOP = 10
    LINE_END = 11
    SPEAKER = 12
    PERSON = 13
    ADDRESS = 14
    DENIAL = 15
    ABUSE = 16
    THREAT = 17


ATTACK_SYMBOLS = (Symbol.ABUSE, Symbol.THREAT)
CLAUSE_END_SYMBOLS = (Symbol.STOP, Symbol.LINE_END)

# Scope of a negation or intent word, in tokens.
_SCOPE_TOKENS = 4

# Multipliers that each pattern applies to the weight of an attack.
_INTENSIFIER_WEIGHT = 1.5
_NO_INTENT_WEIGHT = 0.1
_NEGATION_WEIGHT = 0.05
_REPORTED_SPEECH_WEIGHT = 0.05
_TARGETED_WEIGHT = 3.0
_NO_TARGET_WEIGHT = 0.1

Arc = tuple[Hashable, Symbol, float]


class Clause(NamedTuple):
    """The token span of a clause that contains an attack."""

    start: int
    end: int
    kind: str
    weight: float


class Transducer:
    """A transition table with one ``(next state, output, weight)`` arc per state and input symbol. Starts in state 0."""

    def __init__(self, start: Hashable, transition: Callable[[Hashable, Symbol], Arc]):
        """Build the table by evaluating ``transition`` on every state reachable from ``start``."""
        states = [start]
        state_ids = {start: 0}
        self.arcs = []
        for state in states:
            arcs = [transition(state, symbol) for symbol in Symbol]
            for next_state, _, _ in arcs:
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
            self.arcs.append(
                [
                    (state_ids[next_state], int(output), weight)
                    for next_state, output, weight in arcs
                ]
            )

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that applies ``other`` to the output of this one."""

        def composed_transition(state: tuple[int, int], symbol: Symbol) -> Arc:
            first_state, intermediate, weight = self.arcs[state[0]][symbol]
            second_state, output, other_weight = other.arcs[state[1]][intermediate]
            return (first_state, second_state), output, weight * other_weight

        return Transducer((0, 0), composed_transition)

    def clauses(
        self, symbols: Sequence[int], weights: Sequence[float]
    ) -> Iterator[Clause]:
        """Yield the matched clauses, each weighted by the sum of its attack weights times its final arc's weight."""
        state, start, total, kind = 0, 0, 0.0, "insult"
        for index, symbol in enumerate([*symbols, Symbol.LINE_END]):
            state, output, factor = self.arcs[state][symbol]
            if output in ATTACK_SYMBOLS:
                total += factor * weights[index]
                kind = "threat" if output == Symbol.THREAT else kind
            elif output in CLAUSE_END_SYMBOLS:
                if total:
                    yield Clause(start, index, kind, total * factor)
                start, total, kind = index + 1, 0.0, "insult"


def build_abuse_grammar() -> Transducer:
    """Compose the insult, threat, negation, reported-speech and target transducers."""
    cascade = [
        (False, _insult_transition),
        (0, _threat_transition),
        ((0, False), _negation_transition),
        ("own words", _reported_speech_transition),
    ]
    cascade.append((_NO_TARGET_WEIGHT, _target_transition))
    return reduce(
        Transducer.compose,
        (Transducer(start, transition) for start, transition in cascade),
    )


def _insult_transition(intensified: bool, symbol: Symbol) -> Arc:
    """Tag an insult as abuse, with a higher weight if it directly follows an intensifier."""
    if symbol == Symbol.INSULT:
        return False, Symbol.ABUSE, _INTENSIFIER_WEIGHT if intensified else 1.0
    return symbol == Symbol.INTENSIFIER, symbol, 1.0


def _threat_transition(reach: int, symbol: Symbol) -> Arc:
    """Tag a violent verb as a threat, down-weighted unless it is in the scope of a preceding intent word."""
    if symbol == Symbol.VIOLENCE:
        return 0, Symbol.THREAT, 1.0 if reach else _NO_INTENT_WEIGHT
    return (
        _SCOPE_TOKENS if symbol == Symbol.INTENT else _decrement_scope(reach, symbol),
        symbol,
        1.0,
    )


def _negation_transition(state: tuple[int, bool], symbol: Symbol) -> Arc:
    """Down-weight the next attack in the scope of a negation, unless a second negation cancels the first.

    A denial also counts as a negation, except directly before a target word, as in "no you fool".
    """
    reach, after_denial = state
    if symbol in (Symbol.NEGATION, Symbol.DENIAL):
        return (0 if reach else _SCOPE_TOKENS, symbol == Symbol.DENIAL), symbol, 1.0
    if symbol in ATTACK_SYMBOLS:
        return (0, False), symbol, _NEGATION_WEIGHT if reach else 1.0
    return (
        (
            (
                0
                if after_denial and symbol == Symbol.TARGET
                else _decrement_scope(reach, symbol)
            ),
            False,
        ),
        symbol,
        1.0,
    )


def _reported_speech_transition(voice: str, symbol: Symbol) -> Arc:
    """Down-weight attacks after a reporting verb, up to the end of the clause or of a quotation opened in it.

    This does not apply if the writer is the verb's subject, with at most one word between subject and verb.
    """
    transitions = {
        ("own words", Symbol.REPORT): "reported",
        **{
            (state, Symbol.SPEAKER): "own subject"
            for state in ("own words", "own subject", "own adverb")
        },
        ("own subject", Symbol.WORD): "own adverb",
        ("reported", Symbol.STOP): "own words",
        ("reported", Symbol.QUOTE): "quoted",
        ("quoted", Symbol.QUOTE): "own words",
        (voice, Symbol.LINE_END): "own words",
    }
    is_reported = voice in ("reported", "quoted")
    weight = (
        _REPORTED_SPEECH_WEIGHT if symbol in ATTACK_SYMBOLS and is_reported else 1.0
    )
    return (
        transitions.get((voice, symbol), voice if is_reported else "own words"),
        symbol,
        weight,
    )


def _target_transition(weight: float, symbol: Symbol) -> Arc:
    """Up-weight a clause that addresses someone, and down-weight one that only has threats and mentions nobody."""
    if symbol in CLAUSE_END_SYMBOLS:
        return _NO_TARGET_WEIGHT, symbol, weight
    min_weights = {
        Symbol.TARGET: _TARGETED_WEIGHT,
        Symbol.ADDRESS: _TARGETED_WEIGHT,
        Symbol.PERSON: 1.0,
        Symbol.ABUSE: 1.0,
    }
    return max(weight, min_weights.get(symbol, 0)), symbol, 1.0


def _decrement_scope(reach: int, symbol: Symbol) -> int:
    return 0 if symbol in (Symbol.PAUSE, *CLAUSE_END_SYMBOLS) else max(reach - 1, 0)
