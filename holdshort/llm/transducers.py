"""A grammar of abusive clauses, composed of five weighted finite-state transducers.

A clause is represented as a sequence of word classes. Each transducer rewrites the sequence and
assigns a weight to each transition, and composition multiplies the weights. A clause's weight is
the sum over the transitions where the cascade emits MATCH.
"""

import math
from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

# Word classes:
# - SUSPECT: an unknown word that shares a stem with known insults.
# - AIMED_THREAT: a violent verb with its target attached, as in "matarte".
# - TARGET: the addressee. OBJECT: a target that may precede its verb, as in "te tuer".
# - ADDRESS: refers to the addressee but is not itself an object. Combines with a PERSON to form a
#   target, as in "your family".
# - SPEAKER: a first-person reference. THING: an impersonal subject.
WORD_CLASSES = range(17)
WORD, FILLER, INSULT, SUSPECT, THREAT, AIMED_THREAT = WORD_CLASSES[:6]
TARGET, OBJECT, ADDRESS, PERSON, SPEAKER, THING = WORD_CLASSES[6:12]
NEGATION, REPORT, QUOTE, PAUSE, END = WORD_CLASSES[12:]
# Emitted only by transducers, never assigned to an input word.
MATCH = len(WORD_CLASSES)
# Window, in words, within which a pronoun affects its verb or noun.
NEARBY = 2


class Factors(frozenset):
    """A symbolic product of named weights, so their values can be fitted after matching."""

    def __mul__(self, other: "Factors") -> "Factors":
        return Factors(self | other)


def _optional_factor(name: str, condition: object = True) -> Factors:
    return Factors([name] if condition else [])


_IDENTITY_WEIGHT = Factors()

Arc = tuple[Hashable, int, Factors | float]


class Transducer(NamedTuple):
    """A start state and a transition function: (state, symbol) -> (next state, output, weight)."""

    start: Hashable
    arc: Callable[[Hashable, int], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of `first` into `second`."""

    def transition(state: tuple, symbol: int) -> Arc:
        first_state, first_output, first_weight = first.arc(state[0], symbol)
        second_state, output, second_weight = second.arc(state[1], first_output)
        return (first_state, second_state), output, first_weight * second_weight

    return Transducer((first.start, second.start), transition)


@dataclass(frozen=True)
class ClauseGrammar:
    """A grammar defined by pattern weights, modifier factors and the modifiers' window in words."""

    insult_weight: float = 1.0
    suspect_weight: float = 0.4
    threat_weight: float = 3.0
    aimed_factor: float = 2.0
    negated_factor: float = 0.2
    reported_factor: float = 0.2
    impersonal_factor: float = 0.1
    reach: int = 4
    max_clause_weight: float = 6.0

    def _target(self, windows: tuple[int, int, int], symbol: int) -> Arc:
        """Mark words as targeted when they closely follow a reference to the addressee."""
        if symbol in (TARGET, OBJECT, ADDRESS):
            state = (
                self.reach,
                NEARBY * (symbol == OBJECT),
                NEARBY * (symbol == ADDRESS),
            )
            return state, symbol, _IDENTITY_WEIGHT
        target_window, object_window, address_window = windows
        state = tuple(max(n - 1, 0) for n in windows)
        if symbol == THREAT and object_window:
            return state, AIMED_THREAT, _IDENTITY_WEIGHT
        if symbol == PERSON and address_window:
            return state, TARGET, _IDENTITY_WEIGHT
        return (
            state,
            symbol,
            _optional_factor(
                "aimed_factor", symbol in (INSULT, SUSPECT) and target_window
            ),
        )

    def _threat(self, state: tuple[int, int, bool], symbol: int) -> Arc:
        """Match a violent verb only if its object is a person, which excludes "kill your process"."""
        thing_window, object_window, is_impersonal = state
        next_thing_window = {THING: NEARBY, SPEAKER: 0}.get(
            symbol, max(thing_window - 1, 0)
        )
        if symbol == THREAT:
            return (next_thing_window, 1, thing_window > 0), symbol, _IDENTITY_WEIGHT
        if symbol == AIMED_THREAT or (object_window and symbol in (TARGET, OBJECT)):
            is_impersonal = thing_window if symbol == AIMED_THREAT else is_impersonal
            weight = _optional_factor("threat_weight") * _optional_factor(
                "impersonal_factor", is_impersonal
            )
            return (next_thing_window, 0, False), MATCH, weight
        if object_window and symbol != FILLER:
            object_window = NEARBY if symbol == ADDRESS else object_window - 1
        return (
            (next_thing_window, object_window, is_impersonal and object_window > 0),
            symbol,
            _IDENTITY_WEIGHT,
        )

    def _insult(self, state: None, symbol: int) -> Arc:
        """Match insults, giving suspected insults a lower weight."""
        name = {INSULT: "insult_weight", SUSPECT: "suspect_weight"}.get(symbol)
        return state, MATCH if name else symbol, _optional_factor(name, name)

    def _negation(self, window: int, symbol: int) -> Arc:
        """Down-weight matches that closely follow a negation. A pause ends its scope."""
        if symbol in (NEGATION, PAUSE):
            return self.reach if symbol == NEGATION else 0, symbol, _IDENTITY_WEIGHT
        return max(window - 1, 0), symbol, _optional_factor("negated_factor", window)

    def _reported_speech(self, state: tuple[str, int], symbol: int) -> Arc:
        """Down-weight matches after a non-first-person reporting verb, until the quotation ends."""
        mode, speaker_window = state
        transitions = {("told", QUOTE): "quoted", ("quoted", QUOTE): "own"}
        transitions["own", REPORT] = "own" if speaker_window else "told"
        speaker_window = NEARBY if symbol == SPEAKER else max(speaker_window - 1, 0)
        weight = _optional_factor("reported_factor", mode != "own")
        return (transitions.get((mode, symbol), mode), speaker_window), symbol, weight

    def compile(self) -> "ClauseScorer":
        """Compose the five transducers and index the reachable states and patterns."""
        transducers = [
            Transducer((0, 0, 0), self._target),
            Transducer((0, 0, False), self._threat),
            Transducer(None, self._insult),
            Transducer(0, self._negation),
            Transducer(("own", 0), self._reported_speech),
        ]
        cascade = reduce(compose, transducers)
        states = [cascade.start]
        state_ids = {cascade.start: 0}
        patterns = {}
        table = []
        while len(table) < len(states):
            row = []
            for symbol in WORD_CLASSES:
                state, output, factors = cascade.arc(states[len(table)], symbol)
                if state not in state_ids:
                    state_ids[state] = len(states)
                    states.append(state)
                pattern_id = (
                    patterns.setdefault(factors, len(patterns))
                    if output == MATCH
                    else None
                )
                row.append((state_ids[state], pattern_id))
            table.append(row)
        factor_names = [sorted(factors) for factors in patterns]
        weights = [
            math.prod(getattr(self, name) for name in names) for names in factor_names
        ]
        return ClauseScorer(table, factor_names, weights, self.max_clause_weight)


class ClauseScorer(NamedTuple):
    """The compiled grammar: a transition table of (state, word class) -> (next state, pattern ID).

    Each pattern lists the names of the grammar weights whose product is the pattern's weight.
    """

    table: list[list[tuple[int, int | None]]]
    patterns: list[list[str]]
    weights: list[float]
    max_weight: float

    def matches(self, clause: Iterable[int]) -> tuple[list[int], float]:
        """Return the matched pattern IDs and a scale factor capping their total at `max_weight`."""
        state, pattern_ids = 0, []
        for symbol in clause:
            state, pattern_id = self.table[state][symbol]
            if pattern_id is not None:
                pattern_ids.append(pattern_id)
        total_weight = sum(self.weights[pattern_id] for pattern_id in pattern_ids)
        return pattern_ids, self.max_weight / max(total_weight, self.max_weight)
