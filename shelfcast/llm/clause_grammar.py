"""A weighted finite-state grammar for scoring abusive clauses.

Five small transducers each rewrite or reweight a stream of word classes, and are composed into a
single transition table. An arc that emits ``MATCH`` adds its weight to the clause score, and the
arc that ends the clause multiplies that score by its own weight.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from functools import reduce

N_SYMBOLS = 14

# Input word classes, followed by the two symbols that only transducers emit.
(
    WORD,
    INSULT,
    INTENSIFIER,
    INTENT,
    HARM,
    TARGET,
    NEGATION,
    SPEAKER,
    REPORT,
    QUOTE,
    PAUSE,
    END,
) = range(12)
THREAT, MATCH = range(12, N_SYMBOLS)

# (next state, output symbol, weight)
Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer with start state 0 and transition table ``arcs[state][symbol]``."""

    arcs: list[list[Arc]]

    @classmethod
    def of(
        cls, start: Hashable, transition: Callable[[Hashable, int], Arc]
    ) -> Transducer:
        """Build a transducer by tabulating ``transition`` over all states reachable from ``start``."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            state_arcs = [transition(state, symbol) for symbol in range(N_SYMBOLS)]
            for next_state, _, _ in state_arcs:
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
            arcs.append(
                [
                    (state_ids[next_state], output, weight)
                    for next_state, output, weight in state_arcs
                ]
            )
        return cls(arcs)

    def compose(self, other: Transducer) -> Transducer:
        """Return a transducer that feeds this one's output to ``other`` and multiplies their weights."""

        def transition(state: tuple[int, int], symbol: int) -> Arc:
            next_state, intermediate_symbol, weight = self.arcs[state[0]][symbol]
            other_next_state, output, other_weight = other.arcs[state[1]][
                intermediate_symbol
            ]
            return (next_state, other_next_state), output, weight * other_weight

        return Transducer.of((0, 0), transition)

    def score(self, symbols: Iterable[int], strengths: Iterable[float]) -> float:
        """Score one clause, weighting each match by the strength of the matched word."""
        state, total = 0, 0.0
        for symbol, strength in zip(symbols, strengths):
            state, output, weight = self.arcs[state][symbol]
            if output == MATCH:
                total += weight * strength
        return total * self.arcs[state][END][2]


@dataclass(frozen=True)
class GrammarConfig:
    """Score multipliers for each construction, and the scope in words (``reach``) of an intent or negation."""

    intensified: float = 1.25
    threat: float = 2.0
    targeted: float = 1.5
    aimless_threat: float = 0.05
    negated: float = 0.05
    reported: float = 0.1
    reach: int = 3

    def compile(self) -> Transducer:
        """Compose the five transducers into one."""
        transitions = [
            self._insult,
            self._threat,
            self._target,
            self._negation,
            self._reported_speech,
        ]
        start_states = [False, 0, (False, False), (0, False), (False, False, False)]
        return reduce(Transducer.compose, map(Transducer.of, start_states, transitions))

    def _insult(self, is_intensified: bool, symbol: int) -> Arc:
        """Match insults, with a higher weight after an intensifier ("utter idiot")."""
        if symbol == INSULT:
            return False, MATCH, self.intensified if is_intensified else 1.0
        return symbol == INTENSIFIER, symbol, 1.0

    def _threat(self, words_left: int, symbol: int) -> Arc:
        """Tag a harm verb as a threat only after an intent word ("will hurt", but not "knees hurt")."""
        if symbol == HARM and words_left:
            return 0, THREAT, self.threat
        return self._scope(words_left, symbol, INTENT), symbol, 1.0

    def _target(self, state: tuple[bool, bool], symbol: int) -> Arc:
        """Upweight clauses that address someone, and heavily downweight threats with no target."""
        has_target, has_insult = state
        if symbol == END:
            untargeted_weight = 1.0 if has_insult else self.aimless_threat
            return (
                (False, False),
                END,
                self.targeted if has_target else untargeted_weight,
            )
        state = has_target or symbol == TARGET, has_insult or symbol == MATCH
        return state, symbol, 1.0

    def _negation(self, state: tuple[int, bool], symbol: int) -> Arc:
        """Downweight matches in the scope of a negation ("not an idiot"), except direct insults ("you idiot")."""
        words_left, follows_target = state
        is_negated = words_left and (
            symbol == THREAT or symbol == MATCH and not follows_target
        )
        state = self._scope(words_left, symbol, NEGATION), symbol == TARGET
        return (
            state,
            MATCH if symbol == THREAT else symbol,
            self.negated if is_negated else 1.0,
        )

    def _reported_speech(self, state: tuple[bool, bool, bool], symbol: int) -> Arc:
        """Downweight matches inside quotes or after a reporting verb, unless it is first-person ("I said")."""
        is_quoted, is_reported, follows_speaker = state
        weight = (
            self.reported if symbol == MATCH and (is_quoted or is_reported) else 1.0
        )
        is_quoted = symbol != END and is_quoted != (symbol == QUOTE)
        starts_report = symbol == REPORT and not follows_speaker
        is_reported = starts_report or (is_reported and symbol not in (PAUSE, END))
        return (is_quoted, is_reported, symbol == SPEAKER), symbol, weight

    def _scope(self, words_left: int, symbol: int, trigger: int) -> int:
        if symbol == trigger:
            return self.reach
        return 0 if symbol in (PAUSE, END) else max(words_left - 1, 0)
