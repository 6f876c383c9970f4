"""Weighted finite-state transducers over word classes, and the abusive-clause grammar composed from them."""

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

# Word classes. A transducer emits MATCH for the word that completes an insult or a threat.
SYMBOLS = OTHER, INSULT, INTENT, HARM, TARGET, NEGATION, REPORT, MATCH = range(8)

# English cue words for threats, targets, negation and reported speech. Insults are learned from labels instead.
ENGLISH_CUES = {
    INTENT: "will i'll we'll gonna going shall should",
    HARM: "kill murder stab shoot strangle choke lynch torture punch hurt",
    TARGET: "you you're youre your yourself yourselves u ur",
    NEGATION: "not never nobody isn't aren't wasn't weren't ain't don't doesn't didn't won't wouldn't",
    REPORT: "said says wrote writes claimed claims called calls told quoted reported shouted",
}

Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer with initial state 0. ``arcs[state][symbol]`` is (next state, output, weight)."""

    arcs: list[list[Arc]]

    @classmethod
    def explore(
        cls, start: Hashable, transition: Callable[[Hashable, int], Arc]
    ) -> "Transducer":
        """Build a transducer from all states reachable from ``start`` via ``transition``."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            arcs.append([])
            for symbol in SYMBOLS:
                next_state, output, weight = transition(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1].append((state_ids[next_state], output, weight))
        return cls(arcs)

    def compose(self, second: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output into ``second`` and multiplies their weights."""

        def transition(states: tuple[int, int], symbol: int) -> Arc:
            first_state, first_output, first_weight = self.arcs[states[0]][symbol]
            second_state, output, second_weight = second.arcs[states[1]][first_output]
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer.explore((0, 0), transition)

    def matches(self, symbols: Iterable[int]) -> Iterator[tuple[int, float]]:
        """Yield the position and weight of every MATCH emitted for a clause."""
        state = 0
        for position, symbol in enumerate(symbols):
            state, output, weight = self.arcs[state][symbol]
            if output == MATCH:
                yield position, weight


def build_abuse_grammar(
    target_factor: float = 2.5,
    threat_weight: float = 2.0,
    negation_factor: float = 0.05,
    report_factor: float = 0.2,
) -> Transducer:
    """Build a transducer that matches insults and threats, weighted by the preceding words in their clause.

    An insult has weight 1. A harm verb followed by a target has ``threat_weight``, doubled after an intent cue.
    A match is multiplied by ``target_factor`` if a target occurs in the previous four words, by ``negation_factor``
    if a negation occurs in the previous five, and by ``report_factor`` if a reporting verb occurs anywhere before it.
    """
    transducers = [
        Transducer.explore(
            0, lambda _, symbol: (0, MATCH if symbol == INSULT else symbol, 1.0)
        ),
        _build_threat_transducer(threat_weight),
        _build_scope_transducer(TARGET, target_factor, reach=4),
        _build_scope_transducer(NEGATION, negation_factor, reach=5),
        _build_scope_transducer(REPORT, report_factor, reach=None),
    ]
    return reduce(Transducer.compose, transducers)


def _build_threat_transducer(weight: float) -> Transducer:
    """Match INTENT? ... HARM ... TARGET, with at most two words in the first gap and one in the second."""

    def transition(state: tuple[int, int, float], symbol: int) -> Arc:
        intent_window, harm_window, pending_weight = state
        if symbol == TARGET and harm_window:
            return (0, 0, 0.0), MATCH, pending_weight
        if symbol == HARM:
            return (0, 2, 2 * weight if intent_window else weight), symbol, 1.0
        intent_window = 3 if symbol == INTENT else max(0, intent_window - 1)
        return (
            (
                intent_window,
                max(0, harm_window - 1),
                pending_weight if harm_window > 1 else 0.0,
            ),
            symbol,
            1.0,
        )

    return Transducer.explore((0, 0, 0.0), transition)


def _build_scope_transducer(cue: int, factor: float, reach: int | None) -> Transducer:
    """Scale matches by ``factor`` within ``reach`` words after a ``cue``, or to the end of the clause if None."""

    def transition(remaining: int, symbol: int) -> Arc:
        weight = factor if remaining and symbol == MATCH else 1.0
        if symbol == cue:
            return reach or 1, symbol, weight
        return (max(0, remaining - 1) if reach else remaining), symbol, weight

    return Transducer.explore(0, transition)
