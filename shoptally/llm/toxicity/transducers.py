"""Deterministic weighted finite-state transducers that emit one output symbol per input symbol."""

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass

# Transition function: (state, input symbol) -> (next state, output symbol, weight).
Step = Callable[[Hashable, str], tuple[Hashable, str, float]]


@dataclass(frozen=True)
class Transducer:
    """``arcs[state][symbol]`` holds the next state, output and weight. The start state is 0."""

    arcs: list[dict[str, tuple[int, str, float]]]

    @classmethod
    def of(cls, step: Step, start: Hashable, alphabet: Iterable[str]) -> "Transducer":
        """Build the transition table for ``step`` over all states reachable from ``start``."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            arcs.append({})
            for symbol in alphabet:
                next_state, output, weight = step(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1][symbol] = state_ids[next_state], output, weight
        return cls(arcs)

    def compose(self, second: "Transducer") -> "Transducer":
        """Return a transducer that applies ``second`` to this one's output, multiplying weights."""

        def step(states: tuple[int, int], symbol: str) -> tuple[Hashable, str, float]:
            first_state, intermediate_symbol, first_weight = self.arcs[states[0]][
                symbol
            ]
            second_state, output, second_weight = second.arcs[states[1]][
                intermediate_symbol
            ]
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer.of(step, (0, 0), self.arcs[0])

    def run(self, symbols: Iterable[str]) -> Iterator[tuple[str, float]]:
        """Yield the output symbol and weight for each input symbol."""
        state = 0
        for symbol in symbols:
            state, output, weight = self.arcs[state][symbol]
            yield output, weight
