"""Deterministic weighted finite-state transducers that emit one output symbol per input symbol."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """A transducer whose ``arc(state, symbol)`` returns the next state, output and weight."""

    start: Hashable
    arc: Callable[[Hashable, int], Arc]

    def then(self, second: Transducer) -> Transducer:
        """Compose with ``second``, which consumes this transducer's output. Weights multiply."""

        def composed_arc(states: tuple[Hashable, Hashable], symbol: int) -> Arc:
            first_state, intermediate, first_weight = self.arc(states[0], symbol)
            second_state, output, second_weight = second.arc(states[1], intermediate)
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer((self.start, second.start), composed_arc)

    def tabulate(self, n_symbols: int) -> ArcTable:
        """Build the transition table for all reachable states, with the start state at index 0."""
        states = [self.start]
        state_ids = {self.start: 0}
        arcs = []
        for state in states:
            for symbol in range(n_symbols):
                next_state, output, weight = self.arc(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs.append((state_ids[next_state], output, weight))
        next_state, output, weights = (
            np.reshape(column, (-1, n_symbols)) for column in zip(*arcs)
        )
        return ArcTable(next_state.tolist(), output.astype(np.int8), weights)


@dataclass(frozen=True)
class ArcTable:
    """A transducer compiled to lookup tables indexed by state and input symbol."""

    following: list[list[int]]
    written: np.ndarray
    weights: np.ndarray

    def run(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the transducer on ``symbols`` and return each arc's output symbol and weight."""
        transitions = self.following
        path = accumulate(
            symbols.tolist(),
            lambda state, symbol: transitions[state][symbol],
            initial=0,
        )
        states = np.fromiter(path, np.int32, len(symbols))
        return self.written[states, symbols], self.weights[states, symbols]
