"""Weighted finite-state transducers that emit one output symbol per input symbol (Mohri, 1997)."""

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from enum import IntEnum
from itertools import accumulate

import numpy as np


@dataclass(frozen=True, eq=False)
class Transducer:
    """A deterministic transducer, stored as transition tables with a row per state and a column per symbol.

    The initial state is 0. Arc weights are multiplied under composition.
    """

    next_state: np.ndarray
    output: np.ndarray
    weight: np.ndarray

    @classmethod
    def from_rule[State: Hashable, Symbol: IntEnum](
        cls,
        alphabet: type[Symbol],
        start: State,
        rule: Callable[[State, Symbol], tuple[State, Symbol, float]],
    ) -> "Transducer":
        """Build a transducer from ``rule``, which maps ``(state, symbol)`` to ``(next_state, output, weight)``."""
        states, arcs = [start], []
        for state in states:
            for next_state, output, weight in (
                rule(state, symbol) for symbol in alphabet
            ):
                if next_state not in states:
                    states.append(next_state)
                arcs.append((states.index(next_state), int(output), float(weight)))
        return cls(
            *(np.reshape(table, (len(states), len(alphabet))) for table in zip(*arcs))
        )

    def then(self, other: "Transducer") -> "Transducer":
        """Return the composition that applies ``other`` to this transducer's output."""
        n_other_states = len(other.output)
        self_states, other_states = np.divmod(
            np.arange(len(self.output) * n_other_states), n_other_states
        )
        other_arcs = other_states[:, None], self.output[self_states]
        next_state = (
            self.next_state[self_states] * n_other_states + other.next_state[other_arcs]
        )
        return Transducer(
            next_state,
            other.output[other_arcs],
            self.weight[self_states] * other.weight[other_arcs],
        )._trimmed()

    def _trimmed(self) -> "Transducer":
        """Return a copy with unreachable states removed."""
        reachable = np.zeros(1, np.int64)
        while len(expanded := np.union1d(reachable, self.next_state[reachable])) > len(
            reachable
        ):
            reachable = expanded
        renumbered = np.searchsorted(reachable, self.next_state[reachable])
        return Transducer(renumbered, self.output[reachable], self.weight[reachable])

    def run(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the output symbol and arc weight for each input symbol."""
        states = np.fromiter(
            accumulate(symbols.tolist(), self.next_state.item, initial=0),
            np.int64,
            len(symbols),
        )
        return self.output[states, symbols], self.weight[states, symbols]
