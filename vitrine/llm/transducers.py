"""Deterministic weighted finite-state transducers, with composition and vectorized execution over many sequences."""

from collections.abc import Callable, Hashable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np


class Transducer(NamedTuple):
    """`arc(state, symbol)` returns the next state, output symbol and weight. Weights multiply along a path."""

    start: Hashable
    arc: Callable[[Hashable, int], tuple[Hashable, int, float]]
    final_weight: Callable[[Hashable], float] = lambda state: 1.0


class ArcTables(NamedTuple):
    """A transducer compiled to transition tables indexed by [state, symbol]. The start state is 0."""

    next_states: np.ndarray
    outputs: np.ndarray
    weights: np.ndarray
    final_weights: np.ndarray

    def run(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the output and weight of each arc taken, and the final weight of each sequence in `symbols`."""
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        starts = offsets[longest_first]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))
        states = np.zeros(len(lengths), np.int32)
        source_states = np.zeros(len(symbols), np.int32)
        for step, n_active in enumerate(active_counts[:-1].tolist()):
            positions = starts[:n_active] + step
            source_states[positions] = states[:n_active]
            states[:n_active] = self.next_states[states[:n_active], symbols[positions]]
        final_weights = np.empty(len(lengths))
        final_weights[longest_first] = self.final_weights[states]
        return (
            self.outputs[source_states, symbols],
            self.weights[source_states, symbols],
            final_weights,
        )


def compose(*transducers: Transducer) -> Transducer:
    """Compose `transducers` so that the output of each is the input of the next."""
    return reduce(_compose_two, transducers)


def build_arc_tables(transducer: Transducer, alphabet: Sequence[int]) -> ArcTables:
    """Enumerate the reachable states and build their transition tables. `alphabet` must be the symbols 0, 1, ..."""
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    arcs = []
    for state in states:
        for symbol in alphabet:
            next_state, output, weight = transducer.arc(state, symbol)
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            arcs.append((state_ids[next_state], output, weight))
    tables = (
        np.array(column).reshape(len(states), len(alphabet)) for column in zip(*arcs)
    )
    return ArcTables(
        *tables, np.array([transducer.final_weight(state) for state in states])
    )


def _compose_two(first: Transducer, second: Transducer) -> Transducer:
    def arc(state: tuple, symbol: int) -> tuple[tuple, int, float]:
        first_state, first_output, first_weight = first.arc(state[0], symbol)
        second_state, output, second_weight = second.arc(state[1], first_output)
        return (first_state, second_state), output, first_weight * second_weight

    def final_weight(state: tuple) -> float:
        return first.final_weight(state[0]) * second.final_weight(state[1])

    return Transducer((first.start, second.start), arc, final_weight)
