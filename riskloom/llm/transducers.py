"""Weighted finite-state transducers. Weights are multiplied along a path and summed over paths."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

State = Hashable
# (next state, output symbol, weight)
Arc = tuple[State, int, float]


@dataclass(frozen=True)
class Transducer:
    """Maps one input symbol to one output symbol per step. A ``final`` weight of 0 rejects a path."""

    start: State
    arcs: Callable[[State, int], Iterable[Arc]]
    final: Callable[[State], float] = lambda state: 1.0


def _compose_pair(first: Transducer, second: Transducer) -> Transducer:
    def arcs(state: State, symbol: int) -> Iterator[Arc]:
        for left_state, left_output, left_weight in first.arcs(state[0], symbol):
            for right_state, right_output, right_weight in second.arcs(
                state[1], left_output
            ):
                yield (
                    left_state,
                    right_state,
                ), right_output, left_weight * right_weight

    def final_weight(state: State) -> float:
        return first.final(state[0]) * second.final(state[1])

    return Transducer((first.start, second.start), arcs, final_weight)


def compose(*transducers: Transducer) -> Transducer:
    """Compose transducers from left to right, passing the output of each to the next."""
    return reduce(_compose_pair, transducers)


@dataclass(frozen=True)
class Automaton:
    """The input projection of a transducer, stored as transition tables.

    ``moves[state][symbol]`` lists (next state, weight) pairs.
    """

    moves: list[list[list[tuple[int, float]]]]
    finals: list[float]

    @classmethod
    def of(cls, transducer: Transducer, n_symbols: int) -> Automaton:
        """Build the transition tables for all reachable states. The start state has id 0."""
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        transitions = []
        for state in states:
            transitions.append([[] for _ in range(n_symbols)])
            for symbol in range(n_symbols):
                for next_state, _, weight in transducer.arcs(state, symbol):
                    if next_state not in state_ids:
                        state_ids[next_state] = len(states)
                        states.append(next_state)
                    transitions[-1][symbol].append((state_ids[next_state], weight))
        return cls(transitions, [transducer.final(state) for state in states])

    def weigh(self, lattice: Iterable[Sequence[tuple[int, float]]]) -> float:
        """Sum the weights of all paths through ``lattice`` using the forward algorithm.

        Each path consumes one (symbol, weight) pair per lattice position.
        """
        state_weights = {0: 1.0}
        for weighted_symbols in lattice:
            next_weights: dict[int, float] = {}
            for state, state_weight in state_weights.items():
                for symbol, symbol_weight in weighted_symbols:
                    for next_state, weight in self.moves[state][symbol]:
                        next_weights[next_state] = (
                            next_weights.get(next_state, 0.0)
                            + state_weight * symbol_weight * weight
                        )
            state_weights = next_weights
        return sum(
            weight * self.finals[state] for state, weight in state_weights.items()
        )
