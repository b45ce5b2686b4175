"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are summed along a path, and the best path has the maximum weight (the max-plus semiring).
"""

from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from math import inf

# (target state, output symbol, weight)
Arc = tuple[Hashable, str, float]


@dataclass(frozen=True)
class Transducer:
    """A transducer with states numbered from 0, the start state. ``arcs[state][symbol]`` lists the outgoing arcs."""

    arcs: Sequence[Mapping[str, Sequence[Arc]]]
    finals: frozenset[int]

    @classmethod
    def explored(
        cls,
        alphabet: Iterable[str],
        start: Hashable,
        transition: Callable[[Hashable, str], Iterable[Arc]],
        is_final: Callable[[Hashable], bool] = lambda state: True,
    ) -> "Transducer":
        """Build a transducer from all states reachable from ``start`` via ``transition``."""
        states, state_ids, arcs = [start], {start: 0}, []

        def index_arc(arc: Arc) -> Arc:
            target, output, weight = arc
            if target not in state_ids:
                state_ids[target] = len(states)
                states.append(target)
            return state_ids[target], output, weight

        while len(arcs) < len(states):
            state = states[len(arcs)]
            arcs.append(
                {
                    symbol: [index_arc(arc) for arc in transition(state, symbol)]
                    for symbol in alphabet
                }
            )
        return cls(
            arcs, frozenset(state_ids[state] for state in states if is_final(state))
        )

    def then(self, other: "Transducer") -> "Transducer":
        """Compose two transducers, using this one's output as the input to ``other``."""

        def transition(states: tuple[int, int], symbol: str) -> Iterable[Arc]:
            for first_target, intermediate, first_weight in self.arcs[states[0]][
                symbol
            ]:
                for second_target, output, second_weight in other.arcs[states[1]][
                    intermediate
                ]:
                    yield (
                        first_target,
                        second_target,
                    ), output, first_weight + second_weight

        def is_final(states: tuple[int, int]) -> bool:
            return states[0] in self.finals and states[1] in other.finals

        return Transducer.explored(list(self.arcs[0]), (0, 0), transition, is_final)

    def best_weight(self, lattice: Iterable[Sequence[tuple[str, float]]]) -> float:
        """Return the best accepting path's weight, or ``-inf``. ``lattice`` lists weighted symbols per position."""
        state_weights = {0: 0.0}
        for alternatives in lattice:
            next_weights: dict[int, float] = {}
            for state, path_weight in state_weights.items():
                for symbol, symbol_weight in alternatives:
                    for target, _, weight in self.arcs[state][symbol]:
                        next_weights[target] = max(
                            next_weights.get(target, -inf),
                            path_weight + symbol_weight + weight,
                        )
            state_weights = next_weights
        return max(
            (weight for state, weight in state_weights.items() if state in self.finals),
            default=-inf,
        )
