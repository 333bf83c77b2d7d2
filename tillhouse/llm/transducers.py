"""Deterministic weighted finite-state transducers that emit one symbol per input symbol, and their composition."""

from collections.abc import Hashable, Iterable, Sequence
from typing import NamedTuple

ANY = None


class Arc(NamedTuple):
    """Transition from any of ``states`` to ``target`` on any of ``symbols``. Emits ``output``, or the input if None."""

    states: tuple[str, ...] | None
    symbols: tuple[Hashable, ...] | None
    target: str | None
    weight: float = 1.0
    output: Hashable | None = None


class Step(NamedTuple):
    state: Hashable
    output: Hashable
    weight: float


class Transducer:
    """Transducer that follows the first matching arc. If none matches, it emits the input and resets to ``start``.

    An arc whose target is ``ANY`` is a self-loop.
    """

    def __init__(self, *arcs: Arc):
        self._arcs = arcs

    def step(self, state: str, symbol: Hashable) -> Step:
        for arc in self._arcs:
            if (arc.states is ANY or state in arc.states) and (
                arc.symbols is ANY or symbol in arc.symbols
            ):
                return Step(
                    arc.target or state,
                    symbol if arc.output is None else arc.output,
                    arc.weight,
                )
        return Step("start", symbol, 1.0)


def compose(
    transducers: Sequence[Transducer], alphabet: Iterable[Hashable]
) -> list[dict[Hashable, Step]]:
    """Compose transducers into one, feeding the output of each into the next and multiplying their weights.

    Returns a transition table indexed by state and symbol. States are the reachable state tuples, numbered from 0.
    """
    states = [("start",) * len(transducers)]
    state_ids = {states[0]: 0}
    transitions = []
    alphabet = list(alphabet)
    while len(transitions) < len(states):
        row = {}
        for symbol in alphabet:
            targets, output, weight = (), symbol, 1.0
            for transducer, state in zip(transducers, states[len(transitions)]):
                target, output, arc_weight = transducer.step(state, output)
                targets = (*targets, target)
                weight = weight * arc_weight
            if targets not in state_ids:
                state_ids[targets] = len(states)
                states.append(targets)
            row[symbol] = Step(state_ids[targets], output, weight)
        transitions.append(row)
    return transitions
