"""String format inference with a probabilistic automaton, based on ALERGIA (Carrasco and Oncina, 1994).

The examples are loaded into a prefix tree. Starting from the root, a state is merged into an earlier
one if their suffix distributions are indistinguishable under the Hoeffding bound. Fixed prefixes remain
chains of states, and random segments collapse into loops.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

END = ""
# Characters that tend to occur together in formats. An unseen character backs off to its class probability.
_CHAR_CLASSES = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
    *"+/_.=-",
    [END],
)
_SYMBOL_TO_CLASS = {
    symbol: class_id
    for class_id, symbols in enumerate(_CHAR_CLASSES)
    for symbol in symbols
}
_UNSEEN_CLASS_COUNT = 0.01
_INVALID_TRANSITION = math.inf, 0


@dataclass(eq=False)
class _State:
    """An automaton state with its outgoing symbol counts (including `END`) and transitions."""

    counts: Counter[str] = field(default_factory=Counter)
    children: dict[str, _State] = field(default_factory=dict)

    def class_counts(self) -> Counter[int]:
        counts_by_class: Counter[int] = Counter()
        for symbol, count in self.counts.items():
            counts_by_class[_SYMBOL_TO_CLASS[symbol]] += count
        return counts_by_class

    def costs(self) -> dict[str, float]:
        """Return each symbol's cost in bits, using Witten-Bell smoothing towards its character class."""
        total = self.counts.total()
        num_distinct = len(self.counts)
        class_counts = self.class_counts()

        def probability(symbol: str) -> float:
            class_id = _SYMBOL_TO_CLASS[symbol]
            prior = (class_counts[class_id] + _UNSEEN_CLASS_COUNT) / (
                total + _UNSEEN_CLASS_COUNT * len(_CHAR_CLASSES)
            )
            return (
                self.counts[symbol]
                + num_distinct * prior / len(_CHAR_CLASSES[class_id])
            ) / (total + num_distinct)

        return {symbol: -math.log2(probability(symbol)) for symbol in _SYMBOL_TO_CLASS}


@dataclass(frozen=True)
class Automaton:
    """A transition table mapping each state and symbol to (cost in bits, next state). The initial state is 0."""

    steps: tuple[dict[str, tuple[float, int]], ...]

    def bits(self, value: str, max_bits: float = math.inf) -> float:
        """Return the string's negative log2 probability, or infinity if it contains an unsupported character.

        Exits early with infinity above `max_bits`, which strings of other formats exceed within a character or two.
        """
        total, state = 0.0, 0
        for symbol in value:
            cost, state = self.steps[state].get(symbol, _INVALID_TRANSITION)
            total += cost
            if total > max_bits:
                return math.inf
        total += self.steps[state][END][0]
        return total if total <= max_bits else math.inf


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            state = state.children.setdefault(symbol, _State())
        state.counts[END] += 1
    return root


def _are_compatible(target: _State, candidate: _State, tolerance: float) -> bool:
    """Check that no symbol or class frequency differs significantly, at these states or along any shared path."""
    stack = [(target, candidate)]
    while stack:
        left, right = stack.pop()
        left_total, right_total = left.counts.total(), right.counts.total()
        bound = tolerance * (left_total**-0.5 + right_total**-0.5)
        for l_counts, r_counts in (
            (left.counts, right.counts),
            (left.class_counts(), right.class_counts()),
        ):
            if any(
                abs(l_counts[k] / left_total - r_counts[k] / right_total) > bound
                for k in l_counts | r_counts
            ):
                return False
        # The candidate's counts never increase with depth, and below this count no difference can be significant.
        if right_total > tolerance**2:
            stack += [
                (left.children[key], child)
                for key, child in right.children.items()
                if key in left.children
            ]
    return True


def _merge_subtree(target_root: _State, source_root: _State) -> None:
    stack = [(target_root, source_root)]
    while stack:
        target, source = stack.pop()
        target.counts += source.counts
        for symbol, child in source.children.items():
            if target.children.setdefault(symbol, child) is not child:
                stack.append((target.children[symbol], child))


def _common_prefix_states(state: _State) -> Iterator[_State]:
    """Yield the states of the prefix shared by all examples.

    A loop back to one of these states would let random suffixes dilute the fixed prefix.
    """
    while len(state.counts) == len(state.children) == 1:
        yield state
        (state,) = state.children.values()


def _merge_states(root: _State, significance: float) -> list[_State]:
    tolerance = math.sqrt(math.log(2 / significance) / 2)
    kept = {root: None}
    prefix = set(_common_prefix_states(root))
    while frontier := [
        (state, key)
        for state in kept
        for key in state.children
        if state.children[key] not in kept
    ]:
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        candidate = parent.children[symbol]
        # A low-count state is compatible with any state, so check the nearest ones first.
        others = (state for state in reversed(kept) if state not in prefix)
        target = next(
            (
                state
                for state in (parent, *others)
                if _are_compatible(state, candidate, tolerance)
            ),
            None,
        )
        if target is None:
            kept[candidate] = None
        else:
            parent.children[symbol] = target
            _merge_subtree(target, candidate)
    return list(kept)


def infer_automaton(examples: Iterable[str], significance: float = 0.01) -> Automaton:
    """Infer the format of one or more strings of ASCII letters, digits and `+/_.=-`, independent of input order."""
    states = _merge_states(_build_prefix_tree(sorted(examples)), significance)
    state_ids = {state: index for index, state in enumerate(states)}
    return Automaton(
        tuple(
            {
                symbol: (cost, state_ids[state.children.get(symbol, state)])
                for symbol, cost in state.costs().items()
            }
            for state in states
        )
    )
