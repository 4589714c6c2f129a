"""Probabilistic automata learned by state merging (ALERGIA; Carrasco and Oncina, ICGI 1994).

The examples are inserted into a prefix tree that branches on character classes, and every state
counts the characters that follow it. States are then merged, nearest to the root first, wherever
those counts and those of their successors could have come from one distribution. A fixed prefix
stays a chain, because each of its states emits only one character; a random body becomes a loop.
"""

import math
import string
from collections import Counter, deque
from collections.abc import Iterable
from typing import NamedTuple

SIGNIFICANCE = 0.001

_END = ""
# Characters in the same class transition to the same state. Any other character is its own class.
_CLASSES = (string.digits, "abcdef", string.ascii_lowercase[6:], string.ascii_uppercase)
_CLASS_OF = {char: char_class for char_class in _CLASSES for char in char_class}


class Automaton(NamedTuple):
    """Per state, each character's log probability and next state. ``""`` marks the end of the text."""

    states: list[dict[str, tuple[float, int]]]

    def log_likelihood(self, text: str) -> float:
        """Return the log probability of exactly this text, or ``-inf`` if it can't be generated."""
        state, log_prob = 0, 0.0
        for char in text:
            if (transition := self.states[state].get(char)) is None:
                return -math.inf
            log_prob = log_prob + transition[0]
            state = transition[1]
        return log_prob + self.states[state].get(_END, (-math.inf,))[0]


class _State:
    def __init__(self):
        self.counts: Counter[str] = Counter()
        self.next: dict[str, _State] = {}


def learn_automaton(
    examples: Iterable[str], significance: float = SIGNIFICANCE
) -> Automaton:
    """Infer an automaton from examples. A smaller ``significance`` merges more states."""
    root = _State()
    for example in sorted(examples):
        state = root
        for char in example:
            state.counts[char] += 1
            char_class = _CLASS_OF.get(char, char)
            state = state.next.get(char_class) or state.next.setdefault(
                char_class, _State()
            )
        state.counts[_END] += 1

    tolerance = math.sqrt(math.log(2 / significance) / 2)
    promoted = [root]
    frontier = deque((root, char_class) for char_class in root.next)
    while frontier:
        parent, char_class = frontier.popleft()
        state = parent.next[char_class]
        merge_target = next(
            (s for s in reversed(promoted) if _compatible(s, state, tolerance)), None
        )
        if merge_target is None:
            promoted.append(state)
            frontier.extend((state, char_class) for char_class in state.next)
        else:
            parent.next[char_class] = merge_target
            frontier.extend(
                edge
                for edge in _merge_subtree(merge_target, state)
                if edge[0] in promoted
            )
    return Automaton([_estimate_transitions(state, promoted) for state in promoted])


def _compatible(target: _State, source: _State, tolerance: float) -> bool:
    """Return whether the frequencies of two states and their successors are within the Hoeffding bound."""
    stack = [(target, source)]
    while stack:
        target, source = stack.pop()
        n_target = target.counts.total()
        n_source = source.counts.total()
        bound = tolerance * (n_target**-0.5 + n_source**-0.5)
        if bound >= 1:
            continue
        freq_diffs = Counter()
        for char in target.counts.keys() | source.counts.keys():
            freq_diffs[char] = diff = (
                target.counts[char] / n_target - source.counts[char] / n_source
            )
            if char in _CLASS_OF:
                freq_diffs[_CLASS_OF[char]] += diff
        if max(map(abs, freq_diffs.values())) > bound:
            return False
        stack.extend(
            (target.next[key], source.next[key])
            for key in source.next
            if key in target.next
        )
    return True


def _merge_subtree(target: _State, subtree: _State) -> list[tuple[_State, str]]:
    """Merge a subtree's counts into ``target`` and its successors, and return the added edges."""
    stack, added_edges = [(target, subtree)], []
    while stack:
        target, subtree = stack.pop()
        target.counts.update(subtree.counts)
        for char_class, child in subtree.next.items():
            if char_class in target.next:
                stack.append((target.next[char_class], child))
            else:
                target.next[char_class] = child
                added_edges.append((target, char_class))
    return added_edges


def _estimate_transitions(
    state: _State, states: list[_State]
) -> dict[str, tuple[float, int]]:
    """Estimate a state's transition log probabilities.

    A class with several distinct observed characters is smoothed to allow its unseen characters too.
    """
    total, transitions = state.counts.total(), {}
    if state.counts[_END]:
        transitions[_END] = math.log(state.counts[_END] / total), 0
    for char_class, next_state in state.next.items():
        counts = [state.counts[char] for char in char_class if state.counts[char]]
        pseudocount = len(counts) - 1
        for char in char_class:
            char_prob = (state.counts[char] + pseudocount / len(char_class)) / (
                sum(counts) + pseudocount
            )
            if char_prob:
                transitions[char] = math.log(
                    char_prob * sum(counts) / total
                ), states.index(next_state)
    return transitions
