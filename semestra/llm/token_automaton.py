"""A DFA that accepts exactly the token sequences produced by byte-pair encoding (BPE).

See Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). It starts as
a single state that accepts any sequence of base symbols, and each merge (u, v) adds a gadget:

1. A transition on uv is added alongside every path u, v.
2. Transitions on u are redirected to a new copy of their target that has no transition on v, nor
   on uv if u = v.

All transitions with the same label lead to the same state, and a state has transitions for most
labels. The table therefore stores one target per label and the ranges of labels missing from each
state. By step 1, a state that lacks v also lacks every token that later merges build starting with
v. Labels are numbered so that v and those tokens form one range, which a gadget removes at once.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pandas as pd

from semestra.llm.arrays import sizes_to_offsets

START_STATE = 0
NONE = -1

Merges = Sequence[tuple[int, int, int]]


class TokenAutomaton:
    """DFA built from a list of BPE merges. Token ids are less than ``size``.

    ``merges`` holds (left, right, merged) in priority order. Any token not produced by a merge is
    a base symbol. A token must be produced at most once, and before it is used.
    """

    def __init__(self, size: int, merges: Merges):
        _validate_merges(merges)
        self._size = size
        labels, range_ends = _assign_labels(size, merges)
        targets, gaps = _add_gadgets(merges, labels, range_ends)
        self._label = np.array(labels)
        self._target = np.array(targets)
        rows = [
            state * size + np.array(bounds, np.int64) for state, bounds in gaps.items()
        ]
        self._gaps = np.concatenate(rows)
        self._index_spellings(merges)

    def step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, token) pair, or NONE if there is no transition."""
        entries = states * self._size + self._label[tokens]
        is_missing = np.searchsorted(self._gaps, entries, "right") & 1
        return np.where(is_missing, NONE, self._target[tokens])

    def encode(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word of base symbols as the tokens on its unique path from the start state.

        Inputs and outputs are ragged arrays. The search is vectorised across words, trying longer
        tokens first and backtracking one token at a dead end. Only one path can reach each
        position of a word, so the number of steps is linear in its length.
        """
        longest_match = self._longest_labels(symbols, bounds)
        token_ending_at = np.full(len(symbols) + 1, NONE)
        start, end = bounds[:-1], bounds[1:]
        position, token = start, longest_match[start]
        while (is_active := position < end).any():
            start, end, position, token = (
                arr[is_active] for arr in (start, end, position, token)
            )
            is_dead_end = token == NONE
            dead_ends = position[is_dead_end]
            token[is_dead_end], token_ending_at[dead_ends] = (
                token_ending_at[dead_ends],
                NONE,
            )
            position -= self._lengths[token] * is_dead_end
            state = np.where(
                position == start, START_STATE, self._target[token_ending_at[position]]
            )
            can_advance = ~is_dead_end & (self.step(state, token) != NONE)
            position += self._lengths[token] * can_advance
            token_ending_at[position[can_advance]] = token[can_advance]
            token = np.where(can_advance, longest_match[position], self._shorter[token])
        is_token_end = token_ending_at[1:] != NONE
        return token_ending_at[1:][is_token_end], sizes_to_offsets(is_token_end)[bounds]

    def _longest_labels(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the longest token matching at each position without crossing a word boundary."""
        longest_match = np.full(len(symbols) + 1, NONE)
        word_ends = np.repeat(bounds[1:], np.diff(bounds))
        positions = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        depth = 0
        while len(positions):
            nodes = (
                self._trie.get_indexer(nodes * self._size + symbols[positions + depth])
                + 1
            )
            positions = positions[nodes > 0]
            nodes = nodes[nodes > 0]
            depth = depth + 1
            longest_match[positions] = self._longest[nodes]
            has_next = positions + depth < word_ends[positions]
            positions = positions[has_next]
            nodes = nodes[has_next]
        return longest_match

    def _index_spellings(self, merges: Merges) -> None:
        """Build a trie of the tokens' symbol sequences and find each one's longest prefix token."""
        sequences = [(token,) for token in range(self._size)]
        for left, right, merged in merges:
            sequences[merged] = sequences[left] + sequences[right]
        self._lengths = np.array([len(sequence) for sequence in sequences])
        self._shorter = np.full(self._size, NONE)
        children, longest_match = {}, [NONE]
        for token in np.argsort(self._lengths).tolist():
            node = 0
            for symbol in sequences[token]:
                child = children.setdefault(
                    node * self._size + symbol, len(longest_match)
                )
                if child == len(longest_match):
                    longest_match.append(longest_match[node])
                node = child
            self._shorter[token], longest_match[node] = longest_match[node], token
        self._trie, self._longest = pd.Index(children), np.array(longest_match)


def _validate_merges(merges: Merges) -> None:
    pending = {merged for _, _, merged in merges}
    for number, (left, right, merged) in enumerate(merges, start=1):
        if left in pending or right in pending or merged not in pending:
            raise ValueError(
                f"merge {number} uses a token too early or makes one again"
            )
        pending.remove(merged)


def _assign_labels(size: int, merges: Merges) -> tuple[list[int], list[int]]:
    """Return each token's label and the end of the label range of merged tokens starting with it.

    Tokens from earlier merges are placed later in that range.
    """
    subtree_sizes, is_base = [1] * size, [True] * size
    for left, _, merged in reversed(merges):
        subtree_sizes[left] += subtree_sizes[merged]
        is_base[merged] = False
    labels = [0] * size
    unused_ends = [0] * size
    total = 0
    for token in filter(is_base.__getitem__, range(size)):
        labels[token] = total
        unused_ends[token] = total = total + subtree_sizes[token]
    for left, _, merged in merges:
        unused_ends[merged] = unused_ends[left]
        labels[merged] = unused_ends[left] = unused_ends[left] - subtree_sizes[merged]
    return labels, [start + count for start, count in zip(labels, subtree_sizes)]


def _add_gadgets(
    merges: Merges, labels: list[int], range_ends: list[int]
) -> tuple[list, dict]:
    """Return each token's target state and the missing label ranges of each reachable state."""
    targets = [START_STATE] * len(labels)
    gaps = {START_STATE: array("i")}
    ref_counts = Counter({START_STATE: len(labels) + 1})
    for new_state, (left, right, merged) in enumerate(merges, start=1):
        old_state = targets[left]
        if bisect_right(gaps[old_state], labels[right]) % 2:
            raise ValueError(f"merge {new_state} can never apply")
        targets[merged] = targets[right]
        gaps[new_state] = _insert_range(
            gaps[old_state], labels[right], range_ends[right]
        )
        targets[left], range_ends[left] = new_state, labels[merged]
        ref_counts.update([new_state, targets[merged]])
        ref_counts[old_state] -= 1
        if not ref_counts[old_state]:
            del gaps[old_state]
    return targets, gaps


def _insert_range(bounds: array, start: int, stop: int) -> array:
    """Return a copy of ``bounds`` (sorted, alternating starts and ends) with a range merged in."""
    low = bisect_left(bounds, start)
    high = bisect_right(bounds, stop)
    new_bounds = [start] * (low % 2 == 0) + [stop] * (high % 2 == 0)
    return bounds[:low] + array("i", new_bounds) + bounds[high:]
