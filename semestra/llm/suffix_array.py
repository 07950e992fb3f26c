"""Enhanced suffix array for finding maximal repeats in a small set of strings.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
Suffixes with a common prefix form an interval of the array, and the intervals nest as a tree. An
interval's longest common prefix (LCP) cannot be extended to the right. It is a maximal repeat if
it is also left-diverse, that is, if its suffixes are not all preceded by the same byte.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from semestra.llm.arrays import sizes_to_offsets, sizes_to_row_indices, concat_ranges
from semestra.llm.words import encode_utf8_lines

# Two ranks and a position are packed into one sort key, which limits the array size.
_RANK_BITS = 21
MAX_BYTES = 2**_RANK_BITS - 1

_SEPARATOR = 256
_SEED_SYMBOLS = 4


class EnhancedSuffixArray:
    """Sorted suffixes of at least ``min_bytes``, with their LCP array and preceding bytes.

    Suffix i starts at ``offsets[i]`` of string ``strings[i]``. ``is_repeated`` marks the strings
    that represent multiple identical copies.
    """

    def __init__(self, texts: pa.Array, is_repeated: np.ndarray, min_bytes: int):
        self._min_bytes = min_bytes
        self._data, bounds = encode_utf8_lines(texts)
        if len(self._data) > MAX_BYTES:
            raise ValueError(f"a suffix array holds at most {MAX_BYTES} bytes")
        symbols = np.full(len(self._data) + _SEED_SYMBOLS, _SEPARATOR, np.int16)
        symbols[: len(self._data)], symbols[bounds[1:] - 1] = self._data, _SEPARATOR
        ranks = _compute_prefix_ranks(symbols, np.diff(bounds).max())

        counts = np.maximum(np.diff(bounds) - min_bytes, 0)
        positions = concat_ranges(bounds[:-1], counts)
        order = np.argsort(ranks[max(ranks)][positions])
        self._positions = positions[order]
        self.strings = sizes_to_row_indices(counts)[order]
        self.offsets = self._positions - bounds[self.strings]
        self._lengths = bounds[self.strings + 1] - 1 - self._positions
        self._is_whole_copy = is_repeated[self.strings] & (self.offsets == 0)
        # Entry i is the LCP length of suffixes i - 1 and i, padded with 0 at both ends.
        self._common = np.pad(self._common_prefixes(symbols, ranks), 1)
        left = symbols[self._positions - 1]
        self._left_changes = sizes_to_offsets(
            (left[1:] != left[:-1]) | (left[1:] == _SEPARATOR)
        )

    def maximal_repeats(self) -> list[tuple[int, int, int]]:
        """Return each repeat's length and suffix range, listing repeats before their prefixes."""
        max_lcp = np.maximum(self._common[:-1], self._common[1:])
        leaves = np.flatnonzero(self._is_whole_copy & (self._lengths > max_lcp))
        repeats = [
            *zip(self._lengths[leaves].tolist(), leaves.tolist(), (leaves + 1).tolist())
        ]
        # If a root interval is not left-diverse, none of its subintervals can be.
        roots = np.flatnonzero(self._common < self._min_bytes)
        is_diverse = self._left_changes[roots[1:] - 1] > self._left_changes[roots[:-1]]
        for first, end in zip(
            roots[:-1][is_diverse].tolist(), roots[1:][is_diverse].tolist()
        ):
            repeats += self._scan(first, end)
        return repeats

    def prefix(self, suffix: int, length: int) -> bytes:
        """Return the first ``length`` bytes of a suffix."""
        return self._data[self._positions[suffix] :][:length].tobytes()

    def _scan(self, first: int, end: int) -> Iterator[tuple[int, int, int]]:
        """Traverse a range's LCP interval tree bottom-up and yield the left-diverse intervals."""
        lcp = memoryview(self._common)
        left_changes = memoryview(self._left_changes)
        stack = []
        for suffix in range(first + 1, end + 1):
            depth, start = lcp[suffix], suffix - 1
            while stack and stack[-1][0] > depth:
                length, start = stack.pop()
                if left_changes[suffix - 1] > left_changes[start]:
                    yield length, start, suffix
            if not stack or stack[-1][0] < depth:
                stack.append((depth, start))

    def _common_prefixes(
        self, symbols: np.ndarray, ranks: dict[int, np.ndarray]
    ) -> np.ndarray:
        left = self._positions[:-1].copy()
        right = self._positions[1:].copy()
        for span, keys in [
            *reversed(ranks.items()),
            *[(1, symbols)] * (_SEED_SYMBOLS - 1),
        ]:
            step = span * (
                keys.take(left, mode="clip") == keys.take(right, mode="clip")
            )
            left += step
            right += step
        return np.minimum(left - self._positions[:-1], self._lengths[:-1])


def _compute_prefix_ranks(
    symbols: np.ndarray, max_length: int
) -> dict[int, np.ndarray]:
    """Rank the substrings at every position by prefix doubling, keyed by substring length."""
    size = len(symbols) - _SEED_SYMBOLS
    keys = np.zeros(size, np.int64)
    positions = np.arange(size)
    for offset in range(_SEED_SYMBOLS):
        keys = keys << 9 | symbols[offset : offset + size]
    ranks_by_span, span = {}, _SEED_SYMBOLS
    while True:
        sorted_keys = np.sort(keys << _RANK_BITS | positions)
        keys = sorted_keys >> _RANK_BITS
        ranks_by_span[span] = ranks = np.ones(size, np.int32)
        ranks[sorted_keys[1:] & MAX_BYTES] = 1 + np.cumsum(
            keys[1:] != keys[:-1], dtype=np.int32
        )
        if span >= max_length:
            return ranks_by_span
        keys = ranks.astype(np.int64) << _RANK_BITS
        keys[:-span] |= ranks[span:]
        span *= 2
