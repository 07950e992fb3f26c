"""Multi-index hashing (Norouzi et al., 2012) to find all fingerprints within a Hamming radius."""

import numpy as np

from semestra.llm.arrays import sizes_to_offsets, concat_ranges

NUM_BLOCKS = 4
_BLOCK_VALUES = 2**16


class HammingIndex:
    """An index of 64-bit fingerprints, keyed by each of their four 16-bit blocks.

    Two fingerprints within the radius differ by at most ``radius // 4`` bits in at least one block.
    Each fingerprint is inserted into every bucket within that distance of its own block value, so
    a search needs only one exact lookup per block and has no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = build_flip_masks(radius)
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            bucket_sizes = np.bincount(keys, minlength=_BLOCK_VALUES)
            postings = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (
                    bucket_sizes > 0,
                    sizes_to_offsets(bucket_sizes).astype(np.int32),
                    postings,
                )
            )

    def search(self, queries: np.ndarray) -> np.ndarray:
        """Return (query index, stored index, distance) rows, one per block that finds the match."""
        matches = []
        for keys, (is_occupied, offsets, postings) in zip(
            _split_into_blocks(queries), self._tables
        ):
            hits = np.flatnonzero(is_occupied.take(keys))
            keys = keys[hits].astype(np.intp)
            bucket_sizes = offsets[keys + 1] - offsets[keys]
            query_indices = np.repeat(hits, bucket_sizes)
            stored_indices = postings[concat_ranges(offsets[keys], bucket_sizes)]
            distances = np.bitwise_count(
                queries[query_indices] ^ self._fingerprints.take(stored_indices)
            )
            in_radius = np.flatnonzero(distances <= self._radius)
            matches.append(
                np.column_stack(
                    [
                        query_indices[in_radius],
                        stored_indices[in_radius],
                        distances[in_radius],
                    ]
                )
            )
        return np.concatenate(matches)


def build_flip_masks(radius: int) -> np.ndarray:
    """Return every XOR mask by which the closest block of a match can differ."""
    values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
    return values[np.bitwise_count(values) <= radius // NUM_BLOCKS]


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, NUM_BLOCKS).T
