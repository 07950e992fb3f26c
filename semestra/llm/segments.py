"""Split texts into segments so that identical byte windows always share an anchor.

A window's anchor is its minimizer: the minimum hash of its first few fixed-length substrings. It
therefore depends only on the window's content. Adjacent windows usually share an anchor, and each
such run forms one segment. Every window belongs to exactly one segment.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from semestra.llm.arrays import (
    GOLDEN_RATIO,
    sliding_uint64,
    mix64,
    concat_ranges,
    find_run_offsets,
)
from semestra.llm.words import encode_utf8_lines

_PROBE_BYTES = 32


def segment_texts(
    texts: pa.Array, window_bytes: int, reach: int
) -> dict[str, np.ndarray]:
    """Return segments as ``row``, ``start``, ``length``, ``anchor``, ``digest`` and ``may_recur``.

    Each anchor is chosen from ``reach`` substrings, and a segment holds at most ``reach`` windows.
    ``may_recur`` is false only if no window occurs twice within the segment.
    """
    data, bounds = encode_utf8_lines(texts)
    anchors = _reduce_sliding_windows(
        np.minimum, _compute_rolling_hashes(data, window_bytes - reach + 1), 1, reach
    )
    ends = np.maximum(bounds[1:] - window_bytes, bounds[:-1])
    splits = np.union1d(find_run_offsets(anchors), np.concatenate([bounds, ends]))
    rows = np.searchsorted(bounds, splits[:-1], "right") - 1
    n_segments = -(-np.diff(splits) // reach) * (splits[:-1] < ends[rows])
    starts = np.repeat(splits[:-1], n_segments) + reach * concat_ranges(
        np.zeros_like(n_segments), n_segments
    )
    n_windows = np.minimum(np.repeat(splits[1:], n_segments) - starts, reach)
    rows = np.repeat(rows, n_segments)
    raw_bytes = data.tobytes()
    digests = []
    may_recur = []
    for start, count in zip(starts.tolist(), n_windows.tolist()):
        segment = raw_bytes[start : start + count + window_bytes - 1]
        # Every window contains the probe, so it must occur again if two windows are identical.
        probe = segment[count - 1 : window_bytes][:_PROBE_BYTES]
        may_recur.append(count > 1 and segment.find(probe, count) >= 0)
        digests.append(xxh3_64_intdigest(segment))
    return {
        "row": rows,
        "start": starts - bounds[rows],
        "length": n_windows + window_bytes - 1,
        "anchor": anchors[starts].view(np.int64),
        "digest": np.array(digests, np.uint64).view(np.int64),
        "may_recur": np.array(may_recur, bool),
    }


def _compute_rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes starting at each position."""
    seed_bytes = min(length, 8)
    seeds = mix64(sliding_uint64(data) << 8 * (8 - seed_bytes))

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * GOLDEN_RATIO ^ right

    return _reduce_sliding_windows(combine_hashes, seeds, seed_bytes, length)


def _reduce_sliding_windows(
    combine: Callable, values: np.ndarray, span: int, target_span: int
) -> np.ndarray:
    """Extend sliding-window aggregates from ``span`` to ``target_span`` positions by doubling."""
    while span < target_span:
        step = min(span, target_span - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values
