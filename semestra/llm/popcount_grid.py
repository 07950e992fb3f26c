"""Match 64-bit fingerprints within a Hamming radius using a grid join on segment popcounts.

Each fingerprint is embedded as a point whose coordinates are its segment popcounts. The Manhattan
distance between two points is a lower bound on the Hamming distance between their fingerprints, so
a Manhattan range join finds every match, and an exact comparison then removes false positives.

Each popcount is unary-encoded within its segment. A point then fits in one integer, where each bit
indicates which side of a unit boundary the point lies on. The Manhattan distance is the number of
differing bits, and a grid is a bitmask of the boundaries that delimit its cells.

The boundaries are assigned round-robin to ``radius + k`` shifted grids. Two points within the radius
are separated by at most ``radius`` boundaries, so they share a cell in at least ``k`` grids. Joining
on the cells of every overlay of ``k`` grids therefore has no false negatives and does not need to
probe neighbouring cells.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from semestra.llm.arrays import sizes_to_offsets, sizes_to_row_indices, find_run_offsets
from semestra.operators.joins import join_key_aggregates

BITS = 64

# To limit skew, larger cells are split into stripes of about this size, which are compared pairwise.
STRIPE_POINTS = 1024

# Approximate total number of points in each chunk of tiles that a task processes.
_STEP_POINTS = 2**18


class GridConfig(NamedTuple):
    """Grid join settings, which affect cost but never which fingerprints match.

    More ``overlaid`` grids give finer cells but replicate each point more. At radius 4, three grids
    create 35 copies and suit up to a billion fingerprints; six create 210 and suit a hundred billion.
    """

    overlaid: int = 3
    segment_bits: int = 2


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, config: GridConfig = GridConfig()
) -> DataFrame:
    """Return edges (``low`` < ``high``) with the same components as all pairs within the radius.

    ``fingerprints`` must be a materialised table of distinct ``fingerprint`` values. Each tile emits
    only a spanning forest, so a dense cluster yields a linear rather than quadratic number of edges.
    """
    grid_masks = array(
        *(
            lit(mask).cast("bigint")
            for mask in build_grid_masks(radius, config.overlaid)
        )
    )
    points = fingerprints.select(
        "fingerprint", embed(col("fingerprint"), config.segment_bits)
    )
    cell_assignments = points.select(
        "*", posexplode(grid_masks).alias("grid", "walls")
    ).select(
        "fingerprint",
        "point",
        "grid",
        col("point").bitwiseAND(col("walls")).alias("cell"),
    )
    members = collect_list(struct("fingerprint", "point")).alias("members")
    tiles = (
        _assign_tiles(cell_assignments)
        .groupBy("grid", "cell", "tile")
        .agg(members)
        .filter("size(members) > 1")
    )
    return tiles.select("members").mapInArrow(
        partial(_join_tiles, radius), "low long, high long"
    )


def embed(fingerprint: Column, segment_bits: int) -> Column:
    """Embed a fingerprint as a ``point`` by unary-encoding the popcount of each segment."""

    def encode_segment(shift: int) -> Column:
        segment = shiftrightunsigned(fingerprint, shift).bitwiseAND(2**segment_bits - 1)
        power = call_function("shiftleft", lit(1).cast("bigint"), bit_count(segment))
        return shiftleft(power - 1, shift)

    segments = map(encode_segment, range(0, BITS, segment_bits))
    return reduce(lambda acc, segment: acc.bitwiseOR(segment), segments).alias("point")


def build_grid_masks(radius: int, grids_per_overlay: int) -> list[int]:
    """Return a signed cell boundary mask for each combination of ``grids_per_overlay`` shifted grids."""
    num_grids = radius + grids_per_overlay
    shifted_masks = [
        sum(1 << bit for bit in range(shift, BITS, num_grids))
        for shift in range(num_grids)
    ]
    masks = [sum(overlay) for overlay in combinations(shifted_masks, grids_per_overlay)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_tiles(cell_assignments: DataFrame) -> DataFrame:
    """Assign each point a ``tile``, replicating points in skewed cells once per stripe."""
    required_stripes = ceil(count("*") / STRIPE_POINTS).alias("stripes")
    skewed_cells = (
        cell_assignments.groupBy("grid", "cell")
        .agg(required_stripes)
        .filter("stripes > 1")
    )
    num_stripes = coalesce("stripes", lit(1))
    stripe = pmod(xxhash64("fingerprint"), num_stripes)
    other_stripe = col("other")
    return (
        join_key_aggregates(cell_assignments, skewed_cells, ["grid", "cell"], "left")
        .withColumn("other", explode(sequence(lit(0), num_stripes - 1)))
        .withColumn(
            "tile",
            least(stripe, other_stripe) * num_stripes + greatest(stripe, other_stripe),
        )
    )


def _join_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = batch["members"]
        tile_sizes = tiles.value_lengths().to_numpy()
        chunk_offsets = find_run_offsets(
            sizes_to_offsets(tile_sizes)[:-1] // _STEP_POINTS
        )
        for start, stop in zip(chunk_offsets, chunk_offsets[1:]):
            members = tiles[start:stop].flatten()
            fingerprints, points = (field.to_numpy() for field in members.flatten())
            yield _build_spanning_forest(
                fingerprints,
                points,
                sizes_to_row_indices(tile_sizes[start:stop]),
                radius,
            )


def _build_spanning_forest(
    fingerprints: np.ndarray, points: np.ndarray, tiles: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Compare points within each tile and link each fingerprint to the smallest in its component."""
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    fingerprints = fingerprints.view(np.uint64)
    points = points.view(np.uint64)
    left = np.arange(len(tiles))
    tiles = np.append(tiles, -1)
    offset = 1
    while len(left := left[tiles[left] == tiles[left + offset]]):
        candidates = left[
            np.bitwise_count(points[left] ^ points[left + offset]) <= radius
        ]
        distances = np.bitwise_count(
            fingerprints[candidates] ^ fingerprints[candidates + offset]
        )
        matches = candidates[distances <= radius]
        roots = _union_sets(roots, node_ids[matches], node_ids[matches + offset])
        offset += 1
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"low": nodes[roots[non_roots]], "high": nodes[non_roots]})


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on the given pairs and return each node's root, the smallest node in its set."""
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
