"""Near-duplicate detection by clustering similar SimHash fingerprints (Charikar, 2002)."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, row_number, struct
from xxhash import xxh64_intdigest

from semestra.llm.arrays import sizes_to_offsets, sizes_to_row_indices, concat_ranges
from semestra.llm.corpus import (
    identity,
    join_annotations,
    get_unused_column_name,
    make_text_udf,
)
from semestra.llm.popcount_grid import GridConfig, find_spanning_edges
from semestra.llm.words import split_on_whitespace
from semestra.operators.components import find_connected_components
from semestra.operators.joins import join_key_aggregates
from semestra.sources.scratch import materialise

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_SEED = 42


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint from the bits set in over half of its shingle hashes.

    The text is split on ASCII whitespace, with A to Z lowercased. Each shingle's words are joined
    by a single space and hashed with XXH64. A text with fewer than ``shingle_words`` words is one
    shingle. A null text or one without words has fingerprint zero.
    """
    return make_text_udf(partial(_fingerprints, shingle_words), "bigint")(text)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    grid: GridConfig = GridConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's lowest id).

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``.
    Duplicate rows are preserved. Rows with a null id are linked as usual, but ``component_id`` is
    null only if every id in the group is null.
    """
    grouped = _assign_group_representatives(
        documents, shingle_words, max_distance, grid
    )
    component_id = col("first.doc_id").alias("component_id")
    return grouped.select("identity.doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    grid: GridConfig = GridConfig(),
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, preserving all columns.

    Texts without words form one ordinary group. Only one copy of a duplicate row is kept.
    """
    duplicate_flags = (
        _assign_group_representatives(documents, shingle_words, max_distance, grid)
        .groupBy("identity", (col("identity") == col("first")).alias("is_first"))
        .agg((count("*") > 1).alias("is_repeated"))
        .filter("is_repeated OR NOT is_first")
    )
    annotated, flags_col = join_annotations(documents, duplicate_flags)
    row_num_col = get_unused_column_name(annotated, "place")
    deduplicated = (
        annotated.filter(col(flags_col)["is_first"])
        .withColumn(
            row_num_col,
            row_number().over(Window.partitionBy(flags_col).orderBy("doc_id")),
        )
        .filter(col(row_num_col) == 1)
        .drop(row_num_col)
    )
    return annotated.filter(isnull(flags_col)).union(deduplicated).drop(flags_col)


def _assign_group_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int, grid: GridConfig
) -> DataFrame:
    """Return each row's ``identity``, ``fingerprint`` and representative's identity (``first``).

    Only distinct fingerprints are searched, so exact duplicates add no search cost.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprinted = materialise(
        documents.select(identity().alias("identity"), fingerprint)
    )
    sort_key = struct(isnull("identity.doc_id").alias("has_no_id"), "identity")
    distinct = materialise(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("rank"))
    )
    components = find_connected_components(
        find_spanning_edges(distinct.select("fingerprint"), max_distance, grid)
    )
    with_roots = distinct.join(components, col("fingerprint") == col("node"), "left")
    members = materialise(
        with_roots.select(
            "fingerprint", "rank", coalesce("root", "fingerprint").alias("root")
        )
    )
    representatives = members.groupBy("root").agg(
        F.min("rank")["identity"].alias("first")
    )
    lookup = join_key_aggregates(members, representatives, ["root"]).select(
        "fingerprint", "first"
    )
    return join_key_aggregates(fingerprinted, lookup, ["fingerprint"])


def _fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    hashes, counts = _hash_shingles(texts, shingle_words)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bin_offsets = 256 * sizes_to_row_indices(counts)
    fingerprints = np.empty((len(texts), 8), np.uint8)
    for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histograms = np.bincount(
            bin_offsets + values, minlength=256 * len(texts)
        ).reshape(-1, 256)
        bit_counts = histograms @ byte_to_bits
        fingerprints[:, byte_index] = np.packbits(2 * bit_counts > counts[:, None])
    return pa.array(fingerprints.view(np.int64).ravel())


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in text order, and the number of shingles per text."""
    words = split_on_whitespace(pc.ascii_lower(texts))
    sizes = words.ends - words.starts + 1
    normalised = words.data[concat_ranges(words.starts, sizes)]
    offsets = sizes_to_offsets(sizes)
    normalised[offsets[1:] - 1] = ord(" ")
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = concat_ranges(words.bounds[:-1], counts)
    starts = offsets[first_words]
    ends = offsets[first_words + np.repeat(widths, counts)] - 1
    data = normalised.tobytes()
    spans = zip(memoryview(starts), memoryview(ends))
    hashes = (xxh64_intdigest(data[start:end], _SEED) for start, end in spans)
    return np.fromiter(hashes, np.uint64, len(first_words)), counts
