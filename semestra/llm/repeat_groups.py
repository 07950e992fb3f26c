"""Find the long maximal repeats in a corpus, along with all their occurrences.

A maximal repeat starts with a left-diverse window: one whose occurrences are not all preceded by
the same byte. A sharded search finds these seed windows. Their occurrences are then extended to the
right and split wherever they diverge. Each subgroup that remains left-diverse is a maximal repeat.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, struct, xxhash64
from xxhash import xxh3_128_digest

from semestra.llm.arrays import sizes_to_row_indices, concat_ranges
from semestra.llm.corpus import identity, iter_chunk_slices
from semestra.llm.repeat_search import find_repeats
from semestra.llm.repeats import MIN_REPEAT_BYTES
from semestra.llm.suffix_array import EnhancedSuffixArray
from semestra.operators.joins import join_key_aggregates
from semestra.sources.scratch import materialise, materialise_with_metrics

_FIRST_CONTEXT_BYTES = 64
_CONTEXT_GROWTH = 8
_CONTEXTS_PER_CHUNK = 2**12

_BRANCH_SCHEMA = "repeat binary, variant long, grown binary, added long"
_BRANCH_TYPE = pa.struct(
    {
        "repeat": pa.binary(),
        "variant": pa.int64(),
        "grown": pa.binary(),
        "added": pa.int64(),
    }
)


def find_repeat_groups(
    documents: DataFrame, min_bytes: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Return ``group_id``, ``n_bytes``, ``doc_id`` and ``start`` for each maximal repeat occurrence.

    The groups cover exactly the bytes that ``remove_repeats`` removes. A periodic run has a maximal
    repeat for each number of periods, so its row count grows quadratically with its length.
    """
    texts = documents.select(identity().alias("key"), col("text").cast("binary"))
    active = find_repeats(
        documents,
        min_bytes,
        lambda suffix_array: _find_repeat_seeds(suffix_array, min_bytes),
    )
    completed = []
    context_bytes = _FIRST_CONTEXT_BYTES
    while True:
        needs_extension = col("added") == context_bytes
        extended, metrics = materialise_with_metrics(
            _extend_repeats(active, texts, context_bytes), open=F.max(needs_extension)
        )
        completed.append(extended.filter(~needs_extension))
        if not metrics["open"]:
            groups = reduce(DataFrame.union, completed)
            return groups.selectExpr(
                "hex(repeat) AS group_id", "n_bytes", "key.doc_id", "start"
            )
        active = extended.filter(needs_extension).drop("added")
        context_bytes = _CONTEXT_GROWTH * context_bytes


def _extend_repeats(
    occurrences: DataFrame, texts: DataFrame, context_bytes: int
) -> DataFrame:
    """Return the occurrences of every right extension, with up to ``context_bytes`` bytes ``added``."""
    context_cols = {
        "before": expr("substr(text, start, least(start, 1))"),
        "after": expr(f"substr(text, start + n_bytes + 1, {context_bytes})"),
    }
    with_context = (
        occurrences.distinct().join(texts, "key").withColumns(context_cols).drop("text")
    )
    with_context = materialise(
        with_context.withColumn("variant", xxhash64(*context_cols))
    )
    variants = with_context.groupBy("repeat", "variant", *context_cols).count()
    members = collect_list(struct("variant", *context_cols, "count")).alias("members")
    branches = (
        variants.groupBy("repeat")
        .agg(members)
        .mapInArrow(_split_repeats, _BRANCH_SCHEMA)
    )
    return join_key_aggregates(
        with_context.drop(*context_cols), branches, ["repeat", "variant"]
    ).selectExpr(
        "key", "start", "n_bytes + added AS n_bytes", "grown AS repeat", "added"
    )


def _split_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in map(
            batch.__getitem__, iter_chunk_slices(batch["members"], _CONTEXTS_PER_CHUNK)
        ):
            branches = [
                branch for row in chunk.to_pylist() for branch in _iter_branches(**row)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(branches, _BRANCH_TYPE))


def _iter_branches(
    repeat: bytes, members: list[dict]
) -> Iterator[tuple[bytes, int, bytes, int]]:
    """Traverse the trie of a repeat's right contexts, pruning branches that are not left-diverse."""
    stack = [sorted(members, key=itemgetter("after"))]
    while stack:
        group = stack.pop()
        preceding_bytes = {member["before"] for member in group}
        is_left_diverse = len(preceding_bytes) > 1 or b"" in preceding_bytes
        if is_left_diverse and sum(member["count"] for member in group) > 1:
            common_prefix = commonprefix([group[0]["after"], group[-1]["after"]])
            extended_hash, added_bytes = xxh3_128_digest(repeat + common_prefix), len(
                common_prefix
            )
            yield from (
                (repeat, member["variant"], extended_hash, added_bytes)
                for member in group
            )
            extendable = (
                member for member in group if len(member["after"]) > added_bytes
            )
            stack += [
                [*subgroup]
                for _, subgroup in groupby(
                    extendable, lambda member: member["after"][added_bytes]
                )
            ]


def _find_repeat_seeds(suffix_array: EnhancedSuffixArray, min_bytes: int) -> dict:
    """Return every occurrence of each maximal repeat's first window, keyed by a hash of its bytes."""
    # Among repeats with the same first window, the shortest comes last and covers all occurrences.
    intervals = {
        xxh3_128_digest(suffix_array.prefix(start, min_bytes)): (start, end)
        for _, start, end in suffix_array.maximal_repeats()
    }
    starts, ends = np.array([*intervals.values()], np.int64).reshape(-1, 2).T
    suffix_indices = concat_ranges(starts, ends - starts)
    return {
        "string": suffix_array.strings[suffix_indices],
        "offset": suffix_array.offsets[suffix_indices],
        "n_bytes": np.full(len(suffix_indices), min_bytes),
        "repeat": pa.array([*intervals], pa.binary()).take(
            sizes_to_row_indices(ends - starts)
        ),
    }
