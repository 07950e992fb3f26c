"""Exact substring deduplication of long passages in a corpus (based on Lee et al., 2022)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, sort_array, struct

from semestra.llm.arrays import to_struct_array, sizes_to_offsets
from semestra.llm.corpus import identity, make_text_udf
from semestra.llm.repeat_search import find_repeats
from semestra.llm.suffix_array import EnhancedSuffixArray

MIN_REPEAT_BYTES = 400

_REMOVAL_SCHEMA = "spans array<struct<start: long, end: long>>, kept binary"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeats(
    documents: DataFrame, min_bytes: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte of the UTF-8 text is removed if it lies in a window of ``min_bytes`` bytes that also
    occurs elsewhere, in the same row or another. Every occurrence is removed, so no copy of a
    duplicate row is exempt. Null text is treated as empty. Spans are maximal and may split a
    multi-byte character.
    """
    covered_ranges = find_repeats(documents, min_bytes, _find_covered_ranges)
    runs = sort_array(collect_set(struct("start", "n_bytes"))).alias("runs")
    keyed = documents.select("doc_id", "text", identity().alias("key"))
    with_runs = keyed.join(covered_ranges.groupBy("key").agg(runs), "key", "left")
    text = coalesce(col("text"), lit("")).cast("binary")
    removal = make_text_udf(_remove_spans, _REMOVAL_SCHEMA)(text, "runs").alias(
        "removal"
    )
    n_bytes = F.length(text).cast("bigint").alias("n_bytes")
    return with_runs.select("doc_id", n_bytes, removal).select(
        "doc_id", "n_bytes", "removal.*"
    )


def _find_covered_ranges(array: EnhancedSuffixArray) -> dict:
    """Return the byte ranges of each string that are covered by maximal repeats."""
    repeat_lengths = np.zeros(len(array.strings), np.int64)
    for length, start, end in reversed(array.maximal_repeats()):
        repeat_lengths[start:end] = length
    suffixes = np.flatnonzero(repeat_lengths)
    starts = array.strings[suffixes] << 32 | array.offsets[suffixes]
    order = np.argsort(starts)
    starts, ends = _merge_intervals(starts[order], repeat_lengths[suffixes][order])
    return {
        "string": starts >> 32,
        "offset": starts & 0xFFFFFFFF,
        "n_bytes": ends - starts,
        "repeat": pa.nulls(len(starts), pa.binary()),
    }


def _merge_intervals(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals into (starts, ends). ``starts`` must be sorted."""
    max_ends = np.maximum.accumulate(starts + lengths)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > max_ends[:-1]
    return starts[is_boundary[:-1]], max_ends[is_boundary[1:]]


def _remove_spans(texts: pa.Array, runs: pa.Array) -> pa.Array:
    run_starts, run_lengths = (field.to_numpy() for field in runs.flatten().flatten())
    bounds = sizes_to_offsets(pc.fill_null(runs.value_lengths(), 0).to_numpy())
    spans, cleaned_texts = [], []
    for text, run_slice in zip(texts.to_pylist(), map(slice, bounds, bounds[1:])):
        starts, ends = _merge_intervals(run_starts[run_slice], run_lengths[run_slice])
        spans.append(list(zip(starts, ends)))
        cleaned_texts.append(
            b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
        )
    return to_struct_array(
        spans=pa.array(spans, _SPANS_TYPE), kept=pa.array(cleaned_texts)
    )
