"""Search a corpus for long repeated substrings using a sharded suffix array.

A suffix array of the whole corpus is too large for one machine. However, suffixes with a long
common prefix share an anchor (see ``segments``). Each task therefore builds an enhanced suffix
array over its anchors' segments and scans it for maximal repeats, which finds all of their
occurrences in the corpus.

Only segments with a recurring anchor are shuffled, and they are deduplicated first. If an anchor
has too many distinct segments for one array, they are recursively re-segmented with finer anchors.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, struct

from semestra.llm.arrays import sizes_to_offsets, sizes_to_row_indices, find_run_offsets
from semestra.llm.corpus import identity, iter_chunk_slices
from semestra.llm.segments import segment_texts
from semestra.llm.suffix_array import MAX_BYTES, EnhancedSuffixArray
from semestra.operators.joins import join_key_aggregates
from semestra.sources.scratch import materialise, materialise_with_metrics

# Anchors larger than ANCHOR_BYTES are skewed. The rest share arrays of about _ARRAY_BYTES.
ANCHOR_BYTES = MAX_BYTES // 2
_ARRAY_BYTES = 2**15

_SEGMENTS = (
    "copies long, start long, length long, anchor long, digest long, may_recur boolean"
)
_FOUND = "anchor long, digest long, offset long, n_bytes long, repeat binary"

# Converts the repeats in one suffix array to the columns string, offset, n_bytes and repeat.
RepeatExtractor = Callable[[EnhancedSuffixArray], dict]


def find_repeats(
    documents: DataFrame, min_bytes: int, report: RepeatExtractor
) -> DataFrame:
    """Apply ``report`` to every shard and return ``key``, ``start``, ``n_bytes`` and ``repeat``.

    ``key`` is the document's ``identity``, and ``start`` is a byte offset into its UTF-8 text.
    """
    copies = lit(1).cast("bigint").alias("copies")
    text = col("text").cast("binary")
    texts = documents.select(identity().alias("key"), copies, text)
    # Anchors of a third of min_bytes are long enough to be rare but still produce few segments.
    return _find_occurrences(texts, min_bytes, max(2 * min_bytes // 3, 1), report)


def _find_occurrences(
    texts: DataFrame, min_bytes: int, reach: int, report: RepeatExtractor
) -> DataFrame:
    """Find repeats in texts (``key``, ``copies``, ``text``) with minimizer window ``reach``."""
    schema = f"key {texts.schema['key'].dataType.simpleString()}, {_SEGMENTS}"
    segments = materialise(
        texts.mapInArrow(partial(_segment_batches, min_bytes, reach), schema)
    )
    is_recurring = ((F.sum("copies") > 1) | F.max("may_recur")).alias("recurs")
    recurring = (
        segments.groupBy("anchor").agg(is_recurring).filter("recurs").select("anchor")
    )
    candidates = materialise(join_key_aggregates(segments, recurring, ["anchor"]))

    distinct_segments = _deduplicate_segments(candidates)
    sizes = distinct_segments.groupBy("anchor").agg(
        F.sum(col("length") + 1).alias("crowd")
    )
    skewed_anchors = sizes.filter((col("crowd") > ANCHOR_BYTES) & lit(reach > 1))
    flagged = join_key_aggregates(distinct_segments, skewed_anchors, ["anchor"], "left")
    with_text, metrics = materialise_with_metrics(
        _with_segment_text(flagged, texts), crowded=count("crowd")
    )

    members = collect_list(struct("anchor", "digest", "copies", "text")).alias(
        "members"
    )
    anchor_groups = with_text.filter("crowd IS NULL").groupBy("anchor").agg(members)
    repeats = anchor_groups.mapInArrow(
        partial(_scan_anchors, min_bytes, report), _FOUND
    )
    if metrics["crowded"]:
        skewed_texts = with_text.filter("crowd IS NOT NULL").select(
            struct("anchor", "digest").alias("key"), "copies", "text"
        )
        skewed_repeats = _find_occurrences(
            skewed_texts, min_bytes, max(reach // 16, 1), report
        )
        repeats = repeats.union(
            skewed_repeats.select("key.*", "start", "n_bytes", "repeat")
        )
    occurrences = candidates.join(materialise(repeats), ["anchor", "digest"])
    return occurrences.selectExpr("key", "start + offset AS start", "n_bytes", "repeat")


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Return each distinct segment with its total ``copies`` and one source location."""
    location = F.min(struct("key", "start")).alias("place")
    copies = F.sum("copies").alias("copies")
    aggregated = segments.groupBy("anchor", "digest", "length").agg(copies, location)
    return materialise(aggregated.select("*", "place.*").drop("place"))


def _with_segment_text(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each segment's bytes from its source text, reading each text only once."""
    fields = struct("anchor", "digest", "copies", "crowd", "start", "length")
    segments_by_text = segments.groupBy("key").agg(
        collect_list(fields).alias("segments")
    )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in map(batch.__getitem__, iter_chunk_slices(batch["text"])):
                exploded = pa.RecordBatch.from_struct_array(rows["segments"].flatten())
                source_texts = rows["text"].to_pylist()
                row_indices = sizes_to_row_indices(
                    rows["segments"].value_lengths().to_numpy()
                )
                spans = zip(
                    row_indices,
                    exploded["start"].to_numpy(),
                    exploded["length"].to_numpy(),
                )
                slices = [
                    source_texts[row][start : start + length]
                    for row, start, length in spans
                ]
                metadata = exploded.drop_columns(["start", "length"])
                yield metadata.append_column("text", pa.array(slices))

    joined = texts.join(segments_by_text, "key").select("text", "segments")
    schema = "anchor long, digest long, copies long, crowd long, text binary"
    return joined.mapInArrow(extract_segments, schema)


def _segment_batches(
    min_bytes: int, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in map(batch.__getitem__, iter_chunk_slices(batch["text"], 2**17)):
            columns = segment_texts(rows["text"], min_bytes, reach)
            yield _with_columns(
                rows.select(["key", "copies"]).take(columns.pop("row")), columns
            )


def _scan_anchors(
    min_bytes: int, report: RepeatExtractor, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = pa.RecordBatch.from_struct_array(batch["members"].flatten())
        bounds = sizes_to_offsets(batch["members"].value_lengths().to_numpy())
        byte_offsets = sizes_to_offsets(pc.binary_length(members["text"]).to_numpy())[
            bounds[:-1]
        ]
        for start, stop in pairwise(
            bounds[find_run_offsets(byte_offsets // _ARRAY_BYTES)].tolist()
        ):
            shard = members[start:stop]
            is_repeated = shard["copies"].to_numpy() > 1
            columns = report(EnhancedSuffixArray(shard["text"], is_repeated, min_bytes))
            segment_keys = shard.select(["anchor", "digest"]).take(
                columns.pop("string")
            )
            yield _with_columns(segment_keys, columns)


def _with_columns(rows: pa.RecordBatch, columns: dict) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(rows.column_names, rows.columns)) | columns)
