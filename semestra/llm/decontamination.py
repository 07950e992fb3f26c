"""Benchmark decontamination: detect test items that have leaked into training documents.

An item-sized window slides over each document one word at a time, producing a SimHash fingerprint
per position. A multi-index retrieves all candidate items within the Hamming radius. A candidate is
a match if the exact weighted Jaccard similarity of its shingles meets the threshold.

Items of similar length share a window size, which covers more than 80% of each item. Each item is
indexed by all of its windows of that size and verified at its full length.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cached_property, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    explode,
    inline,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from semestra.llm.arrays import sizes_to_offsets, concat_ranges
from semestra.llm.corpus import identity, make_text_udf, exclude_documents
from semestra.llm.hamming_index import HammingIndex
from semestra.llm.words import Words, find_words, hash_ngrams
from semestra.sources.scratch import materialise, materialise_with_metrics

# Approximate benchmark text size shipped to executors per pass. Larger benchmarks take more passes.
PASS_BYTES = 2**20

_STEP_WORDS = 2**13
_MATCHES = pa.list_(pa.struct([("item", pa.int64()), ("similarity", pa.float64())]))


class ContaminationConfig(NamedTuple):
    """Parameters for matching a passage to a benchmark item.

    Fingerprints use shorter n-grams than the shingles, so an edit that still meets
    ``min_similarity`` results in a Hamming distance of only about half the ``radius``.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    feature_words: int = 2
    radius: int = 11


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the highest ``similarity`` for each matching document ``identity`` and ``item_id``.

    Case, punctuation and whitespace are ignored. Shingles are down-weighted by their document
    frequency across the whole benchmark, so a shared question template alone is not a match. Items
    shorter than a shingle must appear in full. Texts and items that are null or have no words never
    match, and duplicate rows count once.
    """
    distinct_df = (
        benchmark.filter("text IS NOT NULL").select("item_id", "text").distinct()
    )
    items_df, metrics = materialise_with_metrics(
        distinct_df.withColumn("item", xxhash64("text")),
        size=F.sum(octet_length("text")),
    )
    num_passes = (metrics["size"] or 0) // PASS_BYTES + 1
    weights = _ShingleWeights(items_df, rule)

    def run_pass(pass_index: int) -> DataFrame:
        pass_items_df = (
            items_df.filter(pmod("item", num_passes) == pass_index)
            .select("item", "text")
            .distinct()
        )
        matcher = _BenchmarkMatcher(pass_items_df.toArrow(), weights, rule)
        match_udf = make_text_udf(
            matcher.matches, "array<struct<item: bigint, similarity: double>>"
        )
        pass_matches_df = documents.select(
            identity().alias("identity"), inline(match_udf("text"))
        )
        return materialise(pass_matches_df)

    matches_df = reduce(DataFrame.union, map(run_pass, range(num_passes)))
    joined_df = matches_df.join(items_df.select("item", "item_id"), "item")
    return joined_df.groupBy("identity", "item_id").agg(
        F.max("similarity").alias("similarity")
    )


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and max ``similarity`` (or 0) per row."""
    matches_by_document = find_benchmark_matches(documents, benchmark, rule).groupBy(
        "identity"
    )
    summary_df = matches_by_document.agg(
        sort_array(collect_list("item_id")).alias("ids"),
        F.max("similarity").alias("best"),
    )
    keys_df = documents.select(identity().alias("identity"))
    joined_df = keys_df.join(materialise(summary_df), "identity", "left")
    return joined_df.select(
        "identity.doc_id",
        isnotnull("best").alias("contaminated"),
        coalesce("ids", array()).alias("item_ids"),
        coalesce("best", lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    return exclude_documents(
        documents, find_benchmark_matches(documents, benchmark, rule)
    )


def window_size(item_length: int) -> int:
    """Round an item's word count down to three significant bits."""
    shift = max(item_length.bit_length() - 3, 0)
    return item_length >> shift << shift


def iter_window_fingerprints(
    hashes: np.ndarray, window_sizes: list[int], feature_words: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the SimHash of every sliding window in chunks of (size, start offset, fingerprints).

    A window's bit counts are the difference of two prefix sums, so cost is independent of its size.
    """
    max_size = max(window_sizes, default=1)
    counter_dtype = np.min_scalar_type(max_size)
    for chunk_start in range(0, len(hashes), _STEP_WORDS):
        chunk = hashes[chunk_start : chunk_start + _STEP_WORDS + max_size - 1]
        sums_by_order = {}
        for size in window_sizes:
            order = min(feature_words, size)
            if order not in sums_by_order:
                sums_by_order[order] = _cumulative_bit_counts(
                    hash_ngrams(chunk, order), counter_dtype
                )
            num_features = size - order + 1
            prefix_sums = sums_by_order[order][: _STEP_WORDS + num_features]
            bit_counts = (
                prefix_sums[num_features:] - prefix_sums[:-num_features]
            ).view(counter_dtype)
            yield size, chunk_start, np.packbits(bit_counts > num_features // 2).view(
                np.uint64
            )


def _cumulative_bit_counts(features: np.ndarray, counter_dtype: np.dtype) -> np.ndarray:
    """Compute per-bit prefix sums, packed several per uint64. Overflow cancels on subtraction."""
    bits = np.unpackbits(np.insert(features, 0, 0).view(np.uint8)).reshape(-1, 64)
    return np.cumsum(bits.astype(counter_dtype, copy=False).view(np.uint64), axis=0)


def _count_shingles(words: list[bytes], rule: ContaminationConfig) -> Counter:
    width = min(rule.shingle_words, len(words))
    return Counter(zip(*(words[offset:] for offset in range(width))))


def _count_shingles_per_text(words: Words, rule: ContaminationConfig) -> list[Counter]:
    spans = map(slice, words.bounds, words.bounds[1:])
    return [_count_shingles(words.spelt(span), rule) for span in spans]


def _hash_shingles(shingles: Counter) -> np.ndarray:
    hashes = [xxh3_64_intdigest(b" ".join(shingle)) for shingle in shingles]
    return np.array(hashes, np.uint64).view(np.int64)


def _get_distinct_shingle_hashes(
    rule: ContaminationConfig, texts: pa.Array
) -> pa.Array:
    shingles_per_text = _count_shingles_per_text(find_words(texts), rule)
    return pa.array(
        [_hash_shingles(shingles) for shingles in shingles_per_text],
        pa.list_(pa.int64()),
    )


class _ShingleWeights:
    """Benchmark-wide shingle weights. Only shared shingles are stored; the rest default to 1."""

    def __init__(self, items_df: DataFrame, rule: ContaminationConfig):
        shingle_udf = make_text_udf(
            partial(_get_distinct_shingle_hashes, rule), "array<bigint>"
        )
        shingles_df = (
            items_df.select("text")
            .distinct()
            .select(explode(shingle_udf("text")).alias("key"))
        )
        shared_shingles = (
            shingles_df.groupBy("key")
            .count()
            .filter("count > 1")
            .toArrow()
            .sort_by("key")
        )
        self._keys = shared_shingles["key"].to_numpy()
        self._other_holders = sizes_to_offsets(shared_shingles["count"].to_numpy() - 1)

    def total(self, shingles: Counter) -> float:
        """Return the sum of each shingle's weight multiplied by its count."""
        keys = _hash_shingles(shingles)
        start, stop = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        doc_freqs = 1 + self._other_holders[stop] - self._other_holders[start]
        return float(
            np.sum(np.fromiter(shingles.values(), float) / (1 + np.log(doc_freqs)))
        )


class _BenchmarkMatcher:
    """Matches texts against one pass's items, building indexes and shingles lazily on executors."""

    def __init__(
        self, items: pa.Table, weights: _ShingleWeights, rule: ContaminationConfig
    ):
        self._keys = items["item"].to_pylist()
        self._items = find_words(items["text"].combine_chunks())
        self._weights, self._rule = weights, rule

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the matching items for each text, each with its highest passage similarity."""
        words = find_words(texts)
        best_scores = [defaultdict(float) for _ in range(len(texts))]
        for _, text_index, item, start, stop in self._candidates(words).tolist():
            if best_scores[text_index][item] < 1:
                similarity = self._similarity(item, words.spelt(slice(start, stop)))
                best_scores[text_index][item] = max(
                    best_scores[text_index][item], similarity
                )
        threshold = self._rule.min_similarity
        results = [
            [(self._keys[i], s) for i, s in scores.items() if s >= threshold]
            for scores in best_scores
        ]
        return pa.array(results, _MATCHES)

    def _candidates(self, words: Words) -> np.ndarray:
        """Return (distance, text index, item index, start word, end word) rows, closest first."""
        candidates = [np.empty((0, 5), np.int64)]
        item_lengths = self._items.counts
        windows = iter_window_fingerprints(
            words.hashes(), [*self._indexes], self._rule.feature_words
        )
        for size, chunk_start, fingerprints in windows:
            index, window_items, offsets = self._indexes[size]
            positions, entries, distances = index.search(fingerprints).T
            if len(positions):
                positions = positions + chunk_start
                item_indices = window_items[entries]
                text_indices = np.searchsorted(words.bounds, positions, "right") - 1
                text_bounds = (
                    words.bounds[text_indices],
                    words.bounds[text_indices + 1],
                )
                starts = positions - offsets[entries]
                passage_bounds = np.clip(
                    [starts, starts + item_lengths[item_indices]], *text_bounds
                )
                rows = np.column_stack(
                    [distances, text_indices, item_indices, *passage_bounds]
                )
                candidates.append(rows[positions + size <= text_bounds[1]])
        return np.unique(np.concatenate(candidates), axis=0)

    @cached_property
    def _indexes(self) -> dict[int, tuple[HammingIndex, np.ndarray, np.ndarray]]:
        """Map each window size to its Hamming index and each window's item and offset within it."""
        word_counts = self._items.counts
        hashes = self._items.hashes()
        indexes = {}
        window_sizes = np.array(
            [window_size(count) for count in word_counts.tolist()], np.int64
        )
        for size in np.unique(window_sizes[window_sizes > 0]).tolist():
            item_indices = np.flatnonzero(window_sizes == size)
            lengths = word_counts[item_indices]
            word_hashes = hashes[
                concat_ranges(self._items.bounds[item_indices], lengths)
            ]
            chunks = iter_window_fingerprints(
                word_hashes, [size], self._rule.feature_words
            )
            fingerprints = np.concatenate([chunk for _, _, chunk in chunks])
            offsets = concat_ranges(np.zeros_like(lengths), lengths)
            valid_starts = np.flatnonzero(offsets + size <= np.repeat(lengths, lengths))
            index = HammingIndex(fingerprints[valid_starts], self._rule.radius)
            indexes[size] = (
                index,
                np.repeat(item_indices, lengths)[valid_starts],
                offsets[valid_starts],
            )
        return indexes

    @cached_property
    def _item_shingles(self) -> list[Counter]:
        return _count_shingles_per_text(self._items, self._rule)

    def _similarity(self, item: int, passage: list[bytes]) -> float:
        item_shingles = self._item_shingles[item]
        passage_shingles = _count_shingles(passage, self._rule)
        return self._weights.total(
            item_shingles & passage_shingles
        ) / self._weights.total(item_shingles | passage_shingles)
