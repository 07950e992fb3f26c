"""Stupid Backoff language-model scoring (Brants et al., 2007), implemented with joins.

For each order, documents are exploded into hashed n-grams and aggregated into a hash-partitioned
count table. The exploded n-grams are joined to that table by shard, and their log scores are summed
per document. The full model is never broadcast or loaded into a single task.

Documents are processed in blocks of a few megabytes. N-grams are pre-aggregated within each block,
so frequent n-grams do not cause skew. They are shuffled as one row of arrays per block and shard.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    try_divide,
    when,
)

from semestra.llm.arrays import to_list_array, sizes_to_row_indices, find_run_offsets
from semestra.llm.corpus import iter_chunk_slices
from semestra.llm.words import find_words, hash_ngrams
from semestra.sources.scratch import materialise, materialise_with_metrics

ORDER = 3
DISCOUNT = 0.4

BLOCK_BYTES = 2**22
SHARD_NGRAMS = 2**18

_EXPLODED = "shard bigint, block bigint, first_row bigint, grams array<bigint>, counts array<int>"
_JOINED = "shard bigint, block bigint, first_row bigint, counts array<bigint>"
_SCORES = "doc_id bigint, n_words bigint, log10_score double, n_backed_off bigint"


def count_ngrams(corpus: DataFrame, order: int = ORDER) -> DataFrame:
    """Count hashed n-grams up to the given order, returning ``order``, ``gram`` and ``count``.

    Words are lower-cased runs of letters and digits. N-grams never cross document boundaries.
    """
    blocks = _Blocks.of(corpus)
    count_dfs = (
        _build_count_table(blocks.exploded(n, blocks.shards()), 1).withColumn(
            "order", lit(n)
        )
        for n in range(1, order + 1)
    )
    return reduce(DataFrame.union, map(materialise, count_dfs)).select(
        "order", "gram", "count"
    )


def score_with_counts(
    documents: DataFrame,
    counts: DataFrame,
    order: int = ORDER,
    discount: float = DISCOUNT,
) -> DataFrame:
    """Score documents against the precomputed ``count_ngrams`` output of another corpus.

    A word's score is the relative frequency of the longest known n-gram ending in it, multiplied by
    ``discount`` for each backoff step. An out-of-vocabulary word gets a count of 1 and one extra
    discount. Returns ``doc_id``, ``n_words``, ``log10_score``, ``n_backed_off`` and ``perplexity``
    for each row. A text that is null or has no words scores 0 and has null perplexity.
    """
    unigram_total = F.sum(when(col("order") == 1, col("count")))
    model_words = counts.agg(unigram_total).first()[0] or 0
    blocks = _Blocks.of(documents)
    shards = blocks.shards(model_words)
    shard_col = shiftright(shiftrightunsigned("gram", 33) * shards, 31).alias("shard")
    joined = [
        _join_counts(
            blocks.exploded(n, shards),
            counts.where(col("order") == n).select(shard_col, "*"),
        )
        for n in range(1, order + 1)
    ]
    return blocks.summed(
        joined, partial(_score_block, order, discount, model_words, False)
    )


def score_leave_one_out(
    documents: DataFrame, order: int = ORDER, discount: float = DISCOUNT
) -> DataFrame:
    """Score each row as in ``score_with_counts``, using the n-gram counts of all other rows.

    Duplicate rows therefore predict each other. An n-gram that occurs only once cannot appear in
    another row, so it is pruned from the count tables.
    """
    blocks, joined = _Blocks.of(documents), []
    for n in range(1, order + 1):
        exploded_df = blocks.exploded(n, blocks.shards())
        joined.append(_join_counts(exploded_df, _build_count_table(exploded_df, 2)))
    return blocks.summed(
        joined, partial(_score_block, order, discount, blocks.words, True)
    )


class _Blocks(NamedTuple):
    """Materialised documents with a unique ``row`` id and a ``block`` id for consecutive rows."""

    rows: DataFrame
    words: int

    @classmethod
    def of(cls, documents: DataFrame) -> "_Blocks":
        indexed_df = documents.select(
            col("doc_id").cast("bigint"),
            "text",
            monotonically_increasing_id().alias("row"),
        )
        schema = "doc_id bigint, text string, row bigint, block bigint, n_words bigint"
        blocks_df = indexed_df.mapInArrow(_assign_blocks, schema)
        materialised_df, metrics = materialise_with_metrics(
            blocks_df, "zstd", words=F.sum("n_words")
        )
        return cls(materialised_df, metrics["words"] or 0)

    def shards(self, model_words: int = 0) -> int:
        shuffle_partitions = int(
            self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return max(4 * shuffle_partitions, max(self.words, model_words) // SHARD_NGRAMS)

    def exploded(self, order: int, shards: int) -> DataFrame:
        texts_df = self.rows.select("block", "row", "text")
        return texts_df.mapInArrow(partial(_explode_ngrams, order, shards), _EXPLODED)

    def summed(self, joined: list[DataFrame], score_block: partial) -> DataFrame:
        count_dfs = (
            df.withColumn("order", lit(n)) for n, df in enumerate(joined, start=1)
        )
        counts_df = reduce(DataFrame.union, count_dfs)
        cogrouped = self.rows.groupBy("block").cogroup(counts_df.groupBy("block"))
        scores_df = cogrouped.applyInArrow(
            lambda rows, counts: score_block(rows, counts), _SCORES
        )
        return scores_df.withColumn(
            "perplexity", F.pow(10.0, -try_divide("log10_score", "n_words"))
        )


def _assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``block`` and ``n_words`` columns, using each block's first row id as its block id."""
    block_id, current_bytes = None, BLOCK_BYTES
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"], BLOCK_BYTES // 8):
            chunk = batch[chunk_slice]
            if current_bytes >= BLOCK_BYTES:
                block_id, current_bytes = chunk["row"][0], 0
            current_bytes += chunk.nbytes
            chunk = chunk.append_column("block", pa.repeat(block_id, len(chunk)))
            yield chunk.append_column("n_words", find_words(chunk["text"]).counts)


def _explode_ngrams(
    order: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield sorted distinct n-grams per block, or per segment if a block is split when read."""
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        row_ids = batch["row"].to_numpy()
        segment_offsets = np.union1d(
            find_run_offsets(block_ids),
            find_run_offsets(row_ids - np.arange(len(row_ids))),
        )
        for start, stop in pairwise(segment_offsets.tolist()):
            grams, _ = _extract_ngrams(*_hash_words(batch["text"][start:stop]), order)
            grams, counts = np.unique(grams, return_counts=True)
            shard_ids = ((grams >> 33) * shards >> 31).astype(np.int64)
            offsets = find_run_offsets(shard_ids)
            yield pa.record_batch(
                {
                    "shard": shard_ids[offsets[:-1]],
                    "block": np.full(len(offsets) - 1, block_ids[start]),
                    "first_row": np.full(len(offsets) - 1, row_ids[start]),
                    "grams": to_list_array(grams.view(np.int64), offsets),
                    "counts": to_list_array(counts.astype(np.int32), offsets),
                }
            )


def _build_count_table(exploded_df: DataFrame, min_count: int) -> DataFrame:
    def count_shard(shard_rows: pa.Table) -> pa.Table:
        grams = pc.list_flatten(shard_rows["grams"])
        counts = pc.list_flatten(shard_rows["counts"])
        partial_counts = pa.table({"gram": grams, "n": counts})
        totals = partial_counts.group_by("gram", use_threads=False).aggregate(
            [("n", "sum")]
        )
        frequent = totals.filter(pc.greater_equal(totals["n_sum"], min_count))
        shard_ids = pa.repeat(shard_rows["shard"][0], len(frequent))
        return pa.table(
            {"shard": shard_ids, "gram": frequent["gram"], "count": frequent["n_sum"]}
        )

    return exploded_df.groupBy("shard").applyInArrow(
        count_shard, "shard long, gram long, count long"
    )


def _join_counts(exploded_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Left join exploded n-grams to the count table, replacing each with its count (0 if missing).

    The result is materialised so that only one order's n-grams are on disk at a time.
    """

    def join_shard(shard_rows: pa.Table, count_table: pa.Table) -> pa.Table:
        grams = shard_rows["grams"].combine_chunks()
        match_indices = pd.Index(count_table["gram"].to_numpy()).get_indexer(
            grams.flatten().to_numpy()
        )
        counts = np.append(count_table["count"].to_numpy(), 0)[match_indices]
        offsets = np.append(0, np.cumsum(grams.value_lengths()))
        key_columns = shard_rows.drop_columns(["grams", "counts"])
        return key_columns.append_column("counts", to_list_array(counts, offsets))

    cogrouped = exploded_df.groupBy("shard").cogroup(counts_df.groupBy("shard"))
    return materialise(cogrouped.applyInArrow(join_shard, _JOINED), "zstd")


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash and the index of the text it belongs to."""
    chunk_words = (
        find_words(texts[chunk_slice]) for chunk_slice in iter_chunk_slices(texts)
    )
    hashed_chunks = [(words.hashes(), words.counts) for words in chunk_words]
    hashes, counts = map(np.concatenate, zip(*hashed_chunks))
    return hashes, sizes_to_row_indices(counts)


def _extract_ngrams(
    hashes: np.ndarray, text_indices: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams that lie within a single text, and the position of each one's last word."""
    grams = hash_ngrams(hashes, order)
    starts = np.flatnonzero(text_indices[: len(grams)] == text_indices[order - 1 :])
    return grams[starts], starts + order - 1


def _score_block(
    order: int,
    discount: float,
    model_words: int,
    leaves_out: bool,
    rows: pa.Table,
    joined: pa.Table,
) -> pa.Table:
    rows = rows.sort_by("row")
    hashes, text_indices = _hash_words(rows["text"].combine_chunks())
    row_ids = rows["row"].to_numpy()[text_indices]
    n_words = rows["n_words"].to_numpy()
    context_counts = np.maximum(model_words - n_words * leaves_out, 1)[text_indices]
    scores = 1 / context_counts
    is_backed_off = np.zeros(len(hashes), bool)
    for n in range(1, order + 1):
        grams, ends = _extract_ngrams(hashes, text_indices, n)
        counts = np.zeros(len(hashes), np.int64)
        order_counts = joined.filter(pc.equal(joined["order"], n))
        counts[ends] = _align_counts(grams, row_ids[ends], order_counts, leaves_out)
        known = ends[counts[ends] > 0]
        unknown = ends[counts[ends] == 0]
        scores[known] = counts[known] / np.maximum(context_counts[known], counts[known])
        scores[unknown] *= discount
        is_backed_off[unknown] = True
        context_counts = np.roll(counts, 1)
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_words": n_words,
            "log10_score": np.bincount(
                text_indices, np.log10(scores), len(rows)
            ).astype(float),
            "n_backed_off": np.bincount(
                text_indices[is_backed_off], minlength=len(rows)
            ),
        }
    )


def _align_counts(
    grams: np.ndarray, row_ids: np.ndarray, joined: pa.Table, leaves_out: bool
) -> np.ndarray:
    """Map the joined counts, which are in ``_explode_ngrams`` order, to each n-gram occurrence."""
    joined = joined.sort_by([("first_row", "ascending"), ("shard", "ascending")])
    segment_starts = np.searchsorted(row_ids, np.unique(joined["first_row"]))
    counts = np.zeros(len(grams), np.int64)
    remaining_counts = pc.list_flatten(joined["counts"]).to_numpy()
    for start, stop in pairwise([*segment_starts, len(grams)]):
        distinct_grams, inverse = np.unique(grams[start:stop], return_inverse=True)
        counts[start:stop], remaining_counts = (
            remaining_counts[inverse],
            remaining_counts[len(distinct_grams) :],
        )
        if leaves_out:
            row_gram_codes, _ = pd.factorize(
                (row_ids[start:stop] - row_ids[start]) * len(distinct_grams) + inverse
            )
            counts[start:stop] -= np.bincount(row_gram_codes)[row_gram_codes]
    return np.maximum(counts, 0)
