"""Joins that broadcast a table only if its measured size is small, and otherwise salt hot keys."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from semestra.operators.sizing import (
    fits_broadcast,
    is_small,
    materialise_for_join,
    materialise_with_size,
)

# Each salted key gets at most about 1/NUM_SALT_BUCKETS of a table's rows, so at most
# NUM_SALT_BUCKETS keys need salting.
NUM_SALT_BUCKETS = 4096


class SkewSafeJoin:
    """Join rows to per-key aggregates, even when the join keys are heavily skewed.

    The aggregates are materialised, and their uncompressed size is measured during the write. If
    small, they are broadcast. Otherwise each hot key is salted with a row hash, and its aggregates
    are replicated to every salt bucket. The rows should be distinct and cheap to re-read.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows = rows
        self._keys = list(keys)

    def attach(
        self, rows: DataFrame, aggregates: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to ``aggregates``, which should have few rows per join key."""
        aggregates, size_bytes = materialise_with_size(aggregates)
        if fits_broadcast(size_bytes):
            return rows.join(broadcast(aggregates), self._keys, how)
        num_buckets = coalesce("_splits", lit(1))
        salted = self._salt(rows, pmod(xxhash64(*rows.columns), num_buckets))
        replicated = self._salt(aggregates, explode(sequence(lit(0), num_buckets - 1)))
        return salted.join(replicated.hint("merge"), [*self._keys, "_salt"], how).drop(
            "_salt"
        )

    @cached_property
    def _hot_keys(self) -> DataFrame:
        rows_per_bucket = max(self._rows.count() / NUM_SALT_BUCKETS, 1)
        bucket_counts = self._rows.groupBy(*self._keys).agg(
            ceil(count("*") / rows_per_bucket).alias("_splits")
        )
        return materialise_for_join(bucket_counts.filter("_splits > 1"))

    def _salt(self, df: DataFrame, salt: Column) -> DataFrame:
        with_splits = df.join(self._hot_keys, self._keys, "left")
        return with_splits.withColumn("_salt", salt).drop("_splits")


def join_key_aggregates(
    rows: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to per-key ``aggregates`` with a single-use ``SkewSafeJoin``."""
    return SkewSafeJoin(rows, keys).attach(rows, aggregates, how)


def cross_join_catalogue(
    rows: DataFrame, catalogue: DataFrame, tiles: int = 64
) -> DataFrame:
    """Cross join ``rows`` with ``catalogue``, for reports that list every catalogue entry.

    A small catalogue is collected into one array and exploded without shuffling the rows. Otherwise
    both sides are hashed into tiles and replicated, so each pair of tiles has its own join key.
    """
    if is_small(catalogue):
        entries = catalogue.agg(collect_list(struct(*catalogue.columns))).scalar()
        return rows.select("*", inline(entries))

    def tile_and_replicate(
        df: DataFrame, tile_col: str, other_tile_col: str
    ) -> DataFrame:
        tile_id = pmod(F.hash(*df.columns), lit(tiles))
        all_tile_ids = explode(sequence(lit(0), lit(tiles - 1)))
        return df.select(
            "*", tile_id.alias(tile_col), all_tile_ids.alias(other_tile_col)
        )

    left = tile_and_replicate(rows, "_shard", "_page")
    right = tile_and_replicate(catalogue, "_page", "_shard")
    return left.join(right, ["_shard", "_page"]).drop("_shard", "_page")
