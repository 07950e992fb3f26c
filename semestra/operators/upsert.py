"""Resolve key conflicts by keeping the existing row (insert-only) or overwriting it (upsert)."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, struct, when, xxhash64

INSERTED = "inserted"
CHANGED = "changed"
REWRITTEN = "rewritten"
KEPT = "kept"


def filter_new_keys(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return incoming rows with new keys, which can be appended without affecting existing rows."""
    return incoming.join(existing.select(*keys), list(keys), "left_anti").select(
        *incoming.columns
    )


def anti_join_null_safe(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return rows of ``left`` not in ``right``, using null-safe equality and keeping duplicates."""
    row_struct = struct(*left.columns)
    join_condition = row_struct == col("other")
    if left.dtypes == right.select(*left.columns).dtypes:
        # Equal rows with the same types have the same hash. A sort-merge join sorts by its first
        # key, so leading with the hash avoids building two row structs for every comparison.
        join_condition = (xxhash64(*left.columns) == xxhash64("other")) & join_condition
    return left.join(right.select(row_struct.alias("other")), join_condition, "anti")


def filter_to_incoming_periods(
    existing: DataFrame,
    incoming: DataFrame,
    period_col: str,
    periods: Collection | None = None,
) -> DataFrame:
    """Filter existing rows to the few periods, such as weeks or days, present in ``incoming``.

    The filter is pushed down to the scan, so files from other periods are skipped. Pass ``periods``
    if they are already known, to avoid rescanning the incoming rows.
    """
    if periods is None:
        periods = [
            period for (period,) in incoming.select(period_col).distinct().collect()
        ]
    in_periods = col(period_col).isin(
        [period for period in periods if period is not None]
    )
    return existing.filter(
        in_periods | isnull(period_col) if None in periods else in_periods
    )


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    compared: Sequence[str],
) -> DataFrame:
    """Merge ``incoming`` into ``existing``, inserting new keys and overwriting matching ones.

    The added ``effect`` column records whether each row was inserted, changed in one of the
    ``compared`` columns, rewritten with those unchanged, or kept because no incoming row matched.
    """
    value_cols = [name for name in existing.columns if name not in keys]
    joined = existing.select(*keys, struct(*value_cols).alias("old")).join(
        incoming.select(*keys, struct(*value_cols).alias("new")), list(keys), "full"
    )
    old, new = col("old"), col("new")
    is_unchanged = struct(*(old[n] for n in compared)) == struct(
        *(new[n] for n in compared)
    )
    effect = (
        when(new.isNull(), KEPT)
        .when(old.isNull(), INSERTED)
        .when(is_unchanged, REWRITTEN)
        .otherwise(CHANGED)
    )
    merged = joined.withColumns({name: coalesce(new, old)[name] for name in value_cols})
    return merged.select(*existing.columns, effect.alias("effect"))
