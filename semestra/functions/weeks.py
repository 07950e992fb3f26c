"""Calendar helpers for week numbers, and bitmask encoding for sets of weeks.

A set of weeks is stored as one bitmask per block of 32 consecutive week numbers. Masks are merged
with ``bit_or``, which Spark runs as a hash aggregate with a fixed-size buffer per group, whereas
``collect_set`` and ``count_distinct`` require a sort or a second shuffle of every log row.
"""

from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    lit,
    sequence,
    shiftright,
)

BLOCK_BITS = 5
BLOCK_WEEKS = 2**BLOCK_BITS

# Wall-clock time of the nightly mart refresh.
NIGHTLY_RUN_TIME = time(2, 0)


@dataclass(frozen=True)
class Term:
    """An academic term, defined by its ISO year and its first, middle and last week numbers."""

    year: int
    first_week: int
    middle_week: int
    last_week: int

    def __post_init__(self) -> None:
        if (
            not 1
            <= self.first_week
            <= self.middle_week
            <= self.last_week
            <= self.weeks_in_year
        ):
            raise ValueError(f"the weeks of a term must ascend within its year: {self}")

    @classmethod
    def parse(cls, text: str) -> "Term":
        """Parse a term from ``year:first:middle:last``, e.g. ``2025:6:17:29``."""
        year, first_week, middle_week, last_week = map(int, text.split(":"))
        return cls(year, first_week, middle_week, last_week)

    @property
    def weeks(self) -> range:
        """The week numbers of the term."""
        return range(self.first_week, self.last_week + 1)

    @property
    def first_monday(self) -> date:
        """The start date of ISO week 1 of the year."""
        return date.fromisocalendar(self.year, 1, 1)

    @property
    def weeks_in_year(self) -> int:
        """The number of ISO weeks in the year (52 or 53); 28 December is always in the last one."""
        return date(self.year, 12, 28).isocalendar().week

    def nightly_run(self, month: int, day: int) -> datetime:
        """Return the nightly run timestamp for the given day in the term's year."""
        return datetime.combine(date(self.year, month, day), NIGHTLY_RUN_TIME)


SPRING_2025 = Term(year=2025, first_week=6, middle_week=17, last_week=29)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal, unaffected by time zone settings."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def week_to_block(week: Column) -> Column:
    """Return the index of the block that contains a week."""
    return shiftright(week, BLOCK_BITS)


def week_to_offset(week: Column) -> Column:
    """Return a week's zero-based offset within its block."""
    return week.bitwiseAND(BLOCK_WEEKS - 1).cast("int")


def block_offset_to_week(block: Column, offset: Column) -> Column:
    """Convert a block index and offset to a week number."""
    return block * BLOCK_WEEKS + offset


def build_week_mask(week: Column) -> Column:
    """Aggregate a group's non-null weeks into a bitmask. All weeks must be in the same block."""
    return bit_or(
        call_function("shiftleft", lit(1).cast("bigint"), week_to_offset(week))
    )


def mask_to_weeks(block: Column, mask: Column) -> Column:
    """Decode a bitmask into an ascending array of week numbers; empty for a null mask."""
    weeks = sequence(
        block_offset_to_week(block, lit(0)),
        block_offset_to_week(block, lit(BLOCK_WEEKS - 1)),
    )
    return F.filter(weeks, lambda week: bit_get(mask, week_to_offset(week)) == 1)
