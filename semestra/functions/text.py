"""Parse numbers and dates from the portal's string columns.

Leading and trailing spaces are ignored. Invalid values become null instead of raising an error.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    octet_length,
    replace,
    trim,
    try_to_date,
    when,
)

INTEGER_PATTERN = "[+-]?[0-9]{1,9}"
DECIMAL_PATTERN = "[+-]?[0-9]{1,9}([.,][0-9]{1,18})?"
EXACT_DECIMAL = "decimal(27,18)"

# Supported assessment date formats, each mapped to the regex its values must match.
DATE_FORMATS = {
    "dd.MM.yyyy": r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}",
    "yyyy-MM-dd": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern, ignoring surrounding spaces."""
    return text.rlike(rf"\A *(?:{pattern}) *\z")


def to_integer(text: Column) -> Column:
    """Parse an integer of up to nine digits."""
    # A single byte only casts successfully if it is a digit, so nearly all grades skip the regex.
    is_candidate = (octet_length(text) == 1) | matches(text, INTEGER_PATTERN)
    return when(is_candidate, text.try_cast("int"))


def to_number(text: Column, data_type: str) -> Column:
    """Parse a number as ``data_type``, accepting a comma or a point as the decimal separator."""
    normalised = replace(text, lit(","), lit("."))
    return when(matches(text, DECIMAL_PATTERN), normalised.try_cast(data_type))


def to_date(text: Column) -> Column:
    """Parse a valid calendar date in any of ``DATE_FORMATS``."""
    candidates = [
        when(matches(text, pattern), try_to_date(trim(text), date_format))
        for date_format, pattern in DATE_FORMATS.items()
    ]
    return coalesce(*candidates)
