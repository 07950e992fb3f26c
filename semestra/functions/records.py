"""Strict parsing of a single CSV record (RFC 4180) stored in a string column.

Spark's CSV parser silently repairs malformed quoting and treats some characters as line
terminators, so it is only used for simple lines that pass a regex check. All other lines are
validated and split with a single regex.
"""

from collections.abc import Callable, Iterable, Sequence
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    from_csv,
    get,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

# Spark CSV options to escape quotes by doubling them and to preserve whitespace.
CSV_OPTIONS = {
    "escape": '"',
    # The default is the NUL character, which would be stripped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# With the default nullValue, Spark would also read "" as null. Use a sentinel no file contains.
_CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": uuid4().hex}

# Match a quoted or unquoted field. Possessive quantifiers keep matching time linear and avoid stack
# overflows on long lines.
ANY_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
INTEGER_FIELD_PATTERN = '(?: *+[+-]?[0-9]++ *+|" *+[+-]?[0-9]++ *+"|)'

# A simple line has no control characters or byte order marks. Scanning the line once for them is
# much cheaper than excluding them in every field pattern.
_SPECIAL_CHAR_PATTERN = r"[\x00-\x1f\ufeff-\uffff]"

# Patterns by data type: any string, and integers short enough that they cannot overflow.
_SIMPLE_FIELD_PATTERNS = {
    "string": ANY_FIELD_PATTERN,
    "int": "(?:-?[0-9]{1,9}+)?+",
    "bigint": "(?:-?[0-9]{1,18}+)?+",
}


def matches_csv_fields(line: Column, field_patterns: Iterable[str]) -> Column:
    """Check whether the entire line matches the given field patterns, in order."""
    return line.rlike(rf"\A{','.join(field_patterns)}\z")


def parse_csv_line(
    line: Column, schema: StructType, to_row: Callable[[Column], Column]
) -> Column:
    """Parse a CSV line into columns. The regex fallback passes an array of strings to ``to_row``.

    The array is null for a malformed line. The result is a generator expression, so the line is
    split only once and no downstream filter or projection can bypass a check in ``to_row``.
    """

    def decode_fields(fields: Column) -> Column:
        is_full_match = octet_length(concat_ws(",", fields)) == octet_length(line)
        return when(is_full_match, transform(fields, _text))

    fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({ANY_FIELD_PATTERN}),")
    )
    fallback_row = get(transform(transform(array(fields), decode_fields), to_row), 0)
    patterns = (
        _SIMPLE_FIELD_PATTERNS.get(field.dataType.simpleString(), "")
        for field in schema
    )
    is_simple = ~line.rlike(_SPECIAL_CHAR_PATTERN) & matches_csv_fields(line, patterns)
    row = when(is_simple, from_csv(line, schema.toDDL(), _CSV_READ_OPTIONS))
    return inline(array(row.otherwise(fallback_row)))


def parse_text_fields(line: Column, names: Sequence[str]) -> Column:
    """Return a generator expression with one string column per field, all null if malformed."""

    def to_struct(values: Column) -> Column:
        return struct(
            *(get(values, index).alias(name) for index, name in enumerate(names))
        )

    return parse_csv_line(
        line, StructType([StructField(name, StringType()) for name in names]), to_struct
    )


def _text(field: Column) -> Column:
    """Unquote a field. An empty field becomes null if unquoted, or an empty string if quoted."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)
