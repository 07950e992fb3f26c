"""Tests for column expressions against values computed by hand or in plain Python."""

import csv
import itertools
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, explode

from semestra.functions import arithmetic, labels, records, text, weeks
from semestra.sources.tables import create_small_df


def evaluate(spark, expression, schema, inputs):
    """Map each input to the expression's result. Multi-column inputs are passed as tuples."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    df = create_small_df(spark, rows, schema)
    results = df.select(expression(*map(col, df.columns))).collect()
    return dict(zip(inputs, (row[0] for row in results), strict=True))


def parse_two_field_lines(spark, lines):
    """Map each valid two-field CSV line to its parsed fields, skipping all other lines."""
    line_col = col("line")
    df = create_small_df(spark, [(line,) for line in lines], "line string")
    valid_df = df.filter(
        records.matches_csv_fields(line_col, [records.ANY_FIELD_PATTERN] * 2)
    )
    parsed_df = valid_df.select(
        line_col, records.parse_text_fields(line_col, ["a", "b"])
    )
    return {row.line: (row.a, row.b) for row in parsed_df.collect()}


def test_to_integer_accepts_only_digits_with_optional_sign_and_spaces(spark):
    expected = {"4": 4, " 03 ": 3, "+5": 5, "-1": -1, "999999999": 999999999}
    expected |= dict.fromkeys(
        [None, "", " ", "-", "x", "4,0", "4.0", "4\n", "\t4", "٤", "1" * 10]
    )
    assert evaluate(spark, text.to_integer, "v string", expected) == expected


def test_to_number_accepts_comma_or_point_as_decimal_separator(spark):
    expected = {"3,25": 3.25, " 3.25 ": 3.25, "-0,5": -0.5, "7": 7.0}
    expected |= dict.fromkeys(
        ["1,", ",5", "3,1,4", "1e3", "NaN", "Infinity", "1 000", ""]
    )
    assert (
        evaluate(spark, lambda v: text.to_number(v, "float"), "v string", expected)
        == expected
    )


def test_to_date_requires_valid_date_in_exact_format(spark):
    expected = {"07.06.2025": date(2025, 6, 7), " 2024-02-29 ": date(2024, 2, 29)}
    expected |= dict.fromkeys(
        ["29.02.2025", "7.6.2025", "2025-06-07 resit", "00.00.0000", None]
    )
    assert evaluate(spark, text.to_date, "v string", expected) == expected


def test_ratios_round_half_up_and_are_null_when_undefined_or_overflowing(spark):
    def ratio(a, b):
        return arithmetic.rounded_ratio(a, b, "decimal(5,2)")

    expected = {
        (1, 8): Decimal("0.13"),
        (-1, 8): Decimal("-0.13"),
        (201, 200): Decimal("1.01"),
    }
    expected |= dict.fromkeys([(1, 0), (None, 3), (1000, 1), (2**63 - 1, 1)])
    assert evaluate(spark, ratio, "a bigint, b bigint", expected) == expected


def test_format_ratio_rounds_half_to_even(spark):
    def ratio(a, b):
        return arithmetic.format_ratio(a, b, decimals=3)

    expected = {
        (1, 16): "0.062",
        (3, 16): "0.188",
        (12345, 1): "12345.000",
        (0, 5): "0.000",
    }
    assert evaluate(spark, ratio, "a bigint, b bigint", expected) == expected


def test_only_exact_codes_are_decoded(spark):
    expected = {"1": "бюджет", "2": "контракт"} | dict.fromkeys(
        [" 1", "3", "", None], "иное"
    )
    actual = evaluate(
        spark, lambda code: labels.decode(code, labels.FUNDING), "v string", expected
    )
    assert actual == expected


def test_csv_record_is_accepted_iff_well_formed(spark):
    def get_csv_encodings(value):
        quoted = '"' + value.replace('"', '""') + '"'
        return [quoted] if set(value) & set('",') else [quoted, value]

    def parse_with_stdlib(line):
        values = next(csv.reader([line]), [])
        valid_lines = map(",".join, itertools.product(*map(get_csv_encodings, values)))
        return values if len(values) == 2 and line in valid_lines else None

    lines = [
        "".join(chars)
        for n in range(8)
        for chars in itertools.product('a", ', repeat=n)
    ]
    actual = {
        line: [a or "", b or ""]
        for line, (a, b) in parse_two_field_lines(spark, lines).items()
    }
    assert actual == {
        line: values for line in lines if (values := parse_with_stdlib(line))
    }


def test_unquoted_empty_field_is_null_and_quoted_text_is_preserved(spark):
    texts = map("".join, itertools.product('#",\\ \n\r\0', repeat=3))
    expected = {
        '"{0}","{0}"'.format(text.replace('"', '""')): (text, text) for text in texts
    }
    expected |= {',""': (None, ""), '"",': ("", None), "#a, ": ("#a", " ")}
    assert parse_two_field_lines(spark, expected) == expected


def test_long_line_does_not_cause_stack_overflow(spark):
    line = '"' + 'a""' * 200_000 + '",b'
    assert parse_two_field_lines(spark, [line]) == {line: ('a"' * 200_000, "b")}


def test_week_bitmasks_round_trip(spark):
    week_numbers = [-(2**31), -33, -1, 0, 6, 31, 32, 63, 99, 2**31 - 1]
    week_col = col("week")
    masks_df = (
        create_small_df(spark, [(number,) for number in week_numbers * 2], "week int")
        .groupBy(weeks.week_to_block(week_col).alias("block"))
        .agg(weeks.build_week_mask(week_col).alias("mask"))
    )
    decoded_df = masks_df.select(
        explode(weeks.mask_to_weeks(col("block"), col("mask")))
    )
    assert sorted(row[0] for row in decoded_df.collect()) == week_numbers


def test_term_computes_calendar_dates_and_validates_weeks():
    term = weeks.Term.parse("2026:36:44:53")
    assert (term.first_monday, term.weeks_in_year) == (date(2025, 12, 29), 53)
    assert term.nightly_run(month=10, day=1) == datetime(2026, 10, 1, 2)
    with pytest.raises(ValueError, match="must ascend"):
        weeks.Term.parse("2025:36:44:53")
