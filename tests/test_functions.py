"""Edge-case tests for column expressions. Malformed values and lines are synthetic."""

import csv
import datetime as dt
import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gatehold.functions import clock, dates, geo, parsing, text
from gatehold.schema import FieldKind
from tests.made_up import day


def evaluate(spark, column, sql_type, values):
    return [
        row[0]
        for row in spark.createDataFrame([(v,) for v in values], f"v {sql_type}")
        .select(column)
        .collect()
    ]


def assert_maps(spark, column, sql_type, expected):
    assert dict(zip(expected, evaluate(spark, column, sql_type, expected))) == expected


def test_month_day_formats_every_day_of_leap_and_common_years(spark):
    days = [day("1999-01-01") + dt.timedelta(n) for n in range(731)]
    assert_maps(
        spark,
        dates.month_day("v"),
        "date",
        {None: None} | {d: d.strftime("%m-%d") for d in days},
    )


def test_is_month_day_accepts_only_valid_mm_dd(spark):
    invalid = [
        "02-30",
        "13-01",
        "00-10",
        "3-10",
        "03-10\n",
        " 03-10",
        "03/10",
        "٠٣-١٠",
        "",
        None,
    ]
    expected = {"02-29": True, "12-31": True} | dict.fromkeys(invalid, False)
    assert_maps(spark, dates.is_month_day("v"), "string", expected)


def test_utc_date_ignores_session_time_zone(spark):
    new_year = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)
    expected = {
        new_year: day("2019-01-01"),
        new_year - dt.timedelta(microseconds=1): day("2018-12-31"),
    }
    assert_maps(spark, dates.utc_date("v"), "timestamp", expected)


def test_hhmm_validation_and_hour_extraction(spark):
    expected_validity = {
        0: True,
        2400: True,
        2401: False,
        960: False,
        -1: False,
        None: None,
    }
    assert_maps(spark, clock.is_valid_hhmm("v"), "int", expected_validity)
    assert_maps(spark, clock.hhmm_to_hour("v"), "int", {5: 0, 2359: 23, 2400: 0})


def test_moment_rolls_over_at_midnight_and_ignores_dst(spark):
    rows = [(day("2018-12-31"), 2400), (day("2018-03-11"), 230), (day("1969-12-31"), 5)]
    moments_df = spark.createDataFrame(
        rows, "flight_date date, crs_dep_time int"
    ).select(clock.moment())
    formatted = [
        row[0]
        for row in moments_df.select(
            clock.format_minutes_as_datetime("moment")
        ).collect()
    ]
    assert formatted == ["2019-01-01 00:00", "2018-03-11 02:30", "1969-12-31 00:05"]


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            FieldKind.DATE,
            {"2016-02-29": day("2016-02-29"), "20180310": day("2018-03-10")},
            [
                "2018-02-29",
                "2018-3-10",
                "2018",
                "2018-03-10T00",
                "2018-0310",
                "0000-01-01",
                "2018-03-10\r",
            ],
        ),
        (
            FieldKind.DIGITS,
            {"0005": 5, "2400": 2400, "0" * 30 + "7": 7},
            ["-5", "+5", "5.0", " 5", "5\n", "2147483648"],
        ),
        (FieldKind.ID, {"2147483648": 2147483648}, ["1l292", "9" * 19, "-0", "١"]),
        (
            FieldKind.NUMBER,
            {
                "-3.00": -3.0,
                "7": 7.0,
                "0.5": 0.5,
                "0.00": 0.0,
                "007.10": 7.1,
                "3000000000.00": 3e9,
            },
            [
                "1e3",
                "NaN",
                "Infinity",
                "7..00",
                "7.0.00",
                "1,204.00",
                "5d",
                "+5.00",
                " 5.00",
                ".00",
                "-",
                "5.",
            ],
        ),
    ],
)
def test_fields_are_parsed_strictly(spark, kind, readable, unreadable):
    assert_maps(
        spark,
        F.expr(parsing.parse_value_sql("v", kind)),
        "string",
        readable | dict.fromkeys([*unreadable, None]),
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text('a,"', min_size=1, max_size=12), min_size=100, max_size=100))
def test_field_count_matches_stdlib_csv_reader(spark, lines):
    assert evaluate(spark, parsing.field_count("v"), "string", lines) == [
        len(next(csv.reader([x]))) for x in lines
    ]


def test_split_fields_handles_long_and_truncated_lines(spark):
    long_value = "x," * 30_000
    lines = [
        'a,"b,""c"""' + "," * 30_000,
        f'"{long_value}",b,c',
        "," * 20_479,
        "," * 20_480,
        'a,"cut, he',
    ]
    expected = [
        ("a", 'b,"c"'),
        (long_value, "b"),
        (None, None),
        (None, None),
        ("a", "cut, he"),
    ]
    assert (
        evaluate(spark, parsing.split_fields("v", ["first", "second"]), "string", lines)
        == expected
    )


def test_leading_fields_are_independent_of_requested_field_count(spark):
    lines = [
        "".join(characters)
        for n in range(7)
        for characters in itertools.product('a," ', repeat=n)
    ]
    names = [f"field{i}" for i in range(20)]
    narrow_rows, wide_rows = (
        evaluate(spark, parsing.split_fields("v", names[:n]), "string", lines)
        for n in (2, 20)
    )
    assert narrow_rows == [fields[:2] for fields in wide_rows]


def test_number_formats(spark):
    assert_maps(
        spark,
        text.two_decimals("v"),
        "double",
        {1.005: "1.01", 0.125: "0.13", 1234567.0: "1234567.00"},
    )
    assert evaluate(
        spark, text.format_outliers("v"), "array<double>", [[30.0, 120.0], []]
    ) == ["30.0 120.0", ""]


def test_tokens_split_only_on_ascii_whitespace(spark):
    expected = {" a\t\r\nb\x0b\x0cc\xa0d ": ["a", "b", "c\xa0d"], " ": [], None: None}
    assert_maps(spark, text.tokens("v"), "string", expected)


def test_great_circle_distance_across_antimeridian(spark):
    (miles,) = evaluate(
        spark, geo.great_circle_miles("0", "v", "0", "-179.5"), "double", [179.5]
    )
    assert miles == pytest.approx(69.094, abs=1e-3)
