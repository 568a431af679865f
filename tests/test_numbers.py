import re
from datetime import datetime
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartprep.functions.demographics import age_bracket, capped_age
from chartprep.functions.numbers import (
    bounded_ratio,
    parse_plain_number,
    parse_whole_number,
)


def parse_values(table, values):
    return [
        row[0]
        for row in table("v STRING", *[(value,) for value in values])
        .select(parse_whole_number("v"))
        .collect()
    ]


def test_parse_whole_number_parses_valid_formats(table):
    expected = {
        "12": 12,
        "12.0": 12,
        " 12 ": 12,
        "+012": 12,
        "12.9": 12,
        "-12.9": -12,
        "1e2": 100,
        "5.": 5,
        ".5": 0,
        "-.5e1": -5,
        "1234E-2": 12,
        "0.00012e5": 12,
        "0." + "9" * 50: 0,
        "1e-400": 0,
        "0e" + "9" * 30: 0,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9007199254740993e0": 2**53 + 1,
        "1" + "0" * 40 + "e-38": 100,
    }
    assert parse_values(table, expected) == list(expected.values())


def test_parse_whole_number_returns_null_on_invalid_input_or_overflow(table):
    invalid_values = [
        None,
        "",
        " ",
        ".",
        "-",
        "e5",
        "1e",
        "NaN",
        "inf",
        ">89",
        "1,204",
        "1d",
        "0x1F",
        "1\n",
        "\t1",
        "١٢",
        "1 2",
    ]
    overflow_values = ["9223372036854775808", "1e19", "1e" + "9" * 30]
    assert set(parse_values(table, invalid_values + overflow_values)) == {None}


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.from_regex(
            r" ?[+-]?[0-9]{0,21}\.?[0-9]{0,21}([eE][+-]?[0-9]{1,2})? ?", fullmatch=True
        ),
        min_size=25,
    )
)
def test_parse_whole_number_matches_exact_arithmetic(table, values):
    def parse_exact(value):
        number = int(Fraction(value)) if re.match(r" ?[+-]?\.?[0-9]", value) else None
        return number if number is not None and -(2**63) <= number < 2**63 else None

    assert parse_values(table, values) == list(map(parse_exact, values))


def test_parse_plain_number_accepts_only_strict_decimal_notation(table):
    df = table(
        "v STRING",
        *[
            (value,)
            for value in ["-1.5", "007", "<0.1", ".5", "5.", "1e3", "NaN", " 1", "1\n"]
        ]
    )
    assert [row[0] for row in df.select(parse_plain_number(F.col("v"))).collect()] == [
        -1.5,
        7.0,
    ] + [None] * 7


def test_bounded_ratio_is_clamped_and_zero_for_null_counts(table):
    counts = table(
        "part BIGINT, whole BIGINT",
        (1, 4),
        (5, 2),
        (1, 0),
        (None, 3),
        (3, None),
        (-1, 2),
    )
    assert [
        row[0] for row in counts.select(bounded_ratio("part", "whole")).collect()
    ] == [0.25, 1.0, 0, 0, 0, 0]


def test_age_counts_calendar_years_and_is_capped(table):
    birth_dates = [
        datetime(2100, 12, 31),
        datetime(1801, 1, 1),
        datetime(2013, 1, 1),
        datetime(2102, 1, 1),
        None,
    ]
    patients = table(
        "admitted TIMESTAMP_NTZ, born TIMESTAMP_NTZ",
        *[(datetime(2101, 1, 1), dob) for dob in birth_dates]
    )
    assert [
        row[0] for row in patients.select(capped_age("admitted", "born")).collect()
    ] == [1, 89, 88, None, None]


def test_age_bracket_bounds_are_inclusive(table):
    expected = {
        None: None,
        -1: None,
        17: "0-17",
        18: "18-35",
        35: "18-35",
        36: "36-50",
        80: "66-80",
        81: "over 80",
    }
    ages = table("age BIGINT", *[(age,) for age in expected])
    assert dict(ages.select("age", age_bracket(F.col("age"))).collect()) == expected
