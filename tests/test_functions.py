"""Tests comparing column expressions with plain Python. All edge-case and malformed text is synthetic."""

import csv
import random
from datetime import date

import pytest

from bidyard.functions.formulas import clip_upper, clip, literal, round_half_up
from bidyard.functions.listing import AGE_BUCKET, PRICE_BAND
from bidyard.functions.parsing import (
    parse_csv_fields,
    is_csv_record,
    to_date,
    to_flag,
    to_integer,
    to_number,
)
from bidyard.functions.pricing import price_class
from bidyard.functions.segments import segment_name
from bidyard.runtime import create_local_dataframe
from tests.markets import format_csv_line


def evaluate(spark, expr, values, column="x string"):
    rows = (
        create_local_dataframe(spark, list(enumerate(values)), f"place int, {column}")
        .selectExpr("place", expr)
        .collect()
    )
    return [value for _, value in sorted(rows)]


def check(spark, expr, expected, column="x string"):
    assert (
        dict(zip(expected, evaluate(spark, expr, expected, column), strict=True))
        == expected
    )


def test_to_number_parses_strictly(spark):
    valid = {
        "+18": 18.0,
        ".5": 0.5,
        "5.": 5.0,
        "4.2E4": 42000.0,
        " -3.7 ": -3.7,
        "007": 7.0,
        "1e-999": 0.0,
    }
    invalid = [
        "$900",
        "48,500",
        "NaN",
        "inf",
        "Infinity",
        "12500d",
        "0x10",
        "1e999",
        "\t5",
        "5\n",
        "٣",
        ".",
        "",
    ]
    check(spark, to_number("x"), valid | dict.fromkeys([*invalid, None]))


def test_to_integer_truncates_toward_zero_within_int32_range(spark):
    truncated = {
        "3.7": 3,
        "-3.7": -3,
        "4.2E4": 42000,
        "2147483647.9": 2**31 - 1,
        "-2147483648.9": -(2**31),
    }
    check(
        spark,
        to_integer("x"),
        truncated
        | dict.fromkeys(["2147483648", "-2147483649", "1e999", "call", "\t5"]),
    )


def test_to_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2022-1-5",
        "2022-01-05 10:00",
        "0000-01-01",
        "20220105",
        "\t2022-01-05",
    ]
    check(
        spark,
        to_date("x"),
        {" 2024-02-29 ": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_to_flag_accepts_only_true_and_false(spark):
    check(
        spark,
        to_flag("x"),
        {"True": True, " fALSE ": False, "1": None, "yes": None, None: None},
    )


def test_csv_parsing_matches_csv_module(spark):
    rng = random.Random(2)
    rows = [
        {name: "".join(rng.choices('a ,"\\é', k=rng.randrange(4))) for name in "xyz"}
        for _ in range(500)
    ]
    lines = [
        format_csv_line(row, "xyz")
        for row in [*rows, {"x": '"' * 50000, "y": "", "z": "a," * 50000}]
    ]
    assert all(evaluate(spark, is_csv_record("x", 3), lines))
    assert evaluate(spark, parse_csv_fields("x"), lines) == list(csv.reader(lines))


def test_is_csv_record_rejects_malformed_lines(spark):
    assert not any(
        evaluate(
            spark,
            is_csv_record("x", 3),
            ["a,b", "a,b,c,d", '"a,b,c', 'a"b,c,d', '"a"b,c,d', "a;b;c"],
        )
    )


def test_bins_include_upper_bound(spark):
    bands = {
        0.0: None,
        10000.0: "<$10K",
        10000.01: "$10K–$30K",
        1e6: ">$150K",
        1e6 + 1: None,
        None: None,
    }
    check(spark, PRICE_BAND, bands, "asking_price double")
    buckets = {-1.0: None, 0.0: "0-3yr", 18.0: "13-18yr", 19.0: "18+yr", 101.0: None}
    check(spark, AGE_BUCKET, buckets, "age_years double")
    check(
        spark,
        price_class("x"),
        {0.8: 0, 0.8000001: 1, 1.2: 1, 1.2000001: 2, None: None},
        "x double",
    )


def test_clipping_preserves_nulls(spark):
    check(spark, clip_upper("x", "5"), {9: 5, 1: 1, None: None}, "x int")
    check(spark, clip("x", "2", "5"), {9: 5, 1: 2, 3: 3, None: None}, "x int")


def test_rounds_half_up(spark):
    check(
        spark, round_half_up("x", 2), {0.125: 0.13, 0.1249: 0.12, 1.0: 1.0}, "x double"
    )


def test_segment_name_falls_back_to_segment_id(spark):
    check(
        spark, segment_name("x"), {1: "Aging Low-Engagement", 7: "Segment 7"}, "x int"
    )


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash", -1.5e-300, float("inf"), -3, None]
)
def test_literals_round_trip(spark, value):
    assert evaluate(spark, literal(value), ["any"]) == [value]
