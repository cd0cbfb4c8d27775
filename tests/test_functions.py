"""Validate column expressions against hand-computed values and plain Python equivalents. All text is synthetic."""

from __future__ import annotations

import csv
import itertools
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from stayledger.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    seconds_to_units,
    seconds_between,
)
from stayledger.functions.csv_cells import split_fields, parse_cell, unquoted
from stayledger.functions.money import mean, ratio
from stayledger.functions.stay import billed_nights
from stayledger.functions.text import (
    normalize_code,
    normalize_text,
    full_name,
    collapse_repeated_letters,
)
from stayledger.schemas import AMOUNT, DATE, INT, TIMESTAMP_NTZ, TEXT, Field
from tests.hotel import create_df


def evaluate(spark, expression, schema: str, rows) -> list:
    return [
        row[0]
        for row in create_df(spark, schema, list(rows)).select(expression).collect()
    ]


@pytest.mark.parametrize("unit", [SECONDS_PER_HOUR, SECONDS_PER_DAY])
def test_durations_round_half_away_from_zero(spark, unit):
    seconds = range(-3_000, 3_000)
    expected = [
        (Decimal(duration) / unit).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for duration in seconds
    ]
    assert (
        evaluate(spark, seconds_to_units(F.col("s"), unit), "s long", zip(seconds))
        == expected
    )


def test_seconds_between_ignores_fractional_seconds_and_time_zone(spark):
    cases = {
        (
            datetime(2026, 1, 1, 0, 0, 0, 900_000),
            datetime(2026, 1, 1, 0, 0, 1, 100_000),
        ): 1,
        (datetime(1969, 12, 31, 23, 59, 59, 900_000), datetime(1970, 1, 1)): 1,
        (datetime(1969, 12, 31, 23, 59, 58), datetime(1970, 1, 1, 0, 0, 0, 500_000)): 2,
        (datetime(2026, 3, 8, 1), datetime(2026, 3, 8, 4)): 3 * SECONDS_PER_HOUR,
        (datetime(2026, 1, 2), datetime(2026, 1, 1)): -SECONDS_PER_DAY,
        (None, datetime(2026, 1, 1)): None,
    }
    duration = seconds_between(F.col("a"), F.col("b"))
    assert evaluate(spark, duration, "a timestamp_ntz, b timestamp_ntz", cases) == list(
        cases.values()
    )


def test_second_night_is_billed_when_rounded_days_exceed_one(spark):
    cases = {
        SECONDS_PER_DAY + 300: 1,
        SECONDS_PER_DAY + 600: 2,
        0: 1,
        -5 * SECONDS_PER_DAY: 1,
        None: 1,
    }
    assert evaluate(
        spark,
        billed_nights(seconds_to_units(F.col("s"), SECONDS_PER_DAY)),
        "s long",
        zip(cases),
    ) == list(cases.values())


def test_mean_avoids_double_rounding_just_below_half_cent(spark):
    amounts_df = spark.range(40_001).select(
        (F.col("id") % 2 / 100).cast(AMOUNT).alias("amount")
    )
    assert amounts_df.agg(mean("amount")).first()[0] == 0


def test_ratio_rounds_half_away_from_zero_and_is_null_for_zero_divisor(spark):
    cases = {
        (1, 8): Decimal("0.13"),
        (-1, 8): Decimal("-0.13"),
        (1, 0): None,
        (None, 2): None,
    }
    assert evaluate(
        spark, ratio(F.col("a"), F.col("b")), "a long, b long", cases
    ) == list(cases.values())


def test_full_name_trims_whitespace_and_propagates_null(spark):
    cases = {(" Ben\t", "\r\nCole "): "Ben Cole", ("", " "): " ", (None, "Diaz"): None}
    assert evaluate(spark, full_name("a", "b"), "a string, b string", cases) == list(
        cases.values()
    )


def test_normalize_code_affects_only_spaces_and_ascii_letters(spark):
    assert evaluate(spark, normalize_code("t"), "t string", zip([" OTA ", "\tÉA"])) == [
        "ota",
        "\tÉa",
    ]


def test_name_normalization_handles_case_accents_punctuation_and_repeated_letters(
    spark,
):
    names = ["Zoë-Ann", "ZOE\u0308 ANNN", " zoe'an"]
    assert (
        evaluate(
            spark,
            collapse_repeated_letters(normalize_text("t")),
            "t string",
            zip(names),
        )
        == ["zoean"] * 3
    )


def test_split_fields_matches_strict_csv_reader_on_all_short_lines(spark):
    def parse_strict(line: str) -> list[str] | None:
        try:
            return next(csv.reader([line], strict=True)) or [""]
        except csv.Error:
            return None

    lines = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('a", ', repeat=length)
    ]
    fields = F.transform(split_fields(F.col("line")), unquoted)
    assert evaluate(spark, fields, "line string", zip(lines)) == [
        parse_strict(line) for line in lines
    ]


def test_split_fields_handles_very_long_fields_and_lines(spark):
    lines = ['1,"' + 'a,""' * 500_000 + '"', '"a",' * 200_000]
    assert evaluate(
        spark, F.array_size(split_fields(F.col("line"))), "line string", zip(lines)
    ) == [2, 200_001]


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (TEXT, {" NULL": " NULL", "Null": "Null", " x ": " x "}, []),
        (
            INT,
            {" +07 ": 7, "-2147483648": -(2**31)},
            ["2147483648", "1.0", "1,000", "\t1", "٣", " "],
        ),
        (
            AMOUNT,
            {"1.005": Decimal("1.01"), "-1.005": Decimal("-1.01"), "7": 7},
            ["99999999.995", "1e2", ".5", "5."],
        ),
        (
            DATE,
            {"02/03/2026": date(2026, 2, 3), " 2024-02-29": date(2024, 2, 29)},
            ["2026-02-30", "2026-5-1"],
        ),
        (
            TIMESTAMP_NTZ,
            {
                "03/08/2026T02:30": datetime(2026, 3, 8, 2, 30),
                "2026-05-01": datetime(2026, 5, 1),
            },
            ["2026-05-01 24:00", "2026-05-01 10:00:00.1234567", "2026-05-01 10:00:00Z"],
        ),
    ],
    ids=["text", "integer", "money", "date", "time"],
)
def test_parse_cell_returns_typed_value_or_null(spark, kind, readable, unreadable):
    cases = {**readable, **dict.fromkeys([*unreadable, "NULL", "null", ""])}
    assert evaluate(
        spark, parse_cell(F.col("c"), Field("c", "C", kind)), "c string", zip(cases)
    ) == list(cases.values())
