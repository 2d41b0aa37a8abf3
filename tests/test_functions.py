"""Tests for the date, money and text column expressions."""

from __future__ import annotations

import math
import sys

import pytest
from pyspark.sql.functions import col

from settlebook.functions.dates import batch_date, due_date
from settlebook.functions.money import amount_kind, coerce_amount, money
from settlebook.functions.text import (
    WHITE_SPACE,
    loose_form,
    normalize_text,
    whole_number,
)
from tests.support import amount, day, make_df, collect_rows


def evaluate(spark, function, values, data_type: str = "string") -> dict:
    df = make_df(spark, zip(values), f"value {data_type}")
    return dict(collect_rows(df.select("value", function(col("value")))))


def test_white_space_covers_all_unicode_whitespace():
    assert WHITE_SPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


def test_normalize_text(spark):
    texts = [
        "\tAÑO  Uno\n",
        f"{WHITE_SPACE}X{WHITE_SPACE}",
        "   ",
        "İI ΟΔΟΣ",
        "\N{ZERO WIDTH SPACE}A",
    ]
    expected = {None: None, **{text: text.strip().lower() for text in texts}}
    assert evaluate(spark, normalize_text, expected) == expected


def test_coerce_amount(spark):
    invalid_values = [
        None,
        "",
        "abc",
        "1,000",
        "$5",
        "NaN",
        "1d",
        "1f",
        "0x1p3",
        "\xa05",
        "１２",
        "1e",
        ".",
    ]
    expected = {
        " 12.5\r\n": 12.5,
        "-1e3": -1000,
        "+.5": 0.5,
        "5.": 5,
        "INF": math.inf,
        "-Infinity": -math.inf,
        "1e999": math.inf,
        **dict.fromkeys(invalid_values, 0),
    }
    assert evaluate(spark, coerce_amount, expected) == expected


def test_amount_kind(spark):
    expected = {
        **dict.fromkeys([None, " \t"], "blank"),
        **dict.fromkeys(["1250", "inf"], "parsed"),
        **dict.fromkeys(["$1,250.50", " 1,000 ", "$1250"], "formatted"),
        **dict.fromkeys(
            ["12,50", "(40.00)", "NaN", "1234,567", "$5.", "-$5"], "unparseable"
        ),
    }
    assert evaluate(spark, amount_kind, expected) == expected


def test_whole_number(spark):
    expected = {
        "-7": -7,
        "7.00": 7,
        "007": 7,
        str(2**63 - 1): 2**63 - 1,
        **dict.fromkeys([None, "", " 7", "7\n", "7.5", "1e3", "True", str(2**63)]),
    }
    assert evaluate(spark, whole_number, expected) == expected


def test_loose_form(spark):
    expected = {
        "PEÑÓN  ": "penon",
        "Pen\N{COMBINING TILDE}on": "penon",
        " a\t": " a\t",
        None: None,
    }
    assert evaluate(spark, loose_form, expected) == expected


def test_money_rounds_half_away_from_zero(spark):
    expected = {
        amount(a): amount(b) for a, b in [(1.005, 1.01), (-1.005, -1.01), (0.0049, 0)]
    }
    assert evaluate(spark, money, expected, "decimal(18,4)") == expected


@pytest.mark.parametrize(
    "function, expected",
    [(batch_date, [1, 2, 3, 4, 5, 5, 5]), (due_date, [2, 3, 4, 5, 8, 8, 8])],
)
def test_payout_dates_by_day_of_week(spark, function, expected):
    week = [day(f"01-0{n}") for n in range(1, 8)]
    actual = evaluate(spark, lambda _: function("value"), week, "date")
    assert [actual[sale_date].day for sale_date in week] == expected
