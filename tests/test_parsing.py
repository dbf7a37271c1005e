"""Tests for string parsing. Expected values are computed by hand or with Python's ``decimal``."""

import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from stormledger.functions.damage import parse_damage_usd, reported_usd
from stormledger.functions.numbers import to_double, to_whole_number
from stormledger.functions.sql import literal
from stormledger.functions.text import fingerprint, is_blank
from stormledger.functions.times import month_name, to_local_time, utc_offset_hours
from stormledger.session import settings

INVALID_NUMBERS = [
    None,
    "",
    "NULL",
    "NaN",
    "Infinity",
    "1d",
    "1,000",
    "31,5",
    "\t5",
    "5\n",
    ".",
    "1e",
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def read(spark, request):
    """Yield a function that evaluates SQL over a ``text`` column, with ANSI mode on and off."""

    def evaluate(expression: str, texts) -> dict:
        df = spark.createDataFrame([(text,) for text in texts], "text string")
        return dict(df.selectExpr("text", expression).collect())

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate


def test_parses_damage_tokens(read):
    expected = {
        **dict.fromkeys(
            [None, "0", "0.00", "0K", "0.00K", "0.00M", "0e99", "1e-999999999K"], 0
        ),
        **dict.fromkeys(["", "5H", "1.00K ", "NULL", "$400"], 0),
        **dict.fromkeys(
            ["K", "abcK", "1,000K", "1MK", "99999999B", "1e16", "1e9999999999"], None
        ),
        **dict.fromkeys(["1.00K", "1KK", "1kK", " 1 K", "1e3", "0.001M"], 1000),
        "0.01K": 10,
        "1.5k": 1500,
        "0.50M": 500_000,
        "7.00B": 7_000_000_000,
        "-1.00K": -1000,
        "12.75": Decimal("12.75"),
        "-0.005": Decimal("-0.01"),
        "0.0000049999999999999999999999999K": 0,
        "9999999999999999.99": Decimal("9999999999999999.99"),
        "9999999999999999.995": None,
    }
    assert read(parse_damage_usd("text"), expected) == expected


def test_whole_rounding_applies_before_the_unit_multiplier(read):
    expected = {
        "0.01K": 0,
        "2.50K": 3000,
        "0.50M": 10**6,
        "12.75": 13,
        "abcK": None,
        "5H": 0,
    }
    assert read(parse_damage_usd("text", "whole"), expected) == expected
    with pytest.raises(ValueError):
        parse_damage_usd("text", "nearest")


def test_reported_damage_is_null_when_missing_or_invalid(read):
    expected = {None: None, "": None, "5H": None, "abcK": None, "0.00K": 0, "2K": 2000}
    assert read(reported_usd("text"), expected) == expected


def test_damage_matches_python_decimal_on_random_inputs(read):
    rng, expected = random.Random(3), {}
    for _ in range(2000):
        number = f"{rng.randrange(-(10**25), 10**25)}e{rng.randrange(-40, -5)}"
        unit, exponent = rng.choice([("", 0), ("K", 3), ("m", 6), ("B", 9)])
        with localcontext(prec=60):
            amount = (
                Decimal(number)
                .scaleb(exponent)
                .quantize(Decimal("0.01"), ROUND_HALF_UP)
            )
        expected[number + unit] = amount if abs(amount) < 10**16 else None
    assert read(parse_damage_usd("text"), expected) == expected


def test_parses_integers(read):
    expected = {
        "0": 0,
        " 7 ": 7,
        "+007": 7,
        "2.50": 3,
        "-2.5": -3,
        "2.49": 2,
        "1e2": 100,
        "5.": 5,
    }
    expected |= {
        "3000000000": 3_000_000_000,
        "9" * 19: None,
        **dict.fromkeys(INVALID_NUMBERS),
    }
    assert read(to_whole_number("text"), expected) == expected
    assert read(to_whole_number("text", "int"), ["3000000000"]) == {"3000000000": None}


def test_parses_doubles(read):
    expected = {" -97.25 ": -97.25, ".5": 0.5, "1e3": 1000.0, "1e999": None}
    expected |= dict.fromkeys(INVALID_NUMBERS)
    assert read(to_double("text"), expected) == expected


def test_parses_local_timestamps(read):
    expected = {
        "20-FEB-22 21:18:00": datetime(2022, 2, 20, 21, 18),
        "20-feb-22 21:18:07": datetime(2022, 2, 20, 21, 18, 7),
        "29-FEB-24 00:00:00": datetime(2024, 2, 29),
        "13-MAR-22 02:30:00": datetime(2022, 3, 13, 2, 30),
        "31-DEC-69 23:59:59": datetime(2069, 12, 31, 23, 59, 59),
        "01-JAN-70 00:00:00": datetime(1970, 1, 1),
        **dict.fromkeys(
            ["30-FEB-22 00:00:00", "01-JAN-22 24:00:00", "01-JAN-22 23:59:60"]
        ),
        **dict.fromkeys(
            ["00-JAN-22 00:00:00", "01-ANF-22 00:00:00", "01-JAN-22 00:00:00 "]
        ),
        **dict.fromkeys(["2022-01-01 00:00:00", "01-JAN-22", "", None]),
    }
    assert read(to_local_time("text"), expected) == expected


def test_century_pivot_is_configurable(read):
    expected = {"03-OCT-55 00:00:00": datetime(1955, 10, 3)}
    assert read(to_local_time("text", pivot=50), expected) == expected


def test_maps_month_numbers_to_names(read):
    expected = {"1": "January", "12": "December", None: None}
    assert read(month_name("int(text)"), expected) == expected


def test_parses_utc_offsets_from_timezone_labels(read):
    expected = {"CST-6": -6, "GST10": 10, " est-5 ": -5, "X+01": 1}
    expected |= dict.fromkeys(["CST", "-6", "CST-123", "CST -6", "CST-6\n", "", None])
    assert read(utc_offset_hours("text"), expected) == expected


def test_detects_blank_values(read):
    expected = dict.fromkeys([None, "", "  ", "NULL", " NULL "], True)
    expected |= dict.fromkeys(["null", "\t", " ", "NaN", "0"], False)
    assert read(is_blank("text"), expected) == expected


def test_fingerprints_have_bounded_length_and_cover_the_full_text(read):
    texts = ["", "a", "a ", "x" * 31, "x" * 32, "x" * 90_000 + "a", "x" * 90_000 + "b"]
    fingerprints = {bytes(value) for value in read(fingerprint("text"), texts).values()}
    assert len(fingerprints) == len(texts)
    assert max(map(len, fingerprints)) == 32


@pytest.mark.parametrize(
    "text", ["O'Brien", "a\\", "\\'", '"', "a\nb", "${spark.master}", "%\\_"]
)
def test_sql_literals_round_trip(spark, text):
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text
