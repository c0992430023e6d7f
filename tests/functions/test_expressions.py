"""Tests for string, numeric and date column expressions."""

import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if

from tallymill.functions import dates, draws, numbers, text
from tallymill.functions.names import column, snake_case
from tallymill.plans.phones.cleaning import EXPLORE_RULES, MODEL_RULES
from tests import helpers


@pytest.fixture(scope="module")
def evaluate(table):
    """Return a helper that evaluates a column expression and maps each input value to its result."""

    def run(expression, values, data_type="string"):
        df = table(f"value {data_type}", [(value,) for value in values])
        return dict(df.select("value", expression(F.col("value"))).collect())

    return run


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_number_parses_only_finite_decimals(spark, evaluate, ansi):
    cases = {
        "1": 1.0,
        " -2.5\t": -2.5,
        "+.5": 0.5,
        "7.": 7.0,
        "1E3": 1000.0,
        "1.7e308": 1.7e308,
        "3\n": 3.0,
    }
    invalid = [
        None,
        "",
        ".",
        "1d",
        "2f",
        "0x1p3",
        "1_000",
        "1 2",
        "inf",
        "NaN",
        "1e999",
        "-1e999",
        "1\u00a0",
        "٣",
    ]
    cases |= dict.fromkeys(invalid)
    with helpers.settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(numbers.to_number, cases) == cases


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0123456789+-.eE ", max_size=6), min_size=200, max_size=200))
def test_to_number_matches_python_float(evaluate, texts):
    def expected(value):
        try:
            return float(value) if math.isfinite(float(value)) else None
        except ValueError:
            return None

    assert evaluate(numbers.to_number, texts) == {
        value: expected(value) for value in texts
    }


def test_to_integer_parses_only_64_bit_integers(evaluate):
    cases = {
        "+7": 7,
        " 2020 ": 2020,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "2020.0": None,
        "": None,
    }
    assert evaluate(numbers.to_integer, cases) == cases


@pytest.mark.parametrize(
    ("name", "cases"),
    [
        (
            "mobile_weight",
            {"174.5g": (174, 174.5), "188 g": (188, 188), "approx. 190g": (190, None)},
        ),
        (
            "ram",
            {
                "8GB": (8, 8),
                "1.5\u00a0GB": (1.5, 1.5),
                "8GB / 12GB": (None, None),
                "8gb": (None, None),
            },
        ),
        (
            "screen_size",
            {"6.1 inches": (6.1, 6.1), '6.1"': (6.1, None), "6.1 Inches": (None, None)},
        ),
        (
            "battery_capacity",
            {
                "3,600mAh": (None, 3600),
                "5000 mAh": (5000, 5000),
                "40mAh (max)": (40, None),
            },
        ),
        (
            "launched_price_usa",
            {"USD 1,099": (1099, 1099), "$799": (None, 799), "USD -5": (-5, 5)},
        ),
    ],
)
def test_explore_and_model_rules_parse_values_differently(evaluate, name, cases):
    actual = evaluate(
        lambda col: array(EXPLORE_RULES[name](col), MODEL_RULES[name](col)), cases
    )
    assert actual == {value: list(expected) for value, expected in cases.items()}


def test_first_integer(evaluate):
    cases = {
        "50MP + 12MP": 50,
        "10.8MP": 10,
        "Dual 032": 32,
        "no camera": None,
        "9" * 400: None,
        None: None,
    }
    assert evaluate(numbers.first_integer, cases) == cases


def test_replace_literals_applies_in_order_without_regex(evaluate):
    assert evaluate(
        lambda col: text.replace_literals(col, {".": "", "ab": "$1"}), ["a.b.c"]
    ) == {"a.b.c": "$1c"}


def test_extract_pattern_distinguishes_no_match_from_empty_match(evaluate):
    cases = {"x=1;x=2": "1", "x=": "", "y": None, None: None}
    assert evaluate(lambda col: text.extract_pattern(col, r"x=(\d*)"), cases) == cases


@pytest.mark.parametrize(
    ("pattern", "cases"),
    [
        ("%Ab_", {"xaBc": True, "AB": False, "a\nAB\n": True, None: None}),
        ("Менеджер a%", {"Менеджер A1": True, "менеджер a1": False}),
        ("%\\_", {"c:\\x": True, "c_": False}),
    ],
)
def test_like_is_case_insensitive_for_ascii_only(evaluate, pattern, cases):
    assert evaluate(lambda col: text.like(col, pattern), cases) == cases


def test_parse_day_accepts_only_valid_iso_dates(evaluate):
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024-02-9 ",
        "2024-02-29\n",
        " 2024-02-29",
        "0000-01-01",
        "2024",
        None,
    ]
    cases = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
    } | dict.fromkeys(invalid)
    assert evaluate(dates.parse_day, cases) == cases


@pytest.mark.parametrize(
    ("value", "data_type"),
    [
        ("2023-11-05T23:59", "string"),
        (date(2023, 11, 5), "date"),
        (datetime(2023, 11, 5, 23), "timestamp_ntz"),
    ],
)
def test_period_labels(evaluate, value, data_type):
    def format_labels(col):
        return array(
            *(
                dates.format_date(col, grain)
                for grain in ("year", "quarter", "month", "day")
            )
        )

    assert evaluate(format_labels, [value], data_type) == {
        value: ["2023", "Q4 2023", "2023-11", "2023-11-05"]
    }


def test_snake_case_and_column_name_escaping(evaluate, table):
    assert evaluate(snake_case, ["Launched Price (USA)"]) == {
        "Launched Price (USA)": "launched_price_usa"
    }
    assert table("`a.b ``c``` int", [(1,)]).select(column("a.b `c`")).first()[0] == 1


def test_bernoulli_by_key_is_unbiased_and_independent_across_seeds(spark):
    draw_a, draw_b = (
        draws.bernoulli_by_key(0.25, seed, F.col("id")) for seed in (1, 2)
    )
    counts = (
        spark.range(40_000)
        .agg(count_if(draw_a), count_if(draw_b), count_if(draw_a & draw_b))
        .first()
    )
    assert list(counts) == pytest.approx([10_000, 10_000, 2_500], abs=350)


def test_to_number_avoids_regex_backtracking_on_long_input(evaluate):
    value = "1" * 200_000 + "x"
    assert evaluate(numbers.to_number, [value]) == {value: None}
