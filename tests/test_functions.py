"""Test column functions against their Python and NumPy equivalents."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from tests.support import collect_rows, parse_utc
from tremorgrid.functions import numbers, special, text, times


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column expression on a list of values, exposed as column ``v``."""

    def evaluate_column(column, values: list) -> list:
        return [
            result
            for (result,) in collect_rows(
                spark.createDataFrame(pa.table({"v": values})).select(column)
            )
        ]

    return evaluate_column


def test_round_half_even_matches_numpy(evaluate):
    values = [n / 1000 for n in range(-50, 3000, 5)]
    assert (
        evaluate(numbers.round_half_even("v"), values) == np.round(values, 2).tolist()
    )
    assert evaluate(numbers.round_half_even("v", 0), [0.5, 1.5, 2.5, None]) == [
        0,
        2,
        2,
        None,
    ]


def test_round_near_half_even_ignores_floating_point_error(evaluate):
    values = [5.025 + 1e-12, 5.025 - 1e-12, 5.035 - 1e-12, 5.025 + 1e-8]
    assert evaluate(numbers.round_near_half_even("v"), values) == [
        5.02,
        5.02,
        5.04,
        5.03,
    ]


def test_format_one_decimal_matches_python_for_all_scores(evaluate):
    scores = [n / 100 for n in range(-100, 1001)]
    assert evaluate(numbers.format_one_decimal("v"), scores) == [
        f"{score:.1f}" for score in scores
    ]


def test_parse_number_accepts_only_finite_decimal_numbers(evaluate):
    valid = {"4.6": 4.6, "+.5": 0.5, "-3.": -3.0, "45E-1": 4.5}
    invalid = ["4,6", "NaN", "inf", "1e999", "4d", "0x10", "", "-", " 4", "4\n", None]
    assert evaluate(numbers.parse_number("v"), [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]
    assert evaluate(
        numbers.parse_number("v", numbers.JSON_NUMBER_PATTERN),
        ["\t4.6 ", "-0.5", "4 6"],
    ) == [4.6, -0.5, None]


def test_parse_utc_accepts_only_valid_timestamps(evaluate):
    valid = [
        "2024-02-29 23:59:59",
        "2024-02-29T23:59:59",
        "2024-02-29T23:59:59.9999999",
    ]
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "2024-01-01",
        "2024-1-1 0:0:0",
        "nan",
    ]
    parsed = evaluate(times.parse_utc("v", allow_fraction=True), valid + invalid)
    assert parsed == [parse_utc(valid[0])] * len(valid) + [None] * len(invalid)


def test_timestamps_are_floored_before_and_after_epoch(evaluate):
    timestamps = evaluate(times.from_epoch_millis("v"), [1999.0, -1.0, 1e300])
    assert timestamps == [
        parse_utc("1970-01-01 00:00:01"),
        parse_utc("1969-12-31 23:59:59"),
        None,
    ]
    days = evaluate(
        times.utc_day("v"),
        [parse_utc("1969-12-31 23:59:59.5"), parse_utc("1999-12-31 23:00")],
    )
    assert days == [date(1969, 12, 31), date(1999, 12, 31)]


def test_normalize_name_trims_strips_accents_and_lowercases(evaluate):
    assert evaluate(
        text.normalize_name("v"),
        ["\xa0İZMİR\t", "Şanlıurfa\u3000", "K. Maraş", "Hakkâri"],
    ) == [
        "izmir",
        "sanliurfa",
        "k. maras",
        "hakkâri",
    ]


def test_json_must_be_one_complete_value(evaluate):
    bodies = [" [1]\n", "[1] x", "[1]]", "[1],[2]", "[1", "[1,]", "[NaN]", "1", ""]
    assert (
        evaluate(text.parse_json_strict("v", "array<double>"), bodies)
        == [[1.0]] + [None] * 8
    )


def test_gamma_functions(evaluate):
    values = [1e-4, 0.5, 1.0, 3.7, 42.0, 1e7]
    log_gamma = evaluate(expr(special.log_gamma_sql("v")), values)
    assert log_gamma == pytest.approx(
        [math.lgamma(value) for value in values], rel=1e-12, abs=1e-12
    )
    log_minus_digamma = evaluate(
        expr(special.log_minus_digamma_sql("v")), [1.0, 0.5, 1e5]
    )
    assert log_minus_digamma == pytest.approx(
        [np.euler_gamma, np.euler_gamma + math.log(2), 1 / 2e5 + 1 / 12e10], rel=1e-12
    )


def test_root_finding(evaluate):
    root = expr(special.positive_root_sql("r", "v - r * r", "1e-6", "1e6"))
    assert evaluate(root, [2.0, 1e-8]) == pytest.approx([math.sqrt(2), 1e-4], rel=1e-13)
