"""Tests for date/time, rounding and regression column expressions."""

import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from marketmill.functions import numbers, regression, times
from tests.made_up import INVALID_TIMESTAMPS


def evaluate(spark, expression, schema, *rows):
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_timestamp_accepts_only_valid_values_in_exact_format(
    spark, settings, ansi
):
    inputs = [
        *INVALID_TIMESTAMPS,
        "0000-01-01 00:00:00",
        "",
        None,
        "2024-02-29 23:59:59",
    ]
    with settings({"spark.sql.ansi.enabled": ansi}):
        *invalid, valid = evaluate(
            spark, times.parse_timestamp(F.col("t")), "t string", *zip(inputs)
        )
    assert set(invalid) == {None}
    assert valid == datetime(2024, 2, 29, 23, 59, 59)


def test_elapsed_days_ignores_session_timezone_dst_gap(spark):
    elapsed = times.elapsed_days(
        times.parse_timestamp(F.col("a")), times.parse_timestamp(F.col("b"))
    )
    pair = ("2023-09-03 00:30:00", "2023-09-03 12:30:00")
    assert evaluate(spark, elapsed, "a string, b string", pair, pair[::-1]) == [
        0.5,
        -0.5,
    ]


def test_week_starts_on_monday(spark):
    days = [date(2023, 1, 1), date(2023, 1, 2)]
    starts = evaluate(spark, times.week_start(F.col("day")), "day date", *zip(days))
    assert starts == [date(2022, 12, 26), date(2023, 1, 2)]


def test_rounded_percent_is_exact_and_rounds_half_away_from_zero(spark):
    rng = random.Random(3)
    pairs = [
        (rng.randint(-4000, 4000), rng.choice([-800, 160, 800, 777]))
        for _ in range(2000)
    ]
    pairs += [(10**14 - 1, 2 * 10**18), (10**14, 2 * 10**18)]

    def reference_percent(part, total):
        basis_points = Fraction(10_000 * part, total)
        return (
            math.copysign(math.floor(abs(basis_points) + Fraction(1, 2)), basis_points)
            / 100
        )

    amounts = [
        (Decimal(part) / 100, Decimal(total) / 100) for part, total in [*pairs, (1, 0)]
    ]
    percent = numbers.rounded_percent(F.col("a"), F.col("b"))
    actual = evaluate(spark, percent, "a decimal(28,2), b decimal(28,2)", *amounts)
    assert actual == [*(reference_percent(*pair) for pair in pairs), None]


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_rounded_mean_rounds_half_up_regardless_of_partitioning(spark, partitions):
    scores = [13 / 3] * 33 + [4.0] * 7
    df = spark.createDataFrame(zip(scores), "score double").repartition(partitions)
    assert df.agg(numbers.rounded_mean(F.col("score"))).first()[0] == 4.28


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([], (0, None, None, None)),
        ([(1.0, 2.0)], (1, None, None, None)),
        ([(0.1, float(y)) for y in range(30)], (30, None, None, None)),
        ([(float(x), 0.1) for x in range(30)], (30, 0.0, 0.1, None)),
        ([(float(x), 7.0 - 2 * x) for x in range(30)], (30, -2.0, 7.0, 1.0)),
    ],
)
def test_trend_line_on_degenerate_input(spark, points, expected):
    df = spark.createDataFrame(points, "x double, y double")
    assert tuple(df.agg(*regression.fit_trend_line("x", "y")).first()) == pytest.approx(
        expected
    )
