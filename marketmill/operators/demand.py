"""Weekly demand series: the GMV of dated orders that were not cancelled.

Series are stored in long format: `week_start`, `weekly_gmv_brl`, and any other columns as the
series key. Each series has at most one row per calendar week, so window partitions stay small.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmill.functions.fact import category, gmv, is_demand, purchase_date
from marketmill.functions.numbers import zero_if_null, sum_money
from marketmill.functions.times import DAYS_PER_WEEK, week_start
from marketmill.operators.rows import filter_not_null

WEEK_COLUMN = "week_start"
VALUE_COLUMN = "weekly_gmv_brl"
TOP_CATEGORY_COUNT = 3
TEST_WEEKS = 12
MIN_TRAINING_WEEKS = 11


class ShortSeriesError(ValueError):
    """A series has too few weeks to be split into training and test weeks."""


def get_series_keys(series: DataFrame) -> list[str]:
    """Return the key columns that identify a series."""
    return [name for name in series.columns if name not in (WEEK_COLUMN, VALUE_COLUMN)]


def weekly_gmv(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate demand by Monday-based week and non-null `keys` (fact columns or `category`)."""
    return (
        filter_not_null(
            fact.filter(is_demand()).withColumn("category", category()), *keys
        )
        .groupBy(week_start(purchase_date()).alias(WEEK_COLUMN), *keys)
        .agg(gmv().cast("double").alias(VALUE_COLUMN))
    )


def weekly_category_gmv(fact: DataFrame) -> DataFrame:
    """Aggregate demand by week and category. Weeks without orders are omitted."""
    return weekly_gmv(fact, ["category"]).orderBy(WEEK_COLUMN, "category")


def top_categories_by_gmv(weekly: DataFrame) -> DataFrame:
    """Sum `weekly_category_gmv` by category, sorted by descending GMV."""
    return (
        weekly.groupBy("category")
        .agg(sum_money(F.col(VALUE_COLUMN)).alias("total_gmv_brl"))
        .orderBy(F.desc("total_gmv_brl"), "category")
    )


def weekly_series_filled(weekly: DataFrame) -> DataFrame:
    """Fill missing weeks with 0 between each series' first and last week.

    Each row is exploded to fill the gap that follows it, which avoids joining a calendar table.
    """
    keys = get_series_keys(weekly)
    next_week = F.lead(WEEK_COLUMN).over(Window.partitionBy(*keys).orderBy(WEEK_COLUMN))
    gap_days = zero_if_null(F.datediff(next_week, WEEK_COLUMN) - DAYS_PER_WEEK)
    return (
        weekly.withColumn(
            "offsets", F.sequence(F.lit(0), gap_days, F.lit(DAYS_PER_WEEK))
        )
        .withColumn("offset", F.explode("offsets"))
        .select(
            *keys,
            F.date_add(WEEK_COLUMN, "offset").alias(WEEK_COLUMN),
            zero_if_null(F.when(F.col("offset") == 0, F.col(VALUE_COLUMN))).alias(
                VALUE_COLUMN
            ),
        )
    )


def select_top_series(
    weekly: DataFrame, n: int = TOP_CATEGORY_COUNT
) -> tuple[DataFrame, DataFrame]:
    """Return the first `n` rows of `top_categories_by_gmv` and their gap-filled series."""
    top_categories = top_categories_by_gmv(weekly).limit(n)
    return top_categories, weekly_series_filled(
        weekly.join(top_categories, "category", "semi")
    )


def validate_series_length(series: DataFrame, test_weeks: int = TEST_WEEKS) -> None:
    """Raise `ShortSeriesError` with the series key if any series is too short for `holdout_split`."""
    min_weeks = test_weeks + MIN_TRAINING_WEEKS
    short_series = (
        series.groupBy(*get_series_keys(series))
        .count()
        .filter(F.col("count") < min_weeks)
        .first()
    )
    if short_series:
        *key, weeks = short_series
        raise ShortSeriesError(
            f"Series {key} has {weeks} weeks, but needs at least {min_weeks}"
        )


def holdout_split(
    series: DataFrame,
    test_weeks: int = TEST_WEEKS,
    on_short: Literal["skip", "fail"] = "skip",
) -> DataFrame:
    """Flag the last `test_weeks` of every gap-filled series as `is_test`."""
    if on_short == "fail":
        validate_series_length(series, test_weeks)
    elif on_short != "skip":
        raise ValueError(f"on_short must be 'skip' or 'fail', not {on_short!r}")
    series_window = Window.partitionBy(*get_series_keys(series))
    return (
        series.withColumns(
            {
                "weeks": F.count("*").over(series_window),
                "last": F.max(WEEK_COLUMN).over(series_window),
            }
        )
        .filter(F.col("weeks") >= test_weeks + MIN_TRAINING_WEEKS)
        .select(
            *series.columns,
            (F.datediff("last", WEEK_COLUMN) < test_weeks * DAYS_PER_WEEK).alias(
                "is_test"
            ),
        )
    )
