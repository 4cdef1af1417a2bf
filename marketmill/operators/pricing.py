"""How price, freight and delivery time relate to review scores, over all scored items."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.functions.fact import category
from marketmill.functions.numbers import integer_divide
from marketmill.functions.regression import (
    correlation,
    determinant,
    fit_trend_line,
    is_non_constant,
)
from marketmill.operators.ranking import with_cumulative_counts
from marketmill.operators.rows import filter_not_null
from marketmill.operators.sampling import uniform_sample

PRICE_COLUMN = "item_price_brl"
SCORE_COLUMN = "avg_review_score"

_PREDICTORS = {
    "price": PRICE_COLUMN,
    "freight": "freight_value_brl",
    "delivery": "delivery_days",
}
# Predictors are collinear if their correlation matrix determinant is zero within rounding error.
_COLLINEARITY_THRESHOLD = 1e-12


def pricing_distribution_by_category(fact: DataFrame) -> DataFrame:
    """Select category, price and order score for priced, scored items. Duplicates are kept."""
    return filter_not_null(fact, PRICE_COLUMN, SCORE_COLUMN).select(
        category(), F.col(PRICE_COLUMN).cast("double"), SCORE_COLUMN
    )


def price_review_correlation(pricing: DataFrame) -> DataFrame:
    """Return the item count and the Pearson correlation of price and score, to four decimals."""
    return pricing.agg(
        F.count("*").alias("n"),
        F.round(correlation(PRICE_COLUMN, SCORE_COLUMN), 4).alias("correlation"),
    )


def price_review_trend(pricing: DataFrame) -> DataFrame:
    """Fit a least-squares regression line of score on price."""
    return pricing.agg(*fit_trend_line(PRICE_COLUMN, SCORE_COLUMN))


def price_review_sample(
    pricing: DataFrame, size: int = 15_000, seed: int = 42
) -> DataFrame:
    """Return a deterministic uniform sample that is small enough to plot."""
    return uniform_sample(pricing, size, seed)


def price_decile_ratings(pricing: DataFrame, num_bands: int = 10) -> DataFrame:
    """Bucket each category's items into price bands of about equal size and average their scores.

    Equal prices share a band, so bands can be uneven or absent.
    """
    price_histogram = pricing.groupBy("category", PRICE_COLUMN).agg(
        F.count("*").alias("count"), F.sum(SCORE_COLUMN).alias("scores")
    )
    band = 1 + integer_divide(num_bands * F.col("rows_below"), F.col("group_rows"))
    return (
        with_cumulative_counts(price_histogram, ["category"], PRICE_COLUMN)
        .groupBy("category", band.alias("price_band"))
        .agg(
            F.sum("count").alias("item_rows"),
            F.min(PRICE_COLUMN).alias("min_price_brl"),
            F.max(PRICE_COLUMN).alias("max_price_brl"),
            (F.sum("scores") / F.sum("count")).alias(SCORE_COLUMN),
        )
    )


def review_score_drivers(fact: DataFrame, min_rows: int = 50) -> DataFrame:
    """Fit a least-squares regression of score on price, freight and delivery days per category.

    A single aggregation computes means and covariances; Cramer's rule then solves each category's
    normal equations. Coefficients and `r2` are null where the solution is not unique.
    """
    predictors = list(_PREDICTORS)
    moments = _compute_moments(fact, {**_PREDICTORS, "score": SCORE_COLUMN}).filter(
        F.col("n") >= min_rows
    )

    def build_covariance_matrix(
        replaced_predictor: str | None = None,
    ) -> list[list[Column]]:
        columns = [
            "score" if name == replaced_predictor else name for name in predictors
        ]
        return [[_covariance(row, column) for column in columns] for row in predictors]

    price_variance, freight_variance, delivery_variance = (
        _covariance(n, n) for n in predictors
    )
    tolerance = (
        _COLLINEARITY_THRESHOLD * price_variance * freight_variance * delivery_variance
    )
    all_non_constant = F.least(*(f"{name}_varies" for name in predictors))
    det = determinant(build_covariance_matrix())
    fitted = moments.withColumn(
        "system", F.when(all_non_constant & (det > tolerance), det)
    ).withColumns(
        {
            f"{name}_slope": determinant(build_covariance_matrix(name))
            / F.col("system")
            for name in predictors
        }
    )
    slopes = {name: F.col(f"{name}_slope") for name in predictors}
    mean_contribution = sum(
        slope * F.col(f"{name}_mean") for name, slope in slopes.items()
    )
    explained_variance = sum(
        slope * _covariance(name, "score") for name, slope in slopes.items()
    )
    return fitted.select(
        "category",
        "n",
        (F.col("score_mean") - mean_contribution).alias("intercept"),
        *slopes.values(),
        F.when(
            F.col("score_varies"), explained_variance / _covariance("score", "score")
        ).alias("r2"),
    )


def _compute_moments(fact: DataFrame, variables: dict[str, str]) -> DataFrame:
    numeric_columns = (
        F.col(source).cast("double").alias(name) for name, source in variables.items()
    )
    observations = filter_not_null(fact, *variables.values()).select(
        category(), *numeric_columns
    )
    pairs = combinations_with_replacement(sorted(variables), 2)
    return observations.groupBy("category").agg(
        F.count("*").alias("n"),
        *(F.avg(name).alias(f"{name}_mean") for name in variables),
        *(is_non_constant(name).alias(f"{name}_varies") for name in variables),
        *(F.covar_pop(x, y).alias(f"{x}_by_{y}") for x, y in pairs),
    )


def _covariance(x: str, y: str) -> Column:
    return F.col("_by_".join(sorted([x, y])))
