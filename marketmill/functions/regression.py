"""Least-squares aggregates that return null on degenerate input instead of errors or noise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnMatrix = Sequence[Sequence[Column]]


def is_non_constant(column: Column | str) -> Column:
    """Return whether a column has at least two distinct values.

    Uses min and max because variance merged across partitions can be nonzero for a constant column.
    """
    return F.min(column) < F.max(column)


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null unless both columns vary."""
    denominator = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    clamped = F.greatest(
        F.lit(-1.0), F.least(F.lit(1.0), F.regr_sxy(y, x) / denominator)
    )
    return F.when(is_non_constant(x) & is_non_constant(y), clamped)


def fit_trend_line(x: str, y: str) -> list[Column]:
    """Return `n`, `slope`, `intercept` and `r2` aggregates for a linear fit of `y` on `x`."""
    return [
        F.regr_count(y, x).alias("n"),
        F.when(is_non_constant(x), F.regr_slope(y, x)).alias("slope"),
        F.when(is_non_constant(x), F.regr_intercept(y, x)).alias("intercept"),
        F.pow(correlation(x, y), 2).alias("r2"),
    ]


def determinant(matrix: ColumnMatrix) -> Column:
    """Return the determinant of a 3 x 3 matrix of columns."""
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
