"""Seller ratings adjusted for category effects.

    score = overall mean + seller effect + category effect + error

The effects minimise the squared errors plus a ridge penalty on all effects. Given the category
effects, each seller effect depends only on that seller's reviews. Eliminating the seller effects
leaves a linear system with one unknown per category, regardless of the number of sellers.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.checkpoints import materialize
from marketmill.functions.fact import category
from marketmill.functions.numbers import zero_if_null
from marketmill.operators.cleaning import dedupe_rows
from marketmill.operators.rows import filter_not_null

_EFFECT_TOLERANCE = 1e-10


def seller_adjusted_rating(fact: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Compute each seller's raw mean score and adjusted score (overall mean plus seller effect).

    An observation is a distinct order, seller and category. The ridge `penalty` shrinks sellers
    with few observations towards the overall mean.
    """
    if penalty <= 0:
        raise ValueError("The penalty must be positive, or the effects are not unique")
    sellers = materialize(_aggregate_seller_cells(fact)).withColumn(
        "weight", F.col("observations") + penalty
    )
    overall_mean = sellers.agg(
        zero_if_null(F.sum("scores") / F.sum("observations"))
    ).first()[0]
    sellers = sellers.withColumn(
        "excess",
        (F.col("scores") - overall_mean * F.col("observations")) / F.col("weight"),
    )
    effects = _solve_category_effects(sellers, overall_mean, penalty)
    return sellers.select(
        "seller_id",
        "observations",
        (F.col("scores") / F.col("observations")).alias("raw_score"),
        (overall_mean + F.col("excess") - _explained_by_categories(effects)).alias(
            "adjusted_score"
        ),
    )


def _aggregate_seller_cells(fact: DataFrame) -> DataFrame:
    """Aggregate to one row per seller, with per-category counts and score sums in `cells`."""
    scored = filter_not_null(fact, "seller_id", "avg_review_score")
    return (
        dedupe_rows(
            scored.select("order_id", "seller_id", category(), "avg_review_score")
        )
        .groupBy("seller_id", "category")
        .agg(F.count("*").alias("size"), F.sum("avg_review_score").alias("total"))
        .groupBy("seller_id")
        .agg(
            F.sum("size").alias("observations"),
            F.sum("total").alias("scores"),
            F.collect_list(F.struct("category", "size", "total")).alias("cells"),
        )
    )


def _explained_by_categories(effects: Mapping[str, float]) -> Column:
    """Return the part of a seller's `excess` score explained by the given category effects."""
    effect_map = F.from_json(F.lit(json.dumps(effects)), "map<string,double>")
    weighted_sum = F.aggregate(
        "cells",
        F.lit(0.0),
        lambda acc, cell: acc + cell["size"] * effect_map[cell["category"]],
    )
    return weighted_sum / F.col("weight")


def _solve_category_effects(
    sellers: DataFrame, overall_mean: float, penalty: float
) -> dict[str, float]:
    """Solve the reduced system matrix-free, with one pass over the sellers per iteration."""
    cell_size = F.col("size")
    equations = sorted(
        sellers.select("weight", "excess", F.inline("cells"))
        .groupBy("category")
        .agg(
            F.sum(F.col("total") - cell_size * (overall_mean + F.col("excess"))).alias(
                "target"
            ),
            (penalty + F.sum(cell_size * (1 - cell_size / F.col("weight")))).alias(
                "diagonal"
            ),
        )
        .collect()
    )
    categories = [row.category for row in equations]

    def matvec(effects: np.ndarray) -> np.ndarray:
        category_contribution = _explained_by_categories(dict(zip(categories, effects)))
        category_sums = (
            sellers.select(category_contribution.alias("owed"), "cells")
            .select("owed", F.inline("cells"))
            .groupBy("category")
            .agg(penalty + F.sum(cell_size), F.sum(cell_size * F.col("owed")))
        )
        _, category_weights, coupling_terms = zip(*sorted(category_sums.collect()))
        return np.array(category_weights) * effects - np.array(coupling_terms)

    solution = _solve_conjugate_gradient(
        matvec,
        np.array([row.target for row in equations]),
        np.array([row.diagonal for row in equations]),
    )
    return dict(zip(categories, solution))


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve the positive definite system `matvec(x) = rhs`.

    Uses conjugate gradients (Hestenes and Stiefel, 1952) with a Jacobi preconditioner.
    """
    solution, residual = np.zeros_like(rhs), rhs
    scaled_residual = direction = residual / diagonal
    while np.any(np.abs(scaled_residual) > _EFFECT_TOLERANCE):
        product = matvec(direction)
        rho = residual @ scaled_residual
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        scaled_residual = residual / diagonal
        direction = scaled_residual + residual @ scaled_residual / rho * direction
    return solution
