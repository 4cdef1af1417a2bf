"""Helpers for using MLlib with column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from operator import mul

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.checkpoints import materialize

_PRIOR_PRECISION = 1.0
_WEIGHT_DECIMALS = 6


def assemble_features(features: Sequence[Column]) -> Column:
    """Assemble numeric columns into an MLlib `features` vector."""
    values = F.array(*(feature.cast("double") for feature in features))
    return array_to_vector(values).alias("features")


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the predicted probability as a column expression.

    Features must be non-null and should be roughly unit scale. Fitting takes a few Newton steps,
    each one pass over the examples. Unless both classes are present, the prediction is the
    smoothed base rate. Weights are rounded because task order affects their last digits.
    """
    training = materialize(
        examples.select(assemble_features(features), label.cast("int").alias("label"))
    )
    count, positives = training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if positives in (0, count):
        return F.lit((positives + 1) / (count + 2))
    # Divide by the labels' Fisher information so the penalty acts as a prior that more data outweighs.
    fisher_information = positives * (count - positives) / count
    reg_param = _PRIOR_PRECISION / fisher_information
    model = GeneralizedLinearRegression(family="binomial", regParam=reg_param).fit(
        training
    )
    weights = (round(float(weight), _WEIGHT_DECIMALS) for weight in model.coefficients)
    log_odds = sum(
        map(mul, features, weights), round(model.intercept, _WEIGHT_DECIMALS)
    )
    return 1 / (1 + F.exp(-log_odds))
