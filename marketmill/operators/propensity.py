"""Propensity models for buyer churn and low review scores.

Both models use out-of-time validation: they train on historical data only and score the latest
period, returning the actual label alongside each prediction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.checkpoints import materialize
from marketmill.functions.fact import (
    CUSTOMER_UNIQUE_ID,
    category,
    gmv,
    is_known_purchase,
    purchase_date,
)
from marketmill.functions.numbers import zero_if_null
from marketmill.functions.times import calendar_days_between
from marketmill.operators.churn import CHURN_DAYS
from marketmill.operators.delivery import days_late
from marketmill.operators.joins import join_aggregate
from marketmill.operators.learning import fit_logistic_regression
from marketmill.operators.rows import filter_not_null

LOW_SCORE = 2
# Smoothing prior: a seller's or category's observed rate gets 50% weight at this many orders.
_TARGET_ENCODING_PRIOR_ORDERS = 20
_TARGET_ENCODING_FOLDS = 5


def churn_propensity(fact: DataFrame, horizon_days: int = CHURN_DAYS) -> DataFrame:
    """Predict the probability that each buyer known at the cutoff makes no later purchase.

    The cutoff is `horizon_days` before the latest purchase date. The model trains on a snapshot
    taken one period earlier, whose labels were fully observed at the cutoff.
    """
    daily_spend = materialize(
        fact.filter(is_known_purchase())
        .groupBy(CUSTOMER_UNIQUE_ID, purchase_date())
        .agg(gmv().alias("spend"))
    )
    as_of_date = daily_spend.agg(F.max("purchase_date")).first()[0]
    daily_spend = daily_spend.withColumn(
        "age", calendar_days_between(F.col("purchase_date"), F.lit(as_of_date))
    )
    features = [
        F.log1p("idle_days"),
        F.col("idle_days") / 365,
        F.log("visits"),
        F.log1p("active_days"),
        _log_amount(F.col("spend") / F.col("visits")),
    ]
    training = _build_buyer_snapshot(
        daily_spend.filter(F.col("age") >= horizon_days), 2 * horizon_days
    )
    probability = fit_logistic_regression(training, features, F.col("churned"))
    return _build_buyer_snapshot(daily_spend, horizon_days).select(
        CUSTOMER_UNIQUE_ID,
        "idle_days",
        "churned",
        probability.alias("churn_probability"),
    )


def low_review_risk(fact: DataFrame, test_days: int = 180) -> DataFrame:
    """Predict the low-score probability for delivered, reviewed orders in the last `test_days`.

    The model trains on earlier orders. Its features are delivery time, lateness, price, freight
    and the target encodings of seller and category.
    """
    parcels = materialize(_get_reviewed_parcels(fact))
    order_dates = parcels.groupBy("order_id").agg(F.min("purchase_date").alias("day"))
    as_of_date = order_dates.agg(F.max("day")).first()[0]
    is_training = (
        calendar_days_between(F.col("purchase_date"), F.lit(as_of_date)) >= test_days
    )
    parcels, encoded_columns = _with_target_encodings(
        parcels.withColumn("is_training", is_training)
    )
    order_level_columns = ("is_training", "is_low", "delivery_days", "days_late")
    orders = materialize(
        parcels.groupBy("order_id").agg(
            *(F.max(name).alias(name) for name in order_level_columns),
            *(F.sum(name).alias(name) for name in ("price", "freight")),
            *(F.avg(name).cast("double").alias(name) for name in encoded_columns),
        )
    )

    lateness = F.greatest("days_late", F.lit(0))
    features = [
        _log_amount(F.col("delivery_days")),
        F.least(F.greatest("delivery_days", F.lit(0)), F.lit(60)) / 30,
        F.signum(lateness),
        F.log1p(lateness),
        _log_amount(F.col("price")),
        _log_amount(F.col("freight")),
        *map(F.col, encoded_columns),
    ]
    risk = fit_logistic_regression(
        orders.filter("is_training"), features, F.col("is_low")
    )
    return orders.filter(~F.col("is_training")).select(
        "order_id", "delivery_days", "is_low", risk.alias("risk")
    )


def _log_amount(amount: Column) -> Column:
    return F.log1p(F.greatest(amount.cast("double"), F.lit(0)))


def _build_buyer_snapshot(daily_spend: DataFrame, cutoff_age: int) -> DataFrame:
    """Build buyer features as of `cutoff_age` days ago; `churned` means no later input row."""
    is_historical = F.col("age") >= cutoff_age
    age_at_cutoff = F.when(is_historical, F.col("age") - cutoff_age)
    return (
        daily_spend.groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            F.min(age_at_cutoff).alias("idle_days"),
            (F.max(age_at_cutoff) - F.min(age_at_cutoff)).alias("active_days"),
            F.count(age_at_cutoff).alias("visits"),
            F.sum(F.when(is_historical, F.col("spend"))).cast("double").alias("spend"),
            F.every(is_historical).alias("churned"),
        )
        .filter(F.col("visits") > 0)
    )


def _get_reviewed_parcels(fact: DataFrame) -> DataFrame:
    """Aggregate delivered, scored orders to one row per order, seller and category."""
    return (
        filter_not_null(fact, "delivery_days", "avg_review_score")
        .groupBy("order_id", "seller_id", category())
        .agg(
            F.min(purchase_date()).alias("purchase_date"),
            F.max("delivery_days").alias("delivery_days"),
            F.max(days_late()).alias("days_late"),
            F.sum("item_price_brl").alias("price"),
            F.sum("freight_value_brl").alias("freight"),
            (F.max("avg_review_score") <= LOW_SCORE).alias("is_low"),
        )
    )


def _with_target_encodings(parcels: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add the smoothed rates of low and non-low reviews for each parcel's seller and category.

    Rates come from training rows only, and both are zero when there are none. Orders are hashed
    into folds and encoded out-of-fold to prevent target leakage. Rates are stored as decimals so
    that their per-order mean does not depend on row order.
    """
    fold = F.pmod(F.hash("order_id"), F.lit(_TARGET_ENCODING_FOLDS))
    training = parcels.filter("is_training").withColumn("fold", fold)

    def compute_out_of_fold_rates(outcome: Column) -> Column:
        masks = (
            F.col("fold") != held_out for held_out in range(_TARGET_ENCODING_FOLDS)
        )
        rates = (
            F.count_if(mask & outcome)
            / (F.count_if(mask) + _TARGET_ENCODING_PRIOR_ORDERS)
            for mask in masks
        )
        return F.array(*rates).cast("array<decimal(7,6)>")

    outcome_rates = {
        "low": compute_out_of_fold_rates(F.col("is_low")),
        "fine": compute_out_of_fold_rates(~F.col("is_low")),
    }
    encoded_columns = []
    for key in ("seller_id", "category"):
        encodings = training.groupBy(key).agg(
            *(
                fold_rates.alias(f"{key}_{outcome}")
                for outcome, fold_rates in outcome_rates.items()
            )
        )
        parcels = join_aggregate(parcels, encodings, key)
        encoded_columns += encodings.columns[1:]
    return (
        parcels.withColumns(
            {name: zero_if_null(F.get(name, fold)) for name in encoded_columns}
        ),
        encoded_columns,
    )
