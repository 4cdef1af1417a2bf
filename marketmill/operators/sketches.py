"""Approximate reports that shuffle fixed-size sketches instead of individual IDs or prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmill.functions.fact import (
    CUSTOMER_UNIQUE_ID,
    category,
    gmv,
    is_known_purchase,
    purchase_date,
)
from marketmill.functions.times import DAYS_PER_WEEK, week_start
from marketmill.operators.rows import filter_not_null

# 2^13 HyperLogLog registers: about 1% standard error, and nearly exact at low cardinality.
_REGISTER_BITS = 13
PRICE_PERCENTILES = (5, 25, 50, 75, 95, 99)


def approx_geographic_demand(fact: DataFrame) -> DataFrame:
    """Compute exact GMV and approximate distinct orders and customers per state and category."""
    return (
        filter_not_null(fact, "customer_state")
        .groupBy("customer_state", category())
        .agg(
            gmv().cast("double").alias("gmv_brl"),
            F.hll_sketch_estimate(_distinct_sketch("order_id")).alias("orders"),
            F.hll_sketch_estimate(_distinct_sketch(CUSTOMER_UNIQUE_ID)).alias(
                "customers"
            ),
        )
    )


def approx_active_customers(fact: DataFrame, weeks: int = 13) -> DataFrame:
    """Estimate distinct customers per category for each week and over the trailing `weeks`.

    The rolling count merges weekly sketches, so each purchase is read only once.
    """
    rolling_window = (
        Window.partitionBy("category")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween((1 - weeks) * DAYS_PER_WEEK, Window.currentRow)
    )
    return (
        fact.filter(is_known_purchase())
        .groupBy(category(), week_start(purchase_date()).alias("week_start"))
        .agg(_distinct_sketch(CUSTOMER_UNIQUE_ID).alias("buyers"))
        .withColumn("recent_buyers", F.hll_union_agg("buyers").over(rolling_window))
        .select(
            "category",
            "week_start",
            F.hll_sketch_estimate("buyers").alias("week_customers"),
            F.hll_sketch_estimate("recent_buyers").alias("quarter_customers"),
        )
    )


def approx_price_quantiles(pricing: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate price percentiles per category, with relative rank error up to `1 / accuracy`."""
    probabilities = [percentile / 100 for percentile in PRICE_PERCENTILES]
    percentile_columns = (
        F.col("prices")[index].alias(f"p{percentile:02}")
        for index, percentile in enumerate(PRICE_PERCENTILES)
    )
    return (
        pricing.groupBy("category")
        .agg(
            F.count("*").alias("item_rows"),
            F.percentile_approx("item_price_brl", probabilities, accuracy).alias(
                "prices"
            ),
        )
        .select("category", "item_rows", *percentile_columns)
    )


def _distinct_sketch(column: str) -> Column:
    return F.hll_sketch_agg(column, _REGISTER_BITS)
