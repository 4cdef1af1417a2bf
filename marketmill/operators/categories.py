"""Category analytics: GMV growth drivers, payment mix and cross-sell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmill.checkpoints import materialize
from marketmill.functions.fact import (
    CUSTOMER_UNIQUE_ID,
    UNKNOWN_CATEGORY,
    category,
    is_dated,
    is_known_purchase,
    purchase_date,
)
from marketmill.functions.numbers import MONEY_TYPE, zero_if_null, pro_rata, ratio
from marketmill.functions.times import month_label, month_start
from marketmill.operators.joins import join_aggregate
from marketmill.operators.rows import filter_not_null

_PAIR_COLUMNS = ["category", "other_category"]


def category_growth_drivers(fact: DataFrame) -> DataFrame:
    """Decompose each category's month-over-month GMV change into five effects.

    A product sold in both calendar months has a price and a freight effect, each weighted by the
    current month's units; the rest of its change is volume. Other products count as gained or lost.
    """
    month = F.col("month")
    monthly_sales = (
        filter_not_null(fact.filter(is_dated()), "item_gmv_brl")
        .groupBy(month_start(purchase_date()).alias("month"), category(), "product_id")
        .agg(
            F.struct(
                F.count("*").alias("units"),
                F.sum("item_price_brl").alias("price"),
                F.sum("freight_value_brl").alias("freight"),
                F.sum("item_gmv_brl").alias("gmv"),
            ).alias("sold")
        )
    )
    month_over_month = (
        monthly_sales.withColumn("age", F.explode(F.lit([0, 1])))
        .groupBy(
            F.add_months(month, F.col("age")).alias("month"), "category", "product_id"
        )
        .agg(
            F.max(F.when(F.col("age") == 0, F.col("sold"))).alias("later"),
            F.max(F.when(F.col("age") == 1, F.col("sold"))).alias("earlier"),
        )
    )
    current = F.col("later")
    previous = F.col("earlier")
    price_effect, freight_effect = (
        current[field] - pro_rata(previous[field], current["units"], previous["units"])
        for field in ("price", "freight")
    )
    effects = {
        "change_brl": zero_if_null(current["gmv"]) - zero_if_null(previous["gmv"]),
        "price_brl": price_effect,
        "freight_brl": freight_effect,
        "volume_brl": current["gmv"] - previous["gmv"] - price_effect - freight_effect,
        "gained_brl": F.when(previous.isNull(), current["gmv"]),
        "lost_brl": F.when(current.isNull(), -previous["gmv"]),
    }
    all_months = Window.partitionBy()
    is_comparable = (month > F.min(month).over(all_months)) & (
        month < F.max(month).over(all_months)
    )
    return (
        month_over_month.groupBy("month", "category")
        .agg(
            *(
                zero_if_null(F.sum(value)).cast(MONEY_TYPE).alias(name)
                for name, value in effects.items()
            )
        )
        .withColumn("is_compared", is_comparable)
        .filter("is_compared")
        .select(month_label(month).alias("order_month"), "category", *effects)
    )


def category_payment_mix(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate order count, amount paid and instalment amount by category and payment type.

    Each staged payment is allocated pro rata to its order's enriched items with positive GMV, so it
    is counted exactly once. If there are no such items, it is assigned to the unknown category.
    """
    gmv = F.col("item_gmv_brl")
    category_shares = (
        filter_not_null(items, "order_id")
        .filter(gmv > 0)
        .groupBy("order_id", category())
        .agg(F.sum(gmv).alias("item_gmv_brl"))
        .withColumn(
            "share", ratio(gmv, F.sum(gmv).over(Window.partitionBy("order_id")))
        )
    )
    payment_value = F.col("payment_value")
    amounts = {
        "paid_brl": payment_value,
        "installment_paid_brl": F.when(
            F.col("payment_installments") > 1, payment_value
        ).otherwise(0),
    }
    payment_totals = (
        filter_not_null(payments, "payment_value")
        .groupBy("order_id", "payment_type")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
    )
    return (
        join_aggregate(payment_totals, category_shares, "order_id")
        .fillna({"category": UNKNOWN_CATEGORY, "share": 1.0})
        .groupBy("category", "payment_type")
        .agg(
            F.count("order_id").alias("orders"),
            *(F.sum(F.col(name) * F.col("share")).alias(name) for name in amounts),
        )
    )


def category_cross_sell(fact: DataFrame) -> DataFrame:
    """Compute lift and shared buyer counts (total, same-order, later) per ordered category pair.

    Pairs are built from the distinct categories of each customer or order, so their number is
    bounded by the number of categories, regardless of purchase volume.
    """
    day = F.col("purchase_date")
    purchases = materialize(
        filter_not_null(fact.filter(is_known_purchase()), "order_id", "product_id")
        .select(CUSTOMER_UNIQUE_ID, "order_id", category(), purchase_date())
        .distinct()
    )
    first_date = F.min(day).alias("first")
    last_date = F.max(day).alias("last")
    date_ranges = purchases.groupBy(CUSTOMER_UNIQUE_ID, "category").agg(
        first_date, last_date
    )
    pair_counts = (
        _build_pairs(
            date_ranges, [CUSTOMER_UNIQUE_ID], F.struct("category", "first", "last")
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            F.count("*").alias("both_buyers"),
            F.count_if(F.col("other.last") > F.col("one.first")).alias("later_buyers"),
        )
    )
    is_cross_category = F.col("category") != F.col("other_category")
    same_order_counts = (
        _build_pairs(purchases, [CUSTOMER_UNIQUE_ID, "order_id"], F.struct("category"))
        .filter(is_cross_category)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count_distinct(CUSTOMER_UNIQUE_ID).alias("same_order_buyers"))
    )
    # A category's self-pair has the most buyers, so the max is that category's total buyer count.
    buyers, other_buyers = (
        F.max("both_buyers").over(Window.partitionBy(column))
        for column in _PAIR_COLUMNS
    )
    total_buyers = purchases.agg(F.count_distinct(CUSTOMER_UNIQUE_ID)).scalar()
    return (
        pair_counts.withColumns({"buyers": buyers, "other_buyers": other_buyers})
        .filter(is_cross_category)
        .join(same_order_counts, _PAIR_COLUMNS, "left")
        .select(
            *_PAIR_COLUMNS,
            "buyers",
            "both_buyers",
            zero_if_null(F.col("same_order_buyers")).alias("same_order_buyers"),
            "later_buyers",
            (
                F.col("both_buyers")
                / F.col("buyers")
                * total_buyers
                / F.col("other_buyers")
            ).alias("lift"),
        )
    )


def _build_pairs(
    df: DataFrame, group_columns: list[str], category_struct: Column
) -> DataFrame:
    return (
        df.groupBy(*group_columns)
        .agg(F.collect_set(category_struct).alias("members"))
        .withColumn("one", F.explode("members"))
        .withColumn("other", F.explode("members"))
        .withColumns(
            {
                "category": F.col("one.category"),
                "other_category": F.col("other.category"),
            }
        )
    )
