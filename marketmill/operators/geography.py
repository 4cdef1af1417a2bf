"""Demand by location. Place names are not normalised, so each spelling is a separate group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmill.functions.fact import CUSTOMER_UNIQUE_ID, category, gmv
from marketmill.functions.numbers import zero_if_null, percent, sum_money
from marketmill.operators.ranking import top_k
from marketmill.operators.rows import filter_not_null


def geographic_category_demand(fact: DataFrame, min_orders: int = 10) -> DataFrame:
    """Return orders and GMV per state, city and category with at least `min_orders`, sorted by GMV."""
    group_keys = ("customer_state", "customer_city", "category")
    return (
        filter_not_null(fact, "customer_state")
        .withColumn("category", category())
        .groupBy(*group_keys)
        .agg(
            F.count_distinct("order_id").alias("orders"),
            gmv().cast("double").alias("gmv_brl"),
        )
        .filter(F.col("orders") >= min_orders)
        .orderBy(F.desc("gmv_brl"), *group_keys)
    )


def top_states_by_gmv(demand: DataFrame, n: int = 12) -> DataFrame:
    """Return the top `n` states in `geographic_category_demand`, which excludes low-volume groups."""
    states = demand.groupBy("customer_state").agg(
        sum_money(F.col("gmv_brl")).alias("gmv_brl")
    )
    return top_k(states, n, "gmv_brl", "customer_state")


def state_demand_share(fact: DataFrame) -> DataFrame:
    """Compute each state's GMV, GMV share, distinct orders and buyers, and top category.

    Each fact row is exploded into order, buyer and category entries. Grouping these by state and
    value yields all metrics in one pass; the share uses a global window over one row per state.
    """
    entries = F.array(
        _dimension_entry("order", F.col("order_id"), F.lit(None)),
        _dimension_entry("buyer", F.col(CUSTOMER_UNIQUE_ID), F.lit(None)),
        _dimension_entry("category", category(), zero_if_null(F.col("item_gmv_brl"))),
    )
    kind, amount = F.col("kind"), F.col("amount")
    return (
        filter_not_null(fact.select("customer_state", F.inline(entries)), "name")
        .groupBy("customer_state", "kind", "name")
        .agg(F.sum(amount).alias("amount"))
        .groupBy(
            "customer_state",
            F.when(kind == "category", F.col("name")).alias("category"),
        )
        .agg(
            F.sum(amount).alias("amount"),
            F.count_if(kind == "order").alias("orders"),
            F.count_if(kind == "buyer").alias("customers"),
        )
        .groupBy("customer_state")
        .agg(
            F.sum(amount).alias("amount"),
            F.sum("orders").alias("orders"),
            F.sum("customers").alias("customers"),
            F.min(F.when(amount.isNotNull(), F.struct(-amount, "category"))).alias(
                "leader"
            ),
        )
        .select(
            "customer_state",
            amount.cast("double").alias("gmv_brl"),
            percent(amount, F.sum(amount).over(Window.partitionBy())).alias(
                "share_pct"
            ),
            "orders",
            "customers",
            F.col("leader.category").alias("top_category"),
        )
    )


def _dimension_entry(kind: str, name: Column, amount: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"), name.alias("name"), amount.alias("amount")
    )
