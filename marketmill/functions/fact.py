"""Shared business definitions, as column expressions over the order fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CUSTOMER_UNIQUE_ID = "customer_unique_id"
UNKNOWN_CATEGORY = "unknown"
CANCELED_STATUS = "canceled"
FACT_ROWS = "fact_rows"


def category() -> Column:
    """Return the English category, or `unknown` for unmatched products and orders without items."""
    return F.coalesce("product_category_name_english", F.lit(UNKNOWN_CATEGORY)).alias(
        "category"
    )


def purchase_date() -> Column:
    """Return the purchase timestamp as a date."""
    return F.col("order_purchase_timestamp").cast("date").alias("purchase_date")


def gmv() -> Column:
    """Sum gross merchandise value (price plus freight) exactly; null if there are no values."""
    return F.sum("item_gmv_brl")


def row_weight(fact: DataFrame) -> Column:
    """Return the number of fact rows each row represents: `FACT_ROWS` if pre-aggregated, else 1."""
    return F.col(FACT_ROWS) if FACT_ROWS in fact.columns else F.lit(1)


def is_dated() -> Column:
    """Return whether the row has a valid purchase timestamp."""
    return F.col("order_purchase_timestamp").isNotNull()


def is_known_purchase() -> Column:
    """Return whether the row has the customer ID and purchase time that customer analytics need."""
    return F.col(CUSTOMER_UNIQUE_ID).isNotNull() & is_dated()


def is_canceled() -> Column:
    """Return whether the status is exactly `canceled`; null if the status is null."""
    return F.col("order_status") == CANCELED_STATUS


def is_demand() -> Column:
    """Return whether the row has a purchase timestamp and a non-null, non-canceled status."""
    return is_dated() & ~is_canceled()
