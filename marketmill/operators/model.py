"""The dimensional model: products, items, per-order totals and the denormalized order fact.

Inputs are staged tables. Conflicting rows with the same key cause join fan-out; the model does
not resolve these conflicts, and `quality.feed_integrity_audit` reports where they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.functions.fact import CUSTOMER_UNIQUE_ID, UNKNOWN_CATEGORY
from marketmill.functions.numbers import DEFAULT_USD_RATE, MONEY_TYPE, to_usd
from marketmill.functions.times import elapsed_days
from marketmill.operators.joins import (
    find_childless_keys,
    left_join_children,
    join_aggregate,
)
from marketmill.sources.feeds import ORDERS, PRODUCT_MEASURES

CATEGORY_NAMES = ("product_category_name_english", "product_category_name_portuguese")
BUYER_COLUMNS = (CUSTOMER_UNIQUE_ID, "customer_city", "customer_state")
ITEM_COLUMNS = (
    "order_item_id",
    "product_id",
    "seller_id",
    *CATEGORY_NAMES,
    "item_price_brl",
    "freight_value_brl",
    "item_gmv_brl",
    "item_gmv_usd",
)
FACT_SCHEMA = f"""
    order_id string, customer_id string,
    customer_unique_id string, customer_city string, customer_state string,
    order_status string, order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz,
    order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz,
    order_estimated_delivery_date timestamp_ntz, delivery_days double,
    order_item_id bigint, product_id string, seller_id string,
    product_category_name_english string, product_category_name_portuguese string,
    item_price_brl {MONEY_TYPE}, freight_value_brl {MONEY_TYPE}, item_gmv_brl {MONEY_TYPE}, item_gmv_usd {MONEY_TYPE},
    payment_value_brl {MONEY_TYPE}, payment_value_usd {MONEY_TYPE},
    payment_installment_count bigint, max_payment_installments bigint,
    avg_review_score double, review_count bigint
"""


def item_gmv() -> Column:
    """Return an item's GMV (price plus freight), or null if either value is null."""
    return (
        (F.col("price") + F.col("freight_value")).cast(MONEY_TYPE).alias("item_gmv_brl")
    )


def dim_products(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Build the product dimension with both category names, defaulting each to `unknown`."""
    english_column, portuguese_column = CATEGORY_NAMES
    unknown = F.lit(UNKNOWN_CATEGORY)
    category_lookup = translations.select("product_category_name", english_column)
    return products.join(category_lookup, "product_category_name", "left").select(
        "product_id",
        F.coalesce("product_category_name", unknown).alias(portuguese_column),
        F.coalesce(english_column, unknown).alias(english_column),
        *PRODUCT_MEASURES,
    )


def fct_order_item_enriched(
    items: DataFrame,
    products: DataFrame,
    usd_rate: float = DEFAULT_USD_RATE,
    *extra_columns: str,
) -> DataFrame:
    """Enrich order items with GMV and `dim_products` category names, keeping `extra_columns`.

    USD is rounded per item. Items with no matching product have null category names.
    """
    return items.join(
        products.select("product_id", *CATEGORY_NAMES), "product_id", "left"
    ).select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        F.col("price").alias("item_price_brl"),
        F.col("freight_value").alias("freight_value_brl"),
        item_gmv(),
        to_usd(item_gmv(), usd_rate).alias("item_gmv_usd"),
        *CATEGORY_NAMES,
        *extra_columns,
    )


def fct_order_payment_agg(
    payments: DataFrame, usd_rate: float = DEFAULT_USD_RATE, *extra_columns: str
) -> DataFrame:
    """Aggregate the total paid, payment count and maximum installments per order.

    USD is rounded once, after summing. `extra_columns` are added to the grouping key, so they
    must be functionally dependent on `order_id`.
    """
    total_paid = F.sum("payment_value").cast(MONEY_TYPE)
    return payments.groupBy("order_id", *extra_columns).agg(
        total_paid.alias("payment_value_brl"),
        to_usd(total_paid, usd_rate).alias("payment_value_usd"),
        F.count("*").alias("payment_installment_count"),
        F.max("payment_installments").cast("bigint").alias("max_payment_installments"),
    )


def fct_order_review_agg(reviews: DataFrame, *extra_columns: str) -> DataFrame:
    """Aggregate the mean score and review count per order. The count includes unscored reviews."""
    return reviews.groupBy("order_id", *extra_columns).agg(
        F.avg("review_score").alias("avg_review_score"),
        F.count("*").alias("review_count"),
    )


def join_order_totals(payment_totals: DataFrame, review_totals: DataFrame) -> DataFrame:
    """Full outer join the per-order aggregates. They are co-partitioned, so no shuffle occurs."""
    return payment_totals.join(review_totals, "order_id", "full")


def fact_orders(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    totals: DataFrame | None = None,
    empty_order_ids: DataFrame | None = None,
    skip_skew_handling: bool = False,
) -> DataFrame:
    """Build the order fact: one row per enriched item, or a single row for an order with none.

    `totals` has at most one row per order, e.g. the output of `join_order_totals`. Its values
    repeat on every item, so summing them over the fact overcounts. Totals and customers are
    joined before the item join fans out the rows.

    Pass `empty_order_ids` (the ids of orders without items) when `orders` and `items` are
    expensive to recompute. The ids are only needed to split a skewed order across tasks; set
    `skip_skew_handling` when there is no such order.
    """
    total_columns = []
    headers = orders.select(*ORDERS.declared)
    if totals is not None:
        total_columns = [name for name in totals.columns if name != "order_id"]
        headers = join_aggregate(headers, totals, "order_id")
    headers = headers.join(
        customers.select("customer_id", *BUYER_COLUMNS), "customer_id", "left"
    )
    line_items = items.select("order_id", *ITEM_COLUMNS)
    delivery_days = elapsed_days(
        F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    )
    if skip_skew_handling:
        joined = join_aggregate(headers, line_items, "order_id")
    else:
        empty_order_ids = (
            find_childless_keys(orders, items, "order_id")
            if empty_order_ids is None
            else empty_order_ids
        )
        joined = left_join_children(headers, line_items, "order_id", empty_order_ids)
    return joined.select(
        "order_id",
        "customer_id",
        *BUYER_COLUMNS,
        "order_status",
        *ORDERS.time_columns,
        delivery_days.alias("delivery_days"),
        *ITEM_COLUMNS,
        *total_columns,
    )


def with_order_totals(
    fact: DataFrame, payment_totals: DataFrame, review_totals: DataFrame
) -> DataFrame:
    """Add payment and review totals to a `fact_orders` result that was built without them.

    The joins reuse the partitioning of the order-item join, so the totals are shuffled only once.
    """
    return join_aggregate(
        join_aggregate(fact, payment_totals, "order_id"), review_totals, "order_id"
    )
