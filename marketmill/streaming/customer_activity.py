"""Incrementally maintain each customer's cohort, last purchase, order count and churn flag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.checkpoints import materialize
from marketmill.functions.fact import CUSTOMER_UNIQUE_ID, is_dated, purchase_date
from marketmill.functions.times import month_start
from marketmill.operators.churn import CHURN_DAYS, idle_days
from marketmill.operators.cleaning import dedupe_rows
from marketmill.operators.joins import build_key_filter
from marketmill.operators.rows import filter_not_null
from marketmill.sources.feeds import ORDERS
from marketmill.sources.tables import write_table
from marketmill.streaming.arrivals import TriggerConfig, StreamingJob
from marketmill.streaming.upserts import UpsertTable

ACTIVITY_TABLE = UpsertTable(
    "customer_activity",
    f"{CUSTOMER_UNIQUE_ID} string, cohort_month date, last_purchase_date date, lifetime_orders bigint",
    keys=[CUSTOMER_UNIQUE_ID],
)


def start_customer_activity(
    spark: SparkSession,
    orders_dir: str,
    customers: DataFrame,
    target: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> StreamingJob:
    """Stream the orders in `orders_dir`; `customers` is the raw feed, snapshotted at startup.

    Streaming aggregations do not support distinct counts, so each order row is split into an order
    ID event and a purchase date event, which are deduplicated before a regular aggregation. The
    state holds one small entry per event rather than a customer's entire history in one value.
    """
    customer_ids = filter_not_null(customers, "customer_id", CUSTOMER_UNIQUE_ID).select(
        "customer_id", CUSTOMER_UNIQUE_ID
    )
    customer_lookup = write_table(
        dedupe_rows(customer_ids).sortWithinPartitions("customer_id"), target, "buyers"
    )
    job = StreamingJob(spark, target, trigger)
    activity = (
        job.arrivals(
            ORDERS,
            orders_dir,
            lambda orders: extract_activity_events(orders, customer_lookup),
        )
        .distinct()
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            month_start(F.min("purchase_date")).alias("cohort_month"),
            F.max("purchase_date").alias("last_purchase_date"),
            F.count("order_id").alias("lifetime_orders"),
        )
    )
    return job.start(
        job.writer(activity)
        .outputMode("update")
        .foreachBatch(
            lambda batch_df, batch_id: ACTIVITY_TABLE.upsert(batch_df, target, batch_id)
        )
    )


def extract_activity_events(orders: DataFrame, customer_lookup: DataFrame) -> DataFrame:
    """Return distinct order IDs and dates per customer, looking up only the batch's customers."""
    dated_orders = materialize(
        orders.filter(is_dated()).select("customer_id", "order_id", purchase_date())
    )
    events = F.array(
        F.struct(F.col("order_id"), F.lit(None).alias("purchase_date")),
        F.struct(F.lit(None).alias("order_id"), F.col("purchase_date")),
    )
    batch_customers = build_key_filter(dated_orders, "customer_id")(customer_lookup)
    return (
        dated_orders.join(batch_customers, "customer_id")
        .select(CUSTOMER_UNIQUE_ID, F.inline(events))
        .distinct()
    )


def read_customer_activity(
    spark: SparkSession, target: str, days: int = CHURN_DAYS
) -> DataFrame:
    """Return one row per customer as of the last completed batch.

    `is_churned` is derived on read: any customer's order can advance the reference date, so
    storing the flag would require rewriting rows for customers with no new activity.
    """
    activity = ACTIVITY_TABLE.read(spark, target)
    return activity.withColumn("is_churned", idle_days(activity) >= days)
