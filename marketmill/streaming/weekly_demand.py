"""Incrementally update weekly category demand from separate order and item streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmill.checkpoints import materialize
from marketmill.functions.fact import category, is_demand, purchase_date
from marketmill.functions.ids import pack_ids, unpack_ids
from marketmill.functions.numbers import MONEY_TYPE, MONEY_TOTAL_TYPE
from marketmill.functions.times import week_start
from marketmill.marketplace import Marketplace
from marketmill.operators.demand import VALUE_COLUMN, WEEK_COLUMN
from marketmill.operators.joins import build_key_filter
from marketmill.operators.model import item_gmv
from marketmill.operators.rows import filter_not_null, union_all
from marketmill.sources.feeds import CUSTOMERS, DIGEST_COLUMN, ITEMS, ORDERS
from marketmill.sources.tables import write_table
from marketmill.streaming.arrivals import TriggerConfig, StreamingJob
from marketmill.streaming.upserts import UpsertTable

# All order and item rows seen so far, deduplicated and with packed IDs. The week is null for items.
SEEN_ROWS_TABLE = UpsertTable(
    "seen_rows",
    f"order_id binary, {DIGEST_COLUMN} binary, {WEEK_COLUMN} date, copies bigint, product_id binary, "
    f"item_gmv_brl {MONEY_TYPE}",
    keys=["order_id", DIGEST_COLUMN],
)
WEEKLY_GMV_TABLE = UpsertTable(
    "weekly_category_gmv",
    f"{WEEK_COLUMN} date, category string, {VALUE_COLUMN} {MONEY_TOTAL_TYPE}",
    keys=[WEEK_COLUMN, "category"],
)
# Larger batches have too many order IDs to be worth broadcasting.
_SMALL_BATCH_ROWS = 1_000_000
# A truncated digest is enough, as it only needs to be unique within an order.
_DIGEST_BYTES = 16


def start_weekly_demand(
    spark: SparkSession,
    orders_dir: str,
    items_dir: str,
    marketplace: Marketplace,
    target: str,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> StreamingJob:
    """Start a streaming job that aggregates weekly GMV from the order and item directories.

    Customers, products and translations are read from `marketplace` once, at startup.

    An item may arrive any time before or after its order, so rows can never be evicted. They are
    persisted in `SEEN_ROWS_TABLE` instead of a state store, which would hold them in memory. Each
    batch adds its newly matched order-item pairs to the stored weekly totals.
    """
    customers_by_id = filter_not_null(
        marketplace.staged(CUSTOMERS), "customer_id"
    ).groupBy("customer_id")
    duplicate_ids_df = (
        customers_by_id.count().filter("count > 1").sortWithinPartitions("customer_id")
    )
    duplicate_customers_df = write_table(
        duplicate_ids_df, target, "ambiguous_customers"
    )
    categories_df = marketplace.products().select(
        "product_id", "product_category_name_english"
    )
    products_df = write_table(
        categories_df.sortWithinPartitions("product_id"), target, "categories"
    )

    job = StreamingJob(spark, target, trigger_config)
    orders_df = job.arrivals(
        ORDERS,
        orders_dir,
        lambda df: _compact_keys(_prepare_demand_orders(df, duplicate_customers_df)),
    )
    item_columns = (DIGEST_COLUMN, "order_id", "product_id", item_gmv())
    items_df = job.arrivals(
        ITEMS, items_dir, lambda df: _compact_keys(df.select(*item_columns))
    )
    stream_df = filter_not_null(union_all([orders_df, items_df]), "order_id")

    def update_weekly_gmv(batch_df: DataFrame, batch: int) -> None:
        merged_df = materialize(_merge_with_seen_rows(batch_df, target, batch))
        SEEN_ROWS_TABLE.upsert(merged_df.filter("is_new").drop("is_new"), target, batch)
        increments_df = _aggregate_weekly_gmv(
            _join_new_order_items(merged_df), products_df
        )
        previous_df = WEEKLY_GMV_TABLE.before(spark, target, batch)
        total = F.coalesce(
            F.col(VALUE_COLUMN) + F.col("added"), VALUE_COLUMN, "added"
        ).cast(MONEY_TOTAL_TYPE)
        updates_df = increments_df.join(
            previous_df, WEEKLY_GMV_TABLE.keys, "left"
        ).select(*WEEKLY_GMV_TABLE.keys, total.alias(VALUE_COLUMN))
        WEEKLY_GMV_TABLE.upsert(updates_df, target, batch)

    return job.start(job.writer(stream_df).foreachBatch(update_weekly_gmv))


def read_weekly_demand(spark: SparkSession, target: str) -> DataFrame:
    """Return GMV per week and category as of the last committed batch."""
    return WEEKLY_GMV_TABLE.read(spark, target).withColumn(
        VALUE_COLUMN, F.col(VALUE_COLUMN).cast("double")
    )


def _compact_keys(df: DataFrame) -> DataFrame:
    return pack_ids(df).withColumn(
        DIGEST_COLUMN, F.substring(DIGEST_COLUMN, 1, _DIGEST_BYTES)
    )


def _merge_with_seen_rows(batch_df: DataFrame, target: str, batch: int) -> DataFrame:
    """Union the batch with the previously seen rows for its orders and deduplicate.

    `is_new` flags rows that did not appear in any earlier batch.
    """
    is_small_batch = batch_df.count() <= _SMALL_BATCH_ROWS
    order_filter = (
        build_key_filter(batch_df, "order_id") if is_small_batch else lambda df: df
    )
    seen_df = SEEN_ROWS_TABLE.before(batch_df.sparkSession, target, batch, order_filter)
    combined_df = union_all(
        [
            seen_df.withColumn("is_new", F.lit(False)),
            batch_df.withColumn("is_new", F.lit(True)),
        ]
    )
    row_number = F.row_number().over(
        Window.partitionBy(*SEEN_ROWS_TABLE.keys).orderBy("is_new")
    )
    return (
        combined_df.withColumn("copy", row_number)
        .filter(F.col("copy") == 1)
        .drop("copy")
    )


def _join_new_order_items(df: DataFrame) -> DataFrame:
    """Join items to orders, keeping pairs where either side is new.

    Adaptive query execution handles skew from very large orders.
    """
    is_order = F.col(WEEK_COLUMN).isNotNull()
    is_new_order = F.col("is_new").alias("is_new_order")
    orders_df = df.filter(is_order).select(
        "order_id", WEEK_COLUMN, "copies", is_new_order
    )
    items_df = df.filter(~is_order).select(
        "order_id", "product_id", "item_gmv_brl", "is_new"
    )
    return items_df.join(orders_df, "order_id").filter("is_new or is_new_order")


def _prepare_demand_orders(
    orders_df: DataFrame, duplicate_customers_df: DataFrame
) -> DataFrame:
    """Return orders that count as demand, with their fact table join fan-out in `copies`.

    Only duplicate customer IDs cause fan-out, so each batch looks up just those IDs.
    """
    week = week_start(purchase_date()).alias(WEEK_COLUMN)
    demand_df = materialize(
        orders_df.filter(is_demand()).select(
            DIGEST_COLUMN, "order_id", "customer_id", week
        )
    )
    joined_df = demand_df.join(
        build_key_filter(demand_df, "customer_id")(duplicate_customers_df),
        "customer_id",
        "left",
    )
    return joined_df.select(
        DIGEST_COLUMN,
        "order_id",
        WEEK_COLUMN,
        F.coalesce("count", F.lit(1)).alias("copies"),
    )


def _aggregate_weekly_gmv(
    order_items_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Return the GMV increment (`added`) per week and category.

    Pre-aggregating by product avoids skew on the join key.
    """
    gmv_increment = F.sum(F.col("item_gmv_brl") * F.col("copies")).alias("added")
    product_gmv_df = materialize(
        unpack_ids(order_items_df.groupBy(WEEK_COLUMN, "product_id").agg(gmv_increment))
    )
    return (
        product_gmv_df.join(
            build_key_filter(product_gmv_df, "product_id")(products_df),
            "product_id",
            "left",
        )
        .groupBy(WEEK_COLUMN, category())
        .agg(F.sum("added").cast(MONEY_TOTAL_TYPE).alias("added"))
    )
