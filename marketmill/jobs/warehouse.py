"""Load the nine CSV feeds into a warehouse of staging, model and audit tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.checkpoints import materialize
from marketmill.concurrency import run_concurrently
from marketmill.functions.ids import pack_ids, unpack_ids
from marketmill.functions.numbers import DEFAULT_USD_RATE, MONEY_TYPE
from marketmill.jobs import layout
from marketmill.jobs.layout import (
    AUDIT,
    FACT,
    ORDER_PARTITION,
    ITEMS,
    LAST_LOAD,
    MONTH,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
)
from marketmill.operators import cleaning, model, quality
from marketmill.operators.joins import has_hot_key, null_safe_join
from marketmill.operators.rows import filter_not_null, union_all
from marketmill.session import balanced_join_partitions
from marketmill.sources import feeds
from marketmill.sources.csv import read_csv_feed
from marketmill.sources.feeds import Feed
from marketmill.sources.tables import (
    append_rows,
    read_table,
    write_without_rebalance,
    write_table,
)

TABLES = (
    *(f.staging_table for f in feeds.FEEDS),
    PRODUCTS,
    ITEMS,
    PAYMENTS,
    REVIEWS,
    FACT,
    AUDIT,
)

_LARGE_FEEDS = (*layout.ORDER_FEEDS, feeds.CUSTOMERS)
_MONEY_COLUMNS = {
    ITEMS: "item_gmv_brl",
    PAYMENTS: "payment_value_brl",
    FACT: "item_gmv_brl",
}


def load_warehouse(
    spark: SparkSession,
    feed_dir: str,
    warehouse: str,
    usd_rate: float = DEFAULT_USD_RATE,
    file_names: Mapping[str, str] | None = None,
) -> None:
    """Rebuild all `TABLES` from the feeds in `feed_dir`.

    `file_names` maps feed names to files, overriding the default `<feed>.csv`. All feeds are
    opened before the first write, so a missing feed leaves the warehouse unchanged.
    """
    overrides = file_names or {}
    unknown_feeds = sorted(set(overrides) - {feed.name for feed in feeds.FEEDS})
    if unknown_feeds:
        raise ValueError(f"File names were given for unknown feeds: {unknown_feeds}")
    readers = (
        partial(read_csv_feed, spark, feed_dir, f, overrides.get(f.name))
        for f in feeds.FEEDS
    )
    load_rows(
        spark,
        dict(zip(feeds.FEEDS, run_concurrently(spark, readers))),
        warehouse,
        usd_rate,
    )


def load_rows(
    spark: SparkSession,
    raw_feeds: Mapping[Feed, DataFrame],
    warehouse: str,
    usd_rate: float = DEFAULT_USD_RATE,
) -> None:
    """Rebuild all `TABLES` from raw DataFrames, treating omitted feeds as empty.

    Each layer is built from the stored upstream layer, so every feed is cleaned only once. Ids are
    packed after reads and unpacked before writes. Writes add no extra shuffle, so a month partition
    has one file per task of the table's last join or aggregation.
    """
    layout.LoadState.withdraw(spark, warehouse)
    with balanced_join_partitions(spark):
        staged = _store_staging(spark, raw_feeds, warehouse)
        fact = _store_model(staged, warehouse, usd_rate)
    audit = write_table(
        quality.etl_quality_checks(staged[feeds.ORDERS], fact), warehouse, AUDIT
    )
    _store_first_load(audit, warehouse, layout.AUDIT_CHANGES)
    layout.LoadState(layout.FIRST_LOAD, usd_rate, is_modelled=True).write(
        spark, warehouse
    )


def stage_feed(
    spark: SparkSession, raw_feeds: Mapping[Feed, DataFrame], feed: Feed
) -> DataFrame:
    """Deduplicate and clean one feed, adding digests where needed. An omitted feed is empty."""
    packed = pack_ids(_get_raw_feed(spark, raw_feeds, feed))
    return _clean_feed(unpack_ids(cleaning.dedupe_rows(packed)), feed)


def build_fact(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Build the fact table from stored or checkpointed inputs.

    `payments` and `reviews` must already be aggregated per order.
    """
    is_balanced = not has_hot_key(filter_not_null(items, "order_id"), "order_id")
    sales = model.fact_orders(orders, customers, items, None, None, is_balanced)
    return model.with_order_totals(sales, payments, reviews)


def store_fact(fact: DataFrame, warehouse: str) -> DataFrame:
    """Overwrite the fact table, partitioned by purchase month, and return it.

    Input ids may be packed; they are stored as strings.
    """
    fact_with_metadata = pack_ids(layout.with_fact_metadata(fact, layout.FIRST_LOAD))
    _store_and_repack_ids(
        fact_with_metadata.hint("rebalance", MONTH), warehouse, FACT, MONTH
    )
    return read_fact(fact.sparkSession, warehouse)


def read_warehouse_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read one of `TABLES` without its metadata columns. Raises if the table does not exist."""
    return read_table(spark, warehouse, name).drop(*layout.METADATA_COLUMNS)


def read_fact(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the order fact table. Raises if it does not exist."""
    return read_warehouse_table(spark, warehouse, FACT)


def read_period(
    spark: SparkSession, warehouse: str, start: datetime, end: datetime
) -> DataFrame:
    """Read fact rows purchased in `[start, end)`, pruning month partitions outside that range.

    Both bounds are timezone-naive, like the fact table's timestamps.
    """
    min_ts, max_ts = (ts.isoformat() for ts in (start, end - datetime.resolution))
    bounds = (F.lit(ts).cast("timestamp_ntz") for ts in (min_ts, max_ts))
    return (
        read_table(spark, warehouse, FACT)
        .filter(layout.in_month_range(min_ts[:7], max_ts[:7]))
        .filter(F.col("order_purchase_timestamp").between(*bounds))
        .drop(*layout.METADATA_COLUMNS)
    )


def read_undated(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read fact rows with a null purchase timestamp, which `read_period` never returns."""
    fact = read_table(spark, warehouse, FACT)
    return fact.filter(layout.in_month_range(layout.UNDATED, layout.UNDATED)).drop(
        *layout.METADATA_COLUMNS
    )


def warehouse_totals(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each stored table's `row_count`, plus `total_brl` for tables with GMV or payments."""

    def compute_totals(name: str) -> DataFrame:
        total_brl = (
            F.sum(_MONEY_COLUMNS[name]) if name in _MONEY_COLUMNS else F.lit(None)
        )
        return read_table(spark, warehouse, name).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            total_brl.cast(MONEY_TYPE).alias("total_brl"),
        )

    return union_all(
        run_concurrently(spark, (partial(compute_totals, name) for name in TABLES))
    )


def _get_raw_feed(
    spark: SparkSession, raw_feeds: Mapping[Feed, DataFrame], feed: Feed
) -> DataFrame:
    return raw_feeds[feed] if feed in raw_feeds else spark.range(0).select()


def _clean_feed(deduped: DataFrame, feed: Feed) -> DataFrame:
    return cleaning.clean_values(cleaning.with_digest_if_needed(deduped, feed), feed)


def _store_and_repack_ids(
    df: DataFrame, warehouse: str, name: str, *partition_by: str
) -> DataFrame:
    return pack_ids(
        write_without_rebalance(unpack_ids(df), warehouse, name, *partition_by)
    )


def _store_first_load(
    df: DataFrame, warehouse: str, name: str, *partition_by: str
) -> DataFrame:
    tagged = layout.with_load_id(df, layout.FIRST_LOAD)
    return _store_and_repack_ids(tagged, warehouse, name, LAST_LOAD, *partition_by)


def _store_staging(
    spark: SparkSession, raw_feeds: Mapping[Feed, DataFrame], warehouse: str
) -> dict[Feed, DataFrame]:
    """Write the staging tables and order partition lookup; return staging tables with packed ids.

    Only the orders feed provides purchase dates. Order ids without one are read back from the
    fallback partition and appended to the lookup.
    """
    fallback = layout.fallback_partition(layout.FIRST_LOAD)
    partition_col = F.col(ORDER_PARTITION)

    def dedupe_and_clean(feed: Feed) -> DataFrame:
        df = materialize(_get_raw_feed(spark, raw_feeds, feed))
        return pack_ids(_clean_feed(cleaning.dedupe_stored_rows(df), feed))

    tasks = (partial(dedupe_and_clean, feed) for feed in _LARGE_FEEDS)
    cleaned = dict(zip(_LARGE_FEEDS, run_concurrently(spark, tasks)))
    assignments = layout.assign_order_partitions(
        {feeds.ORDERS: cleaned[feeds.ORDERS]}, layout.FIRST_LOAD
    )
    lookup = _store_first_load(
        assignments.filter(partition_col != fallback),
        warehouse,
        layout.ORDER_PARTITIONS,
    )

    def store_feed(feed: Feed) -> DataFrame:
        name = feed.staging_table
        if feed not in cleaned:
            return _store_first_load(
                stage_feed(spark, raw_feeds, feed), warehouse, name
            )
        if feed not in layout.ORDER_FEEDS:
            return _store_first_load(cleaned[feed], warehouse, name)
        joined = null_safe_join(
            cleaned[feed], lookup.drop(LAST_LOAD), "order_id", "left"
        )
        df = joined.withColumn(
            ORDER_PARTITION, F.coalesce(partition_col, F.lit(fallback))
        )
        return _store_first_load(df, warehouse, name, ORDER_PARTITION)

    staged = dict(
        zip(
            feeds.FEEDS,
            run_concurrently(spark, (partial(store_feed, f) for f in feeds.FEEDS)),
        )
    )
    keys = union_all(
        staged[feed].select("order_id", ORDER_PARTITION, LAST_LOAD)
        for feed in layout.ORDER_FEEDS
    )
    append_rows(
        unpack_ids(keys.filter(partition_col == fallback).distinct()),
        warehouse,
        layout.ORDER_PARTITIONS,
        LAST_LOAD,
    )
    return staged


def _store_model(
    staged: Mapping[Feed, DataFrame], warehouse: str, usd_rate: float
) -> DataFrame:
    """Write the five model tables and return the fact table."""

    def store_items() -> DataFrame:
        product_dim = model.dim_products(
            staged[feeds.PRODUCTS], staged[feeds.TRANSLATIONS]
        )
        products = _store_first_load(product_dim, warehouse, PRODUCTS)
        enriched = model.fct_order_item_enriched(
            staged[feeds.ITEMS], products, usd_rate, ORDER_PARTITION
        )
        return _store_and_repack_ids(enriched, warehouse, ITEMS, ORDER_PARTITION)

    def store_payments() -> DataFrame:
        totals = model.fct_order_payment_agg(
            staged[feeds.PAYMENTS], usd_rate, ORDER_PARTITION
        )
        return _store_and_repack_ids(totals, warehouse, PAYMENTS, ORDER_PARTITION).drop(
            ORDER_PARTITION
        )

    def store_reviews() -> DataFrame:
        totals = model.fct_order_review_agg(staged[feeds.REVIEWS], ORDER_PARTITION)
        return _store_and_repack_ids(totals, warehouse, REVIEWS, ORDER_PARTITION).drop(
            ORDER_PARTITION
        )

    orders = staged[feeds.ORDERS]
    customers = staged[feeds.CUSTOMERS]
    tasks = [store_items, store_payments, store_reviews]
    items, payments, reviews = run_concurrently(orders.sparkSession, tasks)
    fact = build_fact(orders, customers, items, payments, reviews)
    return _store_and_repack_ids(
        layout.with_fact_metadata(fact, layout.FIRST_LOAD), warehouse, FACT, MONTH
    )
