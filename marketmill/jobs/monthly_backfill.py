"""Backfill the stored monthly category report with late-arriving orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmill.functions.times import month_label, parse_timestamp
from marketmill.jobs.business_reports import MONTHLY_GMV
from marketmill.marketplace import Marketplace
from marketmill.operators import revenue
from marketmill.operators.rows import filter_not_null, union_all
from marketmill.sources import files
from marketmill.sources.feeds import ORDERS, conform_to_schema
from marketmill.sources.tables import (
    append_rows,
    finish_replacement,
    read_table,
    replace_partitions,
    write_table,
)

MONTH = "order_month"
PREVIOUS_GMV = "gmv_before_brl"
LATE_ORDERS = "late_orders"
_KEY_COLUMNS = [MONTH, "category"]
_SUM_COLUMNS = ["gmv_brl", "gmv_usd"]
_METRIC_COLUMNS = [*_SUM_COLUMNS, "mom_growth_pct"]


def store_monthly_gmv(marketplace: Marketplace, warehouse: str) -> None:
    """Write the full report, partitioned by month, including previously backfilled late orders."""
    sales = marketplace.replacing(
        {ORDERS: _read_all_orders(marketplace, warehouse).drop(MONTH)}
    ).sales()
    report = revenue.category_gmv_by_month(sales).withColumn(
        PREVIOUS_GMV, F.col("gmv_brl")
    )
    write_table(report, warehouse, MONTHLY_GMV.name, MONTH)


def read_monthly_gmv(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the stored report. `gmv_before_brl` is a row's GMV before it was last restated.

    It equals the current GMV for rows never restated, and is null for rows created by late orders.
    """
    schema = f"{MONTHLY_GMV.schema}, {PREVIOUS_GMV} double"
    return read_table(spark, warehouse, MONTHLY_GMV.name, schema).select(
        *_KEY_COLUMNS, *_METRIC_COLUMNS, PREVIOUS_GMV
    )


def backfill_monthly_gmv(
    marketplace: Marketplace, late_orders: DataFrame, warehouse: str
) -> None:
    """Apply raw `late_orders` to the report, whether or not the `marketplace` feeds include them.

    Late orders are persisted in the warehouse, so later backfills include them too. Only their
    purchase months are re-aggregated. Growth is then recomputed from the stored sums, and only
    partitions with a changed metric are overwritten, so a rerun leaves the report unchanged.
    """
    spark = late_orders.sparkSession
    finish_replacement(spark, warehouse, MONTHLY_GMV.name)
    existing = read_monthly_gmv(spark, warehouse)
    affected_months = [
        month
        for (month,) in late_orders.select(_order_month()).distinct().collect()
        if month
    ]
    dated_orders = filter_not_null(
        conform_to_schema(late_orders, ORDERS).withColumn(MONTH, _order_month()), MONTH
    )
    append_rows(dated_orders, warehouse, LATE_ORDERS, MONTH)

    orders = (
        _read_all_orders(marketplace, warehouse)
        .filter(F.col(MONTH).isin(affected_months))
        .drop(MONTH)
    )
    recomputed_gmv = revenue.aggregate_monthly_gmv(marketplace.around(orders).sales())
    unaffected_gmv = existing.filter(~F.col(MONTH).isin(affected_months)).select(
        *_KEY_COLUMNS, *_SUM_COLUMNS
    )
    restated = revenue.with_monthly_growth(union_all([unaffected_gmv, recomputed_gmv]))

    old_metrics = existing.select(
        *_KEY_COLUMNS, F.struct(*_METRIC_COLUMNS).alias("old"), PREVIOUS_GMV
    )
    has_changed = ~F.struct(*_METRIC_COLUMNS).eqNullSafe(F.col("old"))
    is_gmv_unchanged = F.col("gmv_brl").eqNullSafe(F.col("old.gmv_brl"))
    previous_gmv = F.when(is_gmv_unchanged, F.col(PREVIOUS_GMV)).otherwise(
        F.col("old.gmv_brl")
    )
    changed_partitions = (
        restated.join(old_metrics, _KEY_COLUMNS, "left")
        .withColumn(
            "month_moved", F.bool_or(has_changed).over(Window.partitionBy(MONTH))
        )
        .filter("month_moved")
        .select(*_KEY_COLUMNS, *_METRIC_COLUMNS, previous_gmv.alias(PREVIOUS_GMV))
    )
    replace_partitions(changed_partitions, warehouse, MONTHLY_GMV.name, MONTH)


def _read_all_orders(marketplace: Marketplace, warehouse: str) -> DataFrame:
    """Union the feed's raw orders with all stored late orders, including their purchase month."""
    orders = conform_to_schema(marketplace.raw(ORDERS), ORDERS).withColumn(
        MONTH, _order_month()
    )
    spark = orders.sparkSession
    late_orders_path = files.child_path(warehouse, LATE_ORDERS)
    if not files.exists(spark, late_orders_path):
        return orders
    return orders.unionByName(
        spark.read.schema(orders.schema).parquet(late_orders_path)
    )


def _order_month() -> Column:
    return month_label(parse_timestamp(F.col("order_purchase_timestamp")).cast("date"))
