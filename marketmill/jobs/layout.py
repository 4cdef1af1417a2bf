"""Warehouse storage layout, shared by the full load and later incremental merges.

- Staging tables are append-only, with one partition per load. Redelivered rows are deduplicated
  by a digest of their raw values, which is stored only for rows where cleaning was lossy.
- Each order id is assigned a fixed partition when first seen: its purchase month, or that load's
  fallback partition if the month is unknown. All its rows go to that partition of the order-keyed
  tables, and the lookup table `order_homes` records the assignment.
- The fact table is partitioned by purchase month. Rows with a null order id are restated together
  and span all months, so each month stores them in a separate partition. Otherwise, adding one
  such row would rewrite the whole fact table.
- The load state records the latest load and its progress. Merges update it only by adding marker
  files, so an interrupted job cannot leave it partially written.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.functions.fact import purchase_date
from marketmill.functions.times import month_label
from marketmill.operators.rows import union_all
from marketmill.sources import feeds, files
from marketmill.sources.feeds import Feed

PRODUCTS = "dim_products"
ITEMS = "fct_order_item_enriched"
PAYMENTS = "fct_order_payment_agg"
REVIEWS = "fct_order_review_agg"
FACT = "fact_orders"
AUDIT = "etl_quality_checks"
ORDER_PARTITIONS = "order_homes"
AUDIT_CHANGES = "audit_changes"

ORDER_FEEDS = (feeds.ORDERS, feeds.ITEMS, feeds.PAYMENTS, feeds.REVIEWS)
LAST_LOAD = "last_load"
ORDER_PARTITION = "order_home"
MONTH = "order_month"
UNDATED = "undated"
MISSING_ID_PREFIX = "no-id-"
METADATA_COLUMNS = (feeds.DIGEST_COLUMN, LAST_LOAD, ORDER_PARTITION, MONTH)
FIRST_LOAD = 1
_STAGED, _MODELLED = "_staged-", "_modelled-"


@dataclass(frozen=True)
class LoadState:
    """Load progress: staging tables are current through `load`, as is the model if `is_modelled`."""

    load: int
    usd_rate: float
    is_modelled: bool

    @classmethod
    def read(cls, spark: SparkSession, warehouse: str) -> LoadState:
        """Read the warehouse's load state. Raises `RuntimeError` if no full load has completed."""
        usd_rate_text = files.read_marker(spark, _load_state_path(warehouse))
        if not usd_rate_text:
            raise RuntimeError(f"No load has finished in {warehouse}")
        markers = files.list_names(spark, files.child_path(warehouse, ORDER_PARTITIONS))
        load_ids = (
            int(name.removeprefix(_STAGED))
            for name in markers
            if name.startswith(_STAGED)
        )
        load_id = max(load_ids, default=FIRST_LOAD)
        return cls(
            load_id,
            float(usd_rate_text),
            load_id == FIRST_LOAD or f"{_MODELLED}{load_id}" in markers,
        )

    @staticmethod
    def withdraw(spark: SparkSession, warehouse: str) -> None:
        """Invalidate the load state, blocking merges until a new one is written."""
        files.write_marker(spark, _load_state_path(warehouse))

    def write(self, spark: SparkSession, warehouse: str) -> None:
        """Record this state in the warehouse."""
        if self.load == FIRST_LOAD:
            files.write_marker(spark, _load_state_path(warehouse), str(self.usd_rate))
        else:
            prefix = _MODELLED if self.is_modelled else _STAGED
            files.write_marker(
                spark,
                files.child_path(warehouse, ORDER_PARTITIONS, f"{prefix}{self.load}"),
            )


def assign_order_partitions(
    staged: Mapping[Feed, DataFrame], load_id: int
) -> DataFrame:
    """Return the partition for each order id in the staged feeds, for use if it has none yet."""
    month = month_label(purchase_date()).alias(ORDER_PARTITION)
    order_months = union_all(
        staged[feed].select("order_id", *([month] if feed is feeds.ORDERS else []))
        for feed in ORDER_FEEDS
        if feed in staged
    )
    partition = F.coalesce(F.min(ORDER_PARTITION), F.lit(fallback_partition(load_id)))
    return order_months.groupBy("order_id").agg(partition.alias(ORDER_PARTITION))


def fallback_partition(load_id: int) -> str:
    """Return the partition for order ids that arrive in this load without a purchase month."""
    return f"{UNDATED}-{load_id}"


def with_load_id(df: DataFrame, load_id: int) -> DataFrame:
    """Tag rows with the id of the load that last wrote them."""
    return df.withColumn(LAST_LOAD, F.lit(load_id).cast("bigint"))


def with_fact_metadata(fact: DataFrame, load_id: int) -> DataFrame:
    """Add the load id and month partition columns that fact rows are stored with."""
    month = F.coalesce(month_label(purchase_date()), F.lit(UNDATED))
    prefix = F.when(F.col("order_id").isNull(), MISSING_ID_PREFIX).otherwise("")
    return with_load_id(fact, load_id).withColumn(MONTH, F.concat(prefix, month))


def in_month_range(start: str, end: str) -> Column:
    """Build a fact table partition filter for the months from `start` to `end`, inclusive."""
    month = F.col(MONTH)
    return month.between(start, end) | month.between(
        MISSING_ID_PREFIX + start, MISSING_ID_PREFIX + end
    )


def _load_state_path(warehouse: str) -> str:
    # The file name includes the layout version, so merges never run against an incompatible layout.
    return files.child_path(warehouse, "_warehouse-2.receipt")
