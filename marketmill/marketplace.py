"""The modelled tables as lazy DataFrames over one set of raw feeds."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.checkpoints import materialize
from marketmill.concurrency import run_concurrently
from marketmill.functions.fact import FACT_ROWS, CUSTOMER_UNIQUE_ID, gmv
from marketmill.functions.ids import pack_ids
from marketmill.functions.numbers import DEFAULT_USD_RATE
from marketmill.operators import cleaning, model
from marketmill.operators.joins import (
    find_childless_keys,
    build_key_set,
    left_join_children,
    join_aggregate,
)
from marketmill.sources import feeds
from marketmill.sources.csv import read_csv_feed
from marketmill.sources.feeds import Feed

# The parent feed and join key that link each feed back to orders.
_PARENT_JOIN_KEYS = {
    feeds.CUSTOMERS: (feeds.ORDERS, "customer_id"),
    feeds.ITEMS: (feeds.ORDERS, "order_id"),
    feeds.PAYMENTS: (feeds.ORDERS, "order_id"),
    feeds.REVIEWS: (feeds.ORDERS, "order_id"),
    feeds.PRODUCTS: (feeds.ITEMS, "product_id"),
}


class Marketplace:
    """Builds the order fact table, and cheaper views of it, without persisting anything.

    Deduplication needs every raw column, so Spark cannot push column pruning below that step. Each
    view therefore reads only the feeds, and stages only the columns, that its consumers need.
    """

    def __init__(
        self, read_feed: Callable[[Feed], DataFrame], usd_rate: float = DEFAULT_USD_RATE
    ):
        self._open_feed = cache(read_feed)
        self.usd_rate = usd_rate

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, usd_rate: float = DEFAULT_USD_RATE
    ) -> Marketplace:
        """Read the feeds in `folder` from `raw_<feed>.parquet`, falling back to `<feed>.csv`."""

        def read_feed(feed: Feed) -> DataFrame:
            is_parquet = feeds.is_parquet(spark, folder, feed)
            return (feeds.read_parquet_feed if is_parquet else read_csv_feed)(
                spark, folder, feed
            )

        return cls(read_feed, usd_rate)

    def replacing(self, replacements: Mapping[Feed, DataFrame]) -> Marketplace:
        """Return a copy of this marketplace with the given raw feeds replaced."""
        return Marketplace(
            lambda feed: replacements[feed] if feed in replacements else self.raw(feed),
            self.usd_rate,
        )

    def around(self, orders: DataFrame) -> Marketplace:
        """Return a marketplace filtered to the raw `orders` and their related rows in other feeds.

        Building from this subset scans the other feeds once, without deduplicating them in full.
        """

        def read_feed(feed: Feed) -> DataFrame:
            df = orders if feed is feeds.ORDERS else self.raw(feed)
            if feed in _PARENT_JOIN_KEYS:
                parent_feed, join_key = _PARENT_JOIN_KEYS[feed]
                df = df.join(get_parent_keys(parent_feed, join_key), join_key, "semi")
            return materialize(df) if feed in (feeds.ORDERS, feeds.ITEMS) else df

        @cache
        def get_parent_keys(parent_feed: Feed, join_key: str) -> DataFrame:
            return build_key_set(subset.raw(parent_feed), join_key)

        subset = Marketplace(read_feed, self.usd_rate)
        return subset

    def raw(self, feed: Feed) -> DataFrame:
        """Return a feed's unprocessed rows."""
        return self._open_feed(feed)

    def staged(self, feed: Feed) -> DataFrame:
        """Return a feed's deduplicated rows, with timestamps parsed and missing strings filled."""
        return cleaning.stage(self.raw(feed), feed)

    def products(self) -> DataFrame:
        """Return the product dimension."""
        return model.dim_products(
            self.staged(feeds.PRODUCTS), self.staged(feeds.TRANSLATIONS)
        )

    def items(self) -> DataFrame:
        """Return order items enriched with GMV and category."""
        items = self.staged(feeds.ITEMS)
        return model.fct_order_item_enriched(items, self.products(), self.usd_rate)

    def payment_totals(self) -> DataFrame:
        """Aggregate payments per order."""
        return model.fct_order_payment_agg(self.staged(feeds.PAYMENTS), self.usd_rate)

    def review_totals(self) -> DataFrame:
        """Aggregate reviews per order."""
        return model.fct_order_review_agg(self.staged(feeds.REVIEWS))

    def fact(self) -> DataFrame:
        """Return the order fact table with all its columns."""
        return self._fact(
            model.join_order_totals(self.payment_totals(), self.review_totals())
        )

    def packed_fact(self) -> DataFrame:
        """Return `fact` with packed ids, which roughly halves the shuffle size of a full write.

        Unlike the lazy views, this eagerly runs Spark jobs to find duplicate rows.
        """
        return _PackedMarketplace(self).fact()

    def reviewed_sales(self) -> DataFrame:
        """Return the fact table without the payment columns."""
        return self._fact(self.review_totals())

    def sales(self) -> DataFrame:
        """Return the fact table without the payment and review columns."""
        return self._fact(None)

    def category_counts(self) -> DataFrame:
        """Return each order row once per English category, with its fact row count in `FACT_ROWS`.

        Items are pre-aggregated before the join to orders, so even a huge order causes no skew.
        Customers affect the count only through the few customer ids that have multiple rows.
        """
        item_counts = (
            self.items().groupBy("order_id", "product_category_name_english").count()
        )
        by_customer = self.staged(feeds.CUSTOMERS).groupBy("customer_id")
        buyer_counts = by_customer.agg(F.count("*").alias("buyers"))
        orders = self.staged(feeds.ORDERS).select(*feeds.ORDERS.declared)
        return (
            join_aggregate(
                join_aggregate(
                    orders, buyer_counts.filter("buyers > 1"), "customer_id"
                ),
                item_counts,
                "order_id",
            )
            .withColumn(
                FACT_ROWS,
                F.coalesce("count", F.lit(1)) * F.coalesce("buyers", F.lit(1)),
            )
            .drop("count", "buyers")
        )

    def narrowed(self, feed: Feed, *columns: Column | str) -> DataFrame:
        """Stage a projection of a feed, deduplicating on the selected columns only.

        The three views below build on this, for reports that are unaffected by duplicates.
        """
        return cleaning.stage(self.raw(feed).select(*columns), feed)

    def purchases(self, *order_columns: str) -> DataFrame:
        """Return the customer and timestamp of each purchase, plus any `order_columns`."""
        columns = ("customer_id", "order_purchase_timestamp", *order_columns)
        customers = self.narrowed(feeds.CUSTOMERS, "customer_id", CUSTOMER_UNIQUE_ID)
        return self.narrowed(feeds.ORDERS, *columns).join(
            customers, "customer_id", "left"
        )

    def spending(self) -> DataFrame:
        """Return `purchases` with each order's RFM monetary value: the sum of its distinct item GMVs."""
        item_amounts = self.narrowed(feeds.ITEMS, "order_id", model.item_gmv())
        order_gmv = item_amounts.groupBy("order_id").agg(gmv().alias("item_gmv_brl"))
        return join_aggregate(self.purchases("order_id"), order_gmv, "order_id")

    def with_categories(self, orders: DataFrame) -> DataFrame:
        """Join `narrowed` orders or `purchases` to the category of each distinct product ordered."""
        order_products = self.narrowed(feeds.ITEMS, "order_id", "product_id")
        categories = order_products.join(self.products(), "product_id", "left")
        return left_join_children(orders, categories, "order_id", self._itemless())

    def _fact(self, totals: DataFrame | None) -> DataFrame:
        orders = self.staged(feeds.ORDERS)
        customers = self.staged(feeds.CUSTOMERS)
        return model.fact_orders(
            orders, customers, self.items(), totals, self._itemless()
        )

    def _itemless(self) -> DataFrame:
        return find_childless_keys(
            self.raw(feeds.ORDERS), self.raw(feeds.ITEMS), "order_id"
        )


class _PackedMarketplace(Marketplace):
    """Wraps another marketplace, packing the ids of the feeds behind its fact table."""

    def __init__(self, source: Marketplace):
        super().__init__(lambda feed: pack_ids(source.raw(feed)), source.usd_rate)
        dedupe_tasks = [
            partial(cleaning.dedupe_stored_rows, source.raw(f))
            for f in feeds.FACT_FEEDS
        ]
        spark = source.raw(feeds.ORDERS).sparkSession
        self._distinct = dict(
            zip(feeds.FACT_FEEDS, run_concurrently(spark, dedupe_tasks))
        )

    def staged(self, feed: Feed) -> DataFrame:
        return cleaning.clean_values(pack_ids(self._distinct[feed]), feed)
