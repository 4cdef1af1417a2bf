"""The nine raw marketplace feeds and their declared schemas.

Feeds enforce no constraints: they may contain nulls, duplicate rows or keys, and orphaned foreign
keys. Timestamps arrive as strings and are not parsed until staging.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.functions.numbers import MONEY_TYPE
from marketmill.sources.files import (
    child_path,
    escape_glob,
    exists,
    read_parquet_column_names,
)

TEXT = "string"
TIME = "time as text"
UNDECLARED_COLUMN = "undeclared_columns"
DIGEST_COLUMN = "row_digest"


@dataclass(frozen=True, eq=False)
class Feed:
    """A marketplace export, defined by its name, staging table and column types.

    The order fact table can be built without the `optional` columns.
    """

    name: str
    staging_table: str
    declared: Mapping[str, str]
    optional: tuple[str, ...] = ()

    @property
    def required(self) -> list[str]:
        """The columns that must be present in the input."""
        return [name for name in self.declared if name not in self.optional]

    @property
    def column_types(self) -> dict[str, str]:
        """The Spark type of each raw column."""
        return {
            name: TEXT if dtype == TIME else dtype
            for name, dtype in self.declared.items()
        }

    @property
    def time_columns(self) -> list[str]:
        """The string columns that are parsed as timestamps during staging."""
        return [name for name, dtype in self.declared.items() if dtype == TIME]

    @property
    def schema(self) -> str:
        """The raw schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.column_types.items())

    @property
    def staged_schema(self) -> str:
        """The staging table schema as a DDL string."""
        dtypes = {
            **self.column_types,
            **dict.fromkeys(self.time_columns, "timestamp_ntz"),
        }
        return ", ".join(f"{name} {dtype}" for name, dtype in dtypes.items())

    def require_columns(self, columns: Collection[str], path: str) -> None:
        """Raise `ValueError` if a required column is missing from `columns`."""
        missing = [name for name in self.required if name not in columns]
        if missing:
            raise ValueError(
                f"Feed {self.name!r} at {path} lacks the columns {missing}"
            )


ORDERS = Feed(
    "orders",
    "stg_orders",
    {
        "order_id": TEXT,
        "customer_id": TEXT,
        "order_status": TEXT,
        "order_purchase_timestamp": TIME,
        "order_approved_at": TIME,
        "order_delivered_carrier_date": TIME,
        "order_delivered_customer_date": TIME,
        "order_estimated_delivery_date": TIME,
    },
)
CUSTOMERS = Feed(
    "customers",
    "stg_customers",
    {
        "customer_id": TEXT,
        "customer_unique_id": TEXT,
        "customer_zip_code_prefix": TEXT,
        "customer_city": TEXT,
        "customer_state": TEXT,
    },
    optional=("customer_zip_code_prefix",),
)
ITEMS = Feed(
    "order_items",
    "stg_order_items",
    {
        "order_id": TEXT,
        "order_item_id": "bigint",
        "product_id": TEXT,
        "seller_id": TEXT,
        "shipping_limit_date": TIME,
        "price": MONEY_TYPE,
        "freight_value": MONEY_TYPE,
    },
)
PAYMENTS = Feed(
    "order_payments",
    "stg_order_payments",
    {
        "order_id": TEXT,
        "payment_sequence": "bigint",
        "payment_type": TEXT,
        "payment_installments": "int",
        "payment_value": MONEY_TYPE,
    },
    optional=("payment_sequence", "payment_type"),
)
REVIEWS = Feed(
    "order_reviews",
    "stg_order_reviews",
    {
        "review_id": TEXT,
        "order_id": TEXT,
        "review_score": "int",
        "review_comment_title": TEXT,
        "review_comment_message": TEXT,
        "review_creation_date": TIME,
        "review_answer_timestamp": TIME,
    },
    optional=(
        "review_id",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
)
# Numeric product attributes. The misspellings match the source column names.
PRODUCT_MEASURES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
PRODUCTS = Feed(
    "products",
    "stg_products",
    {
        "product_id": TEXT,
        "product_category_name": TEXT,
        **dict.fromkeys(PRODUCT_MEASURES, "double"),
    },
)
TRANSLATIONS = Feed(
    "category_translation",
    "stg_product_category_translation",
    {"product_category_name": TEXT, "product_category_name_english": TEXT},
)
SELLERS = Feed(
    "sellers",
    "stg_sellers",
    {
        "seller_id": TEXT,
        "seller_zip_code_prefix": TEXT,
        "seller_city": TEXT,
        "seller_state": TEXT,
    },
)
GEOLOCATION = Feed(
    "geolocation",
    "stg_geolocation",
    {
        "geolocation_zip_code_prefix": TEXT,
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": TEXT,
        "geolocation_state": TEXT,
    },
)

FACT_FEEDS = (ORDERS, CUSTOMERS, ITEMS, PAYMENTS, REVIEWS, PRODUCTS, TRANSLATIONS)
FEEDS = (*FACT_FEEDS, SELLERS, GEOLOCATION)


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, as feed columns may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def parquet_name(feed: Feed) -> str:
    """Return the name of the feed's Parquet file or directory."""
    return f"raw_{feed.name}.parquet"


def is_parquet(spark: SparkSession, folder: str, feed: Feed) -> bool:
    """Return whether `folder` contains the feed in Parquet format."""
    return exists(spark, child_path(folder, parquet_name(feed)))


def read_parquet_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read a Parquet feed; see `read_parquet_files`."""
    path = child_path(folder, parquet_name(feed))
    if read_parquet_column_names(spark, path) == list(feed.declared):
        return spark.read.schema(feed.schema).parquet(escape_glob(path))
    return read_parquet_files(spark, [path], feed)


def read_parquet_files(
    spark: SparkSession, paths: Sequence[str], feed: Feed
) -> DataFrame:
    """Read files with schema merging, check required columns and apply `cast_to_schema`."""
    df = spark.read.parquet(*map(escape_glob, paths), mergeSchema=True)
    feed.require_columns(df.columns, ", ".join(paths))
    return cast_to_schema(df, feed)


def conform_to_schema(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Conform rows to a fixed schema for the feed, preserving the values of extra columns.

    Missing declared columns are null. Undeclared ones are stored as JSON in `UNDECLARED_COLUMN`.
    """
    undeclared_json = F.nullif(
        F.to_json(F.struct(*_cast_undeclared_columns(raw_df, feed))), F.lit("{}")
    )
    return raw_df.select(
        *_cast_declared_columns(raw_df, feed), undeclared_json.alias(UNDECLARED_COLUMN)
    )


def cast_to_schema(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Select the declared columns cast to their types, followed by all others as strings."""
    return raw_df.select(
        *_cast_declared_columns(raw_df, feed), *_cast_undeclared_columns(raw_df, feed)
    )


def with_digest(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Add `DIGEST_COLUMN`, a hash that matches for identical raw rows across input files."""
    columns = [
        *_cast_declared_columns(raw_df, feed),
        *_cast_undeclared_columns(raw_df, feed),
    ]
    return raw_df.select(*columns, compute_digest(columns).alias(DIGEST_COLUMN))


def compute_digest(columns: Sequence[Column]) -> Column:
    """Return the SHA-256 digest of the columns' names and values, ignoring nulls."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def _cast_declared_columns(df: DataFrame, feed: Feed) -> list[Column]:
    return [
        (F.col(name) if name in df.columns else F.lit(None)).try_cast(dtype).alias(name)
        for name, dtype in feed.column_types.items()
    ]


def _cast_undeclared_columns(df: DataFrame, feed: Feed) -> list[Column]:
    names = sorted(set(df.columns) - set(feed.declared))
    return [quoted_col(name).cast(TEXT).alias(name) for name in names]
