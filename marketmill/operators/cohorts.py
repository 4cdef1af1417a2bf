"""Monthly buyer cohorts: membership, retention and revenue.

Buyers are identified by `customer_unique_id`; `customer_id` is new for every order. Rows are
aggregated to one per buyer and day or month before any per-buyer window runs, so window
partitions are bounded by the date range, even for high-volume resellers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmill.functions.fact import (
    CUSTOMER_UNIQUE_ID,
    gmv,
    is_known_purchase,
    purchase_date,
)
from marketmill.functions.ids import sort_by_unpacked_id
from marketmill.functions.numbers import zero_if_null, percent, ratio, rounded_percent
from marketmill.functions.times import (
    calendar_days_between,
    month_start,
    calendar_months_between,
)
from marketmill.operators.ranking import histogram_median
from marketmill.operators.rows import filter_not_null, with_placeholder_row


def order_level(fact: DataFrame) -> DataFrame:
    """Aggregate GMV by order, buyer and purchase date. GMV is null for orders without items."""
    return (
        fact.filter(is_known_purchase())
        .groupBy("order_id", CUSTOMER_UNIQUE_ID, purchase_date())
        .agg(gmv().cast("double").alias("order_gmv_brl"))
        .select(
            "order_id",
            CUSTOMER_UNIQUE_ID,
            "purchase_date",
            month_start(F.col("purchase_date")).alias("purchase_month"),
            "order_gmv_brl",
        )
    )


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Assign each buyer to a cohort by the month of their first purchase."""
    return (
        fact.filter(is_known_purchase())
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(month_start(F.min(purchase_date())).alias("cohort_month"))
        .transform(sort_by_unpacked_id, "cohort_month", CUSTOMER_UNIQUE_ID)
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Compute the percentage of each cohort that purchased in each month (non-cumulative).

    Months in which a cohort made no purchases are omitted.
    """
    buyer_months = fact.filter(is_known_purchase()).select(
        CUSTOMER_UNIQUE_ID, month_start(purchase_date()).alias("month")
    )
    cohort_size = F.first("count").over(
        Window.partitionBy("cohort_month").orderBy("cohort_index")
    )
    return (
        _with_cohort(buyer_months.distinct())
        .groupBy("cohort_month", "cohort_index")
        .count()
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month",
            "cohort_index",
            "cohort_size",
            F.col("count").alias("retained_customers"),
            rounded_percent(F.col("count"), F.col("cohort_size")).alias(
                "retention_rate_pct"
            ),
        )
        .orderBy("cohort_month", "cohort_index")
    )


def retention_matrix(retention: DataFrame, max_index: int = 12) -> DataFrame:
    """Pivot `cohort_retention` into month columns `m0` to `m<max_index>`; empty cells are null."""
    index = F.col("cohort_index")
    rate = F.col("retention_rate_pct")
    month_cols = (
        F.max(F.when(index == n, rate)).alias(f"m{n}") for n in range(max_index + 1)
    )
    return retention.groupBy("cohort_month").agg(*month_cols).orderBy("cohort_month")


def cohort_revenue_curve(fact: DataFrame) -> DataFrame:
    """Compute each cohort's GMV by age in months, gap-filled up to the latest month in the data.

    The latest month comes from a global window over just one row per cohort and month. Each row
    is then exploded to fill the inactive months that follow it.
    """
    monthly_spend = (
        fact.filter(is_known_purchase())
        .groupBy(CUSTOMER_UNIQUE_ID, month_start(purchase_date()).alias("month"))
        .agg(gmv().alias("amount"))
    )
    cohort_totals = (
        _with_cohort(monthly_spend)
        .groupBy("cohort_month", "month", F.col("cohort_index").alias("active_index"))
        .agg(F.count("*").alias("buyers"), F.sum("amount").alias("amount"))
        .withColumn("latest_month", F.max("month").over(Window.partitionBy()))
    )
    active_index = F.col("active_index")
    window = Window.partitionBy("cohort_month").orderBy(active_index)
    fill_end_index = F.coalesce(
        F.lead(active_index).over(window) - 1,
        calendar_months_between(F.col("cohort_month"), F.col("latest_month")),
    )
    return (
        cohort_totals.withColumns(
            {
                "cohort_size": F.first("buyers").over(window),
                "cumulative": zero_if_null(F.sum("amount").over(window)),
                "indexes": F.sequence(active_index, fill_end_index),
            }
        )
        .withColumn("cohort_index", F.explode("indexes"))
        .select(
            "cohort_month",
            "cohort_index",
            "cohort_size",
            zero_if_null(F.when(F.col("cohort_index") == active_index, F.col("amount")))
            .cast("double")
            .alias("gmv_brl"),
            F.col("cumulative").cast("double").alias("cumulative_gmv_brl"),
            ratio(F.col("cumulative"), F.col("cohort_size")).alias(
                "gmv_per_customer_brl"
            ),
        )
    )


def repeat_purchase_rate(fact: DataFrame) -> DataFrame:
    """Compute the share of one-time buyers and repeat buyers' median days to a second order.

    Returns one row per cohort plus an overall row with a null `cohort_month`. The exact
    median is computed from a histogram of whole days.
    """
    count, gap = F.col("count"), F.col("gap")
    gap_counts = _days_to_second_order(fact).groupBy("cohort_month", "gap").count()
    rollup_key = F.explode(F.array("cohort_month", F.lit(None)))
    histogram = (
        with_placeholder_row(gap_counts.withColumn("cohort_month", rollup_key), count=0)
        .groupBy("cohort_month", "gap")
        .agg(F.sum(count).alias("count"))
    )
    cohort_window = Window.partitionBy("cohort_month")
    repeat_buyers = F.sum(F.when(gap.isNotNull(), count))
    one_time_buyers = zero_if_null(F.sum(F.when(gap.isNull(), count)))
    return (
        histogram.withColumns(
            {
                "rows_below": repeat_buyers.over(cohort_window.orderBy(gap)) - count,
                "group_rows": repeat_buyers.over(cohort_window),
            }
        )
        .groupBy("cohort_month")
        .agg(
            F.sum(count).alias("customers"),
            one_time_buyers.alias("one_time_customers"),
            percent(one_time_buyers, F.sum(count)).alias("never_reorder_pct"),
            histogram_median("gap").alias("median_days_to_second"),
        )
    )


def _with_cohort(buyer_months: DataFrame) -> DataFrame:
    first_month = F.min("month").over(Window.partitionBy(CUSTOMER_UNIQUE_ID))
    return buyer_months.withColumn("cohort_month", first_month).withColumn(
        "cohort_index", calendar_months_between(F.col("cohort_month"), F.col("month"))
    )


def _days_to_second_order(fact: DataFrame) -> DataFrame:
    """Return each buyer's `cohort_month` and `gap` in days to their second order (null if none)."""
    day = F.col("day")
    window = Window.partitionBy(CUSTOMER_UNIQUE_ID).orderBy(day)
    orders_per_day = (
        filter_not_null(fact.filter(is_known_purchase()), "order_id")
        .groupBy(CUSTOMER_UNIQUE_ID, "order_id")
        .agg(F.min(purchase_date()).alias("day"))
        .groupBy(CUSTOMER_UNIQUE_ID, day)
        .count()
    )
    gap = F.when(F.col("count") > 1, 0).otherwise(
        calendar_days_between(day, F.lead(day).over(window))
    )
    return (
        orders_per_day.withColumns({"gap": gap, "visit": F.row_number().over(window)})
        .filter(F.col("visit") == 1)
        .select(month_start(day).alias("cohort_month"), "gap")
    )
