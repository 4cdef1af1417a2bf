"""Customer churn metrics. The as-of date is the latest purchase date, never the system date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmill.checkpoints import materialize
from marketmill.functions.fact import (
    CUSTOMER_UNIQUE_ID,
    is_known_purchase,
    purchase_date,
)
from marketmill.functions.ids import sort_by_unpacked_id
from marketmill.functions.times import calendar_days_between, month_start
from marketmill.operators.ranking import top_k
from marketmill.operators.rows import filter_not_null

CHURN_DAYS = 90


def idle_days(customers: DataFrame) -> Column:
    """Return the days from a customer's `last_purchase_date` to the latest one in `customers`."""
    as_of_date = customers.agg(F.max("last_purchase_date")).scalar()
    return calendar_days_between(F.col("last_purchase_date"), as_of_date)


def churn_90_plus_days(fact: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Return customers with no purchase for at least `days` days, longest inactive first."""
    customers = materialize(
        fact.filter(is_known_purchase())
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            F.max(purchase_date()).alias("last_purchase_date"),
            F.count_distinct("order_id").alias("lifetime_orders"),
        )
    )
    days_inactive = idle_days(customers).alias("days_since_last_order")
    return (
        customers.select(
            CUSTOMER_UNIQUE_ID, "last_purchase_date", days_inactive, "lifetime_orders"
        )
        .filter(F.col("days_since_last_order") >= days)
        .transform(
            sort_by_unpacked_id, F.desc("days_since_last_order"), CUSTOMER_UNIQUE_ID
        )
    )


def longest_churned(churned: DataFrame, n: int = 50) -> DataFrame:
    """Return the `n` longest-inactive customers from the output of `churn_90_plus_days`."""
    return top_k(churned, n, "days_since_last_order", CUSTOMER_UNIQUE_ID)


def monthly_churn_history(fact: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Count known, new, churned and reactivated customers as of the end of each month.

    To avoid cross joining customers with months, each purchase day emits a few lifecycle events,
    and the churned count is the running total of lapses minus reactivations. The unpartitioned
    windows process only one row per calendar day or month.
    """
    event_types = ("joined", "lapsed", "returned")
    daily_counts = (
        _build_lifecycle_events(fact, days)
        .groupBy("day")
        .agg(
            *(
                F.count_if(F.col("event") == name).alias(name)
                for name in (*event_types, "bought")
            )
        )
    )
    as_of_date = F.max(F.when(F.col("bought") > 0, F.col("day"))).over(
        Window.partitionBy()
    )
    monthly_counts = (
        daily_counts.withColumn("today", as_of_date)
        .filter(F.col("day") <= F.col("today"))
        .groupBy(month_start(F.col("day")).alias("month"))
        .agg(*(F.sum(name).alias(name) for name in event_types))
    )
    month = F.col("month")
    month_window = Window.orderBy("month")
    gap_fill_end = F.coalesce(F.add_months(F.lead(month).over(month_window), -1), month)
    has_events = F.col("month_start") == month
    return (
        monthly_counts.withColumns(
            {
                "known_customers": F.sum("joined").over(month_window),
                "churned_customers": F.sum(F.col("lapsed") - F.col("returned")).over(
                    month_window
                ),
                "months": F.sequence(
                    month, gap_fill_end, F.make_ym_interval(months=F.lit(1))
                ),
            }
        )
        .withColumn("month_start", F.explode("months"))
        .select(
            "month_start",
            "known_customers",
            F.when(has_events, F.col("joined")).otherwise(0).alias("new_customers"),
            "churned_customers",
            F.when(has_events, F.col("returned"))
            .otherwise(0)
            .alias("reactivated_customers"),
        )
    )


def _build_lifecycle_events(fact: DataFrame, days: int) -> DataFrame:
    """Build an `(event, day)` row per customer event: `bought`, `joined`, `lapsed` or `returned`."""
    day = F.col("purchase_date")
    prev_day = F.col("before")
    next_day = F.col("after")
    customer_window = Window.partitionBy(CUSTOMER_UNIQUE_ID).orderBy(day)
    purchase_days = (
        fact.filter(is_known_purchase())
        .select(CUSTOMER_UNIQUE_ID, purchase_date())
        .distinct()
        .withColumns(
            {
                "before": F.lag(day).over(customer_window),
                "after": F.lead(day).over(customer_window),
            }
        )
    )
    event_dates = purchase_days.select(
        day.alias("bought"),
        F.when(prev_day.isNull(), day).alias("joined"),
        F.when(
            next_day.isNull() | (calendar_days_between(day, next_day) >= days),
            day + days,
        ).alias("lapsed"),
        F.when(calendar_days_between(prev_day, day) >= days, day).alias("returned"),
    )
    return filter_not_null(
        event_dates.unpivot([], event_dates.columns, "event", "day"), "day"
    )
