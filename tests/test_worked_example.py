"""Test the most error-prone business rules against hand-calculated results for eight orders."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from marketmill import Marketplace
from marketmill.checkpoints import materialize
from marketmill.operators import (
    churn,
    cohorts,
    demand,
    geography,
    model,
    revenue,
    rfm,
    sellers,
)
from marketmill.sources.feeds import ORDERS
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def market(spark, example_dir):
    return Marketplace.from_folder(spark, example_dir)


@pytest.fixture(scope="module")
def fact(market):
    return materialize(market.fact())


def collect_rows(df, *columns):
    return [tuple(row) for row in df.select(*columns or "*").collect()]


def test_fact_matches_declared_schema(fact):
    assert (
        fact.schema.simpleString()
        == StructType.fromDDL(model.FACT_SCHEMA).simpleString()
    )


def test_order_values_repeat_on_every_item(fact):
    first_order_df = fact.filter("order_id = 'o1'")
    payments = collect_rows(
        first_order_df, "payment_value_usd", "payment_installment_count"
    )
    assert payments == [(Decimal("11.01"), 2)] * 3
    assert (
        collect_rows(first_order_df, "delivery_days", "avg_review_score")
        == [(1.5, 4.5)] * 3
    )


def test_order_without_items_keeps_one_row_with_null_item_columns(fact):
    rows = collect_rows(
        fact.filter("order_id = 'o4'"), *model.ITEM_COLUMNS, "review_count"
    )
    assert rows == [(None,) * 10]


def test_usd_rate_is_configurable(spark, example_dir):
    fact_df = Marketplace.from_folder(spark, example_dir, usd_rate=0.25).fact()
    usd_amounts = collect_rows(
        fact_df.filter("order_id = 'o2'"), "item_gmv_usd", "payment_value_usd"
    )
    assert usd_amounts == [(Decimal("7.52"), Decimal("7.52"))]


def test_mom_growth_skips_missing_months(fact):
    unknown_category_df = revenue.category_gmv_by_month(fact).filter(
        "category = 'unknown'"
    )
    assert collect_rows(
        unknown_category_df, "order_month", "gmv_brl", "mom_growth_pct"
    ) == [
        ("2018-01", None, None),
        ("2018-02", 10.0, None),
        ("2018-05", 200.0, 1900.0),
        ("2018-06", 100.0, -50.0),
    ]


def test_item_usd_is_rounded_before_aggregation(fact):
    assert collect_rows(revenue.top_categories_total_gmv(fact)) == [
        ("unknown", 310.0, 62.0, 4),
        ("bedding", 110.0, 22.0, 3),
        ("beauty", 50.1, 10.01, 2),
    ]


def test_kpis_count_each_order_once_per_category(fact):
    assert collect_rows(
        revenue.category_kpis(revenue.top_categories_total_gmv(fact))
    ) == [(3, 470.1, 9)]


def test_funnel_threshold_is_inclusive(fact):
    assert collect_rows(revenue.conversion_funnel_by_category(fact, min_orders=3)) == [
        ("unknown", 4, 3, 1, 75.0, 25.0),
        ("bedding", 3, 2, 1, 66.67, 33.33),
    ]


@pytest.mark.parametrize(
    ("chosen", "expected"),
    [
        (None, {"unknown"}),
        (["beauty"], {"beauty"}),
        ([], {"unknown", "bedding", "beauty"}),
    ],
)
def test_trend_selects_top_n_or_specified_categories(fact, chosen, expected):
    monthly_df = revenue.category_gmv_by_month(fact)
    totals_df = revenue.top_categories_total_gmv(fact)
    trend_df = revenue.monthly_trend_top_categories(
        monthly_df, totals_df, n=1, categories=chosen
    )
    assert {category for (category,) in collect_rows(trend_df, "category")} == expected


def test_seller_averages_are_item_weighted_and_depend_on_filter(fact):
    assert collect_rows(sellers.seller_performance(fact, min_orders=1)) == [
        ("s2", 320.0, 5, 2.25, 4.5),
        ("s1", 150.1, 3, 3.75, 3.25),
    ]
    assert collect_rows(sellers.delivery_time_vs_rating(fact, min_orders=1)) == [
        ("s1", 3.75, 3.25, 3),
        ("s2", 1.5, 4.5, 1),
    ]


def test_state_ranking_excludes_groups_below_min_orders(fact):
    state_category_df = geography.geographic_category_demand(fact, min_orders=2)
    assert collect_rows(geography.top_states_by_gmv(state_category_df)) == [
        ("PR", 210.0)
    ]


def test_retention_omits_inactive_months(fact):
    january_df = cohorts.cohort_retention(fact).filter(
        "cohort_month = date '2018-01-01'"
    )
    assert collect_rows(january_df, "cohort_index", "retention_rate_pct") == [
        (0, 100.0),
        (2, 50.0),
    ]
    assert collect_rows(cohorts.retention_matrix(january_df, 3)) == [
        (date(2018, 1, 1), 100, None, 50, None)
    ]


def test_exactly_90_inactive_days_counts_as_churn(fact):
    churned = collect_rows(
        churn.churn_90_plus_days(fact), "customer_unique_id", "days_since_last_order"
    )
    assert churned == [("u3", 146), ("u5", 122), ("u1", 90)]


def test_rfm_deduplicates_identical_items_and_breaks_ties_by_customer(fact):
    assert collect_rows(rfm.rfm_metrics(fact)) == [
        ("u6", 33, 1, 200.0, 5, 4, 5, "Champions"),
        ("u4", 0, 1, 100.0, 5, 2, 4, "Potential"),
        ("u1", 90, 2, 75.08, 3, 5, 3, "Loyal"),
        ("u2", 89, 1, 70.0, 4, 1, 2, "Potential"),
        ("u5", 122, 1, 10.0, 2, 3, 1, "At-Risk"),
        ("u3", 146, 1, None, 1, 1, 1, "Lost"),
    ]


def test_demand_excludes_cancelled_and_null_status_orders(fact):
    assert collect_rows(demand.weekly_category_gmv(fact)) == [
        (date(2018, 1, 1), "beauty", 20.04),
        (date(2018, 1, 1), "bedding", 35.0),
        (date(2018, 3, 5), "beauty", 30.06),
        (date(2018, 4, 30), "unknown", 200.0),
        (date(2018, 5, 28), "unknown", 100.0),
    ]


def test_weekly_gaps_are_filled_within_each_category_date_range(fact):
    filled_df = demand.weekly_series_filled(demand.weekly_category_gmv(fact))
    week_counts = filled_df.groupBy("category").count().collect()
    assert_same_rows(week_counts, [("beauty", 10), ("bedding", 1), ("unknown", 5)])
