"""Test fitted models against dense linear algebra and risk predictions on held-out labels."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketmill import Marketplace
from marketmill.checkpoints import materialize
from marketmill.functions.fact import is_known_purchase, purchase_date
from marketmill.operators import clustering, pricing, propensity
from marketmill.plans import customers, reviews
from tests.comparing import assert_matches_sql

MODELS = [
    customers.rfm_clusters,
    customers.churn_propensity,
    customers.approx_rfm_scores,
    reviews.low_review_risk,
    reviews.seller_adjusted_rating,
]


@pytest.fixture(params=["small_dir", "messy_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def fact(spark, large_dir):
    return materialize(Marketplace.from_folder(spark, large_dir).reviewed_sales())


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_review_score_regression_is_null_without_unique_solution(spark):
    cases = {
        "collinear": lambda n: (n * 1.1, n * 0.33 + 2, n % 7 / 3, n % 5),
        "constant freight": lambda n: (n * 1.1, 0.1, n % 7 / 3, n % 5),
        "constant score": lambda n: (n * 1.1, n % 4, n % 7 / 3, 4.1),
    }
    rows = [
        (name, *map(float, make_row(n)))
        for name, make_row in cases.items()
        for n in range(60)
    ]
    columns = [
        "item_price_brl",
        "freight_value_brl",
        "delivery_days",
        "avg_review_score",
    ]
    fact_df = spark.createDataFrame(rows, ["product_category_name_english", *columns])
    fits = {
        fit.category: fit[2:] for fit in pricing.review_score_drivers(fact_df).collect()
    }
    assert fits["collinear"] == fits["constant freight"] == (None,) * 5
    assert fits["constant score"] == pytest.approx((4.1, 0, 0, 0, None))


@pytest.mark.parametrize(
    "days", [[1], [1, 1, 1], [1, 2], [1, 1, 2, 2, 9], [1, 2, 3, 4, 5]]
)
def test_up_to_five_distinct_rfm_profiles_get_separate_clusters(spark, days):
    rows = [
        (f"u{n}", f"o{n}", datetime(2024, 1, day), None) for n, day in enumerate(days)
    ]
    fact_df = spark.createDataFrame(
        rows,
        "customer_unique_id string, order_id string, order_purchase_timestamp timestamp_ntz, "
        "item_gmv_brl decimal(18,2)",
    )
    clusters = (
        clustering.rfm_clusters(fact_df).select("recency", "cluster_id").distinct()
    )
    assert [cluster for _, cluster in sorted(clusters.collect())] == [1, 2, 3, 4, 5][
        : len({*days})
    ]


def test_churn_probability_is_accurate_and_calibrated(fact, large_dir):
    scored_df = propensity.churn_propensity(fact)
    assert_matches_sql(
        scored_df.drop("churn_probability"),
        large_dir,
        """
        select person as customer_unique_id, min(age) filter (age >= 0) as idle_days,
            min(age) >= 0 as churned
        from (select person, max(day) over () - day - 90 as age from $purchases)
        group by person having idle_days is not null
        """,
    )
    scored_pdf = scored_df.toPandas()
    baseline_auc = area_under_roc(scored_pdf.idle_days, scored_pdf.churned)
    assert (
        area_under_roc(scored_pdf.churn_probability, scored_pdf.churned) >= baseline_auc
    )
    assert scored_pdf.churn_probability.mean() == pytest.approx(
        scored_pdf.churned.mean(), abs=0.02
    )


def test_churn_probability_ignores_purchases_after_the_cutoff(fact):
    max_date = F.lit(
        fact.where(is_known_purchase()).agg(F.max(purchase_date())).first()[0]
    )
    filtered_df = fact.where(
        ~F.datediff(max_date, purchase_date()).between(1, 89)
    ).repartition(3)
    expected, actual = (
        propensity.churn_propensity(df).drop("churned") for df in (fact, filtered_df)
    )
    assert sorted(expected.collect()) == sorted(actual.collect())


def test_review_risk_ignores_the_reviews_of_scored_orders(fact):
    risk_df = propensity.low_review_risk(fact).select("order_id", "risk")
    score = F.col("avg_review_score")
    flipped_df = fact.join(risk_df, "order_id", "left").withColumn(
        "avg_review_score", F.when(F.col("risk").isNull(), score).otherwise(6 - score)
    )
    rescored_df = propensity.low_review_risk(flipped_df).select("order_id", "risk")
    assert sorted(rescored_df.collect()) == sorted(risk_df.collect())


@pytest.mark.parametrize("model", MODELS)
def test_models_handle_empty_and_small_inputs(spark, empty_dir, example_dir, model):
    assert model(spark, empty_dir).count() == 0
    rows = model(spark, example_dir).collect()
    assert rows and None not in [row[-1] for row in rows]
