"""Test that query plans scale to large, skewed inputs."""

import io
import re
from contextlib import redirect_stdout
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from marketmill import checkpoints
from marketmill.operators import joins
from marketmill.plans import customers, forecasts, reviews, sales, staging
from marketmill.sources import feeds
from tests.comparing import assert_same_rows

ROW_COUNT = 60_000
# Simulate large tables: disable auto-broadcast and lower AQE thresholds to detect skew in small data.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def explain_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def largest_task_share(df):
    sizes = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.hash("*")))
        .collect()
    )
    return max(size for _, size, _ in sizes) / sum(size for _, size, _ in sizes)


def split_join(parents, children):
    childless_keys = joins.find_childless_keys(parents, children, "key")
    return joins.left_join_children(parents, children, "key", childless_keys)


def make_skewed_df(spark, hot_key):
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id") % 5000)
    return spark.range(ROW_COUNT, numPartitions=16).select(
        key.alias("key"), F.xxhash64("id").alias("v")
    )


def test_parent_child_join_splits_skewed_partition(spark, settings):
    parents = spark.range(6000).select(
        F.col("id").alias("key"), F.hash("id").alias("name")
    )
    children = make_skewed_df(spark, 7)
    with settings(LARGE_SCALE_CONF):
        assert largest_task_share(parents.join(children, "key", "left")) > 0.3
        assert largest_task_share(split_join(parents, children)) < 0.1


def test_category_counts_avoid_skew_from_large_order(spark, messy, settings):
    order_id = F.concat(F.lit("o"), F.col("key") % 900).alias("order_id")
    items = make_skewed_df(spark, 7).select(
        order_id,
        F.col("v").alias("order_item_id"),
        F.expr("'p' || pmod(v, 60) as product_id"),
    )
    market = messy.replacing({feeds.ITEMS: feeds.conform_to_schema(items, feeds.ITEMS)})
    with settings({**LARGE_SCALE_CONF, "spark.sql.adaptive.skewJoin.enabled": "false"}):
        assert largest_task_share(market.sales()) > 0.25
        assert largest_task_share(market.category_counts()) < 0.1


def test_skew_is_detected_with_thousands_of_partitions(spark, settings):
    skewed_df = make_skewed_df(spark, 7)
    lookup_df = spark.range(6000).select(
        F.col("id").alias("key"), F.hash("id").alias("name")
    )
    with settings({**LARGE_SCALE_CONF, "spark.sql.shuffle.partitions": "2100"}):
        assert (
            largest_task_share(joins.join_aggregate(skewed_df, lookup_df, "key")) < 0.1
        )


@pytest.mark.parametrize("hot", [7, None])
def test_join_aggregate_splits_skewed_partition(spark, settings, hot):
    skewed_df = make_skewed_df(spark, hot)
    counts_df = skewed_df.groupBy("key").count()
    with settings(LARGE_SCALE_CONF):
        assert largest_task_share(skewed_df.join(counts_df, "key", "left")) > 0.3
        assert (
            largest_task_share(joins.join_aggregate(skewed_df, counts_df, "key")) < 0.1
        )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10**6, True), (10**3, False)])
def test_key_set_is_broadcast_only_within_size_limit(
    spark, settings, monkeypatch, limit, is_broadcast
):
    df = spark.range(500).select(F.col("id").cast("string"))
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    with settings(LARGE_SCALE_CONF):
        matched_df = df.join(
            joins.build_key_set(df.where("id < 100"), "id"), "id", "semi"
        )
        assert ("Broadcast" in explain_plan(matched_df), matched_df.count()) == (
            is_broadcast,
            100,
        )


def test_skew_aware_joins_match_plain_left_join(spark):
    left = [("a", 1), ("a", 2), ("b", 3), ("b", 3), ("", 4), (None, 5), (None, 6)]
    parents = spark.createDataFrame(left, "key string, parent int")
    right = [("a", 1), ("a", 1), ("", None), ("z", 2), (None, 3)]
    children = spark.createDataFrame(right, "key string, child int")
    expected = parents.join(children, "key", "left").collect()
    assert_same_rows(split_join(parents, children).collect(), expected)
    assert_same_rows(joins.join_aggregate(parents, children, "key").collect(), expected)


@pytest.mark.parametrize(
    "query",
    [
        staging.fact_orders,
        staging.feed_integrity_audit,
        sales.gmv_cube,
        reviews.seller_rolling_scorecard,
        reviews.price_decile_ratings,
        reviews.shipping_distance_bands,
        customers.cohort_retention,
        customers.repeat_purchase_rate,
        customers.rfm_metrics,
        customers.reactivation_targets,
        forecasts.holdout_split,
    ],
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(spark, messy_dir, query):
    plan = explain_plan(query(spark, messy_dir))
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|Python|Pandas", plan
    )


def test_each_series_is_fitted_once(spark, messy_dir):
    assert (
        explain_plan(forecasts.forecast_rolling_backtest(spark, messy_dir)).count(
            "EvalPython"
        )
        == 1
    )


def test_model_fitting_is_parallelized_across_cores(spark, messy_dir, settings):
    cores = spark.sparkContext.defaultParallelism
    with settings({"spark.sql.shuffle.partitions": str(cores)}):
        fits = forecasts.sarima_fit(spark, messy_dir)
        rows = fits.select(F.spark_partition_id(), "ar").collect()
    assert len({partition_id for partition_id, _ in rows}) == min(cores, len(rows))


def test_cohort_retention_prunes_unused_columns(spark, messy_dir):
    plan = explain_plan(customers.cohort_retention(spark, messy_dir), "formatted")
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "customer_id:string,order_purchase_timestamp:string",
        "customer_id:string,customer_unique_id:string",
    ]


def test_filters_are_pushed_down_through_staging(spark, messy_dir):
    plan = explain_plan(reviews.seller_performance(spark, messy_dir), "formatted")
    assert re.search(r"PushedFilters: .*IsNotNull\(seller_id\)", plan)


def test_childless_order_lookup_scans_only_order_id(messy):
    assert (
        explain_plan(messy.fact(), "formatted").count(
            "ReadSchema: struct<order_id:string>"
        )
        == 2
    )


def test_checkpoints_use_configured_directory(spark):
    assert checkpoints.new_scratch_path(spark, "x").startswith(
        spark.conf.get(checkpoints.CHECKPOINT_DIR_CONF)
    )


def test_cluster_without_shared_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=checkpoints.CHECKPOINT_DIR_CONF):
        checkpoints.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
