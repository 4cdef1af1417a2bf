"""Test that jobs stay within their limits on shuffle bytes written per order."""

import hashlib
import json

import pytest

from marketmill import Marketplace
from marketmill.jobs import warehouse
from marketmill.jobs.business_reports import save_business_reports
from marketmill.jobs.customer_reports import save_customer_reports
from marketmill.operators.joins import has_hot_key
from marketmill.plans import publishing
from marketmill.sources import feeds
from marketmill.sources.csv import csv_name, read_csv_feed
from tests import made_up

ORDER_COUNT = 8000


def make_id(*parts):
    return hashlib.md5(repr(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def feed_dir(tmp_path_factory):
    """Write synthetic feeds of single-item orders with IDs of realistic length."""
    id_cols = (
        "order_id customer_id customer_unique_id product_id seller_id review_id".split()
    )
    defaults = {
        "order_purchase_timestamp": "2024-01-01 10:00:00",
        "order_status": "delivered",
    }
    orders = [
        defaults | {column: make_id(column, i) for column in id_cols}
        for i in range(ORDER_COUNT)
    ]
    rows = {
        feed: [{name: order.get(name) for name in feed.declared} for order in orders]
        for feed in feeds.FACT_FEEDS
    }
    return made_up.write_feeds(tmp_path_factory.mktemp("feeds"), rows)


@pytest.fixture
def bytes_per_order(spark, settings, tmp_path_factory):
    """Disable auto-broadcast and yield a function returning shuffle bytes per order so far."""
    context = spark._jsc.sc()
    log_dir = tmp_path_factory.mktemp("events")
    log_conf = context.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
        "test",
        context.applicationAttemptId(),
        spark._jvm.java.net.URI(log_dir.as_uri()),
        log_conf,
    )

    def get_shuffle_bytes_per_order():
        context.listenerBus().waitUntilEmpty()
        events = map(json.loads, next(log_dir.glob("test*")).read_bytes().splitlines())
        task_metrics = (
            event["Task Metrics"] for event in events if "Task Metrics" in event
        )
        return (
            sum(
                m["Shuffle Write Metrics"]["Shuffle Bytes Written"]
                for m in task_metrics
            )
            / ORDER_COUNT
        )

    listener.start()
    context.addSparkListener(listener)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield get_shuffle_bytes_per_order
    context.removeSparkListener(listener)
    listener.stop()


@pytest.mark.parametrize(
    ("query", "limit"),
    [
        (publishing.dashboard_extracts, 1600),
        (publishing.warehouse_named_query, 1700),
        (publishing.cohort_rfm_reports, 1400),
        (publishing.business_insight_reports, 1000),
        (publishing.chart_trend_lines, 1000),
    ],
)
def test_reports_from_feeds_stay_within_shuffle_limit(
    spark, feed_dir, bytes_per_order, query, limit
):
    query(spark, feed_dir)
    assert 0 < bytes_per_order() < limit


def test_full_load_stays_within_shuffle_limit(
    spark, feed_dir, bytes_per_order, tmp_path
):
    market = Marketplace.from_folder(spark, feed_dir)
    warehouse.load_rows(
        spark, {feed: market.raw(feed) for feed in feeds.FACT_FEEDS}, tmp_path
    )
    assert 0 < bytes_per_order() < 1800


def test_full_load_avoids_extra_shuffle_on_write(
    spark, feed_dir, bytes_per_order, tmp_path
):
    market = Marketplace.from_folder(spark, feed_dir)
    warehouse.load_rows(
        spark, {feed: market.raw(feed) for feed in feeds.FACT_FEEDS}, tmp_path
    )
    assert 0 < bytes_per_order() < 1000


def test_multiline_csv_record_does_not_shuffle_other_records(
    spark, bytes_per_order, tmp_path
):
    # Synthetic category names.
    feed = feeds.TRANSLATIONS
    records = [f"{make_id(n)},{make_id(-n)}" for n in range(ORDER_COUNT)]
    lines = [",".join(feed.declared), '"two\nlines",x', *records]
    (tmp_path / csv_name(feed)).write_text("\n".join(lines))
    translations = dict(read_csv_feed(spark, str(tmp_path), feed).collect())
    assert len(translations) == ORDER_COUNT + 1 and translations["two\nlines"] == "x"
    assert 0 < bytes_per_order() < 5


def test_has_hot_key_flags_only_skewed_data(spark):
    uniform_df = spark.range(60_000)
    assert not has_hot_key(uniform_df, "id") and not has_hot_key(
        uniform_df.limit(0), "id"
    )
    assert has_hot_key(uniform_df.selectExpr("least(id, 30000) as id"), "id")


@pytest.fixture(scope="module")
def stored_fact(spark, feed_dir, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    warehouse.store_fact(Marketplace.from_folder(spark, feed_dir).fact(), warehouse_dir)
    return warehouse_dir


def test_customer_reports_sort_packed_customer_ids(
    spark, stored_fact, bytes_per_order, tmp_path
):
    save_customer_reports(spark, stored_fact, str(tmp_path))
    assert 0 < bytes_per_order() < 260


def test_business_reports_group_by_packed_seller_ids(
    spark, stored_fact, bytes_per_order, tmp_path
):
    save_business_reports(spark, stored_fact, str(tmp_path))
    assert 0 < bytes_per_order() < 100
