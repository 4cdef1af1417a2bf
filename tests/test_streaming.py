"""Test that streaming results match batch results across micro-batches, restarts and replays."""

import csv
import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from marketmill.plans import sql
from marketmill.sources import feeds
from marketmill.streaming import upserts
from marketmill.streaming.customer_activity import (
    read_customer_activity,
    extract_activity_events,
)
from marketmill.streaming.following import start_stream
from marketmill.streaming.payment_totals import read_payment_totals
from marketmill.streaming.seller_ratings import read_seller_ratings
from marketmill.streaming.staging import read_staged, start_staging
from marketmill.streaming.weekly_demand import read_weekly_demand
from tests import made_up
from tests.comparing import assert_matches_sql
from tests.test_scaling import LARGE_SCALE_CONF, largest_task_share, explain_plan

ROWS = made_up.generate_dirty_feeds()
FILE_COUNT = 4
# Stream name -> (source feeds, output reader, reference SQL statement the output must match).
CASES = {
    "orders": (
        [feeds.ORDERS],
        partial(read_staged, feed=feeds.ORDERS),
        "coerce_timestamps",
    ),
    "payment_totals": ([feeds.PAYMENTS], read_payment_totals, "fct_order_payment_agg"),
    "weekly_demand": (
        [feeds.ORDERS, feeds.ITEMS],
        read_weekly_demand,
        "weekly_item_gmv",
    ),
    "seller_ratings": ([feeds.REVIEWS], read_seller_ratings, "seller_ratings"),
    "customer_activity": ([feeds.ORDERS], read_customer_activity, "customer_activity"),
}


@pytest.fixture(autouse=True)
def few_state_partitions(settings):
    with settings({"spark.sql.shuffle.partitions": "3"}):
        yield


def write_stream_files(input_dir, source_feeds, file_indices):
    for feed in source_feeds:
        for i in file_indices:
            path = input_dir / feeds.parquet_name(feed) / f"{i}.parquet"
            made_up.write_parquet(path, feed, ROWS[feed][i::FILE_COUNT])


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_stream_parses_each_file_with_its_own_header(
    spark, messy_dir, tmp_path, quoting
):
    input_dir = tmp_path / "order_reviews.csv"
    target = tmp_path / "target"
    rows = ROWS[feeds.REVIEWS]
    input_dir.mkdir()

    def write_and_ingest(name, columns, rows):
        with open(input_dir / name, "w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(file, columns, quoting=quoting)
            writer.writeheader()
            writer.writerows(rows)
        start_staging(spark, feeds.REVIEWS, input_dir, target).wait()

    for i, columns in enumerate(
        [sorted(feeds.REVIEWS.declared), feeds.REVIEWS.declared]
    ):
        write_and_ingest(f"part [{i}] 100%.csv", columns, rows[i::2])
    staged_df = read_staged(spark, feeds.REVIEWS, target)
    assert_matches_sql(staged_df, messy_dir, "from $fill_missing_text")


def test_rows_are_deduplicated_before_reaching_state_store(spark, tmp_path):
    payments = [{"order_id": f"o{max(i, 1000)}"} for i in range(3000)]
    path = tmp_path / feeds.parquet_name(feeds.PAYMENTS) / "0.parquet"
    made_up.write_parquet(path, feeds.PAYMENTS, payments)
    job = start_stream(spark, "payment_totals", tmp_path, tmp_path / "target")
    job.wait()
    assert [progress.numInputRows for progress in job.queries[-1].recentProgress] == [
        2000
    ]


@pytest.mark.parametrize(
    ("orders", "cut"), [(5, "PushedFilters: .*In"), (500, "Broadcast.*LeftSemi")]
)
def test_customers_are_filtered_to_batch_keys_before_shuffle(
    spark, messy, settings, orders, cut
):
    batch_df = messy.staged(feeds.ORDERS).limit(orders)
    customers_df = messy.raw(feeds.CUSTOMERS).select(
        "customer_id", "customer_unique_id"
    )
    with settings({**LARGE_SCALE_CONF, "spark.sql.maxMetadataStringLength": "1000"}):
        plan = explain_plan(extract_activity_events(batch_df, customers_df))
    (scan_stage,) = (
        stage for stage in plan.split("Exchange hash") if "FileScan" in stage
    )
    assert re.search(cut, scan_stage)


def test_skewed_customer_key_is_split_across_tasks(spark, settings):
    customer_id = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).cast("string")
    orders_df = spark.range(60_000, numPartitions=16).select(
        F.md5(F.col("id").cast("string")).alias("order_id"),
        customer_id.alias("customer_id"),
        F.lit("2024-01-01").cast("timestamp_ntz").alias("order_purchase_timestamp"),
    )
    customers_df = spark.range(60_000).selectExpr(
        "string(id) customer_id", "id customer_unique_id"
    )
    with settings(LARGE_SCALE_CONF):
        events_df = extract_activity_events(orders_df, customers_df)
        assert len(events_df.collect()) == 100_000
        assert (
            "skew=true" in explain_plan(events_df)
            and largest_task_share(events_df) < 0.1
        )


def test_upserts_keep_latest_row_per_key_in_bounded_storage(spark, tmp_path):
    table = upserts.UpsertTable("counts", "name string, value bigint", keys=["name"])
    failing_df = spark.sql(
        "select 'a' as name, bigint(raise_error('stopped')) as value"
    )
    expected = {}
    for batch_id, names in enumerate(
        [["a", None], ["b"], [], [None], ["a", "c"], ["c"], ["d"]]
    ):
        updates_df = spark.createDataFrame(
            [(name, batch_id) for name in names], table.schema
        )
        with pytest.raises(Exception, match="stopped"):
            table.upsert(failing_df, tmp_path, batch_id)
        assert dict(table.read(spark, tmp_path).collect()) == expected

        table.upsert(updates_df, tmp_path, batch_id)
        assert dict(table.before(spark, tmp_path, batch_id).collect()) == expected
        expected.update(dict.fromkeys(names, batch_id))
    assert dict(table.read(spark, tmp_path).collect()) == expected
    assert len(list((tmp_path / "counts").iterdir())) <= 4 * (batch_id + 1).bit_length()


def test_upsert_write_amplification_is_logarithmic():
    rewritten_batches = 0
    for batch_id in range(1024):
        latest_run, previous_run, *_ = [*upserts._active_runs_before(batch_id + 1), -1]
        rewritten_batches += latest_run - previous_run
        assert upserts._run_slot_name(batch_id) not in map(
            upserts._run_slot_name, upserts._active_runs_before(batch_id)
        )
    assert rewritten_batches == 1024 * 6
    assert len(set(map(upserts._run_slot_name, range(1024)))) <= 4 * 10
