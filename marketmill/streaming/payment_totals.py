"""Incrementally update each order's payment totals as payments arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmill.functions.numbers import DEFAULT_USD_RATE, MONEY_TYPE
from marketmill.operators.model import fct_order_payment_agg
from marketmill.sources.feeds import DIGEST_COLUMN, PAYMENTS
from marketmill.streaming.arrivals import TriggerConfig, StreamingJob
from marketmill.streaming.upserts import UpsertTable

TOTALS_TABLE = UpsertTable(
    "payment_totals",
    f"order_id string, payment_value_brl {MONEY_TYPE}, payment_value_usd {MONEY_TYPE}, "
    "payment_installment_count bigint, max_payment_installments bigint",
    keys=["order_id"],
)


def start_payment_totals(
    spark: SparkSession,
    payments_dir: str,
    target: str,
    trigger: TriggerConfig = TriggerConfig(),
    usd_rate: float = DEFAULT_USD_RATE,
) -> StreamingJob:
    """Apply the batch aggregation to the stream and upsert each micro-batch's changed orders."""
    job = StreamingJob(spark, target, trigger)
    payments = job.arrivals(
        PAYMENTS, payments_dir, lambda df: df[[DIGEST_COLUMN, *PAYMENTS.required]]
    )
    return job.start(
        job.writer(
            fct_order_payment_agg(payments.dropDuplicates([DIGEST_COLUMN]), usd_rate)
        )
        .outputMode("update")
        .foreachBatch(
            lambda batch_df, batch_id: TOTALS_TABLE.upsert(batch_df, target, batch_id)
        )
    )


def read_payment_totals(spark: SparkSession, target: str) -> DataFrame:
    """Return one row per order as of the last completed batch."""
    return TOTALS_TABLE.read(spark, target)
