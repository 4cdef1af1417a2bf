"""Split the order feed into accepted rows and quarantined rows with a rejection reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.checkpoints import materialize
from marketmill.concurrency import run_concurrently
from marketmill.operators.quality import validate_orders
from marketmill.sources.tables import write_table

ACCEPTED = "orders_accepted"
QUARANTINED = "orders_quarantined"


def quarantine_orders(
    raw_orders: DataFrame, warehouse: str
) -> tuple[DataFrame, DataFrame]:
    """Validate orders, then overwrite and return the accepted and quarantined tables.

    Both keep the raw strings, so an invalid row can be fixed and resubmitted. Together they
    contain each distinct input row exactly once.
    """
    validated = materialize(validate_orders(raw_orders))
    is_valid = F.col("reason").isNull()
    accepted, quarantined = run_concurrently(
        raw_orders.sparkSession,
        [
            lambda: write_table(
                validated.filter(is_valid).drop("reason"), warehouse, ACCEPTED
            ),
            lambda: write_table(validated.filter(~is_valid), warehouse, QUARANTINED),
        ],
    )
    return accepted, quarantined
