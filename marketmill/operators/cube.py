"""GMV cube over month, state and category, with exact distinct order and buyer counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmill.functions.fact import (
    CUSTOMER_UNIQUE_ID,
    category,
    is_dated,
    purchase_date,
)
from marketmill.functions.numbers import MONEY_TYPE, zero_if_null
from marketmill.functions.times import month_label, month_start
from marketmill.operators.rows import with_placeholder_row

_DIMENSIONS = ("month", "customer_state", "category")
_GROUPING_FLAGS = ("by_month", "by_state", "by_category")
# Each grouping set is identified by its `grouping_id`: one bit set per rolled-up dimension.
_GROUPING_IDS = range(2 ** len(_DIMENSIONS))
_GRAND_TOTAL_ID = _GROUPING_IDS[-1]


def gmv_cube(fact: DataFrame) -> DataFrame:
    """Return one row per cube cell, subtotal and grand total.

    The `by_*` flags distinguish a rolled-up dimension from a null value.

    `DataFrame.cube` with two distinct counts would shuffle 24 copies of every row. Instead, each
    order and buyer is counted in just one of its cells per subtotal. This makes the counts
    additive like GMV, so subtotals can be rolled up from the aggregated cells.
    """
    is_order = F.col("is_order")
    has_id = F.col("id").isNotNull()
    counts = F.array(
        *(
            F.count_if(has_id & F.col(f"first_{grouping_id}"))
            for grouping_id in _GROUPING_IDS
        )
    )
    cells = (
        _flag_first_occurrences(_build_cell_memberships(fact))
        .groupBy("is_order", *_DIMENSIONS)
        .agg(F.sum("amount").alias("amount"), counts.alias("counts"))
        .select("*", F.posexplode("counts").alias("subset", "count"))
    )
    grouping_exprs = [
        F.col("subset").bitwiseAND(_grouping_bit(name)) == 0 for name in _DIMENSIONS
    ]
    return (
        with_placeholder_row(cells, subset=_GRAND_TOTAL_ID)
        .groupBy(
            *(
                is_grouped.alias(flag)
                for is_grouped, flag in zip(grouping_exprs, _GROUPING_FLAGS)
            ),
            *(
                F.when(is_grouped, F.col(name)).alias(name)
                for is_grouped, name in zip(grouping_exprs, _DIMENSIONS)
            ),
        )
        .agg(
            F.sum("amount").cast("double").alias("gmv_brl"),
            zero_if_null(F.sum(F.when(is_order, F.col("count")))).alias("orders"),
            zero_if_null(F.sum(F.when(~is_order, F.col("count")))).alias("customers"),
        )
        .withColumn("month", month_label(F.col("month")))
        .withColumnRenamed("month", "order_month")
    )


def _grouping_bit(dimension: str) -> int:
    return 1 << _DIMENSIONS[::-1].index(dimension)


def _build_cell_memberships(fact: DataFrame) -> DataFrame:
    """Return one row per entity (order or buyer) and cell it occurs in. Only order rows have GMV."""
    order = F.struct(F.lit(True), "order_id", "item_gmv_brl")
    buyer = F.struct(F.lit(False), CUSTOMER_UNIQUE_ID, F.lit(None))
    entity_schema = f"struct<is_order: boolean, id: string, amount: {MONEY_TYPE}>"
    entities = F.array(order.cast(entity_schema), buyer.cast(entity_schema))
    return (
        fact.filter(is_dated())
        .withColumns({"month": month_start(purchase_date()), "category": category()})
        .select(*_DIMENSIONS, F.inline(entities))
        .groupBy("id", "is_order", *_DIMENSIONS)
        .agg(F.sum("amount").alias("amount"))
    )


def _flag_first_occurrences(memberships: DataFrame) -> DataFrame:
    """Add `first_<grouping_id>` flags, true on one row per entity and group in that grouping set.

    Every proper subset of the dimensions is a prefix of one of their three rotations, so three
    sorts cover all grouping sets. Each window partition has at most one row per cube cell.
    """
    first_flags = {"first_0": F.lit(True)}
    for start in range(len(_DIMENSIONS)):
        rotation = _DIMENSIONS[start:] + _DIMENSIONS[:start]
        window = Window.partitionBy("id", "is_order").orderBy(*rotation)
        is_first = F.row_number().over(window) == 1
        grouping_id = _GRAND_TOTAL_ID
        for name in rotation:
            first_flags.setdefault(f"first_{grouping_id}", is_first)
            is_first |= ~F.col(name).eqNullSafe(F.lag(name).over(window))
            grouping_id -= _grouping_bit(name)
    return memberships.withColumns(first_flags)
