"""Impact of late delivery and shipping distance on freight, delivery time and reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.checkpoints import materialize
from marketmill.functions.fact import category, is_dated, purchase_date, row_weight
from marketmill.functions.numbers import percent, ratio
from marketmill.functions.times import calendar_days_between, elapsed_days, month_label
from marketmill.operators.joins import join_aggregate
from marketmill.operators.ranking import with_cumulative_counts, exact_median
from marketmill.operators.rows import filter_not_null

EARTH_RADIUS_KM = 6371
# Start and end timestamp columns for each fulfilment stage.
STAGES = {
    "approval": ("order_purchase_timestamp", "order_approved_at"),
    "handling": ("order_approved_at", "order_delivered_carrier_date"),
    "transit": ("order_delivered_carrier_date", "order_delivered_customer_date"),
}


def days_late() -> Column:
    """Return calendar days from estimated to actual delivery; zero or less is on time."""
    return calendar_days_between(
        F.col("order_estimated_delivery_date").cast("date"),
        F.col("order_delivered_customer_date").cast("date"),
    )


def late_delivery_review_impact(fact: DataFrame) -> DataFrame:
    """Compute each category's late delivery rate and mean scores for on-time and late items."""
    is_late = F.col("days_late") > 0
    score = F.col("avg_review_score")
    weight = row_weight(fact)
    late_rows = F.sum(F.when(is_late, weight).otherwise(0))

    def weighted_mean_score(condition: Column) -> Column:
        score_weight = F.when(condition & score.isNotNull(), weight)
        return ratio(F.sum(score_weight * score), F.sum(score_weight))

    return (
        filter_not_null(fact.withColumn("days_late", days_late()), "days_late")
        .groupBy(category())
        .agg(
            F.sum(weight).alias("delivered_rows"),
            late_rows.alias("late_rows"),
            percent(late_rows, F.sum(weight)).alias("late_pct"),
            weighted_mean_score(~is_late).alias("on_time_score"),
            weighted_mean_score(is_late).alias("late_score"),
        )
    )


def order_fulfilment_stages(fact: DataFrame) -> DataFrame:
    """Compute started and finished order counts and durations by purchase month, state and stage.

    The median and 90th percentile are exact observed durations, without interpolation.
    """
    time_cols = dict.fromkeys(name for bounds in STAGES.values() for name in bounds)
    stages = (
        F.struct(
            F.lit(stage).alias("stage"),
            F.col(start).alias("start"),
            F.col(end).alias("end"),
        )
        for stage, (start, end) in STAGES.items()
    )
    month = month_label(purchase_date()).alias("order_month")
    durations = (
        filter_not_null(fact.filter(is_dated()), "order_id")
        .select("order_id", "customer_state", *time_cols)
        .distinct()
        .select(month, "customer_state", F.inline(F.array(*stages)))
        .filter(F.col("start").isNotNull())
        .groupBy(
            F.struct("order_month", "customer_state", "stage").alias("cell"),
            F.col("end").isNotNull().alias("is_finished"),
            elapsed_days(F.col("start"), F.col("end")).alias("days"),
        )
        .count()
    )
    count = F.col("count")

    def percentile(pct: int) -> Column:
        reaches_rank = 100 * (F.col("rows_below") + count) >= pct * F.col("group_rows")
        return F.min(F.when(reaches_rank, F.col("days")))

    return (
        with_cumulative_counts(durations, ["cell", "is_finished"], "days")
        .groupBy("cell.order_month", "cell.customer_state", "cell.stage")
        .agg(
            F.sum(count).alias("started"),
            F.sum(F.when(F.col("is_finished"), count).otherwise(0)).alias("finished"),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
        )
    )


def geocode_postal_prefixes(geolocation: DataFrame) -> DataFrame:
    """Compute each postal `prefix`'s `position` (lat, lng) as the median of its in-range points.

    Unlike the mean, the median is robust to outliers such as (0, 0) or sign-flipped coordinates.
    """
    points = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("prefix"),
        F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"),
    ).filter(F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180))
    axes = ["lat", "lng"]
    coordinates = filter_not_null(points, "prefix").unpivot(
        "prefix", axes, "axis", "degrees"
    )
    medians = exact_median(coordinates, ["prefix", "axis"], "degrees")
    position = F.struct(
        *(
            F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(axis)
            for axis in axes
        )
    )
    return medians.groupBy("prefix").agg(position.alias("position"))


def haversine_km(origin: Column, destination: Column) -> Column:
    """Return the haversine distance in km between two positions, or null if either is null."""
    haversine = F.pow(F.sin(F.radians(destination.lat - origin.lat) / 2), 2) + (
        F.cos(F.radians(origin.lat))
        * F.cos(F.radians(destination.lat))
        * F.pow(F.sin(F.radians(destination.lng - origin.lng) / 2), 2)
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def shipping_distance_bands(
    fact: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
    band_km: int = 250,
) -> DataFrame:
    """Average freight, delivery time and review score by seller-to-buyer distance band.

    The band is null if the distance is unknown. `geolocation` must already be staged. Sellers and
    customers with several addresses use their smallest postal prefix.
    """
    positions = materialize(geocode_postal_prefixes(geolocation))
    origins = _geocode_parties(
        sellers, "seller_id", "seller_zip_code_prefix", positions, "origin"
    )
    destinations = _geocode_parties(
        customers, "customer_id", "customer_zip_code_prefix", positions, "destination"
    )
    items = join_aggregate(filter_not_null(fact, "seller_id"), origins, "seller_id")
    distance = haversine_km(F.col("origin"), F.col("destination"))
    return (
        join_aggregate(items, destinations, "customer_id")
        .groupBy((F.floor(distance / band_km) * band_km).alias("band_km"))
        .agg(
            F.count("*").alias("item_rows"),
            F.avg(F.col("freight_value_brl").cast("double")).alias("avg_freight_brl"),
            F.avg("delivery_days").alias("avg_delivery_days"),
            F.avg("avg_review_score").alias("avg_review_score"),
        )
    )


def _geocode_parties(
    parties: DataFrame, key: str, prefix_col: str, positions: DataFrame, output_col: str
) -> DataFrame:
    addresses = parties.groupBy(key).agg(F.min(prefix_col).alias("prefix"))
    return addresses.join(positions, "prefix").select(
        key, F.col("position").alias(output_col)
    )
