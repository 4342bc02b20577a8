"""The five models: base rides, silver rides, ride fact, location dimension, daily metrics.

Each model is a plain ``DataFrame -> DataFrame`` function, so a refresh is one
logical plan that Catalyst optimizes end to end: the silver filters are pushed
below the dedup aggregation into the staging scan, unused staging columns are
never read, and the calendar fields parse the pickup text once.

Shuffles: base dedup (on the ride key), location dedup (on the point) and the
daily aggregation (on the date). All three combine rows map-side first, so a
hot ride key or a busy taxi stand does not concentrate raw rows in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridelake.functions import geo, timeparts
from ridelake.functions.numtext import location_id, ride_id_of
from ridelake.functions.rounding import (
    MEASURE_TYPE, exact_sum, finite_or_null, mean2, ratio2, round2, round2_decimal)
from ridelake.operators.dedup import distinct_points, latest_per_key
from ridelake.schemas import COORDINATES, FACT_COLUMNS, RIDE_KEY

# Trip duration assumed for every ride, in minutes.
TRIP_DURATION_MINUTES = 15

# Flat-earth kilometres per degree of latitude.
KM_PER_DEGREE = 111.0


def run_clock(run_time: datetime | None = None) -> Column:
    """The audit time of a run: a supplied instant, or the query's current time."""
    return F.lit(run_time).cast("timestamp") if run_time is not None else F.current_timestamp()


def base_rides(staging: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Deduplicated rides: one row per ride key with its latest load time.

    The ride key is the raw pickup text, the four coordinates, the party size
    and the fare; text compares exactly, NULL equals NULL and NaN equals NaN.
    """
    latest = latest_per_key(staging.select(*RIDE_KEY, "ingestion_timestamp"), RIDE_KEY,
                            "ingestion_timestamp")
    return latest.select(*RIDE_KEY, "ingestion_timestamp", run_clock(run_time).alias("dbt_loaded_at"))


def has_required_fields(df_cols=None) -> Column:
    """Pickup time and all four coordinates present (NaN counts as present)."""
    cond = F.col("pickup_datetime").isNotNull()
    for c in COORDINATES:
        cond = cond & F.col(c).isNotNull()
    return cond


def pickup_in_city() -> Column:
    return geo.in_city(F.col("pickup_longitude"), F.col("pickup_latitude"))


def trip_distance_km(plon: Column, plat: Column, dlon: Column, dlat: Column) -> Column:
    """111 * sqrt(dlat^2 + (dlon * cos(pickup latitude))^2), rounded to 2 places."""
    d_lat = plat - dlat
    d_lon = (plon - dlon) * F.cos(F.radians(plat))
    return round2(F.lit(KM_PER_DEGREE) * F.sqrt(F.pow(d_lat, 2) + F.pow(d_lon, 2)))


def silver_rides(base: DataFrame, run_time: datetime | None = None,
                 trip_minutes: int = TRIP_DURATION_MINUTES) -> DataFrame:
    """Cleaned, keyed, enriched rides whose pickup lies inside the city.

    The geofence is written as range predicates on the raw columns (not as a
    test of the computed label) so that it is pushed into the Parquet scan.
    """
    kept = base.where(has_required_fields() & pickup_in_city())
    ts = timeparts.wall_clock(F.col("pickup_datetime"))
    plon, plat = F.col("pickup_longitude"), F.col("pickup_latitude")
    pc, fare = F.col("passenger_count"), F.col("fare_amount")
    return kept.select(
        ride_id_of().alias("ride_id"),
        *RIDE_KEY,
        "ingestion_timestamp",
        F.when(pc > 0, pc).alias("passenger_count_clean"),
        F.when(fare.isNull() | F.isnan(fare) | (fare > 0), fare).alias("fare_amount_clean"),
        trip_distance_km(plon, plat, F.col("dropoff_longitude"), F.col("dropoff_latitude"))
        .alias("trip_distance_km"),
        F.lit(trip_minutes).cast("int").alias("trip_duration_minutes"),
        timeparts.pickup_date(ts).alias("pickup_date"),
        timeparts.pickup_hour(ts).alias("pickup_hour"),
        timeparts.day_of_week(ts).alias("pickup_day_of_week"),
        geo.borough(plon, plat).alias("borough_approximation"),
        geo.location_validation(plon, plat).alias("location_validation"),
        run_clock(run_time).alias("dbt_processed_at"),
    )


def ride_fact(silver: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """The ride fact: cleaned measures under the original names and two ratios.

    ``implied_speed_kmh`` is the cleaned party size integer-divided by the
    duration, times 60 (a count-based figure, kept as defined);
    ``fare_per_km`` divides the cleaned fare by the already rounded distance.
    """
    pcc = F.col("passenger_count_clean")
    minutes = F.col("trip_duration_minutes")
    speed = (F.when(minutes != 0, F.floor(pcc / minutes)) * 60).cast(MEASURE_TYPE)
    fare_per_km = round2(F.try_divide(F.col("fare_amount_clean"),
                                      F.col("trip_distance_km").cast("double")))
    return silver.select(
        "ride_id", "pickup_datetime", "pickup_date", "pickup_hour", "pickup_day_of_week",
        "borough_approximation", *COORDINATES,
        pcc.alias("passenger_count"),
        F.col("fare_amount_clean").alias("fare_amount"),
        "trip_distance_km", "trip_duration_minutes",
        speed.alias("implied_speed_kmh"),
        fare_per_km.alias("fare_per_km"),
        "ingestion_timestamp", "dbt_processed_at",
        run_clock(run_time).alias("dbt_gold_at"),
    ).select(*FACT_COLUMNS)


def location_dim(silver: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Every distinct pickup or dropoff point with a hashed id and a zone label."""
    points = distinct_points(silver, [("pickup_longitude", "pickup_latitude"),
                                      ("dropoff_longitude", "dropoff_latitude")])
    lon, lat = F.col("longitude"), F.col("latitude")
    return points.select(
        location_id(lon, lat).alias("location_id"), lon, lat,
        geo.zone(lon, lat).alias("borough_approximation"),
        run_clock(run_time).alias("dbt_loaded_at"))


def daily_metrics(fact: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Daily rides, distinct party sizes, fare and distance totals and means.

    Two aggregation levels replace two distinct aggregates: the first groups
    by (date, weekday, party size) and carries partial sums, the second counts
    the party sizes per day and adds the sums up. Both combine map-side. Ride
    ids are unique in the fact, so rides are counted directly.
    """
    fare = finite_or_null(F.col("fare_amount"))
    dist = F.col("trip_distance_km")
    pc = F.col("passenger_count")
    by_size = fact.groupBy("pickup_date", "pickup_day_of_week", "passenger_count").agg(
        F.count("ride_id").alias("rides"),
        exact_sum(F.col("fare_amount")).alias("fare_sum"),
        F.count(fare).alias("fare_n"),
        F.min(fare).alias("fare_min"),
        F.max(fare).alias("fare_max"),
        F.sum(dist).alias("dist_sum"),
        F.count(dist).alias("dist_n"),
        F.sum(pc.cast("long")).alias("pc_sum"),
        F.count(pc).alias("pc_n"),
    )
    day = by_size.groupBy("pickup_date", "pickup_day_of_week").agg(
        F.sum("rides").alias("total_rides"),
        F.count("passenger_count").alias("total_passengers"),
        F.sum("fare_sum").alias("fare_sum"),
        F.sum("fare_n").alias("fare_n"),
        F.min("fare_min").alias("fare_min"),
        F.max("fare_max").alias("fare_max"),
        F.sum("dist_sum").alias("dist_sum"),
        F.sum("dist_n").alias("dist_n"),
        F.sum("pc_sum").alias("pc_sum"),
        F.sum("pc_n").alias("pc_n"),
    )
    return day.select(
        "pickup_date", "pickup_day_of_week",
        F.col("total_rides").cast("long").alias("total_rides"),
        F.col("total_passengers").cast("long").alias("total_passengers"),
        round2(F.col("fare_sum").cast("double")).alias("total_fare_revenue"),
        mean2(F.col("fare_sum"), F.col("fare_n")).alias("avg_fare_amount"),
        round2(F.col("fare_min")).alias("min_fare_amount"),
        round2(F.col("fare_max")).alias("max_fare_amount"),
        mean2(F.col("dist_sum"), F.col("dist_n")).alias("avg_trip_distance_km"),
        round2_decimal(F.col("dist_sum")).alias("total_trip_distance_km"),
        mean2(F.col("pc_sum"), F.col("pc_n")).alias("avg_passengers_per_ride"),
        ratio2(F.col("fare_sum"), F.col("dist_sum")).alias("avg_fare_per_km"),
        run_clock(run_time).alias("dbt_aggregated_at"),
    )


def borough_summary(fact: DataFrame) -> DataFrame:
    """Rides and mean fare per pickup borough, busiest first (``position`` 1 is busiest)."""
    agg = fact.groupBy("borough_approximation").agg(
        F.count(F.lit(1)).alias("rides"),
        exact_sum(F.col("fare_amount")).alias("fare_sum"),
        F.count(finite_or_null(F.col("fare_amount"))).alias("fare_n"))
    # At most six rows remain, so a global ordering window is cheap here.
    order = Window.orderBy(F.desc("rides"), F.asc("borough_approximation"))
    return agg.select(
        "borough_approximation", "rides",
        mean2(F.col("fare_sum"), F.col("fare_n")).alias("avg_fare"),
        F.row_number().over(order).alias("position"))


def sort_rides(fact: DataFrame) -> DataFrame:
    """Fact ordered by pickup text, newest text first (opt-in; costs a range shuffle)."""
    return fact.orderBy(F.desc("pickup_datetime"))


def sort_locations(dim: DataFrame) -> DataFrame:
    return dim.orderBy("latitude", "longitude")


def sort_days(daily: DataFrame) -> DataFrame:
    return daily.orderBy(F.desc("pickup_date"))
