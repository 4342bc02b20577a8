"""Approximate reports: bounded-memory sketches instead of exact deduplication.

* heavy-hitter pickup points from a frequent-items sketch (``approx_top_k``);
* distinct counts from Theta sketches (``theta_sketch_agg``), which are exact
  while a group has up to 2^16 distinct keys and have a relative standard
  error near 0.4% beyond that (HyperLogLog's register collisions can miss
  5% on groups of a dozen keys);
* fare quantiles from ``percentile_approx`` with a 0.01% rank accuracy, which
  always returns one of the input values.

Each sketch is built per partition and merged, so memory per task stays
bounded however large a group is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions import timeparts
from ridelake.schemas import RIDE_KEY

# Log2 of the nominal entries of the distinct-count sketches.
THETA_LG_ENTRIES = 16

# Items tracked by the frequent-items sketch; its count error is a few
# millionths of the total at this size.
TRACKED_ITEMS = 100000

# Rank accuracy parameter of the quantile sketch (error about 1/accuracy).
QUANTILE_ACCURACY = 10000


def key_hash(cols: list[str]) -> Column:
    """64-bit hash of a composite key with NULL equal to NULL and NaN equal to NaN.

    NULL flags are hashed too, so (NULL, 1) and (1, NULL) stay apart.
    """
    parts = []
    for c in cols:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.xxhash64(*parts)


def distinct_estimate(c: Column) -> Column:
    """Estimated number of distinct values of a column (exact for small groups)."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(c, THETA_LG_ENTRIES)).cast("double")


def hot_pickup_points(fact: DataFrame, support: float = 0.01) -> DataFrame:
    """Pickup points holding at least ``support`` of all rides, with estimated counts.

    One aggregation builds the sketch and the row count together. Points whose
    estimate reaches three quarters of the support are reported: with the
    sketch's tiny error this keeps every true heavy hitter and nothing below
    half the support.
    """
    point = F.concat(F.col("pickup_longitude").cast("string"), F.lit("|"),
                     F.col("pickup_latitude").cast("string"))
    k = int(math.ceil(2.0 / support))
    summary = fact.select(point.alias("point")).agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(point, {k}, {TRACKED_ITEMS})").alias("top"))
    items = summary.select("n", F.explode("top").alias("t")).select(
        "n", F.col("t.item").alias("point"), F.col("t.count").cast("double").alias("est_rides"))
    parts = F.split(F.col("point"), r"\|")
    return (items.where(F.col("est_rides") >= F.col("n") * (0.75 * support))
            .select(parts[0].cast("double").alias("longitude"),
                    parts[1].cast("double").alias("latitude"), "est_rides"))


def daily_distinct_rides(staging: DataFrame) -> DataFrame:
    """Estimated distinct ride keys and exact row count per pickup date of staging."""
    rows = staging.where(F.col("pickup_datetime").isNotNull())
    date = timeparts.pickup_date(timeparts.wall_clock(F.col("pickup_datetime"), strict=False))
    return rows.groupBy(date.alias("pickup_date")).agg(
        distinct_estimate(key_hash(RIDE_KEY)).alias("approx_rides"),
        F.count(F.lit(1)).alias("exact_rows"))


def fare_quantiles(fact: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile fare per pickup borough."""
    fare = F.col("fare_amount")
    kept = fact.where(fare.isNotNull() & ~F.isnan(fare))
    agg = kept.groupBy("borough_approximation").agg(
        F.count(F.lit(1)).alias("fares"),
        F.percentile_approx(fare, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"))
    return agg.select("borough_approximation", "fares",
                      F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def distinct_locations(fact: DataFrame) -> DataFrame:
    """Exact rides and estimated distinct pickup and dropoff points per pickup borough."""
    return fact.groupBy("borough_approximation").agg(
        F.count(F.lit(1)).alias("rides"),
        distinct_estimate(key_hash(["pickup_longitude", "pickup_latitude"])).alias("approx_pickup_points"),
        distinct_estimate(key_hash(["dropoff_longitude", "dropoff_latitude"])).alias("approx_dropoff_points"))
