"""Rides for outsiders: times and places so coarse that no ride stands alone.

A ride is released with its pickup hour, or only its date or month, at the finest
of these at which enough rides share it together with borough and destination.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions import geo
from ridelake.operators.publish import publish_table

SHARED_BY = 10       # rides, itself included, that a released ride looks like
PLACES = ["origin", "destination"]


@dataclass
class Release:
    rides: DataFrame       # the released rides
    report: DataFrame      # level, rides; withheld rides have no level


def _release_levels(hours: DataFrame, shared_by: int) -> DataFrame:
    """``hours`` (hour, origin, destination, rides) with the level and period under which its rides are released.

    All rides of an hour between the same places share their fate. So levels are found
    on this table, which grows with the calendar and not with the rides.
    """
    day = F.substring_index("hour", " ", 1)
    hours = hours.withColumn("level", F.lit(None).cast("int")).withColumn("period", F.lit(None).cast("string"))
    for level, period in enumerate([F.col("hour"), day, F.substring_index(day, "-", 2)], start=1):
        left = F.when(F.col("level").isNull(), F.col("rides"))
        sharing = F.sum(left).over(Window.partitionBy(period, *PLACES))
        hours = hours.withColumn("sharing", sharing)
        reached = F.col("level").isNull() & (F.col("sharing") >= shared_by)
        hours = hours.withColumns({"level": F.when(reached, F.lit(level)).otherwise(F.col("level")),
                                   "period": F.when(reached, period).otherwise(F.col("period"))})
    return hours.drop("sharing")


def release_rides(fact: DataFrame, root: str, shared_by: int = SHARED_BY) -> Release:
    """Every ride that can be released, and how many rides each level released or, without a level, withheld.

    Times are those written in the pickup text, whatever its zone. Equal rows stay.
    ``fact`` is read twice, so pass a stored one; release and report are stored below ``root``.
    """
    hour = F.concat_ws(" ", F.col("pickup_date").cast("string"), F.lpad(F.col("pickup_hour").cast("string"), 2, "0"))
    rides = fact.select(hour.alias("hour"), F.col("borough_approximation").alias("origin"),
                        geo.zone(F.col("dropoff_longitude"), F.col("dropoff_latitude")).alias("destination"),
                        "fare_amount", "trip_distance_km")
    counts = rides.groupBy("hour", *PLACES).agg(F.count(F.lit(1)).alias("rides"))
    levels = publish_table(_release_levels(counts, shared_by), root, "release_levels")
    released = rides.join(levels.where("level IS NOT NULL").drop("rides"), ["hour", *PLACES]).select(
        "level", "period", *PLACES, "fare_amount", "trip_distance_km")
    report = levels.groupBy("level").agg(F.sum("rides").alias("rides"))
    return Release(publish_table(released, root, "released_rides"), publish_table(report, root, "release_report"))
