"""The next pickup near each dropoff: where cabs soon find another fare, and where they leave empty.

Pickups and dropoffs meet in cells of space and time, so only near ones are
compared. Rides that start at the same point and moment are one pickup, and rides
that end so are one question, which keeps a busy taxi stand small. The first
minutes are searched first: in busy places they hold the answer, and only
questions still open are taken to the rest of the hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions import geo, timeparts
from ridelake.operators.publish import publish_table
from ridelake.plans.models import KM_PER_DEGREE, trip_distance_km

RADIUS_KM = 1.0
WAIT_MINUTES = 60
STEPS = (5, WAIT_MINUTES)      # minutes after the dropoff that are searched in turn
WIDTH = 2                      # of a cell, in spans searched: wider ones repeat fewer questions but compare more pairs
MICROS = 1_000_000

# Half a hundredth more than the radius, since distances are compared as rounded.
_REACH_LAT = (RADIUS_KM + 0.006) / KM_PER_DEGREE
# A degree of longitude is shortest at the north edge of the area.
_REACH_LON = _REACH_LAT / 0.75


def _micros(text: Column) -> Column:
    """Wall-clock time in microseconds since 1970, whatever the session's time zone."""
    since = timeparts.wall_clock(text) - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (since.cast("interval second").cast("decimal(20,6)") * MICROS).cast("long")


def _cells(value: Column, low: float | int, high: float | int) -> Column:
    """The cells that hold everything from ``low`` to ``high`` above a value.

    A cell is ``WIDTH`` times as wide as that span, so it mostly takes one.
    """
    width = WIDTH * (high - low)
    return F.sequence(F.floor((value + low) / width), F.floor((value + high) / width))


def _questions_by_cell(asked: DataFrame, first: int, last: int) -> DataFrame:
    """Each question in every cell of time and space where its answer may lie."""
    return (asked.select("*", F.explode(_cells(F.col("ended"), first, last)).alias("slot"))
            .select("*", F.explode(_cells(F.col("lat"), -_REACH_LAT, _REACH_LAT)).alias("cell_lat"))
            .select("*", F.explode(_cells(F.col("lon"), -_REACH_LON, _REACH_LON)).alias("cell_lon")))


def _pickups_by_cell(fact: DataFrame, first: int, last: int) -> DataFrame:
    """The smallest ride id of each pickup point and moment, in its cell."""
    cells = ["slot", "cell_lat", "cell_lon"]
    placed = fact.select(F.col("pickup_longitude").alias("from_lon"), F.col("pickup_latitude").alias("from_lat"),
                         _micros(F.col("pickup_datetime")).alias("started"), "ride_id").select(
        "*", F.floor(F.col("started") / (WIDTH * (last - first))).alias("slot"),
        F.floor(F.col("from_lat") / (WIDTH * 2 * _REACH_LAT)).alias("cell_lat"),
        F.floor(F.col("from_lon") / (WIDTH * 2 * _REACH_LON)).alias("cell_lon"))
    # Dealt by cell first, they are shuffled once for the grouping and the join with the questions.
    return placed.repartition(*cells).groupBy(*cells, "from_lon", "from_lat", "started").agg(F.min("ride_id").alias("next_ride_id"))


def _nearest_in_time(asked: DataFrame, fact: DataFrame, first: int, last: int) -> DataFrame:
    """The earliest pickup for each question, from ``first`` up to ``last`` microseconds after the dropoff."""
    wait = F.col("started") - F.col("ended")
    distance = trip_distance_km(F.col("lon"), F.col("lat"), F.col("from_lon"), F.col("from_lat"))
    return (_questions_by_cell(asked, first, last)
            .join(_pickups_by_cell(fact, first, last), ["slot", "cell_lat", "cell_lon"]).where(wait.between(first, last))
            .select("lon", "lat", "ended", F.struct(wait.alias("wait"), distance.alias("distance"), "next_ride_id").alias("next"))
            .where(F.col("next.distance") <= RADIUS_KM)
            .groupBy("lon", "lat", "ended").agg(F.min("next").alias("next")))


def next_pickups(fact: DataFrame, root: str) -> DataFrame:
    """For every ride the earliest pickup within an hour and a kilometre of its dropoff, if any.

    Ties go to the nearer pickup, then to the smaller ride id. ``fact`` is read
    several times and should be stored; questions and answers are stored below ``root``.
    """
    ended = _micros(F.col("pickup_datetime")) + F.col("trip_duration_minutes") * 60 * MICROS
    rides = fact.select("ride_id", F.col("dropoff_longitude").alias("lon"), F.col("dropoff_latitude").alias("lat"), ended.alias("ended"))
    # All pickups lie in the city, so dropoffs out of its reach (and NaN) have no next one.
    near = [(low - reach, high + reach) for (low, high), reach in ((geo.CITY_LONGITUDE, _REACH_LON), (geo.CITY_LATITUDE, _REACH_LAT))]
    open_ = rides.where(geo.in_box(F.col("lon"), F.col("lat"), *near)).select("lon", "lat", "ended").distinct()
    found, begin = None, 0
    for step, minutes in enumerate(STEPS):
        end = minutes * 60 * MICROS
        answers = publish_table(_nearest_in_time(open_, fact, begin, end), root, f"next_pickups_{step}")
        found = answers if found is None else found.unionByName(answers)
        open_, begin = open_.join(answers, ["lon", "lat", "ended"], "left_anti"), end + 1
    return rides.join(found, ["lon", "lat", "ended"], "left").select(
        "ride_id", F.col("next.next_ride_id").alias("next_ride_id"),
        F.floor(F.col("next.wait") / MICROS).cast("int").alias("wait_seconds"),
        F.col("next.distance").cast("decimal(18,2)").alias("distance_km"))
