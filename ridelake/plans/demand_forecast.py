"""Rides to expect per borough, weekday and hour, learned from earlier rides and tested on later ones.

A borough's recent rides set the level; how they spread over the week comes from
a year of rides. Where a borough has few rides, its week leans on its own average
day, and that day on the whole city's.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions import geo, timeparts
from ridelake.operators.publish import publish_table
from ridelake.plans.fare_model import day_reaching

BOROUGHS = [label for label, *_ in geo.BOROUGH_BOXES] + [geo.BOROUGH_OTHERWISE]
RECENT_DAYS = 28
SEASON_DAYS = 364          # whole weeks, so that every weekday counts alike
CITY_DAY_RIDES = 500       # the city's average day weighs as much as this many rides of a borough
AVERAGE_DAY_RIDES = 10_000  # a borough's average day weighs as much as this many rides spread over its week


@dataclass
class DemandForecast:
    forecasts: DataFrame    # one row per later date, hour and borough
    model: DataFrame        # the stored model: rides to expect per borough, weekday and hour
    errors: DataFrame       # one row: squared errors of the forecast and of the recent mean


def hourly_rides(fact: DataFrame) -> DataFrame:
    """Rides per pickup date, hour and borough, where there are any."""
    return fact.groupBy("pickup_date", F.col("pickup_hour").alias("hour"), F.col("borough_approximation").alias("borough")).agg(
        F.count(F.lit(1)).alias("rides"))


def _share(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))


def fit_demand(hourly: DataFrame, last_day: date | None) -> DataFrame:
    """``forecast_rides`` for each borough, weekday (Sunday is 0) and hour, and the borough's plain ``mean_rides`` per hour.

    Only rides up to ``last_day`` count. A borough without recent rides is expected to have none.
    """
    last = F.lit(last_day).cast("date")
    past = hourly.where(F.col("pickup_date").between(F.date_sub(last, SEASON_DAYS - 1), last))
    recent = F.when(F.col("pickup_date") > F.date_sub(last, RECENT_DAYS), F.col("rides"))
    seen = past.groupBy("borough", timeparts.day_of_week(F.col("pickup_date")).alias("day_of_week"), "hour").agg(
        F.sum("rides").alias("season"), F.sum(recent).alias("recent"))
    week = hourly.sparkSession.range(7 * 24).select(
        F.explode(F.array(*map(F.lit, BOROUGHS))).alias("borough"),
        F.floor(F.col("id") / 24).cast("int").alias("day_of_week"), (F.col("id") % 24).cast("int").alias("hour"))
    cells = week.join(seen, ["borough", "day_of_week", "hour"], "left").na.fill(0, ["season", "recent"])

    def total(column: str, *keys: str) -> Column:        # the week has 1,008 cells, whatever the data
        return F.sum(column).over(Window.partitionBy(*keys))

    city_day = _share(total("season", "hour"), total("season"))
    own_day = (total("season", "borough", "hour") + CITY_DAY_RIDES * city_day) / (total("season", "borough") + CITY_DAY_RIDES)
    own_week = (F.col("season") + AVERAGE_DAY_RIDES * own_day / 7) / (total("season", "borough") + AVERAGE_DAY_RIDES)
    per_day = total("recent", "borough") / RECENT_DAYS
    return cells.select("borough", "day_of_week", "hour", (7 * per_day * own_week).alias("forecast_rides"),
                        (per_day / 24).alias("mean_rides"))


def expected_rides(dates: DataFrame, model: DataFrame) -> DataFrame:
    """The model's rows for every ``pickup_date`` of ``dates``, past or to come."""
    return dates.select("pickup_date", timeparts.day_of_week(F.col("pickup_date")).alias("day_of_week")).join(
        F.broadcast(model), "day_of_week")


def forecast_demand(fact: DataFrame, root: str, train_percent: int = 95) -> DemandForecast:
    """Train on the earlier ``train_percent`` of the rides, forecast the later dates, store model, forecasts and errors.

    The fact is read once. Without any ride there are no forecasts.
    """
    hourly = publish_table(hourly_rides(fact), root, "hourly_rides")
    last_day = day_reaching(hourly.groupBy("pickup_date").agg(F.sum("rides").alias("n")), train_percent)
    model = publish_table(fit_demand(hourly, last_day), root, "demand_model")
    later = hourly.where(F.col("pickup_date") > F.lit(last_day).cast("date"))
    compared = expected_rides(later.select("pickup_date").distinct(), model).join(
        later, ["pickup_date", "hour", "borough"], "left").na.fill(0, ["rides"])
    forecasts = compared.select("pickup_date", "hour", "borough", "rides", "forecast_rides")
    errors = compared.agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum(F.pow(F.col("forecast_rides") - F.col("rides"), 2)).alias("squared_error"),
        F.sum(F.pow(F.col("mean_rides") - F.col("rides"), 2)).alias("squared_error_of_mean"))
    return DemandForecast(publish_table(forecasts, root, "demand_forecasts"), model, publish_table(errors, root, "demand_errors"))
