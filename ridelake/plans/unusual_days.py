"""Days with far more or fewer rides than their weekday and season suggest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _median(values: Column) -> Column:
    """Median of an array without NULLs; NULL when it is empty."""
    ordered, n = F.array_sort(values), F.size(values)
    low, high = F.floor((n - 1) / 2).cast("int"), F.floor(n / 2).cast("int")
    return F.when(n > 0, (F.get(ordered, low) + F.get(ordered, high)) / 2)


def unusual_days(fact: DataFrame, weeks: int = 13, tolerance: float = 5.0) -> DataFrame:
    """Every date from the first to the last ride, with its rides and whether they are unusual.

    A date is compared with the same weekday of the ``weeks`` before and after.
    Medians make the expectation and its spread robust: a few outliers nearby,
    such as a strike or a missing load, do not hide each other. A date is unusual
    when it is off by more than ``tolerance`` spreads, counting a spread as at least
    one ride. The windows run over one row per calendar date.
    """
    counts = fact.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("rides"))
    span = counts.agg(F.min("pickup_date").alias("first"), F.max("pickup_date").alias("last"))
    dates = span.select(F.explode(F.sequence("first", "last")).alias("pickup_date"))
    days = dates.join(counts, "pickup_date", "left").select("pickup_date", F.coalesce("rides", F.lit(0)).cast("long").alias("rides"))
    weekday = Window.partitionBy(F.dayofweek("pickup_date")).orderBy("pickup_date")
    near = F.concat(F.collect_list("rides").over(weekday.rowsBetween(-weeks, -1)),
                    F.collect_list("rides").over(weekday.rowsBetween(1, weeks)))
    expected = days.withColumn("near", near).withColumn("expected_rides", _median(F.col("near")))
    apart = F.transform("near", lambda n: F.abs(n - F.col("expected_rides")))
    off = F.abs(F.col("rides") - F.col("expected_rides")) > tolerance * F.greatest("spread", F.lit(1.0))
    return expected.withColumn("spread", _median(apart)).select(
        "pickup_date", "rides", "expected_rides", "spread", F.coalesce(off, F.lit(False)).alias("unusual"))
