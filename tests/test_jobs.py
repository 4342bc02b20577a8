"""Batch jobs: gates and failures, incremental merges, lakes read from files, sketches."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridelake.operators import filesystem
from ridelake.plans import audits, estimates, report_jobs
from ridelake.plans.layers import RideLayers, layers_from_folder
from ridelake.schemas import LAKE_LINES_SCHEMA, LAKE_OBJECTS_SCHEMA
from ridelake.sources.lake import Lake

AUDIT = {"dbt_processed_at", "dbt_gold_at", "dbt_aggregated_at", "ingestion_timestamp"}


def norm_rows(df, cols):
    return Counter(tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
                   for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def _lake(spark, objects, lines):
    return Lake(spark.createDataFrame(objects, LAKE_OBJECTS_SCHEMA), spark.createDataFrame(lines, LAKE_LINES_SCHEMA))


def test_checks_report_failures(spark, folder):
    layers = layers_from_folder(spark, folder)
    doubled = layers.fact.unionByName(layers.fact.limit(3))
    nulls = layers.silver.withColumn("ride_id", F.when(F.col("pickup_hour") == 3, None)
                                     .otherwise(F.col("ride_id")))
    bad = RideLayers(layers.staging, silver=nulls, fact=doubled)
    report = {(r.model, r.check_name): (r.failures, r.passed) for r in audits.ride_id_check_report(bad).collect()}
    assert report[("ride_fact", "unique")] == (3, False)
    assert report[("silver", "not_null")][1] is False
    assert report[("silver", "unique")] == (0, True)
    good = {(r.model, r.check_name): r.passed for r in audits.ride_id_check_report(layers).collect()}
    assert all(good.values()) and len(good) == 4


def test_sketches_within_bounds(spark, folder):
    layers = layers_from_folder(spark, folder)
    fact = layers.fact
    n = fact.count()
    exact = {(r.pickup_longitude, r.pickup_latitude): r["count"]
             for r in fact.groupBy("pickup_longitude", "pickup_latitude").count().collect()}
    hot = {(r.longitude, r.latitude): r.est_rides for r in estimates.hot_pickup_points(fact).collect()}
    for point, true in exact.items():
        if true >= 0.01 * n:
            assert point in hot
        if point in hot:
            assert true >= 0.005 * n and abs(hot[point] - true) <= 0.05 * true
    staging = layers.staging
    date = F.to_date(F.col("pickup_datetime").try_cast("timestamp_ntz"))
    exact_daily = {r.d: r.n for r in staging.where(F.col("pickup_datetime").isNotNull())
                   .select(date.alias("d"), *[c for c in staging.columns if c in (
                       "pickup_datetime", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
                       "dropoff_latitude", "passenger_count", "fare_amount")]).distinct()
                   .groupBy("d").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in estimates.daily_distinct_rides(staging).collect():
        true = exact_daily[r.pickup_date]
        assert r.approx_rides > 0 and abs(r.approx_rides - true) <= 0.05 * true
    fares = {}
    for r in fact.where(F.col("fare_amount").isNotNull() & ~F.isnan("fare_amount")).select(
            "borough_approximation", "fare_amount").collect():
        fares.setdefault(r.borough_approximation, []).append(r.fare_amount)
    for r in estimates.fare_quantiles(fact).collect():
        values = sorted(fares[r.borough_approximation])
        k = len(values)
        assert r.fares == k
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below <= q * k + 0.01 * k and at_or_below >= q * k - 0.01 * k
    ends = fact.select("borough_approximation", "pickup_longitude", "pickup_latitude",
                       "dropoff_longitude", "dropoff_latitude").collect()
    for r in estimates.distinct_locations(fact).collect():
        mine = [e for e in ends if e.borough_approximation == r.borough_approximation]
        pick = len({(e.pickup_longitude, e.pickup_latitude) for e in mine})
        drop = len({("NaN" if math.isnan(e.dropoff_longitude) else e.dropoff_longitude,
                     "NaN" if math.isnan(e.dropoff_latitude) else e.dropoff_latitude) for e in mine})
        assert r.rides == len(mine)
        assert abs(r.approx_pickup_points - pick) <= 0.05 * pick
        assert abs(r.approx_dropoff_points - drop) <= 0.05 * drop


def test_quarantine_jobs_store_their_rows(spark, folder):
    rejected = report_jobs.rejected_rides(spark, folder)
    layers = layers_from_folder(spark, folder)
    assert rejected.count() + layers.silver.count() == layers.base.count()
    assert filesystem.exists(spark, rejected.inputFiles()[0])
