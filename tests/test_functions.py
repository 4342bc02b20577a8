"""Column expressions: float text, two-place rounding, boxes, calendar fields, models on hand cases."""

from __future__ import annotations

import hashlib
import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ridelake.functions import geo, timeparts
from ridelake.functions.numtext import float_text, location_id, ride_id_of
from ridelake.functions.rounding import round2
from ridelake.plans import models
from ridelake.schemas import STAGING_SCHEMA


def py_float_text(x: float) -> str:
    """Shortest round-trip text without a trailing '.0', as a database prints a float."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    text = repr(x)
    return text[:-2] if text.endswith(".0") else text


def py_round2(x: float):
    if not math.isfinite(x):
        return None
    fifteen = Decimal(f"{x:.14e}")
    return fifteen.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_float_text_matches_python(spark):
    rng = random.Random(7)
    values = [0.0, -0.0, 12.0, -73.982, 40.75, 0.0005, 1e-4, 9.9e-5, 1e-5, 1e7, 123456789.125,
              1e15, 1e16, 2.5e-7, 1.5e300, float("nan"), float("inf"), float("-inf"), 0.1 + 0.2]
    values += [round(rng.uniform(-75, 75), rng.randint(0, 6)) for _ in range(3000)]
    values += [rng.uniform(-1000, 1000) for _ in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(float_text(F.col("x"))).collect()]
    want = [py_float_text(v) for v in values]
    assert got == want


def test_round2_matches_fifteen_digit_rule(spark):
    rng = random.Random(11)
    values = [7.374999999999999, 0.005, 1.005, 2.675, -2.675, 123456.785, 0.0049999999999999, float("nan")]
    values += [rng.uniform(0, 100) / rng.uniform(0.1, 50) for _ in range(5000)]
    values += [round(rng.uniform(-500, 500), 3) for _ in range(2000)]
    for _ in range(3000):  # values at and around ties, where the two rounding paths meet
        tie = rng.randint(-10**7, 10**7) / 100 + 0.005
        for delta in (0.0, 1e-13, -1e-13, 1e-9, -1e-9, 1e-7, -1e-7, 2e-5, -2e-5):
            values.append(tie + delta)
    values += [math.nextafter(v, math.inf) for v in values[-500:]] + [1e9 + 0.005, -123456789.125, 5e8 + 0.015]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round2(F.col("x"))).collect()]
    assert got == [py_round2(v) for v in values]


def test_sample_event_keys_and_fields(spark):
    row = ("2015-01-10 14:32:00", -73.982, 40.764, -73.991, 40.75, 2, 12.5)
    df = spark.createDataFrame([row], "pickup_datetime string, pickup_longitude double, "
                               "pickup_latitude double, dropoff_longitude double, dropoff_latitude double, "
                               "passenger_count int, fare_amount double")
    text = "2015-01-10 14:32:00--73.982-40.764--73.991-40.75-2-12.5"
    got = df.select(ride_id_of().alias("r"),
                    location_id(F.col("pickup_longitude"), F.col("pickup_latitude")).alias("l")).first()
    assert got.r == hashlib.md5(text.encode()).hexdigest() == "7e4a80a7e60def7a126b952cdc2cf5c1"
    assert got.l == "de90246d3c48d4f8b58fea2e18792819"


def _staging(spark, rows):
    full = []
    for i, (pt, plon, plat, dlon, dlat, pc, fare, ts) in enumerate(rows):
        full.append((f"raw/f{i}.jsonl", None, pt, None, pc, None, plon, plat, None, None, dlon, dlat,
                     None, fare, None, None, None, None, None, None, ts))
    return spark.createDataFrame(full, STAGING_SCHEMA)


def test_hand_derived_model_cases(spark):
    t1, t2 = datetime(2026, 12, 29, 6, 0), datetime(2026, 12, 29, 7, 0)
    base_ride = ("2015-01-10 14:32:00", -73.982, 40.764, -73.991, 40.75)
    rows = [
        (*base_ride, 2, 12.5, t1), (*base_ride, 2, 12.5, t2),         # loaded twice
        (*base_ride, 2, 0.0, t1), (*base_ride, 2, -1.0, t1),          # invalid fares
        (*base_ride, None, None, t1),                                  # missing count and fare
        (*base_ride, 208, 12.0, t1), (*base_ride, 15, 12.0, t1), (*base_ride, 0, 12.0, t1),
        ("2015-01-10 14:32:00", -73.982, 40.764, -73.982, 40.764, 1, 10.0, t1),  # no movement
        ("2015-01-10 14:32:00", -73.982, 40.764, 0.0, 0.0, 1, 10.0, t1),           # (0, 0) dropoff
        ("2015-01-10 14:32:00", -74.3, 40.5, -73.9, 40.7, 1, 10.0, t1),            # on the fence
        ("2015-01-10 14:32:00", -74.301, 40.5, -73.9, 40.7, 1, 10.0, t1),          # outside
        (None, -73.982, 40.764, -73.991, 40.75, 1, 10.0, t1),                      # no time
        ("2015-01-10 14:32:00", float("nan"), 40.764, -73.991, 40.75, 1, 10.0, t1),  # NaN pickup
        ("2015-01-11 00:00:00 UTC", -73.982, 40.764, -73.991, 40.75, 3, 10.0, t1),
        ("2015-01-10 23:32:00-05:00", -73.982, 40.764, -73.991, 40.75, 4, 10.0, t1),
    ]
    staging = _staging(spark, rows)
    base = models.base_rides(staging)
    silver = models.silver_rides(base)
    fact = {r.ride_id: r for r in models.ride_fact(silver).collect()}
    assert base.count() == len(rows) - 1
    assert len(fact) == len(rows) - 4
    sample = fact["7e4a80a7e60def7a126b952cdc2cf5c1"]
    assert sample.ingestion_timestamp == t2
    assert (sample.pickup_date, sample.pickup_hour, sample.pickup_day_of_week) == (date(2015, 1, 10), 14, 6)
    assert (str(sample.trip_distance_km), str(sample.fare_per_km), str(sample.implied_speed_kmh)) == \
        ("1.73", "7.23", "0.00")
    assert sample.borough_approximation == "Manhattan"
    speeds = {r.passenger_count: r.implied_speed_kmh for r in fact.values()}
    assert str(speeds[208]) == "780.00" and str(speeds[15]) == "60.00"
    assert None in speeds and speeds[None] is None
    nulled = [r for r in fact.values() if r.fare_amount is None and r.passenger_count == 2]
    assert len(nulled) == 2 and len({r.ride_id for r in nulled}) == 2
    same_point = [r for r in fact.values() if r.dropoff_longitude == -73.982]
    assert str(same_point[0].trip_distance_km) == "0.00" and same_point[0].fare_per_km is None
    midnight = [r for r in fact.values() if r.pickup_datetime.endswith("UTC")][0]
    assert (midnight.pickup_day_of_week, midnight.pickup_hour) == (0, 0)
    offset = [r for r in fact.values() if r.pickup_datetime.endswith("-05:00")][0]
    assert (offset.pickup_date, offset.pickup_hour) == (date(2015, 1, 10), 23)
    missing = [r for r in silver.collect() if r.passenger_count is None][0]
    assert hashlib.md5(b"2015-01-10 14:32:00--73.982-40.764--73.991-40.75--").hexdigest() == missing.ride_id
    dim = {(r.longitude, r.latitude): r for r in models.location_dim(silver).collect()}
    assert dim[(0.0, 0.0)].location_id == hashlib.md5(b"0-0").hexdigest()
    assert dim[(0.0, 0.0)].borough_approximation == "Brooklyn"


def test_daily_party_sizes_and_ratio(spark):
    t = datetime(2026, 12, 29, 6, 0)
    rows = [("2015-01-10 10:00:00", -73.95, 40.75, -73.95 + d, 40.75, pc, fare, t)
            for d, pc, fare in [(0.01, 1, 10.0), (0.02, 1, None), (0.03, 2, 5.0), (0.04, 0, 7.0)]]
    daily = models.daily_metrics(models.ride_fact(models.silver_rides(models.base_rides(_staging(spark, rows)))))
    d = daily.first()
    assert d.total_rides == 4 and d.total_passengers == 2
    assert str(d.avg_passengers_per_ride) == "1.33"
    assert str(d.avg_fare_amount) == "7.33"


def test_classifier_edges(spark):
    cases = [(-73.95, 40.70, "Manhattan", "Manhattan South"), (-73.95, 40.66, "Brooklyn", "Brooklyn"),
             (-73.90, 40.795, "Bronx", "Queens"), (-73.90, 40.75, "Queens", "Queens"),
             (-74.15, 40.58, "Staten Island", "Brooklyn"), (-74.01, 40.71, "Manhattan", "Queens"),
             (-73.97, 40.80, "Manhattan", "Manhattan South"), (-73.97, 40.85, "Unknown", "Manhattan Midtown"),
             (-73.97, 40.90, "Unknown", "Manhattan North"), (-73.97, 40.901, "Unknown", "Bronx"),
             (0.0, 0.0, "Unknown", "Brooklyn"), (-73.97, float("nan"), "Unknown", "Bronx")]
    df = spark.createDataFrame([c[:2] for c in cases], "lon double, lat double")
    got = df.select(geo.borough(F.col("lon"), F.col("lat")), geo.zone(F.col("lon"), F.col("lat"))).collect()
    assert [tuple(r) for r in got] == [c[2:] for c in cases]


def test_time_forms(spark):
    texts = ["2015-01-10 14:32:00", "2015-01-10 14:32:00 UTC", "2015-01-10 14:32:00+00:00", None,
             "2015-01-10T14:32:00", "nan"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(timeparts.time_form(F.col("t")),
                    timeparts.wall_clock(F.col("t"), strict=False).isNull()).collect()
    assert [tuple(r) for r in got] == [("bare", False), ("utc_suffix", False), ("offset_suffix", False),
                                       ("null", True), ("other", False), ("other", True)]
