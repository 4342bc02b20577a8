"""Anonymous rides and demand forecasts over small made-up rides, against plain computations."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest

from ridelake.plans.demand_forecast import BOROUGHS, expected_rides, forecast_demand
from ridelake.plans.ride_release import release_rides
from ridelake.session import new_work_dir

ENDS = {"Brooklyn": (-73.9, 40.6), "Bronx": (-73.9, 40.95), "Queens": (-73.8, 40.75)}


def _plain_release(rides, shared_by):
    released, left = [], list(rides)
    for level, period in enumerate([lambda r: f"{r[0]} {r[1]:02}", lambda r: str(r[0]), lambda r: str(r[0])[:7]], start=1):
        sharing = Counter((period(r), r[2], r[3]) for r in left)
        released += [(level, period(r), *r[2:]) for r in left if sharing[period(r), r[2], r[3]] >= shared_by]
        left = [r for r in left if sharing[period(r), r[2], r[3]] < shared_by]
    return Counter(released), len(left)


@pytest.mark.parametrize("n", [0, 1, 700])
def test_released_rides_equal_a_plain_release(spark, n):
    rng = random.Random(n)
    days = [date(2015, 1, 31), date(2015, 2, 1), date(2015, 2, 2), date(2009, 7, 1)]
    rides = [(rng.choice(days[:3]) if rng.random() < 0.97 else days[3], rng.choice([0, 9, 9, 9, 23]), rng.choice(["Manhattan", "Unknown"]),
              rng.choice(["Brooklyn", "Queens"] + ["Bronx"] * (rng.random() < 0.1)), rng.choice([None, 5.0, 7.5]), Decimal("1.20"))
             for _ in range(n)]
    fact = spark.createDataFrame([(*r[:3], *ENDS[r[3]], *r[4:]) for r in rides],
                                 "pickup_date date, pickup_hour int, borough_approximation string, dropoff_longitude double, "
                                 "dropoff_latitude double, fare_amount double, trip_distance_km decimal(18,2)")
    release = release_rides(fact, new_work_dir(spark, "release"))
    want, withheld = _plain_release(rides, 10)
    assert Counter(map(tuple, release.rides.collect())) == want
    report = {r["level"]: r["rides"] for r in release.report.collect()}
    assert report.get(None, 0) == withheld and sum(report.values()) == n
    if n > 1:
        assert withheld and {level for level, *_ in want} == {1, 2, 3}


def _fact(spark, rides):
    return spark.createDataFrame(rides, "pickup_date date, pickup_hour int, borough_approximation string")


def test_demand_follows_hours_and_weekdays(spark):
    rng, rides = random.Random(5), []
    for k in range(200):
        day = date(2015, 1, 1) + timedelta(k)
        busy = 8 if day.weekday() < 5 else 22
        rides += [(day, busy, "Queens")] * rng.randint(70, 80) + [(day, rng.randrange(24), "Bronx") for _ in range(20)]
    result = forecast_demand(_fact(spark, rides), new_work_dir(spark, "demand"))
    rows = {(r.pickup_date, r.hour, r.borough): r for r in result.forecasts.collect()}
    counts, total, so_far = Counter(r[0] for r in rides), len(rides), 0
    for split in sorted(counts):
        so_far += counts[split]
        if 100 * so_far >= 95 * total:
            break
    later = [d for d in counts if d > split]
    assert set(rows) == {(d, h, b) for d in later for h in range(24) for b in BOROUGHS}
    held = Counter(rides)
    assert all(r.rides == held[key] and r.forecast_rides >= 0 for key, r in rows.items())
    week = [d for d in later if d.weekday() < 5]
    assert all(rows[d, 8, "Queens"].forecast_rides > 3 * rows[d, 22, "Queens"].forecast_rides for d in week)
    errors = result.errors.first()
    assert errors.hours == len(rows) and errors.squared_error < 0.4 * errors.squared_error_of_mean
    # A week of forecasts adds up to the borough's recent rides per week.
    recent = sum(r[2] == "Bronx" and split - timedelta(28) < r[0] <= split for r in rides)
    assert sum(r.forecast_rides for r in result.model.where("borough = 'Bronx'").collect()) == pytest.approx(recent / 4)
    # Where and when later rides start has no influence.
    moved = [(d, 3, "Manhattan") if d > split else (d, h, b) for d, h, b in rides]
    again = forecast_demand(_fact(spark, moved), new_work_dir(spark, "demand")).forecasts.collect()
    assert {(r.pickup_date, r.hour, r.borough): r.forecast_rides for r in again} == {k: r.forecast_rides for k, r in rows.items()}
    to_come = expected_rides(spark.createDataFrame([(date(2030, 1, 1),)], "pickup_date date"), result.model)
    assert to_come.count() == 24 * len(BOROUGHS)


def test_no_rides_give_no_forecasts(spark):
    assert forecast_demand(_fact(spark, []), new_work_dir(spark, "demand")).forecasts.count() == 0
    one = forecast_demand(_fact(spark, [(date(2015, 1, 1), 5, "Bronx")]), new_work_dir(spark, "demand"))
    assert one.forecasts.count() == 0 and one.model.where("forecast_rides > 0").count() > 0
