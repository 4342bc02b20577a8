"""Unusual days, next pickups and changes between refreshes, against plain searches over small made-up rides."""

from __future__ import annotations

import math
import random
import statistics
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ridelake.plans.next_pickups import _questions_by_cell, next_pickups
from ridelake.plans.unusual_days import unusual_days
from ridelake.session import new_work_dir

NAN = float("nan")


def test_planted_days_are_unusual_and_weekends_are_not(spark):
    rng, first, counts = random.Random(3), date(2015, 1, 1), {}
    for k in range(240):
        day = first + timedelta(k)
        counts[day] = (40 if day.weekday() > 4 else 90) + rng.randint(-2, 2)
    planted = {first + timedelta(50): 300, first + timedelta(51): 0, first + timedelta(130): 5}
    counts |= planted
    fact = spark.createDataFrame([(d, n) for d, n in counts.items() if n], "pickup_date date, n int").select(
        "pickup_date", F.explode(F.sequence(F.lit(1), "n")).alias("k"))
    got = {r.pickup_date: r for r in unusual_days(fact).collect()}
    assert {d for d, r in got.items() if r.unusual} == set(planted) and len(got) == 240
    for day, r in got.items():
        near = [counts[d] for w in range(-13, 14) if w and (d := day + timedelta(7 * w)) in counts]
        middle = statistics.median(near)
        assert (r.rides, r.expected_rides, r.spread) == (counts[day], middle, statistics.median(abs(n - middle) for n in near))
    alone = unusual_days(fact.where("pickup_date = '2015-01-01'")).collect()
    assert [tuple(r)[2:] for r in alone] == [(None, None, False)] and unusual_days(fact.where("false")).count() == 0


def _km(lon, lat, to_lon, to_lat):
    far = 111 * math.sqrt((lat - to_lat) ** 2 + ((lon - to_lon) * math.cos(math.radians(lat))) ** 2)
    return Decimal(repr(far)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_next_pickups_equal_a_plain_search(spark):
    rng, rows = random.Random(6), []
    for n in range(500):
        at = datetime(2015, 1, 10, 10) + timedelta(seconds=rng.choice([rng.randint(0, 9000), 60 * rng.randint(0, 150)]))
        points = [(-73.871196, 40.773984) if rng.random() < 0.3 else
                  (round(-73.87 + rng.uniform(-0.03, 0.03), 6), round(40.77 + rng.uniform(-0.03, 0.03), 6)) for _ in range(2)]
        text = at.isoformat(" ") + rng.choice(["", " UTC", "+00:00"])
        rows.append((f"r{rng.random()}", text, *points[0], *points[1], 15, at))
    rows += [("nan", "2015-01-10 10:00:00", -73.87, 40.77, NAN, 40.77, 15, datetime(2015, 1, 10, 10)),
             ("far", "2015-01-10 10:00:00", -73.87, 40.77, 0.0, 0.0, 15, datetime(2015, 1, 10, 10))]
    fact = spark.createDataFrame([r[:7] for r in rows], "ride_id string, pickup_datetime string, pickup_longitude double, "
                                 "pickup_latitude double, dropoff_longitude double, dropoff_latitude double, trip_duration_minutes int")
    want = {}
    for ride, _, _, _, lon, lat, minutes, at in rows:
        end, best = at + timedelta(minutes=minutes), []
        for other, _, to_lon, to_lat, _, _, _, start in rows:
            if timedelta(0) <= start - end <= timedelta(hours=1) and lon == lon and _km(lon, lat, to_lon, to_lat) <= 1:
                best.append((start - end, _km(lon, lat, to_lon, to_lat), other))
        found = min(best, default=None)
        want[ride] = (found[2], found[0].seconds + 86400 * found[0].days, found[1]) if found else (None, None, None)
    got = {r[0]: tuple(r)[1:] for r in next_pickups(fact, new_work_dir(spark, "next")).collect()}
    assert got == want and sum(v[0] is None for v in want.values()) < 400


def test_few_copies_of_a_question_are_searched(spark):
    rng = random.Random(2)
    rows = [(rng.uniform(-74, -73.8), rng.uniform(40.6, 40.9), rng.randrange(10 ** 13)) for _ in range(2000)]
    asked = spark.createDataFrame(rows, "lon double, lat double, ended long")
    assert _questions_by_cell(asked, 0, 300 * 10 ** 6).count() < 4 * len(rows)
