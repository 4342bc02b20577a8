"""The ride models worked out row by row in plain Python, to compare the Spark jobs with."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from statistics import fmean

from ridelake.functions import geo
from ridelake.schemas import RIDE_KEY


def number_text(x) -> str:
    """A key part: nothing for NULL, whole doubles without their decimal point."""
    if x is None:
        return ""
    if isinstance(x, float):
        if not math.isfinite(x):
            return "NaN" if math.isnan(x) else "Infinity" if x > 0 else "-Infinity"
        return repr(x).removesuffix(".0")
    return str(x)


def digest(*parts) -> str:
    return hashlib.md5("-".join(map(number_text, parts)).encode()).hexdigest()


def ride_id(row) -> str:
    order = ["pickup_datetime", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
             "dropoff_latitude", "passenger_count", "fare_amount"]
    return digest(*[row[n] for n in order])


def cents(x) -> Decimal | None:
    if x is None or not math.isfinite(x):
        return None
    return Decimal(f"{float(x):.14e}").quantize(Decimal("0.01"), ROUND_HALF_UP)


def inside(x, bounds) -> bool:
    return x is not None and bounds[0] <= x <= bounds[1]


def label(lon, lat, boxes, otherwise):
    return next((name for name, xs, ys in boxes if inside(lon, xs) and inside(lat, ys)), otherwise)


def zone(lon, lat):
    found = label(lon, lat, geo.ZONE_BOXES, None)
    if found is None and lat < geo.ZONE_SOUTH_OF[1]:
        found = geo.ZONE_SOUTH_OF[0]
    if found is None and (lat > geo.ZONE_NORTH_OF[1] or math.isnan(lat)):
        found = geo.ZONE_NORTH_OF[0]
    return found or "Queens"


def total(values):
    held = [Decimal(repr(v)) if isinstance(v, float) else Decimal(v) for v in values]
    return sum(held) if held else None


def mean(values):
    held = list(values)
    return cents(float(total(held)) / len(held)) if held else None


def table(rows: list[dict], columns: list[str]):
    return columns, [tuple(r[c] for c in columns) for r in rows]


class ExpectedModels:
    """Each model as (column names, rows), without audit times."""

    def __init__(self, staging):
        latest = {}
        for row in staging:
            key = tuple("NaN" if isinstance(row[n], float) and math.isnan(row[n]) else row[n] for n in RIDE_KEY)
            if key not in latest or row.ingestion_timestamp > latest[key].ingestion_timestamp:
                latest[key] = row
        base = [{n: r[n] for n in [*RIDE_KEY, "ingestion_timestamp"]} for r in latest.values()]
        self.base = table(base, [*RIDE_KEY, "ingestion_timestamp"])
        places = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
        kept = [r for r in base if r["pickup_datetime"] is not None and None not in [r[p] for p in places]
                and inside(r["pickup_longitude"], geo.CITY_LONGITUDE) and inside(r["pickup_latitude"], geo.CITY_LATITUDE)]
        rides = [self._ride(r) for r in kept]
        self.silver = table(rides, [
            "ride_id", *RIDE_KEY, "ingestion_timestamp", "passenger_count_clean", "fare_amount_clean", "trip_distance_km",
            "trip_duration_minutes", "pickup_date", "pickup_hour", "pickup_day_of_week", "borough_approximation",
            "location_validation"])
        facts = [r | {"passenger_count": r["passenger_count_clean"], "fare_amount": r["fare_amount_clean"]} for r in rides]
        self.fact = table(facts, [
            "ride_id", "pickup_datetime", "pickup_date", "pickup_hour", "pickup_day_of_week", "borough_approximation",
            *places, "passenger_count", "fare_amount", "trip_distance_km", "trip_duration_minutes", "implied_speed_kmh",
            "fare_per_km", "ingestion_timestamp"])
        points = {(number_text(x), number_text(y)): (x, y) for r in rides for x, y in (
            (r[places[0]], r[places[1]]), (r[places[2]], r[places[3]]))}
        self.location_dim = (["location_id", "longitude", "latitude", "borough_approximation"],
                             [(digest(x, y), x, y, zone(x, y)) for x, y in points.values()])
        self.daily = self._daily(facts)
        self.boroughs = self._boroughs(facts)

    @staticmethod
    def _ride(r: dict) -> dict:
        when = datetime.fromisoformat(r["pickup_datetime"][:19])
        north = r["pickup_latitude"] - r["dropoff_latitude"]
        east = (r["pickup_longitude"] - r["dropoff_longitude"]) * math.cos(math.radians(r["pickup_latitude"]))
        people, fare, km = r["passenger_count"], r["fare_amount"], cents(111 * math.sqrt(north * north + east * east))
        people = people if people is None or people > 0 else None
        fare = fare if fare is None or not fare <= 0 else None
        return r | {
            "ride_id": ride_id(r), "passenger_count_clean": people, "fare_amount_clean": fare, "trip_distance_km": km,
            "trip_duration_minutes": 15, "pickup_date": when.date(), "pickup_hour": when.hour,
            "pickup_day_of_week": when.isoweekday() % 7, "location_validation": "valid",
            "borough_approximation": label(r["pickup_longitude"], r["pickup_latitude"], geo.BOROUGH_BOXES, geo.BOROUGH_OTHERWISE),
            "implied_speed_kmh": None if people is None else Decimal(people // 15 * 60),
            "fare_per_km": cents(fare / float(km)) if fare is not None and km else None}

    @staticmethod
    def _groups(facts, *keys):
        groups = defaultdict(list)
        for r in facts:
            groups[tuple(r[k] for k in keys)].append(r)
        for key, rows in groups.items():
            fares = [r["fare_amount"] for r in rows if r["fare_amount"] is not None and math.isfinite(r["fare_amount"])]
            yield key, rows, fares

    def _daily(self, facts):
        out = []
        for key, rows, fares in self._groups(facts, "pickup_date", "pickup_day_of_week"):
            km = [r["trip_distance_km"] for r in rows if r["trip_distance_km"] is not None]
            people = [r["passenger_count"] for r in rows if r["passenger_count"] is not None]
            paid, far = total(fares), total(km)
            out.append((*key, len(rows), len(set(people)), cents(paid and float(paid)), mean(fares),
                        cents(min(fares, default=None)), cents(max(fares, default=None)), mean(km), far,
                        cents(fmean(people)) if people else None, cents(float(paid) / float(far)) if fares and far else None))
        return ["pickup_date", "pickup_day_of_week", "total_rides", "total_passengers", "total_fare_revenue",
                "avg_fare_amount", "min_fare_amount", "max_fare_amount", "avg_trip_distance_km", "total_trip_distance_km",
                "avg_passengers_per_ride", "avg_fare_per_km"], out

    def _boroughs(self, facts):
        found = sorted((-len(rows), key[0], mean(fares)) for key, rows, fares in self._groups(facts, "borough_approximation"))
        return (["borough_approximation", "rides", "avg_fare", "position"],
                [(name, -n, fare, k) for k, (n, name, fare) in enumerate(found, 1)])
