"""Geographic labels: the city geofence, pickup boroughs and location zones.

Regions are literal rectangles with inclusive bounds, tested in order; the
first match wins. Comparisons follow SQL float semantics, in which NaN is
greater than every number, so a NaN coordinate fails every ``between``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# City geofence for pickups: longitude range, latitude range (inclusive).
CITY_LONGITUDE = (-74.3, -73.7)
CITY_LATITUDE = (40.5, 40.9)

# Pickup borough boxes in match order: label, longitude range, latitude range.
BOROUGH_BOXES = [
    ("Manhattan", (-74.02, -73.93), (40.70, 40.82)),
    ("Brooklyn", (-74.03, -73.92), (40.58, 40.70)),
    ("Bronx", (-73.93, -73.83), (40.79, 40.87)),
    ("Queens", (-73.97, -73.82), (40.65, 40.80)),
    ("Staten Island", (-74.26, -74.05), (40.51, 40.65)),
]
BOROUGH_OTHERWISE = "Unknown"

# Location zones of the dimension in match order. The three Manhattan boxes
# share one longitude range; below and above the Manhattan latitudes the label
# depends on latitude alone; everything else is Queens.
ZONE_MANHATTAN_LONGITUDE = (-74.0, -73.95)
ZONE_BOXES = [
    ("Manhattan South", ZONE_MANHATTAN_LONGITUDE, (40.7, 40.8)),
    ("Manhattan Midtown", ZONE_MANHATTAN_LONGITUDE, (40.8, 40.85)),
    ("Manhattan North", ZONE_MANHATTAN_LONGITUDE, (40.85, 40.9)),
]
ZONE_SOUTH_OF = ("Brooklyn", 40.7)   # latitude strictly below
ZONE_NORTH_OF = ("Bronx", 40.9)      # latitude strictly above
ZONE_OTHERWISE = "Queens"

# Business window declared for opt-in analysis: dates and box, inclusive.
BUSINESS_DATES = ("2015-01-01", "2015-01-31")
BUSINESS_LONGITUDE = (-74.05, -73.75)
BUSINESS_LATITUDE = (40.58, 40.90)


def in_box(lon: Column, lat: Column, lon_range, lat_range) -> Column:
    """True when the point lies inside the rectangle, bounds included."""
    return lon.between(lon_range[0], lon_range[1]) & lat.between(lat_range[0], lat_range[1])


def in_city(lon: Column, lat: Column) -> Column:
    """The pickup geofence; NaN and NULL coordinates are outside."""
    return in_box(lon, lat, CITY_LONGITUDE, CITY_LATITUDE)


def location_validation(lon: Column, lat: Column) -> Column:
    return F.when(in_city(lon, lat), F.lit("valid")).otherwise(F.lit("out_of_bounds"))


def borough(lon: Column, lat: Column, boxes=BOROUGH_BOXES, otherwise=BOROUGH_OTHERWISE) -> Column:
    """Label of the first box containing the point, else ``otherwise``."""
    expr = None
    for label, lon_range, lat_range in boxes:
        cond = in_box(lon, lat, lon_range, lat_range)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def zone(lon: Column, lat: Column) -> Column:
    """Location-dimension zone of a point (a different classifier from ``borough``)."""
    expr = None
    for label, lon_range, lat_range in ZONE_BOXES:
        cond = in_box(lon, lat, lon_range, lat_range)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    south_label, south_bound = ZONE_SOUTH_OF
    north_label, north_bound = ZONE_NORTH_OF
    return (expr.when(lat < south_bound, F.lit(south_label))
            .when(lat > north_bound, F.lit(north_label))
            .otherwise(F.lit(ZONE_OTHERWISE)))
