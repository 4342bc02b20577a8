"""Text forms of numbers and the hashed keys built from them.

Ride and location ids are MD5 digests of text in which every double is written
in its shortest round-trip decimal form without a trailing ``.0`` (``12``,
``-73.982``, ``0.0005``, ``1e-05``, ``NaN``), the way a SQL database prints a
float. Spark's own cast prints ``12.0`` and ``5.0E-4``, so the text is rebuilt
here with column expressions and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def float_text(c: Column) -> Column:
    """Shortest round-trip text of a double, without a trailing ``.0``.

    Magnitudes from 1e-4 up to 1e16 print in plain notation, others as
    ``<digits>e<sign><two or more digits>``; NaN and infinities print as
    ``NaN``, ``Infinity`` and ``-Infinity``; negative zero prints as ``-0``.

    Spark's own text already has the shortest digits, and is right as it is
    (``NaN``, ``Infinity``, ``-0.0``, ``-73.982``) once a trailing ``.0`` is
    removed - except in scientific notation, which Spark uses below 1e-3 and
    from 1e7 up. Only those values are rebuilt, from a decimal or from the
    digits and exponent.
    """
    java = c.cast("string")  # shortest digits, e.g. '12.0', '-73.982', '1.0E-5'
    java_plain = F.when(java.endswith(".0"), java.substr(F.lit(1), F.length(java) - 2)).otherwise(java)
    plain = F.regexp_replace(
        c.try_cast("decimal(38,20)").cast("string"), r"\.?0+$", "")
    mantissa = F.regexp_replace(F.regexp_extract(java, r"^(-?[0-9.]+)E", 1), r"\.0$", "")
    exponent = F.regexp_extract(java, r"E(-?[0-9]+)$", 1).cast("int")
    scientific = F.concat(
        mantissa, F.lit("e"),
        F.when(exponent < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(exponent) < 10, F.lit("0")).otherwise(F.lit("")),
        F.abs(exponent).cast("string"))
    rebuilt = F.when((F.abs(c) >= 1e-4) & (F.abs(c) < 1e16), plain).otherwise(scientific)
    return F.when(java.contains("E"), rebuilt).otherwise(java_plain)


def int_text(c: Column) -> Column:
    """Decimal text of an integer column."""
    return c.cast("string")


def ride_id(pickup_datetime: Column, pickup_longitude: Column, pickup_latitude: Column,
            dropoff_longitude: Column, dropoff_latitude: Column, passenger_count: Column,
            fare_amount: Column) -> Column:
    """Lower-case hex MD5 of the raw ride key joined by ``-``, NULL parts as empty text.

    The raw passenger count and fare are hashed, not their cleaned values, so
    two copies that differ only in an invalid fare stay two rides.
    """
    parts = [
        pickup_datetime,
        float_text(pickup_longitude),
        float_text(pickup_latitude),
        float_text(dropoff_longitude),
        float_text(dropoff_latitude),
        int_text(passenger_count),
        float_text(fare_amount),
    ]
    return F.md5(F.concat_ws("-", *[F.coalesce(p, F.lit("")) for p in parts]))


def ride_id_of(df_cols=None) -> Column:
    """``ride_id`` over the standard ride-key column names."""
    return ride_id(*(F.col(n) for n in (
        "pickup_datetime", "pickup_longitude", "pickup_latitude",
        "dropoff_longitude", "dropoff_latitude", "passenger_count", "fare_amount")))


def location_id(longitude: Column, latitude: Column) -> Column:
    """Lower-case hex MD5 of ``<longitude text>-<latitude text>``; (0, 0) hashes ``0-0``."""
    return F.md5(F.concat(float_text(longitude), F.lit("-"), float_text(latitude)))
