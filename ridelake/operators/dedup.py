"""Deduplication operators.

``latest_per_key`` keeps, per key, the most recent load time. It is an
aggregation rather than a ``row_number`` window: rows are combined map-side
before the shuffle, so a key holding a large share of all rows (a ride resent
many times) reaches its reducer as one partial row per task instead of as a
single huge sorted group. Grouping treats NULL as equal to NULL and NaN as
equal to NaN, which is exactly the ride-key equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: list[str], time_col: str) -> DataFrame:
    """One row per distinct key with the greatest ``time_col``.

    When any row of a key has a NULL time the result time is NULL, as a
    descending sort that puts NULL first would pick it.
    """
    t = F.col(time_col)
    return df.groupBy(*key).agg(
        F.when(F.count_if(t.isNull()) > 0, F.lit(None).cast(df.schema[time_col].dataType))
        .otherwise(F.max(t)).alias(time_col))


def keys_not_in(df: DataFrame, known: DataFrame, key: list[str]) -> DataFrame:
    """Distinct keys of ``df`` that ``known`` lacks.

    One aggregation over both, since a join finds no NULL equal to NULL.
    """
    sides = [side.select(*key, F.lit(is_known).alias("is_known")) for is_known, side in ((False, df), (True, known))]
    return (sides[0].unionByName(sides[1]).groupBy(*key).agg(F.bool_or("is_known").alias("is_known"))
            .where(~F.col("is_known")).select(*key))


def distinct_points(df: DataFrame, ends: list[tuple[str, str]]) -> DataFrame:
    """Distinct non-NULL (longitude, latitude) pairs over several coordinate pairs.

    All ends are unpivoted in one scan and deduplicated with one aggregation.
    """
    structs = [F.struct(F.col(lon).alias("longitude"), F.col(lat).alias("latitude")) for lon, lat in ends]
    points = df.select(F.inline(F.array(*structs)))
    return (points.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
            .distinct())
