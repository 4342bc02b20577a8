"""The headed CSV source of rides.

Columns are picked by name, so a file may carry extra columns in any order;
values are read as text and cast here (a supplied schema would bind by
position instead). A blank passenger count stops the job: the event format
requires one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.schemas import RIDE_FIELDS

_TYPES = {
    "pickup_datetime": "string",
    "pickup_longitude": "double",
    "pickup_latitude": "double",
    "dropoff_longitude": "double",
    "dropoff_latitude": "double",
    "passenger_count": "int",
    "fare_amount": "double",
}


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every column of a headed CSV file (or folder of files) as text.

    Quotes inside quoted values are doubled, as in standard CSV files. Files
    are split across tasks, so a quoted value must not span lines.
    """
    return (spark.read.option("header", "true").option("mode", "FAILFAST")
            .option("escape", '"').csv(path))


def _typed(name: str) -> Column:
    """The value in its field's type; party sizes may be written as ``2.0``."""
    value = F.col(name)
    return (value.cast("double") if _TYPES[name] == "int" else value).cast(_TYPES[name])


def ride_events(rows: DataFrame) -> DataFrame:
    """The seven typed ride fields of each row, plus a key over all source columns.

    ``msg_key`` is a signed 64-bit hash of every column of the row, so equal
    rows share a key (and a topic partition). Evaluating the result fails when
    a passenger count is blank.
    """
    key = F.xxhash64(F.to_json(F.struct(*[F.col(c) for c in rows.columns]))).cast("string")
    fail = F.raise_error(F.lit("a ride has no passenger_count"))
    checked = rows.where(F.when(F.col("passenger_count").isNull(), fail).isNull())
    return checked.select(key.alias("msg_key"),
                          *[_typed(n).alias(n) for n in RIDE_FIELDS])
