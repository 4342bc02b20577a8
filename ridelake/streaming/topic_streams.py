"""Streaming queries over the ride topic.

* ``staging_append``   - decoded messages appended to a staging-shaped table;
* ``dedup_rides``      - each distinct ride once with copies and first publish time;
* ``daily_rides``      - running rides and fare revenue per pickup date;
* ``borough_counts``   - running rides per pickup borough;
* ``publish_counts``   - running per-day counts of what the topic carries.

Rides are deduplicated by their key with no event-time cut-off: a resent copy
arriving at any time is still merged, so the dedup state keeps every key
(held in the RocksDB state store). Aggregations run in update mode and are
persisted as a changelog (see ``changelog``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.functions import geo, timeparts
from ridelake.functions.jsonrecord import decode_records, json_kind
from ridelake.functions.rounding import round2
from ridelake.plans.models import has_required_fields, pickup_in_city
from ridelake.plans.topic_reports import parse_ride_messages
from ridelake.schemas import RECORD_FIELDS, RIDE_KEY
from ridelake.streaming.changelog import write_changelog


def staging_records(messages: DataFrame) -> DataFrame:
    """Staging-shaped rows of object messages, with topic position and processing time."""
    dec = messages.select("msg_partition", "msg_offset",
                          decode_records(F.col("msg_value"), strings_only=True).alias("r"))
    return dec.where(F.col("r.is_object")).select(
        "msg_partition", "msg_offset", *[F.col(f"r.{n}").alias(n) for n, _ in RECORD_FIELDS],
        F.current_timestamp().alias("ingestion_timestamp"))


def staging_append(messages: DataFrame, table_path: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Append decoded messages to a Parquet table; the sink's log makes it exactly once."""
    writer = (staging_records(messages).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table_path))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def dedup_rides(messages: DataFrame) -> DataFrame:
    """Streaming aggregation: copies and first publish time per ride key."""
    return parse_ride_messages(messages).groupBy(*RIDE_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.min("msg_timestamp").alias("first_published"))


def _canonical(c: str) -> Column:
    """A double key with -0.0 as 0.0 and every NaN as one NaN.

    Batch grouping does this on its own; streaming deduplication compares the
    raw bits, so the key is normalised first.
    """
    col = F.col(c)
    return (F.when(col == 0, F.lit(0.0)).when(F.isnan(col), F.lit(float("nan")))
            .otherwise(col).alias(c))


def kept_distinct_rides(messages: DataFrame) -> DataFrame:
    """Distinct ride keys that silver would keep (required fields, pickup in the city)."""
    rides = parse_ride_messages(messages).where(has_required_fields() & pickup_in_city())
    doubles = {n for n in RIDE_KEY if n not in ("pickup_datetime", "passenger_count")}
    keys = rides.select(*[_canonical(n) if n in doubles else F.col(n) for n in RIDE_KEY])
    return keys.dropDuplicates(RIDE_KEY)


def daily_rides(messages: DataFrame) -> DataFrame:
    """Streaming aggregation: distinct kept rides and positive-fare revenue per pickup date.

    An unparseable pickup time gives a NULL date instead of stopping the stream.
    """
    rides = kept_distinct_rides(messages)
    date = timeparts.pickup_date(timeparts.wall_clock(F.col("pickup_datetime"), strict=False))
    fare = F.col("fare_amount")
    positive = F.when(~F.isnan(fare) & (fare > 0), fare.try_cast("decimal(38,10)"))
    return rides.groupBy(date.alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("rides"), F.sum(positive).alias("fare_sum"))


def finish_daily_rides(current: DataFrame) -> DataFrame:
    return current.select("pickup_date", "rides",
                          round2(F.col("fare_sum").cast("double")).alias("fare_revenue"))


def borough_counts(messages: DataFrame) -> DataFrame:
    """Streaming aggregation: distinct kept rides per pickup borough."""
    rides = kept_distinct_rides(messages)
    return rides.groupBy(geo.borough(F.col("pickup_longitude"), F.col("pickup_latitude"))
                         .alias("borough_approximation")).agg(F.count(F.lit(1)).alias("rides"))


def publish_counts(messages: DataFrame) -> DataFrame:
    """Streaming aggregation: messages, NULL, undecodable and object values and bytes per day."""
    value = F.col("msg_value")
    is_object = F.coalesce(decode_records(value, [])["is_object"], F.lit(False))
    # Only values the JVM did not accept as objects are checked in Python.
    kind = F.when(is_object, F.lit("object")).otherwise(json_kind(F.when(~is_object, value)))
    typed = messages.select(F.to_date("msg_timestamp").alias("publish_date"), value.alias("v"),
                            kind.alias("kind"))
    return typed.groupBy("publish_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("v").isNull()).alias("null_values"),
        F.count_if(F.col("v").isNotNull() & (F.col("kind") == "not_json")).alias("bad_values"),
        F.count_if(F.col("kind") == "object").alias("object_values"),
        F.coalesce(F.sum(F.octet_length("v")), F.lit(0)).cast("long").alias("value_bytes"))


def start_aggregation(updates: DataFrame, path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    return write_changelog(updates, path, checkpoint, trigger)
