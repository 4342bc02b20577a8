"""Publishing the source file: to the ride topic, or straight into the raw lake.

A ride message value is a JSON object with exactly the seven ride fields in
message order. Coordinates and fares are JSON numbers; a blank one is sent as
the bare token ``NaN`` (``to_json`` would quote it), so the value is built
field by field. Numbers use Java's shortest round-trip text, which parses
back to the same double.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import filesystem
from ridelake.operators.line_files import write_json_lines
from ridelake.plans.topic_reports import decode_rides
from ridelake.schemas import RIDE_FIELDS
from ridelake.sources.csvfile import read_csv, ride_events


def _json_string(c: Column) -> Column:
    """JSON string literal of a text column (``null`` when NULL)."""
    quoted = F.regexp_extract(F.to_json(F.struct(c.alias("v"))), r'(?s)^\{"v":(.*)\}$', 1)
    return F.when(c.isNull(), F.lit("null")).otherwise(quoted)


def _json_number(c: Column) -> Column:
    return (F.when(c.isNull() | F.isnan(c), F.lit("NaN"))
            .when(c == F.lit(float("inf")), F.lit("Infinity"))
            .when(c == F.lit(float("-inf")), F.lit("-Infinity"))
            .otherwise(c.cast("string")))


def message_value(events: DataFrame) -> Column:
    """The JSON text of one ride event."""
    parts = []
    for n in RIDE_FIELDS:
        c = F.col(n)
        if n == "pickup_datetime":
            text = _json_string(c)
        elif n == "passenger_count":
            text = F.coalesce(c.cast("string"), F.lit("null"))
        else:
            text = _json_number(c)
        parts += [F.lit(('{"' if not parts else ', "') + n + '": '), text]
    return F.concat(*parts, F.lit("}"))


def ride_messages(events: DataFrame) -> DataFrame:
    """Keyed messages (msg_key, msg_value) from typed ride events."""
    return events.select("msg_key", message_value(events).alias("msg_value"))


def write_topic(messages: DataFrame, target: str, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> None:
    """Send messages to the topic.

    ``fmt="kafka"`` writes key and value to a Kafka topic (``options`` carries
    ``kafka.bootstrap.servers`` and ``topic``); the default appends them to a
    Parquet folder that stands in for a topic where no broker is reachable.
    """
    if fmt == "kafka":
        (messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
         .write.format("kafka").options(**(options or {})).save())
        return
    (messages.withColumn("msg_timestamp", F.current_timestamp())
     .write.mode("append").options(**(options or {})).format(fmt).save(target))


def publish_source_rides(spark: SparkSession, csv_path: str, topic_path: str) -> DataFrame:
    """Publish every CSV row as a keyed JSON message; return the messages decoded back."""
    messages = ride_messages(ride_events(read_csv(spark, csv_path)))
    write_topic(messages, topic_path)
    published = spark.read.parquet(topic_path)
    return decode_rides(published, "msg_value", ["msg_key"])


def backfill_lake(spark: SparkSession, csv_path: str, lake_root: str,
                  run_time: datetime | None = None) -> DataFrame:
    """Land every CSV row as a JSON line under ``raw/ingestion_date=<run date>/`` in one batch.

    The write goes to a work folder first; the job's file commit means a
    failure (a blank passenger count) lands nothing. One folder rename then moves
    its ``.jsonl`` files into the lake. Returns the landed rides decoded.
    """
    now = run_time or datetime.now(timezone.utc)
    root, run = lake_root.rstrip("/"), f"backfill-{now.strftime('%Y%m%d_%H%M%S%f')}"
    lines = ride_messages(ride_events(read_csv(spark, csv_path))).select("msg_value")
    write_json_lines(lines, f"{root}/_backfill/{run}")
    folder = f"{root}/raw/ingestion_date={now.strftime('%Y-%m-%d')}/batch={run}"
    filesystem.move(spark, f"{root}/_backfill/{run}", folder)
    landed = spark.read.option("basePath", f"{root}/raw").text(folder)
    decoded = decode_rides(landed.select("ingestion_date", "value"), "value", ["ingestion_date"])
    return decoded.select(F.col("ingestion_date").cast("date").alias("ingestion_date"), *RIDE_FIELDS)
