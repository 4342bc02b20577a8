"""Streaming jobs over stored tables replayed as streams.

Each takes ``(spark, data_dir)``, replays the stored ride topic or lake
listing as a file stream, runs the streaming query to completion with an
available-now trigger (checkpoints below the checkpoint root), and returns
the sink read back. On a cluster the same functions of ``landing``,
``topic_streams`` and ``refresh`` run against a Kafka topic and a real lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators.publish import read_current
from ridelake.session import new_work_dir
from ridelake.sources.tables import read_table, stream_table
from ridelake.streaming import landing, offset_gaps, refresh, topic_streams
from ridelake.streaming.changelog import read_changelog
from ridelake.schemas import RIDE_KEY


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "ride_messages")


def land_ride_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic as JSON Lines files and return the landed lines."""
    work = new_work_dir(spark, "land_ride_stream")
    q = landing.land_stream(_messages(spark, data_dir), f"{work}/lake", f"{work}/checkpoint")
    q.awaitTermination()
    return landing.read_landed(spark, f"{work}/lake")


def stream_staging_append(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_staging_append")
    q = topic_streams.staging_append(_messages(spark, data_dir), f"{work}/table", f"{work}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{work}/table")


def stream_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of topic offsets that brought no ride."""
    work = new_work_dir(spark, "stream_offset_gaps")
    offset_gaps.write_offset_gaps(_messages(spark, data_dir), f"{work}/table", f"{work}/checkpoint").awaitTermination()
    return spark.read.schema(offset_gaps.GAP_SCHEMA).parquet(f"{work}/table")


def _aggregate(spark: SparkSession, data_dir: str, name: str, build, key: list[str]) -> DataFrame:
    work = new_work_dir(spark, name)
    q = topic_streams.start_aggregation(build(_messages(spark, data_dir)), f"{work}/changelog",
                                        f"{work}/checkpoint")
    q.awaitTermination()
    return read_changelog(spark, f"{work}/changelog", key)


def stream_dedup_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return _aggregate(spark, data_dir, "stream_dedup_rides", topic_streams.dedup_rides, RIDE_KEY)


def stream_daily_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    current = _aggregate(spark, data_dir, "stream_daily_rides", topic_streams.daily_rides, ["pickup_date"])
    return topic_streams.finish_daily_rides(current)


def stream_borough_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _aggregate(spark, data_dir, "stream_borough_counts", topic_streams.borough_counts,
                      ["borough_approximation"])


def stream_publish_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _aggregate(spark, data_dir, "stream_publish_counts", topic_streams.publish_counts,
                      ["publish_date"])


def stream_refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the marts per arrival of lake objects; return the final ride fact."""
    work = new_work_dir(spark, "stream_refresh_marts")
    arrivals = stream_table(spark, data_dir, "lake_objects")
    lines = read_table(spark, data_dir, "lake_lines")
    q = refresh.refresh_on_arrival(arrivals, lines, work, f"{work}/checkpoint")
    q.awaitTermination()
    return read_current(spark, f"{work}/marts", "fct_rides")
