"""The ride topic as a DataFrame of messages.

Messages carry msg_partition, msg_offset, msg_key, msg_value (UTF-8 JSON text)
and msg_timestamp. ``read_kafka``/``stream_kafka`` map a Kafka topic onto these
columns; ``read_topic_table``/``stream_topic_table`` replay a retained topic
that was stored as Parquet, which is how the topic is tested without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.schemas import TOPIC_SCHEMA
from ridelake.sources.tables import table_path

TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").cast("int").alias("msg_partition"),
        F.col("offset").cast("long").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("msg_timestamp"))


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
               options: dict[str, str] | None = None) -> DataFrame:
    """Batch read of a whole Kafka topic (needs the Kafka connector on the classpath)."""
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return _from_kafka(reader.load())


def stream_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
                 max_offsets_per_trigger: int | None = None,
                 options: dict[str, str] | None = None) -> DataFrame:
    """Streaming read from the earliest offset when no position is stored in the checkpoint."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return _from_kafka(reader.load())


def read_topic_table(spark: SparkSession, folder: str, name: str = "ride_messages") -> DataFrame:
    """A retained topic stored as Parquet, read as a batch."""
    return spark.read.parquet(table_path(folder, name)).select(*TOPIC_COLUMNS)


def stream_topic_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A retained topic stored as Parquet files, replayed as a stream (file by file)."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).select(*TOPIC_COLUMNS)
