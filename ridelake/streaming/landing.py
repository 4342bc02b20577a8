"""Landing the ride topic as JSON Lines files in the raw lake.

Each micro-batch keeps the messages whose value is valid JSON (NaN tokens
allowed) and writes them as text with at most ``batch_size`` lines per file,
published in the folder ``raw/ingestion_date=YYYY-MM-DD/batch=<stream>-<id>/``
under the UTC arrival date. The tasks name their files, so the driver renames one
folder per batch, however many files it has.

Delivery is exactly once across stops: source positions live in the query's
checkpoint, and a batch's files appear in the lake in one folder rename, so a
replayed batch either finds its folder (and skips) or lands from scratch.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.functions.jsonrecord import decode_records, json_kind
from ridelake.operators import filesystem as fsys
from ridelake.operators.line_files import write_json_lines

DEFAULT_BATCH_SIZE = 100


def landable_lines(messages: DataFrame) -> DataFrame:
    """One line per message whose value is valid JSON, line breaks between tokens flattened.

    Objects are recognised in the JVM; only the rest goes to the Python
    validity check, and the two parts are unioned.
    """
    with_flag = messages.where(F.col("msg_value").isNotNull()).select(
        "msg_value", decode_records(F.col("msg_value"), [])["is_object"].alias("is_object"))
    objects = with_flag.where(F.col("is_object")).select("msg_value")
    others = (with_flag.where(~F.coalesce(F.col("is_object"), F.lit(False)))
              .select("msg_value", json_kind(F.col("msg_value")).alias("kind"))
              .where(F.col("kind").isin("object", "not_object")).select("msg_value"))
    # Inside valid JSON a raw line break can only be white space between tokens.
    return objects.unionByName(others).select(
        F.regexp_replace(F.col("msg_value"), r"[\r\n]+", " ").alias("line"))


def stream_id(spark, checkpoint: str) -> str:
    """The id Spark keeps in a stream's checkpoint: restarts share it, a new checkpoint gets another."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def land_batch(batch: DataFrame, batch_id: int | str, lake_root: str, batch_size: int = DEFAULT_BATCH_SIZE) -> None:
    """Land one micro-batch exactly once for a given batch id.

    Batch numbers start again with every new checkpoint, so ``land_stream`` puts
    the stream's own id before them.

    Every attempt writes its ``.jsonl`` files into a fresh work folder of its own
    and then publishes them with one folder rename to
    ``raw/ingestion_date=<date>/batch=<id>/`` (a batch has one arrival date).
    The published folder is the batch's commit mark: a replayed batch whose
    folder exists is skipped, and a crashed attempt leaves only its own work
    folder, which no reader looks at.
    """
    spark = batch.sparkSession
    root = lake_root.rstrip("/")
    if fsys.glob(spark, f"{root}/raw/ingestion_date=*/batch={batch_id}"):
        return
    work = f"{root}/_landing/batch={batch_id}-{uuid.uuid4().hex[:12]}"
    date = datetime.now(timezone.utc).strftime("%Y-%m-%d")
    # The batch feeds two branches (objects, other values); keep it for the write.
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_json_lines(landable_lines(batch), work, batch_size)
    finally:
        batch.unpersist()
    fsys.move(spark, work, f"{root}/raw/ingestion_date={date}/batch={batch_id}")


def land_stream(messages: DataFrame, lake_root: str, checkpoint: str,
                batch_size: int = DEFAULT_BATCH_SIZE, trigger: dict | None = None) -> StreamingQuery:
    """Start landing a message stream (columns of ``sources.topic``) into the lake."""
    writer = (messages.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: land_batch(
                  df, f"{stream_id(df.sparkSession, checkpoint)}-{bid}", lake_root, batch_size)))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_landed(spark, lake_root: str) -> DataFrame:
    """The landed lines with their arrival date, read back from the lake."""
    root = lake_root.rstrip("/")
    return (spark.read.option("basePath", f"{root}/raw").option("pathGlobFilter", "*.jsonl")
            .text(f"{root}/raw")
            .select(F.col("ingestion_date").cast("date").alias("ingestion_date"),
                    F.col("value").alias("line")))
