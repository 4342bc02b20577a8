"""Durable results of streaming aggregations without a transactional table format.

A streaming aggregation in update mode emits, per micro-batch, only the keys
whose value changed. ``write_changelog`` appends those rows tagged with the
time and the batch id; ``read_changelog`` keeps the row written last per key.
A replayed batch writes identical rows again before any later batch, so replays
are harmless, and nothing is rewritten per batch (no full-table overwrite).
Batch ids alone would not do: they start again with every new checkpoint.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COL = "_batch_id"
WRITTEN_COL = "_written_at"


def write_changelog(updates: DataFrame, path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Start an update-mode query that appends each batch's changed rows under ``path``."""
    def append(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
         .withColumn(WRITTEN_COL, F.lit(datetime.now(timezone.utc))).write.mode("append").parquet(path))

    writer = (updates.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(append))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_changelog(spark: SparkSession, path: str, key: list[str], schema=None) -> DataFrame:
    """Current value per key: the row of the latest batch (NULL and NaN keys group together)."""
    log = spark.read.parquet(path) if schema is None else spark.read.schema(schema).parquet(path)
    values = [c for c in log.columns if c not in key and c not in (BATCH_COL, WRITTEN_COL)]
    latest = log.groupBy(*key).agg(
        F.max_by(F.struct(*values), F.struct(WRITTEN_COL, BATCH_COL)).alias("v"))
    return latest.select(*key, *[F.col(f"v.{c}").alias(c) for c in values])
