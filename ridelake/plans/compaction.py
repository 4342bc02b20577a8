"""Few large files per arrival date instead of the lake's many small objects."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.jsonrecord import is_blank
from ridelake.operators import filesystem
from ridelake.sources.lake import Lake, ingestion_date_of, is_loadable

FILE_BYTES = 128 << 20
COLUMNS = "ingestion_date date, source_object string, line_no int, line_text string"


def read_compacted(spark: SparkSession, root: str) -> DataFrame:
    """All lines of complete compaction runs; an unfinished run is not seen."""
    runs = [p.rsplit("/", 1)[0] for p in filesystem.glob(spark, f"{root}/run=*/_SUCCESS")]
    if not runs:
        return spark.createDataFrame([], COLUMNS)
    stored = spark.read.option("basePath", root).schema(f"{COLUMNS}, run string, part int").parquet(*runs)
    return stored.select("ingestion_date", "source_object", "line_no", "line_text")


def compact_lake(lake: Lake, root: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Add the lines of objects not compacted yet to the lake below ``root``; return all of it.

    Each date gets as many files as its text fills at ``file_bytes`` each, before
    compression. Lines keep their object and number; the old objects stay.
    """
    spark = lake.lines.sparkSession
    known = read_compacted(spark, root).select(F.col("source_object").alias("object_key")).distinct()
    records = lake.lines.where(is_loadable(F.col("object_key")) & ~is_blank(F.col("line_text")))
    lines = records.join(known, "object_key", "left_anti").select(
        ingestion_date_of(F.col("object_key")).alias("ingestion_date"), F.col("object_key").alias("source_object"),
        "line_no", "line_text")
    sizes = lines.groupBy(F.col("ingestion_date").alias("date")).agg(
        F.ceil(F.sum(F.octet_length("line_text") + 1) / file_bytes).cast("int").alias("files"))
    dealt = lines.join(sizes, F.col("ingestion_date").eqNullSafe(F.col("date"))).withColumn(
        "part", F.pmod(F.xxhash64("source_object", "line_no"), "files").cast("int"))
    run = f"r{datetime.now(timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    (dealt.drop("date", "files").repartition("ingestion_date", "part").sortWithinPartitions(
        "ingestion_date", "part", "source_object", "line_no")
     .write.mode("error").partitionBy("ingestion_date", "part").parquet(f"{root}/run={run}"))
    return read_compacted(spark, root)
