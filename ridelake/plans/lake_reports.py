"""Reports on the raw lake: the input gate, inventory, sizes, partitions and bad lines.

Line-level facts are first reduced to one row per object (a map-side-combined
aggregation), and only then joined to the listing, which is also one row per
object; no line-level join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.jsonrecord import decode_records, field_types, is_blank, json_kind
from ridelake.schemas import RECORD_FIELDS
from ridelake.sources.lake import Lake, ingestion_date_of, is_loadable


def input_gate(objects: DataFrame) -> DataFrame:
    """One row: 'skip' when the lake lists no object, else 'load', with object counts."""
    agg = objects.agg(F.count(F.lit(1)).alias("object_count"),
                      F.count_if(is_loadable(F.col("object_key"))).alias("jsonl_count"))
    return agg.select(
        F.when(F.col("object_count") == 0, F.lit("skip")).otherwise(F.lit("load")).alias("decision"),
        "object_count", "jsonl_count")


def lake_inventory(objects: DataFrame) -> DataFrame:
    """Loadable objects (keys ending exactly ``.jsonl``, empty ones included) with their date."""
    return objects.where(is_loadable(F.col("object_key"))).select(
        "object_key", "size_bytes", ingestion_date_of(F.col("object_key")).alias("ingestion_date"))


def _object_line_stats(lines: DataFrame) -> DataFrame:
    text = F.col("line_text")
    return lines.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length(text)).alias("text_bytes"),
        F.count_if(~is_blank(text)).alias("non_blank"))


def lake_size_reconciliation(lake: Lake) -> DataFrame:
    """Listed size against the UTF-8 length of the lines joined by single line breaks."""
    stats = _object_line_stats(lake.lines)
    joined = lake.objects.join(stats, "object_key", "left")
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("long")
    content = F.when(lines > 0, F.col("text_bytes") + lines - 1).otherwise(F.lit(0)).cast("long")
    return joined.select(
        "object_key", F.col("size_bytes").alias("listed_bytes"), content.alias("content_bytes"),
        lines.alias("lines"), (F.col("size_bytes") == content).alias("matches"))


def lake_partition_summary(lake: Lake) -> DataFrame:
    """Objects, bytes, lines, loadable records and late writes per ingestion-date folder."""
    stats = _object_line_stats(lake.lines)
    objs = lake.objects.join(stats, "object_key", "left")
    folder_date = ingestion_date_of(F.col("object_key"))
    loadable = is_loadable(F.col("object_key"))
    late = F.to_date(F.col("last_modified")) > folder_date
    return objs.groupBy(folder_date.alias("ingestion_date")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.count_if(loadable).alias("jsonl_objects"),
        F.count_if(F.col("size_bytes") == 0).alias("empty_objects"),
        F.sum("size_bytes").cast("long").alias("total_bytes"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.sum(F.when(loadable, F.col("non_blank"))), F.lit(0)).cast("long").alias("records"),
        F.count_if(late).alias("late_objects"))


def late_objects(lake: Lake) -> DataFrame:
    """Objects written on a later UTC date than their folder's, with whole hours of delay and records."""
    written, folder_date = F.col("last_modified"), ingestion_date_of(F.col("object_key"))
    late = lake.objects.select("object_key", folder_date.alias("ingestion_date"), "last_modified", "size_bytes").where(
        F.to_date(written) > folder_date)
    stats = _object_line_stats(lake.lines.where(is_loadable(F.col("object_key"))))
    seconds = F.unix_seconds(written) - F.unix_seconds(F.date_add("ingestion_date", 1).cast("timestamp"))
    return late.join(stats, "object_key", "left").select(
        "object_key", "ingestion_date", "last_modified", "size_bytes",
        F.floor(seconds / 3600).cast("long").alias("hours_late"),
        F.coalesce("non_blank", F.lit(0)).cast("long").alias("records"))


def lake_bad_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not one JSON object, with the reason and whether a load reads them.

    The JVM readings accept almost every line; only the few they reject are
    sent to the vectorized Python classifier for a precise reason.
    """
    text = F.col("line_text")
    suspects = lines.where(~is_blank(text)).where(~decode_records(text)["is_object"])
    classified = suspects.select("object_key", "line_no", "line_text", json_kind(text).alias("kind"))
    return classified.where(F.col("kind") != "object").select(
        "object_key", "line_no", "line_text", F.col("kind").alias("reason"),
        is_loadable(F.col("object_key")).alias("loadable"))


def schema_drift(lines: DataFrame) -> DataFrame:
    """Every field of the lake's records by JSON type: how many records hold it, and between which dates.

    ``loaded`` tells whether the staging load takes the field. Lines that are not one JSON object are left out.
    """
    found = lines.where(is_loadable(F.col("object_key"))).select(
        ingestion_date_of(F.col("object_key")).alias("date"), F.inline(field_types(F.col("line_text"))))
    return found.groupBy("field", "json_type").agg(
        F.count(F.lit(1)).alias("records"), F.min("date").alias("first_date"), F.max("date").alias("last_date")).withColumn(
        "loaded", F.col("field").isin([name for name, _ in RECORD_FIELDS]))
