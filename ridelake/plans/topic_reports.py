"""Reports on the ride topic and reconciliations of source, topic and lake.

Reconciliations count each ride key on every side in one aggregation over
the tagged union of the sides, instead of a full outer join: grouping treats
NULL as equal to NULL and NaN as equal to NaN, and combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridelake.functions.jsonrecord import decode_records
from ridelake.plans.loading import loadable_lines
from ridelake.schemas import RECORD_FIELDS, RIDE_FIELDS, RIDE_KEY
from ridelake.sources.lake import Lake

_RIDE_FIELD_TYPES = [(n, t) for n, t in RECORD_FIELDS if n in RIDE_FIELDS]

# Offsets per block for the running maximum of publish times.
OFFSET_BLOCK = 1_000_000


def decode_rides(df: DataFrame, text_col: str, keep: list[str], strings_only: bool = True) -> DataFrame:
    """Rows whose text is one JSON object, decoded into the seven ride fields."""
    dec = df.select(*keep, decode_records(F.col(text_col), _RIDE_FIELD_TYPES, strings_only).alias("r"))
    return dec.where(F.col("r.is_object")).select(*keep, *[F.col(f"r.{n}").alias(n) for n in RIDE_FIELDS])


def parse_ride_messages(topic: DataFrame) -> DataFrame:
    """Typed ride fields of every message whose value is a JSON object, with topic position."""
    return decode_rides(topic, "msg_value", ["msg_partition", "msg_offset", "msg_timestamp"])


def message_redeliveries(topic: DataFrame) -> DataFrame:
    """Value texts published two or more times: copies, distinct keys, first and last publish time."""
    per_key = topic.where(F.col("msg_value").isNotNull()).groupBy("msg_value", "msg_key").agg(
        F.count(F.lit(1)).alias("n"), F.min("msg_timestamp").alias("first"),
        F.max("msg_timestamp").alias("last"))
    per_value = per_key.groupBy("msg_value").agg(
        F.sum("n").alias("copies"), F.count("msg_key").alias("distinct_keys"),
        F.min("first").alias("first_published"), F.max("last").alias("last_published"))
    return per_value.where(F.col("copies") >= 2).select(
        "msg_value", F.col("copies").cast("long").alias("copies"), "distinct_keys",
        "first_published", "last_published")


def late_messages(topic: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Messages published earlier than some message before them in the same partition.

    A topic partition can hold a large share of all messages, so the running
    maximum is not one window per partition. Offsets are cut into blocks:
    a window inside each bounded block gives the maximum before the message
    within its block, and a window over the small per-block table gives the
    maximum of all earlier blocks.
    """
    t = topic.select("msg_partition", "msg_offset", "msg_timestamp",
                     (F.col("msg_offset") / F.lit(block)).cast("long").alias("blk"))
    in_block = Window.partitionBy("msg_partition", "blk").orderBy("msg_offset") \
        .rowsBetween(Window.unboundedPreceding, -1)
    with_local = t.withColumn("local_prior", F.max("msg_timestamp").over(in_block))
    blocks = t.groupBy("msg_partition", "blk").agg(F.max("msg_timestamp").alias("blk_max"))
    before = Window.partitionBy("msg_partition").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select("msg_partition", "blk", F.max("blk_max").over(before).alias("earlier_max"))
    joined = with_local.join(prefix, ["msg_partition", "blk"], "left")
    prior = F.greatest(F.col("local_prior"), F.col("earlier_max"))
    out = joined.select("msg_partition", "msg_offset", "msg_timestamp", prior.alias("prior_max"))
    lag = (F.unix_micros(F.col("prior_max")) - F.unix_micros(F.col("msg_timestamp"))).alias("lag_us")
    return out.where(F.col("msg_timestamp") < F.col("prior_max")).select("*", lag)


def lake_rides(lake: Lake) -> DataFrame:
    """Ride fields of every record of the loadable lake objects."""
    return decode_rides(loadable_lines(lake), "line_text", [], strings_only=True)


def topic_lake_reconciliation(topic: DataFrame, lake: Lake) -> DataFrame:
    """Per ride key: messages carrying it and lake records holding it."""
    topic_side = parse_ride_messages(topic).select(*RIDE_KEY, F.lit(1).alias("t"), F.lit(0).alias("l"))
    lake_side = lake_rides(lake).select(*RIDE_KEY, F.lit(0).alias("t"), F.lit(1).alias("l"))
    both = topic_side.unionByName(lake_side)
    return both.groupBy(*RIDE_KEY).agg(
        F.sum("t").cast("long").alias("in_topic"), F.sum("l").cast("long").alias("in_lake"))


def source_lake_reconciliation(source: DataFrame, lake: Lake) -> DataFrame:
    """Per source row, the number of lake records with equal ride fields.

    A blank source coordinate or fare matches a NaN in the lake (blank floats
    travel as NaN); a blank text or party size matches nothing.
    """
    doubles = [n for n in RIDE_FIELDS if n not in ("pickup_datetime", "passenger_count")]
    src = source.select("source_key", "pickup_datetime", "passenger_count",
                        *[F.coalesce(F.col(n).cast("double"), F.lit(float("nan"))).alias(n) for n in doubles])
    landed = (lake_rides(lake).where(F.col("pickup_datetime").isNotNull()
                                     & F.col("passenger_count").isNotNull())
              .groupBy(*RIDE_KEY).agg(F.count(F.lit(1)).alias("landed_copies")))
    cond = [src[n] == landed[n] for n in RIDE_KEY]
    joined = src.join(landed, cond, "left")
    return joined.select("source_key", F.coalesce(F.col("landed_copies"), F.lit(0)).cast("long")
                         .alias("landed_copies"))
