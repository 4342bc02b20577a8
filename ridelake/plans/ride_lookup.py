"""Where single rides came from: a stored trace of every ride that is searched by ride id.

Ride ids are hashes, so every file of the trace spans nearly all of them and value
ranges cannot rule any out. Bloom filters can: they tell for each block of a file
that an id is not in it, and a lookup reads the few blocks that are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.publish import publish_table
from ridelake.plans.audits import trace_to_source
from ridelake.plans.fare_model import finite_fares

IDS_AT_ONCE = 10      # Spark hands longer lists to the files as a range of values only


def publish_trace(staging: DataFrame, root: str) -> DataFrame:
    """Store the lake objects behind every ride, ready for lookups by ride id."""
    return publish_table(trace_to_source(staging), root, "ride_trace", lookup_by="ride_id")


def sources_of(trace: DataFrame, ride_ids: list[str]) -> DataFrame:
    """The rows of a stored trace for some ride ids; unknown ids have none."""
    found = trace.where("false")
    for start in range(0, len(ride_ids), IDS_AT_ONCE):
        found = found.unionByName(trace.where(F.col("ride_id").isin(ride_ids[start:start + IDS_AT_ONCE])))
    return found


def highest_fare_sources(fact: DataFrame, trace: DataFrame, rides: int = 10) -> DataFrame:
    """The rides with the highest fares, ties by ride id, and the lake objects that brought them.

    Freak fares are mostly typing or conversion errors; the object tells whom to ask.
    """
    top = (finite_fares(fact).select("ride_id", "pickup_datetime", "fare_amount")
           .orderBy(F.desc("fare_amount"), "ride_id").limit(rides))
    rows = top.collect()
    held = fact.sparkSession.createDataFrame(rows, top.schema)
    return held.join(sources_of(trace, [r["ride_id"] for r in rows]), "ride_id")
