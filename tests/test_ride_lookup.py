"""Lookups of single rides in a stored trace of made-up rides."""

from __future__ import annotations

from pyspark.sql import functions as F

from ridelake.operators.publish import publish_table
from ridelake.plans.ride_lookup import highest_fare_sources, sources_of
from ridelake.session import new_work_dir


def _rows_read(df) -> int:
    """Rows that the scan of an already collected lookup took out of its files."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_lookup_reads_few_blocks(spark):
    rides = spark.range(0, 40_000, 1, 20).select(
        F.md5(F.col("id").cast("string")).alias("ride_id"), F.concat(F.lit("raw/"), F.col("id")).alias("source_file"))
    trace = publish_table(rides, new_work_dir(spark, "trace"), "ride_trace", lookup_by="ride_id")
    ids = [r["ride_id"] for r in rides.where("id IN (5, 17000)").collect()]
    one = trace.where(F.col("ride_id").isin(ids[:1]))
    assert [r["source_file"] for r in one.collect()] == ["raw/5"]
    assert _rows_read(one) <= 6_000          # 20 files of 2,000 rows each; a filter errs now and then
    many = [r["ride_id"] for r in rides.where("id % 1600 = 3").collect()]
    assert {r["ride_id"] for r in sources_of(trace, [*many, "unknown"]).collect()} == set(many) and len(many) == 25
    assert sources_of(trace, []).count() == 0


def test_highest_fares_and_their_objects(spark):
    fares = [("a", 9.0), ("b", 700.0), ("c", float("nan")), ("d", None), ("e", 9.0), ("f", float("inf")), ("g", 8.0)]
    fact = spark.createDataFrame([(r, "2015-01-10 10:00:00", fare) for r, fare in fares],
                                 "ride_id string, pickup_datetime string, fare_amount double")
    trace = spark.createDataFrame([(r, f"raw/{n}{r}") for r, _ in fares for n in (1, 2)], "ride_id string, source_file string")
    got = {(r.ride_id, r.fare_amount, r.source_file) for r in highest_fare_sources(fact, trace, rides=2).collect()}
    assert got == {("b", 700.0, "raw/1b"), ("b", 700.0, "raw/2b"), ("a", 9.0, "raw/1a"), ("a", 9.0, "raw/2a")}
    assert highest_fare_sources(fact.where("false"), trace).count() == 0
