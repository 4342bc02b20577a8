"""Texts that are almost one JSON object, and lakes that are almost there. All rides are made up."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ridelake.functions.jsonrecord import decode_records
from ridelake.functions.rounding import exact_sum, finite_or_null, mean2, round2
from ridelake.plans import lake_reports
from ridelake.plans.topic_reports import parse_ride_messages
from ridelake.streaming import landing, refresh
from ridelake.streaming.topic_streams import publish_counts, staging_records

RIDE = '{"pickup_datetime": "2015-01-10 14:32:00 UTC", "fare_amount": 7.5}'
WHOLE = [RIDE, RIDE + "\n", RIDE + "\t ", "\r\n" + RIDE, "{}", '{"a": {"b": [1]}}']
BROKEN = [RIDE + RIDE, RIDE + " " + RIDE, RIDE + " junk}", RIDE + "}", RIDE[:-1], "[" + RIDE + "]", "5", '"{}"', RIDE + ","]


def messages(spark, values):
    return spark.createDataFrame([(0, n, "k", v, datetime(2026, 12, 1)) for n, v in enumerate(values)],
                                 "msg_partition int, msg_offset long, msg_key string, msg_value string, msg_timestamp timestamp")


def test_only_whole_objects_are_rides(spark):
    topic = messages(spark, WHOLE + BROKEN)
    good = list(range(len(WHOLE)))
    assert sorted(r.msg_offset for r in parse_ride_messages(topic).collect()) == good
    assert sorted(r.msg_offset for r in staging_records(topic).collect()) == good
    counts = publish_counts(topic).first()
    assert counts.object_values == len(WHOLE) and counts.bad_values == len(BROKEN) - 3
    lines = topic.select(F.lit("raw/a.jsonl").alias("object_key"), "msg_offset", F.col("msg_value").alias("line_text"))
    bad = lake_reports.lake_bad_lines(lines.withColumn("line_no", F.col("msg_offset").cast("int")))
    assert sorted(r.line_no for r in bad.collect()) == list(range(len(WHOLE), len(WHOLE + BROKEN)))


def test_only_strings_are_pickup_times(spark):
    values = ['"5"', '"true"', '"[1]"', "5", "true", "[1]", '{"a": 1}', "null", "NaN"]
    topic = messages(spark, [f'{{"pickup_datetime": {v}, "fare_amount": "2.5"}}' for v in values])
    want = ["5", "true", "[1]"] + [None] * 6
    for rows in (parse_ride_messages(topic), staging_records(topic)):
        got = sorted(rows.collect(), key=lambda r: r.msg_offset)
        assert [r.pickup_datetime for r in got] == want and {r.fare_amount for r in got} == {2.5}
    assert topic.select(decode_records(F.col("msg_value"))["pickup_datetime"]).first()[0] == "5"


def test_arrivals_without_records_wait_for_the_next(spark, tmp_path):
    schema = "object_key string, size_bytes long, last_modified timestamp"
    lines = spark.createDataFrame([("raw/b.jsonl", 1, RIDE.replace("}", ', "pickup_longitude": -73.9, "pickup_latitude": 40.7, '
                                    '"dropoff_longitude": -73.9, "dropoff_latitude": 40.8}'))], "object_key string, line_no int, line_text string")
    for n, key in enumerate(["raw/a.csv", "raw/b.jsonl"]):
        arrivals = spark.createDataFrame([(key, 1, datetime(2026, 12, 1))], schema)
        refresh.refresh_batch(arrivals, n, lines, f"{tmp_path}/root")
        assert (tmp_path / "root/marts").exists() == (n == 1)


def test_a_second_stream_lands_all_its_messages(spark, tmp_path):
    source = f"{tmp_path}/topic"
    messages(spark, WHOLE).write.parquet(source)
    for checkpoint, landed in (("one", 6), ("one", 6), ("two", 12)):
        stream = spark.readStream.schema(spark.read.parquet(source).schema).parquet(source)
        landing.land_stream(stream, f"{tmp_path}/lake", f"{tmp_path}/{checkpoint}").awaitTermination()
        assert landing.read_landed(spark, f"{tmp_path}/lake").where("trim(line) <> ''").count() == landed


def test_huge_and_infinite_values_stop_nothing(spark):
    fares = spark.createDataFrame([(10.0,), (20.0,), (float("inf"),), (float("nan"),), (None,)], "fare double")
    fare = F.col("fare")
    assert str(fares.agg(mean2(exact_sum(fare), F.count(finite_or_null(fare)))).first()[0]) == "15.00"
    assert spark.createDataFrame([(1e17,), (1e300,)], "x double").where(round2(F.col("x")).isNotNull()).count() == 0
