"""The CSV source, message encoding and landing, on small files the tests build."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F
from ridelake.plans import publishing
from ridelake.schemas import RIDE_FIELDS
from ridelake.session import new_work_dir
from ridelake.sources.csvfile import read_csv, ride_events
from ridelake.sources.lake import lake_from_files
from ridelake.sources.listing import list_files

# Made-up source rows: extra columns, columns out of order, blank coordinates
# and fares, a zone suffix, a quote and non-ASCII text in the time column.
CSV = """vendor,fare_amount,pickup_datetime,pickup_longitude,pickup_latitude,dropoff_longitude,dropoff_latitude,passenger_count,note
V1,12.5,2015-01-10 14:32:00 UTC,-73.982,40.764,-73.991,40.75,2,a
V2,,2015-01-10 14:33:00,,40.764,-73.991,40.75,1,b
V3,7,"2015-01-10 14:34:00 ""x"" é",-73.982,40.764,-73.991,40.75,3,c
V1,12.5,2015-01-10 14:32:00 UTC,-73.982,40.764,-73.991,40.75,2,a
"""


@pytest.fixture
def csv_path(spark, tmp_path):
    path = tmp_path / "rides.csv"
    path.write_text(CSV, encoding="utf-8")
    return str(path)


def test_message_values_have_exactly_the_ride_fields(spark, csv_path):
    msgs = publishing.ride_messages(ride_events(read_csv(spark, csv_path))).collect()
    assert len(msgs) == 4
    for m in msgs:
        parsed = json.loads(m.msg_value)
        assert list(parsed) == RIDE_FIELDS
        assert isinstance(parsed["passenger_count"], int)
    blank = json.loads(msgs[1].msg_value)
    assert math.isnan(blank["pickup_longitude"]) and math.isnan(blank["fare_amount"])
    assert " NaN" in msgs[1].msg_value  # a bare token, not the string "NaN"
    assert json.loads(msgs[2].msg_value)["pickup_datetime"] == '2015-01-10 14:34:00 "x" é'
    assert msgs[0].msg_key == msgs[3].msg_key != msgs[1].msg_key


def test_publish_round_trip(spark, csv_path):
    work = new_work_dir(spark, "publish")
    got = publishing.publish_source_rides(spark, csv_path, f"{work}/topic").collect()
    rows = sorted((tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r[1:]) for r in got),
                  key=str)
    assert rows[0][0] == "2015-01-10 14:32:00 UTC" and len(rows) == 4
    assert ("2015-01-10 14:33:00", "NaN", 40.764, -73.991, 40.75, 1, "NaN") in rows


def test_backfill_lands_jsonl_and_fails_on_blank_count(spark, csv_path, tmp_path):
    work = new_work_dir(spark, "backfill")
    landed = publishing.backfill_lake(spark, csv_path, f"{work}/lake").collect()
    assert len(landed) == 4 and all(r.ingestion_date is not None for r in landed)
    bad = tmp_path / "bad.csv"
    bad.write_text(CSV.replace(",2,a\n", ",,a\n", 1), encoding="utf-8")
    other = new_work_dir(spark, "backfill_bad")
    with pytest.raises(Exception, match="passenger_count"):
        publishing.backfill_lake(spark, str(bad), f"{other}/lake")
    from ridelake.operators import filesystem
    assert filesystem.list_files(spark, f"{other}/lake/raw", ".jsonl") == []


def test_loads_read_large_objects_in_splits_and_skip_other_dates(spark, tmp_path):
    for day in (1, 2):
        folder = tmp_path / "raw" / f"ingestion_date=2026-12-0{day}"
        folder.mkdir(parents=True)
        (folder / "a b.jsonl").write_text("\n".join(f'{{"passenger_count": {n}}}' for n in range(20_000)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        lake = lake_from_files(spark, str(tmp_path))
        one_day = lake.records.where(F.col("object_key").startswith("raw/ingestion_date=2026-12-02/"))
        tasks = one_day.select(F.spark_partition_id().alias("task"), "object_key", "line_text").distinct()
        assert tasks.count() == 20_000 and tasks.select("task").distinct().count() > 3
        both, one = (df.rdd.getNumPartitions() for df in (lake.records, one_day))
        assert one < both           # the other date's file is not opened
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_listing_finds_files_at_every_depth(spark, tmp_path):
    names = ["top.csv", "d=1/a b+c%20é.jsonl", "d=1/empty.jsonl", "d=1/batch=x-1/1.jsonl", "d=2/e/f/g/deep", "_d=3/named"]
    hidden = [".crc", "_SUCCESS", "d=1/_temporary/0/part", "d=2/e/f/.part", "d=2/.k=1/x"]
    for n, name in enumerate(names + hidden):
        path = tmp_path / "my lake" / "raw" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(b"" if "empty" in name else b"x" * (n + 1))
    (tmp_path / "my lake" / "raw" / "d=4").mkdir()
    found = {r.path: r for r in list_files(spark, f"{tmp_path}/my lake", "raw").collect()}
    assert {path: r.size_bytes for path, r in found.items()} == {
        f"raw/{name}": 0 if "empty" in name else n + 1 for n, name in enumerate(names)}
    when = (tmp_path / "my lake" / "raw" / "top.csv").stat().st_mtime
    assert abs(found["raw/top.csv"].last_modified.timestamp() - when) < 1
    read = spark.read.option("recursiveFileLookup", "true").format("binaryFile").load(f"{tmp_path}/my lake/raw")
    assert read.count() == len(names) - 1       # the same files, but for the empty one
    assert list_files(spark, str(tmp_path), "nothing").count() == 0
