"""Fields and JSON types of the lake's records, against Python's JSON parser."""

from __future__ import annotations

import json
from collections import Counter

from ridelake.plans.lake_reports import schema_drift
from ridelake.sources.lake import lake_from_tables

NAMES = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", list: "array", dict: "object"}


def _expected(lines):
    found = Counter()
    for key, text in lines:
        try:
            record = json.loads(text) if key.endswith(".jsonl") else None
        except ValueError:
            continue
        if isinstance(record, dict):
            found.update((name, NAMES[type(value)]) for name, value in record.items())
    return found


def _found(df):
    return {(r.field, r.json_type): r.records for r in df.collect()}


def test_stored_lake(spark, data_root):
    lines = lake_from_tables(spark, f"{data_root}/sf0.01").lines
    got = schema_drift(lines)
    assert _found(got) == _expected((r.object_key, r.line_text) for r in lines.collect())
    assert {r.field for r in got.where("loaded").collect()} >= {"pickup_datetime", "fare_amount"}


def test_odd_records(spark):
    key = "raw/ingestion_date=2026-12-01/a.jsonl"
    # Made-up records for the test, some deliberately malformed.
    texts = ['{"a":1,"a":"x","b":NaN}', '{"a":null,"A":true," a":[1],"c":{"d":1}}', '{"\\u0061":2.5}', '{}', "[1]", "ping",
             '{"a":1}{"a":2}', '{"a":1', "", '{"b":"NaN","c":{},"e":1e5,"f":12345678901234567890123}  ', "null"]
    lines = [(key, n, t) for n, t in enumerate(texts)] + [(key + ".tmp", 1, '{"z":1}')]
    got = schema_drift(spark.createDataFrame(lines, "object_key string, line_no int, line_text string"))
    assert _found(got) == _expected((k, t) for k, _, t in lines)
