"""Lenient JSON decoding: hand cases, and the lake and topic queries against
brute-force Python versions built on ``json.loads``."""

from __future__ import annotations

import json
import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridelake.functions.jsonrecord import decode_records
from ridelake.plans import report_jobs
from ridelake.schemas import RECORD_FIELDS, RIDE_FIELDS

_WS = "[ \t\n\r\f\v]"
_INT = re.compile(f"{_WS}*[+-]?[0-9]+{_WS}*")
_DEC = re.compile(f"{_WS}*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?{_WS}*")
_SPECIAL = re.compile(f"(?i){_WS}*([+-]?nan|[+-]?inf(inity)?){_WS}*")


def py_int(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        out = v
    elif isinstance(v, float):
        if not math.isfinite(v):
            return None
        out = int(v)
    elif isinstance(v, str) and _INT.fullmatch(v):
        out = int(v.strip())
    else:
        return None
    return out if -2**31 <= out < 2**31 else None


def py_float(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and (_DEC.fullmatch(v) or _SPECIAL.fullmatch(v)):
        return float(v.strip())
    return None


def py_text(v, strings_only):
    if v is None or isinstance(v, str):
        return v
    return None if strings_only else json.dumps(v)


def py_record(text, fields, strings_only):
    """The decoded fields of one text, or None when it is not a JSON object."""
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = []
    for name, dtype in fields:
        v = obj.get(name)
        t = dtype.typeName()
        out.append(py_int(v) if t == "integer" else py_float(v) if t == "double" else py_text(v, strings_only))
    return tuple(out)


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_hand_cases(spark):
    # Made-up records for the test: numbers as numbers, as text, as garbage.
    texts = [
        '{"passenger_count": 3, "fare_amount": "12.5"}',
        '{"passenger_count": "3", "fare_amount": "x"}',
        '{"passenger_count": 2.7, "fare_amount": NaN}',
        '{"passenger_count": "2.7"}',
        '{"passenger_count": "x", "fare_amount": " 1e2 ", "extra": "Infinity"}',
        '{"passenger_count": " -4 ", "fare_amount": true, "pickup_datetime": 5}',
        '[1, 2]', 'ping', '{"a": 1', '   ',
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(decode_records(F.col("t")).alias("r")).select("r.*").collect()
    got = [(r.passenger_count, norm(r.fare_amount), r.is_object) for r in rows]
    assert got == [(3, 12.5, True), (3, None, True), (2, "NaN", True), (None, None, True),
                   (None, 100.0, True), (-4, None, True), (None, None, False),
                   (None, None, False), (None, None, False), (None, None, None)]
    assert rows[4].extra == math.inf
    strict = df.select(decode_records(F.col("t"), strings_only=True).alias("r")).collect()
    assert strict[5].r.pickup_datetime is None


def test_refresh_staging_matches_python(spark, folder):
    want = Counter()
    for line in table(folder, "lake_lines"):
        if not line["object_key"].endswith(".jsonl") or not line["line_text"].strip():
            continue
        rec = py_record(line["line_text"], RECORD_FIELDS, False)
        assert rec is not None, "a loadable line is malformed"
        want[(line["object_key"],) + tuple(norm(v) for v in rec)] += 1
    got_df = report_jobs.refresh_staging(spark, folder)
    cols = ["source_file"] + [n for n, _ in RECORD_FIELDS]
    got = Counter(tuple(norm(v) for v in r) for r in got_df.select(*cols).collect())
    assert got == want
    assert got_df.select("ingestion_timestamp").distinct().count() == 1


def test_parse_ride_messages_matches_python(spark, folder):
    fields = [(n, t) for n, t in RECORD_FIELDS if n in RIDE_FIELDS]
    want = set()
    for m in table(folder, "ride_messages"):
        if m["msg_value"] is None:
            continue
        rec = py_record(m["msg_value"], fields, True)
        if rec is not None:
            by_name = dict(zip([n for n, _ in fields], rec))
            want.add((m["msg_partition"], m["msg_offset"]) + tuple(norm(by_name[n]) for n in RIDE_FIELDS))
    got_df = report_jobs.parse_ride_messages(spark, folder)
    got = {tuple(norm(v) for v in r)
           for r in got_df.select("msg_partition", "msg_offset", *RIDE_FIELDS).collect()}
    assert got == want


def test_lake_bad_lines_matches_python(spark, folder):
    want = set()
    for line in table(folder, "lake_lines"):
        text = line["line_text"]
        if not text.strip():
            continue
        try:
            parsed = json.loads(text)
        except ValueError:
            want.add((line["object_key"], line["line_no"], "not_json"))
            continue
        if not isinstance(parsed, dict):
            want.add((line["object_key"], line["line_no"], "not_object"))
    got = {(r.object_key, r.line_no, r.reason) for r in report_jobs.lake_bad_lines(spark, folder).collect()}
    assert got == want


def _ride_key_counter(texts):
    fields = [(n, t) for n, t in RECORD_FIELDS if n in RIDE_FIELDS]
    order = [n for n, _ in fields]
    out = Counter()
    for t in texts:
        rec = py_record(t, fields, True) if t is not None else None
        if rec is not None:
            by_name = dict(zip(order, rec))
            out[tuple(norm(by_name[n]) for n in RIDE_FIELDS)] += 1
    return out


def test_topic_lake_reconciliation_matches_python(spark, folder):
    topic = _ride_key_counter(m["msg_value"] for m in table(folder, "ride_messages"))
    lake = _ride_key_counter(
        line["line_text"] for line in table(folder, "lake_lines")
        if line["object_key"].endswith(".jsonl") and line["line_text"].strip())
    want = {k: (topic.get(k, 0), lake.get(k, 0)) for k in set(topic) | set(lake)}
    got = {tuple(norm(v) for v in r[:7]): (r.in_topic, r.in_lake)
           for r in report_jobs.topic_lake_reconciliation(spark, folder).collect()}
    assert got == want


def test_source_lake_reconciliation_matches_python(spark, folder):
    lake = _ride_key_counter(
        line["line_text"] for line in table(folder, "lake_lines")
        if line["object_key"].endswith(".jsonl") and line["line_text"].strip())
    want = {}
    for s in table(folder, "trip_source"):
        key = [s["pickup_datetime"]]
        for n in RIDE_FIELDS[1:]:
            v = s[n]
            key.append(v if n == "passenger_count" else ("NaN" if v is None else norm(float(v))))
        key = tuple(key)
        ok = key[0] is not None and key[5] is not None
        want[s["source_key"]] = lake.get(key, 0) if ok else 0
    got = {r.source_key: r.landed_copies for r in report_jobs.source_lake_reconciliation(spark, folder).collect()}
    assert got == want


def _field_values():
    from hypothesis import strategies as st
    numeric_text = st.builds(
        lambda pre, num, post: f"{pre}{num}{post}",
        st.sampled_from(["", " ", "\t", "  "]),
        st.one_of(st.integers(-10**6, 10**6).map(str),
                  st.floats(allow_nan=False, allow_infinity=False, width=32).map(repr),
                  st.sampled_from(["NaN", "nan", "-inf", "Infinity", "+INF", "1e5", ".5", "5.", "-.25e-3",
                                   "2.7", "x", "", "1_000", "0x10", "12,5", "--1", "+3"])),
        st.sampled_from(["", " ", "\n"]))
    return st.one_of(
        st.none(), st.booleans(), st.integers(-2**40, 2**40),
        st.floats(allow_nan=True, allow_infinity=True), numeric_text,
        st.text(max_size=8), st.lists(st.integers(), max_size=2),
        st.dictionaries(st.sampled_from(["k"]), st.integers(), max_size=1))


def test_decoding_matches_python_on_generated_records(spark):
    """Generated records (made up for the test) decode as the Python rules say."""
    from hypothesis import given, settings, HealthCheck
    from hypothesis import strategies as st
    names = [n for n, _ in RECORD_FIELDS] + ["extra_note"]
    record = st.dictionaries(st.sampled_from(names), _field_values(), max_size=8)

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(record, min_size=20, max_size=60))
    def check(records):
        texts = [json.dumps(r) for r in records]
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        got = [tuple(norm(v) for v in r) for r in
               df.select(decode_records(F.col("t")).alias("r")).select(
                   *[f"r.{n}" for n, _ in RECORD_FIELDS]).collect()]
        want = [tuple(norm(v) for v in py_record(t, RECORD_FIELDS, False)) for t in texts]
        for g, w, t, rec in zip(got, want, texts, records):
            for i, (name, dt) in enumerate(RECORD_FIELDS):
                if dt.typeName() != "string" or rec.get(name) is None or isinstance(rec[name], str):
                    assert g[i] == w[i], (name, t)

    check()
