"""Gaps in topic offsets, however the stream is cut and restarted."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

import pytest

from ridelake.schemas import TOPIC_SCHEMA
from ridelake.session import new_work_dir
from ridelake.sources.topic import stream_topic_table
from ridelake.streaming.offset_gaps import GAP_SCHEMA, write_offset_gaps

# Made-up messages: the first three bring a ride, the others are damaged.
RIDES = ['{"fare_amount": NaN}', "{}", ' {"a": [1]} ']
DAMAGED = [None, "", "ping", "[1]", '{"fare_amount": 1', "3"]


def _messages():
    rng, start, out = random.Random(7), datetime(2026, 12, 1, tzinfo=timezone.utc), []
    for part in range(3):
        for offset in range(4, 200):
            if rng.random() > 0.2:
                value = rng.choice(RIDES if rng.random() > 0.3 else DAMAGED)
                out.append((part, offset, "k", value, start + timedelta(seconds=rng.randint(0, 9999))))
    return out


def _is_object(value):
    try:
        return isinstance(json.loads(value or ""), dict)
    except ValueError:
        return False


def _plain_gaps(messages):
    out = []
    for part in {m[0] for m in messages}:
        mine = {m[1]: m for m in messages if m[0] == part}
        rides = sorted(o for o, m in mine.items() if _is_object(m[3]))
        for a, b in zip(rides, rides[1:]):
            if b - a > 1:
                inside = sum(o in mine for o in range(a + 1, b))
                out.append((part, a + 1, b - 1, b - a - 1 - inside, inside, mine[a][4], mine[b][4]))
    return sorted(out)


@pytest.mark.parametrize("batches", [1, 4])
def test_gaps_are_reported_once_across_restarts(spark, batches):
    work, messages = new_work_dir(spark, "gaps"), _messages()
    size = 200 // batches
    for k in range(batches):
        part = [m for m in messages if k * size <= m[1] < (k + 1) * size]
        random.Random(k).shuffle(part)
        spark.createDataFrame(part + part[:5], TOPIC_SCHEMA).coalesce(2).write.mode("append").parquet(f"{work}/topic")
        for _ in range(2):      # the second start finds nothing new
            write_offset_gaps(stream_topic_table(spark, f"{work}/topic"), f"{work}/out", f"{work}/checkpoint").awaitTermination()
    got = spark.read.schema(GAP_SCHEMA).parquet(f"{work}/out").collect()
    seconds = [(*r[:5], *(t.timestamp() for t in r[5:])) for r in got]
    assert sorted(seconds) == [(*r[:5], *(t.timestamp() for t in r[5:])) for r in _plain_gaps(messages)]
