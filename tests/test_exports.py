"""Sorted exports of the marts and the compacted lake."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridelake.plans import compaction
from ridelake.session import new_work_dir
from ridelake.sources.lake import Lake, lake_from_tables


@pytest.mark.parametrize("file_bytes", [128 << 20, 20_000])
def test_compacting_twice_adds_only_new_objects(spark, data_root, file_bytes):
    lake, root = lake_from_tables(spark, f"{data_root}/sf0.001"), new_work_dir(spark, "compact")
    half = Lake(lake.objects, lake.lines.where(F.xxhash64("object_key") % 2 == 0))
    compaction.compact_lake(half, root, file_bytes)
    got = compaction.compact_lake(lake, root, file_bytes)
    want = Counter((r.object_key.split("=")[1][:10], r.object_key, r.line_no, r.line_text)
                   for r in lake.lines.collect() if r.object_key.endswith(".jsonl") and r.line_text.strip())
    assert Counter((str(r[0]), *r[1:]) for r in got.collect()) == want
