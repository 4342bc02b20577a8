"""What the lake and the warehouse hold after a write, against what was written."""

from __future__ import annotations

import json

from ridelake.operators import filesystem
from ridelake.operators.line_files import write_json_lines
from ridelake.session import new_work_dir
from ridelake.sources.tables import staging


def test_lines_are_written_unchanged(spark):
    lines = ['{"a": "\\\\ \\" \\n"}', '  {"b": 1}\t ', '"quoted, text"', "'single'", '""', "#5", "[1,2]", "\\", 'é "中" \U0001f600',
             json.dumps({"t": "x" * 200_000}), "NaN", "a;b|c,d"] * 20
    folder = f"{new_work_dir(spark, 'lines')}/out"
    write_json_lines(spark.createDataFrame([(line,) for line in lines], "line string").repartition(3), folder, 7)
    files = [f for f in filesystem.list_files(spark, folder) if not f.endswith(".crc")]
    assert files and all(f.endswith(".jsonl") for f in files)
    held = [open(f.removeprefix("file:"), encoding="utf-8").read().removesuffix("\n").split("\n") for f in files]
    assert sorted(sum(held, [])) == sorted(lines) and max(map(len, held)) == 7
