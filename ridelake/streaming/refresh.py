"""Keeping the marts current while lake objects keep arriving.

Arrivals are a stream of lake object listings (object_key, size_bytes,
last_modified). Each micro-batch records its new objects in the ``seen``
table and then rebuilds staging and every mart from the lines of all objects
seen so far - the refresh recomputes rather than patches, so late objects and
objects whose records repeat earlier ones fold in without an event-time
cut-off. The stream's checkpoint tracks which arrivals were processed, so a
restart neither loses nor repeats an object.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ridelake.plans import loading
from ridelake.sources.lake import Lake

SEEN_TABLE = "seen_objects"


def refresh_batch(arrivals: DataFrame, batch_id: int, lines: DataFrame, root: str) -> None:
    """Record one batch of arrivals, then rebuild staging and the marts from all seen objects."""
    spark = arrivals.sparkSession
    seen_path = f"{root.rstrip('/')}/{SEEN_TABLE}"
    # Each attempt writes its own folder; a replayed batch only repeats keys,
    # which the read below removes.
    arrivals.select("object_key", "size_bytes", "last_modified").write.mode("error") \
        .parquet(f"{seen_path}/batch={batch_id}-{uuid.uuid4().hex[:12]}")
    seen = spark.read.parquet(seen_path).select("object_key", "size_bytes", "last_modified") \
        .dropDuplicates(["object_key"])
    seen_lines = lines.join(seen.select("object_key"), "object_key", "left_semi")
    lake = Lake(seen, seen_lines)
    # Objects without records are remembered, and the next arrivals build the marts.
    if not loading.loadable_lines(lake).isEmpty():
        loading.full_refresh(lake, f"{root.rstrip('/')}/marts")


def refresh_on_arrival(arrivals: DataFrame, lines: DataFrame | Callable[[], DataFrame],
                       root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the refresh stream; ``lines`` holds (or builds) the lines of the lake."""
    def run(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        refresh_batch(batch, batch_id, lines() if callable(lines) else lines, root)

    writer = arrivals.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
