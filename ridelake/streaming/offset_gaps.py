"""Stretches of topic offsets that bring no ride, reported once each while the topic is read.

For every topic partition the stream remembers its last ride and how many unusable
messages came since. The next ride with a gap before it closes a stretch. Only
positions, times and a flag are sent to the stateful step, never message texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ridelake.functions.jsonrecord import decode_records, json_kind

GAP_SCHEMA = ("msg_partition int, first_offset bigint, last_offset bigint, absent bigint, unusable bigint, "
              "ride_before_at timestamp, ride_after_at timestamp")
# The last offset read, then the last ride's offset (-1 before the first) and time, and unusable messages since.
_STATE = "seen bigint, ride bigint, ride_at timestamp, unusable bigint"


def _is_ride(value: Column) -> Column:
    """True for one JSON object; only values that the JVM does not accept are checked in Python."""
    accepted = F.coalesce(decode_records(value, [])["is_object"], F.lit(False))
    return accepted | F.coalesce(json_kind(F.when(~accepted, value)) == "object", F.lit(False))


def _close_gaps(key: tuple[int], chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    seen, ride, ride_at, unusable = state.get if state.exists else (-1, -1, None, 0)
    # A micro-batch holds its offsets in any order.
    rows = pd.concat(list(chunks)).drop_duplicates("msg_offset").sort_values("msg_offset")
    rows = rows[rows["msg_offset"] > seen]
    gaps = []
    for offset, at, is_ride in zip(rows["msg_offset"].tolist(), rows["msg_timestamp"], rows["is_ride"]):
        seen = offset
        if not is_ride:
            unusable += 1
            continue
        if ride >= 0 and offset > ride + 1:
            gaps.append((key[0], ride + 1, offset - 1, offset - ride - 1 - unusable, unusable, ride_at, at))
        ride, ride_at, unusable = offset, at, 0
    state.update((seen, ride, ride_at, unusable))
    if gaps:
        yield pd.DataFrame(gaps, columns=[c.split()[0] for c in GAP_SCHEMA.split(", ")])


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Streaming gaps between successive rides of a partition.

    Micro-batches must bring each partition's offsets in order, as a topic does;
    within one, any order will do. Offsets before a partition's first ride and after
    its last one are not (yet) gaps. A partition's part of a micro-batch is sorted in
    one task, so bound it with ``max_offsets_per_trigger``.
    """
    flagged = messages.select("msg_partition", "msg_offset", "msg_timestamp", _is_ride(F.col("msg_value")).alias("is_ride"))
    return flagged.groupBy("msg_partition").applyInPandasWithState(
        _close_gaps, GAP_SCHEMA, _STATE, "append", GroupStateTimeout.NoTimeout)


def write_offset_gaps(messages: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append gaps to a Parquet table; its log and the checkpoint keep restarts from repeating or missing any."""
    writer = (offset_gaps(messages).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table_path))
    return writer.trigger(**(trigger or {"availableNow": True})).start()
