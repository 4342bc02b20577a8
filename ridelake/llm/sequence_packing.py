"""Pack tokenised documents into as few fixed-length training sequences as possible.

Documents become pieces of at most ``capacity`` tokens. Pieces are packed by
best-two-fit: a sequence is filled greedily with the largest pieces that still
fit, then its smallest piece is replaced by two unpacked ones that fill the
widened gap more tightly.

Packing needs only lengths, so it runs on rows of a few numbers. These are dealt
evenly over groups of about ``GROUP_PIECES``; every group is packed in one task,
and at most its last sequences stay partly empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.llm.token_ids import END_OF_TEXT, WordTokenizer, tokenizer_path
from ridelake.llm.worker_memory import gives_back_memory
from ridelake.sources.tables import read_table

CAPACITY = 4096
GROUP_PIECES = 50_000
BATCH_IDS = 4 << 20      # ids in one Arrow batch, which bounds a task's memory

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _piece_cutter(tokenizer: str, capacity: int, with_ids: bool):
    """A function from batches of (doc_id, text) to batches of the pieces described at ``token_pieces``."""
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.binary()] * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer.of(tokenizer)
        for batch in batches:
            doc_ids, rows, held = batch.column(0).to_pylist(), [], 0
            for row, ids in words.encode_rows(batch.column(1)):
                ids = np.append(ids, np.uint32(END_OF_TEXT)).astype("<u4")
                for piece, at in enumerate(range(0, len(ids), capacity)):
                    part = ids[at:at + capacity].tobytes()
                    rows.append((doc_ids[row], piece, at, len(part) // 4, zlib.crc32(part)) + (part,) * with_ids)
                held += len(ids)
                if held >= BATCH_IDS:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return cut


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """Pieces of at most ``capacity`` ids of every row of ``docs`` (doc_id, text, any others).

    Returns doc_id, piece (from 0), start (ids of the document before the piece),
    length, ids_crc32 (of the ids as little-endian 32-bit numbers) and, with
    ``with_ids``, those bytes. Every document ends with one id for its end, so a
    NULL or empty text gives a piece of length 1. Repeated rows are repeated.
    """
    cut = gives_back_memory(_piece_cutter(tokenizer, capacity, with_ids))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES + ", ids binary" * with_ids)


class _Lengths:
    """Unpacked pieces by length, with the lengths in use as bits of a number."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        order = np.argsort(lengths, kind="stable")
        ends = np.searchsorted(lengths[order], np.arange(capacity + 2))
        self.items = [order[ends[n]:ends[n + 1]].tolist() for n in range(capacity + 1)]
        self.capacity, self.up, self.down = capacity, 0, 0
        for n, held in enumerate(self.items):
            if held:
                self.up |= 1 << n
                self.down |= 1 << (capacity - n)

    def largest(self, most: int) -> int:
        """The largest length in use up to ``most``, 0 if none."""
        return (self.up & ((1 << (most + 1)) - 1)).bit_length() - 1 if most > 0 and self.up else 0

    def take(self, n: int) -> int:
        held = self.items[n]
        item = held.pop()
        if not held:
            self.up ^= 1 << n
            self.down ^= 1 << (self.capacity - n)
        return item

    def give(self, n: int, item: int) -> None:
        self.up |= 1 << n
        self.down |= 1 << (self.capacity - n)
        self.items[n].append(item)

    def pair(self, most: int, least: int) -> tuple[int, int] | None:
        """Two lengths of unpacked pieces with the largest sum in (least, most]."""
        for total in range(most, least, -1):
            both = self.up & (self.down >> (self.capacity - total)) & ((1 << total) - 2)
            while both:
                a = both.bit_length() - 1
                if 2 * a != total or len(self.items[a]) > 1:
                    return a, total - a
                both ^= 1 << a
        return None


def best_two_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece; lengths must lie between 1 and ``capacity``."""
    left = _Lengths(lengths, capacity)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    made = 0
    while left.up:
        gap, chosen = capacity, []
        while n := max(0, left.largest(gap)):
            chosen.append((n, left.take(n)))
            gap -= n
        if gap and left.up and len(chosen) > 1:
            small, item = chosen[-1]
            if two := left.pair(gap + small, small):
                chosen[-1:] = [(n, left.take(n)) for n in two]
                left.give(small, item)
        at = 0
        for n, item in chosen:
            sequence[item], offset[item] = made, at
            at += n
        made += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    All other columns pass through; keep them small, since a group of rows is held
    in one task. The rows are stored first, so they are computed once and their
    groups stay the same when a lost executor's work is repeated. An empty table
    gives no rows.
    """
    stored = pieces.checkpoint()
    groups = 1 + stored.count() // group_pieces
    # Dealt by a running number, equal rows spread evenly.
    dealt = stored.withColumn("sequence_id", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_two_fit(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=rows["sequence_id"] + sequence * groups, offset=offset)

    schema = T.StructType([*dealt.schema.fields, T.StructField("offset", T.LongType())])
    return dealt.groupBy("sequence_id").applyInPandas(pack, schema)


def pack_where_cut(docs: DataFrame, tokenizer: str, group_pieces: int, capacity: int = CAPACITY) -> DataFrame:
    """``token_pieces`` with their ids, ``sequence_id`` and ``offset``, packed by the task that cuts them.

    The ids are neither stored in between nor shuffled. A task packs about
    ``group_pieces`` at a time, and at most the last sequences of each time stay
    partly empty. ``docs`` should be stored, so that a repeated task packs the same rows.
    """
    cut = _piece_cutter(tokenizer, capacity, True)

    @gives_back_memory
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, held = TaskContext.get().partitionId() << 33, []

        def placed() -> Iterator[pa.RecordBatch]:
            nonlocal made
            sequence, offset = best_two_fit(np.concatenate([b.column("length").to_numpy() for b in held]), capacity)
            at = 0
            for batch in held:
                end = at + len(batch)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(made + sequence[at:end]), pa.array(offset[at:end])],
                    [*batch.schema.names, "sequence_id", "offset"])
                at = end
            made += int(sequence.max()) + 1

        for batch in cut(batches):
            held.append(batch)
            if sum(map(len, held)) >= group_pieces:
                yield from placed()
                held.clear()
        if held:
            yield from placed()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack, PIECES + ", ids binary, sequence_id long, offset long")


def join_sequences(packed: DataFrame) -> DataFrame:
    """Whole sequences (sequence_id, doc_ids, ids) of packed pieces that hold their ids, in order of their places."""
    held = F.sort_array(F.collect_list(F.struct("offset", "doc_id", F.hex("ids").alias("ids"))))
    return packed.groupBy("sequence_id").agg(held.alias("held")).select(
        "sequence_id", F.col("held.doc_id").alias("doc_ids"), F.unhex(F.array_join("held.ids", "")).alias("ids"))


def packed_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Place of every piece of the stored documents in sequences of 4096 tokens."""
    docs = read_table(spark, folder, "documents")
    return pack_pieces(token_pieces(docs, tokenizer_path(tokenizer_folder), with_ids=False))
