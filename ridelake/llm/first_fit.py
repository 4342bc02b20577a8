"""Pack tokenised documents into padded training sequences by first-fit decreasing.

Documents are dealt at random over groups of a bounded number of tokens, and each
group is packed in one task: the longest documents first, each into the first
sequence with enough room, which a tournament tree over the room left finds in a
few steps. A sequence is padded to the full length unless its length is a power
of two. Sequences that would need much padding are therefore taken apart: their
documents are laid end to end and cut at the full length, and what remains at the
end is cut at powers of two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.token_ids import END_OF_TEXT, WordTokenizer, tokenizer_path
from ridelake.llm.worker_memory import gives_back_memory
from ridelake.session import new_work_dir
from ridelake.sources.tables import read_table

CAPACITY = 2048
GROUP_TOKENS = 4 << 20       # tokens packed in one task
SPARE = 8                    # tokens of padding for which no document is cut
BATCH_IDS = 4 << 20          # ids in one Arrow batch

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"
PLACES = PIECES + ", sequence_id long, offset long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The ids (little-endian, 32 bits) of every document, in pieces of at most ``capacity``.

    Every document ends with one id for its end, so a NULL or empty text gives one id.
    """
    @gives_back_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer.of(tokenizer)
        for batch in batches:
            doc_ids, rows, held = batch["doc_id"].to_pylist(), [], 0
            for row, ids in words.encode_rows(batch["text"]):
                ids = np.append(ids, np.uint32(END_OF_TEXT)).astype("<u4")
                for at in range(0, len(ids), capacity):
                    part = ids[at:at + capacity]
                    rows.append((doc_ids[row], at, len(part), len(ids), part.tobytes()))
                held += len(ids)
                if held >= BATCH_IDS:
                    yield _batch(rows)
                    rows, held = [], 0
            if rows:
                yield _batch(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 4 + [pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["doc_id", "start", "length", "doc_tokens", "ids"])


def first_fit_decreasing(lengths: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """The sequence of each piece; lengths must lie between 1 and ``capacity``."""
    # room[1] is the root; each node knows the most room of the sequences below it.
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    sequence = np.empty(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        size, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        sequence[item] = node - leaves
        room[node] -= size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return sequence


def padding(length: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """Tokens added to sequences of these lengths: none at a power of two, else up to the capacity."""
    return np.where(length & (length - 1) == 0, 0, capacity - length)


def lay_out(lengths: np.ndarray, capacity: int = CAPACITY, spare: int = SPARE) -> tuple[np.ndarray, ...]:
    """(piece, start in the piece, length, sequence, offset) of each stretch of the packed pieces."""
    sequence = first_fit_decreasing(lengths, capacity)
    loose = padding(np.bincount(sequence, lengths).astype(np.int64), capacity)[sequence] > spare
    order = np.lexsort((np.arange(len(lengths)), sequence, loose))
    ends = np.cumsum(lengths[order])
    total, packed = int(ends[-1]), int(lengths[~loose].sum())
    # Where sequences begin: as packed for the tight ones, then at the capacity, and at powers of two for the rest.
    tight = sequence[order][:int((~loose).sum())]
    first = np.flatnonzero(np.diff(tight, prepend=-1))
    marks = (ends - lengths[order])[first].tolist() + list(range(packed, total, capacity))
    left = (total - packed) % capacity
    at = total - left
    while left and padding(np.int64(left), capacity) > spare:
        at += 1 << left.bit_length() - 1
        left -= 1 << left.bit_length() - 1
        marks.append(at)
    begins = np.union1d(marks, ends - lengths[order]).astype(np.int64)
    piece = np.searchsorted(ends, begins, side="right")
    of = np.searchsorted(marks, begins, side="right") - 1
    return (order[piece], begins - (ends - lengths[order])[piece], np.diff(begins, append=total), of,
            begins - np.array(marks)[of])


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, any others) packed into sequences of at most ``capacity`` tokens.

    Returns doc_id, start (ids of the document before this stretch), length,
    doc_tokens (of the whole document), ids, sequence_id and offset, the place in
    the sequence. Stretches of a sequence leave no gap, so writing its ids by offset
    gives the training sequence. A row without id keeps a NULL one, repeated rows
    are packed as often as they occur, and an empty table gives no rows.
    """
    spark, stored = docs.sparkSession, f"{new_work_dir(docs.sparkSession, 'first-fit')}/pieces"
    # Stored, so that ids are made once and groups stay the same when lost work is repeated.
    token_pieces(docs, tokenizer, capacity).write.parquet(stored)
    pieces = spark.read.parquet(stored)
    groups = 1 + (pieces.agg(F.sum("length")).first()[0] or 0) // group_tokens
    # Dealt by a running number, equal rows spread evenly.
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        piece, skipped, length, sequence, offset = lay_out(rows["length"].to_numpy(), capacity)
        out = rows.iloc[piece].assign(sequence_id=rows["group"].iloc[0] + sequence * groups, offset=offset, length=length)
        out["start"] += skipped
        out["ids"] = [ids[4 * a:4 * (a + n)] for ids, a, n in zip(out["ids"], skipped.tolist(), length.tolist())]
        return out.drop(columns="group")

    return dealt.groupBy("group").applyInPandas(pack, PLACES)


def padded_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Place of every stretch of the stored documents in padded sequences of 2048 tokens."""
    packed = pack_documents(read_table(spark, folder, "documents"), tokenizer_path(tokenizer_folder))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
