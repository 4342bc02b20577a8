"""Write tokenised documents as fixed-stride binary shards in training order.

The ids of all documents, each ended by an end id, form one stream that is cut
into sequences of equal length. A keyed Feistel permutation gives every sequence
its place in training, its slot: a bijection that needs no shuffle buffer and no
stored order. Shard k holds slots k * SHARD to (k + 1) * SHARD as raw
little-endian 16-bit ids, so slot s starts at a fixed byte and training reads
files from front to back and resumes at any slot.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.token_ids import END_OF_TEXT, WordTokenizer, tokenizer_path
from ridelake.llm.wordscan import mix
from ridelake.operators import filesystem
from ridelake.session import new_work_dir
from ridelake.sources.tables import read_table

LENGTH = 4096            # ids in a sequence
SHARD = 4096             # sequences in a shard: 32 MB
TASK_SHARDS = 16         # shards that a task writes, if there are many
BATCH_IDS = 4 << 20
ID = np.dtype("<u2")
ROUNDS = 6


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed bijection of range(size): a Feistel network over the next even number of
    bits, repeated for results outside the range until they fall inside."""
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % 2**63) * np.uint64(ROUNDS + 1))
    out = index.astype(np.uint64)
    open_ = np.arange(len(out))
    while len(open_):
        left, right = out[open_] >> half, out[open_] & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        out[open_] = (left << half) | right
        open_ = open_[out[open_] >= size]
    return out.astype(np.int64)


def _stream(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(part, start, doc_id, ids): the ids of every document and their start in the task's own stream."""
    names = ["part", "start", "doc_id", "ids"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, start = WordTokenizer.of(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            rows, held, first = [], 0, start
            doc_ids = batch.column(0).to_pylist()
            for row, ids in words.encode_rows(batch.column(1)):
                rows.append((part, start, doc_ids[row], np.append(ids, END_OF_TEXT).astype(ID).tobytes()))
                start += len(ids) + 1
                if start - first >= BATCH_IDS:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows, first = [], start
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    types = [pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "part int, start long, doc_id long, ids binary")


def _fragments(stream: DataFrame, length: int, sequences: int, shard: int, key: int) -> DataFrame:
    """Parts of sequences with their slot; neighbouring documents of a task share a row."""
    names = ["shard", "slot", "sequence", "at", "doc_ids", "ids"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(3).compress
        for batch in batches:
            rows: list[list] = []
            for start, doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                data, done = ids.as_buffer(), 0
                total = data.size // ID.itemsize
                while done < total:
                    sequence, at = divmod(start + done, length)
                    n = min(length - at, total - done)
                    piece = data.slice(done * ID.itemsize, n * ID.itemsize)
                    last = rows[-1] if rows else None
                    if last and last[0] == sequence and last[1] + last[4] == at:
                        last[2].append(doc_id)
                        last[3].append(piece)
                        last[4] += n
                    else:
                        rows.append([sequence, at, [doc_id], [piece], n])
                    done += n
            if rows:
                sequence = np.array([r[0] for r in rows], dtype=np.int64)
                slot = permute(sequence, sequences, key)
                packed = [pack(b"".join(r[3])) for r in rows]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip((
                    slot // shard, slot, sequence, [r[1] for r in rows], [r[2] for r in rows], packed), types)], names)

    return stream.select("start", "doc_id", "ids").mapInArrow(
        cut, "shard long, slot long, sequence long, at long, doc_ids array<long>, ids binary")


def shard_name(number: int) -> str:
    return f"shard-{number:08d}.bin"


def _write(folder: str, length: int):
    """Writes the sorted fragments of whole shards; a shard appears under its name when complete."""
    names = ["shard", "slot", "sequence", "length", "ids_crc32", "doc_ids"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]

    def rows_of(batches):
        for batch in batches:
            yield from zip(*[c.to_pylist() for c in batch.columns])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = arrow_fs.FileSystem.from_uri(folder)
        unpack = zstandard.ZstdDecompressor().decompress
        out, number, rows = None, None, []
        current = None       # [shard, slot, sequence, doc_ids, ids so far]

        def finish():
            ids = b"".join(current[4])
            out.write(ids.ljust(length * ID.itemsize, b"\0"))
            rows.append((current[0], current[1], current[2], len(ids) // ID.itemsize, zlib.crc32(ids), current[3]))

        def close():
            out.close()
            files.move(f"{root}/{work}", f"{root}/{shard_name(number)}")

        for shard, slot, sequence, at, doc_ids, packed in rows_of(batches):
            ids = unpack(packed)
            if current and slot != current[1]:
                finish()
                current = None
            if shard != number:
                if out:
                    close()
                number, work = shard, f"_{shard_name(shard)}-{uuid.uuid4().hex}"
                out = files.open_output_stream(f"{root}/{work}")
            if current:
                current[3].extend(doc_ids)
                current[4].append(ids)
            else:
                current = [shard, slot, sequence, doc_ids, [ids]]
            if len(rows) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows = []
        if current:
            finish()
            close()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return write


def write_training_shards(docs: DataFrame, folder: str, work: str, tokenizer: str, length: int = LENGTH,
                          shard: int = SHARD, key: int = 1) -> DataFrame:
    """Write ``docs`` (doc_id, text, any others) below ``folder`` and return the shards' index.

    The index has a row per sequence: shard, slot, sequence (its place in the
    stream), length, ids_crc32 and the doc_ids it holds; it is also stored as
    ``folder/index``. Only the last sequence of the stream is shorter; zeros fill
    its stride. NULL and empty texts give just the end id; repeated rows are
    written again; an empty table gives no shard. ``folder`` and ``work`` are on a
    file system that every executor can write to; without a scheme, on Spark's own.
    """
    spark = docs.sparkSession
    folder, work = (filesystem.qualified(spark, f) for f in (folder, work))
    _stream(docs, tokenizer).write.option("compression", "zstd").parquet(f"{work}/stream")
    stored = spark.read.parquet(f"{work}/stream")
    n = F.length("ids") / ID.itemsize
    parts = stored.groupBy("part").agg(F.max(F.col("start") + n.cast("long")).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), "n").checkpoint()
    total = parts.agg(F.sum("n")).first()[0] or 0
    # One row for each task that read the documents, never for each document.
    stream = stored.join(F.broadcast(parts.select("part", "before")), "part").select((F.col("start") + F.col("before")).alias("start"), "doc_id", "ids")
    spark_fs, path = arrow_fs.FileSystem.from_uri(folder)
    spark_fs.create_dir(path)
    sequences = int(-(-total // length))
    shards = max(1, -(-sequences // shard))
    # Every task writes a run of neighbouring shards, and all tasks the same number, give or take one.
    tasks = min(shards, max(int(spark.conf.get("spark.sql.shuffle.partitions")), shards // TASK_SHARDS))
    (_fragments(stream, length, sequences, shard, key)
     .repartitionById(tasks, F.floor(F.col("shard") * tasks / shards).cast("int")).sortWithinPartitions("slot", "at")
     .mapInArrow(_write(folder, length), "shard long, slot long, sequence long, length long, ids_crc32 long, doc_ids array<long>")
     .write.parquet(f"{folder}/index"))
    return spark.read.parquet(f"{folder}/index")


def read_slots(folder: str, first: int, count: int, length: int = LENGTH, shard: int = SHARD) -> Iterator[np.ndarray]:
    """The sequences of slots first, first + 1, ... in training order, read front to back."""
    files, root = arrow_fs.FileSystem.from_uri(folder)
    stride = length * ID.itemsize
    while count > 0:
        number, at = divmod(first, shard)
        with files.open_input_file(f"{root}/{shard_name(number)}") as held:
            held.seek(at * stride)
            for _ in range(min(count, shard - at)):
                yield np.frombuffer(held.read(stride), ID)
                first, count = first + 1, count - 1


def document_shards(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Write the stored documents as training shards in a new folder and return their index."""
    work = new_work_dir(spark, "training-shards")
    return write_training_shards(read_table(spark, folder, "documents"), f"{work}/shards", work,
                                 tokenizer_path(tokenizer_folder))
