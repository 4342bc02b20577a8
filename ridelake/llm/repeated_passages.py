"""Remove long passages that an earlier document already has.

A passage is repeated when ``WINDOW`` consecutive words also stand in a document
with a smaller id. Hashing the window at every word of a large corpus is
wasteful, since most text is unique, so the search runs in two steps:

1. Anchors: sequences of 20 words are hashed only at the places of a difference
   cover, 6 of every 31. For any two places some shift below 31 puts both on the
   cover, so any two equal windows share an anchor at the same distance from
   their starts.
2. Extension: windows around an anchor that two documents share are hashed whole,
   and every word of a window whose first document is an earlier one is removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.wordscan import WordBlock, first_words, hash_spans, hash_words, window_starts, word_blocks
from ridelake.sources.tables import read_table

WINDOW = 50
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)     # every difference modulo 31 occurs between two of these
ANCHOR = WINDOW - PERIOD + 1       # an anchor shifted by less than a period stays inside the window

_ON_COVER = np.isin(np.arange(PERIOD), COVER)


def _anchors(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """Word indexes and hashes of the block's anchors."""
    at = window_starts(block, ANCHOR)
    first = first_words(block)[block.row[at] - block.first_row]
    at = at[_ON_COVER[(at - first) % PERIOD]]
    words = hash_words(block.data, block.start, block.end)
    return at, hash_spans(words, at, at + ANCHOR, 1)


def _rows(batch: pa.RecordBatch, block: WordBlock, at: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """(doc_id, hash) rows without repeats within a document."""
    order = np.lexsort((hashes, block.row[at]))
    row, value = block.row[at][order], hashes[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    row, value = row[new], value[new]
    ids = batch.column(0).to_numpy()
    return pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array(value.view(np.int64))], ["doc_id", "hash"])


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in word_blocks(batch.column(1)):
            yield _rows(batch, block, *_anchors(block))


def _of_rows(lists: pa.Array, block: WordBlock) -> np.ndarray:
    """The numbers listed for the block's rows, tagged by row so that rows do not mix."""
    part = lists.slice(block.first_row, block.end_row - block.first_row)
    counts = np.nan_to_num(part.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    values = part.flatten().to_numpy().view(np.uint64)
    return _tagged(values, np.repeat(np.arange(block.first_row, block.end_row), counts))


def _tagged(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return hashes ^ (rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole windows around shared anchors; batches hold doc_id, text and shared anchors."""
    for batch in batches:
        for block in word_blocks(batch.column(1)):
            at, hashes = _anchors(block)
            at = at[np.isin(_tagged(hashes, block.row[at]), _of_rows(batch.column(2), block))]
            # An anchor lies in the windows starting up to a period before it.
            near = np.zeros(len(block.row) + 1, dtype=np.int64)
            np.add.at(near, np.maximum(at - PERIOD + 1, 0), 1)
            np.add.at(near, at + 1, -1)
            start = window_starts(block, WINDOW)
            start = start[np.cumsum(near)[start] > 0]
            words = hash_words(block.data, block.start, block.end)
            yield _rows(batch, block, start, hash_spans(words, start, start + WINDOW, 2))


def _kept_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts without removed words; batches hold doc_id, text and repeated windows."""
    for batch in batches:
        ids = batch.column(0)
        for block in word_blocks(batch.column(1)):
            gone = np.zeros(len(block.row) + 1, dtype=np.int64)
            listed = _of_rows(batch.column(2), block)
            if len(listed):
                start = window_starts(block, WINDOW)
                words = hash_words(block.data, block.start, block.end)
                hashes = hash_spans(words, start, start + WINDOW, 2)
                start = start[np.isin(_tagged(hashes, block.row[start]), listed)]
                np.add.at(gone, start, 1)
                np.add.at(gone, start + WINDOW, -1)
            stays = np.cumsum(gone)[:-1] == 0
            first, texts, removed = first_words(block), [], []
            for k in range(block.end_row - block.first_row):
                words = block.data[block.edge[k]:block.edge[k + 1]].tobytes().split()
                keep = stays[first[k]:first[k + 1]]
                removed.append(len(keep) - int(keep.sum()))
                texts.append(b" ".join(words if not removed[-1] else compress(words, keep.tolist())))
            yield pa.RecordBatch.from_arrays([
                ids.slice(block.first_row, len(texts)), pa.array(np.diff(first)), pa.array(removed, pa.int64()),
                pa.array(texts, pa.binary()).cast(pa.string()),
                pa.array([hashlib.sha256(t).hexdigest() for t in texts])],
                ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed, kept_text and kept_sha256 of every row (doc_id, text, any others).

    kept_text joins the kept words with single spaces. A NULL text has no words.
    Rows without doc_id keep all their words and are no one's earlier document.
    Rows that share a doc_id are one document: they never repeat each other.
    """
    # Texts are dealt out by id once and read for both steps below. A struct is never
    # NULL, so both joins see the same rows and share the exchange.
    key = F.struct(F.col("doc_id").cast("long").alias("id")).alias("doc")
    texts = docs.select(key, "text").repartition("doc")
    named = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    of_hash = Window.partitionBy("hash")
    shared = (named.mapInArrow(_anchor_rows, "doc_id long, hash long")
              .select("doc_id", "hash", F.min("doc_id").over(of_hash).alias("lo"), F.max("doc_id").over(of_hash).alias("hi"))
              .where("lo < hi").groupBy(key).agg(F.collect_set("hash").alias("hashes")))
    windows = (texts.join(shared, "doc")
               .select("doc.id", "text", "hashes").mapInArrow(_window_rows, "doc_id long, hash long"))
    repeated = (windows.select("doc_id", "hash", F.min("doc_id").over(of_hash).alias("lo"))
                .where("lo < doc_id").groupBy(key).agg(F.collect_set("hash").alias("hashes")))
    return (texts.join(repeated, "doc", "left").select("doc.id", "text", "hashes").mapInArrow(
        _kept_rows, "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every stored document once earlier documents' passages are gone."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).drop("kept_text")
