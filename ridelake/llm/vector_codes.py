"""Compress vectors to short codes: one codebook entry per part of the vector.

Components are scaled and rounded down to integers, vectors are cut into equal
parts, and every part position gets a codebook by k-means. All arithmetic is on
whole numbers, so codes don't depend on how the rows are spread.

Assignment follows ball k-means. A part knows its entry from the round before,
and with it its distance to that entry. The entry's ball reaches to its farthest
part, and only entries less than twice that radius away are neighbours. Of these,
a part compares only those up to twice its own distance away: none in the stable
core of the ball, more from ring to ring. By the triangle inequality no other
entry can be nearer, so codes equal those of a full comparison.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.whole_vectors import whole_vectors
from ridelake.session import new_work_dir
from ridelake.sources.tables import read_table

SCALE = 256
PARTS = 16
ENTRIES = 64             # at most 256, since a code has one byte per part
ROUNDS = 2


@dataclass
class Codes:
    rows: DataFrame          # ``row`` (the columns asked for), code (a byte per part) and error (squared)
    codebooks: np.ndarray    # by part, entry and position in the part


def nearest_entries(points: np.ndarray, known: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entry, squared distance) of each point, given any entry it may start from; ties go to smaller entries."""
    apart = ((book[:, None] - book[None]) ** 2).sum(axis=2)
    np.fill_diagonal(apart, np.iinfo(np.int64).max)          # an entry is not its own neighbour
    near = np.argsort(apart, axis=1, kind="stable")
    apart = np.take_along_axis(apart, near, axis=1)
    own = ((points - book[known]) ** 2).sum(axis=1)
    radius = np.zeros(len(book), np.int64)
    np.maximum.at(radius, known, own)
    # Squared, "twice the distance" is four times the squared distance.
    neighbours = (apart <= 4 * radius[:, None]).sum(axis=1)
    entry, distance, ring = known.copy(), own.copy(), np.arange(len(points))
    for k in range(neighbours.max(initial=0)):
        ring = ring[(k < neighbours[known[ring]]) & (apart[known[ring], k] <= 4 * own[ring])]
        other = near[known[ring], k]
        far = ((points[ring] - book[other]) ** 2).sum(axis=1)
        better = (far < distance[ring]) | ((far == distance[ring]) & (other < entry[ring]))
        entry[ring[better]], distance[ring[better]] = other[better], far[better]
    return entry, distance


def _parts(points: pa.Array, parts: int) -> np.ndarray:
    """Integer vectors by part, row and position in the part."""
    values = points.flatten().to_numpy().reshape(len(points), parts, -1)
    return values.transpose(1, 0, 2)


def _assign(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """The rows (row, point, code, error) with the nearest entries of the codebooks as their code."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            known = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(len(batch), -1)
            found = [nearest_entries(points, known[:, k].astype(np.int64), book)
                     for k, (points, book) in enumerate(zip(_parts(batch["point"], len(books)), books))]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            error = sum(distance for _, distance in found)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["point"], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)],
                ["row", "point", "code", "error"])

    return rows.mapInArrow(assign, rows.schema)


def _moved(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry at the mean of its parts, rounded down."""
    shape = (*books.shape[:2], books.shape[2] + 1)           # the last position counts the parts

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64)
        for batch in batches:
            codes = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(len(batch), shape[0])
            for k, points in enumerate(_parts(batch["point"], shape[0])):
                np.add.at(total[k, :, :-1], codes[:, k], points)
                total[k, :, -1] += np.bincount(codes[:, k], minlength=shape[1])
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total.ravel()[slots])], ["slot", "total"])

    # One task adds up its own rows; what is shuffled and collected has the size of the codebooks.
    sums = rows.select("point", "code").mapInArrow(add_up, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total"))
    total = np.zeros(shape, np.int64)
    for r in sums.collect():
        total.flat[r["slot"]] = r["total"]
    count = total[..., -1:]
    return np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books)


def compress_vectors(rows: DataFrame, columns: tuple[str, ...] = ("vec_id",), parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS, scale: int = SCALE) -> Codes:
    """Codes of the rows (vec_id, embedding, any others); ``columns`` are passed on in ``row``.

    Vectors that are NULL, empty or hold a NULL, NaN or infinite component take no
    part, nor do those of another length than most. The vectors with the smallest
    ids start the codebooks, a NULL id comes last; with fewer vectors than
    ``entries`` the codebooks are shorter. Repeated rows count as often as they
    occur. An empty table gives no rows and no codebooks. Every round is stored, so
    a lost executor repeats only work of the current one.
    """
    spark, folder = rows.sparkSession, new_work_dir(rows.sparkSession, "vector-codes")
    points = whole_vectors(rows, scale, [F.struct(*columns).alias("row"), "vec_id"])
    common = points.groupBy(F.size("point").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dimension = common["n"] if common else 0
    if dimension % parts:
        raise ValueError(f"vectors of length {dimension} have no {parts} equal parts")
    points = points.where(F.size("point") == dimension)
    first = points.orderBy(F.asc_nulls_last("vec_id"), "point").limit(entries).select("point").toArrow()["point"].combine_chunks()
    books = _parts(first, parts) if common else np.zeros((parts, 0, 0), np.int64)
    state = points.select("row", "point", F.lit(bytes(parts)).alias("code"), F.lit(0).cast("bigint").alias("error"))
    for done in range(rounds + 1 if common else 0):
        _assign(state, books).write.parquet(f"{folder}/{done}")
        state = spark.read.parquet(f"{folder}/{done}")
        if done < rounds:
            books = _moved(state, books)
    return Codes(state.drop("point"), books)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code and error of every stored vector, with the error summed over its label."""
    found = compress_vectors(read_table(spark, folder, "embeddings"), ("vec_id", "label"))
    rows = found.rows.select("row.vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error")
    labels = rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, found.codebooks.ravel().tolist())).encode()).hexdigest()
    return rows.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
