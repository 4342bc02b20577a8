"""Near-duplicate documents by MinHash banding, exact confirmation and components.

A document is its set of distinct five-word shingles, with A-Z taken like a-z.
Two documents are linked when their sets' Jaccard similarity reaches the
threshold; linked documents, however indirectly, form a component.

1. Documents with equal sets collapse to their first id.
2. The minima of universal hash functions are cut into bands of ``ROWS``.
   Documents agreeing on a band are a bucket. There are as many bands as the
   threshold needs (20 at 85%, 29 at 80%): a pair that just reaches it shares
   none of them once in 100,000 cases.
3. Each bucket compares its members with its first document only. Links count
   after an exact comparison of the full sets.
4. Members of one bucket that are still in different components may be linked
   without the first document. Each is described by its differences from the
   shingles that most of a few members have. Members with few differences are
   linked with the one that has fewest; any others must share some of their
   differences, by which exactly those pairs are found. No bucket is compared
   all with all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.components import connected_components
from ridelake.llm.wordscan import first_words, hash_spans, hash_words, mix, word_blocks
from ridelake.llm.worker_memory import gives_back_memory
from ridelake.session import shuffles_freed
from ridelake.sources.tables import read_table

SHINGLE = 5
PERCENT = 85
ROWS = 5                # minima in a band
MISSED = 1e-5           # chance that a pair at the threshold shares no band
CHUNK = 4096            # shingles hashed at once
SAMPLED = 25            # members that tell which shingles are common in a bucket

_SECOND_NAME = mix(np.arange(1, 2, dtype=np.uint64))[0] | np.uint64(1)


def bands_for(percent: int) -> int:
    """The bands that pairs at this similarity need."""
    apart = 1 - (percent / 100) ** ROWS
    return math.ceil(math.log(MISSED) / math.log(apart)) if apart > 0 else 1


@cache
def _hash_functions(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors and shifts of n hash functions, and a factor for each one's place in its band."""
    numbers = np.random.Generator(np.random.PCG64(7)).integers(0, 2**63, (2, n, 1), dtype=np.uint64)
    place = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    return numbers[0] * np.uint64(2) + np.uint64(1), numbers[1], place


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes); a text of fewer words is one shingle, one without words none."""
    for block in word_blocks(texts):
        words = hash_words(block.data, block.start, block.end, fold_case=True)
        first = first_words(block)
        n = np.diff(first)
        # Every word starts a shingle except the last ones of its row.
        start = np.arange(len(words))
        ends = np.repeat(first[1:], n)
        begins = np.repeat(first[:-1], n)
        whole = (start + size <= ends) | (start == begins)
        start = start[whole]
        hashes = hash_spans(words, start, np.minimum(start + size, ends[whole]), 1)
        edges = np.searchsorted(start, first)
        for k, row in enumerate(range(block.first_row, block.end_row)):
            yield row, np.unique(hashes[edges[k]:edges[k + 1]])


def _bands(shingles: np.ndarray, n: int) -> np.ndarray:
    factor, shift, place = _hash_functions(n * ROWS)
    least = np.full(n * ROWS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), CHUNK):
        np.minimum(least, (shingles[at:at + CHUNK] * factor + shift).min(axis=1), out=least)
    return mix((mix(least) * place).reshape(n, ROWS).sum(axis=1, dtype=np.uint64)).view(np.int64)


def signatures(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, a 128-bit name of the set (s1, s2) and the bands of every row."""
    n_bands = bands_for(percent)
    names = ["doc_id", "n_shingles", "s1", "s2", "bands"]

    @gives_back_memory
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, names1, names2, bands = [], [], [], []
            for _, found in shingle_sets(batch.column(1)):
                n.append(len(found))
                names1.append(mix(found).sum(dtype=np.uint64))
                names2.append(mix(found ^ _SECOND_NAME).sum(dtype=np.uint64))
                bands.append(_bands(found, n_bands) if len(found) else [])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(n, pa.int64()), pa.array(np.array(names1, np.uint64).view(np.int64)),
                pa.array(np.array(names2, np.uint64).view(np.int64)), pa.array(bands, pa.list_(pa.int64()))], names)

    return (docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(sign, "doc_id long, n_shingles long, s1 long, s2 long, bands array<long>"))


def _sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, shingles) of the wanted documents, the hashes as bytes."""
    @gives_back_memory
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.tobytes() for _, s in shingle_sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["doc_id", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id", "left_semi")
    return texts.mapInArrow(take, "doc_id long, shingles binary").dropDuplicates(["doc_id"])


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets of both ends beside pairs (a, b)."""
    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    return pairs.join(b, "b").join(a, "a").select("a", "b", "set_a", "set_b")


def _both(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for a, b in zip(batch.column(2), batch.column(3)):
        yield np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)


def _common(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which values of sorted x the sorted y holds."""
    if not len(y):
        return np.zeros(len(x), dtype=bool)
    at = np.searchsorted(y, x)
    at[at == len(y)] = 0
    return y[at] == x


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    @gives_back_memory
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in _both(batch):
                same = int(_common(x, y).sum())
                linked.append(100 * same >= percent * (len(x) + len(y) - same))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return _with_sets(pairs, sets).mapInArrow(compare, "a long, b long")


def _usual_shingles(families: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, members, usual, held): the shingles that several of a few members of a's buckets have, and how many do."""
    @gives_back_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, usual, counts = [], [], []
            for sets in batch.column(1):
                found, n = np.unique(np.concatenate([np.frombuffer(s.as_buffer(), np.uint64) for s in sets.values]), return_counts=True)
                several = (n > 1) | (2 * n >= len(sets.values))
                members.append(len(sets.values))
                usual.append(found[several].tobytes())
                counts.append(n[several].astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(members, pa.int32()), pa.array(usual, pa.binary()),
                                              pa.array(counts, pa.binary())], ["a", "members", "usual", "held"])

    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.xxhash64("b"), "b"))
    few = families.select("a", "b", rank.alias("rank")).where(F.col("rank") <= SAMPLED)
    return (few.join(sets, F.col("b") == F.col("doc_id")).groupBy("a").agg(F.collect_list("shingles").alias("sets"))
            .mapInArrow(count, "a long, members int, usual binary, held binary"))


def _differences(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b, weight, n, shingles): how each member b differs from the shingles that most members of a's buckets have.

    The ``n`` differences are b's other shingles and the common ones it lacks. Two
    members are similar enough exactly when the differences they share, times
    2 * (100 + percent), reach the sum of their weights. If that sum is above 0, they
    share one of ``shingles``, each one's first differences, the rarest first.
    """
    names = ["a", "b", "weight", "n", "shingles"]

    @gives_back_memory
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights, counts, firsts = [], [], []
            for members, usual, held, own in zip(*(batch.column(k) for k in range(2, 6))):
                members, own = members.as_py(), np.frombuffer(own.as_buffer(), np.uint64)
                usual, held = np.frombuffer(usual.as_buffer(), np.uint64), np.frombuffer(held.as_buffer(), np.uint8).astype(np.int64)
                common, has = 2 * held >= members, _common(usual, own)
                known = common != has
                differ = np.concatenate([own[~_common(own, usual)], usual[known]])
                # A shingle that all of the few have may still be missing in others, so it comes after unknown ones.
                often = np.concatenate([np.zeros(len(differ) - known.sum(), np.int64), np.where(common, members - held + 1, held)[known]])
                weight = len(differ) * (100 + percent) - len(own) * (100 - percent)
                # A similar set has at most 100 / percent times the shingles, and at least the shared differences.
                shared = -(-(percent * weight - 100 * (100 - percent) * len(own)) // (percent * (100 + percent)))
                weights.append(weight)
                counts.append(len(differ))
                firsts.append(differ[np.lexsort((differ, often))][:len(differ) - max(shared, 1) + 1].view(np.int64))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(weights, pa.int64()), pa.array(counts, pa.int64()),
                pa.array(firsts, pa.list_(pa.int64()))], names)

    members = families.join(sets, F.col("b") == F.col("doc_id"))
    return members.join(_usual_shingles(families, sets), "a").select("a", "b", "members", "usual", "held", "shingles").mapInArrow(
        compare, "a long, b long, weight long, n long, shingles array<long>")


def _near_lightest(members: DataFrame, group: list[str], most: int) -> tuple[DataFrame, DataFrame]:
    """Links of each group's members to its lightest one, where both weights sum to ``most`` or less.

    Such members are similar. They get the lightest one's ``part``, so they need no
    comparison with each other. Also returns the members of groups with several parts.
    """
    lightest = members.groupBy(*group).agg(F.min(F.struct("weight", "b", "part")).alias("lightest"),
                                           F.min("part").alias("lo"), F.max("part").alias("hi")).where("lo < hi")
    placed = members.join(lightest.drop("lo", "hi"), group)
    near = F.col("weight") + F.col("lightest.weight") <= most
    links = placed.where(near & (F.col("part") != F.col("lightest.part"))).select(F.col("lightest.b").alias("a"), "b")
    return links, placed.withColumn("part", F.when(near, F.col("lightest.part")).otherwise(F.col("part")))


def _rest(families: DataFrame, parts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that link bucket members in different components that the first document did not link."""
    labelled = families.join(parts, F.col("b") == F.col("node"), "left").select(
        "a", "b", F.coalesce("component", "b").alias("part"))
    split = labelled.groupBy("a").agg(F.min("part").alias("lo"), F.max("part").alias("hi")).where("lo < hi").select("a")
    open_ = labelled.join(split, "a", "left_semi").checkpoint()
    members = _differences(open_.select("a", "b"), sets, percent).join(open_, ["a", "b"]).checkpoint()
    one = 2 * (100 + percent)       # what a shared difference counts
    links, members = _near_lightest(members, ["a"], 0)
    tokens = members.select("a", "b", "weight", "n", "part", F.col("lightest.weight").alias("least"),
                            F.posexplode("shingles").alias("at", "shingle")).withColumn("left", F.col("n") - F.col("at"))
    # The differences that two sets must share have to fit behind this one in both.
    tokens = tokens.where(F.col("left") * one >= F.col("weight") + F.col("least"))
    more, tokens = _near_lightest(tokens, ["a", "shingle"], one)
    x, y = tokens.alias("x"), tokens.alias("y")
    room = F.least("x.left", "y.left") * one >= F.col("x.weight") + F.col("y.weight")
    rest = x.join(y, (F.col("x.a") == F.col("y.a")) & (F.col("x.shingle") == F.col("y.shingle"))
                  & (F.col("x.b") < F.col("y.b")) & (F.col("x.part") != F.col("y.part")) & room).select(
        F.col("x.b").alias("a"), F.col("y.b").alias("b"))
    return links.union(more).union(rest).distinct()


def near_duplicate_components(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and ``kept`` for every row of ``docs`` (doc_id, text, any others).

    component_id is the smallest doc_id that can be reached over links, the
    document itself included; ``kept`` marks that document. Texts without words
    (NULL, empty, blank) are linked with nothing. Rows without doc_id are left
    out; repeated rows each give a row. An empty table gives no rows.
    """
    with shuffles_freed(docs.sparkSession):
        return _components(docs, percent)


def _components(docs: DataFrame, percent: int) -> DataFrame:
    name = ["n_shingles", "s1", "s2"]
    signed = signatures(docs, percent).checkpoint()
    worded = signed.where("n_shingles > 0")
    classes = worded.groupBy(*name).agg(F.min("doc_id").alias("first"))
    firsts = worded.join(classes, name).where("doc_id = first").select("doc_id", F.explode("bands").alias("band"))
    buckets = firsts.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("hi")).where("a < hi")
    families = (firsts.join(buckets, "band").where("doc_id <> a")
                .select("a", F.col("doc_id").alias("b")).distinct().checkpoint())
    wanted = families.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = _sets(docs, wanted).checkpoint()
    links = _confirmed(families, sets, percent).checkpoint()
    parts = connected_components(links)
    more = _confirmed(_rest(families, parts, sets, percent), sets, percent).checkpoint()
    if not more.isEmpty():
        parts = connected_components(more.union(parts))
    labels = classes.join(parts, F.col("first") == F.col("node"), "left").select(
        *name, F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.join(labels, name, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the stored documents."""
    return near_duplicate_components(read_table(spark, folder, "documents"))
