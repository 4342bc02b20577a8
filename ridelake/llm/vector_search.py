"""Approximate nearest neighbours by inner product over a hierarchical k-means tree.

The tree is fitted on a bounded sample (``SAMPLE`` vectors) and sent to every
task; every vector is then filed under one leaf. A query walks the tree
best-bin-first: a priority queue holds the nodes seen so far by the inner product
with their centre, and the best one is opened next. How many leaves a query
visits is calibrated: up to ``PROBES`` vectors are searched exhaustively, and the
visits are widened until the leaves hold the wanted share of their true
neighbours. The same is done for the tree cut off at every depth, and the cheapest
depth is used: deep where vectors form clusters, since few leaves then hold the
neighbours, and shallow where they don't and small leaves would only add visits.

Equal vectors are searched once. Of each only as many ids are kept as a result
can show, and the results go back to all rows, so one very common vector costs
no more than a rare one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.sources.tables import read_table

SAMPLE = 65_536          # vectors the tree is fitted on
LEAF_ROWS = 256          # vectors wanted in a leaf
LEAST_SAMPLED = 16       # of which the sample must hold as many
BRANCHES = 8
PROBES = 200             # exhaustively searched vectors for the calibration
RECALL = 0.97
VISIT = 256              # a visit of a leaf costs as much as comparing so many vectors
BLOCK = 1024             # vectors or queries compared at once


@dataclass
class Tree:
    """Nodes by number, the root first. A leaf has no children and knows its leaf number."""
    centres: np.ndarray
    children: list[list[int]]
    leaf: list[int]

    @classmethod
    def fit(cls, vectors: np.ndarray, leaf_size: int, seed: int = 1) -> Tree:
        rng = np.random.default_rng(seed)
        tree = cls(np.zeros((0, 0)), [[]], [-1])
        centres, open_, leaves = [vectors.mean(axis=0)], [(0, np.arange(len(vectors)))], 0
        while open_:
            node, rows = open_.pop()
            groups = _k_means(vectors[rows], BRANCHES, rng) if len(rows) > leaf_size else None
            if groups is None:
                tree.leaf[node] = leaves
                leaves += 1
                continue
            for group in range(groups.max() + 1):
                inside = rows[groups == group]
                tree.children[node].append(len(centres))
                open_.append((len(centres), inside))
                centres.append(vectors[inside].mean(axis=0))
                tree.children.append([])
                tree.leaf.append(-1)
        tree.centres = np.array(centres)
        return tree

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: down the tree to the nearest child each time."""
        out, open_ = np.zeros(len(vectors), dtype=np.int64), [(0, np.arange(len(vectors)))]
        while open_:
            node, rows = open_.pop()
            if not self.children[node]:
                out[rows] = self.leaf[node]
                continue
            nearest = _nearest(vectors[rows], self.centres[self.children[node]])
            open_ += [(child, rows[nearest == k]) for k, child in enumerate(self.children[node]) if (nearest == k).any()]
        return out

    def cut(self, depth: int) -> tuple[Tree, list[int]]:
        """The tree without nodes below ``depth``, and its leaf for each leaf of this one."""
        cut = Tree(self.centres, list(self.children), [-1] * len(self.leaf))
        leaf_of, open_, leaves = [0] * (max(self.leaf) + 1), [(0, 0, -1)], 0
        while open_:
            node, level, leaf = open_.pop()
            if leaf < 0 and (level == depth or not self.children[node]):
                leaf = cut.leaf[node] = leaves
                cut.children[node] = []
                leaves += 1
            if self.leaf[node] >= 0:
                leaf_of[self.leaf[node]] = leaf
            open_ += [(child, level + 1, leaf) for child in self.children[node]]
        return cut, leaf_of

    def visits(self, vectors: np.ndarray, count: int, sizes: np.ndarray | None = None, least: int = 0) -> Iterator[list[int]]:
        """The first ``count`` leaves of each vector's best-bin-first walk; more if they hold fewer than ``least`` rows."""
        for scores in vectors @ self.centres.T:
            queue, found, held = [(0.0, 0)], [], 0
            while queue and (len(found) < count or held < least):
                _, node = heapq.heappop(queue)
                while self.children[node]:
                    # Go on with the best child at once; the others wait in the queue.
                    for child in self.children[node]:
                        heapq.heappush(queue, (-scores[child], child))
                    _, node = heapq.heappop(queue)
                found.append(self.leaf[node])
                held += 0 if sizes is None else sizes[self.leaf[node]]
            yield found


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def _k_means(vectors: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray | None:
    """Group numbers from 0 without gaps, or None if the vectors do not fall apart."""
    centres = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(rounds):
        _, groups = np.unique(_nearest(vectors, centres), return_inverse=True)
        counts = np.bincount(groups)
        centres = np.zeros((len(counts), vectors.shape[1]))
        np.add.at(centres, groups, vectors)
        centres /= counts[:, None]
    return groups if len(counts) > 1 else None


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """False for vectors that are NULL, empty or zero, or hold a NULL, NaN or infinite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _blocks(rows: DataFrame, name: str) -> DataFrame:
    """Rows (leaf, id, vector) packed into arrays of about ``BLOCK`` rows of one leaf."""
    counts = rows.groupBy("leaf").agg((1 + F.floor(F.count(F.lit(1)) / BLOCK)).alias("blocks"))
    return (rows.join(counts, "leaf").groupBy("leaf", F.pmod(F.xxhash64("id"), "blocks").alias("block"))
            .agg(F.collect_list(F.struct("id", "vector")).alias(name)).drop("block"))


def _best(found: DataFrame, keep: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep).drop("rank")


def _top(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, keep: int) -> pd.DataFrame:
    """The best ``keep`` vectors of each query, ties to smaller ids; queries by position."""
    order = np.argsort(ids)
    scores = queries @ vectors[order].T
    keep = min(keep, scores.shape[1])
    best = np.argsort(-scores, axis=1, kind="stable")[:, :keep]
    return pd.DataFrame({"query": np.repeat(np.arange(len(queries)), keep), "id": ids[order][best.ravel()],
                         "score": np.take_along_axis(scores, best, axis=1).ravel()})


class VectorIndex:
    """Distinct vectors (id, vector, ids, leaf) filed in a fitted tree."""

    def __init__(self, rows: DataFrame, keep: int, recall: float = RECALL):
        """``rows`` holds vec_id and embedding, any others; ``keep`` is the longest result wanted.

        Repeated rows count as one candidate.
        """
        # One id more than wanted, since a query leaves itself out.
        self.keep, self.dimension = keep + 1, 0
        valid = rows.where("vec_id is not null").where(usable(F.col("embedding"))).select(
            F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
        sizes = valid.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
        self.dimension = sizes["n"] if sizes else 0
        valid = valid.where(F.size("vector") == self.dimension)
        first = Window.partitionBy("vector").orderBy("vec_id")
        distinct = (valid.withColumn("rank", F.dense_rank().over(first)).where(F.col("rank") <= self.keep)
                    .groupBy("vector").agg(F.min("vec_id").alias("id"), F.sort_array(F.collect_set("vec_id")).alias("ids"))
                    .checkpoint())
        total = distinct.count()
        chosen = F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(max(total, 1)))
        sample = distinct.where(chosen < SAMPLE).select("vector").limit(2 * SAMPLE).toArrow()["vector"].combine_chunks()
        leaf_size = max(LEAST_SAMPLED, LEAF_ROWS * len(sample) // max(total, 1))
        self.tree = tree = Tree.fit(_matrix(sample), leaf_size) if len(sample) else Tree(np.zeros((1, 1)), [[]], [0])

        def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaf = tree.file(_matrix(batch.column(1))) if len(batch) else []
                yield batch.append_column("leaf", pa.array(leaf, pa.int64()))

        rows = distinct.select("id", "vector", "ids").mapInArrow(
            file, "id long, vector array<double>, ids array<long>, leaf long").checkpoint()
        sizes = np.zeros(max(tree.leaf) + 1, np.int64)
        for r in rows.groupBy("leaf").count().collect():
            sizes[r["leaf"]] = r["count"]
        self.tree, leaf_of, self.visited = self._calibrate(rows, recall, total)
        self.sizes = np.bincount(leaf_of, sizes).astype(np.int64)
        self.rows = rows.withColumn("leaf", F.get(F.expr(f"array({', '.join(map(str, leaf_of))})"), F.col("leaf").cast("int")))

    def _calibrate(self, rows: DataFrame, recall: float, total: int) -> tuple[Tree, list[int], int]:
        """The tree at its cheapest depth, its leaf for each leaf of the full tree, and the leaves to visit.

        So many leaves hold the wanted share of true neighbours of vectors picked by hash.
        """
        chosen = F.pmod(F.xxhash64(F.lit(2), "id"), F.lit(max(total, 1)))
        probes = rows.where(chosen < PROBES).select("vector").limit(2 * PROBES).toArrow()["vector"].combine_chunks()
        if not len(probes):
            return *self.tree.cut(1), 1
        probes, keep = _matrix(probes), self.keep

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), 8 * BLOCK):
                    part = batch.slice(at, 8 * BLOCK)
                    ids = part.column(0).to_numpy()
                    best = _top(probes, ids, _matrix(part.column(1)), keep)
                    leaves = pd.Series(part.column(2).to_numpy(), index=ids)
                    yield pa.RecordBatch.from_pandas(best.assign(leaf=leaves[best["id"]].to_numpy()), preserve_index=False)

        found = rows.select("id", "vector", "leaf").mapInArrow(search, "query long, id long, score double, leaf long")
        true, best = _best(found, keep).toPandas(), None
        for depth in range(1, len(self.tree.leaf) + 1):
            tree, leaf_of = self.tree.cut(depth)
            leaves = max(tree.leaf) + 1
            order = [{leaf: k for k, leaf in enumerate(seen)} for seen in tree.visits(probes, leaves)]
            needed = np.array([order[q][leaf_of[leaf]] for q, leaf in zip(true["query"], true["leaf"])])
            visited = 1
            while (needed < visited).mean() < recall:
                visited += 1 + visited // 8
            cost = visited * (VISIT + total / leaves)
            if best is None or cost < best[0]:
                best = cost, tree, leaf_of, visited
            if leaves == len(leaf_of):
                return best[1:]

    def search(self, queries: DataFrame) -> DataFrame:
        """The nearest other vectors of each query row (vec_id, embedding, any others).

        Returns query_id, rank (from 1), vec_id and score, the inner product, ordered
        by score and then vec_id. Queries that are not usable or have another
        dimension than the index give no rows; repeated rows each give theirs.
        """
        tree, visited, sizes, keep = self.tree, self.visited, self.sizes, self.keep
        asked = queries.where("vec_id is not null").where(usable(F.col("embedding"))).select(
            F.col("vec_id").cast("long").alias("query_id"), F.col("embedding").cast("array<double>").alias("vector")
        ).where(F.size("vector") == self.dimension).checkpoint()
        distinct = asked.groupBy("vector").agg(F.min("query_id").alias("id")).checkpoint()

        def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), BLOCK):
                    part = batch.slice(at, BLOCK)
                    seen = list(tree.visits(_matrix(part.column(1)), visited, sizes, keep))
                    row = np.repeat(np.arange(len(part)), [len(s) for s in seen])
                    yield part.take(pa.array(row)).append_column("leaf", pa.array(np.concatenate(seen), pa.int64()))

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            asked_ids, best = np.zeros(0, np.int64), pd.DataFrame()
            for batch in batches:
                for asked_, held in zip(batch.column(0), batch.column(1)):
                    ids = asked_.values.field("id").to_numpy()
                    found = _top(_matrix(asked_.values.field("vector")), held.values.field("id").to_numpy(),
                                 _matrix(held.values.field("vector")), keep)
                    found["query"] = ids[found["query"]]
                    # The blocks of a leaf follow each other, so only the best of all of them leave the task.
                    if np.array_equal(ids, asked_ids):
                        best = pd.concat([best, found]).sort_values(["score", "id"], ascending=[False, True])
                        best = best.groupby("query").head(keep)
                        continue
                    if len(best):
                        yield pa.RecordBatch.from_pandas(best, preserve_index=False)
                    asked_ids, best = ids, found
            if len(best):
                yield pa.RecordBatch.from_pandas(best, preserve_index=False)

        visits = distinct.select("id", "vector").mapInArrow(walk, "id long, vector array<double>, leaf long")
        # A merge join gives each asked block all its partners in a row.
        pairs = _blocks(visits, "asked").join(_blocks(self.rows.select("leaf", "id", "vector"), "held").hint("merge"), "leaf")
        found = _best(pairs.select("asked", "held").mapInArrow(compare, "query long, id long, score double"), keep)
        # Best first: a list of (-score, id) sorts by score and then by id.
        members = found.join(self.rows.select("id", "ids"), "id").select("query", "score", F.explode("ids").alias("id"))
        lists = _best(members, keep).groupBy("query").agg(
            F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "id"))).alias("near"))
        near = distinct.join(lists, F.col("id") == F.col("query")).select("vector", "near")
        others = F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, keep - 1)
        return asked.join(near, "vector").select("query_id", F.posexplode(others).alias("at", "hit")).select(
            "query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias("vec_id"), (-F.col("hit.far")).alias("score"))


def nearest_embeddings(spark: SparkSession, folder: str, every: int = 20, keep: int = 20) -> DataFrame:
    """The 20 nearest stored vectors of every stored vector whose id is divisible by 20."""
    rows = read_table(spark, folder, "embeddings")
    return VectorIndex(rows, keep).search(rows.where(F.col("vec_id") % every == 0))
