"""Cluster vectors around centroids with column expressions and exact whole numbers.

Components are scaled and rounded down to integers, so distances and centroids
are exact and every run gives the same clusters, however the rows are spread.
A round is one scan: an expression over the centroids, which are literals of the
query, picks each vector's cluster, and column sums by cluster give the new
centroids. Sums combine before the shuffle; only one row per cluster moves.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.whole_vectors import whole_vectors
from ridelake.sources.tables import read_table

DIMENSION = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3


@dataclass
class Clustering:
    rows: DataFrame                  # vec_id, cluster, distance (squared)
    centroids: list[list[int]]
    inertia: list[int]               # distance summed over each cluster


def squared_distance(point: Column, centroid: list[int]) -> Column:
    """Exact squared distance between a column of integer arrays and one centroid."""
    # As text, the array is one literal; made from Python values, every number costs a call to the JVM.
    literal = F.expr(f"array({', '.join(map(str, centroid))})").cast("array<bigint>")
    gaps = F.zip_with(point, literal, lambda a, b: a - b)
    return F.aggregate(gaps, F.lit(0).cast("bigint"), lambda total, gap: total + gap * gap)


def nearest(point: Column, centroids: list[list[int]]) -> Column:
    """Struct of the least distance and the number of the centroid; ties go to the smaller number."""
    return F.array_min(F.array(*[
        F.struct(squared_distance(point, c).alias("distance"), F.lit(n).alias("cluster")) for n, c in enumerate(centroids)]))


def first_centroids(points: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """Vectors picked by the hash of their ids, so that the choice doesn't depend on their order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    picked = points.orderBy(order.asc_nulls_last(), "point").limit(clusters)
    return [list(r["point"]) for r in picked.collect()]


def cluster_vectors(rows: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimension: int = DIMENSION,
                    scale: int = SCALE, seed: int = 1) -> Clustering:
    """Cluster the rows (vec_id, embedding, any others) in a fixed number of rounds.

    Vectors that are NULL, of another length or hold a NULL, NaN or infinite
    component take no part. Repeated rows count as often as they occur; a NULL
    id is kept. With fewer vectors than ``clusters``, each starts a cluster; an
    empty table gives no rows. A centroid without vectors stays where it is. Very
    large components fail the job. ``rows`` is read once per round, so store it
    first if it is costly to compute.
    """
    points = whole_vectors(rows.where(F.size("embedding") == dimension), scale, ["vec_id"])
    centroids = first_centroids(points, clusters, seed)
    if not centroids:
        none = points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance"))
        return Clustering(none, [], [])
    for _ in range(rounds):
        placed = points.select("point", nearest(F.col("point"), centroids)["cluster"].alias("cluster"))
        sums = placed.groupBy("cluster").agg(
            F.count(F.lit(1)).alias("count"), *[F.expr(f"sum(point[{k}]) AS s{k}") for k in range(dimension)])
        for r in sums.collect():
            centroids[r["cluster"]] = [r[f"s{k}"] // r["count"] for k in range(dimension)]
    # Stored, since callers want both the rows and their sums.
    final = points.select("vec_id", nearest(F.col("point"), centroids).alias("near")).select(
        "vec_id", "near.cluster", "near.distance").checkpoint()
    inertia = [0] * len(centroids)
    for r in final.groupBy("cluster").agg(F.sum("distance").alias("total")).collect():
        inertia[r["cluster"]] = r["total"]
    return Clustering(final, centroids, inertia)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every stored vector, with the cluster's spread and a digest of its centroid."""
    found = cluster_vectors(read_table(spark, folder, "embeddings"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids]

    def of_cluster(values: list, kind: str) -> Column:
        return F.get(F.lit(values).cast(f"array<{kind}>"), F.col("cluster"))

    return found.rows.select(
        "vec_id", "cluster", "distance", of_cluster(found.inertia, "bigint").alias("cluster_inertia"),
        F.lit(sum(found.inertia)).cast("bigint").alias("inertia"), of_cluster(digests, "string").alias("centroid_sha256"))
