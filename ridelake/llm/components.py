"""Connected components of a large graph by alternating large-star and small-star.

Both steps only move edges towards smaller ids: the large star links a node's
larger neighbours to the smallest id it knows, the small star its smaller ones.
When nothing changes, every node is linked to the smallest id of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Links point to the smaller id, so a node's smallest neighbour is among those it points to, if there are any."""
    return edges.join(_least(edges), F.col("b") == F.col("node"), "left").select("a", F.coalesce("least", "b").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    ends = edges.join(_least(edges), F.col("a") == F.col("node")).select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return ends.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is the smallest id.

    Links may repeat, point either way or join a node to itself. Nodes without a
    link to another node are not returned, nor are links with a NULL end. Every
    round is checkpointed, so lost executors never repeat earlier rounds.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        # Neither step adds links, so one removal of repeated ones a round is enough.
        edges = _small_star(_large_star(edges)).checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state = now
