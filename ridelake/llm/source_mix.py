"""Mix documents of several sources to target weights by systematic sampling.

Each source gets a target number of words. Its documents are then all expected
equally often, target / size times. The expected copies are summed up along the
source's documents, one random offset per source is added, and a document is
taken once for every whole number its own stretch of the sum crosses.

Documents are ordered by size within a source, so any stretch of the order is
sampled evenly and the words taken stay within about one document of the target.
The running sum needs each document's place in its source. Places come from
counts per size and slice, so no source is sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.line_quality import n_words_of
from ridelake.sources.tables import read_table

WEIGHTS = (5, 2, 1)
BUDGET = 1.5           # words of the mix over words of all documents
MAX_REPEAT = 2         # no source or document is taken more often than this
SLICE_ROWS = 200_000


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
                   max_repeat: int = MAX_REPEAT) -> DataFrame:
    """Target words per source from rows (source, source_size).

    Sources by code point, NULL last, take the weights in turn. Targets are
    proportional to the weights but stop at ``max_repeat`` times a source's size;
    what is cut off goes to the others by weight. The sources that stop are those
    with the least size per weight, so one ordered pass finds them all.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighed = sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    capped = weighed.withColumn("cap", F.col("source_size") * float(max_repeat))
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    open_words = (F.sum("source_size").over(everything) * F.lit(float(budget))
                  - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
    open_weight = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    # The level is the share per unit of weight if all sources before this one stop.
    levels = capped.withColumn("level", open_words / open_weight)
    stops = F.col("cap") <= F.col("level") * F.col("weight")
    level = F.first(F.when(~stops, F.col("level")), ignorenulls=True).over(
        by_need.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.select("source", "source_size", "weight",
                         F.least(F.col("cap"), level * F.col("weight")).alias("target"))


def _places(sized: DataFrame, slices: int) -> DataFrame:
    """Adds ``place``, each row's position (from 1) in its source by size, slice and id."""
    sliced = sized.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(slices)))
    counts = sliced.groupBy("source", "size", "slice").agg(F.count(F.lit(1)).alias("n"))
    sizes = counts.groupBy("source", "size").agg(F.sum("n").alias("n"))
    earlier = Window.unboundedPreceding, -1
    sizes = sizes.select("source", "size", F.coalesce(F.sum("n").over(
        Window.partitionBy("source").orderBy("size").rowsBetween(*earlier)), F.lit(0)).alias("smaller"))
    offsets = counts.withColumn("sliced", F.coalesce(F.sum("n").over(
        Window.partitionBy("source", "size").orderBy("slice").rowsBetween(*earlier)), F.lit(0)))
    a, b = offsets.alias("a"), sizes.alias("b")
    offsets = a.join(b, F.col("a.source").eqNullSafe(F.col("b.source")) & (F.col("a.size") == F.col("b.size"))).select(
        "a.source", "a.size", "a.slice", (F.col("smaller") + F.col("sliced")).alias("before"))
    rank = F.row_number().over(Window.partitionBy("source", "size", "slice").orderBy("doc_id"))
    c, d = sliced.withColumn("rank", rank).alias("c"), offsets.alias("d")
    same = (F.col("c.source").eqNullSafe(F.col("d.source")) & (F.col("c.size") == F.col("d.size"))
            & (F.col("c.slice") == F.col("d.slice")))
    return c.join(d, same).select("c.doc_id", "c.source", "c.size", (F.col("before") + F.col("rank")).alias("place"))


def _offset(source: Column, seed: int) -> Column:
    """A number in [0, 1) fixed by the source and the seed."""
    return F.pmod(F.xxhash64(F.lit(seed), source.isNull(), source), F.lit(1 << 30)) / F.lit(float(1 << 30))


def plan_mix(docs: DataFrame, seed: int = 1, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
             max_repeat: int = MAX_REPEAT) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies.

    ``docs`` holds doc_id, source, text and any other columns. Sizes count words; a
    NULL text has none. A NULL source is a source of its own. Rows that repeat a
    doc_id are planned one by one. The same rows and seed give the same plan,
    however the rows are spread over files.
    """
    sized = docs.select("doc_id", "source", F.coalesce(n_words_of(F.col("text")), F.lit(0)).cast("bigint").alias("size"))
    sized = sized.checkpoint()      # the sizes feed the totals, the places and the result
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    slices = 1 + sized.count() // SLICE_ROWS
    targets = source_targets(totals.drop("n"), weights, budget, max_repeat)
    p, t = _places(sized, slices).alias("p"), targets.alias("t")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    upto = F.col("place") * rate + _offset(F.col("p.source"), seed)
    since = (F.col("place") - 1) * rate + _offset(F.col("p.source"), seed)
    copies = F.least(F.floor(upto) - F.floor(since), F.lit(max_repeat).cast("bigint"))
    return p.join(t, F.col("p.source").eqNullSafe(F.col("t.source"))).select(
        "p.doc_id", "p.source", "p.size", "t.source_size", "t.target", copies.alias("copies"))


def take_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as planned, with their columns unchanged.

    Rows that repeat a doc_id share the copies planned for that id: each is taken
    as often as the id's most taken row. Rows without doc_id are left out.
    """
    copies = plan.groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies")).where("copies > 0")
    rows = docs.select(F.struct("*").alias("doc"))
    return (rows.join(copies, F.col("doc.doc_id") == copies["doc_id"])
            .select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")).select("doc.*"))


def weighted_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The share of every stored document in a mix of one and a half times all words."""
    plan = plan_mix(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
