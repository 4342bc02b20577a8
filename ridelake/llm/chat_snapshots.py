"""Collapse logged chat snapshots to maximal conversations and render them.

Chat services often log the whole conversation after every turn, so one dialogue
is stored many times, each time a little longer. A rolling hash over the turns
names every prefix of every conversation; a conversation whose own hash is a
proper prefix of a longer one is a snapshot and is left out. Of equal
conversations the one with the smallest id stays.

The rolling hash is the sum of position-tagged turn hashes, so it is a running
window sum, and two independent sums make accidental equality negligible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.sources.tables import read_table

TURN_TEMPLATE = ("<|im_start|>", "\n", "<|im_end|>\n")


def _turn_hash(salt: int) -> Column:
    """Hash of a turn at its place, as a decimal so that running sums cannot overflow."""
    parts = [F.col("place"), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    return F.xxhash64(F.lit(salt), *parts).cast("decimal(38,0)")


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with ``place`` (from 1), conversation length ``n_turns`` and prefix hashes.

    Turns are ordered by turn number (NULL first), then role and text. Exactly
    repeated turns are logging errors and count once.
    """
    distinct = turns.select("conv_id", "turn", "role", "text").distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (distinct.withColumn("place", F.row_number().over(order))
            .withColumn("h1", F.sum(_turn_hash(1)).over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("h2", F.sum(_turn_hash(2)).over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("n_turns", F.count(F.lit(1)).over(Window.partitionBy("conv_id"))))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Ids of conversations that are no prefix of a longer one, one per distinct dialogue.

    ``turns`` holds conv_id, turn, role, text and any other columns. Returns
    conv_id, n_turns and ``n_equal``, the number of conversations with exactly
    these turns. A NULL conv_id names a conversation like any other value.
    """
    prefixes = turn_prefixes(turns)
    key = ["place", "h1", "h2"]
    whole = (prefixes.where("place = n_turns").groupBy(*key)
             .agg(F.min(F.struct("conv_id")).alias("first"), F.count(F.lit(1)).alias("n_equal")))
    longer = prefixes.where("place < n_turns").select(*key).distinct()
    return whole.join(longer, key, "left_anti").select(
        "first.conv_id", F.col("place").cast("bigint").alias("n_turns"), "n_equal")


def render_conversations(turns: DataFrame, template: tuple[str, str, str] = TURN_TEMPLATE) -> DataFrame:
    """Maximal conversations as training text: conv_id, n_turns, n_equal, text.

    Each turn becomes ``<open>role<separator>text<close>``; a NULL role is written
    as ``unknown`` and a NULL text as nothing. An empty table gives no rows.
    """
    opened, separator, closed = template
    kept = maximal_conversations(turns)
    said = F.concat(F.lit(opened), F.coalesce("role", F.lit("unknown")), F.lit(separator),
                    F.coalesce("text", F.lit("")), F.lit(closed))
    same = F.col("t.conv_id").eqNullSafe(F.col("k.conv_id"))
    lines = (turns.select("conv_id", "turn", "role", "text").distinct().alias("t")
             .join(kept.alias("k"), same)
             .select("k.conv_id", "n_turns", "n_equal", "turn", "role", "text", said.alias("said")))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text", "said")))
    return (lines.groupBy("conv_id", "n_turns", "n_equal").agg(ordered.alias("turns"))
            .select("conv_id", "n_turns", "n_equal",
                    F.array_join(F.transform("turns", lambda t: t["said"]), "").alias("text")))


def training_chats(spark: SparkSession, folder: str) -> DataFrame:
    """The stored conversations without their snapshots, rendered for training."""
    return render_conversations(read_table(spark, folder, "conversations"))
