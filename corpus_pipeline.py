"""Prepare stored documents for model training in five steps.

Bad lines and bad texts go, one document of each near-duplicate group stays,
secrets are masked, sources are mixed to their weights, and what is left is
packed into training sequences. Each step works on all rows the one before kept.
``sequence_packing.join_sequences`` turns the result into whole sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.line_quality import clean_lines
from ridelake.llm.near_duplicates import near_duplicate_components
from ridelake.llm.secret_ledger import SecretLedger, find_secrets, mask_secrets
from ridelake.llm.sequence_packing import pack_where_cut
from ridelake.llm.source_mix import plan_mix, take_mix
from ridelake.llm.token_ids import tokenizer_path
from ridelake.session import new_work_dir
from ridelake.sources.tables import read_table

NEAR_PERCENT = 80        # documents this similar count as copies
GROUP_PIECES = 4_000     # packed at a time with their ids, about 64 MB at most


def _with_text(doc: str, columns: list[str], text) -> list:
    """The columns of a document struct with another text and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return [new.get(c, F.col(f"{doc}.`{c}`")).alias(c) for c in columns]


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without their bad lines."""
    judged = clean_lines(docs).where("kept")
    return judged.select(*_with_text("doc", docs.columns, F.col("clean_text")))


def keep_first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group; a row that repeats another goes too."""
    kept = near_duplicate_components(docs, NEAR_PERCENT).where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"] == kept["kept_id"], "left_semi").dropDuplicates(["doc_id", "text"])


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mask in place of every secret."""
    work = new_work_dir(spark, "secrets")
    find_secrets(docs, SecretLedger(spark, f"{work}/ledger")).where(F.size("secrets") > 0).select(
        "blob", "secrets").dropDuplicates(["blob"]).write.parquet(f"{work}/found")
    # Few texts hold secrets. Read from files, they have a known size, and if they are small no text is shuffled.
    found = spark.read.parquet(f"{work}/found")
    rows = docs.select(F.struct("*").alias("doc")).join(found, F.sha2("doc.text", 256) == found["blob"], "left")
    text = F.when(F.col("secrets").isNull(), F.col("doc.text")).otherwise(mask_secrets(F.col("doc.text"), F.col("secrets")))
    return rows.select(*_with_text("doc", docs.columns, text))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return take_mix(docs, plan_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every piece of every document with its token ids and its place in the training sequences."""
    return pack_where_cut(docs, tokenizer_path(), GROUP_PIECES)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicate removal", keep_first_copies),
    ("secret scan", hide_secrets),
    ("source mix", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all steps on the stored documents; each step's rows are stored and read again."""
    docs, work = read_table(spark, folder, "documents"), new_work_dir(spark, "corpus")
    for number, (_, step) in enumerate(STAGES):
        step(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
