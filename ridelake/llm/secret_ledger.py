"""Incremental secret scans: every distinct text is scanned once per rule version.

Texts are blobs named by their SHA-256. A ledger keeps the blobs already scanned
with their findings; a run scans only blobs that the ledger lacks for the
current rule version and joins the findings back to every row holding the blob.
Copies and old versions of a file therefore cost one hash each, not one scan.

The ledger is two Parquet tables below a folder: ``scanned`` (blob, rules) and
``findings`` (blob, rules, kind, start, end). Findings are written before the
blobs are marked as scanned, so a run that dies in between only scans again,
and repeated findings are removed on reading.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.operators import filesystem
from ridelake.session import new_work_dir
from ridelake.sources.tables import read_table

RULES = "3"      # raise when a pattern below changes: every blob is then scanned again

# A private key runs from its BEGIN to its END line. If that is missing, the lines of
# base64 count that follow, also behind header fields, quotes or written-out line breaks.
_BETWEEN = r"""(?:[\s"'`+>#,;|*]|\\[nrt])"""
_KEY_LABEL = "[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
PRIVATE_KEY = (
    f"-----BEGIN {_KEY_LABEL}(?:"
    f"[^-]*+(?:-(?!----)[^-]*+)*+-----END {_KEY_LABEL}"
    rf"|(?:{_BETWEEN}*+[A-Za-z-]++:\x20[^\n\\]*+)*+(?:{_BETWEEN}*+[A-Za-z0-9+/=]{{16,}}+)++"
    rf"(?:{_BETWEEN}++[A-Za-z0-9+/=]++(?=[\x20\t\r\x22']*+(?:\n|\\n|$)))?+)?+")

# kind: pattern, least length, and the group whose length counts (0: the whole match).
BASE_KINDS = {
    "assign": ("(?i)(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 12, 2),
    "access": ("AKIA[A-Z0-9]+", 18, 0),
    "hex": ("[0-9a-f]{16,}", 16, 0),
}
EXTRA_KINDS = {
    "pem": (PRIVATE_KEY, 1, 0),
    "jwt": (r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 1, 0),
    "forge": ("gh[opsur]_[A-Za-z0-9]{36,}", 1, 0),
    "chat": ("xox[abprs]-[A-Za-z0-9-]{10,}", 1, 0),
}
KINDS = {**BASE_KINDS, **EXTRA_KINDS}

FINDING = T.StructType([
    T.StructField("blob", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])


def _matches(text: Column, kind: str) -> Column:
    """Array of (gap before the match, match length, whether it is long enough)."""
    pattern, least, group = KINDS[kind]
    gaps = F.split(text, pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    found = F.zip_with(F.transform(gaps, F.length), F.zip_with(
        whole, counted, lambda m, c: F.struct(F.length(m).alias("size"), (F.length(c) >= least).alias("long"))),
        lambda gap, m: F.struct(F.lit(kind).alias("kind"), gap.alias("gap"),
                                m["size"].alias("size"), m["long"].alias("long")))
    found = F.filter(found, lambda m: m["size"].isNotNull())
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(
        "array<struct<kind:string,gap:int,size:int,long:boolean>>"))


def scan_texts(blobs: DataFrame) -> DataFrame:
    """Findings (blob, kind, start, end; code points, end exclusive) of (blob, text) rows.

    Matches are leftmost and do not overlap within a kind. Their positions are
    running sums of the gaps and match lengths before them. Repeated rows count once.
    """
    # Exploding a named column would add a test that it is not empty, moved below the
    # join that gives the texts: every text would be searched twice.
    hits = (blobs.select("blob", F.explode_outer(F.array(*[_matches(F.col("text"), k) for k in KINDS])).alias("hits"))
            .select("blob", F.posexplode("hits").alias("at", "hit"))
            .select("blob", "at", "hit.*").dropDuplicates(["blob", "kind", "at"]))
    before = Window.partitionBy("blob", "kind").orderBy("at")
    end = F.sum((F.col("gap") + F.col("size")).cast("bigint")).over(before)
    return (hits.withColumn("end", end).where("long")
            .select("blob", "kind", (F.col("end") - F.col("size")).alias("start"), "end"))


class SecretLedger:
    """The blobs scanned so far and what was found in them, below one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        schema = T.StructType([*schema.fields, T.StructField("rules", T.StringType())])
        runs = filesystem.glob(self.spark, f"{self.folder}/{name}/*")
        if not runs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*runs)

    def scanned(self, rules: str = RULES) -> DataFrame:
        return self._read("scanned", T.StructType([FINDING["blob"]])).where(F.col("rules") == rules).select("blob")

    def findings(self, rules: str = RULES) -> DataFrame:
        return self._read("findings", FINDING).where(F.col("rules") == rules).drop("rules").distinct()

    def scan(self, versions: DataFrame, rules: str = RULES) -> DataFrame:
        """Scan the blobs of ``versions`` (key, blob, text) that the ledger lacks.

        ``key`` tells rows with different texts apart. Returns the scanned blobs.
        """
        unseen = (versions.groupBy("blob").agg(F.min("key").alias("key"))
                  .join(self.scanned(rules), "blob", "left_anti"))
        texts = (versions.select("key", "text").join(unseen, "key")
                 .where(F.sha2("text", 256) == F.col("blob")))
        run = uuid.uuid4().hex
        mark = F.lit(rules).alias("rules")
        scan_texts(texts).select("*", mark).write.parquet(f"{self.folder}/findings/{run}")
        unseen.select("blob", mark).write.parquet(f"{self.folder}/scanned/{run}")
        return self.spark.read.parquet(f"{self.folder}/scanned/{run}").select("blob")


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, ledger: SecretLedger) -> DataFrame:
    """Secrets of every row of ``docs`` (doc_id, text, any other columns).

    Returns doc_id, ``blob``, ``secrets`` (array of start, rank, end, kind by
    start, then kind as listed above, and ``covered``, the end of the text that
    earlier secrets reach), and ``n_<kind>`` for the base kinds. A NULL
    text counts as empty and has no secrets; repeated rows each give a row; rows
    without doc_id are scanned like the others.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # The key is unique per id and text, so rows that repeat an id stay apart.
    versions = (docs.select("doc_id", text.alias("text"))
                .withColumn("blob", F.sha2("text", 256))
                .withColumn("key", F.coalesce(F.col("doc_id").cast("string"), F.col("blob"))))
    ledger.scan(versions.select("key", "blob", "text"))
    rank = F.array_position(F.lit(list(KINDS)), F.col("kind")).cast("int")
    before = Window.partitionBy("blob").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("end").over(before), F.lit(0)).cast("bigint")
    per_blob = ledger.findings().withColumn("rank", rank).withColumn("covered", covered).groupBy("blob").agg(
        F.sort_array(F.collect_list(F.struct("start", "rank", "end", "kind", "covered"))).alias("secrets"))
    none = F.array().cast(per_blob.schema["secrets"].dataType)
    found = versions.select("doc_id", "blob").join(per_blob, "blob", "left").select(
        "doc_id", "blob", F.coalesce("secrets", none).alias("secrets"))
    return found.select("*", *[_count(k).alias(f"n_{k}") for k in BASE_KINDS])


def mask_secrets(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """The text with every found span replaced by the mask; overlapping spans become one."""
    guard = F.encode(F.lit("|"), "UTF-32")      # a byte order mark at the front would be dropped

    def masked(wide: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            part = F.substr(wide, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int"))
            return F.substr(F.decode(F.concat(guard, part), "UTF-32"), F.lit(2))

        apart = F.filter(secrets, lambda s: s["start"] >= s["covered"])
        gaps = F.transform(apart, lambda s: between(s["covered"], s["start"]))
        last = between(F.array_max(F.transform(secrets, lambda s: s["end"])), (F.length(wide) / 4).cast("bigint"))
        return F.array_join(F.concat(gaps, F.array(last)), mask)

    # With four bytes per code point, a part is found without reading what lies before it.
    # As the only item of an array, the converted text is made once and not for every secret.
    return F.when(F.size(secrets) == 0, text).otherwise(F.transform(F.array(F.encode(text, "UTF-32")), masked)[0])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secret spans of every stored document, found through a fresh ledger."""
    found = find_secrets(read_table(spark, folder, "documents"),
                         SecretLedger(spark, new_work_dir(spark, "secret-ledger")))
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[f"n_{k}" for k in BASE_KINDS],
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
