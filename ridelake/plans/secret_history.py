"""What each version of the secret rules finds in every arrival of the same files.

Findings are stored as a ledger (rule version, arrival, path, secret), from which
rule versions are compared. Texts are read once for all rule versions, and a text
that comes unchanged in several arrivals is searched once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.publish import publish_table

# A candidate is a longest run of these characters.
CANDIDATE = "[A-Za-z0-9_-]+"
ACCESS_KEY = "^AKIA[A-Z0-9]{16}$"
TOKEN = "^ghp_[A-Za-z0-9]{36}$"
PLACEHOLDER = "EXAMPLE"


def rule_versions(candidate: Column) -> list[Column]:
    """For each rule version, from 1 on, whether it takes a candidate for a secret."""
    first = candidate.rlike(ACCESS_KEY)
    second = first | candidate.rlike(TOKEN)
    return [first, second, second & ~candidate.contains(PLACEHOLDER)]


def secret_findings(files: DataFrame) -> DataFrame:
    """(rule_version, version, path, secret) of all rule versions over files (path, version, text)."""
    blobs = files.where(F.col("text").isNotNull()).select("path", "version", F.sha2("text", 256).alias("blob"), "text")
    texts = blobs.groupBy("blob").agg(F.first("text").alias("text"))
    runs = F.array_distinct(F.filter(F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)),
                                     lambda c: c.startswith("AKIA") | c.startswith("ghp_")))
    found = texts.select("blob", F.explode(runs).alias("secret"))
    rules = F.array(*[F.when(taken, n) for n, taken in enumerate(rule_versions(F.col("secret")), 1)])
    found = found.select("blob", "secret", F.explode(F.array_compact(rules)).alias("rule_version"))
    return blobs.drop("text").join(found, "blob").select("rule_version", "version", "path", "secret").distinct()


def ledger_history(files: DataFrame, root: str) -> DataFrame:
    """Per rule version and arrival: files with findings, distinct secrets, new, added and dropped ones.

    New secrets are in no earlier arrival. Added and dropped ones are what the rule
    version finds in this arrival beyond, or unlike, the one before it; the first has
    nothing to drop. The ledger is stored below ``root`` as ``secret_findings``.
    """
    ledger = publish_table(secret_findings(files), root, "secret_findings")
    paths = ledger.select("rule_version", "version", "path").distinct().groupBy("rule_version", "version").agg(
        F.count(F.lit(1)).alias("files"))
    rules = range(1, len(rule_versions(F.lit(""))) + 1)
    # One row per secret and arrival, with the rule versions that find it there.
    held = ledger.groupBy("version", "secret").agg(F.collect_set("rule_version").alias("by"))
    first = ledger.groupBy("rule_version", "secret").agg(F.min("version").alias("version"))
    new = first.groupBy("rule_version", "version").agg(F.count(F.lit(1)).alias("new_secrets"))

    def by(n: int) -> Column:
        return F.array_contains("by", n)

    counted = held.groupBy("version").agg(F.array(*[F.struct(
        F.lit(n).alias("rule_version"), F.count_if(by(n)).alias("secrets"), F.count_if(by(n) & ~by(n - 1)).alias("added"),
        F.count_if(~by(n) & by(n - 1)).alias("dropped")) for n in rules]).alias("counts")).select("version", F.inline("counts"))
    every = files.select("version").distinct().select(F.explode(F.lit(list(rules))).alias("rule_version"), "version")
    key = ["rule_version", "version"]
    joined = every.join(paths, key, "left").join(counted, key, "left").join(new, key, "left")
    return joined.select(*key, *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                 for c in ("files", "secrets", "new_secrets", "added", "dropped")])
