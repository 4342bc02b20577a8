"""The raw JSON Lines lake as two DataFrames: a listing and its lines.

A lake is an object store prefix ``raw/ingestion_date=YYYY-MM-DD/<stamp>.<suffix>``.
Jobs see it as

* ``objects``: object_key, size_bytes, last_modified - one row per object;
* ``lines``:   object_key, line_no (1-based), line_text - one row per line;
* ``records``: object_key, line_text - the same lines without their numbers.

``lake_from_tables`` reads them from stored listings; ``lake_from_files`` builds
them from real files. Numbering lines needs each file whole in one task, so
``lines`` is for reports on single lines. Loads use ``records``, for which large
files are read in splits and files ruled out by a filter on the key are not opened.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import filesystem
from ridelake.sources.listing import list_files
from ridelake.sources.tables import read_table

RAW_PREFIX = "raw/"
LOADABLE_SUFFIX = ".jsonl"


@dataclass(frozen=True)
class Lake:
    objects: DataFrame
    lines: DataFrame
    splits: DataFrame | None = None     # lines without numbers, where they can be read faster

    @property
    def records(self) -> DataFrame:
        return self.lines.select("object_key", "line_text") if self.splits is None else self.splits

    def part(self, objects: DataFrame) -> Lake:
        """Only the given objects and their lines."""
        keys = objects.select("object_key")
        lines, records = (df.join(keys, "object_key", "left_semi") for df in (self.lines, self.records))
        return Lake(objects, lines, records)


def lake_from_tables(spark: SparkSession, folder: str) -> Lake:
    """The lake described by the stored ``lake_objects`` and ``lake_lines`` tables."""
    return Lake(read_table(spark, folder, "lake_objects"), read_table(spark, folder, "lake_lines"))


def _relative_key(path: Column, root_uri: str) -> Column:
    return F.regexp_replace(path, "^" + _quote(root_uri) + "/?", "")


def _plain_path(uri: Column) -> Column:
    """File metadata escapes special characters in paths; the listing does not."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def lake_exists(spark: SparkSession, root: str) -> bool:
    """True when the lake root exists (a missing lake is treated as empty)."""
    return filesystem.exists(spark, root)


def lake_from_files(spark: SparkSession, root: str, prefix: str = RAW_PREFIX) -> Lake:
    """Listing and lines of every object below ``<root>/<prefix>``; a missing lake is empty.

    Keys are bucket-relative (``raw/ingestion_date=.../x.jsonl``). Lines are
    split on universal line breaks; a final line break does not add a line.
    Empty objects are listed too: a lake that holds only those has data to load,
    and its load fails for want of records. Every job that uses ``objects`` lists anew.
    """
    base = f"{root.rstrip('/')}/{prefix.rstrip('/')}"
    if not lake_exists(spark, base):
        return Lake(spark.createDataFrame([], "object_key string, size_bytes long, last_modified timestamp"),
                    spark.createDataFrame([], "object_key string, line_no int, line_text string"))
    root_uri = filesystem.qualified(spark, root)
    objects = list_files(spark, root, prefix.rstrip("/")).withColumnRenamed("path", "object_key")
    whole = (spark.read.option("recursiveFileLookup", "true")
             .text(base, wholetext=True)
             .select(_relative_key(_plain_path(F.col("_metadata.file_path")), root_uri).alias("object_key"),
                     F.regexp_replace(F.col("value"), r"(\r\n|\n|\r)$", "").alias("content")))
    lines = (whole.where(F.length("content") > 0)
             .select("object_key", F.posexplode(F.split("content", r"\r\n|\n|\r")))
             .select("object_key", (F.col("pos") + 1).cast("int").alias("line_no"),
                     F.col("col").alias("line_text")))
    records = (spark.read.option("recursiveFileLookup", "true").text(base)
               .select(_relative_key(_plain_path(F.col("_metadata.file_path")), root_uri).alias("object_key"),
                       F.col("value").alias("line_text")))
    return Lake(objects, lines, records)


def ingestion_date_of(key: Column) -> Column:
    """The date in a key's ``ingestion_date=YYYY-MM-DD`` folder, NULL when absent."""
    text = F.regexp_extract(key, r"ingestion_date=(\d{4}-\d{2}-\d{2})", 1)
    return F.when(text != "", text.try_cast("date"))


def is_loadable(key: Column, suffix: str = LOADABLE_SUFFIX) -> Column:
    """Only keys ending exactly in the loadable suffix are read by a load."""
    return key.endswith(suffix)
