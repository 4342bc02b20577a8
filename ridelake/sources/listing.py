"""Listing files in Spark's tasks, empty ones included.

Spark's own file sources leave out files of zero bytes and list on the driver.
Here each task lists folders. The first two levels are dealt out to all tasks, so
that a lake of many dates, or one date of many batches, is not left to a single one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from urllib.parse import quote, urlencode

import pyarrow as pa
from pyarrow import compute as pc
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import filesystem

LEVELS_DEALT_OUT = 2
COLUMNS = "path string, size_bytes long, last_modified timestamp, is_folder boolean"
SCHEMA = pa.schema([("path", pa.string()), ("size_bytes", pa.int64()),
                    ("last_modified", pa.timestamp("us", "UTC")), ("is_folder", pa.bool_())])
# Files and folders that Spark's readers pass over as well: unfinished or internal ones.
HIDDEN = re.compile(r"\.|_[^=]*$")


def _arrow_uri(spark: SparkSession, root: str) -> str:
    """The root as Arrow names it; an S3 endpoint set for Spark holds here too, credentials come from the environment."""
    uri = quote(filesystem.qualified(spark, root), safe=":/@")
    if not uri.startswith("s3a://"):
        return uri
    endpoint = spark.sparkContext._jsc.hadoopConfiguration().get("fs.s3a.endpoint")
    if not endpoint:
        return "s3" + uri[3:]
    scheme, _, host = endpoint.rpartition("://")
    return f"s3{uri[3:]}?{urlencode({'endpoint_override': host, 'scheme': scheme or 'https'})}"


def _open_folders(uri: str, whole: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace each folder by what it holds, with ``whole`` down to the last file; files pass unchanged."""

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = arrow_fs.FileSystem.from_uri(uri)
        root = root.rstrip("/") + "/"
        for batch in batches:
            folder = batch.column("is_folder")
            yield batch.filter(pc.invert(folder)).cast(SCHEMA)
            waiting = batch.filter(folder).column("path").to_pylist()
            while waiting:
                held = files.get_file_info(arrow_fs.FileSelector(root + waiting.pop(), allow_not_found=True))
                rows = [(info.path.removeprefix(root), info.size, info.mtime, info.type == arrow_fs.FileType.Directory)
                        for info in held if not HIDDEN.match(info.base_name)]
                if whole:
                    waiting += [row[0] for row in rows if row[3]]
                    rows = [row for row in rows if not row[3]]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), SCHEMA)], schema=SCHEMA)

    return opened


def list_files(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Every file below ``<root>/<folder>``: path (from the root on), size_bytes and last_modified.

    Names that start with a dot or an underscore are left out, with all below them.
    A missing folder holds no files.
    """
    uri = _arrow_uri(spark, root)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = spark.range(1, numPartitions=1).select(
        F.lit(folder).alias("path"), F.lit(None).cast("long").alias("size_bytes"),
        F.lit(None).cast("timestamp").alias("last_modified"), F.lit(True).alias("is_folder"))
    for _ in range(LEVELS_DEALT_OUT):
        found = found.mapInArrow(_open_folders(uri, whole=False), COLUMNS).repartition(tasks, "path")
    return found.mapInArrow(_open_folders(uri, whole=True), COLUMNS).drop("is_folder")
