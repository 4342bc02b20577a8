"""Driver-side file metadata operations through the Hadoop FileSystem API.

Only listings, renames and deletes of files a job wrote itself run here; data
never passes through the driver. Paths may be on any Hadoop file system
(local, HDFS, object stores with their connector).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """The path with the scheme and host of its file system, by default the one Spark is configured with."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern (files and folders), empty when none."""
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    return [str(s.getPath().toString()) for s in found] if found is not None else []


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Files directly or recursively below ``folder`` whose name ends with ``suffix``."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        path = str(it.next().getPath().toString())
        if path.endswith(suffix):
            out.append(path)
    return out


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst``, creating the parent folder; fails when it cannot."""
    jvm = spark.sparkContext._jvm
    fs, s = _fs(spark, src)
    d = jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def delete(spark: SparkSession, path: str) -> None:
    """Delete a path this job created (recursively)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
