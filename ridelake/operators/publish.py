"""Publishing layers: views for lazy layers, versioned stored tables for marts.

A plain Parquet overwrite deletes the old files before the new ones are
complete, so a failed run would leave a table half written. Each publication
therefore writes a new version folder and only then repoints the session view
to it; readers see either the old or the new table, never a mix.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import filesystem


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a lazy layer by name; nothing is stored."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None,
                  max_records_per_file: int | None = None, lookup_by: str | None = None) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` below ``root`` and repoint its view.

    Searches for single values of the column ``lookup_by`` skip file blocks without them.
    Returns the stored table read back, so later steps read the files rather
    than recompute the plan.
    """
    spark = df.sparkSession
    stamp = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")
    path = f"{root.rstrip('/')}/{name}/v-{stamp}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    if lookup_by:
        # The writer picks the smallest filter that fits a block's values, up to 8 MB for some millions of them.
        writer = (writer.option(f"parquet.bloom.filter.enabled#{lookup_by}", "true")
                  .option(f"parquet.bloom.filter.adaptive.enabled#{lookup_by}", "true")
                  .option("parquet.bloom.filter.max.bytes", str(8 * 1024 * 1024)))
    writer.parquet(path)
    stored = spark.read.schema(df.schema).parquet(path).select(*df.columns)
    stored.createOrReplaceTempView(name)
    return stored


def superseded_versions(spark: SparkSession, root: str, name: str, keep: int = 2) -> list[str]:
    """Folders of all complete versions of a table but the newest ``keep``, oldest first.

    Every publication adds a version. Nothing is removed here: whoever runs the
    warehouse deletes these folders once no reader uses them.
    """
    if keep < 1:
        raise ValueError("the newest version must stay")
    done = sorted(filesystem.glob(spark, f"{root.rstrip('/')}/{name}/v-*/_SUCCESS"))
    return [path.rsplit("/", 1)[0] for path in done[:-keep]]


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The newest complete stored version of table ``name`` below ``root``, from any session.

    Versions sort by their UTC stamp; only folders with a success marker count.
    """
    done = filesystem.glob(spark, f"{root.rstrip('/')}/{name}/v-*/_SUCCESS")
    if not done:
        return None
    latest = max(done).rsplit("/", 1)[0]
    return spark.read.parquet(latest)
