"""Copying a table into a relational database and reading it back.

The target table keeps its definition: it is emptied (``truncate``) and all
rows are inserted in batches of 500 rows per statement, from every partition
in parallel. Needs the database's JDBC driver on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INSERT_BATCH_ROWS = 500


def replace_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                  batch_rows: int = INSERT_BATCH_ROWS) -> None:
    """Empty ``table`` and insert every row of ``df``, ``batch_rows`` rows per statement."""
    (df.write.format("jdbc").mode("overwrite")
     .option("url", url).option("dbtable", table)
     .option("truncate", "true").option("batchsize", str(batch_rows))
     .options(**(properties or {})).save())


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
               partition_column: str | None = None, bounds: tuple[int, int] | None = None,
               partitions: int | None = None) -> DataFrame:
    """Read a relational table; a numeric partition column splits the read across tasks."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column and bounds and partitions:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(bounds[0])).option("upperBound", str(bounds[1]))
                  .option("numPartitions", str(partitions)))
    return reader.options(**(properties or {})).load()


def round_trip(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Replace the target's rows with ``df`` and return the target read back."""
    replace_table(df, url, table, properties)
    return read_table(df.sparkSession, url, table, properties)
