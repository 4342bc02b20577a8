"""Vectors as whole numbers, so that sums and distances are exact in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 28        # squared distances between larger components may not fit in 64 bits


def whole_vectors(rows: DataFrame, scale: int, columns: list[str]) -> DataFrame:
    """The given columns and ``point``: the embedding times ``scale``, each component rounded down.

    Rows whose embedding is NULL, empty or holds a NULL, NaN or infinite component
    are left out. A component of ``LARGEST`` or more after scaling fails the job.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fits = F.forall(vector, lambda x: F.abs(x * scale) < LARGEST)
    point = F.transform(vector, lambda x: F.floor(x * scale))
    return rows.where((F.size("embedding") > 0) & F.coalesce(finite, F.lit(False))).select(
        *columns, F.when(fits, point).otherwise(F.raise_error(F.lit("a vector component is too large"))).alias("point"))
