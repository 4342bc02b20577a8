"""Lazily built layers over one staging table.

Reports read the fact, the dimension or silver rides; ``RideLayers`` builds
each layer once per run from the same staging DataFrame, so several reports
in one plan share subtrees (and Spark reuses their shuffle exchanges).
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ridelake.plans import models
from ridelake.sources.tables import staging as read_staging


class RideLayers:
    def __init__(self, staging: DataFrame, run_time: datetime | None = None, **built: DataFrame):
        """``built`` supplies layers already at hand (a persisted silver, a stored fact)."""
        self.staging = staging
        self.run_time = run_time
        unknown = set(built) - {"base", "silver", "fact", "location_dim", "daily"}
        if unknown:
            raise ValueError(f"unknown layers: {sorted(unknown)}")
        self.__dict__.update(built)

    @cached_property
    def base(self) -> DataFrame:
        return models.base_rides(self.staging, self.run_time)

    @cached_property
    def silver(self) -> DataFrame:
        return models.silver_rides(self.base, self.run_time)

    @cached_property
    def fact(self) -> DataFrame:
        return models.ride_fact(self.silver, self.run_time)

    @cached_property
    def location_dim(self) -> DataFrame:
        return models.location_dim(self.silver, self.run_time)

    @cached_property
    def daily(self) -> DataFrame:
        return models.daily_metrics(self.fact, self.run_time)


def layers_from_folder(spark: SparkSession, data_dir: str, run_time: datetime | None = None) -> RideLayers:
    """Layers over the ``staging_rides`` table stored in ``data_dir``."""
    return RideLayers(read_staging(spark, data_dir), run_time)
