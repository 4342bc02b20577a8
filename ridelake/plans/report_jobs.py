"""Jobs of the reports, audits and lake and topic queries over stored tables.

Each takes ``(spark, data_dir)``, where ``data_dir`` holds the stored tables
(``staging_rides``, ``lake_objects``, ``lake_lines``, ``ride_messages``,
``trip_source``) as Parquet, and returns the result DataFrame. Jobs that
quarantine or publish rows write them below the checkpoint root first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators.publish import publish_table
from ridelake.operators.quality import CheckFailed
from ridelake.plans import (audits, compaction, demand_forecast, estimates, fare_model, lake_reports, loading, mart_export,
                            next_pickups, reports, ride_lookup, ride_release, schedule, secret_history,
                            topic_reports, unusual_days as day_reports)
from ridelake.plans.layers import layers_from_folder
from ridelake.session import new_work_dir
from ridelake.sources.lake import lake_from_tables
from ridelake.sources.tables import read_table, staging
from ridelake.sources.topic import read_topic_table


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers_from_folder(spark, data_dir).fact


# Reports over the ride fact.

def monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_metrics(_fact(spark, data_dir))


def pickup_grid_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.pickup_grid_heatmap(_fact(spark, data_dir))


def distance_band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distance_band_profile(_fact(spark, data_dir))


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_demand(_fact(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekday_hour_profile(_fact(spark, data_dir))


def borough_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.borough_daily_metrics(_fact(spark, data_dir))


def zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.zone_pair_flows(_fact(spark, data_dir))


def top_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_pickup_locations(_fact(spark, data_dir))


def rolling_seven_day_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rolling_seven_day_rides(_fact(spark, data_dir))


def passenger_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.passenger_mix_daily(_fact(spark, data_dir))


def business_window_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.business_window(_fact(spark, data_dir))


def distance_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distance_speed(_fact(spark, data_dir))


def approx_hot_pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.hot_pickup_points(_fact(spark, data_dir))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.fare_quantiles(_fact(spark, data_dir))


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.distinct_locations(_fact(spark, data_dir))


def approx_daily_distinct_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.daily_distinct_rides(staging(spark, data_dir))


# Data tests and audits.

def check_ride_id_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.ride_id_duplicates(layers_from_folder(spark, data_dir))


def check_ride_id_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.ride_id_nulls(layers_from_folder(spark, data_dir))


def check_coordinate_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.coordinate_range(_fact(spark, data_dir))


def check_fact_dim_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = layers_from_folder(spark, data_dir)
    return audits.fact_dim_orphans(layers.fact, layers.location_dim)


def invalid_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.invalid_values(layers_from_folder(spark, data_dir).silver)


def trace_to_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.trace_to_source(staging(spark, data_dir))


def rejected_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base rides that silver drops, written to a quarantine table and returned."""
    rejected = audits.rejected_rides(layers_from_folder(spark, data_dir).base)
    return publish_table(rejected, new_work_dir(spark, "quarantine"), "rejected_rides")


def duplicate_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_loads(staging(spark, data_dir))


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.layer_counts(layers_from_folder(spark, data_dir))


def stored_layer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the marts, then compare what is stored with what staging calls for."""
    root, staged = new_work_dir(spark, "layer-check"), staging(spark, data_dir)
    loading.build_marts(staged, root)
    return audits.stored_layer_check(staged, root)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.load_audit(staging(spark, data_dir))


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.staging_column_profile(staging(spark, data_dir))


def pickup_time_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.pickup_time_formats(staging(spark, data_dir))


def location_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.location_zone_summary(layers_from_folder(spark, data_dir).silver)


def non_empty_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gate's report; raises before any model is built when staging is empty."""
    report = audits.non_empty_gate(staging(spark, data_dir))
    if report.first()["decision"] == "fail":
        raise CheckFailed("staging holds no rows; no model is built")
    return report


# The raw lake.

def input_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake_reports.input_gate(lake_from_tables(spark, data_dir).objects)


def lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake_reports.lake_inventory(lake_from_tables(spark, data_dir).objects)


def lake_size_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake_reports.lake_size_reconciliation(lake_from_tables(spark, data_dir))


def lake_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake_reports.lake_partition_summary(lake_from_tables(spark, data_dir))


def lake_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad lake lines, written to a quarantine table and returned."""
    bad = lake_reports.lake_bad_lines(lake_from_tables(spark, data_dir).lines)
    return publish_table(bad, new_work_dir(spark, "quarantine"), "lake_bad_lines")


def refresh_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole lake into a new staging version and return it."""
    result = loading.refresh_staging(lake_from_tables(spark, data_dir), new_work_dir(spark, "staging"))
    if result.decision == "skip":
        return spark.createDataFrame([], loading.staging_rows(lake_from_tables(spark, data_dir)).schema)
    return result.staging


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake to checked marts; returns the ride-id check report."""
    return loading.full_refresh(lake_from_tables(spark, data_dir), new_work_dir(spark, "refresh")).checks


# The ride topic.

def parse_ride_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_reports.parse_ride_messages(read_topic_table(spark, data_dir))


def message_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_reports.message_redeliveries(read_topic_table(spark, data_dir))


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_reports.late_messages(read_topic_table(spark, data_dir))


def topic_lake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_reports.topic_lake_reconciliation(read_topic_table(spark, data_dir),
                                                   lake_from_tables(spark, data_dir))


def source_lake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_reports.source_lake_reconciliation(read_table(spark, data_dir, "trip_source"),
                                                    lake_from_tables(spark, data_dir))


# Incremental maintenance.

def _incremental(spark: SparkSession, data_dir: str):
    from ridelake.plans.incremental import IncrementalMarts, lake_batch, weekly_batches
    lake = lake_from_tables(spark, data_dir)
    marts = IncrementalMarts(spark, new_work_dir(spark, "incremental"))
    for name in weekly_batches(lake):
        marts.merge_batch(lake_batch(lake, name), name)
    return marts


def incremental_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the lake into the stored fact week by week; return the fact."""
    return _incremental(spark, data_dir).fact()


def incremental_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh daily metrics week by week, rewriting only touched dates; return them."""
    return _incremental(spark, data_dir).daily()


def fare_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides with a fare per km outside their borough's quartile fences."""
    return reports.fare_outlier_report(_fact(spark, data_dir))


def zone_dwell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.zone_dwell_profile(_fact(spark, data_dir))


def double_counted_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.double_counted_rides(_fact(spark, data_dir))


def late_object_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake_reports.late_objects(lake_from_tables(spark, data_dir))


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the lake into few files per arrival date; return its lines."""
    return compaction.compact_lake(lake_from_tables(spark, data_dir), new_work_dir(spark, "compact-lake"))


def ordered_mart_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the marts as sorted files; return each row's position."""
    return mart_export.export_marts(layers_from_folder(spark, data_dir), new_work_dir(spark, "export"))


def lake_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of the lake's records with their JSON types and dates."""
    return lake_reports.schema_drift(lake_from_tables(spark, data_dir).lines)


def fare_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn fares from earlier rides and store the model; return later rides with their quoted fares."""
    root = new_work_dir(spark, "fare-model")
    return fare_model.backtest(publish_table(_fact(spark, data_dir), root, "fct_rides"), root).predictions


def scheduled_refresh_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the marts weekly while the lake grows; return how every run ended."""
    return schedule.run_schedule(lake_from_tables(spark, data_dir), new_work_dir(spark, "schedule"))


def refresh_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the marts weekly while the lake grows; return the trips each refresh changed."""
    return schedule.refresh_differences(lake_from_tables(spark, data_dir), new_work_dir(spark, "differences"))


def next_pickup_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next pickup near each ride's dropoff."""
    root = new_work_dir(spark, "next-pickups")
    return next_pickups.next_pickups(publish_table(_fact(spark, data_dir), root, "fct_rides"), root)


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return day_reports.unusual_days(_fact(spark, data_dir))


def highest_fare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store where every ride came from, then look up the rides with the highest fares."""
    trace = ride_lookup.publish_trace(staging(spark, data_dir), new_work_dir(spark, "trace"))
    return ride_lookup.highest_fare_sources(_fact(spark, data_dir), trace)


def anonymous_ride_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides for outsiders, each sharing its time and places with at least nine others."""
    root = new_work_dir(spark, "release")
    return ride_release.release_rides(publish_table(_fact(spark, data_dir), root, "fct_rides"), root).rides


def borough_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn demand from earlier rides and store the model; return forecasts beside the rides of later days."""
    return demand_forecast.forecast_demand(_fact(spark, data_dir), new_work_dir(spark, "demand")).forecasts


def ledger_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each version of the secret rules finds in every arrival of the stored files."""
    return secret_history.ledger_history(read_table(spark, data_dir, "file_versions"), new_work_dir(spark, "secret-history"))
