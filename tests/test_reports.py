"""Reports, audits and lake and topic queries against reference SQL run by DuckDB."""

from __future__ import annotations

from collections import Counter

import pytest

from ridelake.plans import report_jobs, report_sql
from ridelake.plans.layers import layers_from_folder
from tests.conftest import assert_same_rows, duck
from tests.expected_rides import ride_id

CASES = [
    ("monthly_metrics", report_sql.MONTHLY_METRICS_SQL),
    ("pickup_grid_heatmap", report_sql.PICKUP_GRID_HEATMAP_SQL),
    ("distance_band_profile", report_sql.DISTANCE_BAND_PROFILE_SQL),
    ("hourly_demand", report_sql.HOURLY_DEMAND_SQL),
    ("weekday_hour_profile", report_sql.WEEKDAY_HOUR_PROFILE_SQL),
    ("borough_daily_metrics", report_sql.BOROUGH_DAILY_METRICS_SQL),
    ("zone_pair_flows", report_sql.ZONE_PAIR_FLOWS_SQL),
    ("top_pickup_locations", report_sql.TOP_PICKUP_LOCATIONS_SQL),
    ("rolling_seven_day_rides", report_sql.ROLLING_SEVEN_DAY_RIDES_SQL),
    ("passenger_mix_daily", report_sql.PASSENGER_MIX_DAILY_SQL),
    ("business_window_filter", report_sql.BUSINESS_WINDOW_FILTER_SQL),
    ("distance_speed", report_sql.DISTANCE_SPEED_SQL),
    ("check_ride_id_unique", report_sql.CHECK_RIDE_ID_UNIQUE_SQL),
    ("check_ride_id_not_null", report_sql.CHECK_RIDE_ID_NOT_NULL_SQL),
    ("check_coordinate_range", report_sql.CHECK_COORDINATE_RANGE_SQL),
    ("check_fact_dim_relationship", report_sql.CHECK_FACT_DIM_RELATIONSHIP_SQL),
    ("invalid_value_audit", report_sql.INVALID_VALUE_AUDIT_SQL),
    ("rejected_rides", report_sql.REJECTED_RIDES_SQL),
    ("duplicate_load_report", report_sql.DUPLICATE_LOAD_REPORT_SQL),
    ("layer_counts", report_sql.LAYER_COUNTS_SQL),
    ("load_audit", report_sql.LOAD_AUDIT_SQL),
    ("staging_column_profile", report_sql.STAGING_COLUMN_PROFILE_SQL),
    ("pickup_time_format_audit", report_sql.PICKUP_TIME_FORMAT_AUDIT_SQL),
    ("location_zone_summary", report_sql.LOCATION_ZONE_SUMMARY_SQL),
    ("non_empty_gate", report_sql.NON_EMPTY_GATE_SQL),
    ("input_gate", report_sql.INPUT_GATE_SQL),
    ("lake_inventory", report_sql.LAKE_INVENTORY_SQL),
    ("lake_size_reconciliation", report_sql.LAKE_SIZE_RECONCILIATION_SQL),
    ("lake_partition_summary", report_sql.LAKE_PARTITION_SUMMARY_SQL),
    ("message_redeliveries", report_sql.MESSAGE_REDELIVERIES_SQL),
    ("late_message_report", report_sql.LATE_MESSAGE_REPORT_SQL),
    ("zone_dwell_profile", report_sql.ZONE_DWELL_PROFILE_SQL),
    ("double_counted_rides", report_sql.DOUBLE_COUNTED_RIDES_SQL),
    ("late_object_report", report_sql.LATE_OBJECT_REPORT_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def stored(request, spark, data_root, tmp_path_factory):
    """A folder of stored tables and one of the models built from them (checked in test_models)."""
    folder, models = f"{data_root}/{request.param}", str(tmp_path_factory.mktemp("models"))
    layers = layers_from_folder(spark, folder)
    for name, rows in (("base", layers.base), ("silver", layers.silver), ("fact", layers.fact), ("dim", layers.location_dim)):
        rows.write.parquet(f"{models}/{name}.parquet")
    return folder, models


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference(spark, stored, name, sql):
    folder, models = stored
    assert_same_rows(getattr(report_jobs, name)(spark, folder), duck(sql, folder, models))


def test_every_ride_is_traced_to_its_objects(spark, stored):
    folder, models = stored
    fact = set(spark.read.parquet(f"{models}/fact.parquet").toPandas()["ride_id"])
    loads = Counter()
    for row in spark.read.parquet(f"{folder}/staging_rides.parquet").collect():
        if (key := ride_id(row)) in fact:
            loads[key, row.source_file] += 1
    got = report_jobs.trace_to_source(spark, folder).collect()
    assert {(r.ride_id, r.source_file): r.loads for r in got} == loads
