"""Reference SQL (DuckDB) for the reports, audits and lake and topic queries.

Written directly from each report's definition - dimension lookups as joins,
distinct counts as ``count(DISTINCT ...)`` - over the stored tables and the
models ``base``, ``silver``, ``fact`` and ``dim`` under these names. The tests
compare the Spark jobs with these.
"""

from __future__ import annotations

from ridelake.functions.geo import CITY_LATITUDE, CITY_LONGITUDE
from ridelake.schemas import STAGING_COLUMNS


def ft(x: str) -> str:
    """A double as text, to compare NaN with NaN."""
    return f"CAST({x} AS VARCHAR)"


def r2(x: str) -> str:
    """Two places, ties away from zero, of the 15 digits a double holds."""
    return f"CAST(round(TRY_CAST(printf('%.14e', {x}) AS DECIMAL(38,18)), 2) AS DECIMAL(18,2))"


_FARE = "nullif(fare_amount, 'NaN'::DOUBLE)"

_NAN = "lower(CAST({x} AS VARCHAR)) IN ('nan', '-nan')"


def _is_nan(x: str) -> str:
    return _NAN.format(x=x)


MONTHLY_METRICS_SQL = f"""SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS pickup_month, borough_approximation,
  count(*) AS rides, count(DISTINCT pickup_date) AS active_days,
  {r2(f"sum({_FARE})")} AS total_fare_revenue, {r2(f"avg({_FARE})")} AS avg_fare_amount,
  CAST(sum(trip_distance_km) AS DECIMAL(18,2)) AS total_trip_distance_km
FROM fact GROUP BY 1, 2"""

PICKUP_GRID_HEATMAP_SQL = f"""SELECT CAST(floor(CAST({ft('pickup_longitude')} AS DECIMAL(38,18)) * 100) AS INTEGER) AS cell_lon,
  CAST(floor(CAST({ft('pickup_latitude')} AS DECIMAL(38,18)) * 100) AS INTEGER) AS cell_lat,
  count(*) AS rides, {r2(f"avg({_FARE})")} AS avg_fare
FROM fact GROUP BY 1, 2"""

DISTANCE_BAND_PROFILE_SQL = f"""SELECT borough_approximation, CAST(floor(trip_distance_km) AS INTEGER) AS band,
  count(*) AS rides, {r2(f"avg({_FARE})")} AS avg_fare
FROM fact GROUP BY 1, 2"""

HOURLY_DEMAND_SQL = f"""SELECT pickup_date, pickup_hour, count(*) AS rides, {r2(f"sum({_FARE})")} AS fare_revenue,
  {r2("avg(trip_distance_km)")} AS avg_distance_km
FROM fact GROUP BY 1, 2"""

WEEKDAY_HOUR_PROFILE_SQL = f"""WITH active AS (SELECT pickup_day_of_week, count(DISTINCT pickup_date) AS active_days FROM fact GROUP BY 1)
SELECT f.pickup_day_of_week, f.pickup_hour, count(*) AS rides, any_value(a.active_days) AS active_days,
  CAST(count(*) AS DOUBLE) / any_value(a.active_days) AS rides_per_day,
  {r2(f"avg({_FARE})")} AS avg_fare
FROM fact f JOIN active a USING (pickup_day_of_week) GROUP BY 1, 2"""

BOROUGH_DAILY_METRICS_SQL = f"""SELECT pickup_date, borough_approximation, count(*) AS rides,
  {r2(f"sum({_FARE})")} AS total_fare_revenue, {r2(f"avg({_FARE})")} AS avg_fare_amount,
  CAST(sum(trip_distance_km) AS DECIMAL(18,2)) AS total_trip_distance_km,
  {r2(f"sum({_FARE}) / nullif(CAST(sum(trip_distance_km) AS DOUBLE), 0)")} AS avg_fare_per_km
FROM fact GROUP BY 1, 2"""

ZONE_PAIR_FLOWS_SQL = f"""SELECT f.borough_approximation AS origin, d.borough_approximation AS destination, count(*) AS rides,
  {r2("avg(f.trip_distance_km)")} AS avg_distance_km
FROM fact f JOIN dim d
  ON {ft('f.dropoff_longitude')} = {ft('d.longitude')} AND {ft('f.dropoff_latitude')} = {ft('d.latitude')}
GROUP BY 1, 2"""

TOP_PICKUP_LOCATIONS_SQL = f"""WITH counts AS (SELECT pickup_longitude AS longitude, pickup_latitude AS latitude, count(*) AS rides
           FROM fact GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (ORDER BY rides DESC, longitude, latitude) AS position FROM counts)
SELECT CAST(r.position AS INTEGER) AS position, r.longitude, r.latitude, d.location_id,
  d.borough_approximation AS zone, r.rides
FROM ranked r JOIN dim d ON r.longitude = d.longitude AND r.latitude = d.latitude
WHERE r.position <= 20"""

ROLLING_SEVEN_DAY_RIDES_SQL = f"""WITH daily AS (SELECT pickup_date, count(*) AS rides, sum({_FARE}) AS fare FROM fact GROUP BY 1)
SELECT pickup_date,
  CAST(sum(rides) OVER w AS BIGINT) AS rides_7d,
  {r2("sum(fare) OVER w")} AS fare_7d,
  CAST(count(*) OVER w AS INTEGER) AS days_with_rides_7d
FROM daily
WINDOW w AS (ORDER BY pickup_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

PASSENGER_MIX_DAILY_SQL = f"""SELECT pickup_date, passenger_count, count(*) AS rides,
  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY pickup_date) AS share
FROM fact GROUP BY 1, 2"""

BUSINESS_WINDOW_FILTER_SQL = f"""SELECT * FROM fact
WHERE pickup_date BETWEEN DATE '2015-01-01' AND DATE '2015-01-31'
  AND pickup_longitude BETWEEN -74.05 AND -73.75 AND pickup_latitude BETWEEN 40.58 AND 40.90"""

DISTANCE_SPEED_SQL = f"""SELECT ride_id, trip_distance_km, trip_duration_minutes,
  {r2("CAST(trip_distance_km AS DOUBLE) / nullif(trip_duration_minutes, 0) * 60")} AS distance_speed_kmh
FROM fact"""

CHECK_RIDE_ID_UNIQUE_SQL = f"""SELECT 'silver' AS model, ride_id, count(*) AS occurrences FROM silver
WHERE ride_id IS NOT NULL GROUP BY ride_id HAVING count(*) > 1
UNION ALL
SELECT 'ride_fact', ride_id, count(*) FROM fact
WHERE ride_id IS NOT NULL GROUP BY ride_id HAVING count(*) > 1"""

CHECK_RIDE_ID_NOT_NULL_SQL = f"""SELECT 'silver' AS model, count(*) FILTER (WHERE ride_id IS NULL) AS null_rows,
  count(*) FILTER (WHERE ride_id IS NULL) = 0 AS passed FROM silver
UNION ALL
SELECT 'ride_fact', count(*) FILTER (WHERE ride_id IS NULL),
  count(*) FILTER (WHERE ride_id IS NULL) = 0 FROM fact"""


def _range_rows(col: str, lo: float, hi: float) -> str:
    return (f"SELECT ride_id, '{col}' AS coordinate, {col} AS value FROM fact "
            f"WHERE NOT ({col} BETWEEN {lo} AND {hi}) OR {_is_nan(col)}")


CHECK_COORDINATE_RANGE_SQL = f"""{_range_rows('pickup_longitude', -74.3, -73.7)}
UNION ALL {_range_rows('pickup_latitude', 40.5, 40.9)}
UNION ALL {_range_rows('dropoff_longitude', -74.3, -73.7)}
UNION ALL {_range_rows('dropoff_latitude', 40.5, 40.9)}"""

CHECK_FACT_DIM_RELATIONSHIP_SQL = f"""WITH ends AS (
  SELECT ride_id, 'pickup' AS trip_end, pickup_longitude AS longitude, pickup_latitude AS latitude FROM fact
  UNION ALL
  SELECT ride_id, 'dropoff', dropoff_longitude, dropoff_latitude FROM fact)
SELECT * FROM ends e WHERE NOT EXISTS (
  SELECT 1 FROM dim d WHERE {ft('d.longitude')} = {ft('e.longitude')} AND {ft('d.latitude')} = {ft('e.latitude')})"""

INVALID_VALUE_AUDIT_SQL = f"""SELECT count(*) AS silver_rows,
  count(*) FILTER (WHERE passenger_count IS NOT NULL AND passenger_count_clean IS NULL) AS invalid_passenger_counts,
  count(*) FILTER (WHERE fare_amount IS NOT NULL AND fare_amount_clean IS NULL) AS invalid_fares,
  count(*) FILTER (WHERE passenger_count IS NULL) AS missing_passenger_counts,
  count(*) FILTER (WHERE fare_amount IS NULL) AS missing_fares
FROM silver"""

REJECTED_RIDES_SQL = f"""SELECT pickup_datetime, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
  passenger_count, fare_amount,
  CASE WHEN pickup_datetime IS NULL THEN 'missing_time'
       WHEN pickup_longitude IS NULL OR pickup_latitude IS NULL OR dropoff_longitude IS NULL
            OR dropoff_latitude IS NULL THEN 'missing_coordinate'
       ELSE 'pickup_out_of_bounds' END AS reason
FROM base
WHERE reason <> 'pickup_out_of_bounds' OR {_is_nan('pickup_longitude')} OR {_is_nan('pickup_latitude')}
  OR pickup_longitude NOT BETWEEN {CITY_LONGITUDE[0]} AND {CITY_LONGITUDE[1]}
  OR pickup_latitude NOT BETWEEN {CITY_LATITUDE[0]} AND {CITY_LATITUDE[1]}"""

_KEY = ("pickup_datetime, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, "
        "passenger_count, fare_amount")

DUPLICATE_LOAD_REPORT_SQL = f"""SELECT {_KEY}, count(*) AS copies, count(DISTINCT source_file) AS objects,
  min(ingestion_timestamp) AS first_loaded_at, max(ingestion_timestamp) AS last_loaded_at
FROM staging_rides GROUP BY {_KEY} HAVING count(*) >= 2"""

LAYER_COUNTS_SQL = f"""WITH daily AS (SELECT DISTINCT pickup_date, pickup_day_of_week FROM fact)
SELECT 'staging' AS layer, count(*) AS row_count FROM staging_rides
UNION ALL SELECT 'base', count(*) FROM base
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'ride_fact', count(*) FROM fact
UNION ALL SELECT 'location_dim', count(*) FROM dim
UNION ALL SELECT 'daily_metrics', count(*) FROM daily"""

LOAD_AUDIT_SQL = """SELECT source_file, count(*) AS staged_records,
  min(ingestion_timestamp) AS first_loaded_at, max(ingestion_timestamp) AS last_loaded_at
FROM staging_rides GROUP BY source_file"""


def _profile_row(name: str, is_double: bool) -> str:
    nans = f"count(*) FILTER (WHERE {_is_nan(name)})" if is_double else "0"
    distinct = f"count(DISTINCT CAST({name} AS VARCHAR))" if is_double else f"count(DISTINCT {name})"
    return (f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE {name} IS NULL) AS nulls, "
            f"CAST({nans} AS BIGINT) AS nans, {distinct} AS distinct_values FROM staging_rides")


STAGING_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_row(n, t.typeName() == "double") for n, t in STAGING_COLUMNS)

PICKUP_TIME_FORMAT_AUDIT_SQL = r"""SELECT form, count(*) AS rows,
  count(*) FILTER (WHERE pickup_datetime IS NOT NULL
                   AND try_strptime(left(pickup_datetime, 19), '%Y-%m-%d %H:%M:%S') IS NULL) AS unparseable
FROM (SELECT pickup_datetime, CASE
    WHEN pickup_datetime IS NULL THEN 'null'
    WHEN regexp_full_match(pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC') THEN 'utc_suffix'
    WHEN regexp_full_match(pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}') THEN 'offset_suffix'
    WHEN regexp_full_match(pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN 'bare'
    ELSE 'other' END AS form FROM staging_rides)
GROUP BY form"""

LOCATION_ZONE_SUMMARY_SQL = f"""WITH pick AS (SELECT DISTINCT pickup_longitude AS longitude, pickup_latitude AS latitude FROM silver),
drop_ AS (SELECT DISTINCT dropoff_longitude AS longitude, dropoff_latitude AS latitude FROM silver),
flags AS (
  SELECT d.borough_approximation AS zone,
    EXISTS (SELECT 1 FROM pick p WHERE {ft('p.longitude')} = {ft('d.longitude')}
            AND {ft('p.latitude')} = {ft('d.latitude')}) AS is_p,
    EXISTS (SELECT 1 FROM drop_ q WHERE {ft('q.longitude')} = {ft('d.longitude')}
            AND {ft('q.latitude')} = {ft('d.latitude')}) AS is_d
  FROM dim d)
SELECT zone, count(*) AS locations,
  count(*) FILTER (WHERE is_p AND NOT is_d) AS pickup_only,
  count(*) FILTER (WHERE is_d AND NOT is_p) AS dropoff_only,
  count(*) FILTER (WHERE is_p AND is_d) AS both
FROM flags GROUP BY zone"""

NON_EMPTY_GATE_SQL = """SELECT count(*) AS staged_rows,
  CASE WHEN count(*) = 0 THEN 'fail' ELSE 'pass' END AS decision FROM staging_rides"""

INPUT_GATE_SQL = """SELECT CASE WHEN count(*) = 0 THEN 'skip' ELSE 'load' END AS decision,
  count(*) AS object_count, count(*) FILTER (WHERE object_key LIKE '%.jsonl') AS jsonl_count
FROM lake_objects"""

LAKE_INVENTORY_SQL = r"""SELECT object_key, size_bytes,
  CAST(regexp_extract(object_key, 'ingestion_date=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS ingestion_date
FROM lake_objects WHERE object_key LIKE '%.jsonl'"""

LAKE_SIZE_RECONCILIATION_SQL = """WITH per AS (
  SELECT object_key, count(*) AS lines, sum(strlen(line_text)) AS text_bytes FROM lake_lines GROUP BY 1)
SELECT o.object_key, o.size_bytes AS listed_bytes,
  CAST(CASE WHEN coalesce(p.lines, 0) > 0 THEN p.text_bytes + p.lines - 1 ELSE 0 END AS BIGINT) AS content_bytes,
  CAST(coalesce(p.lines, 0) AS BIGINT) AS lines,
  o.size_bytes = CASE WHEN coalesce(p.lines, 0) > 0 THEN p.text_bytes + p.lines - 1 ELSE 0 END AS matches
FROM lake_objects o LEFT JOIN per p USING (object_key)"""

LAKE_PARTITION_SUMMARY_SQL = r"""WITH per AS (
  SELECT object_key, count(*) AS lines,
    count(*) FILTER (WHERE NOT regexp_full_match(line_text, '\s*')) AS non_blank
  FROM lake_lines GROUP BY 1),
objs AS (
  SELECT o.*, p.lines, p.non_blank,
    CAST(regexp_extract(o.object_key, 'ingestion_date=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS d
  FROM lake_objects o LEFT JOIN per p USING (object_key))
SELECT d AS ingestion_date, count(*) AS objects,
  count(*) FILTER (WHERE object_key LIKE '%.jsonl') AS jsonl_objects,
  count(*) FILTER (WHERE size_bytes = 0) AS empty_objects,
  CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
  CAST(coalesce(sum(lines), 0) AS BIGINT) AS lines,
  CAST(coalesce(sum(non_blank) FILTER (WHERE object_key LIKE '%.jsonl'), 0) AS BIGINT) AS records,
  count(*) FILTER (WHERE CAST(timezone('UTC', last_modified) AS DATE) > d) AS late_objects
FROM objs GROUP BY d"""

MESSAGE_REDELIVERIES_SQL = """SELECT msg_value, count(*) AS copies, count(DISTINCT msg_key) AS distinct_keys,
  min(msg_timestamp) AS first_published, max(msg_timestamp) AS last_published
FROM ride_messages WHERE msg_value IS NOT NULL GROUP BY msg_value HAVING count(*) >= 2"""

LATE_MESSAGE_REPORT_SQL = """SELECT msg_partition, msg_offset, msg_timestamp, prior_max,
  CAST(epoch_us(prior_max) - epoch_us(msg_timestamp) AS BIGINT) AS lag_us
FROM (SELECT *, max(msg_timestamp) OVER (PARTITION BY msg_partition ORDER BY msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM ride_messages)
WHERE msg_timestamp < prior_max"""

ZONE_DWELL_PROFILE_SQL = f"""WITH ends AS (
  SELECT pickup_longitude AS x, pickup_latitude AS y, CAST(left(pickup_datetime, 19) AS TIMESTAMP) AS t, 1 AS s FROM fact
  UNION ALL
  SELECT dropoff_longitude, dropoff_latitude, CAST(left(pickup_datetime, 19) AS TIMESTAMP) + INTERVAL 15 MINUTE, 0 FROM fact)
SELECT d.borough_approximation AS zone, CAST(hour(t) AS INTEGER) AS hour,
  CAST(sum(s) AS BIGINT) AS starts, CAST(sum(1 - s) AS BIGINT) AS ends
FROM ends JOIN dim d ON {ft('x')} = {ft('d.longitude')} AND {ft('y')} = {ft('d.latitude')} GROUP BY 1, 2"""

DOUBLE_COUNTED_RIDES_SQL = """WITH f AS (SELECT *, CASE WHEN isfinite(fare_amount) THEN fare_amount END AS fare FROM fact)
SELECT pickup_datetime, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, count(*) AS rides,
  CASE WHEN count(DISTINCT fare) > 1 OR count(DISTINCT passenger_count) > 1 THEN 'value' ELSE 'missing' END AS difference,
  CAST(round(sum(CAST(fare AS DECIMAL(28,8))), 2) AS DECIMAL(18,2)) AS fare_revenue,
  CAST(round(sum(CAST(fare AS DECIMAL(28,8))) - max(CAST(fare AS DECIMAL(28,8))), 2) AS DECIMAL(18,2)) AS extra_revenue
FROM f GROUP BY 1, 2, 3, 4, 5 HAVING count(*) > 1"""

LATE_OBJECT_REPORT_SQL = r"""WITH o AS (
  SELECT *, CAST(regexp_extract(object_key, 'ingestion_date=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS d FROM lake_objects)
SELECT object_key, d AS ingestion_date, last_modified, size_bytes,
  CAST(floor(date_diff('second', CAST(d + 1 AS TIMESTAMP), CAST(last_modified AS TIMESTAMP)) / 3600) AS BIGINT) AS hours_late,
  (SELECT count(*) FROM lake_lines l WHERE l.object_key = o.object_key AND o.object_key LIKE '%.jsonl'
   AND regexp_matches(line_text, '\S')) AS records
FROM o WHERE CAST(CAST(last_modified AS TIMESTAMP) AS DATE) > d"""
