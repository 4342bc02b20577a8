"""Explicit schemas of every stored layer.

Nothing is inferred: the raw layer is schemaless JSON text, and from staging on
every table has a fixed column list and type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven fields a producer sends for one ride, in message order.
RIDE_FIELDS = [
    "pickup_datetime",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "passenger_count",
    "fare_amount",
]

# The ride key: two staging rows are the same ride when all seven are equal.
RIDE_KEY = RIDE_FIELDS

COORDINATES = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]

# Staging columns in table order with their types. source_file and
# ingestion_timestamp are lineage; the other 19 are read from each record.
STAGING_COLUMNS = [
    ("source_file", T.StringType()),
    ("vendor_id", T.StringType()),
    ("pickup_datetime", T.StringType()),
    ("dropoff_datetime", T.StringType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.DoubleType()),
    ("pickup_longitude", T.DoubleType()),
    ("pickup_latitude", T.DoubleType()),
    ("rate_code_id", T.StringType()),
    ("store_and_fwd_flag", T.StringType()),
    ("dropoff_longitude", T.DoubleType()),
    ("dropoff_latitude", T.DoubleType()),
    ("payment_type", T.StringType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("ingestion_timestamp", T.TimestampType()),
]

STAGING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STAGING_COLUMNS])

# The 19 record fields of staging (everything but the two lineage columns).
RECORD_FIELDS = [(n, t) for n, t in STAGING_COLUMNS if n not in ("source_file", "ingestion_timestamp")]

TOPIC_SCHEMA = T.StructType([
    T.StructField("msg_partition", T.IntegerType(), True),
    T.StructField("msg_offset", T.LongType(), True),
    T.StructField("msg_key", T.StringType(), True),
    T.StructField("msg_value", T.StringType(), True),
    T.StructField("msg_timestamp", T.TimestampType(), True),
])

LAKE_OBJECTS_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType(), True),
    T.StructField("size_bytes", T.LongType(), True),
    T.StructField("last_modified", T.TimestampType(), True),
])

LAKE_LINES_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("line_text", T.StringType(), True),
])

MEASURE = T.DecimalType(18, 2)

FACT_COLUMNS = [
    "ride_id", "pickup_datetime", "pickup_date", "pickup_hour", "pickup_day_of_week",
    "borough_approximation", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
    "dropoff_latitude", "passenger_count", "fare_amount", "trip_distance_km",
    "trip_duration_minutes", "implied_speed_kmh", "fare_per_km", "ingestion_timestamp",
    "dbt_processed_at", "dbt_gold_at",
]
