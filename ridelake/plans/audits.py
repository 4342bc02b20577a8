"""Data tests and audits of staging and the published layers.

The two ride-id tests are the ones every refresh runs; the others document
load quality (duplicates, cleaning, rejected rides, time spellings, column
profile) and the lineage from fact rows back to lake objects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions import geo, timeparts
from ridelake.functions.numtext import ride_id_of
from ridelake.operators.publish import read_current
from ridelake.operators.quality import duplicate_values, null_count, orphans, out_of_range
from ridelake.plans.layers import RideLayers
from ridelake.plans.models import has_required_fields, pickup_in_city
from ridelake.schemas import COORDINATES, RIDE_KEY, STAGING_COLUMNS


def ride_id_duplicates(layers: RideLayers) -> DataFrame:
    """Non-NULL ride ids occurring more than once in silver or in the fact."""
    return (duplicate_values(layers.silver, "ride_id").select(F.lit("silver").alias("model"), "*")
            .unionByName(duplicate_values(layers.fact, "ride_id")
                         .select(F.lit("ride_fact").alias("model"), "*")))


def ride_id_nulls(layers: RideLayers) -> DataFrame:
    """Rows with a NULL ride id in silver and in the fact; passed when there are none."""
    parts = [null_count(df, "ride_id").select(F.lit(name).alias("model"), "null_rows")
             for name, df in (("silver", layers.silver), ("ride_fact", layers.fact))]
    out = parts[0].unionByName(parts[1])
    return out.select("model", "null_rows", (F.col("null_rows") == 0).alias("passed"))


def ride_id_check_report(layers: RideLayers) -> DataFrame:
    """One row per (model, check): failures and whether the check passed."""
    dups = ride_id_duplicates(layers).groupBy("model").agg(F.count(F.lit(1)).alias("failures"))
    models = layers.staging.sparkSession.createDataFrame(
        [("silver",), ("ride_fact",)], "model string")
    unique = (models.join(dups, "model", "left")
              .select("model", F.lit("unique").alias("check_name"),
                      F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures")))
    not_null = ride_id_nulls(layers).select(
        "model", F.lit("not_null").alias("check_name"), F.col("null_rows").alias("failures"))
    out = unique.unionByName(not_null)
    return out.select("model", "check_name", "failures", (F.col("failures") == 0).alias("passed"))


def coordinate_range(fact: DataFrame, lon_range=geo.CITY_LONGITUDE, lat_range=geo.CITY_LATITUDE) -> DataFrame:
    """(ride_id, coordinate, value) for every coordinate outside its range; NaN is outside."""
    ranges = {"pickup_longitude": lon_range, "pickup_latitude": lat_range,
              "dropoff_longitude": lon_range, "dropoff_latitude": lat_range}
    return out_of_range(fact, "ride_id", ranges)


def fact_dim_orphans(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Trip ends of the fact with no dimension row at the same point (NaN matches NaN).

    Trip ends are first reduced to distinct points (combined map-side, so a
    busy pickup point becomes one row) and only those are anti-joined with the
    dimension. The ends are then semi-joined with the orphan points, normally
    an empty set that adaptive execution turns into an empty relation.
    """
    ends = fact.select("ride_id", F.inline(F.array(
        F.struct(F.lit("pickup").alias("trip_end"), F.col("pickup_longitude").alias("longitude"),
                 F.col("pickup_latitude").alias("latitude")),
        F.struct(F.lit("dropoff").alias("trip_end"), F.col("dropoff_longitude").alias("longitude"),
                 F.col("dropoff_latitude").alias("latitude")))))
    points = ends.select("longitude", "latitude").distinct()
    missing = orphans(points, dim, ["longitude", "latitude"], ["longitude", "latitude"])
    return ends.join(missing, ["longitude", "latitude"], "left_semi").select(
        "ride_id", "trip_end", "longitude", "latitude")


def invalid_values(silver: DataFrame) -> DataFrame:
    """Counts of party sizes and fares that cleaning nulled, and of missing raw values."""
    pc, pcc = F.col("passenger_count"), F.col("passenger_count_clean")
    fare, fare_c = F.col("fare_amount"), F.col("fare_amount_clean")
    return silver.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_if(pc.isNotNull() & pcc.isNull()).alias("invalid_passenger_counts"),
        F.count_if(fare.isNotNull() & fare_c.isNull()).alias("invalid_fares"),
        F.count_if(pc.isNull()).alias("missing_passenger_counts"),
        F.count_if(fare.isNull()).alias("missing_fares"))


def trace_to_source(staging: DataFrame) -> DataFrame:
    """Lake objects behind every fact ride, with load counts and the last load time.

    A staging row's ride is in the fact exactly when its raw ride key passes
    the silver filters (both depend on the key alone), so the trace filters
    staging with those predicates instead of joining it with the fact. Rows
    are grouped by the raw key first and hashed after the shuffle, once per
    (ride, object) instead of once per staging row.
    """
    kept = staging.where(has_required_fields() & pickup_in_city())
    per_object = kept.groupBy(*RIDE_KEY, "source_file").agg(
        F.count(F.lit(1)).alias("loads"), F.max("ingestion_timestamp").alias("last_loaded_at"))
    return per_object.select(ride_id_of().alias("ride_id"), "source_file", "loads", "last_loaded_at")


def rejected_rides(base: DataFrame) -> DataFrame:
    """Base rides that silver drops, with the first reason that applies."""
    missing_coord = None
    for c in COORDINATES:
        cond = F.col(c).isNull()
        missing_coord = cond if missing_coord is None else missing_coord | cond
    reason = (F.when(F.col("pickup_datetime").isNull(), F.lit("missing_time"))
              .when(missing_coord, F.lit("missing_coordinate"))
              .when(~pickup_in_city(), F.lit("pickup_out_of_bounds")))
    return base.select(*RIDE_KEY, reason.alias("reason")).where(F.col("reason").isNotNull())


def duplicate_loads(staging: DataFrame) -> DataFrame:
    """Ride keys held by two or more staging rows: copies, objects and load time span."""
    per_object = staging.groupBy(*RIDE_KEY, "source_file").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("ingestion_timestamp").alias("first_loaded_at"),
        F.max("ingestion_timestamp").alias("last_loaded_at"))
    per_key = per_object.groupBy(*RIDE_KEY).agg(
        F.sum("copies").alias("copies"), F.count("source_file").alias("objects"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"))
    return per_key.where(F.col("copies") >= 2).select(
        *RIDE_KEY, F.col("copies").cast("long").alias("copies"), "objects",
        "first_loaded_at", "last_loaded_at")


def layer_counts(layers: RideLayers) -> DataFrame:
    """Row counts of staging and every published layer.

    No layer is built in full. Staging is read once and reduced to one row per ride
    key with its number of copies. Each key becomes tagged rows: a marker for itself
    and, if it passes the silver filters, one more for the ride, one for each trip-end
    point and one for its pickup date and weekday. Counting the distinct rows of each
    tag gives base, silver (and the fact, its projection), the dimension's points
    and the daily rows.
    """
    per_key = layers.staging.groupBy(*RIDE_KEY).agg(F.count(F.lit(1)).alias("copies"))
    ts = timeparts.wall_clock(F.col("pickup_datetime"))
    day_no = F.datediff(timeparts.pickup_date(ts), F.lit("1970-01-01").cast("date")).cast("double")

    def tagged(kind, a=F.lit(None), b=F.lit(None)):
        return F.struct(F.lit(kind).alias("kind"), a.cast("double").alias("a"), b.cast("double").alias("b"))

    key = tagged("key")
    in_silver = has_required_fields() & pickup_in_city()
    rows = per_key.select("copies", F.inline(F.when(in_silver, F.array(
        key, tagged("ride"),
        tagged("point", F.col("pickup_longitude"), F.col("pickup_latitude")),
        tagged("point", F.col("dropoff_longitude"), F.col("dropoff_latitude")),
        tagged("day", day_no, timeparts.day_of_week(ts)))).otherwise(F.array(key))))
    groups = rows.groupBy("kind", "a", "b").agg(F.count(F.lit(1)).alias("n"), F.sum("copies").alias("copies"))
    row = groups.agg(
        F.sum(F.when(F.col("kind") == "key", F.col("copies"))).alias("staging"),
        F.sum(F.when(F.col("kind") == "key", F.col("n"))).alias("base"),
        F.sum(F.when(F.col("kind") == "ride", F.col("n"))).alias("silver"),
        F.count_if(F.col("kind") == "point").alias("location_dim"),
        F.count_if(F.col("kind") == "day").alias("daily_metrics"))
    stack = ", ".join(f"'{n}', CAST(coalesce({c}, 0) AS BIGINT)" for n, c in [
        ("staging", "staging"), ("base", "base"), ("silver", "silver"), ("ride_fact", "silver"),
        ("location_dim", "location_dim"), ("daily_metrics", "daily_metrics")])
    return row.selectExpr(f"stack(6, {stack}) AS (layer, row_count)")


STORED_LAYERS = {"ride_fact": "fct_rides", "location_dim": "dim_locations", "daily_metrics": "agg_daily_metrics"}


def stored_layer_check(staging: DataFrame, root: str) -> DataFrame:
    """Rows of every published table below ``root`` beside the rows that staging calls for.

    ``layer_counts`` works out what a refresh should have stored. The stored
    counts come from the tables' newest complete versions, whose file footers hold
    them, so a table that lost rows, or was never written (0 rows), stands out.
    """
    spark = staging.sparkSession
    rows = []
    for layer, table in STORED_LAYERS.items():
        stored = read_current(spark, root, table)
        rows.append((layer, stored.count() if stored is not None else 0))
    held = spark.createDataFrame(rows, "layer string, stored_rows long")
    return layer_counts(RideLayers(staging)).join(F.broadcast(held), "layer").select(
        "layer", F.col("row_count").alias("expected_rows"), "stored_rows",
        (F.col("row_count") == F.col("stored_rows")).alias("complete"))


def load_audit(staging: DataFrame) -> DataFrame:
    """Records per lake object and the span of their load times."""
    return staging.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("staged_records"),
        F.min("ingestion_timestamp").alias("first_loaded_at"),
        F.max("ingestion_timestamp").alias("last_loaded_at"))


def staging_column_profile(staging: DataFrame) -> DataFrame:
    """NULLs, NaNs and distinct non-NULL values of every staging column.

    All columns are unpivoted into (column, text value) pairs and counted with
    two aggregations that combine map-side, instead of one distinct count per
    column. Doubles compare as numbers: NaN is one value and -0.0 equals 0.0.
    """
    cells = []
    for name, dtype in STAGING_COLUMNS:
        c = F.col(name)
        if dtype.typeName() == "double":
            text = F.when(c == 0, F.lit("0")).otherwise(c.cast("string"))
            nan = F.isnan(c)
        else:
            text = c.cast("string")
            nan = F.lit(False)
        cells.append(F.struct(F.lit(name).alias("column_name"), text.alias("value"),
                              F.coalesce(nan, F.lit(False)).alias("is_nan")))
    pairs = staging.select(F.inline(F.array(*cells)))
    per_value = pairs.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_nan")).alias("nan_n"))
    profile = per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum("nan_n").alias("nans"),
        F.count("value").alias("distinct_values"))
    names = staging.sparkSession.createDataFrame(
        [(n, i) for i, (n, _) in enumerate(STAGING_COLUMNS)], "column_name string, pos int")
    return (names.join(profile, "column_name", "left")
            .select("column_name",
                    F.coalesce(F.col("nulls"), F.lit(0)).cast("long").alias("nulls"),
                    F.coalesce(F.col("nans"), F.lit(0)).cast("long").alias("nans"),
                    F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long").alias("distinct_values")))


def pickup_time_formats(staging: DataFrame) -> DataFrame:
    """Rows per pickup-time spelling and how many of them a strict reading cannot parse."""
    text = F.col("pickup_datetime")
    bad = text.isNotNull() & timeparts.wall_clock(text, strict=False).isNull()
    return staging.groupBy(timeparts.time_form(text).alias("form")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("unparseable"))


def non_empty_gate(staging: DataFrame) -> DataFrame:
    """One row: staged rows and the decision, 'fail' when staging is empty."""
    return staging.agg(F.count(F.lit(1)).alias("staged_rows")).select(
        "staged_rows", F.when(F.col("staged_rows") == 0, F.lit("fail")).otherwise(F.lit("pass"))
        .alias("decision"))


def location_zone_summary(silver: DataFrame) -> DataFrame:
    """Dimension points per zone and how many are pickups only, dropoffs only or both.

    The dimension's points are the distinct silver trip ends and its zone is a
    function of the point, so the roles are computed in one aggregation over
    the unpivoted trip ends.
    """
    ends = silver.select(F.inline(F.array(
        F.struct(F.col("pickup_longitude").alias("longitude"), F.col("pickup_latitude").alias("latitude"),
                 F.lit(1).alias("is_pickup"), F.lit(0).alias("is_dropoff")),
        F.struct(F.col("dropoff_longitude").alias("longitude"), F.col("dropoff_latitude").alias("latitude"),
                 F.lit(0).alias("is_pickup"), F.lit(1).alias("is_dropoff")))))
    points = (ends.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
              .groupBy("longitude", "latitude")
              .agg(F.max("is_pickup").alias("p"), F.max("is_dropoff").alias("d")))
    zone = geo.zone(F.col("longitude"), F.col("latitude"))
    return points.groupBy(zone.alias("zone")).agg(
        F.count(F.lit(1)).alias("locations"),
        F.count_if((F.col("p") == 1) & (F.col("d") == 0)).alias("pickup_only"),
        F.count_if((F.col("p") == 0) & (F.col("d") == 1)).alias("dropoff_only"),
        F.count_if((F.col("p") == 1) & (F.col("d") == 1)).alias("both"))
