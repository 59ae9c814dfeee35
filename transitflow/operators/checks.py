"""Data tests and data-quality reports.

Each check returns failure counts as a DataFrame rather than raising, so a
scheduler can store and alert on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, columns: Sequence[str], model: str = "") -> DataFrame:
    """One row per column: rows where it is NULL (one pass over the data)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
    stacked = counts.unpivot([], list(columns), "column", "failures")
    return stacked.select(
        F.lit("not_null").alias("test"),
        F.lit(model).alias("model"),
        "column",
        "failures",
        (F.col("failures") == 0).alias("passed"),
    )


def duplicated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_unique(df: DataFrame, column: str, model: str = "") -> DataFrame:
    """One row: the number of distinct non-NULL values that occur more than once."""
    failures = duplicated_values(df, column).agg(F.count(F.lit(1)).alias("failures"))
    return failures.select(
        F.lit("unique").alias("test"),
        F.lit(model).alias("model"),
        F.lit(column).alias("column"),
        "failures",
        (F.col("failures") == 0).alias("passed"),
    )


# Documented value lists of the TIDES vehicle_locations table.
CURRENT_STATUS_VALUES = ("Incoming at", "Stopped at", "In transit to")
GPS_QUALITY_VALUES = ("Excellent", "Good", "Poor")
TRIP_TYPE_VALUES = (
    "In service", "Deadhead", "Layover", "Pullout", "Pullin", "Extra Pullout", "Extra Pullin",
    "Deadhead To Layover", "Deadhead From Layover", "Other not in service",
)
SCHEDULE_RELATIONSHIP_VALUES = ("Scheduled", "Skipped", "Added", "Missing")


def _outside(c: str, lo: float, hi: float):
    return F.col(c).isNotNull() & ~F.col(c).between(lo, hi)


def _not_in(c: str, values) -> object:
    return F.col(c).isNotNull() & ~F.col(c).cast("string").isin(*values)


def check_location_contract(locations: DataFrame) -> DataFrame:
    """Violations of the documented TIDES ranges, value lists and sequence rules.

    Row rules count rows in one pass; trip rules count trips, a trip being a
    non-NULL (trip_id_performed, service_date).  NULL values pass every rule.
    """
    row_rules = {
        "latitude_range": _outside("latitude", -90, 90),
        "longitude_range": _outside("longitude", -180, 180),
        "heading_range": _outside("heading", 0, 360),
        "speed_nonnegative": (F.col("speed") < 0) | F.isnan("speed"),
        "odometer_nonnegative": F.col("odometer") < 0,
        "scheduled_stop_sequence_nonnegative": F.col("scheduled_stop_sequence") < 0,
        "current_status_values": _not_in("current_status", CURRENT_STATUS_VALUES),
        "gps_quality_values": _not_in("gps_quality", GPS_QUALITY_VALUES),
        "trip_type_values": _not_in("trip_type", TRIP_TYPE_VALUES),
        "schedule_relationship_values": _not_in("schedule_relationship", SCHEDULE_RELATIONSHIP_VALUES),
    }
    rows = locations.agg(*[F.count_if(F.coalesce(rule, F.lit(False))).cast("bigint").alias(n) for n, rule in row_rules.items()])
    rows = rows.unpivot([], list(row_rules), "rule", "failures")

    trip = ["trip_id_performed", "service_date"]
    trips = locations.where(F.col("trip_id_performed").isNotNull() & F.col("service_date").isNotNull())
    seq = F.col("trip_stop_sequence")
    per_trip = trips.groupBy(*trip).agg(
        F.min(seq).alias("_min"), F.max(seq).alias("_max"), F.count_distinct(seq).alias("_distinct")
    )
    from pyspark.sql import Window

    sched = F.col("scheduled_stop_sequence")
    order = Window.partitionBy(*trip).orderBy("event_timestamp", "scheduled_stop_sequence")
    decreasing = (
        trips.where(sched.isNotNull())
        .withColumn("_prev", F.lag(sched).over(order))
        .where(sched < F.col("_prev"))
        .select(*trip)
        .distinct()
        .agg(F.count(F.lit(1)).alias("failures"))
        .select(F.lit("scheduled_sequence_increasing").alias("rule"), "failures")
    )
    trip_rules = per_trip.agg(
        F.count_if(F.col("_min") != 1).cast("bigint").alias("stop_sequence_start"),
        F.count_if(F.col("_max") - F.col("_min") + 1 != F.col("_distinct")).cast("bigint").alias("stop_sequence_gaps"),
    ).unpivot([], ["stop_sequence_start", "stop_sequence_gaps"], "rule", "failures")
    return rows.unionByName(trip_rules).unionByName(decreasing)


QUARANTINE_REASONS = ("null_vehicle_id", "null_timestamp", "bad_timestamp", "bad_position", "bad_speed")


def quarantine_reason(max_clock_skew_s: int = 86_400):
    """The first reason a raw position is unusable, or NULL for a clean row."""
    lat, lon = F.col("latitude"), F.col("longitude")
    bad_position = (
        lat.isNull()
        | lon.isNull()
        | ~lat.between(-90, 90)
        | ~lon.between(-180, 180)
        | ((lat == 0) & (lon == 0))
    )
    skew = F.abs(F.col("timestamp") - F.col("feed_timestamp")) > max_clock_skew_s
    return (
        F.when(F.col("vehicle_id").isNull(), F.lit("null_vehicle_id"))
        .when(F.col("timestamp").isNull(), F.lit("null_timestamp"))
        .when(F.coalesce(skew, F.lit(False)), F.lit("bad_timestamp"))
        .when(bad_position, F.lit("bad_position"))
        .when(F.isnan("speed") | (F.col("speed") < 0), F.lit("bad_speed"))
    )


def tag_quarantine(positions: DataFrame) -> DataFrame:
    """Raw positions with a ``reason`` column (NULL for clean rows)."""
    return positions.withColumn("reason", quarantine_reason())
