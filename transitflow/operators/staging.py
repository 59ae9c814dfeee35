"""Staging: raw archives and the inventory to typed, renamed tables.

Staging keeps every archived row (repeats included), renames the folder
columns to ``partition_date`` and ``feed_base64``, turns epoch seconds into
UTC instants and appends the stable row id ``_uuid``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.functions.columns import epoch_to_instant
from transitflow.sources.archive import read_feed_archive, read_table

# Epoch columns per feed type, in their stored order.  vehicle_positions'
# ``timestamp`` is renamed because it is the vehicle's own report time.
_EPOCHS = {
    "vehicle_positions": {"feed_timestamp": "feed_timestamp", "timestamp": "vehicle_timestamp"},
    "trip_updates": {
        "feed_timestamp": "feed_timestamp",
        "trip_timestamp": "trip_timestamp",
        "arrival_time": "arrival_time",
        "departure_time": "departure_time",
    },
    "service_alerts": {
        "feed_timestamp": "feed_timestamp",
        "active_period_start": "active_period_start",
        "active_period_end": "active_period_end",
    },
}


def stage_feed(raw: DataFrame, feed_type: str) -> DataFrame:
    """Stage raw archive rows of one feed type (keeps column order, adds ``_uuid``)."""
    if "_uuid" not in raw.columns:
        raise ValueError("raw rows need the archive row id; read them with with_row_id=True")
    epochs = _EPOCHS[feed_type]
    cols = []
    for name in raw.columns:
        if name == "_uuid":
            continue
        if name == "date":
            cols.append(F.col("date").alias("partition_date"))
        elif name == "base64url":
            cols.append(F.col("base64url").alias("feed_base64"))
        elif name in epochs:
            cols.append(epoch_to_instant(name).alias(epochs[name]))
        else:
            cols.append(F.col(name))
    return raw.select(*cols, F.col("_uuid"))


def stage_vehicle_positions(raw: DataFrame) -> DataFrame:
    """Staged vehicle positions: 27 columns, one per archived row."""
    return stage_feed(raw, "vehicle_positions")


def stage_trip_updates(raw: DataFrame) -> DataFrame:
    """Staged stop-time updates: 25 columns; an unset time of 0 becomes 1970-01-01."""
    return stage_feed(raw, "trip_updates")


def stage_service_alerts(raw: DataFrame) -> DataFrame:
    """Staged informed-entity rows of service alerts; texts pass byte for byte."""
    return stage_feed(raw, "service_alerts")


def stage_available_feeds(inventory: DataFrame) -> DataFrame:
    """The inventory as a table of feeds with day count and bytes per day.

    ``days_available`` is the inclusive day count (0 or less for a reversed
    range) and ``avg_bytes_per_day`` the exact quotient, NULL for zero days.
    """
    d_min = F.to_date("date_min")
    d_max = F.to_date("date_max")
    days = (F.datediff(d_max, d_min) + 1).cast("bigint")
    return inventory.select(
        F.col("url").alias("feed_url"),
        F.col("base64url").alias("feed_base64"),
        "agency_id",
        "agency_name",
        "system_id",
        "system_name",
        "feed_type",
        d_min.alias("date_min"),
        d_max.alias("date_max"),
        "total_records",
        "total_bytes",
        days.alias("days_available"),
        F.try_divide(F.col("total_bytes").cast("double"), days.cast("double")).alias("avg_bytes_per_day"),
    )


def staged_vehicle_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read and stage a vehicle-position archive in one step."""
    return stage_vehicle_positions(read_feed_archive(spark, path, "vehicle_positions", with_row_id=True))


def staged_trip_updates(spark: SparkSession, path: str) -> DataFrame:
    """Read and stage a trip-update archive in one step."""
    return stage_trip_updates(read_feed_archive(spark, path, "trip_updates", with_row_id=True))


def staged_service_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read and stage a service-alert archive in one step."""
    return stage_service_alerts(read_feed_archive(spark, path, "service_alerts", with_row_id=True))


def staged_available_feeds(spark: SparkSession, path: str) -> DataFrame:
    """Read the inventory table and stage it in one step."""
    return stage_available_feeds(read_table(spark, path, "feed_inventory"))
