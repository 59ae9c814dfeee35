"""Streaming jobs over the feed tables: run until caught up, return the maintained table.

Each job streams a feed table into a table under a fresh folder of the
checkpoint root, with its checkpoint beside it, runs with the available-now
trigger, and returns the maintained table.  Pipelines that keep running
(``trigger={"processingTime": ...}``) or that resume from an earlier
checkpoint use ``transitflow.streaming.jobs`` directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitflow.plans.tables import table_path
from transitflow.session import scratch_path
from transitflow.streaming import jobs
from transitflow.streaming.sinks import run_to_end


def _run(spark: SparkSession, root: str, feed_type: str, name: str, start, read) -> DataFrame:
    base = scratch_path(spark, f"stream-{name}")
    table, checkpoint = f"{base}/table", f"{base}/checkpoint"
    run_to_end(start(spark, table_path(root, feed_type), table, checkpoint))
    return read(spark, table)


def stream_stage_vehicle_positions(spark: SparkSession, root: str) -> DataFrame:
    """Stream newly arrived position files into the staged table."""
    return _run(spark, root, "vehicle_positions", "stage", jobs.run_stage_vehicle_positions, jobs.read_staged_positions)


def stream_dedup_vehicle_locations(spark: SparkSession, root: str) -> DataFrame:
    """Stream positions into the deduplicated TIDES fact table."""
    return _run(spark, root, "vehicle_positions", "dedup", jobs.run_dedup_vehicle_locations, jobs.read_append_table)


def stream_feed_summary(spark: SparkSession, root: str) -> DataFrame:
    """Keep the daily feed summary current while positions stream in."""
    return _run(spark, root, "vehicle_positions", "feed-summary", jobs.run_feed_summary, jobs.read_feed_summary)


def stream_vehicle_activity(spark: SparkSession, root: str) -> DataFrame:
    """Keep hourly vehicle activity current while positions stream in."""
    return _run(spark, root, "vehicle_positions", "activity", jobs.run_vehicle_activity, jobs.read_vehicle_activity)


def stream_vehicle_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Keep each vehicle's latest state current while positions stream in."""
    return _run(
        spark, root, "vehicle_positions", "latest-state", jobs.run_vehicle_latest_state, jobs.read_vehicle_latest_state
    )


def stream_trip_latest_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Keep the latest prediction per trip stop current while updates stream in."""
    return _run(
        spark, root, "trip_updates", "predictions", jobs.run_trip_latest_predictions, jobs.read_trip_latest_predictions
    )


def stream_alert_history(spark: SparkSession, root: str) -> DataFrame:
    """Keep one record per alert current while alert snapshots stream in."""
    return _run(spark, root, "service_alerts", "alerts", jobs.run_alert_history, jobs.read_alert_history)


def stream_feed_fetch_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Keep the fetch-gap table current while positions stream in."""
    return _run(spark, root, "vehicle_positions", "fetch-gaps", jobs.run_feed_fetch_gaps, jobs.read_feed_fetch_gaps)
