"""Per-vehicle, per-stop and per-feed sequences built from raw vehicle positions.

All ordered steps go through ``sequences.with_predecessor``, which keeps very
large groups (placeholder vehicle ids, busy feeds) spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.functions.columns import epoch_to_instant, haversine_m, service_date, utc_date
from transitflow.operators.sequences import hour_bucket, with_predecessor, with_run_ids


def _located(positions: DataFrame) -> DataFrame:
    """Rows with vehicle, time and a position that is not the (0, 0) placeholder."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return positions.where(
        F.col("vehicle_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & lat.isNotNull()
        & lon.isNotNull()
        & ~((lat == 0) & (lon == 0))
    )


def vehicle_daily_distance(positions: DataFrame) -> DataFrame:
    """Great-circle distance along each vehicle's distinct points per service day.

    Repeated points are dropped inside the bucketed window (positions rarely
    repeat exactly, so a separate distinct shuffle would cost more).
    """
    points = (
        _located(positions)
        .select(
            "base64url",
            "vehicle_id",
            service_date(F.col("timestamp")).alias("service_date"),
            "timestamp",
            "latitude",
            "longitude",
        )
    )
    group = ["base64url", "vehicle_id", "service_date"]
    ordered = with_predecessor(
        points,
        group,
        ["timestamp", "latitude", "longitude"],
        ["latitude", "longitude"],
        hour_bucket("timestamp"),
        dedupe=True,
    )
    step = F.when(
        F.col("_has_prev"),
        haversine_m(F.col("_prev_latitude"), F.col("_prev_longitude"), F.col("latitude"), F.col("longitude")),
    )
    return ordered.groupBy(*group).agg(
        F.count(F.lit(1)).alias("points"), F.coalesce(F.sum(step), F.lit(0.0)).alias("distance_m")
    )


def gps_jump_pings(positions: DataFrame, max_speed_mps: float = 50.0) -> DataFrame:
    """Points implying a jump faster than ``max_speed_mps`` from the vehicle's previous point."""
    points = _located(positions).select("base64url", "vehicle_id", "timestamp", "latitude", "longitude")
    ordered = with_predecessor(
        points,
        ["base64url", "vehicle_id"],
        ["timestamp", "latitude", "longitude"],
        ["timestamp", "latitude", "longitude"],
        hour_bucket("timestamp"),
        dedupe=True,
    )
    dist = haversine_m(F.col("_prev_latitude"), F.col("_prev_longitude"), F.col("latitude"), F.col("longitude"))
    dt = F.col("timestamp") - F.col("_prev_timestamp")
    return (
        ordered.where(F.col("_has_prev") & (dt > 0))
        .select(
            "base64url",
            "vehicle_id",
            epoch_to_instant("timestamp").alias("timestamp"),
            "latitude",
            "longitude",
            epoch_to_instant("_prev_timestamp").alias("prev_timestamp"),
            dist.alias("distance_m"),
            (dist / dt).alias("implied_speed_mps"),
        )
        .where(F.col("implied_speed_mps") > max_speed_mps)
    )


def vehicle_service_sessions(positions: DataFrame, max_silence_s: int = 1800) -> DataFrame:
    """Periods of continuous reporting per vehicle, split by silences over ``max_silence_s``."""
    # Report times repeat across many snapshots: pre-aggregate them map-side.
    times = (
        positions.where(F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull())
        .select("base64url", "vehicle_id", "timestamp")
        .distinct()
    )
    ordered = with_predecessor(
        times, ["base64url", "vehicle_id"], ["timestamp"], ["timestamp"], hour_bucket("timestamp"), keep_keys=True
    )
    starts = ~F.col("_has_prev") | (F.col("timestamp") - F.col("_prev_timestamp") > max_silence_s)
    sessions = with_run_ids(ordered, ["timestamp"], starts).groupBy("base64url", "vehicle_id", "_run").agg(
        F.min("timestamp").alias("_start"), F.max("timestamp").alias("_end"), F.count(F.lit(1)).alias("pings")
    )
    return sessions.select(
        "base64url",
        "vehicle_id",
        epoch_to_instant("_start").alias("session_start"),
        epoch_to_instant("_end").alias("session_end"),
        "pings",
        (F.col("_end") - F.col("_start")).alias("duration_s"),
    )


def vehicle_trip_segments(positions: DataFrame) -> DataFrame:
    """Maximal runs of one trip (or of no trip) in each vehicle's report history."""
    # (time, trip) pairs repeat across snapshots: pre-aggregate them map-side.
    pairs = (
        positions.where(F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull())
        .select("base64url", "vehicle_id", "timestamp", "trip_id")
        .distinct()
    )
    order = ["timestamp", "trip_id"]
    ordered = with_predecessor(
        pairs, ["base64url", "vehicle_id"], order, ["trip_id"], hour_bucket("timestamp"), keep_keys=True
    )
    starts = ~F.col("_has_prev") | ~F.col("trip_id").eqNullSafe(F.col("_prev_trip_id"))
    segments = with_run_ids(ordered, order, starts).groupBy("base64url", "vehicle_id", "_run").agg(
        F.min("timestamp").alias("_start"),
        F.max("timestamp").alias("_end"),
        F.first("trip_id").alias("trip_id"),
        F.count(F.lit(1)).alias("pings"),
    )
    return segments.select(
        "base64url",
        "vehicle_id",
        epoch_to_instant("_start").alias("segment_start"),
        "trip_id",
        epoch_to_instant("_end").alias("segment_end"),
        "pings",
    )


def stop_visits(positions: DataFrame, stopped_code: int = 1) -> DataFrame:
    """First and last report of each vehicle and trip stopped at each stop."""
    ts = F.col("timestamp")
    rows = positions.where(
        (F.col("current_status") == stopped_code)
        & F.col("vehicle_id").isNotNull()
        & F.col("trip_id").isNotNull()
        & F.col("start_date").isNotNull()
        & F.col("stop_id").isNotNull()
        & ts.isNotNull()
    )
    visits = rows.groupBy("base64url", "vehicle_id", "trip_id", "start_date", "stop_id").agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count_distinct(ts).alias("pings")
    )
    return visits.select(
        "base64url",
        "vehicle_id",
        "trip_id",
        "start_date",
        "stop_id",
        epoch_to_instant("_first").alias("first_seen"),
        epoch_to_instant("_last").alias("last_seen"),
        (F.col("_last") - F.col("_first")).alias("dwell_s"),
        "pings",
    )


def stop_headways(visits: DataFrame) -> DataFrame:
    """Visits and time between consecutive visits per stop and UTC day of arrival.

    Equal arrival times are kept (a headway of 0).  The mean headway telescopes
    to (last - first) / (visits - 1); the longest needs the ordered sequence.
    """
    arrivals = visits.select("base64url", "stop_id", F.unix_seconds("first_seen").alias("_t")).withColumn(
        "date", utc_date(F.col("_t"))
    )
    group = ["base64url", "stop_id", "date"]
    # Equal arrival times may come in any order: every statistic depends only
    # on the sorted values, and a tie yields a headway of 0 either way.
    ordered = with_predecessor(arrivals, group, ["_t"], ["_t"], hour_bucket("_t"))
    gap = F.when(F.col("_has_prev"), F.col("_t") - F.col("_prev__t"))
    out = ordered.groupBy(*group).agg(
        F.count(F.lit(1)).alias("visits"),
        F.min("_t").alias("_first"),
        F.max("_t").alias("_last"),
        F.max(gap).alias("max_headway_s"),
    )
    return out.select(
        *group,
        "visits",
        F.when(F.col("visits") > 1, (F.col("_last") - F.col("_first")) / (F.col("visits") - 1)).alias("avg_headway_s"),
        "max_headway_s",
    )


def feed_fetch_gaps(positions: DataFrame, max_gap_s: int = 300) -> DataFrame:
    """Stretches longer than ``max_gap_s`` between consecutive fetches of a feed."""
    # Every row of a snapshot shares its fetch time: collapse them map-side.
    fetches = (
        positions.where(F.col("feed_url").isNotNull() & F.col("feed_timestamp").isNotNull())
        .select("feed_url", "feed_timestamp")
        .distinct()
    )
    ordered = with_predecessor(
        fetches, ["feed_url"], ["feed_timestamp"], ["feed_timestamp"], F.floor(F.col("feed_timestamp") / 86_400)
    )
    gap = F.col("feed_timestamp") - F.col("_prev_feed_timestamp")
    return ordered.where(F.col("_has_prev") & (gap > max_gap_s)).select(
        "feed_url",
        epoch_to_instant("_prev_feed_timestamp").alias("gap_start"),
        epoch_to_instant("feed_timestamp").alias("gap_end"),
        gap.alias("gap_seconds"),
    )


LATEST_STATE_COLUMNS = (
    "timestamp", "feed_timestamp", "latitude", "longitude", "bearing", "speed", "trip_id", "route_id",
    "stop_id", "current_status",
)


def usable_reports(positions: DataFrame, max_future_s: int = 86_400) -> DataFrame:
    """Reports with vehicle and time, not more than ``max_future_s`` after the fetch."""
    return positions.where(
        F.col("vehicle_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & (F.col("timestamp") <= F.col("feed_timestamp") + max_future_s)
    )


def latest_state_rows(positions: DataFrame) -> DataFrame:
    """Raw latest report per (feed key, vehicle) with a mergeable rank and count."""
    payload = F.struct(*[F.col(c) for c in LATEST_STATE_COLUMNS])
    rank = F.struct(F.col("timestamp"), F.col("feed_timestamp"))
    return (
        usable_reports(positions)
        .groupBy("base64url", "vehicle_id")
        .agg(F.max_by(payload, rank).alias("_row"), F.max(rank).alias("_rank"), F.count(F.lit(1)).alias("pings"))
        .select("base64url", "vehicle_id", "_row.*", "_rank", "pings")
    )


def present_latest_state(raw: DataFrame) -> DataFrame:
    """Latest-state rows shown with UTC instants and the published column names."""
    return raw.select(
        "base64url",
        "vehicle_id",
        epoch_to_instant("timestamp").alias("last_timestamp"),
        epoch_to_instant("feed_timestamp").alias("last_fetch"),
        "latitude",
        "longitude",
        "bearing",
        "speed",
        "trip_id",
        "route_id",
        "stop_id",
        "current_status",
        F.col("pings").cast("bigint").alias("pings"),
    )


def vehicle_latest_state(positions: DataFrame) -> DataFrame:
    """Most recent usable report of every vehicle of every feed, taken as one whole row."""
    return present_latest_state(latest_state_rows(positions))
