"""Analytics jobs over the feed archives: quality, trips, alerts and vehicle sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.operators import alerts, checks, gps_quality, locations, patterns, performance, reconcile, staging, summaries, trip_types, trips, vehicles
from transitflow.plans.tables import catalog_table, feed, publish
from transitflow.session import scratch_path
from transitflow.sources.versions import latest_version, merged_dates, next_version


def _positions(spark: SparkSession, root: str) -> DataFrame:
    return feed(spark, root, "vehicle_positions")


def _updates(spark: SparkSession, root: str) -> DataFrame:
    return feed(spark, root, "trip_updates")


def _alerts(spark: SparkSession, root: str) -> DataFrame:
    return feed(spark, root, "service_alerts")


# Feed-level quality and volume reports.

def trip_updates_feed_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume, snapshots, coverage and mean delay per trip-update feed."""
    return summaries.trip_updates_feed_summary(_updates(spark, root))


def duplicate_rate_by_feed(spark: SparkSession, root: str) -> DataFrame:
    """Key repeats and exact row copies per vehicle-position feed and day."""
    return summaries.duplicate_rate_by_feed(_positions(spark, root))


def feed_daily_staleness(spark: SparkSession, root: str) -> DataFrame:
    """Lag of vehicle report times behind fetch times per feed and day."""
    return summaries.feed_daily_staleness(_positions(spark, root))


def occupancy_by_route_hour(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of reported occupancy status per feed, route and hour."""
    return summaries.occupancy_by_route_hour(_positions(spark, root))


def approx_feed_day_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct vehicles, routes and trips per feed and day."""
    return summaries.approx_feed_day_distinct_counts(_positions(spark, root))


def approx_speed_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile moving speed per feed, route and hour."""
    return summaries.approx_speed_quantiles(_positions(spark, root))


def heavy_vehicle_ids(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vehicle ids with most rows, exposing placeholder ids and skew."""
    return summaries.heavy_vehicle_ids(_positions(spark, root))


def vehicle_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle ids reported by more than one feed."""
    return summaries.vehicle_id_collisions(_positions(spark, root))


def check_location_contract(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the TIDES vehicle_locations rules over all mapped positions."""
    staged = staging.stage_vehicle_positions(feed(spark, root, "vehicle_positions", with_row_id=True))
    return checks.check_location_contract(locations.to_vehicle_locations(staged))


def quarantine_invalid_positions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Split raw positions into a clean table and a quarantine table, in one pass.

    Rows are tagged once and written to ``<target>/status=clean`` and
    ``<target>/status=quarantined``; the two folders are registered as the
    tables ``clean_vehicle_positions`` and ``quarantined_vehicle_positions``.
    Returns the quarantined rows with their reason.
    """
    target = target or scratch_path(spark, "quarantine")
    tagged = checks.tag_quarantine(_positions(spark, root))
    status = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantined"))
    tagged.withColumn("status", status).write.mode("errorifexists").partitionBy("status").parquet(target)
    # One side can be empty and then has no folder, so both are read from the parent.
    stored = spark.read.schema(tagged.withColumn("status", status).schema).parquet(target)
    clean = stored.where("status = 'clean'").drop("reason", "status")
    quarantined = stored.where("status = 'quarantined'").drop("status")
    publish(clean, "clean_vehicle_positions")
    publish(quarantined, "quarantined_vehicle_positions")
    return quarantined


def trip_coverage_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Trips seen in positions versus trip updates per agency, system and service day."""
    return reconcile.trip_coverage_reconciliation(
        _positions(spark, root), _updates(spark, root), catalog_table(spark, root, "feed_inventory")
    )


# Trip updates.

def route_delay_daily(spark: SparkSession, root: str) -> DataFrame:
    """Delay statistics over each stop's final prediction per feed, route and service day."""
    return trips.route_delay_daily(_updates(spark, root))


def approx_delay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 final arrival delay per feed, route and service day."""
    return trips.approx_delay_percentiles(_updates(spark, root))


def trip_cancellations_daily(spark: SparkSession, root: str) -> DataFrame:
    """Canceled and added trips and skipped stops per feed, route and service day."""
    return trips.trip_cancellations_daily(_updates(spark, root))


def trip_latest_predictions(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Upsert trip updates into a stored latest-prediction table and return it.

    The stored table keeps the raw, mergeable form (epochs, ranking and
    counts) in versions under ``table`` (a fresh folder under the checkpoint
    root by default).  Each call merges the trip updates it is given with the
    latest complete version, newest snapshot winning and counts adding up,
    and writes the next version, so an interrupted merge leaves the previous
    version readable.  Folder dates arrive whole, so dates that the table has merged already are
    skipped, and running the same merge again changes nothing.
    """
    table = table or scratch_path(spark, "latest-predictions")
    merged = upsert_versioned(spark, _updates(spark, root), table, trips.latest_prediction_rows, trips.merge_prediction_rows)
    return trips.present_predictions(merged)


def upsert_versioned(spark: SparkSession, updates: DataFrame, table: str, reduce, merge) -> DataFrame:
    """Merge the folder dates of ``updates`` that ``table`` does not hold yet, and write its next version.

    ``reduce`` turns updates into rows of the table, and ``merge`` joins stored and new rows.
    """
    current = latest_version(spark, table)
    dates = updates.select("date").distinct()
    if current is None:
        merged = reduce(updates)
    else:
        done = merged_dates(spark, current)
        known = done.select(F.col("date").alias("_done"))
        new = updates.join(known, F.col("date").eqNullSafe(F.col("_done")), "left_anti")
        if new.isEmpty():
            return spark.read.parquet(current)
        merged = merge(spark.read.parquet(current), reduce(new))
        dates = dates.union(done).distinct()
    target = next_version(spark, table)
    merged.write.mode("errorifexists").parquet(target)
    dates.write.parquet(f"{target}/_dates")
    return spark.read.parquet(target)


# Service alerts.

def alert_history(spark: SparkSession, root: str) -> DataFrame:
    """One record per service alert: publication span, snapshots, entities, period, header."""
    return alerts.alert_history(_alerts(spark, root))


def active_alerts_by_route_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct alerts active per route and day over the archived span."""
    return alerts.active_alerts_by_route_day(_alerts(spark, root))


def alert_effects_daily(spark: SparkSession, root: str) -> DataFrame:
    """Distinct alerts and rows per alert feed, day and effect."""
    return alerts.alert_effects_daily(_alerts(spark, root))


def positions_under_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Pings and vehicles on a route while a route-level alert of its agency was active."""
    return alerts.positions_under_alerts(
        _alerts(spark, root),
        _positions(spark, root),
        catalog_table(spark, root, "feed_inventory"),
    )


# Vehicle and stop sequences.

def vehicle_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Most recent usable report of every vehicle of every feed."""
    return vehicles.vehicle_latest_state(_positions(spark, root))


def vehicle_daily_distance(spark: SparkSession, root: str) -> DataFrame:
    """Distance travelled per vehicle, feed and service day."""
    return vehicles.vehicle_daily_distance(_positions(spark, root))


def gps_jump_pings(spark: SparkSession, root: str) -> DataFrame:
    """Positions implying a jump faster than 50 m/s from the previous one."""
    return vehicles.gps_jump_pings(_positions(spark, root))


def vehicle_trip_segments(spark: SparkSession, root: str) -> DataFrame:
    """Runs of one trip (or none) in each vehicle's report history."""
    return vehicles.vehicle_trip_segments(_positions(spark, root))


def vehicle_service_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Periods of continuous reporting per vehicle, split by 30-minute silences."""
    return vehicles.vehicle_service_sessions(_positions(spark, root))


def stop_visits(spark: SparkSession, root: str) -> DataFrame:
    """First and last sighting, dwell and pings of each vehicle and trip stopped at each stop."""
    return vehicles.stop_visits(_positions(spark, root))


def stop_headways(spark: SparkSession, root: str) -> DataFrame:
    """Visits and headways per stop and day from the observed stop visits."""
    return vehicles.stop_headways(vehicles.stop_visits(_positions(spark, root)))


def feed_fetch_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Outages longer than five minutes between consecutive fetches of a feed."""
    return vehicles.feed_fetch_gaps(_positions(spark, root))


def sample_positions_per_feed_day(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A Bernoulli sample of vehicle positions, ``fraction`` of every (feed, day) stratum.

    Every row is kept independently with the same probability, so each
    stratum is sampled at ``fraction`` and repeated rows are drawn separately.
    The draw is a hash of the row's stable id and the seed, so it does not
    depend on partitioning and the same seed gives the same sample.
    """
    from transitflow.operators.sampling import bernoulli_sample

    return bernoulli_sample(feed(spark, root, "vehicle_positions", with_row_id=True), fraction, seed)


def prediction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Errors of predicted arrivals per agency, system, route and lead time."""
    return performance.prediction_accuracy(feed(spark, root, "trip_updates"), feed(spark, root, "vehicle_positions"), catalog_table(spark, root, "feed_inventory"))


def tides_stop_visits(spark: SparkSession, root: str) -> DataFrame:
    """Planned and performed stops of every trip in the TIDES stop_visits shape."""
    return performance.stop_visits_performed(feed(spark, root, "trip_updates"), feed(spark, root, "vehicle_positions"), catalog_table(spark, root, "feed_inventory"))


def stop_to_stop_running_times(spark: SparkSession, root: str) -> DataFrame:
    """Running times between consecutive stops by route and hour of day."""
    return performance.running_times(feed(spark, root, "vehicle_positions"))


def vehicle_schedule_deviation(spark: SparkSession, root: str) -> DataFrame:
    """How early or late each vehicle was at every ping, as trip updates told it by then."""
    return performance.schedule_deviation(feed(spark, root, "vehicle_positions"), feed(spark, root, "trip_updates"), catalog_table(spark, root, "feed_inventory"))


def _performance_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return feed(spark, root, "trip_updates"), feed(spark, root, "vehicle_positions"), catalog_table(spark, root, "feed_inventory")


def stop_headway_deviation(spark: SparkSession, root: str) -> DataFrame:
    """How much longer or shorter than scheduled the gap before each vehicle was."""
    return performance.headway_deviation(*_performance_inputs(spark, root))


def service_performance_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily service report per agency and route: trips, stops served and punctuality."""
    return performance.service_performance(*_performance_inputs(spark, root))


def trip_stop_patterns(spark: SparkSession, root: str) -> DataFrame:
    """The stop pattern of every trip, recovered from partly seen trips."""
    return patterns.trip_stop_patterns(feed(spark, root, "trip_updates"))


def vehicle_trip_types(spark: SparkSession, root: str) -> DataFrame:
    """Whether each vehicle was in service, pulling out or in, resting or running empty at each report."""
    return trip_types.vehicle_trip_types(_positions(spark, root))


def vehicle_gps_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct position report graded by its distance from the motion around it."""
    return gps_quality.vehicle_gps_quality(_positions(spark, root))
