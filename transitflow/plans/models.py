"""The model chain: staging, TIDES vehicle locations and the two summaries.

vehicle_positions -> stage_vehicle_positions -> tides_vehicle_locations
    -> tides_vehicle_locations_quality -> tides_vehicle_locations_fact
stage_vehicle_positions -> feed_summary, vehicle_activity
trip_updates -> stage_trip_updates; service_alerts -> stage_service_alerts
feed_inventory -> stage_available_feeds (stored table)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.operators import locations, staging, summaries
from transitflow.plans.tables import catalog_table, feed, publish
from transitflow.schemas import FEED_TYPES


def stage_vehicle_positions(spark: SparkSession, root: str) -> DataFrame:
    """Every archived vehicle position, staged, published as a view."""
    df = staging.stage_vehicle_positions(feed(spark, root, "vehicle_positions", with_row_id=True))
    return publish(df, "stage_vehicle_positions")


def stage_trip_updates(spark: SparkSession, root: str) -> DataFrame:
    """Every archived trip update, staged, published as a view."""
    df = staging.stage_trip_updates(feed(spark, root, "trip_updates", with_row_id=True))
    return publish(df, "stage_trip_updates")


def stage_service_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every archived service-alert row, staged, published as a view."""
    df = staging.stage_service_alerts(feed(spark, root, "service_alerts", with_row_id=True))
    return publish(df, "stage_service_alerts")


def stage_available_feeds(spark: SparkSession, root: str) -> DataFrame:
    """The inventory with day counts, stored as a table (replaced on every run)."""
    df = staging.stage_available_feeds(catalog_table(spark, root, "feed_inventory"))
    return publish(df, "stage_available_feeds", kind="table")


def _staged_positions(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_vehicle_positions(feed(spark, root, "vehicle_positions", with_row_id=True))


def tides_vehicle_locations(spark: SparkSession, root: str) -> DataFrame:
    """Every staged position mapped to TIDES vehicle_locations, published as a view."""
    df = locations.to_vehicle_locations(_staged_positions(spark, root))
    return publish(df, "tides_vehicle_locations")


def tides_vehicle_locations_quality(spark: SparkSession, root: str) -> DataFrame:
    """TIDES locations with duplicate numbers and flags, published as a view."""
    df = locations.flag_duplicate_locations(locations.to_vehicle_locations(_staged_positions(spark, root)))
    return publish(df, "tides_vehicle_locations_quality")


def tides_vehicle_locations_fact(spark: SparkSession, root: str) -> DataFrame:
    """The deduplicated fact table: the lowest ping id of each key survives."""
    df = locations.dedup_vehicle_locations(locations.to_vehicle_locations(_staged_positions(spark, root)))
    return publish(df, "tides_vehicle_locations_fact")


def dedup_locations_by_feed(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated TIDES locations keyed by feed, time and vehicle."""
    tides = locations.to_vehicle_locations(_staged_positions(spark, root), carry=("feed_base64",))
    return locations.dedup_locations_by_feed(tides)


def incremental_vehicle_locations(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the vehicle-position archive into the stored fact table day by day.

    ``table`` defaults to a fresh folder under the checkpoint root; pass the
    same folder again to resume or to merge newly arrived days.
    """
    from transitflow.operators.incremental import merge_archive
    from transitflow.session import scratch_path

    table = table or scratch_path(spark, "incremental-locations")
    return merge_archive(spark, feed(spark, root, "vehicle_positions", with_row_id=True), table)


def tides_trips_performed(spark: SparkSession, root: str) -> DataFrame:
    """Observed trips per service day, trip and vehicle in the TIDES trips_performed shape."""
    return locations.trips_performed(feed(spark, root, "vehicle_positions"))


def feed_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume, coverage and speed per vehicle-position feed, published as a view."""
    return publish(summaries.feed_summary(_staged_positions(spark, root)), "feed_summary")


def vehicle_activity(spark: SparkSession, root: str) -> DataFrame:
    """Hourly activity per vehicle, label and route, published as a view."""
    return publish(summaries.vehicle_activity(_staged_positions(spark, root)), "vehicle_activity")


MODEL_KINDS = (
    ("stage_vehicle_positions", "view"),
    ("stage_trip_updates", "view"),
    ("stage_service_alerts", "view"),
    ("stage_available_feeds", "table"),
    ("tides_vehicle_locations", "view"),
    ("tides_vehicle_locations_quality", "view"),
    ("tides_vehicle_locations_fact", "view"),
    ("feed_summary", "view"),
    ("vehicle_activity", "view"),
)


def build_all_models(spark: SparkSession, root: str) -> DataFrame:
    """Build every model of a folder of tables, publish them, report row counts."""
    feeds = {feed_type: feed(spark, root, feed_type, with_row_id=True) for feed_type in FEED_TYPES}
    return build_models(feeds, catalog_table(spark, root, "feed_inventory"))


def build_models(feeds: dict[str, DataFrame], inventory: DataFrame) -> DataFrame:
    """Build every model after the models it reads, publish them, report row counts.

    ``feeds`` has the rows of each feed type, with row ids.  Views are defined on the published
    upstream views, so the published graph mirrors the dependency order; the inventory table is
    stored.  The report is one lazy union of per-model counts.
    """
    spark = inventory.sparkSession
    for feed_type, rows in feeds.items():
        publish(getattr(staging, f"stage_{feed_type}")(rows), f"stage_{feed_type}")
    publish(staging.stage_available_feeds(inventory), "stage_available_feeds", kind="table")
    staged = spark.table("stage_vehicle_positions")
    tides = publish(locations.to_vehicle_locations(staged), "tides_vehicle_locations")
    quality = publish(locations.flag_duplicate_locations(spark.table("tides_vehicle_locations")), "tides_vehicle_locations_quality")
    publish(locations.valid_vehicle_locations(spark.table("tides_vehicle_locations_quality")), "tides_vehicle_locations_fact")
    publish(summaries.feed_summary(staged), "feed_summary")
    publish(summaries.vehicle_activity(staged), "vehicle_activity")
    del tides, quality
    counts = [
        spark.table(name).select(F.lit(name).alias("model"), F.lit(kind).alias("kind"), F.count(F.lit(1)).alias("rows"))
        for name, kind in MODEL_KINDS
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def run_data_tests(spark: SparkSession, root: str) -> DataFrame:
    """The five declared data tests on the location models, with failure counts."""
    from transitflow.operators import checks

    tides = locations.to_vehicle_locations(_staged_positions(spark, root))
    quality = locations.flag_duplicate_locations(tides)
    fact = locations.dedup_vehicle_locations(tides)
    parts = [
        checks.check_not_null(tides, ["location_ping_id", "event_timestamp", "vehicle_id"], "tides_vehicle_locations"),
        checks.check_unique(fact, "location_ping_id", "tides_vehicle_locations_fact"),
        checks.check_unique(quality, "location_ping_id", "tides_vehicle_locations_quality"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
