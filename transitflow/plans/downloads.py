"""Catalog and download jobs over the inventory, requests and archive listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitflow.operators import catalog, ingest
from transitflow.plans.models import build_models
from transitflow.plans.tables import catalog_table, feed, feed_sources
from transitflow.session import scratch_path
from transitflow.sources.archive import partition_row_counts, read_feed_archive, read_feeds, read_inventory_json
from transitflow.sources.archive import write_feed_archive as write_archive


def _inventory(spark: SparkSession, root: str) -> DataFrame:
    return catalog_table(spark, root, "feed_inventory")


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return catalog_table(spark, root, "feed_requests")


def list_agencies(spark: SparkSession, root: str) -> DataFrame:
    """Agencies and named systems with name, feed count and date range."""
    return catalog.list_agencies(_inventory(spark, root))


def catalog_feeds(spark: SparkSession, root: str) -> DataFrame:
    """The current (last listed) feed of every agency, system and feed type."""
    return catalog.catalog_feeds(_inventory(spark, root))


def feed_url_history(spark: SparkSession, root: str) -> DataFrame:
    """The sequence of URLs listed for each feed slot, current one marked."""
    return catalog.feed_url_history(_inventory(spark, root))


def select_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Download requests resolved to current feeds and date windows, with failure statuses."""
    return catalog.select_feeds(_requests(spark, root), _inventory(spark, root))


def download_size_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Estimated download bytes per selected feed and per request."""
    return catalog.estimate_ingest_size(_requests(spark, root), _inventory(spark, root))


def plan_partitions(spark: SparkSession, root: str) -> DataFrame:
    """One planned archive partition per selected feed and day, with its path."""
    return ingest.planned_partitions(_requests(spark, root), _inventory(spark, root))


def archive_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Stored partition folders of the local archive's file listing."""
    return ingest.archive_inventory(catalog_table(spark, root, "archive_files"))


def pending_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Planned partitions the local archive does not store yet."""
    plan = plan_partitions(spark, root)
    return ingest.pending_partitions(plan, catalog_table(spark, root, "archive_files"))


def download_agency_feeds(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Copy every planned partition the local archive lacks from the feed tables.

    The local archive is described by the ``archive_files`` listing plus
    whatever already sits under ``target`` (a fresh folder under the
    checkpoint root by default).  Returns the stored status table.
    """
    target = target or scratch_path(spark, "local_archive")
    # Sources carry their row ids, which are stored with the copied rows.
    sources = {t: feed(spark, root, t, with_row_id=True) for t in ("vehicle_positions", "trip_updates", "service_alerts")}
    return ingest.ingest_partitions(
        spark,
        plan_partitions(spark, root),
        sources,
        target,
        known_files=catalog_table(spark, root, "archive_files"),
    )


def download_summary(spark: SparkSession, root: str) -> DataFrame:
    """Loaded and skipped partitions per feed and in total for a download run."""
    return ingest.ingest_summary(download_agency_feeds(spark, root))


def available_dates(spark: SparkSession, root: str) -> DataFrame:
    """The ten latest archive days per vehicle-position feed key."""
    return ingest.available_dates(feed(spark, root, "vehicle_positions"))


def write_feed_archive(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write all vehicle positions as a date/feed-key folder archive and count it back."""
    target = target or scratch_path(spark, "archive")
    written = write_archive(feed(spark, root, "vehicle_positions"), target)
    return partition_row_counts(read_feed_archive(spark, written, "vehicle_positions"))


def inventory_archive_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Listed days and records of each current feed against what the archive holds."""
    from transitflow.operators.reconcile import inventory_archive_reconciliation as reconcile

    return reconcile(catalog.catalog_feeds(_inventory(spark, root)), feed_sources(spark, root))


def summarise_download(requests: DataFrame, inventory_file: str, source: str, target: str) -> DataFrame:
    """Load what requests ask for from a published archive, build all models on it and summarise its feeds by day.

    ``inventory_file`` is the published JSON inventory, ``source`` and ``target`` are roots of archives
    with a folder for each feed type. Partitions that the target stores already aren't loaded again, so the
    same call completes a download that was stopped. Planned partitions that the source lacks are left out.
    The result is the published model ``feed_summary`` over all of the target.
    """
    spark = requests.sparkSession
    inventory = read_inventory_json(spark, inventory_file)
    ingest.ingest_partitions(spark, ingest.planned_partitions(requests, inventory), read_feeds(spark, source), target)
    build_models(read_feeds(spark, target), inventory)
    return spark.table("feed_summary")
