"""Reconciliation reports between the inventory and the stored feed archives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def archived_feed_days(sources: dict[str, DataFrame]) -> DataFrame:
    """Rows per (feed_type, base64url, folder date) across the feed archives."""
    out = None
    for feed_type, rows in sources.items():
        days = (
            rows.groupBy("base64url", "date")
            .agg(F.count(F.lit(1)).alias("_rows"))
            .withColumn("feed_type", F.lit(feed_type))
        )
        out = days if out is None else out.unionByName(days)
    return out


def inventory_archive_reconciliation(current_feeds: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Listed days and records of each current feed against the archive's content.

    ``missing_days`` counts listed days without rows (0 for a reversed range)
    and ``extra_days`` archived days outside the listed range.
    """
    lo, hi = F.to_date("date_min"), F.to_date("date_max")
    feeds = current_feeds.select(
        "agency_id", "system_id", "feed_type", "base64url", lo.alias("_lo"), hi.alias("_hi"),
        (F.datediff(hi, lo) + 1).cast("bigint").alias("listed_days"),
        F.col("total_records").alias("listed_records"),
    )
    joined = feeds.join(archived_feed_days(sources), ["feed_type", "base64url"], "left")
    in_range = F.col("date").between(F.col("_lo"), F.col("_hi"))
    per_feed = joined.groupBy("agency_id", "system_id", "feed_type", "base64url", "listed_days", "listed_records").agg(
        F.count("date").alias("archived_days"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("archived_rows"),
        F.count_if(in_range).cast("bigint").alias("_in_range"),
    )
    return per_feed.select(
        "agency_id",
        "system_id",
        "feed_type",
        "base64url",
        "listed_days",
        "archived_days",
        "archived_rows",
        (F.greatest(F.col("listed_days"), F.lit(0)) - F.col("_in_range")).alias("missing_days"),
        (F.col("archived_days") - F.col("_in_range")).alias("extra_days"),
        "listed_records",
    )


def trip_coverage_reconciliation(positions: DataFrame, trip_updates: DataFrame, inventory: DataFrame) -> DataFrame:
    """Trips seen in vehicle positions versus trip updates per agency, system and service day.

    Rows belong to every (agency, system) listed with their feed key; a trip is
    a distinct non-NULL (trip_id, start_date).  Trips are deduplicated per
    source before the comparison, so only distinct trips are shuffled.
    """
    owners = inventory.select("base64url", "agency_id", "system_id").distinct()

    def trips(rows: DataFrame, flag: str) -> DataFrame:
        return (
            rows.where(F.col("trip_id").isNotNull() & F.col("start_date").isNotNull())
            .select("base64url", "trip_id", "start_date")
            .distinct()
            .join(owners, "base64url")
            .select("agency_id", "system_id", "start_date", "trip_id", F.lit(1).alias(flag), F.lit(0).alias(
                "_u" if flag == "_p" else "_p"))
        )

    both = trips(positions, "_p").unionByName(trips(trip_updates, "_u"))
    per_trip = both.groupBy("agency_id", "system_id", "start_date", "trip_id").agg(
        F.max("_p").alias("_p"), F.max("_u").alias("_u")
    )
    return per_trip.groupBy("agency_id", "system_id", "start_date").agg(
        F.sum("_p").cast("bigint").alias("in_positions"),
        F.sum("_u").cast("bigint").alias("in_updates"),
        F.sum(F.col("_p") * F.col("_u")).cast("bigint").alias("in_both"),
    )
