"""The feed catalog: agencies, current feeds, request resolution and estimates.

The inventory lists every feed an agency ever published; a later entry for
the same (agency, system, feed type) slot supersedes earlier ones, but the
superseded entries still widen the agency's date range and supply names.
NULL ``system_id`` is a value of its own throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOT = ("agency_id", "system_id", "feed_type")


def catalog_feeds(inventory: DataFrame) -> DataFrame:
    """The current feed of every (agency, system, feed type) slot: the last listed entry.

    All inventory columns are returned unchanged.
    """
    cols = inventory.columns
    return (
        inventory.groupBy(*[F.col(c).alias(f"_{c}") for c in SLOT])
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("list_position")).alias("_row"))
        .select("_row.*")
    )


def list_agencies(inventory: DataFrame, sort: bool = True) -> DataFrame:
    """Agencies and their named systems with name, feed count and date range.

    One grouping-sets aggregation over the whole inventory (superseded entries
    included): the (agency) set gives agency rows, the (agency, system) set
    system rows; rows of a NULL system count toward their agency only.
    """
    d_min, d_max = F.to_date("date_min"), F.to_date("date_max")
    grouped = inventory.groupingSets([["agency_id"], ["agency_id", "system_id"]], "agency_id", "system_id").agg(
        F.grouping("system_id").alias("_agency_level"),
        F.min_by("agency_name", "list_position").alias("_agency_name"),
        F.min_by("system_name", "list_position").alias("_system_name"),
        F.count_distinct(F.struct("system_id", "feed_type")).alias("feed_count"),
        F.min(d_min).alias("date_min"),
        F.max(d_max).alias("date_max"),
    )
    is_agency = F.col("_agency_level") == 1
    out = grouped.where(is_agency | F.col("system_id").isNotNull()).select(
        F.when(is_agency, F.lit("agency")).otherwise(F.lit("system")).alias("level"),
        "agency_id",
        F.when(is_agency, F.lit(None).cast("string")).otherwise(F.col("system_id")).alias("system_id"),
        F.when(is_agency, F.col("_agency_name"))
        .otherwise(F.coalesce(F.nullif(F.col("_system_name"), F.lit("")), F.col("system_id")))
        .alias("name"),
        "feed_count",
        "date_min",
        "date_max",
    )
    if sort:
        out = out.orderBy(
            F.col("agency_id").asc_nulls_last(),
            (F.col("level") == "system").asc(),
            F.col("system_id").asc_nulls_first(),
        )
    return out


def _resolved_requests(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Requests joined to the catalog, keeping the chosen feed's inventory columns.

    Internal form shared by ``select_feeds`` and ``estimate_ingest_size``.
    """
    agencies = list_agencies(inventory, sort=False)
    agency_range = agencies.where(F.col("level") == "agency").select(
        F.col("agency_id").alias("_a_id"), F.col("date_min").alias("_a_min"), F.col("date_max").alias("_a_max")
    )
    system_range = agencies.where(F.col("level") == "system").select(
        F.col("agency_id").alias("_s_agency"),
        F.col("system_id").alias("_s_id"),
        F.col("date_min").alias("_s_min"),
        F.col("date_max").alias("_s_max"),
    )
    req = (
        requests.select(
            "request_id",
            F.col("agency_id").alias("_r_agency"),
            F.col("system_id").alias("_r_system"),
            F.to_date("start_date").alias("_r_start"),
            F.to_date("end_date").alias("_r_end"),
        )
        .join(agency_range, F.col("_r_agency") == F.col("_a_id"), "left")
        .join(
            system_range,
            (F.col("_r_agency") == F.col("_s_agency")) & (F.col("_r_system") == F.col("_s_id")),
            "left",
        )
    )
    status = (
        F.when(F.col("_a_id").isNull(), F.lit("unknown_agency"))
        .when(F.col("_r_system").isNotNull() & F.col("_s_id").isNull(), F.lit("unknown_system"))
        .otherwise(F.lit("ok"))
    )
    req = req.withColumn("status", status)
    slots = catalog_feeds(inventory).select(
        F.col("agency_id").alias("_c_agency"),
        F.col("system_id").alias("_c_system"),
        "feed_type",
        F.col("url").alias("feed_url"),
        F.col("base64url").alias("feed_base64"),
        F.to_date("date_min").alias("feed_date_min"),
        F.to_date("date_max").alias("feed_date_max"),
        "total_bytes",
    )
    chosen = (F.col("status") == "ok") & (F.col("_r_agency") == F.col("_c_agency")) & (
        F.col("_r_system").isNull() | (F.col("_r_system") == F.col("_c_system"))
    )
    joined = req.join(slots, chosen, "left")
    open_window = F.col("_r_start").isNull() | F.col("_r_end").isNull()
    named = F.col("_r_system").isNotNull()
    ok = F.col("status") == "ok"
    start = F.when(ok, F.when(open_window, F.when(named, F.col("_s_min")).otherwise(F.col("_a_min"))).otherwise(F.col("_r_start")))
    end = F.when(ok, F.when(open_window, F.when(named, F.col("_s_max")).otherwise(F.col("_a_max"))).otherwise(F.col("_r_end")))
    return joined.select(
        "request_id",
        F.col("_r_agency").alias("agency_id"),
        F.col("_c_system").alias("system_id"),
        "feed_type",
        "feed_url",
        "feed_base64",
        start.alias("start_date"),
        end.alias("end_date"),
        F.when(ok, (start < F.col("_a_min")) | (end > F.col("_a_max"))).alias("out_of_range"),
        "status",
        "feed_date_min",
        "feed_date_max",
        "total_bytes",
    )


SELECTION_COLUMNS = (
    "request_id", "agency_id", "system_id", "feed_type", "feed_url", "feed_base64",
    "start_date", "end_date", "out_of_range", "status",
)


def select_feeds(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Resolve download requests to current feeds and date windows.

    Unknown agencies (ids compare exactly) and unknown systems give one row
    with NULL feed columns; otherwise one row per current feed of the agency
    (all systems) or of the named system.  Without both dates the window is the
    system's range when one is named, else the agency's.  ``out_of_range``
    always compares with the agency's range.
    """
    return _resolved_requests(requests, inventory).select(*SELECTION_COLUMNS)


def estimate_ingest_size(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Estimated download bytes per selected feed and per request.

    ``bytes_per_day`` floors the feed's listed bytes over its listed day count
    (at least 1); the estimate multiplies it by the window's day count, which
    is not clipped to the feed's own dates and can be 0 or negative.
    """
    ok = _resolved_requests(requests, inventory).where(F.col("status") == "ok")
    num_days = (F.datediff("end_date", "start_date") + 1).cast("bigint")
    days_available = (F.datediff("feed_date_max", "feed_date_min") + 1).cast("bigint")
    out = ok.select(
        "request_id",
        "system_id",
        "feed_type",
        "feed_base64",
        "start_date",
        "end_date",
        num_days.alias("num_days"),
        F.col("total_bytes"),
        days_available.alias("_days_available"),
    )
    out = out.withColumn(
        "bytes_per_day", F.expr("total_bytes div greatest(_days_available, 1)")
    ).withColumn("estimated_bytes", F.col("bytes_per_day") * F.col("num_days"))
    return out.select(
        "request_id",
        "system_id",
        "feed_type",
        "feed_base64",
        "start_date",
        "end_date",
        "num_days",
        "bytes_per_day",
        "estimated_bytes",
        F.sum("estimated_bytes").over(Window.partitionBy("request_id")).alias("request_total_bytes"),
    )


def feed_url_history(inventory: DataFrame) -> DataFrame:
    """The sequence of feed URLs listed for each slot, with the current one marked."""
    per_url = inventory.groupBy(*SLOT, "url").agg(
        F.min("list_position").alias("first_position"),
        F.max("list_position").alias("last_position"),
        F.count(F.lit(1)).alias("entries"),
    )
    slot = Window.partitionBy(*SLOT)
    return per_url.select(
        *SLOT,
        "url",
        F.row_number().over(slot.orderBy("first_position", "url")).cast("int").alias("version"),
        "first_position",
        "last_position",
        "entries",
        (F.col("last_position") == F.max("last_position").over(slot)).alias("is_current"),
    )
