"""TIDES vehicle locations: mapping, duplicate flags and the fact table.

Duplicates are repeats of the (event_timestamp, vehicle_id) key, NULL being a
value of its own.  The keys are packed into one struct column so that NULLs
group and join as ordinary values and the plan keeps a single hash
partitioning across the window and the join that follow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitflow.functions.columns import epoch_to_instant, service_date

# The 22 columns of the TIDES vehicle_locations table, in order, with the
# types of the nine placeholder columns that have no source yet.
TIDES_COLUMNS = (
    "location_ping_id", "service_date", "event_timestamp", "trip_id_performed", "trip_id_scheduled",
    "trip_stop_sequence", "scheduled_stop_sequence", "vehicle_id", "device_id", "pattern_id", "stop_id",
    "current_status", "latitude", "longitude", "gps_quality", "heading", "speed", "odometer",
    "schedule_deviation", "headway_deviation", "trip_type", "schedule_relationship",
)
PLACEHOLDER_TYPES = {
    "trip_id_scheduled": "string",
    "scheduled_stop_sequence": "int",
    "device_id": "string",
    "pattern_id": "string",
    "gps_quality": "string",
    "schedule_deviation": "int",
    "headway_deviation": "int",
    "trip_type": "string",
    "schedule_relationship": "string",
}
QUALITY_COLUMNS = ("_row_num", "is_valid", "first_instance", "has_dups")
DEFAULT_KEYS = ("event_timestamp", "vehicle_id")


def to_vehicle_locations(
    staged: DataFrame,
    tz: str = "America/New_York",
    offset_hours: int = 4,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Map staged vehicle positions to the 22 TIDES columns.

    No row is dropped.  ``service_date`` is the date in ``tz`` of the report
    time plus ``offset_hours``.  ``current_status`` keeps its stored code.
    Columns named in ``carry`` (for example ``feed_base64``) are kept in front,
    so that deduplication keys can include them.
    """
    source = {
        "location_ping_id": F.col("_uuid"),
        "service_date": service_date(F.unix_seconds("vehicle_timestamp"), tz, offset_hours),
        "event_timestamp": F.col("vehicle_timestamp"),
        "trip_id_performed": F.col("trip_id"),
        "trip_stop_sequence": F.col("current_stop_sequence"),
        "heading": F.col("bearing"),
    }
    cols = [F.col(c) for c in carry]
    for name in TIDES_COLUMNS:
        if name in PLACEHOLDER_TYPES:
            cols.append(F.lit(None).cast(PLACEHOLDER_TYPES[name]).alias(name))
        else:
            cols.append(source.get(name, F.col(name)).alias(name))
    return staged.select(*cols)


def _key_struct(keys: Sequence[str]):
    return F.struct(*[F.col(k) for k in keys])


def hot_keys(rows: DataFrame, keys: Sequence[str], hot_rows: int, most: int = 1000) -> DataFrame:
    """Hashes (`_hash`) of keys with about ``hot_rows`` rows or more, by a frequent-items sketch.

    The sketch needs one pass over the key columns, no shuffle of rows, and returns at most ``most`` keys.
    """
    top = rows.select(F.xxhash64(*keys).alias("_hash")).agg(F.expr(f"approx_top_k(_hash, {most}, {10 * most})").alias("top"))
    return top.select(F.explode("top").alias("t")).where(F.col("t.count") >= hot_rows).select(F.col("t.item").alias("_hash"))


def flag_duplicate_locations(
    locations: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    order_col: str = "location_ping_id",
    bucket_chars: int = 3,
    hot_rows: int = 100_000,
) -> DataFrame:
    """Keep every row; number and flag the repeats of ``keys``.

    ``_row_num`` numbers a key's rows 1..n by ``order_col``; ``is_valid`` and
    ``first_instance`` mark row 1; ``has_dups`` marks every row of a key with
    more than one row.

    One window per key numbers all rows in one shuffle.  A few keys can be very
    hot (untimed pings, placeholder vehicle ids).  Keys that a sketch counts at
    ``hot_rows`` or more are cut by the first ``bucket_chars`` characters of
    ``order_col``: the prefix is monotone in the ordering, so a key's global
    number is its number inside the bucket plus the sizes of the key's earlier
    buckets.  With random row ids a hot key is spread over up to
    16**bucket_chars tasks.  A key that the sketch misses is numbered right, in one task.
    """
    key = _key_struct(keys)
    base_cols = list(locations.columns)
    hot = hot_keys(locations, keys, hot_rows).withColumn("_hot", F.lit(True))
    # At most a thousand hashes, by the sketch's bound.
    keyed = locations.withColumn("_hash", F.xxhash64(*keys)).join(F.broadcast(hot), "_hash", "left").withColumn("_key", key)
    keyed = keyed.withColumn("_bucket", F.when(F.col("_hot"), F.substring(F.col(order_col), 1, bucket_chars)).otherwise(""))
    local = Window.partitionBy("_key", "_bucket")
    numbered = keyed.withColumn("_local_num", F.row_number().over(local.orderBy(order_col))).withColumn("_local_rows", F.count(F.lit(1)).over(local))

    # Only hot keys have sizes of buckets to add up.
    per_key = Window.partitionBy("_key").orderBy("_bucket")
    offsets = (
        keyed.where("_hot")
        .groupBy("_key", "_bucket")
        .agg(F.count(F.lit(1)).alias("_bucket_rows"))
        .withColumn("_offset", F.sum("_bucket_rows").over(per_key) - F.col("_bucket_rows"))
        .withColumn("_key_rows", F.sum("_bucket_rows").over(Window.partitionBy("_key")))
        .select("_key", "_bucket", "_offset", "_key_rows")
    )
    row_num = (F.coalesce("_offset", F.lit(0)) + F.col("_local_num")).cast("bigint")
    return numbered.join(offsets, ["_key", "_bucket"], "left").select(
        *base_cols,
        row_num.alias("_row_num"),
        (row_num == 1).alias("is_valid"),
        (row_num == 1).alias("first_instance"),
        (F.coalesce("_key_rows", "_local_rows") > 1).alias("has_dups"),
    )


def valid_vehicle_locations(flagged: DataFrame) -> DataFrame:
    """The fact table from flagged rows: valid rows, TIDES columns only."""
    return flagged.where("is_valid").select(*TIDES_COLUMNS)


def dedup_vehicle_locations(
    locations: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    order_col: str = "location_ping_id",
) -> DataFrame:
    """One whole row per key: the row with the smallest ``order_col``.

    Gives the same rows as ``valid_vehicle_locations(flag_duplicate_locations(...))``
    with one shuffle: ``row_number() = 1`` is planned as a partial group
    limit before the shuffle (each task keeps one row per key) and a final
    one after it, so a hot key reaches its task as at most one row per input
    task.  NULL keys group as values.  Output columns keep their order.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(order_col))
    return locations.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def dedup_locations_by_feed(locations_with_feed: DataFrame) -> DataFrame:
    """Deduplicate with the feed in the key, so equal ids of different feeds stay apart."""
    return dedup_vehicle_locations(locations_with_feed, keys=("feed_base64",) + DEFAULT_KEYS)


def trips_performed(positions: DataFrame, tz: str = "America/New_York", offset_hours: int = 4) -> DataFrame:
    """Observed trips in the TIDES ``trips_performed`` shape, from raw vehicle positions.

    One row per feed, trip, start date and vehicle over reports with trip,
    vehicle and time, so equal ids of two feeds stay apart.  The trip belongs to
    the service day of its first report, also when it runs past the end of that
    day.  Trips without a start date are told apart by each report's service day.  ``actual_trip_start`` and ``actual_trip_end`` are
    the first and last report times; route and direction come from the
    earliest report (on ties, non-NULL values first, then the smallest); the
    start and end stops are the
    stops of the earliest and latest reports that name one (ties broken by
    stop id).  Repeated reports count once in ``pings`` (distinct report
    times).  One aggregation, partial per task.
    """
    ts = F.col("timestamp")
    rows = positions.where(F.col("trip_id").isNotNull() & F.col("vehicle_id").isNotNull() & ts.isNotNull())
    with_stop = F.col("stop_id").isNotNull()
    out = rows.groupBy(
        "base64url",
        F.coalesce("start_date", F.date_format(service_date(ts, tz, offset_hours), "yyyyMMdd")).alias("_day"),
        F.col("trip_id").alias("trip_id_performed"),
        "vehicle_id",
    ).agg(
        F.min(
            F.struct(
                ts,
                F.col("route_id").isNull(),
                F.col("route_id").alias("route_id"),
                F.col("direction_id").isNull(),
                F.col("direction_id").alias("direction_id"),
            )
        ).alias("_first"),
        F.min(F.when(with_stop, F.struct(ts, F.col("stop_id")))).alias("_start_stop"),
        F.max(F.when(with_stop, F.struct(ts, F.col("stop_id")))).alias("_end_stop"),
        F.min(ts).alias("_start"),
        F.max(ts).alias("_end"),
        F.count_distinct(ts).alias("pings"),
    )
    return out.select(
        service_date(F.col("_start"), tz, offset_hours).alias("service_date"),
        "base64url",
        "trip_id_performed",
        "vehicle_id",
        F.col("_first.route_id").alias("route_id"),
        F.col("_first.direction_id").alias("direction_id"),
        F.col("_start_stop.stop_id").alias("trip_start_stop_id"),
        F.col("_end_stop.stop_id").alias("trip_end_stop_id"),
        epoch_to_instant("_start").alias("actual_trip_start"),
        epoch_to_instant("_end").alias("actual_trip_end"),
        (F.col("_end") - F.col("_start")).alias("duration_s"),
        "pings",
    )
