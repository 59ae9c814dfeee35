"""Streaming pipelines over feed archives.

Each ``run_*`` function starts one streaming query from ``source`` (an
archive folder or table file) into ``table`` with its progress and state in
``checkpoint``; the matching ``read_*`` function returns the maintained table.
With the default available-now trigger a run processes everything that has
arrived and stops; rerunning with the same checkpoint processes only new
files.  No watermark is used: late rows are never dropped, so state grows
with the number of keys (use the RocksDB state store for large key sets).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transitflow.functions.columns import epoch_to_instant, utc_date, utc_hour
from transitflow.operators import alerts, locations, staging, trips, vehicles
from transitflow.streaming.sinks import StreamGroup, SumLog, UpsertLog, start_append_stream, start_batch_stream, start_update_stream
from transitflow.streaming.sources import stream_feed

Trigger = dict | None


# Append-only pipelines (Parquet file sink, exactly once).

def run_stage_vehicle_positions(
    spark: SparkSession, source: str, table: str, checkpoint: str, trigger: Trigger = None, max_files: int | None = None
) -> StreamingQuery:
    """Stage newly arrived vehicle-position files and append them to ``table``.

    The table is partitioned by ``partition_date``, so readers of some days
    prune the rest.
    """
    rows = stream_feed(spark, source, "vehicle_positions", with_row_id=True, max_files_per_trigger=max_files)
    return start_append_stream(
        staging.stage_vehicle_positions(rows), table, checkpoint, trigger, partition_by=("partition_date",)
    )


def run_dedup_vehicle_locations(
    spark: SparkSession, source: str, table: str, checkpoint: str, trigger: Trigger = None, max_files: int | None = None
) -> StreamingQuery:
    """Append each (event_timestamp, vehicle_id) key's first arriving ping to the fact table.

    Seen keys live in the streaming deduplication state (checkpointed), so a
    restart never writes a key twice; NULL keys deduplicate like values.
    """
    rows = stream_feed(spark, source, "vehicle_positions", with_row_id=True, max_files_per_trigger=max_files)
    tides = locations.to_vehicle_locations(staging.stage_vehicle_positions(rows))
    return start_append_stream(tides.dropDuplicates(list(locations.DEFAULT_KEYS)), table, checkpoint, trigger)


STAGED_COLUMNS = (
    "partition_date", "feed_base64", "feed_url", "feed_timestamp", "entity_id", "trip_id", "route_id",
    "direction_id", "start_time", "start_date", "schedule_relationship", "vehicle_id", "vehicle_label",
    "license_plate", "latitude", "longitude", "bearing", "odometer", "speed", "current_stop_sequence", "stop_id",
    "current_status", "vehicle_timestamp", "congestion_level", "occupancy_status", "occupancy_percentage", "_uuid",
)


def read_append_table(spark: SparkSession, table: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Rows committed by an append stream (its sink log hides partial writes).

    ``columns`` restores a column order (partition columns come back last).
    """
    df = spark.read.parquet(table)
    return df.select(*columns) if columns else df


def read_staged_positions(spark: SparkSession, table: str) -> DataFrame:
    """The streamed staged positions in their declared column order."""
    return read_append_table(spark, table, STAGED_COLUMNS)


# Keyed results maintained through an upsert log.

FEED_DAY_KEY = ("feed_url", "date")


_IDS = {"vehicle_id": "unique_vehicles", "route_id": "unique_routes", "trip_id": "unique_trips"}


def _feed_day_logs(table: str) -> tuple[SumLog, SumLog]:
    """Totals of each feed and day: of all rows, and of ids seen for the first time."""
    rows = {"total_records": "sum", "_first": "min", "_last": "max", "_speed_sum": "sum", "records_with_speed": "sum"}
    path = table.rstrip("/")
    return SumLog(f"{path}/rows", FEED_DAY_KEY, rows), SumLog(f"{path}/ids", FEED_DAY_KEY, dict.fromkeys(_IDS.values(), "sum"))


def run_feed_summary(
    spark: SparkSession, source: str, table: str, checkpoint: str, trigger: Trigger = None, max_files: int | None = None
) -> StreamGroup:
    """Keep the daily feed summary current, with exact distinct counts.

    One query adds up rows. The other keeps one state row for each id of a feed and day, so that it passes
    on only new ids, which are counted. An update costs as much as its rows and new ids, not as the ids known.
    """
    rows = stream_feed(spark, source, "vehicle_positions", max_files_per_trigger=max_files)
    rows = rows.withColumn("date", utc_date("feed_timestamp"))
    row_log, id_log = _feed_day_logs(table)
    moving = F.col("speed") > 0

    def add_rows(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy(*FEED_DAY_KEY).agg(
            F.count(F.lit(1)).alias("total_records"),
            F.min("feed_timestamp").alias("_first"),
            F.max("feed_timestamp").alias("_last"),
            F.sum(F.when(moving, F.col("speed").cast("double"))).alias("_speed_sum"),
            F.count_if(moving).cast("bigint").alias("records_with_speed"),
        )
        row_log.write_batch(added, batch_id)

    def add_ids(batch: DataFrame, batch_id: int) -> None:
        id_log.write_batch(batch.groupBy(*FEED_DAY_KEY).agg(*[F.count_if(F.col("kind") == kind).alias(name) for kind, name in _IDS.items()]), batch_id)

    named = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("id")) for kind in _IDS]))
    new = rows.select(*FEED_DAY_KEY, named.alias("named")).select(*FEED_DAY_KEY, "named.*").where("id is not null").dropDuplicates()
    return StreamGroup(
        start_batch_stream(rows.select(*FEED_DAY_KEY, "feed_timestamp", "speed"), add_rows, f"{checkpoint}/rows", trigger),
        start_batch_stream(new, add_ids, f"{checkpoint}/ids", trigger),
    )


def read_feed_summary(spark: SparkSession, table: str) -> DataFrame:
    """The maintained daily feed summary."""
    rows, ids = (log.current(spark) for log in _feed_day_logs(table))
    same = rows["feed_url"].eqNullSafe(ids["feed_url"]) & rows["date"].eqNullSafe(ids["date"])
    return rows.join(ids, same, "left").select(
        rows["feed_url"],
        rows["date"],
        "total_records",
        *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in _IDS.values()],
        epoch_to_instant("_first").alias("first_update"),
        epoch_to_instant("_last").alias("last_update"),
        F.when(F.col("records_with_speed") > 0, F.col("_speed_sum") / F.col("records_with_speed")).alias(
            "avg_speed_mps"
        ),
        "records_with_speed",
    )


ACTIVITY_KEY = ("vehicle_id", "vehicle_label", "route_id", "hour")


def run_vehicle_activity(
    spark: SparkSession, source: str, table: str, checkpoint: str, trigger: Trigger = None, max_files: int | None = None
) -> StreamingQuery:
    """Keep hourly vehicle activity current."""
    rows = stream_feed(spark, source, "vehicle_positions", max_files_per_trigger=max_files)
    moving = F.col("speed") > 0
    agg = (
        rows.where(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id", "vehicle_label", "route_id", utc_hour("feed_timestamp").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("updates_per_hour"),
            F.size(F.collect_set("trip_id")).cast("bigint").alias("trips_served"),
            F.sum(F.when(moving, F.col("speed").cast("double"))).alias("_speed_sum"),
            F.count_if(moving).alias("_moving"),
            F.max("speed").alias("max_speed_mps"),
            F.min("latitude").alias("min_lat"),
            F.max("latitude").alias("max_lat"),
            F.min("longitude").alias("min_lon"),
            F.max("longitude").alias("max_lon"),
            F.min("feed_timestamp").alias("_first"),
            F.max("feed_timestamp").alias("_last"),
        )
    )
    return start_update_stream(agg, UpsertLog(table, ACTIVITY_KEY), checkpoint, trigger)


def read_vehicle_activity(spark: SparkSession, table: str) -> DataFrame:
    """The maintained hourly vehicle activity."""
    cur = UpsertLog(table, ACTIVITY_KEY).current(spark)
    return cur.select(
        *ACTIVITY_KEY,
        "updates_per_hour",
        "trips_served",
        F.when(F.col("_moving") > 0, F.col("_speed_sum") / F.col("_moving")).alias("avg_speed_mps"),
        "max_speed_mps",
        "min_lat",
        "max_lat",
        "min_lon",
        "max_lon",
        epoch_to_instant("_first").alias("first_update"),
        epoch_to_instant("_last").alias("last_update"),
    )


VEHICLE_KEY = ("base64url", "vehicle_id")


def run_vehicle_latest_state(
    spark: SparkSession, source: str, table: str, checkpoint: str, trigger: Trigger = None, max_files: int | None = None
) -> StreamingQuery:
    """Keep each vehicle's latest usable report; an older late report never wins."""
    rows = stream_feed(spark, source, "vehicle_positions", max_files_per_trigger=max_files)
    return start_update_stream(vehicles.latest_state_rows(rows), UpsertLog(table, VEHICLE_KEY), checkpoint, trigger)


def read_vehicle_latest_state(spark: SparkSession, table: str) -> DataFrame:
    """The maintained latest state per vehicle."""
    return vehicles.present_latest_state(UpsertLog(table, VEHICLE_KEY).current(spark))


def run_trip_latest_predictions(
    spark: SparkSession, source: str, table: str, checkpoint: str, trigger: Trigger = None, max_files: int | None = None
) -> StreamingQuery:
    """Keep the latest prediction per trip stop; an older late snapshot never wins."""
    rows = stream_feed(spark, source, "trip_updates", max_files_per_trigger=max_files)
    return start_update_stream(trips.latest_prediction_rows(rows), UpsertLog(table, trips.STOP_KEY), checkpoint, trigger)


def read_trip_latest_predictions(spark: SparkSession, table: str) -> DataFrame:
    """The maintained latest prediction per trip stop."""
    return trips.present_predictions(UpsertLog(table, trips.STOP_KEY).current(spark))


ALERT_KEY = ("base64url", "entity_id")


def run_alert_history(
    spark: SparkSession, source: str, table: str, checkpoint: str, trigger: Trigger = None, max_files: int | None = None
) -> StreamingQuery:
    """Keep one record per alert as snapshots arrive, in any order."""
    rows = stream_feed(spark, source, "service_alerts", max_files_per_trigger=max_files)
    parts = alerts.alert_history_parts(rows, distinct_sets=True)
    return start_update_stream(parts, UpsertLog(table, ALERT_KEY), checkpoint, trigger)


def read_alert_history(spark: SparkSession, table: str) -> DataFrame:
    """The maintained alert history."""
    return alerts.present_alert_history(UpsertLog(table, ALERT_KEY).current(spark))


# Fetch gaps: distinct fetches are logged, gaps recomputed for the touched feeds.

def run_feed_fetch_gaps(
    spark: SparkSession, source: str, table: str, checkpoint: str, trigger: Trigger = None, max_files: int | None = None
) -> StreamingQuery:
    """Keep the fetch-gap table current; a late fetch can fill or split an earlier gap.

    Each micro-batch logs its distinct (feed_url, feed_timestamp) fetches and
    then recomputes the gaps of the feeds it touched from their whole fetch
    history, upserting one row per touched feed that carries the feed's gap
    list.  Fetches are tiny next to positions (one per feed and poll).
    """
    rows = stream_feed(spark, source, "vehicle_positions", max_files_per_trigger=max_files)
    fetches = rows.where(F.col("feed_url").isNotNull() & F.col("feed_timestamp").isNotNull()).select(
        "feed_url", "feed_timestamp"
    )
    fetch_log = UpsertLog(f"{table.rstrip('/')}/fetches", ("feed_url", "feed_timestamp"))
    gap_log = UpsertLog(f"{table.rstrip('/')}/gaps", ("feed_url",))

    def process(batch: DataFrame, batch_id: int) -> None:
        fetch_log.write_batch(batch.distinct(), batch_id)
        touched = batch.select("feed_url").distinct()
        history = spark.read.parquet(fetch_log.path).select("feed_url", "feed_timestamp").join(touched, "feed_url", "left_semi")
        gaps = vehicles.feed_fetch_gaps(history)
        per_feed = touched.join(
            gaps.groupBy("feed_url").agg(
                F.collect_list(F.struct("gap_start", "gap_end", "gap_seconds")).alias("gaps")
            ),
            "feed_url",
            "left",
        )
        gap_log.write_batch(per_feed, batch_id)

    writer = fetches.writeStream.option("checkpointLocation", checkpoint)
    return writer.foreachBatch(process).trigger(**(trigger or {"availableNow": True})).start()


def read_feed_fetch_gaps(spark: SparkSession, table: str) -> DataFrame:
    """The maintained fetch-gap table, one row per gap."""
    cur = UpsertLog(f"{table.rstrip('/')}/gaps", ("feed_url",)).current(spark)
    return cur.select("feed_url", F.explode("gaps").alias("g")).select("feed_url", "g.*")
