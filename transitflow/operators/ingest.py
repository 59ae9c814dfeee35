"""Incremental loads: plan archive partitions, find what is stored, copy the rest.

A partition is one (feed_type, date, base64url) folder of a feed archive.  The
plan is a DataFrame, the copy is a Spark job over the source archive pruned to
the planned partitions, and statuses are fixed in a stored table before any
partition is written, so a later listing cannot change them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.operators.catalog import _resolved_requests
from transitflow.schemas import FEED_TYPES
from transitflow.session import scratch_path
from transitflow.sources.archive import read_feed_archive, write_feed_archive
from transitflow.sources.fs import FileSystem, for_each

PARTITION = ("feed_type", "date", "base64url")
PLAN_COLUMNS = ("request_id", "feed_type", "system_id", "base64url", "date", "path")

# <root>/<feed_type>/date=<YYYY-MM-DD>/base64url=<key>/<file>
_PARTITION_PATH = (
    r"^(.*)/(" + "|".join(FEED_TYPES) + r")/date=([0-9]{4}-[0-9]{2}-[0-9]{2})/base64url=([^/]+)/([^/]+)$"
)


def plan_partitions(selection: DataFrame) -> DataFrame:
    """One planned partition per selected feed and day of its window (both ends inclusive).

    Takes ``select_feeds`` rows (only ``ok`` rows are planned) or any
    hand-made selection with the same columns.  A reversed window plans
    nothing; two requests planning one partition each keep their row.
    """
    ok = selection.where(
        (F.col("status") == "ok") & F.col("start_date").isNotNull() & (F.col("start_date") <= F.col("end_date"))
    )
    days = ok.select(
        "request_id",
        "feed_type",
        "system_id",
        F.col("feed_base64").alias("base64url"),
        F.explode(F.sequence("start_date", "end_date")).alias("date"),
    )
    path = F.concat(
        F.col("feed_type"),
        F.lit("/date="),
        F.date_format("date", "yyyy-MM-dd"),
        F.lit("/base64url="),
        F.col("base64url"),
        F.lit("/data.parquet"),
    )
    return days.select(*PLAN_COLUMNS[:-1], path.alias("path"))


def planned_partitions(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Plan partitions straight from requests and the inventory."""
    return plan_partitions(_resolved_requests(requests, inventory))


def list_archive_files(spark: SparkSession, root: str) -> DataFrame:
    """List the files under an archive root as (path, length, modification_time).

    Uses the ``binaryFile`` source with only metadata columns selected, so file
    contents are never read.  A missing root gives an empty listing.
    """
    from pyspark.errors import AnalysisException

    try:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("ignoreMissingFiles", "true")
            .load(root)
        )
    except AnalysisException:
        return spark.createDataFrame([], "path string, length bigint, modification_time timestamp")
    return files.select("path", "length", F.col("modificationTime").alias("modification_time"))


def archive_inventory(files: DataFrame) -> DataFrame:
    """One row per stored partition folder of a file listing.

    Paths outside the ``<root>/<feed_type>/date=<day>/base64url=<key>/<file>``
    layout are ignored.  ``stored`` is true when a file name ends in
    ``.parquet`` (even an empty one); markers and temporary files alone do not
    make a partition stored.
    """
    parts = files.select(
        F.regexp_extract("path", _PARTITION_PATH, 2).alias("feed_type"),
        F.try_to_date(F.regexp_extract("path", _PARTITION_PATH, 3), "yyyy-MM-dd").alias("date"),
        F.regexp_extract("path", _PARTITION_PATH, 4).alias("base64url"),
        F.regexp_extract("path", _PARTITION_PATH, 5).alias("_file"),
        "length",
        "modification_time",
    ).where((F.col("feed_type") != "") & F.col("date").isNotNull())
    return parts.groupBy(*PARTITION).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").cast("bigint").alias("bytes"),
        F.bool_or(F.col("_file").endswith(".parquet")).alias("stored"),
        F.max("modification_time").alias("last_modified"),
    )


def stored_partitions(files: DataFrame) -> DataFrame:
    """(feed_type, date, base64url) of partitions whose folder holds a Parquet file."""
    return archive_inventory(files).where("stored").select(*PARTITION)


def pending_partitions(plan: DataFrame, files: DataFrame) -> DataFrame:
    """Planned partitions the archive does not store yet (left anti join)."""
    return plan.join(stored_partitions(files), list(PARTITION), "left_anti").select(*PLAN_COLUMNS)


def partition_statuses(plan: DataFrame, files: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Status of every distinct planned partition: skipped, loaded or failed.

    ``sources`` maps a feed type to its source archive rows.  A partition is
    skipped when stored, loaded when the source has rows for it (``rows`` is
    their count), else failed.  Sources are semi-joined to the planned
    partitions before counting, so on a partitioned archive dynamic partition
    pruning limits the scan to the planned folders; the count needs no data
    columns, so Parquet answers it from row-group metadata.
    """
    wanted = plan.select(*PARTITION).distinct()
    stored = stored_partitions(files).withColumn("_stored", F.lit(True))
    available = None
    for feed_type, rows in sources.items():
        keys = wanted.where(F.col("feed_type") == feed_type).select("date", "base64url")
        counts = (
            rows.select("date", "base64url")
            .join(keys, ["date", "base64url"], "left_semi")
            .groupBy("date", "base64url")
            .agg(F.count(F.lit(1)).alias("_source_rows"))
            .withColumn("feed_type", F.lit(feed_type))
        )
        available = counts if available is None else available.unionByName(counts)
    joined = wanted.join(stored, list(PARTITION), "left").join(available, list(PARTITION), "left")
    status = (
        F.when(F.col("_stored"), F.lit("skipped"))
        .when(F.col("_source_rows") > 0, F.lit("loaded"))
        .otherwise(F.lit("failed"))
    )
    return joined.select(
        *PARTITION,
        status.alias("status"),
        F.when(status == "loaded", F.col("_source_rows")).otherwise(F.lit(0)).cast("bigint").alias("rows"),
    )


def ingest_partitions(
    spark: SparkSession,
    plan: DataFrame,
    sources: dict[str, DataFrame],
    target_root: str,
    known_files: DataFrame | None = None,
) -> DataFrame:
    """Idempotently copy planned partitions from source archives into ``target_root``.

    Steps: list what the target already stores (plus ``known_files`` if
    given), decide every partition's status and store the status table,
    then write each feed type's loaded partitions to a folder that readers skip and
    rename every partition into place when all are complete.  So a partition is stored whole or
    not at all, and a rerun (or a restart after a stop) skips the stored ones and loads the others.
    Returns the stored status table.
    """
    files = list_archive_files(spark, target_root)
    if known_files is not None:
        files = files.unionByName(known_files.select("path", "length", "modification_time"))
    statuses = partition_statuses(plan, files, sources)
    status_path = scratch_path(spark, "ingest_status")
    statuses.write.mode("errorifexists").parquet(status_path)
    decided = spark.read.parquet(status_path)
    loaded = decided.where(F.col("status") == "loaded").select(*PARTITION)
    fs = FileSystem(spark, target_root)
    run = uuid.uuid4().hex
    incoming, leftovers = (f"{target_root.rstrip('/')}/_{name}-{run}" for name in ("incoming", "leftovers"))
    for feed_type, rows in sources.items():
        todo = loaded.where(F.col("feed_type") == feed_type).select("date", "base64url")
        picked = rows.join(todo, ["date", "base64url"], "left_semi")
        written = write_feed_archive(picked, incoming, feed_type, mode="append")

        def publish(part: str, feed_type=feed_type, written=written) -> None:
            live = f"{target_root.rstrip('/')}/{feed_type}/{part}"
            if fs.exists(live):  # without a Parquet file, as the partition was not stored
                fs.move(live, f"{leftovers}/{feed_type}/{part}")
            fs.move(f"{written}/{part}", live)

        for_each(publish, fs.list_partitions(written))
    fs.delete(incoming)
    return decided


def ingest_summary(statuses: DataFrame) -> DataFrame:
    """Loaded and skipped partitions and a success flag per feed, plus a total row."""
    grouped = statuses.groupingSets([["feed_type", "base64url"], []], "feed_type", "base64url").agg(
        F.grouping_id().alias("_gid"),
        F.count_if(F.col("status") == "loaded").cast("bigint").alias("loaded"),
        F.count_if(F.col("status") == "skipped").cast("bigint").alias("skipped"),
    )
    return grouped.select(
        F.when(F.col("_gid") == 0, F.lit("feed")).otherwise(F.lit("total")).alias("level"),
        "feed_type",
        "base64url",
        "loaded",
        "skipped",
        ((F.col("loaded") + F.col("skipped")) > 0).alias("ok"),
    )


def available_dates(archive: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest folder dates holding rows, per feed key, ranked 1 = latest."""
    from pyspark.sql import Window

    days = archive.select("base64url", "date").distinct()
    rank = F.row_number().over(Window.partitionBy("base64url").orderBy(F.col("date").desc()))
    return days.withColumn("rank", rank.cast("int")).where(F.col("rank") <= n)


def read_sources(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Source archives by feed type, read with their declared schemas."""
    return {t: read_feed_archive(spark, p, t) for t, p in paths.items()}
