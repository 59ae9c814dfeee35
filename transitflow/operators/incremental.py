"""Incremental maintenance of the deduplicated TIDES fact table.

The archive arrives as whole folder dates in ascending order.  Each batch of
dates is mapped to TIDES rows, deduplicated within itself, and only keys not
stored yet are written, to a new folder ``<table>/batches/<last date>-<id>``.
After the folder is complete, its dates and path are appended to the log
``<table>/_merged``, which is the commit record:

* the stored table is the union of the logged folders, so a folder left by a
  stopped attempt is never read (and nothing is ever deleted or rewritten);
* a batch whose dates are all logged is skipped, so rerunning it changes
  nothing, and a restart resumes at the first date missing from the log;
* stored rows are never rewritten, so the cost of a merge grows with the
  batch, not with the table.  The existing-key check reads only stored rows
  whose event time falls inside the batch's time range (plus NULL times),
  which Parquet statistics prune.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.functions.columns import epoch_to_instant
from transitflow.operators import locations, staging
from transitflow.sources.fs import FileSystem

KEY = locations.DEFAULT_KEYS


def _merged_log(table: str) -> str:
    return f"{table.rstrip('/')}/_merged"


def _log(spark: SparkSession, table: str) -> DataFrame | None:
    log = _merged_log(table)
    if not FileSystem(spark, table).exists(log):
        return None
    return spark.read.parquet(log)


def merged_dates(spark: SparkSession, table: str) -> set[dt.date]:
    """Folder dates already merged into ``table`` (small: one row per day)."""
    log = _log(spark, table)
    return set() if log is None else {r.date for r in log.select("date").distinct().collect()}


def _merged_folders(spark: SparkSession, table: str) -> list[str]:
    """Committed batch folders (one per merged batch, so a short list)."""
    log = _log(spark, table)
    return [] if log is None else sorted({r.folder for r in log.select("folder").distinct().collect()})


def archive_dates(archive: DataFrame) -> list[dt.date]:
    """Distinct folder dates of an archive in ascending order (one row per day)."""
    return sorted(r.date for r in archive.select("date").distinct().collect() if r.date is not None)


def merge_batch(
    spark: SparkSession,
    archive: DataFrame,
    table: str,
    days: list[dt.date],
    committed: tuple[set[dt.date], list[str]] | None = None,
) -> str | None:
    """Merge whole folder dates of raw positions (with row ids) into the stored table.

    ``committed`` is the (merged dates, batch folders) state read from the log;
    it is read when not given.  Returns the new batch folder, or None when
    every date was merged already.
    """
    days = sorted(days)
    done, folders = committed if committed is not None else (merged_dates(spark, table), _merged_folders(spark, table))
    if set(days) <= done:
        return None
    raw = archive.where(F.col("date").isin(days))
    batch = locations.dedup_vehicle_locations(
        locations.to_vehicle_locations(staging.stage_vehicle_positions(raw))
    )
    if folders:
        # Epoch seconds, not instants: millisecond values are out of Python's date range.
        # Epochs that no instant can hold give untimed keys, which are always compared.
        timed = F.when(epoch_to_instant(F.col("timestamp")).isNotNull(), F.col("timestamp"))
        bounds = raw.agg(F.min(timed).alias("lo"), F.max(timed).alias("hi")).first()
        in_range = F.col("event_timestamp").isNull()
        if bounds.lo is not None:
            in_range = in_range | F.col("event_timestamp").between(
                epoch_to_instant(F.lit(bounds.lo)), epoch_to_instant(F.lit(bounds.hi))
            )
        existing = spark.read.parquet(*folders).where(in_range).select(F.struct(*[F.col(k) for k in KEY]).alias("_k"))
        batch = (
            batch.withColumn("_k", F.struct(*[F.col(k) for k in KEY]))
            .join(existing, "_k", "left_anti")
            .drop("_k")
        )
    folder = f"{table.rstrip('/')}/batches/{days[-1].isoformat()}-{uuid.uuid4().hex}"
    batch.write.mode("errorifexists").parquet(folder)
    spark.createDataFrame([(d, folder) for d in days], "date date, folder string").coalesce(1).write.mode(
        "append"
    ).parquet(_merged_log(table))
    return folder


def merge_archive(spark: SparkSession, archive: DataFrame, table: str, days_per_batch: int = 1) -> DataFrame:
    """Merge every unmerged folder date of ``archive`` in ascending order; return the table.

    ``archive`` holds raw vehicle positions with their row id (``_uuid``).
    Dates are merged ``days_per_batch`` at a time.
    """
    done, folders = merged_dates(spark, table), _merged_folders(spark, table)
    todo = [d for d in archive_dates(archive) if d not in done]
    for i in range(0, len(todo), days_per_batch):
        days = todo[i : i + days_per_batch]
        folder = merge_batch(spark, archive, table, days, committed=(done, folders))
        if folder is not None:
            done, folders = done | set(days), folders + [folder]
    return read_merged_table(spark, table)


def read_merged_table(spark: SparkSession, table: str) -> DataFrame:
    """The stored fact table: the union of the committed batch folders, TIDES columns only."""
    folders = _merged_folders(spark, table)
    if not folders:
        raise ValueError(f"nothing merged into {table} yet")
    return spark.read.parquet(*folders).select(*locations.TIDES_COLUMNS)
