"""Compaction of a feed archive: fewer, larger files per partition, same rows.

One Spark job rewrites the live files of the archive as a run of its manifest, clustering rows by partition so
that each gets few files while a hot one is still split across tasks. A single commit then makes
the new files live in place of the old ones (see ``transitflow.sources.manifest``), so readers see either all
old or all new files. A run that was stopped before its commit is committed by the next call; one that was
stopped earlier is ignored. Replaced files stay in place for the owner to remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.sources.archive import partition_row_counts, read_feed_archive
from transitflow.sources.layout import examine_archive
from transitflow.sources.manifest import commit, complete_runs, live_paths, stage_run


def stage_compacted(spark: SparkSession, root: str) -> str:
    """Write the compacted copy of all live rows, with every column that files hold; return its run."""
    rows = examine_archive(spark, root).read(spark, extra={"_file": F.col("_metadata.file_path")})
    # The scans of one DataFrame share one listing, so these are exactly the files whose rows are copied.
    path = F.url_decode(F.replace("_file", F.lit("+"), F.lit("%2B")))
    files = rows.select(F.regexp_extract(path, r"(date=[^/]+/base64url=[^/]+/[^/]+)$", 1).alias("file")).distinct()
    return stage_run(spark, root, rows.drop("_file"), files)


def compact_archive(spark: SparkSession, root: str, feed_type: str = "vehicle_positions") -> DataFrame:
    """Compact every (date, base64url) partition of the archive at ``root``; return rows per partition."""
    root = root.rstrip("/")
    stopped = complete_runs(spark, root)
    commit(spark, root, stopped[0] if stopped else stage_compacted(spark, root))
    return partition_row_counts(read_feed_archive(spark, root, feed_type))


def files_per_partition(spark: SparkSession, root: str) -> DataFrame:
    """Live Parquet files per (date, base64url) partition of an archive."""
    from functools import reduce

    listed = [spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(paths).select("path") for _, paths in live_paths(spark, root)]
    part = lambda name: F.regexp_extract("path", f"/{name}=([^/]+)/", 1).alias(name)
    return reduce(DataFrame.union, listed).select(part("date"), part("base64url")).groupBy("date", "base64url").count()
