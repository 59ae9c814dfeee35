"""Versioned table folders: each write goes to a new version, readers take the latest complete one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _versions(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    fs, root, jvm = _fs(spark, table)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            # The record of merged dates is written last.
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_dates/_SUCCESS")):
                out.append((int(name[2:]), status.getPath().toString()))
    return sorted(out)


def latest_version(spark: SparkSession, table: str) -> str | None:
    """Path of the newest complete version of ``table``, or None."""
    versions = _versions(spark, table)
    return versions[-1][1] if versions else None


def merged_dates(spark: SparkSession, version: str) -> DataFrame:
    """Folder dates whose rows a version holds, in the column `date`."""
    return spark.read.schema("date date").parquet(f"{version}/_dates")


def next_version(spark: SparkSession, table: str) -> str:
    """Path for the next version of ``table``."""
    fs, root, _ = _fs(spark, table)
    names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
    # Versions that a stopped write left incomplete keep their numbers.
    n = max((int(name[2:]) + 1 for name in names if name.startswith("v=") and name[2:].isdigit()), default=0)
    return f"{table.rstrip('/')}/v={n:010d}"
