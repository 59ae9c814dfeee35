"""Feed archives: reading, writing and compacting.

An archive is Parquet, either a folder tree
``<root>/date=<YYYY-MM-DD>/base64url=<key>/<file>.parquet`` (one folder per
feed type) or a flat table that carries ``date`` and ``base64url`` as
columns.  A flat table is read with the declared schema.  A folder tree is read as its
files are, signed or unsigned, with columns missing or added, and cast to the declared types; Spark fills
the two partition columns from the folder names, and filters on them prune folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from transitflow.functions.columns import base64url_of
from transitflow.schemas import FEED_TYPES, column_names, ddl_of, schema_of, struct_ddl
from transitflow.sources.fs import FileSystem
from transitflow.sources.layout import PARTITION, examine_archive
from transitflow.sources.manifest import commit, current, plain_files, stage_run


def row_id(feed_type: str) -> Column:
    """Stable, deterministic id of an archived row.

    The MD5 of the feed type, the file's path and the row's position inside
    the file.  Identical rows get different ids, rereading unchanged files
    gives the same ids, and (unlike a random UUID) the expression is
    deterministic, so partition pruning and self-joins keep working.
    """
    return F.md5(
        F.concat_ws(
            "|",
            F.lit(feed_type),
            F.col("_metadata.file_path"),
            F.col("_metadata.row_index").cast("string"),
        )
    )


def read_feed_archive(spark: SparkSession, path: str, feed_type: str, with_row_id: bool = False) -> DataFrame:
    """Read one feed archive (all days and feeds) with its declared schema.

    ``path`` is the archive root of one feed type (a partitioned folder tree)
    or a flat Parquet table with ``date`` and ``base64url`` columns.  With
    ``with_row_id`` the row id is added as ``_uuid``: the id stored in the
    files when they carry one (archives written by an ingest do, so ids
    survive compaction and other rewrites), else the id derived from the
    file path and row position.
    """
    if feed_type not in FEED_TYPES:
        raise ValueError(f"unknown feed type {feed_type!r}; expected one of {FEED_TYPES}")
    columns = column_names(feed_type)
    stored_id = F.coalesce(F.col("_uuid"), row_id(feed_type))
    if is_folder_archive(spark, path):
        declared = StructType([f for f in schema_of(feed_type) if f.name not in PARTITION.names])
        layout = examine_archive(spark, path)
        if not with_row_id:
            return layout.read(spark, declared).select(*columns)
        kept = StructType([*declared.fields, StructField("_uuid", StringType())])
        return layout.read(spark, kept, {"_own": stored_id}).select(*columns, F.col("_own").alias("_uuid"))
    if not with_row_id:
        return spark.read.schema(ddl_of(feed_type)).parquet(path).select(*columns)
    df = spark.read.schema(ddl_of(feed_type) + ", _uuid string").parquet(path)
    return df.select(*columns, stored_id.alias("_uuid"))


def read_feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The rows of all feed types below the root of an archive, with row ids; none where a type has no folder."""
    found = {}
    for feed_type in FEED_TYPES:
        path = f"{root.rstrip('/')}/{feed_type}"
        if is_folder_archive(spark, path):
            found[feed_type] = read_feed_archive(spark, path, feed_type, with_row_id=True)
        else:
            found[feed_type] = spark.createDataFrame([], schema_of(feed_type)).withColumn("_uuid", F.lit(None).cast("string"))
    return found


def is_folder_archive(spark: SparkSession, path: str) -> bool:
    """Whether a path holds day folders, not a flat table."""
    fs = FileSystem(spark, path)
    return any(name.startswith("date=") for name in fs.list_dirs(path))


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one of the catalog tables (inventory, requests, file listing)."""
    return spark.read.schema(ddl_of(table)).parquet(path)


def read_inventory_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a published feed inventory: one JSON array of feed objects.

    The file is parsed with the declared inventory schema and the array
    position becomes ``list_position`` (later entries win in the catalog).
    Each file is one value, so this suits the small inventory document, not
    bulk data.
    """
    element = f"array<{struct_ddl('feed_inventory', drop=('list_position',))}>"
    raw = spark.read.text(path, wholetext=True)
    return raw.select(F.posexplode(F.from_json("value", element)).alias("list_position", "f")).select(
        F.col("list_position").cast("bigint"), "f.*"
    )


def with_feed_key(rows: DataFrame) -> DataFrame:
    """Fill a missing ``base64url`` from ``feed_url`` (unpadded URL-safe base64)."""
    return rows.withColumn("base64url", F.coalesce(F.col("base64url"), base64url_of("feed_url")))


def write_feed_archive(rows: DataFrame, root: str, feed_type: str | None = None, mode: str = "replace") -> str:
    """Write feed rows as a folder archive partitioned by day and feed key.

    Rows lacking ``base64url`` get it from ``feed_url``.  Writing uses dynamic
    partition overwrite, so only the (date, base64url) folders present in
    ``rows`` are replaced and every other stored partition stays untouched.
    A rebalance hint clusters rows by partition before writing, so a task
    writes few files per partition; adaptive execution still splits a hot
    feed-day across several tasks instead of sending it to one.
    With ``mode="append"`` new files are added next to whatever the
    partition folders already hold and nothing is removed (used to fill
    partitions that are known not to be stored yet).
    Returns the folder written (``root/feed_type`` when a type is given).
    """
    target = f"{root.rstrip('/')}/{feed_type}" if feed_type else root
    keyed = with_feed_key(rows).hint("rebalance", "date", "base64url")
    if mode == "append":
        keyed.write.mode("append").partitionBy("date", "base64url").parquet(target)
    elif mode == "replace" and current(keyed.sparkSession, target).number:
        _replace_managed(keyed, target)
    elif mode == "replace":
        (
            keyed.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date", "base64url")
            .parquet(target)
        )
    else:
        raise ValueError(f"unknown mode {mode!r}; expected 'replace' or 'append'")
    return target


def _replace_managed(rows: DataFrame, target: str) -> None:
    """Replace the partitions of `rows` in an archive with a manifest, all at once."""
    spark = rows.sparkSession
    parts = rows.select(F.col("date").cast("string").alias("date"), "base64url").distinct()
    days = [row["date"] for row in parts.select("date").distinct().collect()]
    covers = plain_files(spark, target, days).join(parts, ["date", "base64url"], "left_semi")
    commit(spark, target, stage_run(spark, target, rows, covers))


def partition_row_counts(archive: DataFrame) -> DataFrame:
    """Rows per stored (date, base64url) partition of an archive."""
    return archive.groupBy("date", "base64url").agg(F.count(F.lit(1)).alias("rows"))
