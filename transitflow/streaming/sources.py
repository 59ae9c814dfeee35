"""Streaming reads of feed archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.schemas import FEED_TYPES, column_names, ddl_of
from transitflow.sources.archive import row_id

#: New files are taken in micro-batches of about this size, so that tasks stay small however much has arrived.
BATCH_BYTES = 512 << 20


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_feed(
    spark: SparkSession,
    path: str,
    feed_type: str,
    with_row_id: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the rows of a feed archive as its files arrive.

    ``path`` is an archive folder (partitioned by date and feed key, or flat)
    or a single Parquet table file, which is streamed through its folder with a
    file-name filter.  The declared schema is fixed, so a late file with an
    extra column cannot change the stream's schema.  A micro-batch takes up to
    ``max_files_per_trigger`` files, or about ``BATCH_BYTES`` of whole files
    if that is not given.
    """
    if feed_type not in FEED_TYPES:
        raise ValueError(f"unknown feed type {feed_type!r}")
    reader = spark.readStream.schema(ddl_of(feed_type) + (", _uuid string" if with_row_id else ""))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        df = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        df = reader.parquet(path)
    # A folder tree yields the partition columns last; restore the declared
    # order.  A stored row id (written by an ingest) wins over the derived one.
    if with_row_id:
        return df.select(*column_names(feed_type), F.coalesce(F.col("_uuid"), row_id(feed_type)).alias("_uuid"))
    return df.select(*column_names(feed_type))
