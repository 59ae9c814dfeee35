"""Access to a folder of stored tables, one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitflow.schemas import FEED_TYPES
from transitflow.session import checkpoint_root
from transitflow.sources.archive import read_feed_archive, read_table


def table_path(root: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def feed(spark: SparkSession, root: str, feed_type: str, with_row_id: bool = False) -> DataFrame:
    """One feed archive table with its declared schema."""
    return read_feed_archive(spark, table_path(root, feed_type), feed_type, with_row_id=with_row_id)


def catalog_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the catalog tables (inventory, requests, file listing) with its declared schema."""
    return read_table(spark, table_path(root, name), name)


def feed_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three feed tables by feed type."""
    return {t: feed(spark, root, t) for t in FEED_TYPES}


def publish(df: DataFrame, name: str, kind: str = "view") -> DataFrame:
    """Expose a result under ``name``: a temporary view, or a stored table replaced whole."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind == "table":
        # Each run stores a new version under the shared checkpoint root and
        # repoints the (external) table at it; earlier versions' files are
        # left in place, so a reader of the old version is never cut off.
        import uuid

        location = f"{checkpoint_root(df.sparkSession)}/tables/{name}/{uuid.uuid4().hex}"
        df.write.mode("overwrite").option("path", location).saveAsTable(name)
        return df.sparkSession.table(name)
    raise ValueError(f"unknown kind {kind!r}; expected 'view' or 'table'")
