"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from transitflow.session import scratch_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder in shared storage and read it back.

    This cuts the lineage, so a lost executor never makes earlier steps run again, and a result
    that several later steps read is made once.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
