"""Jobs: each composes operators over a folder of stored tables.

A job takes ``(spark, root)``, where ``root`` holds one Parquet table per name
(``vehicle_positions.parquet``, ``feed_inventory.parquet`` ...), and returns a
DataFrame.  Jobs whose contract includes storing or publishing a result do so
as part of the call.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB reference SQL stored beside the jobs, used by the tests."""
    return resources.files("transitflow.plans").joinpath("sql", f"{name}.sql").read_text()
