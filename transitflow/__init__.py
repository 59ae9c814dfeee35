"""Spark-native analytics for archived GTFS-Realtime transit feeds.

The package turns feed archives (vehicle positions, trip updates, service
alerts) and the feed inventory into staged tables, TIDES vehicle locations,
summaries, data-quality reports, download plans and streaming tables.  Every
operator is a function from DataFrames to a DataFrame, so Catalyst sees one
logical plan per query and can prune columns, push filters into the Parquet
scan and plan shuffles itself.
"""

__all__ = ["session", "schemas"]
