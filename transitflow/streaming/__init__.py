"""Structured Streaming versions of the feed pipelines.

Sources are file streams over feed archives (new files are picked up as they
land, in any date order).  Sinks are either Spark's exactly-once Parquet file
sink (append-only results) or an append-only upsert log (``sinks.UpsertLog``) for results
whose rows change as late data arrives.  Every query keeps its progress and
state in a checkpoint folder and resumes from it after a stop.
"""
