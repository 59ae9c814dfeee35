"""Recovers the stop paths of routes from trips of which only parts were seen."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.session import scratch_path

_TRIP = ("base64url", "trip_id", "start_date")
_ROUTE = ("base64url", "route_id")


def _text(stops: Column) -> Column:
    return F.array_join(F.transform(stops, lambda s: F.concat_ws(":", s["sequence"], s["stop"])), ">")


def trip_paths(trip_updates: DataFrame) -> DataFrame:
    """Each trip's smallest route and its path: `stops`, one (sequence, stop) for each stop_sequence seen."""
    known = trip_updates.where("trip_id is not null and stop_sequence is not null and stop_id is not null")
    seen = known.groupBy(*_TRIP).agg(F.min("route_id").alias("route_id"), F.array_sort(F.collect_set(F.struct(F.col("stop_sequence").alias("sequence"), F.col("stop_id").alias("stop")))).alias("seen"))
    # Sorted by sequence and stop, so the first of each sequence is its smallest stop.
    first = F.filter("seen", lambda s, k: (k == 0) | (s["sequence"] != F.get(F.col("seen"), k - 1)["sequence"]))
    return seen.select(*_TRIP, "route_id", first.alias("stops"))


class RoutePatterns:
    """The patterns of one route, as paths come in."""

    def __init__(self):
        self.patterns: list[dict[int, str]] = []
        self.using: defaultdict[tuple[int, str], list[int]] = defaultdict(list)

    def join(self, stops: list[tuple[int, str]]) -> int:
        """Add a path to the oldest pattern that shares a stop and has no other stop in its places, or to a new one."""
        shared = sorted({k for stop in stops for k in self.using.get(stop, ())})
        own = next((k for k in shared if all(self.patterns[k].get(place, stop) == stop for place, stop in stops)), len(self.patterns))
        if own == len(self.patterns):
            self.patterns.append({})
        for place, stop in stops:
            if place not in self.patterns[own]:
                self.patterns[own][place] = stop
                self.using[place, stop].append(own)
        return own


def _merge_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the paths of each route, which come one after another.

    Yields (path, pattern, stops) for each path, with its own stops, and (null, pattern, stops) for each finished pattern.
    Only the patterns of the present route are held.
    """
    route, merged = None, RoutePatterns()
    first = TaskContext.get().partitionId() << 40

    def rows(found: list[tuple]) -> pa.RecordBatch:
        path, pattern, sequences, stops = ([row[k] for row in found] for k in range(4))
        return pa.RecordBatch.from_arrays([pa.array(path, pa.int64()), pa.array(pattern, pa.int64()), pa.array(sequences, pa.list_(pa.int32())), pa.array(stops, pa.list_(pa.string()))], ["path", "pattern", "sequences", "stops"])

    def finished() -> pa.RecordBatch:
        ordered = [sorted(pattern.items()) for pattern in merged.patterns]
        return rows([(None, first + k, [place for place, _ in p], [stop for _, stop in p]) for k, p in enumerate(ordered)])

    for batch in batches:
        found = []
        for row in batch.to_pylist():
            if (row["base64url"], row["route_id"]) != route:
                if route is not None:
                    yield finished()
                first += len(merged.patterns)
                route, merged = (row["base64url"], row["route_id"]), RoutePatterns()
            own = merged.join([(s["sequence"], s["stop"]) for s in row["stops"]])
            found.append((row["path"], first + own, None, None))
        yield rows(found)
    if route is not None:
        yield finished()


def trip_stop_patterns(trip_updates: DataFrame) -> DataFrame:
    """One row per trip with the stop pattern it belongs to.

    A trip's path holds the stops that updates named, by sequence. Within a route (NULL is one), paths are taken with
    most stops first, then by text; each joins the oldest pattern that has one of its stops in the same place
    and no other stop in any of its places, and adds its stops to it, or starts a pattern. `pattern_id` is
    the finished pattern as ``sequence:stop`` joined by ``>``. Equal paths are merged once, and a route's paths
    stream through one task in that order, which holds the route's patterns, not its trips.
    """
    spark = trip_updates.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    trips = stored(trip_paths(trip_updates), "trip-paths")
    paths = stored(trips.select(*_ROUTE, "stops").distinct().withColumn("path", F.monotonically_increasing_id()), "distinct-paths")
    order = [*_ROUTE, F.desc(F.size("stops")), _text(F.col("stops")), "stops"]
    merged = stored(paths.repartition(*_ROUTE).sortWithinPartitions(*order).mapInArrow(_merge_paths, "path bigint, pattern bigint, sequences array<int>, stops array<string>"), "stop-patterns")
    whole = F.arrays_zip(F.col("sequences").alias("sequence"), F.col("stops").alias("stop"))
    patterns = merged.where("path is null").select("pattern", _text(whole).alias("pattern_id"), F.size("stops").cast("bigint").alias("pattern_stops"))
    found = paths.join(merged.where("path is not null").select("path", "pattern"), "path").join(patterns, "pattern").withColumnsRenamed({"route_id": "its_route", "base64url": "its_feed", "stops": "its_stops"})
    same = (F.col("base64url") == F.col("its_feed")) & F.col("route_id").eqNullSafe(F.col("its_route")) & (F.col("stops") == F.col("its_stops"))
    return trips.join(found, same).select(*_TRIP, "route_id", "pattern_id", F.size("stops").cast("bigint").alias("stops_seen"), "pattern_stops")
