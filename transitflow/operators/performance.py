"""How service ran against its plan: predictions, stop visits, running times and deviations.

Positions and trip updates are separate feeds of one agency, so they meet on the agency and system
that the inventory lists for their keys. Rows are reduced per feed before they meet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitflow.functions.columns import SECONDS_PER_DAY, SECONDS_PER_HOUR, epoch_to_instant

OWNER = ("agency_id", "system_id")
STOP = ("trip_id", "start_date", "sequence", "stop_id")


def _with_owner(rows: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add each agency and system that lists the row's feed; rows of unlisted feeds go."""
    return rows.join(inventory.select(*OWNER, "base64url").distinct(), "base64url").drop("base64url")


def _same(a: DataFrame, b: DataFrame, keys: tuple[str, ...]) -> Column:
    """Equality of all keys, with NULL as a value."""
    return reduce(lambda x, y: x & y, [a[k].eqNullSafe(b[k]) for k in keys])


def _stopped(positions: DataFrame) -> DataFrame:
    """Reports of vehicles at a stop, without those dated over a day after their fetch."""
    known = "current_status = 1 and trip_id is not null and stop_id is not null and current_stop_sequence is not null"
    return positions.where(known).where(F.col("timestamp") - F.col("feed_timestamp") <= SECONDS_PER_DAY)


def stop_times(positions: DataFrame, inventory: DataFrame) -> DataFrame:
    """First and last report at each stop of each trip: `reached` and `left`, in epoch seconds."""
    keys = ("trip_id", "start_date", F.col("current_stop_sequence").alias("sequence"), "stop_id")
    by_feed = _stopped(positions).groupBy("base64url", *keys).agg(F.min("timestamp").alias("reached"), F.max("timestamp").alias("left"))
    return _with_owner(by_feed, inventory).groupBy(*OWNER, *STOP).agg(F.min("reached").alias("reached"), F.max("left").alias("left"))


def prediction_accuracy(trip_updates: DataFrame, positions: DataFrame, inventory: DataFrame) -> DataFrame:
    """Errors of predicted arrivals per agency, system, route and lead time in steps of 5 minutes.

    A prediction counts once however often it is repeated, and only if it was made before the
    vehicle was seen at the stop.
    """
    made = trip_updates.where("trip_id is not null and stop_sequence is not null and stop_id is not null and feed_timestamp is not null and arrival_time != 0")
    made = made.select("base64url", "trip_id", "start_date", F.col("stop_sequence").alias("sequence"), "stop_id", "route_id", "feed_timestamp", "arrival_time")
    made = _with_owner(made, inventory).distinct()
    seen = stop_times(positions, inventory)
    both = made.join(seen, _same(made, seen, OWNER + STOP) & (seen["reached"] >= made["feed_timestamp"]))
    error = F.col("arrival_time") - F.col("reached")
    lead = F.floor((F.col("reached") - F.col("feed_timestamp")) / 300) * 5
    return both.groupBy(made["agency_id"], made["system_id"], "route_id", lead.cast("bigint").alias("lead_min")).agg(
        F.count(F.lit(1)).alias("predictions"), F.avg(error).alias("mean_error_s"), F.avg(F.abs(error)).alias("mean_abs_error_s")
    )


def stop_visits_performed(trip_updates: DataFrame, positions: DataFrame, inventory: DataFrame) -> DataFrame:
    """Planned and performed stops of every trip in the TIDES stop_visits shape.

    Plans and visits are reduced to one row per stop each and grouped together, so a stop that
    only one of them knows stays, and NULL systems and dates group like any value.
    """
    timed = F.when(F.col("arrival_time") != 0, F.col("arrival_time") - F.col("arrival_delay"))
    plan = trip_updates.where("trip_id is not null and stop_sequence is not null and stop_id is not null")
    latest = F.max(F.when(timed.isNotNull(), F.struct("feed_timestamp", (-timed).alias("early"))))
    plan = plan.groupBy("base64url", "trip_id", "start_date", F.col("stop_sequence").alias("sequence"), "stop_id").agg(
        latest.alias("latest"), F.max(F.coalesce(F.col("stop_schedule_relationship") == 1, F.lit(False))).alias("skipped")
    )
    plan = _with_owner(plan, inventory)
    both = plan.unionByName(stop_times(positions, inventory), allowMissingColumns=True)
    stops = both.groupBy(*OWNER, *STOP).agg(*[f(c).alias(c) for f, c in ((F.max, "latest"), (F.max, "skipped"), (F.min, "reached"), (F.max, "left"))])
    visited = F.col("reached").isNotNull()
    order = Window.partitionBy(*OWNER, "trip_id", "start_date", visited).orderBy("reached", "sequence", "stop_id")
    relationship = F.when(F.col("skipped").isNull(), F.lit(None)).when(visited, "Scheduled").when(F.col("skipped"), "Skipped").otherwise("Missing")
    return stops.select(
        *OWNER,
        F.col("trip_id").alias("trip_id_performed"),
        "start_date",
        F.col("sequence").alias("scheduled_stop_sequence"),
        "stop_id",
        F.when(visited, F.row_number().over(order)).alias("trip_stop_sequence"),
        epoch_to_instant(-F.col("latest.early")).alias("schedule_arrival_time"),
        epoch_to_instant("reached").alias("actual_arrival_time"),
        epoch_to_instant("left").alias("actual_departure_time"),
        relationship.alias("schedule_relationship"),
    )


def running_times(positions: DataFrame) -> DataFrame:
    """Seconds between arrivals at consecutive stops, per feed, route, pair of stops and hour of day."""
    trip = ("base64url", "vehicle_id", "trip_id", "start_date", "route_id")
    known = _stopped(positions).where("vehicle_id is not null and start_date is not null")
    arrivals = known.groupBy(*trip, "current_stop_sequence", "stop_id").agg(F.min("timestamp").alias("at"))
    first = arrivals.withColumn("next", F.col("current_stop_sequence") + 1).withColumnsRenamed({"stop_id": "from_stop_id", "at": "begin"}).drop("current_stop_sequence")
    second = arrivals.withColumnsRenamed({"current_stop_sequence": "next", "stop_id": "to_stop_id"})
    runs = first.join(second, _same(first, second, (*trip, "next")) & (second["at"] >= first["begin"]))
    hour = F.floor(F.pmod("begin", F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")
    seconds = F.col("at") - F.col("begin")
    return runs.groupBy(first["base64url"], first["route_id"], "from_stop_id", "to_stop_id", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("runs"), F.avg(seconds).alias("avg_s"), F.median(seconds).alias("median_s")
    )


def schedule_deviation(positions: DataFrame, trip_updates: DataFrame, inventory: DataFrame) -> DataFrame:
    """Each ping with the delay at its stop that trip updates had told by then.

    Pings and delays of a stop are put in one order of time, and each ping takes the last delay
    before it; no ping meets more than one delay. Pings without one stay, with NULLs.
    """
    stop = (*OWNER, "trip_id", "start_date", "current_stop_sequence")
    pings = positions.where("trip_id is not null and current_stop_sequence is not null and timestamp is not null")
    pings = _with_owner(pings.select("base64url", "vehicle_id", *stop[2:], "timestamp").distinct(), inventory).distinct()
    told = trip_updates.where("trip_id is not null and stop_sequence is not null and feed_timestamp is not null and arrival_delay is not null")
    told = told.groupBy("base64url", "trip_id", "start_date", F.col("stop_sequence").alias("current_stop_sequence"), F.col("feed_timestamp").alias("timestamp")).agg(F.min("arrival_delay").alias("delay"))
    told = _with_owner(told, inventory).groupBy(*stop, "timestamp").agg(F.min("delay").alias("delay"))
    both = told.withColumn("told", F.struct("timestamp", "delay")).drop("delay").withColumn("ping", F.lit(False))
    both = both.unionByName(pings.withColumn("ping", F.lit(True)), allowMissingColumns=True)
    before = Window.partitionBy(*stop).orderBy("timestamp", "ping").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = both.withColumn("last", F.last("told", ignorenulls=True).over(before)).where("ping")
    return last.select(
        *OWNER, "vehicle_id", *stop[2:], "timestamp", F.col("last.delay").alias("schedule_deviation"), F.col("last.timestamp").alias("known_since")
    )


def trip_routes(trip_updates: DataFrame, positions: DataFrame, inventory: DataFrame) -> DataFrame:
    """The smallest route of each trip, by agency, system, trip and start date."""
    trip = ("trip_id", "start_date")
    named = [rows.where("trip_id is not null and route_id is not null").select("base64url", *trip, "route_id") for rows in (trip_updates, positions)]
    by_feed = named[0].union(named[1]).groupBy("base64url", *trip).agg(F.min("route_id").alias("route_id"))
    return _with_owner(by_feed, inventory).groupBy(*OWNER, *trip).agg(F.min("route_id").alias("route_id"))


def _with_route(stops: DataFrame, routes: DataFrame) -> DataFrame:
    """Add the route of each stop's trip, or NULL."""
    routes = routes.withColumnRenamed("trip_id", "trip_id_performed")
    keys = (*OWNER, "trip_id_performed", "start_date")
    return stops.join(routes, _same(stops, routes, keys), "left").select(*[stops[c] for c in stops.columns], "route_id")


def headway_deviation(trip_updates: DataFrame, positions: DataFrame, inventory: DataFrame) -> DataFrame:
    """How much longer or shorter than scheduled the gap before each vehicle at a stop was.

    The visits of a route at a stop on a day are put in two orders, as scheduled and as observed, so a vehicle
    that overtook another has different predecessors in them. All stops with a time count in its order, also those
    that were missed or not planned. One row per visited stop; a gap is NULL for the first and for a missing time.
    """
    stops = stop_visits_performed(trip_updates, positions, inventory)
    stops = _with_route(stops, trip_routes(trip_updates, positions, inventory))
    group = (*OWNER, "route_id", "stop_id", "start_date")

    def gap(column: str) -> Column:
        at = F.unix_seconds(column)
        order = Window.partitionBy(*group).orderBy(F.col(column).asc_nulls_last(), "trip_id_performed", "scheduled_stop_sequence")
        return at - F.lag(at).over(order)

    gaps = stops.withColumn("scheduled_headway_s", gap("schedule_arrival_time")).withColumn("actual_headway_s", gap("actual_arrival_time"))
    return gaps.where("actual_arrival_time is not null").select(
        *OWNER, "trip_id_performed", "start_date", "scheduled_stop_sequence", "stop_id", "route_id", "scheduled_headway_s", "actual_headway_s",
        (F.col("actual_headway_s") - F.col("scheduled_headway_s")).alias("headway_deviation"),
    )


def service_performance(trip_updates: DataFrame, positions: DataFrame, inventory: DataFrame, early_s: int = -60, late_s: int = 300) -> DataFrame:
    """Trips planned, run and canceled, stops served and punctuality by agency, system, route and start date.

    Stops are counted per trip first, so each trip counts once in its route's report.
    """
    stops = stop_visits_performed(trip_updates, positions, inventory)
    planned, visited = F.col("schedule_relationship").isNotNull(), F.col("actual_arrival_time").isNotNull()
    late = F.when(visited, F.unix_seconds("actual_arrival_time") - F.unix_seconds("schedule_arrival_time"))
    trip = (*OWNER, "trip_id_performed", "start_date")
    trips = stops.groupBy(*trip).agg(
        F.count_if(planned).alias("stops_planned"),
        F.count_if(planned & visited).alias("stops_served"),
        F.count_if(visited).alias("visits"),
        F.count_if(late < early_s).alias("early_stops"),
        F.count_if(late.between(early_s, late_s)).alias("on_time_stops"),
        F.count_if(late > late_s).alias("late_stops"),
        F.sum(late).alias("late"),
    )
    called_off = trip_updates.where("schedule_relationship = 3 and trip_id is not null").select("base64url", F.col("trip_id").alias("trip_id_performed"), "start_date").distinct()
    called_off = _with_owner(called_off, inventory).distinct().withColumn("canceled", F.lit(1))
    trips = trips.join(called_off, _same(trips, called_off, trip), "left").select(*[trips[c] for c in trips.columns], "canceled")
    counts = ("stops_planned", "stops_served", "early_stops", "on_time_stops", "late_stops")
    total = {c: F.sum(c) for c in counts}
    timed = total["early_stops"] + total["on_time_stops"] + total["late_stops"]
    return _with_route(trips, trip_routes(trip_updates, positions, inventory)).groupBy(*OWNER, "route_id", "start_date").agg(
        F.count_if(F.col("stops_planned") > 0).alias("trips_planned"),
        F.count_if(F.col("visits") > 0).alias("trips_run"),
        F.count("canceled").alias("trips_canceled"),
        *[total[c].alias(c) for c in counts],
        F.try_divide(F.sum("late"), timed).alias("avg_deviation_s"),
    )
