"""Tells service from pull-outs, pull-ins, rests and empty runs in each vehicle's reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.functions.columns import SECONDS_PER_DAY, haversine_m
from transitflow.operators.sequences import hour_bucket, with_predecessor, with_run_ids

_VEHICLE = ("base64url", "vehicle_id")
_RUN = (*_VEHICLE, "_run")


def vehicle_trip_types(positions: DataFrame, max_silence_s: int = 1800, layover_m: float = 200.0) -> DataFrame:
    """The `trip_type` of every distinct report time of every vehicle.

    Reports on a trip are "In service". An unbroken run of others within a session (one without a silence over
    ``max_silence_s``) is "Pullout" before its first trip, "Pullin" after its last, "Other not in service" in a session
    without trips, and between trips "Layover" if no two of its positions are more than ``layover_m`` apart, else
    "Deadhead". Rows without vehicle, report or fetch time, or dated over a day after their fetch are left out.
    """
    known = positions.where("vehicle_id is not null").where(F.col("timestamp") - F.col("feed_timestamp") <= SECONDS_PER_DAY)
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    spot = F.when(placed, F.struct(F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon")))
    pings = known.groupBy(*_VEHICLE, "timestamp").agg(F.bool_or(F.col("trip_id").isNotNull()).alias("on_trip"), F.collect_set(spot).alias("spots"))
    ordered = with_predecessor(pings, _VEHICLE, ["timestamp"], ["timestamp", "on_trip"], hour_bucket("timestamp"), keep_keys=True)
    ordered = ordered.withColumn("opens", ~F.col("_has_prev") | (F.col("timestamp") - F.col("_prev_timestamp") > max_silence_s))
    starts = F.col("opens") | (F.col("on_trip") != F.col("_prev_on_trip"))
    rows = with_run_ids(ordered, ["timestamp"], starts).select(*_RUN, "_idx", "timestamp", "on_trip", "opens", "spots").checkpoint()

    # A run's number is the place of its first row, so the next run begins one place after its last.
    runs = rows.groupBy(*_RUN).agg(F.max("_idx").alias("last"), F.bool_or("on_trip").alias("on_trip"), F.bool_or("opens").alias("opens"))
    following = runs.select(*_VEHICLE, (F.col("_run") - 1).alias("last"), F.col("opens").alias("next_opens"))
    idle = runs.where("not on_trip").join(following, [*_VEHICLE, "last"], "left")
    after, before = ~F.col("opens"), ~F.coalesce("next_opens", F.lit(True))
    still = _stays_within(rows.where("not on_trip"), layover_m)
    kind = (
        F.when(after & before, F.when(F.coalesce("still", F.lit(True)), "Layover").otherwise("Deadhead"))
        .when(before, "Pullout")
        .when(after, "Pullin")
        .otherwise("Other not in service")
    )
    types = idle.join(still, list(_RUN), "left").select(*_RUN, kind.alias("kind"))
    return rows.join(types, list(_RUN), "left").select(*_VEHICLE, "timestamp", F.coalesce("kind", F.lit("In service")).alias("trip_type"))


def _stays_within(rows: DataFrame, limit_m: float) -> DataFrame:
    """Whether no two positions of a run are more than ``limit_m`` apart, as `still`; runs without a position are left out.

    The box around a run decides most cases. In the rest, the farthest two of a few metres of latitudes are the
    western or eastern end of their latitude, so only these ends are compared.
    """
    spots = rows.select(*_RUN, F.explode("spots").alias("s")).select(*_RUN, "s.lat", "s.lon")
    box = spots.groupBy(*_RUN).agg(*[f(c).alias(f"{name}_{c}") for c in ("lat", "lon") for f, name in ((F.min, "least"), (F.max, "most"))])
    south, north, west, east = (F.col(c) for c in ("least_lat", "most_lat", "least_lon", "most_lon"))
    polar = F.greatest(F.abs(south), F.abs(north))
    level = F.when((south <= 0) & (north >= 0), F.lit(0.0)).otherwise(F.least(F.abs(south), F.abs(north)))
    apart = F.greatest(haversine_m(south, west, north, west), haversine_m(polar, west, polar, east)) > limit_m * 1.000001
    # No distance in the box exceeds its height and its greatest width together.
    close = F.hypot(haversine_m(south, west, north, west), haversine_m(level, west, level, east)) <= limit_m * 0.999
    box = box.select(*_RUN, F.when(apart, False).when(close, True).alias("sure"))
    ends = spots.join(box.where("sure is null").select(*_RUN), list(_RUN)).groupBy(*_RUN, "lat").agg(F.min("lon").alias("west"), F.max("lon").alias("east"))
    ends = ends.groupBy(*_RUN).agg(F.collect_list(F.struct("lat", "west", "east")).alias("ends"))
    far = lambda a: lambda b: haversine_m(a["lat"], a["west"], b["lat"], b["east"]) > limit_m
    checked = ends.select(*_RUN, (~F.exists("ends", lambda a: F.exists("ends", far(a)))).alias("checked"))
    return box.join(checked, list(_RUN), "left").select(*_RUN, F.coalesce("sure", "checked").alias("still"))
