"""Grades positions by how far they lie off the motion that the reports around them tell."""

from __future__ import annotations

import warnings
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.functions.columns import EARTH_RADIUS_M, SECONDS_PER_DAY

_PING = ("base64url", "vehicle_id", "trip_id", "timestamp", "latitude", "longitude")
_NEAR = (-3, -2, -1, 1, 2, 3)


def residuals(seconds: np.ndarray, places: np.ndarray, silence_s: float = 900.0) -> tuple[np.ndarray, np.ndarray]:
    """Distance of each place from where its neighbours put it, and their speed.

    `places` has coordinates in metres, in order of time. The speed is the median over all pairs of up to three
    neighbours on each side, and the expected place the median of what each neighbour implies at that speed, so one
    or two bad neighbours don't matter. A place on the line between its two nearest neighbours is right as well. NaN where fewer than two neighbours are within `silence_s`.
    """
    at = np.arange(len(seconds))[:, None] + np.array(_NEAR)
    inside = (at >= 0) & (at < len(seconds))
    at = np.clip(at, 0, len(seconds) - 1)
    inside &= np.abs(seconds[at] - seconds[:, None]) <= silence_s
    times = np.where(inside, seconds[at] - seconds[:, None], np.nan)
    others = np.where(inside[:, :, None], places[at], np.nan)
    with warnings.catch_warnings(), np.errstate(divide="ignore", invalid="ignore"):
        warnings.simplefilter("ignore", RuntimeWarning)  # medians of no value are NaN
        pairs = np.array(list(combinations(range(len(_NEAR)), 2)))
        gaps = times[:, pairs[:, 1]] - times[:, pairs[:, 0]]
        slopes = (others[:, pairs[:, 1]] - others[:, pairs[:, 0]]) / np.where(gaps > 0, gaps, np.nan)[:, :, None]
        speed = np.nanmedian(slopes, axis=1)
        expected = np.nanmedian(others - speed[:, None, :] * times[:, :, None], axis=1)
        # Between the two nearest reports curves matter least.
        before, after = _NEAR.index(-1), _NEAR.index(1)
        share = times[:, before] / (times[:, before] - times[:, after])
        between = others[:, before] + share[:, None] * (others[:, after] - others[:, before])
    return np.fmin(np.hypot(*(places - expected).T), np.hypot(*(places - between).T)), np.hypot(*speed.T)


def vehicle_gps_quality(positions: DataFrame, excellent_m: float = 15.0, good_m: float = 75.0, turning: float = 0.05) -> DataFrame:
    """Grade every distinct position report "Excellent", "Good" or "Poor", with its `residual_m`.

    A report's residual is its distance from the robust local motion of its vehicle on its trip (see `residuals`).
    Vehicles turn, so `turning` times the way to the nearest report is forgiven; up to ``excellent_m`` is
    excellent, up to ``good_m`` good. Positions that are missing, (0, 0) or off the globe are poor. Reports with
    too few others near them in time are good, with a NULL residual. Rows without vehicle or report time are left out.
    Tracks are cut by UTC day, so one holds at most a day of report times, whatever its vehicle id stands for.
    """
    pings = positions.where("vehicle_id is not null and timestamp is not null").select(*_PING).distinct()
    usable = F.coalesce(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180) & ~((F.col("latitude") == 0) & (F.col("longitude") == 0)), F.lit(False))
    kinds = {f.name: f.dataType.simpleString() for f in pings.schema}

    def grade(track: pa.Table) -> pa.Table:
        track = track.sort_by([("timestamp", "ascending"), ("latitude", "ascending"), ("longitude", "ascending")])
        seconds, lat, lon = (track[c].to_numpy().astype(float) for c in ("timestamp", "latitude", "longitude"))
        metre = np.radians(1) * EARTH_RADIUS_M
        east = (lon - lon[0] + 180) % 360 - 180
        off, speed = residuals(seconds, np.column_stack([lat * metre, east * metre * np.cos(np.radians(lat))]))
        gaps = np.abs(np.diff(seconds, prepend=-np.inf, append=np.inf))
        excess = off - turning * speed * np.minimum(gaps[:-1], gaps[1:])
        names = np.select([np.isnan(off), excess <= excellent_m, excess <= good_m], ["Good", "Excellent", "Good"], "Poor")
        return track.select(_PING).append_column("residual_m", pa.array(off, from_pandas=True)).append_column("gps_quality", pa.array(names.tolist(), pa.string()))

    day = F.floor(F.col("timestamp") / SECONDS_PER_DAY).alias("day")
    schema = ", ".join(f"{c} {kinds[c]}" for c in _PING) + ", residual_m double, gps_quality string"
    graded = pings.where(usable).select(*_PING, day).groupBy("base64url", "vehicle_id", "trip_id", "day").applyInArrow(grade, schema)
    return graded.unionByName(pings.where(~usable).withColumns({"residual_m": F.lit(None).cast("double"), "gps_quality": F.lit("Poor")}))
