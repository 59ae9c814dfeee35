"""Reusable column expressions.

All are compositions of built-in Spark functions, so they stay inside
whole-stage code generation.  Day and hour buckets use epoch arithmetic and
therefore do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
SECONDS_PER_HOUR = 3_600
EARTH_RADIUS_M = 6_371_008.8  # mean Earth radius used by the distance rules

# Largest magnitude of epoch seconds that still fits a microsecond timestamp.
_MAX_EPOCH_SECONDS = 9_223_372_036_854


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_instant(c: Column | str) -> Column:
    """Epoch seconds to a UTC instant; NULL stays NULL.

    Values that are really milliseconds become far-future instants, as the
    staging rules require.  Values too large for a timestamp become NULL
    instead of failing the whole job.
    """
    c = _col(c)
    return F.when(F.abs(c) <= F.lit(_MAX_EPOCH_SECONDS), F.timestamp_seconds(c))


def utc_date(epoch: Column | str) -> Column:
    """Calendar date (UTC) of epoch seconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(_col(epoch) / SECONDS_PER_DAY).cast("int"))


def utc_hour(epoch: Column | str) -> Column:
    """Epoch seconds truncated to the UTC hour, as an instant."""
    c = _col(epoch)
    return epoch_to_instant(c - F.pmod(c, F.lit(SECONDS_PER_HOUR)))


def _utc_wall_clock(epoch: Column) -> Column:
    """Epoch seconds as a zone-less UTC wall-clock timestamp (TIMESTAMP_NTZ)."""
    days = F.floor(epoch / SECONDS_PER_DAY).cast("int")
    secs = F.pmod(epoch, F.lit(SECONDS_PER_DAY))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(days, F.lit(0), F.lit(0), secs)


def service_date(epoch: Column | str, tz: Column | str = "America/New_York", offset_hours: int = 4) -> Column:
    """Transit service day of a vehicle report.

    The calendar date in ``tz`` of the report time *plus* ``offset_hours``, so
    with the defaults the service day rolls over at 20:00 New York time.
    ``tz`` may be a zone name or a column holding one.  NULL in, NULL out.
    """
    c = _col(epoch)
    zone = F.lit(tz) if isinstance(tz, str) else tz
    shifted = F.when(F.abs(c) <= F.lit(_MAX_EPOCH_SECONDS), c + F.lit(offset_hours * SECONDS_PER_HOUR))
    return F.to_date(F.convert_timezone(F.lit("UTC"), zone, _utc_wall_clock(shifted)))


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1.cast("double")), F.radians(lat2.cast("double"))
    dphi = p2 - p1
    dlmb = F.radians(lon2.cast("double")) - F.radians(lon1.cast("double"))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def base64url_of(text: Column | str) -> Column:
    """UTF-8 text as unpadded URL-safe base64 ('-' and '_' for '+' and '/').

    Spark's ``base64`` wraps long output with line breaks; they are removed
    together with the padding.
    """
    return F.translate(F.base64(F.encode(_col(text), "UTF-8")), "+/=\r\n", "-_")
