"""Hand-worked cases for the location models and summaries.

All rows are made up for the test: seven pings of two feeds around the
20:00 New York service-day rollover, with repeated keys and NULL keys.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from transitflow.functions.columns import base64url_of, service_date
from transitflow.operators import checks, locations, staging

DAY = int(dt.datetime(2026, 1, 25, tzinfo=dt.timezone.utc).timestamp())


def t(h, m, s):
    return DAY + h * 3600 + m * 60 + s


# id, feed, feed time, vehicle time, vehicle, trip, route, speed
PINGS = [
    ("p1", "north", t(0, 59, 59), t(0, 59, 59), "V1", "T1", "R1", 10.0),
    ("p2", "north", t(1, 0, 10), t(0, 59, 59), "V1", "T2", "R1", 0.0),
    ("p3", "north", t(1, 0, 30), t(1, 0, 0), "V1", "T2", "R1", 6.0),
    ("p4", "south", t(1, 0, 30), t(1, 0, 0), "V1", "T9", "R9", None),
    ("p5", "north", t(1, 10, 0), None, "V2", "T3", None, 0.0),
    ("p6", "north", t(1, 20, 0), None, "V2", None, None, -1.0),
    ("p7", "north", t(1, 30, 0), t(1, 30, 0), None, "T4", "R1", 2.0),
]


@pytest.fixture(scope="module")
def staged(spark):
    rows = [
        (dt.date(2026, 1, 25), f"https://feeds.example/{feed}/vehicles", ft, pid, trip, route, vid, f"Bus {vid}",
         37.5, -122.1, 90.0, None, speed, 1, "S1", 2, vt, pid)
        for pid, feed, ft, vt, vid, trip, route, speed in PINGS
    ]
    raw = spark.createDataFrame(
        rows,
        "date date, feed_url string, feed_timestamp bigint, entity_id string, trip_id string, route_id string,"
        " vehicle_id string, vehicle_label string, latitude float, longitude float, bearing float,"
        " odometer double, speed float, current_stop_sequence int, stop_id string, current_status int,"
        " timestamp bigint, _uuid string",
    ).withColumn("base64url", base64url_of("feed_url"))
    return staging.stage_feed(raw.select("date", "base64url", *[c for c in raw.columns if c not in ("date", "base64url")]), "vehicle_positions")


def test_service_day_rolls_over_at_20_new_york(spark, staged):
    loc = locations.to_vehicle_locations(staged)
    got = {r.location_ping_id: r.service_date for r in loc.collect()}
    assert got["p1"] == dt.date(2026, 1, 24)
    assert got["p2"] == dt.date(2026, 1, 24)
    assert got["p3"] == dt.date(2026, 1, 25)
    assert got["p5"] is None


def test_service_day_in_summer_time(spark):
    summer = [int(dt.datetime(2026, 7, 1, 23, 59, 59, tzinfo=dt.timezone.utc).timestamp()),
              int(dt.datetime(2026, 7, 2, 0, 0, 0, tzinfo=dt.timezone.utc).timestamp())]
    df = spark.createDataFrame([(s,) for s in summer], "e bigint").select(service_date(F.col("e")).alias("d"))
    assert [r.d for r in df.collect()] == [dt.date(2026, 7, 1), dt.date(2026, 7, 2)]


def test_service_day_does_not_depend_on_session_zone(spark, staged):
    before = sorted((r.location_ping_id, r.service_date) for r in locations.to_vehicle_locations(staged).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = sorted((r.location_ping_id, r.service_date) for r in locations.to_vehicle_locations(staged).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def test_duplicate_flags(spark, staged):
    q = locations.flag_duplicate_locations(locations.to_vehicle_locations(staged))
    got = {r.location_ping_id: (r._row_num, r.is_valid, r.first_instance, r.has_dups) for r in q.collect()}
    assert got == {
        "p1": (1, True, True, True),
        "p2": (2, False, False, True),
        "p3": (1, True, True, True),
        "p4": (2, False, False, True),
        "p5": (1, True, True, True),
        "p6": (2, False, False, True),
        "p7": (1, True, True, False),
    }


def test_fact_keeps_first_ping_of_each_key(spark, staged):
    loc = locations.to_vehicle_locations(staged)
    fact = locations.dedup_vehicle_locations(loc)
    assert sorted(r.location_ping_id for r in fact.collect()) == ["p1", "p3", "p5", "p7"]
    via_flags = locations.valid_vehicle_locations(locations.flag_duplicate_locations(loc))
    assert sorted(fact.collect()) == sorted(via_flags.collect())


def test_not_null_counts(spark, staged):
    loc = locations.to_vehicle_locations(staged)
    got = {r.column: r.failures for r in checks.check_not_null(loc, ["location_ping_id", "event_timestamp", "vehicle_id"]).collect()}
    assert got == {"location_ping_id": 0, "event_timestamp": 2, "vehicle_id": 1}


def test_feed_key_encoding(spark):
    url = "https://feeds.example/?a=~~~>>>???"
    df = spark.createDataFrame([(url,), ("x" * 200,)], "u string").select(base64url_of("u").alias("k"))
    keys = [r.k for r in df.collect()]
    assert keys[0] == "aHR0cHM6Ly9mZWVkcy5leGFtcGxlLz9hPX5-fj4-Pj8_Pw"
    assert "\n" not in keys[1] and "\r" not in keys[1] and "=" not in keys[1]


def test_millisecond_epochs_stay_far_future(spark):
    df = spark.createDataFrame([(1_769_000_000_000,)], "e bigint")
    from transitflow.functions.columns import epoch_to_instant

    year = df.select(F.year(epoch_to_instant("e")).alias("y")).first().y
    assert year > 50_000
