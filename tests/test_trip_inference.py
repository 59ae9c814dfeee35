"""Stop patterns and trip types that reports alone reveal, on made-up trips."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from transitflow.operators.patterns import trip_stop_patterns
from transitflow.operators.trip_types import vehicle_trip_types
from transitflow.plans.tables import feed

_UPDATE = "base64url string, trip_id string, start_date string, route_id string, stop_sequence int, stop_id string"


def plain_patterns(rows: list[tuple]) -> set[tuple]:
    """Patterns by plain loops over all trips."""
    trips, routes = {}, {}
    for feed_, trip, day, route, place, stop in rows:
        if None not in (trip, place, stop):
            path = trips.setdefault((feed_, trip, day), {})
            path[place] = min(stop, path.get(place, stop))
            routes.setdefault((feed_, trip, day), set()).add(route)
    route_of = {t: min((r for r in found if r is not None), default=None) for t, found in routes.items()}
    text = lambda path: ">".join(f"{k}:{v}" for k, v in sorted(path.items()))
    patterns, joined = {}, {}
    for path in sorted({(t[0], route_of[t], text(p)): p for t, p in trips.items()}.items(), key=lambda x: (-len(x[1]), x[0][2].encode())):
        (feed_, route, name), stops = path
        known = patterns.setdefault((feed_, route), [])
        for pattern in known:
            if any(pattern.get(k) == v for k, v in stops.items()) and all(pattern.get(k, v) == v for k, v in stops.items()):
                break
        else:
            pattern = {}
            known.append(pattern)
        pattern.update(stops)
        joined[feed_, route, name] = pattern
    whole = {t: joined[t[0], route_of[t], text(p)] for t, p in trips.items()}
    return {(*t, route_of[t], text(whole[t]), len(trips[t]), len(whole[t])) for t in trips}


def test_planted_patterns_are_recovered_from_parts(spark):
    chosen = random.Random(5)
    lines = {"r1": "abcdefgh", "r2": "abxdefgh", None: "hgfedcba"}
    rows = []
    for trip in range(120):
        route = chosen.choice([*lines])
        first, last = sorted(chosen.sample(range(9), 2))
        rows += [("f", f"t{trip}", None if trip % 5 else "20260105", route, k, lines[route][k]) for k in range(first, last)]
    found = trip_stop_patterns(spark.createDataFrame(rows * 2, _UPDATE).repartition(7))
    assert {tuple(r) for r in found.collect()} == plain_patterns(rows)
    whole = {r["pattern_id"] for r in found.where("route_id = 'r1' and stops_seen > 6").collect()}
    assert whole == {">".join(f"{k}:{stop}" for k, stop in enumerate("abcdefgh"))}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_patterns_equal_plain_loops(spark, data_dir, folder):
    updates = feed(spark, str(data_dir / folder), "trip_updates")
    rows = updates.select("base64url", "trip_id", "start_date", "route_id", "stop_sequence", "stop_id").distinct().collect()
    found = trip_stop_patterns(updates).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_patterns([tuple(r) for r in rows])


def test_a_planted_day_is_labelled_right(spark):
    # (minute, trip, metres north of the depot)
    day = [(0, None, 0), (5, None, 900), (10, "a", 1000), (20, "a", 5000), (22, None, 5000), (24, None, 5100), (26, "b", 5100), (40, "b", 900)]
    day += [(44, None, 900), (46, None, 1101), (48, "c", 1100), (60, "c", 50), (65, None, 0), (200, None, 0), (300, "d", 0)]
    rows = [("f", "bus", 60 * m + 10**6, 60 * m + 10**6, trip, 40 + north / 111_195.08, -75.0) for m, trip, north in day]
    rows += [("f", None, 1, 1, None, 0.0, 0.0), ("f", "bus", 10**9, 10**6, "late", 1.0, 1.0), ("g", "bus", 10**6, 10**6, None, None, None)]
    table = spark.createDataFrame(rows * 2, "base64url string, vehicle_id string, timestamp long, feed_timestamp long, trip_id string, latitude double, longitude double")
    found = vehicle_trip_types(table.withColumn("latitude", F.col("latitude").cast("float")))
    labels = {(r["base64url"], (r["timestamp"] - 10**6) // 60): r["trip_type"] for r in found.collect()}
    expected = dict.fromkeys([0, 5], "Pullout") | dict.fromkeys([10, 20, 26, 40, 48, 60, 300], "In service") | dict.fromkeys([22, 24], "Layover")
    expected |= dict.fromkeys([44, 46], "Deadhead") | {65: "Pullin", 200: "Other not in service"}
    assert labels == {("f", minute): kind for minute, kind in expected.items()} | {("g", 0): "Other not in service"}
