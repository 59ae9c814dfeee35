"""Planted noise on a made-up winding route is told apart."""

from __future__ import annotations

import math
import random
from collections import Counter

from transitflow.operators.gps_quality import vehicle_gps_quality


def test_planted_noise_levels_are_told_apart(spark):
    chosen = random.Random(8)
    planted, rows = {}, []
    for k in range(600):
        north, east = 8.0 * 30 * k, 1500 * math.sin(k / 12)
        noise = chosen.choices([3, 45, 900], [8, 1, 1])[0]
        way = chosen.random() * 2 * math.pi
        north, east = north + noise * math.cos(way), east + noise * math.sin(way)
        lat = 40 + north / 111_195
        planted[30 * k] = noise
        rows.append(("f", "bus", "t", 30 * k, lat, -75 + east / 111_195 / math.cos(math.radians(lat))))
    odd = [("f", "lone", None, 5, 40.0, -75.0), ("f", "lone", None, 10**6, 0.0, 0.0), ("f", "lone", None, 7 * 10**6, None, 1.0), ("f", None, None, 5, 1.0, 1.0)]
    table = spark.createDataFrame((rows + odd) * 2, "base64url string, vehicle_id string, trip_id string, timestamp long, latitude double, longitude double")
    found = vehicle_gps_quality(table).collect()
    assert len(found) == len(rows) + 3
    grades = Counter((planted[r["timestamp"]], r["gps_quality"]) for r in found if r["vehicle_id"] == "bus")
    for noise, grade in ((3, "Excellent"), (45, "Good"), (900, "Poor")):
        share = grades[noise, grade] / sum(n for (level, _), n in grades.items() if level == noise)
        assert share > 0.8, (noise, grades)
    assert sorted((r["timestamp"], r["gps_quality"]) for r in found if r["vehicle_id"] == "lone") == [(5, "Good"), (10**6, "Poor"), (7 * 10**6, "Poor")]
