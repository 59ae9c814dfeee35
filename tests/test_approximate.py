"""Approximate queries against exact pandas answers, within their stated tolerances."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from transitflow.operators import  vehicles


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.01")


def _rank_ok(values: np.ndarray, got: float, q: float) -> bool:
    """``got`` sits at an ascending rank within 0.01 n + 1 of ceil(q n)."""
    v = np.sort(values)
    n = len(v)
    target = math.ceil(q * n)
    ranks = np.nonzero(np.isclose(v, got, rtol=0, atol=1e-6))[0] + 1
    if len(ranks) == 0:
        return False
    nearest = min(abs(int(r) - target) for r in (ranks.min(), ranks.max()))
    inside = ranks.min() <= target <= ranks.max()
    return inside or nearest <= 0.01 * n + 1


def test_latest_state_keys_and_counts(spark, root):
    vp = spark.read.parquet(f"{root}/vehicle_positions.parquet")
    got = {(r.base64url, r.vehicle_id): (int(r.last_timestamp.timestamp()), int(r.last_fetch.timestamp()), r.pings)
           for r in vehicles.vehicle_latest_state(vp).collect()}
    raw = vp.select("base64url", "vehicle_id", "timestamp", "feed_timestamp").toPandas()
    raw = raw[raw.vehicle_id.notna() & raw.timestamp.notna() & (raw.timestamp <= raw.feed_timestamp + 86400)]
    exp = {}
    for (b, v), g in raw.groupby(["base64url", "vehicle_id"]):
        top = g.sort_values(["timestamp", "feed_timestamp"]).iloc[-1]
        exp[(b, v)] = (int(top.timestamp), int(top.feed_timestamp), len(g))
    assert got == exp
