"""Bucketed numbering and predecessor helpers against plain pandas, with a hot group."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from transitflow.operators import locations
from transitflow.operators.sequences import with_predecessor, with_run_ids


def _random_rows(n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One group holds about a third of the rows (a placeholder id).
        g = "hot" if rnd.random() < 0.35 else f"g{rnd.randint(0, 40)}"
        rows.append((g, rnd.randint(0, 20_000), rnd.choice(["A", "B", None])))
    return rows


def test_predecessor_and_index_match_pandas(spark):
    rows = list(set(_random_rows()))
    df = spark.createDataFrame(rows, "g string, ts long, trip string")
    out = with_predecessor(df, ["g"], ["ts", "trip"], ["ts", "trip"], F.floor(F.col("ts") / 500), keep_keys=True)
    got = out.select("g", "ts", "trip", "_idx", "_has_prev", "_prev_ts", "_prev_trip").toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "ts", "trip"])
    pdf["_tk"] = pdf["trip"].fillna("")
    pdf["_tn"] = pdf["trip"].notna()
    pdf = pdf.sort_values(["g", "ts", "_tn", "_tk"]).reset_index(drop=True)
    pdf["_idx"] = pdf.groupby("g").cumcount() + 1
    pdf["_prev_ts"] = pdf.groupby("g")["ts"].shift(1)
    pdf["_prev_trip"] = pdf.groupby("g")["trip"].shift(1)
    def as_dict(frame):
        def clean(v):
            return None if pd.isna(v) else v

        return {
            (g, ts, clean(trip)): (int(idx), None if pd.isna(pts) else int(pts), clean(ptrip))
            for g, ts, trip, idx, pts, ptrip in zip(
                frame["g"], frame["ts"], frame["trip"], frame["_idx"], frame["_prev_ts"], frame["_prev_trip"]
            )
        }

    assert as_dict(got) == as_dict(pdf)
    runs = with_run_ids(out, ["ts", "trip"], ~F.col("_has_prev") | ~F.col("trip").eqNullSafe(F.col("_prev_trip")))
    n_runs = runs.select("g", "_run").distinct().count()
    pdf["_new"] = (pdf["_idx"] == 1) | (pdf["trip"].fillna("\0") != pdf["_prev_trip"].fillna("\0"))
    assert n_runs == int(pdf["_new"].sum())


@pytest.mark.parametrize("hot_rows", [1, 60, 100_000])  # all keys are split, some are, none is
def test_bucketed_row_numbers_match_plain_window(spark, hot_rows):
    rnd = random.Random(9)
    rows = []
    for i in range(4000):
        ts = None if rnd.random() < 0.05 else rnd.randint(0, 50)
        vid = "0" if rnd.random() < 0.4 else (None if rnd.random() < 0.05 else f"v{rnd.randint(0, 9)}")
        rows.append((f"{rnd.getrandbits(64):016x}", ts, vid))
    df = spark.createDataFrame(rows, "location_ping_id string, event_timestamp long, vehicle_id string")
    got = locations.flag_duplicate_locations(df, bucket_chars=1, hot_rows=hot_rows).toPandas()
    pdf = pd.DataFrame(rows, columns=["location_ping_id", "event_timestamp", "vehicle_id"])
    pdf["k1"] = pdf["event_timestamp"].fillna(-1)
    pdf["k2"] = pdf["vehicle_id"].fillna("\0")
    pdf = pdf.sort_values(["k1", "k2", "location_ping_id"])
    pdf["_row_num"] = pdf.groupby(["k1", "k2"]).cumcount() + 1
    pdf["has_dups"] = pdf.groupby(["k1", "k2"])["location_ping_id"].transform("size") > 1
    exp = dict(zip(pdf.location_ping_id, zip(pdf._row_num, pdf.has_dups)))
    act = dict(zip(got.location_ping_id, zip(got._row_num, got.has_dups)))
    assert act == exp
    assert (got.is_valid == (got._row_num == 1)).all()
