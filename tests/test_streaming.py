"""Streaming pipelines fed in steps, with late files and restarts from the checkpoint."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from frames import compare, spark_comparable
from transitflow.operators import locations, staging, vehicles
from transitflow.sources.archive import read_feed_archive
from transitflow.streaming import jobs, sources
from transitflow.streaming.sinks import run_to_end


def _feed(spark, data_dir, feed_type):
    return read_feed_archive(spark, str(data_dir / "sf0.001" / f"{feed_type}.parquet"), feed_type)


def _arrive(rows, folder, days):
    """Drop the rows of some folder dates into the streamed archive (as new files)."""
    rows.where(F.col("date").isin(days)).write.mode("append").partitionBy("date", "base64url").parquet(folder)


def _days(rows):
    return sorted(r.date for r in rows.select("date").distinct().collect())


def _run_in_steps(spark, rows, tmp_root, start):
    """Late dates first, then the rest in two steps; each step restarts from the checkpoint."""
    source, table, ckpt = f"{tmp_root}/source", f"{tmp_root}/table", f"{tmp_root}/ckpt"
    days = _days(rows)
    steps = [days[len(days) // 2:], days[: len(days) // 4], days[len(days) // 4: len(days) // 2]]
    for step in steps:
        _arrive(rows, source, step)
        run_to_end(start(spark, source, table, ckpt))
    # A rerun with nothing new must change nothing.
    run_to_end(start(spark, source, table, ckpt))
    return table


def _same(actual, expected):
    problem = compare(spark_comparable(actual), spark_comparable(expected))
    assert problem is None, problem


def test_totals_count_a_replayed_batch_once_and_survive_folding(spark, tmp_root):
    from transitflow.streaming.sinks import SumLog

    log = SumLog(f"{tmp_root}/log", ["k"], {"n": "sum", "low": "min"}, snapshot_every=2)
    for batch_id, rows in enumerate([[("a", 1, 5)], [("a", 2, 3), (None, 1, 1)], [("a", 4, 9)], [(None, 8, 0)]]):
        for _ in range(2):  # the second time as after a failure
            log.write_batch(spark.createDataFrame(rows, "k string, n long, low int"), batch_id)
    assert {tuple(r) for r in log.current(spark).collect()} == {("a", 7, 3), (None, 9, 0)}


def test_only_new_ids_reach_the_distinct_counts(spark, data_dir, tmp_root):
    """Rows that repeat known ids add nothing to the log of ids."""
    rows = _feed(spark, data_dir, "vehicle_positions")
    source, table, ckpt = f"{tmp_root}/source", f"{tmp_root}/table", f"{tmp_root}/ckpt"
    for _ in range(2):
        _arrive(rows, source, _days(rows)[:3])
        run_to_end(jobs.run_feed_summary(spark, source, table, ckpt))
    batches = spark.read.parquet(f"{table}/ids").groupBy("_batch").agg(F.sum("unique_vehicles")).collect()
    assert len(batches) == 1


def test_stream_latest_state_equals_batch(spark, data_dir, tmp_root):
    rows = _feed(spark, data_dir, "vehicle_positions")
    table = _run_in_steps(spark, rows, tmp_root, jobs.run_vehicle_latest_state)
    got = jobs.read_vehicle_latest_state(spark, table)
    exp = vehicles.vehicle_latest_state(rows)
    cols = ["base64url", "vehicle_id", "last_timestamp", "last_fetch", "pings"]
    _same(got.select(*cols), exp.select(*cols))


def test_stream_fetch_gaps_equal_batch(spark, data_dir, tmp_root):
    rows = _feed(spark, data_dir, "vehicle_positions")
    table = _run_in_steps(spark, rows, tmp_root, jobs.run_feed_fetch_gaps)
    _same(jobs.read_feed_fetch_gaps(spark, table), vehicles.feed_fetch_gaps(rows))


def test_stream_staging_neither_loses_nor_repeats(spark, data_dir, tmp_root):
    rows = _feed(spark, data_dir, "vehicle_positions")
    table = _run_in_steps(spark, rows, tmp_root, jobs.run_stage_vehicle_positions)
    got = jobs.read_staged_positions(spark, table)
    assert got.count() == rows.count()
    assert got.select("_uuid").distinct().count() == rows.count()
    drop = ["_uuid"]
    expected = staging.stage_vehicle_positions(rows.withColumn("_uuid", F.lit("x")))
    _same(got.drop(*drop), expected.drop(*drop))


def test_stream_dedup_writes_each_key_once(spark, data_dir, tmp_root):
    rows = _feed(spark, data_dir, "vehicle_positions")
    table = _run_in_steps(spark, rows, tmp_root, jobs.run_dedup_vehicle_locations)
    got = jobs.read_append_table(spark, table)
    keys = rows.select("timestamp", "vehicle_id").distinct().count()
    assert got.count() == keys
    assert got.select(F.struct(*locations.DEFAULT_KEYS)).distinct().count() == keys
    assert got.columns == list(locations.TIDES_COLUMNS)


@pytest.mark.parametrize("n", [1])
def test_upsert_log_replay_is_idempotent(spark, tmp_root, n):
    from transitflow.streaming.sinks import UpsertLog

    log = UpsertLog(f"{tmp_root}/log", ["k"])
    batch = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    log.write_batch(batch, 0)
    log.write_batch(spark.createDataFrame([("a", 5)], "k string, v int"), 1)
    log.write_batch(spark.createDataFrame([("a", 5)], "k string, v int"), 1)  # replay after a failure
    assert sorted(map(tuple, log.current(spark).collect())) == [("a", 5), ("b", 2)]
    log.snapshot(spark, 1)
    log.write_batch(spark.createDataFrame([("b", 7), ("c", 1)], "k string, v int"), 2)
    assert sorted(map(tuple, log.current(spark).collect())) == [("a", 5), ("b", 7), ("c", 1)]


def test_many_new_files_are_taken_in_several_micro_batches(spark, data_dir, tmp_root, monkeypatch):
    rows = _feed(spark, data_dir, "vehicle_positions")
    source, table = f"{tmp_root}/source", f"{tmp_root}/table"
    rows.repartition(3).write.parquet(source)
    size = sum(f.stat().st_size for f in Path(source.removeprefix("file:")).glob("*.parquet"))
    monkeypatch.setattr(sources, "BATCH_BYTES", size // 2)
    run_to_end(jobs.run_vehicle_latest_state(spark, source, table, f"{tmp_root}/ckpt"))
    assert spark.read.parquet(table).select("_batch").distinct().count() > 1
    key = ["base64url", "vehicle_id", "last_timestamp", "last_fetch", "pings"]
    _same(jobs.read_vehicle_latest_state(spark, table).select(key), vehicles.vehicle_latest_state(rows).select(key))
