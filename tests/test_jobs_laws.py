"""Laws of the jobs over the sample tables: counts, idempotence, samples, splits."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from transitflow.operators import checks, incremental, locations, staging
from transitflow.operators.sampling import bernoulli_sample
from transitflow.plans import analytics, models
from transitflow.sources.archive import read_feed_archive


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def raw(spark, root):
    return read_feed_archive(spark, f"{root}/vehicle_positions.parquet", "vehicle_positions", with_row_id=True)


def test_quality_and_fact_laws(spark, raw):
    tides = locations.to_vehicle_locations(staging.stage_vehicle_positions(raw))
    quality = locations.flag_duplicate_locations(tides)
    n = raw.count()
    keys = raw.select("timestamp", "vehicle_id").distinct().count()
    assert tides.count() == n and quality.count() == n
    per_key = quality.groupBy("event_timestamp", "vehicle_id").agg(
        F.count_if("is_valid").alias("v"), F.count(F.lit(1)).alias("n"), F.bool_or("has_dups").alias("d")
    )
    assert per_key.where("v != 1").count() == 0
    assert per_key.where("d != (n > 1)").count() == 0
    fact = locations.dedup_vehicle_locations(tides)
    assert fact.count() == keys
    assert fact.select("location_ping_id").distinct().count() == keys
    again = locations.dedup_vehicle_locations(locations.to_vehicle_locations(staging.stage_vehicle_positions(raw.repartition(7))))
    assert sorted(map(tuple, fact.collect())) == sorted(map(tuple, again.collect()))


def test_row_ids_are_unique_and_stable(spark, raw):
    ids = raw.select("_uuid")
    assert ids.distinct().count() == raw.count()
    assert sorted(r[0] for r in ids.collect()) == sorted(r[0] for r in raw.select("_uuid").collect())


def test_feed_dedup_by_feed_is_at_least_fact(spark, root):
    by_feed = models.dedup_locations_by_feed(spark, root).count()
    fact = models.tides_vehicle_locations_fact(spark, root).count()
    assert by_feed >= fact


def test_incremental_merge_matches_fact_and_resumes(spark, raw, tmp_root):
    table = f"{tmp_root}/facts"
    days = incremental.archive_dates(raw)
    # Merge the first half, "stop" after writing but before logging a batch,
    # then resume; then rerun an already merged day.
    for d in days[: len(days) // 2]:
        incremental.merge_batch(spark, raw, table, [d])
    stray = raw.where(F.col("date") == days[len(days) // 2]).limit(5)
    stray.write.parquet(f"{table}/batches/{days[len(days) // 2]}-stopped-attempt")
    merged = incremental.merge_archive(spark, raw, table)
    assert incremental.merged_dates(spark, table) == set(days)
    before = sorted(map(tuple, merged.collect()))
    incremental.merge_batch(spark, raw, table, [days[1]])
    after = sorted(map(tuple, incremental.read_merged_table(spark, table).collect()))
    assert before == after
    merged = incremental.read_merged_table(spark, table)
    tides = locations.to_vehicle_locations(staging.stage_vehicle_positions(raw))
    key = F.struct("event_timestamp", "vehicle_id")
    assert merged.count() == tides.select(key).distinct().count()
    assert merged.select(key).distinct().count() == merged.count()


def test_sample_is_reproducible_and_within_bounds(spark, raw):
    a = bernoulli_sample(raw, 0.01, seed=3)
    b = bernoulli_sample(raw.repartition(5), 0.01, seed=3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    strata = raw.groupBy("feed_url", F.col("date")).agg(F.count(F.lit(1)).alias("n"))
    kept = a.groupBy("feed_url", "date").agg(F.count(F.lit(1)).alias("k"))
    for r in strata.join(kept, ["feed_url", "date"], "left").collect():
        k = r.k or 0
        assert abs(k - 0.01 * r.n) <= 4 * math.sqrt(0.0099 * r.n) + 1
    assert set(a.columns) == set(raw.columns) - {"_uuid"}


def test_quarantine_splits_every_row(spark, root, tmp_root):
    quarantined = analytics.quarantine_invalid_positions(spark, root, target=f"{tmp_root}/q")
    clean = spark.table("clean_vehicle_positions")
    total = spark.read.parquet(f"{root}/vehicle_positions.parquet").count()
    assert quarantined.count() + clean.count() == total
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    assert set(r.reason for r in quarantined.select("reason").distinct().collect()) <= set(checks.QUARANTINE_REASONS)


def test_contract_check_counts_planted_violations(spark):
    from transitflow.operators.locations import PLACEHOLDER_TYPES, TIDES_COLUMNS

    # Made-up locations: one trip with sequences 2, 3, 5 and a few bad values.
    rows = [
        ("a", "T1", 2, 91.0, 0.0, 10.0, -1.0, "Stopped at", 1),
        ("b", "T1", 3, 45.0, 181.0, 361.0, float("nan"), "Parked", 2),
        ("c", "T1", 5, None, None, None, None, None, 3),
        ("d", "T2", 1, 10.0, 10.0, 10.0, 1.0, "In transit to", 4),
    ]
    df = spark.createDataFrame(
        rows, "location_ping_id string, trip_id_performed string, trip_stop_sequence int, latitude float,"
        " longitude float, heading float, speed float, current_status string, t int"
    )
    df = df.withColumn("service_date", F.lit("2026-01-10").cast("date")).withColumn(
        "event_timestamp", F.timestamp_seconds("t")
    ).withColumn("odometer", F.lit(None).cast("double")).withColumn("vehicle_id", F.lit("v")).withColumn(
        "stop_id", F.lit("s")
    )
    for c, t in PLACEHOLDER_TYPES.items():
        df = df.withColumn(c, F.lit(None).cast(t))
    got = {r.rule: r.failures for r in checks.check_location_contract(df.select(*TIDES_COLUMNS)).collect()}
    assert got["latitude_range"] == 1
    assert got["longitude_range"] == 1
    assert got["heading_range"] == 1
    assert got["speed_nonnegative"] == 2
    assert got["current_status_values"] == 1
    assert got["stop_sequence_start"] == 1
    assert got["stop_sequence_gaps"] == 1
    assert got["gps_quality_values"] == 0 and got["scheduled_sequence_increasing"] == 0


def test_merge_with_an_epoch_beyond_all_instants_adds_no_key_twice(spark, root, tmp_root):
    from transitflow.operators import incremental
    from transitflow.sources.archive import read_feed_archive

    raw = read_feed_archive(spark, f"{root}/vehicle_positions.parquet", "vehicle_positions", with_row_id=True)
    row = raw.where("timestamp is not null and vehicle_id is not null").limit(1)
    day = lambda n: F.date_add(F.lit("2026-01-01").cast("date"), n)
    # Made up: the same ping in two days, and on the second day also an epoch in nanoseconds.
    odd = row.withColumn("timestamp", F.lit(1_767_225_600_000_000_000).cast(raw.schema["timestamp"].dataType))
    made = row.withColumn("date", day(0)).union(row.withColumn("date", day(1))).union(odd.withColumn("date", day(1)))
    path = f"{tmp_root}/made"
    made.write.parquet(path)
    merged = incremental.merge_archive(spark, spark.read.parquet(path), f"{tmp_root}/fact")
    assert merged.count() == 2
