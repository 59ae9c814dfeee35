"""Archive writing, reading, ingest and compaction round trips in fresh folders."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from transitflow.operators import ingest
from transitflow.operators.compaction import compact_archive, files_per_partition
from transitflow.sources.archive import partition_row_counts, read_feed_archive, write_feed_archive
from transitflow.sources.fs import FileSystem
from transitflow.sources.layout import examine_archive


def _positions(spark, data_dir):
    return read_feed_archive(spark, str(data_dir / "sf0.001" / "vehicle_positions.parquet"), "vehicle_positions")


def _multiset(df):
    return sorted(map(lambda r: tuple(r), df.collect()), key=repr)


def test_archive_round_trip_keeps_every_row(spark, data_dir, tmp_root):
    rows = _positions(spark, data_dir)
    target = write_feed_archive(rows, tmp_root, "vehicle_positions")
    back = read_feed_archive(spark, target, "vehicle_positions")
    assert _multiset(back) == _multiset(rows)


def test_missing_key_is_derived_from_url(spark, data_dir, tmp_root):
    rows = _positions(spark, data_dir).limit(50).withColumn("base64url", F.lit(None).cast("string"))
    back = read_feed_archive(spark, write_feed_archive(rows, tmp_root), "vehicle_positions")
    assert back.where(F.col("base64url").isNull()).count() == 0


def test_rewrite_replaces_only_written_partitions(spark, data_dir, tmp_root):
    rows = _positions(spark, data_dir)
    target = write_feed_archive(rows, tmp_root, "vehicle_positions")
    day = rows.select(F.min("date")).first()[0]
    write_feed_archive(rows.where(F.col("date") == day).limit(1), tmp_root, "vehicle_positions")
    back = read_feed_archive(spark, target, "vehicle_positions")
    assert back.where(F.col("date") != day).count() == rows.where(F.col("date") != day).count()
    assert back.where(F.col("date") == day).count() == 1


def test_partition_filters_reach_the_scan(spark, data_dir, tmp_root):
    target = write_feed_archive(_positions(spark, data_dir), tmp_root, "vehicle_positions")
    q = read_feed_archive(spark, target, "vehicle_positions", with_row_id=True).where(F.col("date") == "2026-01-10")
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan


def test_ingest_is_idempotent(spark, data_dir, tmp_root):
    root = str(data_dir / "sf0.001")
    inv = spark.read.parquet(f"{root}/feed_inventory.parquet")
    req = spark.read.parquet(f"{root}/feed_requests.parquet")
    plan = ingest.planned_partitions(req, inv)
    sources = {t: read_feed_archive(spark, f"{root}/{t}.parquet", t) for t in ("vehicle_positions", "trip_updates", "service_alerts")}
    first = ingest.ingest_partitions(spark, plan, sources, tmp_root)
    loaded = first.where("status = 'loaded'").count()
    assert loaded > 0
    second = ingest.ingest_partitions(spark, plan, sources, tmp_root)
    assert second.where("status = 'loaded'").count() == 0
    assert second.where("status = 'skipped'").count() == loaded
    copied = read_feed_archive(spark, f"{tmp_root}/vehicle_positions", "vehicle_positions")
    expected = first.where("status = 'loaded' AND feed_type = 'vehicle_positions'").agg(F.sum("rows")).first()[0]
    assert copied.count() == expected
    summary = {(r.level, r.base64url): r for r in ingest.ingest_summary(second).collect()}
    assert summary[("total", None)].loaded == 0


def test_pending_plus_stored_is_the_plan(spark, data_dir):
    root = str(data_dir / "sf0.01")
    inv = spark.read.parquet(f"{root}/feed_inventory.parquet")
    req = spark.read.parquet(f"{root}/feed_requests.parquet")
    files = spark.read.parquet(f"{root}/archive_files.parquet")
    plan = ingest.planned_partitions(req, inv)
    pending = ingest.pending_partitions(plan, files)
    stored = plan.join(ingest.stored_partitions(files), ["feed_type", "date", "base64url"], "left_semi")
    assert pending.count() + stored.count() == plan.count()


def test_compaction_keeps_rows_and_reduces_files(spark, data_dir, tmp_root):
    rows = _positions(spark, data_dir)
    tmp_root = f"{tmp_root}/archive"
    rows.repartition(5).write.partitionBy("date", "base64url").parquet(tmp_root)
    before = files_per_partition(spark, tmp_root).agg(F.sum("count")).first()[0]
    counts = compact_archive(spark, tmp_root)
    after_files = files_per_partition(spark, tmp_root)
    assert after_files.agg(F.sum("count")).first()[0] < before
    assert after_files.agg(F.max("count")).first()[0] == 1
    back = read_feed_archive(spark, tmp_root, "vehicle_positions")
    assert _multiset(back) == _multiset(rows)
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, partition_row_counts(rows).collect()))


def _fragmented(spark, rows, root: str) -> str:
    rows.repartition(4).write.partitionBy("date", "base64url").parquet(root)
    return root


def test_partitions_of_a_compacted_archive_are_replaced_whole(spark, data_dir, tmp_root):
    rows = _positions(spark, data_dir)
    target = write_feed_archive(rows, tmp_root, "vehicle_positions")
    compact_archive(spark, target)
    for size in (3, 2):
        part = rows.select("date", "base64url").orderBy("date", "base64url").first()
        own = (F.col("date") == part["date"]) & (F.col("base64url") == part["base64url"])
        new = spark.createDataFrame(rows.where(own).take(size), rows.schema)
        write_feed_archive(new, tmp_root, "vehicle_positions")
        assert _multiset(read_feed_archive(spark, target, "vehicle_positions")) == _multiset(rows.where(~own).union(new))


def test_stopped_ingest_stores_no_half_partition(spark, data_dir, tmp_root, monkeypatch):
    """Without the final renames nothing counts as stored, and the next run loads every partition."""
    rows = _positions(spark, data_dir)
    plan = rows.select(F.lit("vehicle_positions").alias("feed_type"), "date", "base64url").distinct()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(ingest, "for_each", stop)
        with pytest.raises(RuntimeError):
            ingest.ingest_partitions(spark, plan, {"vehicle_positions": rows}, tmp_root)
    statuses = ingest.ingest_partitions(spark, plan, {"vehicle_positions": rows}, tmp_root)
    assert statuses.where("status != 'loaded'").isEmpty()
    assert _multiset(read_feed_archive(spark, f"{tmp_root}/vehicle_positions", "vehicle_positions")) == _multiset(rows)


def test_compaction_keeps_extra_columns(spark, data_dir, tmp_root):
    """A partition whose files carry an extra column keeps it after compaction."""
    rows = _positions(spark, data_dir).limit(200)
    root = f"{tmp_root}/archive"
    rows.repartition(3).write.partitionBy("date", "base64url").parquet(root)
    day = rows.select(F.min("date")).first()[0]
    tagged = rows.where(F.col("date") == day).withColumn("note", F.lit("kept"))
    tagged.write.mode("append").partitionBy("date", "base64url").parquet(root)
    compact_archive(spark, root)
    back = examine_archive(spark, root).read(spark)
    assert back.where(F.col("note") == "kept").count() == tagged.count()
    assert back.count() == rows.count() + tagged.count()


def test_row_ids_survive_ingest_and_compaction(spark, data_dir, tmp_root):
    root = str(data_dir / "sf0.001")
    source = read_feed_archive(spark, f"{root}/vehicle_positions.parquet", "vehicle_positions", with_row_id=True)
    target = write_feed_archive(source, tmp_root, "vehicle_positions", mode="append")
    before = sorted(r._uuid for r in source.select("_uuid").collect())
    stored = read_feed_archive(spark, target, "vehicle_positions", with_row_id=True)
    assert sorted(r._uuid for r in stored.select("_uuid").collect()) == before
    compact_archive(spark, target)
    after = read_feed_archive(spark, target, "vehicle_positions", with_row_id=True)
    assert sorted(r._uuid for r in after.select("_uuid").collect()) == before
