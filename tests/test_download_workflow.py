"""From a published inventory and archive to daily summaries, also after a stop halfway."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from transitflow.operators import ingest
from transitflow.plans.downloads import summarise_download
from transitflow.plans.tables import catalog_table, feed_sources
from transitflow.sources.archive import read_feed_archive, write_feed_archive


@pytest.fixture()
def published(spark, data_dir, tmp_root):
    """A published archive of the sample tables: (requests, inventory file, root)."""
    sf = str(data_dir / "sf0.001")
    root = f"{tmp_root}/published"
    for feed_type, rows in feed_sources(spark, sf).items():
        write_feed_archive(rows, root, feed_type)
    listed = catalog_table(spark, sf, "feed_inventory").orderBy("list_position").drop("list_position")
    with open(f"{root}/inventory.json", "w", encoding="utf-8") as file:
        json.dump([row.asDict() for row in listed.collect()], file)
    return catalog_table(spark, sf, "feed_requests"), f"{root}/inventory.json", root


def test_a_stopped_download_is_completed_and_a_repeat_changes_nothing(spark, published, tmp_root, monkeypatch):
    requests, inventory, root = published
    stored, moved = ingest.FileSystem.move, []

    def stop_halfway(self, source, target):
        if len(moved) == 9:
            raise RuntimeError("stopped")
        moved.append(target)
        stored(self, source, target)

    with monkeypatch.context() as patch:
        patch.setattr(ingest.FileSystem, "move", stop_halfway)
        with pytest.raises(RuntimeError):
            summarise_download(requests, inventory, root, f"{tmp_root}/local")
    rows = lambda: sorted(map(tuple, summarise_download(requests, inventory, root, f"{tmp_root}/local").collect()), key=repr)
    completed = rows()
    assert completed and completed == rows()
    whole = sorted(map(tuple, summarise_download(requests, inventory, root, f"{tmp_root}/whole").collect()), key=repr)
    assert completed == whole


def test_requests_for_nothing_give_an_empty_summary(spark, published, tmp_root):
    requests, inventory, root = published
    none = summarise_download(requests.where(F.lit(False)), inventory, root, f"{tmp_root}/local")
    assert none.count() == 0


def test_only_planned_partitions_are_loaded(spark, published, tmp_root):
    requests, inventory, root = published
    summarise_download(requests, inventory, root, f"{tmp_root}/local")
    source = read_feed_archive(spark, f"{root}/vehicle_positions", "vehicle_positions")
    local = read_feed_archive(spark, f"{tmp_root}/local/vehicle_positions", "vehicle_positions")
    counts = lambda rows: {(r["date"], r["base64url"]): r["count"] for r in rows.groupBy("date", "base64url").count().collect()}
    assert 0 < len(counts(local)) < len(counts(source))
    assert counts(local).items() <= counts(source).items()
