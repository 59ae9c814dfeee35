"""Hand-worked inventory and requests (all rows made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest

from transitflow.operators import catalog, ingest, staging

INVENTORY = [
    # list_position, agency, system, type, from, to, bytes
    (0, "a", "bus", "vehicle_positions", "2026-01-01", "2026-01-10", 1005),
    (1, "a", "bus", "vehicle_positions", "2026-01-05", "2026-01-08", 402),
    (2, "a", "rail", "trip_updates", "2026-01-03", "2026-01-12", 2000),
    (3, "b", None, "service_alerts", "2026-01-02", "2026-01-01", 50),
]


@pytest.fixture(scope="module")
def inventory(spark):
    rows = [
        (pos, f"https://{ag}.example/{sys_ or 'all'}/{ft}/{pos}", f"key{pos}", ag, f"Agency {ag} #{pos}", sys_,
         None if sys_ is None else f"{sys_} line #{pos}", ft, lo, hi, 100, b)
        for pos, ag, sys_, ft, lo, hi, b in INVENTORY
    ]
    return spark.createDataFrame(
        rows,
        "list_position bigint, url string, base64url string, agency_id string, agency_name string, system_id string,"
        " system_name string, feed_type string, date_min string, date_max string, total_records bigint,"
        " total_bytes bigint",
    )


def requests(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, agency_id string, system_id string, start_date string, end_date string")


def test_catalog_keeps_last_listed(inventory):
    assert sorted(r.list_position for r in catalog.catalog_feeds(inventory).collect()) == [1, 2, 3]


def test_available_feeds_day_counts(inventory):
    got = {r.feed_base64: (r.days_available, r.avg_bytes_per_day) for r in staging.stage_available_feeds(inventory).collect()}
    assert got["key0"] == (10, pytest.approx(100.5))
    assert got["key1"] == (4, pytest.approx(100.5))
    assert got["key2"] == (10, pytest.approx(200.0))
    assert got["key3"] == (0, None)


def test_list_agencies(inventory):
    got = {(r.level, r.agency_id, r.system_id): r for r in catalog.list_agencies(inventory).collect()}
    assert set(got) == {("agency", "a", None), ("system", "a", "bus"), ("system", "a", "rail"), ("agency", "b", None)}
    a = got[("agency", "a", None)]
    assert (a.feed_count, a.date_min, a.date_max, a.name) == (2, dt.date(2026, 1, 1), dt.date(2026, 1, 12), "Agency a #0")
    bus = got[("system", "a", "bus")]
    assert (bus.feed_count, bus.date_min, bus.date_max, bus.name) == (1, dt.date(2026, 1, 1), dt.date(2026, 1, 10), "bus line #0")
    assert got[("agency", "b", None)].feed_count == 1


def test_select_estimate_and_plan(spark, inventory):
    req = requests(spark, [(1, "a", "bus", None, None), (2, "b", None, None, None), (3, "A", None, None, None),
                           (4, "a", "tram", None, None), (5, "a", None, "2026-01-11", "2026-01-14")])
    sel = {(r.request_id, r.feed_type): r for r in catalog.select_feeds(req, inventory).collect()}
    assert sel[(1, "vehicle_positions")].start_date == dt.date(2026, 1, 1)
    assert sel[(1, "vehicle_positions")].end_date == dt.date(2026, 1, 10)
    assert sel[(3, None)].status == "unknown_agency"
    assert sel[(4, None)].status == "unknown_system"
    assert sel[(5, "trip_updates")].out_of_range is True
    est = {(r.request_id, r.feed_type): r for r in catalog.estimate_ingest_size(req, inventory).collect()}
    bus = est[(1, "vehicle_positions")]
    assert (bus.bytes_per_day, bus.num_days, bus.estimated_bytes) == (100, 10, 1000)
    assert est[(2, "service_alerts")].bytes_per_day == 50
    plan = ingest.planned_partitions(req, inventory)
    assert plan.where("request_id = 1").count() == 10
    assert plan.where("request_id = 2").count() == 0
    first = plan.where("request_id = 1").orderBy("date").first()
    assert first.path == "vehicle_positions/date=2026-01-01/base64url=key1/data.parquet"
