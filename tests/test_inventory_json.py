"""Reading a published feed inventory document (made up for the test)."""

from __future__ import annotations

import json

from transitflow.operators import catalog
from transitflow.sources.archive import read_inventory_json


def test_inventory_json_keeps_list_order(spark, tmp_path):
    feeds = [
        {"url": "https://a.example/vp/old", "base64url": "k0", "agency_id": "a", "agency_name": "A (old)",
         "system_id": "bus", "system_name": "Bus", "feed_type": "vehicle_positions",
         "date_min": "2026-01-01", "date_max": "2026-01-10", "total_records": 10, "total_bytes": 1005},
        {"url": "https://a.example/vp", "base64url": "k1", "agency_id": "a", "agency_name": "A",
         "system_id": "bus", "feed_type": "vehicle_positions",
         "date_min": "2026-01-05", "date_max": "2026-01-08", "total_records": 4, "total_bytes": 402},
        {"url": "https://b.example/alerts", "base64url": "k2", "agency_id": "b", "agency_name": "B",
         "feed_type": "service_alerts", "date_min": "2026-01-02", "date_max": "2026-01-01",
         "total_records": 1, "total_bytes": 50},
    ]
    path = tmp_path / "inventory.json"
    path.write_text(json.dumps(feeds, indent=2))
    inv = read_inventory_json(spark, str(path))
    rows = inv.orderBy("list_position").collect()
    assert [r.list_position for r in rows] == [0, 1, 2]
    assert rows[1].system_name is None and rows[2].system_id is None
    assert rows[0].total_bytes == 1005
    assert sorted(r.base64url for r in catalog.catalog_feeds(inv).collect()) == ["k1", "k2"]
