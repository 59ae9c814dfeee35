"""Archives whose files hold other columns, wider types or unsigned numbers."""

from __future__ import annotations

import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from transitflow.sources.archive import read_feed_archive
from transitflow.sources.layout import examine_archive


def _store(root: str, day: str, name: str = "a", key: str = "007", **columns) -> None:
    folder = f"{root}/date={day}/base64url={key}"
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.table(columns), f"{folder}/{name}.parquet")


@pytest.fixture()
def changed(tmp_root) -> str:
    """Files that differ between days and within one partition."""
    root = f"{tmp_root}/archive"
    _store(root, "2026-01-01", n=pa.array([1, None], pa.int32()), x=pa.array([0.1, 2], pa.float32()))
    _store(root, "2026-01-02", n=pa.array([1 << 40], pa.int64()), x=pa.array([0.1], pa.float64()), added=pa.array(["new"]))
    _store(root, "2026-01-02", "b", n=pa.array([3], pa.int32()))
    _store(root, "2026-01-03", n=pa.array([4], pa.uint64()), x=pa.array([1], pa.int32()))
    _store(root, "2026-01-04", n=pa.array([5], pa.int32()), x=pa.array([5], pa.float32()))
    return root


def test_columns_take_their_widest_type_and_missing_ones_are_null(spark, changed):
    layout = examine_archive(spark, changed)
    assert len(layout.parts) < 5
    rows = layout.read(spark)
    assert rows.dtypes == [("date", "date"), ("base64url", "string"), ("n", "decimal(20,0)"), ("x", "double"), ("added", "string")]
    single = pa.scalar(0.1, pa.float32()).as_py()
    expected = [("01", 1, single, None), ("01", None, 2.0, None), ("02", 1 << 40, 0.1, "new"), ("02", 3, None, None), ("03", 4, 1.0, None), ("04", 5, 5.0, None)]
    found = [(str(r["date"])[-2:], r["n"], r["x"], r["added"]) for r in rows.collect()]
    assert sorted(found, key=repr) == sorted([(d, None if n is None else Decimal(n), x, a) for d, n, x, a in expected], key=repr)
    assert {r["base64url"] for r in rows.collect()} == {"007"}


def test_one_day_has_all_columns_and_opens_no_other_file(spark, changed):
    layout = examine_archive(spark, changed)
    # Damaged on purpose: any read of another day fails.
    for folder, _, files in os.walk(changed):
        for name in files:
            if "2026-01-04" not in folder:
                with open(f"{folder}/{name}", "wb") as file:
                    file.write(b"damaged")
    day = layout.read(spark).where(F.col("date") == "2026-01-04")
    assert [tuple(r)[2:] for r in day.collect()] == [(5, 5.0, None)]


def test_folders_without_data_and_missing_archives(spark, tmp_root):
    os.makedirs(f"{tmp_root}/archive/date=2026-01-01/base64url=a")
    assert examine_archive(spark, f"{tmp_root}/archive").read(spark).count() == 0
    empty = read_feed_archive(spark, f"{tmp_root}/archive", "trip_updates", with_row_id=True)
    assert empty.count() == 0 and "arrival_delay" in empty.columns


def unsigned(table: pa.Table) -> pa.Table:
    """The table with every column of whole numbers that has no negative one stored as unsigned."""
    for k, field in enumerate(table.schema):
        if pa.types.is_signed_integer(field.type) and (pc.min(table[k]).as_py() or 0) >= 0:
            kind = pa.uint64() if field.type == pa.int64() else pa.uint32()
            table = table.set_column(k, field.name, table[k].cast(kind))
    return table


@pytest.mark.parametrize("days", ["all", "some"])
def test_unsigned_archives_equal_signed_ones(spark, data_dir, tmp_root, days):
    path = str(data_dir / "sf0.001" / "vehicle_positions.parquet")
    table = pq.read_table(path)
    for (day, key), _ in table.group_by(["date", "base64url"]).aggregate([]).to_pandas().groupby(["date", "base64url"]):
        part = table.filter((pc.field("date") == day) & (pc.field("base64url") == key)).drop(["date", "base64url"])
        part = unsigned(part) if days == "all" or day.day % 2 else part
        _store(f"{tmp_root}/archive", str(day), key=key, **{name: part[name] for name in part.column_names})
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    found = read_feed_archive(spark, f"{tmp_root}/archive", "vehicle_positions")
    assert rows(found) == rows(read_feed_archive(spark, path, "vehicle_positions"))
