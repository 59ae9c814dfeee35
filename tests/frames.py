"""Order-insensitive comparison of a Spark result with a reference result."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = s.astype("datetime64[us]").astype("int64").where(s.notna(), None).astype(object)
        elif pd.api.types.is_float_dtype(s):
            s = s.astype("float64").astype(object)
        elif pd.api.types.is_bool_dtype(s) or pd.api.types.is_integer_dtype(s):
            s = s.astype(object)
        else:
            s = s.map(_scalar)
        out[c] = s.where(pd.notna(s), None) if s.dtype != object else s.map(lambda v: None if _isnull(v) else v)
    return out


def _isnull(v) -> bool:
    if v is None:
        return True
    try:
        return bool(pd.isna(v)) and not (isinstance(v, float) and math.isnan(v) and False)
    except (TypeError, ValueError):
        return False


def _scalar(v):
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return int(v.value // 1000)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def _sort_key(row: tuple) -> tuple:
    key = []
    for v in row:
        if v is None:
            key.append((2, ""))
        elif isinstance(v, float):
            key.append((1, "nan" if math.isnan(v) else f"{v:.6g}"))
        else:
            key.append((0, str(v)))
    return tuple(key)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    return a == b


def compare(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-5) -> str | None:
    """None when the frames hold the same multiset of rows, else a description."""
    if list(actual.columns) != list(expected.columns):
        return f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"
    if len(actual) != len(expected):
        return f"row counts differ: {len(actual)} vs {len(expected)}"
    a_rows = sorted(_normalize(actual).itertuples(index=False, name=None), key=_sort_key)
    e_rows = sorted(_normalize(expected).itertuples(index=False, name=None), key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a_rows, e_rows)):
        for c, x, y in zip(actual.columns, ra, re_):
            if not _close(x, y, rel):
                return f"row {i} column {c}: {x!r} vs {y!r}\n actual={ra}\n expected={re_}"
    return None


def spark_comparable(df):
    """Project timestamps to epoch microseconds and dates to epoch days (Spark side)."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        elif isinstance(f.dataType, DateType):
            cols.append(F.unix_date(F.col(f.name)).cast("bigint").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols).toPandas()


def duckdb_comparable(con, sql: str):
    """Run reference SQL and project its temporal columns like ``spark_comparable``."""
    rel = con.sql(sql)
    parts = []
    for name, typ in zip(rel.columns, rel.types):
        t = str(typ).upper()
        q = '"' + name.replace('"', '""') + '"'
        if t.startswith("TIMESTAMP"):
            parts.append(f"epoch_us({q}) AS {q}")
        elif t == "DATE":
            parts.append(f"CAST({q} - DATE '1970-01-01' AS BIGINT) AS {q}")
        else:
            parts.append(q)
    return con.sql(f"SELECT {', '.join(parts)} FROM ({sql})").df()
