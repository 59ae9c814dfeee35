"""Ordered neighbours inside very large groups, without one task per group.

Many reports need each row's predecessor in time order within a group (a
vehicle, a feed, a stop).  A plain ``Window.partitionBy(group)`` sends a whole
group to one task, and placeholder ids make some groups huge.  Here rows are
windowed per (group, time bucket) instead; the bucket is monotone in the
ordering, so a row's global position is its position in the bucket plus the
sizes of the group's earlier buckets, and the predecessor of a bucket's first
row is the last row of the previous non-empty bucket.  Both come from a small
per-bucket table, windowed per group and joined back on the partitioning the
first window already produced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_predecessor(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    bucket: Column,
    keep_keys: bool = False,
    dedupe: bool = False,
) -> DataFrame:
    """Add ``_idx`` (1-based position in the group) and ``_prev_<c>`` for each carried column.

    ``order`` must order rows totally within a group (pass distinct rows) and
    ``bucket`` must be non-decreasing in that order (for example the hour of
    the order's leading timestamp).  ``_prev_<c>`` is NULL on a group's first
    row; ``_has_prev`` tells that apart from a NULL value.  With
    ``keep_keys`` the internal group and bucket columns ``_g`` and ``_b`` are
    kept, so a following per-bucket step reuses the partitioning.

    With ``dedupe`` the input may repeat rows; only distinct (group, order)
    rows are kept.  Repeats are adjacent inside the bucket window, so they are
    dropped there, on the partitioning the window needs anyway, instead of by
    a separate ``distinct`` shuffle.  Columns outside ``group`` and ``order``
    must then be functions of them.
    """
    keyed = rows.withColumn("_g", F.struct(*[F.col(c) for c in group])).withColumn("_b", bucket)
    unwindowed = keyed
    local = Window.partitionBy("_g", "_b").orderBy(*order)
    if dedupe:
        same = [F.lag(F.col(c)).over(local).eqNullSafe(F.col(c)) for c in order]
        repeat = F.row_number().over(local) > 1
        for cond in same:
            repeat = repeat & cond
        keyed = keyed.withColumn("_repeat", repeat).where(~F.col("_repeat")).drop("_repeat")
    cols = [F.row_number().over(local).alias("_lidx")] + [
        F.lag(c).over(local).alias(f"_lprev_{c}") for c in carry
    ]
    windowed = keyed.select("*", *cols)

    # Per-bucket size and last row by hash aggregation (partial per task),
    # then offsets and the previous bucket's last row over each group's
    # buckets (one row per non-empty bucket).
    order_key = F.struct(*[F.col(c) for c in order])
    size = F.count_distinct(order_key) if dedupe else F.count(F.lit(1))
    last = F.max_by(F.struct(*[F.col(c).alias(c) for c in carry]), order_key) if carry else F.lit(None)
    per_group = Window.partitionBy("_g").orderBy("_b")
    buckets = (
        unwindowed.groupBy("_g", "_b")
        .agg(size.alias("_bcnt"), last.alias("_last"))
        .select(
            "_g",
            "_b",
            F.coalesce(F.sum("_bcnt").over(per_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
            F.lag(F.lit(1)).over(per_group).isNotNull().alias("_bprev"),
            *[F.lag(F.col("_last")[c]).over(per_group).alias(f"_bprev_{c}") for c in carry],
        )
    )
    first = F.col("_lidx") == 1
    out = windowed.join(buckets, ["_g", "_b"])
    keys = [F.col("_g"), F.col("_b")] if keep_keys else []
    return out.select(
        *rows.columns,
        *keys,
        (F.col("_off") + F.col("_lidx")).alias("_idx"),
        (~first | F.col("_bprev")).alias("_has_prev"),
        *[F.when(first, F.col(f"_bprev_{c}")).otherwise(F.col(f"_lprev_{c}")).alias(f"_prev_{c}") for c in carry],
    )


def with_run_ids(ordered: DataFrame, order: Sequence[str], starts_run: Column) -> DataFrame:
    """Add ``_run``: the ``_idx`` of the latest row at or before each row where ``starts_run`` holds.

    ``ordered`` must come from ``with_predecessor`` (``keep_keys=True``) and
    every group's first row must start a run.  The running maximum is taken
    per (group, bucket) on the partitioning already in place, and carried
    across buckets through a small per-bucket table, so a run can be a plain
    aggregation key afterwards.
    """
    # The rows are read twice below (per row and per bucket); checkpointing
    # them once (reliably, under the checkpoint folder, keeping their
    # partitioning) avoids computing the whole ordering a second time.
    from transitflow.session import checkpoint_root

    checkpoint_root(ordered.sparkSession)
    ordered = ordered.checkpoint()
    local = Window.partitionBy("_g", "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    flagged = ordered.withColumn("_s", F.when(starts_run, F.col("_idx")))
    flagged = flagged.withColumn("_lrun", F.max("_s").over(local))
    per_group = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        flagged.groupBy("_g", "_b")
        .agg(F.max("_s").alias("_bmax"))
        .select("_g", "_b", F.max("_bmax").over(per_group).alias("_carry"))
    )
    return flagged.join(carry, ["_g", "_b"]).withColumn("_run", F.coalesce("_lrun", "_carry")).drop(
        "_s", "_lrun", "_carry"
    )


def hour_bucket(epoch_col: str) -> Column:
    """Default bucket: the hour of an epoch-seconds column (monotone in time)."""
    return F.floor(F.col(epoch_col) / 3600)
