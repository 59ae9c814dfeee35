"""Reproducible row sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 2**63


def bernoulli_sample(rows: DataFrame, fraction: float, seed: int, id_col: str = "_uuid") -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The coin for a row is ``xxhash64(seed, row id)`` mapped to [0, 1): it
    depends only on the row's stable id and the seed, not on partitioning or
    task retries, so reruns (and retried tasks after a lost executor) draw the
    same sample.  The id column is dropped from the result.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be within [0, 1]")
    u = F.abs(F.xxhash64(F.lit(seed), F.col(id_col)).cast("double")) / F.lit(float(_HASH_RANGE))
    return rows.where(u < F.lit(fraction)).drop(id_col)
