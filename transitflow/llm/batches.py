"""Run a function over columns of texts in Arrow batches, with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_rows(docs: DataFrame, columns: dict[str, str], schema: str, function: Callable[[pa.RecordBatch], pa.RecordBatch | None]) -> DataFrame:
    """Apply `function` to batches of the columns of `docs` named as keys, renamed to the values.

    Only these columns are read, so other columns can have any names. `function` gets one batch
    and returns one, of any number of rows, in the order of `schema`.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch):
                out = function(rows)
                if out is not None and out.num_rows:
                    yield out

    return docs.select([F.col(f"`{a}`").alias(b) for a, b in columns.items()]).mapInArrow(apply, schema)


def row_slices(batch: pa.RecordBatch, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows of about `most` bytes each."""
    if not batch.num_rows:
        return
    rows = max(1, int(batch.num_rows * most / max(batch.nbytes, 1)))
    for first in range(0, batch.num_rows, rows):
        yield batch.slice(first, rows)


def long_list(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """Cut int64 values into one list per row; `ends` has the end of each."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values.view(np.int64)))
