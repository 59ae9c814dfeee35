"""Streaming sinks: an append-only upsert log and helpers to run queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


class UpsertLog:
    """A keyed table maintained from a stream of updated rows, append-only.

    Each micro-batch appends its rows under ``_batch=<id>``.  The current table
    holds, per key, the row of the highest batch, which is right for
    update-mode aggregations (each update carries the key's full aggregate)
    and for merges that fold the stored row into the new one.  Nothing is
    ever overwritten or deleted: a micro-batch replayed after a failure
    recomputes the same rows from the checkpointed state and appends them
    again, and identical rows of one batch resolve to the same value.

    ``snapshot`` folds everything up to a batch into a base folder; readers
    then read the newest complete base plus the batches after it (a partition
    filter on ``_batch``), so read cost stays bounded as the log grows.
    """

    def __init__(self, path: str, key: Sequence[str], snapshot_every: int = 100):
        self.path = path.rstrip("/")
        self.key = list(key)
        self.snapshot_every = snapshot_every

    @property
    def _bases(self) -> str:
        return f"{self.path}/_bases"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(int(batch_id)).cast("bigint")).write.mode("append").partitionBy(
            "_batch"
        ).parquet(self.path)
        if self.snapshot_every and batch_id > 0 and batch_id % self.snapshot_every == 0:
            self.snapshot(batch.sparkSession, int(batch_id))

    def _latest_base(self, spark: SparkSession) -> tuple[int, str] | None:
        from transitflow.sources.fs import FileSystem

        fs = FileSystem(spark, self.path)
        done = []
        for name in fs.list_dirs(self._bases):
            upto = name.split("-", 1)[0]
            if upto.isdigit() and fs.exists(f"{self._bases}/{name}/_SUCCESS"):
                done.append((int(upto), f"{self._bases}/{name}"))
        return max(done) if done else None

    def _resolve(self, rows: DataFrame) -> DataFrame:
        value_cols = [c for c in rows.columns if c != "_batch"]
        row = F.struct(*[F.col(c) for c in value_cols])
        return (
            rows.groupBy(F.struct(*[F.col(k) for k in self.key]).alias("_k"))
            .agg(F.max_by(row, F.col("_batch")).alias("_row"), F.max("_batch").alias("_batch"))
            .select("_row.*", "_batch")
        )

    def _current_with_batch(self, spark: SparkSession) -> DataFrame:
        log = spark.read.parquet(self.path)
        base = self._latest_base(spark)
        if base is not None:
            upto, base_path = base
            log = spark.read.parquet(base_path).unionByName(log.where(F.col("_batch") > upto))
        return self._resolve(log)

    def current(self, spark: SparkSession) -> DataFrame:
        return self._current_with_batch(spark).drop("_batch")

    def snapshot(self, spark: SparkSession, upto: int) -> str:
        """Fold all batches up to ``upto`` into a new base folder (old ones stay in place)."""
        import uuid

        base = f"{self._bases}/{upto:012d}-{uuid.uuid4().hex}"
        self._current_with_batch(spark).where(F.col("_batch") <= upto).write.parquet(base)
        return base

    def exists(self, spark: SparkSession) -> bool:
        from transitflow.sources.fs import FileSystem

        return FileSystem(spark, self.path).exists(self.path)


class SumLog(UpsertLog):
    """A keyed table of totals, kept by appending what each micro-batch adds.

    ``totals`` maps columns to ``sum``, ``min`` or ``max``.  A batch costs as much as its own keys, however
    long their history; a replayed batch counts once, because a key has one row for each batch.
    """

    def __init__(self, path: str, key: Sequence[str], totals: dict[str, str], snapshot_every: int = 100):
        super().__init__(path, key, snapshot_every)
        self.totals = totals

    def _resolve(self, rows: DataFrame) -> DataFrame:
        once = rows.dropDuplicates([*self.key, "_batch"])
        totals = [getattr(F, how)(c).alias(c) for c, how in self.totals.items()]
        return once.groupBy(*self.key).agg(*totals, F.max("_batch").alias("_batch"))


class StreamGroup:
    """Streaming queries that keep one result together."""

    def __init__(self, *queries: StreamingQuery):
        self.queries = queries

    def awaitTermination(self) -> None:
        for query in self.queries:
            query.awaitTermination()

    def exception(self) -> Exception | None:
        return next((error for query in self.queries if (error := query.exception()) is not None), None)

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def start_batch_stream(rows: DataFrame, write, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run a stream whose micro-batches ``write`` stores, given the batch and its id."""
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_update_stream(
    aggregated: DataFrame, log: UpsertLog, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Run an update-mode streaming aggregation into an upsert log."""
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(log.write_batch)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_append_stream(
    rows: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    partition_by: tuple[str, ...] = (),
) -> StreamingQuery:
    """Run an append-only stream into Parquet with Spark's exactly-once file sink."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(**(trigger or {"availableNow": True})).start(path)


def run_to_end(query: StreamingQuery | StreamGroup) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
