"""Session settings and shared-storage scratch folders.

Jobs that must cut lineage or stage intermediate results write them under the
folder the cluster names in ``spark.checkpoint.dir``.  That setting is read
from the session; only when it is unset (a laptop or a unit test) does the
package fall back to a folder under the SQL warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in this package expects.  Day and hour buckets are
# computed from epoch arithmetic, so results do not depend on the session
# zone, but UTC keeps displayed instants readable.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streams keep state for every key (late rows are never dropped), so keep
    # it in RocksDB on local disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "transitflow", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Uses ``spark.checkpoint.dir`` when the cluster sets it, else the
    SparkContext's checkpoint folder, else ``<warehouse>/_transitflow``; on a
    cluster, a warehouse in a machine's own file system is refused.
    The SparkContext checkpoint folder is set to the result when it was unset,
    so ``DataFrame.checkpoint()`` works afterwards.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not sc.master.startswith("local") and (warehouse.startswith("file:") or "://" not in warehouse):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = warehouse.rstrip("/") + "/_transitflow"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
