"""Where jobs may keep intermediate tables."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from transitflow.session import checkpoint_root


def _session(master: str, **conf: str) -> SimpleNamespace:
    """A stand-in that only knows its settings."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None)
    return SimpleNamespace(conf=SimpleNamespace(get=lambda name, default=None: conf.get(name.replace(".", "_"), default)), sparkContext=context)


def test_a_cluster_needs_a_shared_folder():
    local = "file:/home/user/warehouse"
    assert checkpoint_root(_session("local[2]", spark_sql_warehouse_dir=local)) == f"{local}/_transitflow"
    assert checkpoint_root(_session("yarn", spark_sql_warehouse_dir="hdfs://store/tables")) == "hdfs://store/tables/_transitflow"
    assert checkpoint_root(_session("yarn", spark_sql_warehouse_dir=local, spark_checkpoint_dir="/shared/")) == "/shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(_session("yarn", spark_sql_warehouse_dir=local))
