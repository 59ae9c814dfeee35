from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from transitflow.session import build_session

    scratch = tempfile.mkdtemp(prefix="transitflow-tests-")
    session = build_session(
        "local[4]",
        app_name="transitflow-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": os.environ.get("SPARK_CHECKPOINT_DIR", f"{scratch}/checkpoints"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def tmp_root(spark, tmp_path) -> str:
    return str(tmp_path)
