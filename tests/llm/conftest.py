from __future__ import annotations

import os
from pathlib import Path

import pytest

# Tasks import the package too, so they need its folder.
os.environ["PYTHONPATH"] = f"{Path(__file__).resolve().parents[2]}:{os.environ.get('PYTHONPATH', '')}"


@pytest.fixture(scope="session")
def rows(spark):
    """Makes a table of documents from (doc_id, text) rows."""

    def make(pairs):
        return spark.createDataFrame(pairs, "doc_id long, text string")

    return make
