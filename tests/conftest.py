"""Shared fixtures: one local Spark session and helpers that write small book folders."""

from __future__ import annotations

import os

import pytest

from ledgerflow.schemas import SOURCE_SCHEMAS
from ledgerflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("TZ", "UTC")
    session = build_session(master="local[4]", shuffle_partitions=4, app_name="ledgerflow-tests")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 book folders."""
    return os.environ["TEST_DATA_DIR"]


def write_books(spark, folder: str, **tables) -> str:
    """Write a book folder: every table of the declared schemas, empty unless given as rows."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in SOURCE_SCHEMAS.items():
        rows = tables.get(name, [])
        df = spark.createDataFrame(rows, schema)
        df.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
