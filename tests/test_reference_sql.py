"""Every job that has reference SQL gives the same rows as DuckDB on the same book tables.

Run over the smallest scale folder and over the folder of odd rows (nulls, repeated rows
and repeated keys) when it is present beside the scale folders.
"""

from __future__ import annotations

import os

import pytest

from compare import diff, duck, duck_result, spark_rows
from ledgerflow.plans import analytics, books, lending, reports, upkeep
from ledgerflow.plans.reference_sql import reference_sql

JOBS = {
    **{name: getattr(books, name) for name in dir(books) if not name.startswith("_")},
    **{name: getattr(analytics, name) for name in dir(analytics) if not name.startswith("_")},
    **{name: getattr(reports, name) for name in dir(reports) if not name.startswith("_")},
    **{name: getattr(upkeep, name) for name in dir(upkeep) if not name.startswith("_")},
    **{name: getattr(lending, name) for name in dir(lending) if not name.startswith("_")},
}
SQL = reference_sql()


def _folders() -> list[str]:
    base = os.environ.get("TEST_DATA_DIR", "")
    return [name for name in ("sf0.001", "odd") if base and os.path.isdir(os.path.join(base, name))]


@pytest.fixture(scope="module", params=_folders())
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, folder, name):
    columns, expected = duck_result(duck(folder), SQL[name])
    got = spark_rows(JOBS[name](spark, folder), columns)
    assert not diff(got, expected), diff(got, expected)
