"""Shape of the physical plans: built-in expressions only, one pass over the vouchers,
a broadcast tenant bridge when it is small, and no exchange into a single partition."""

from __future__ import annotations

import os

import pytest

from ledgerflow.operators import books as B
from ledgerflow.plans import analytics, books, cash, history, lending, reports
from ledgerflow.plans.context import portfolio
from ledgerflow.plans.history import PortfolioHistory
from ledgerflow.sources.tables import Books

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("job", [books.mart_vouchers, books.party_roles, analytics.compute_metrics,
                                 analytics.detect_alerts, analytics.render_insights, lending.recommend_loans,
                                 reports.client_scorecard, reports.list_alerts, reports.latest_metrics])
def test_no_python_and_no_single_partition(spark, folder, job):
    plan = _plan(job(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SinglePartition" not in plan


def test_metrics_read_vouchers_once_and_broadcast_the_bridge(spark, folder):
    plan = _plan(analytics.compute_metrics(spark, folder))
    voucher_scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "vouchers" in line]
    assert len(voucher_scans) <= 1, voucher_scans
    scan_plan = _plan(B.daily_party_totals(portfolio(spark, folder).voucher_rows))
    scans = [line for line in scan_plan.splitlines() if "FileScan parquet" in line and "vouchers" in line]
    assert len(scans) == 1 and "narration" not in scans[0] and "raw_data" not in scans[0]
    assert "BroadcastHashJoin" in scan_plan


def test_history_filter_reaches_the_scan(spark, folder):
    plan = _plan(reports.metric_history(spark, folder))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "PushedFilters" in scan and "metric_code" in scan and "period_end" in scan


def test_top_parties_are_limited_per_client_before_the_exchange(spark, folder):
    plan = _plan(analytics.receivables_concentration(spark, folder))
    assert plan.count("WindowGroupLimit") >= 2


def test_metric_versions_stay_where_they_are_computed(spark, folder):
    plan = _plan(history.metric_versions(spark, folder, "2026-11", "2026-12"))
    after_metrics, found, _ = plan.partition("Generate inline")
    assert found and "Exchange" not in after_metrics


def test_metric_versions_sort_no_single_figures(spark, folder):
    plan = _plan(history.metric_versions(spark, folder, "2026-11", "2026-12"))
    after_versions, found, _ = plan.partition("Generate inline")
    assert found and "Sort" not in after_versions and "Aggregate" not in after_versions


def test_month_ends_repeat_vouchers_only_after_they_are_dealt(spark, folder):
    """No voucher total is repeated for the month ends below the exchange that groups it."""
    wide = PortfolioHistory(Books(spark, folder), history.month_ends("2026-11", "2026-12"))
    for rows in (wide.sales_by_party, wide.purchases_by_party, wide.monthly_summary):
        repeated, found, dealt = _plan(rows).partition("Generate explode")
        assert found and "Exchange" not in repeated and "Exchange" in dealt


def test_expected_collections_parse_the_vouchers_once(spark, folder):
    """Its last steps read stored amounts, no book table."""
    scans = [line for line in _plan(cash.expected_collections(spark, folder)).splitlines() if "FileScan parquet" in line]
    assert scans and not any("tenant_id" in line for line in scans)
