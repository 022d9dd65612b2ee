"""Exact results on one small hand-made client: metrics, alerts, insights and loan offers.

The books hold six sales, three purchases, three payments and two receipts in the first
half of 2025 and nine ledgers; the expected figures are worked out by hand from the
metric definitions (money in paise, 1 lakh = 10,000,000 paise).
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from conftest import write_books
from ledgerflow.operators import detectors as D
from ledgerflow.operators import loans as L
from ledgerflow.plans import analytics, lending, reports
from ledgerflow.plans.context import portfolio, run_params
from ledgerflow.plans.portfolio import Portfolio

AS_OF = dt.date(2025, 6, 30)
NOW = dt.datetime(2025, 6, 30, tzinfo=dt.timezone.utc)
CLIENT = "seed-client"
TENANT = "seed-tenant"
T0 = dt.datetime(2025, 7, 1)

VOUCHERS = [
    ("Sales", "2025-01-15", "CustA", "500000.00"),
    ("Sales", "2025-02-10", "CustA", "300000.00"),
    ("Sales", "2025-03-05", "CustB", "200000.00"),
    ("Sales", "2025-04-20", "CustC", "400000.00"),
    ("Sales", "2025-05-12", "CustA", "600000.00"),
    ("Sales", "2025-06-01", "CustD", "150000.00"),
    ("Purchase", "2025-01-20", "SupA", "300000.00"),
    ("Purchase", "2025-03-15", "SupB", "250000.00"),
    ("Purchase", "2025-05-01", "SupA", "400000.00"),
    ("Payment", "2025-02-15", "SupA", "200000.00"),
    ("Payment", "2025-04-10", "SupB", "250000.00"),
    ("Payment", "2025-06-15", "SupA", "300000.00"),
    ("Receipt", "2025-03-01", "CustA", "400000.00"),
    ("Receipt", "2025-05-20", "CustB", "200000.00"),
]

LEDGERS = [
    ("Till", "Cash-in-Hand", "200000", "300000"),
    ("Current account", "Bank Accounts", "500000", "800000"),
    ("CustA", "Sundry Debtors", "0", "1000000"),
    ("CustB", "Sundry Debtors", "0", "200000"),
    ("SupA", "Sundry Creditors", "0", "-500000"),
    ("SupB", "Sundry Creditors", "0", "-250000"),
    ("Trading stock", "Current Assets", "300000", "400000"),
    ("Input tax", "Duties & Taxes", "0", "50000"),
    ("Output tax", "Duties & Taxes", "0", "-80000"),
]


@pytest.fixture(scope="module")
def seed(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("seed"))
    vouchers = [(i + 1, TENANT, "co", f"v{i}", t, f"N{i}", d, p, "", a, None, T0, "1")
                for i, (t, d, p, a) in enumerate(VOUCHERS)]
    ledgers = [(i + 1, TENANT, "co", f"l{i}", n, g, None, o, c, T0) for i, (n, g, o, c) in enumerate(LEDGERS)]
    profiles = [(CLIENT, "trading", "manual", None, "INR", 4, T0, T0)]
    syncs = [("s1", CLIENT, "d1", TENANT, 23, 9, 14, "success", T0, T0)]
    return write_books(spark, folder, vouchers=vouchers, ledgers=ledgers, client_profiles=profiles,
                       sync_records=syncs)


def _one(df) -> dict:
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict(recursive=True)


def test_receivable_and_payable_days(spark, seed):
    dso = _one(analytics.receivables_dso(spark, seed, as_of=AS_OF))
    assert dso["ar_paise"] == 120_000_000 and dso["sales_paise"] == 215_000_000
    assert dso["value"] == pytest.approx(120_000_000 * 180 / 215_000_000)
    dpo = _one(analytics.payables_dpo(spark, seed, as_of=AS_OF))
    assert dpo["value"] == pytest.approx(75_000_000 * 180 / 95_000_000)


def test_aging_buckets(spark, seed):
    ra = _one(analytics.receivables_aging(spark, seed, as_of=AS_OF))
    assert (ra["b0_30"], ra["b31_60"], ra["b61_90"], ra["b91_180"], ra["b180_plus"], ra["total"]) == (
        15_000_000, 60_000_000, 40_000_000, 100_000_000, 0, 215_000_000)
    assert ra["value"] is None
    pa = _one(analytics.payables_aging(spark, seed, as_of=AS_OF))
    assert (pa["b0_30"], pa["b31_60"], pa["b61_90"], pa["b91_180"], pa["b180_plus"]) == (
        0, 40_000_000, 0, 55_000_000, 0)


def test_concentration(spark, seed):
    rc = _one(analytics.receivables_concentration(spark, seed, as_of=AS_OF))
    assert rc["value"] == pytest.approx(93.02) and rc["top_3_pct"] == pytest.approx(93.02)
    assert [(p["party"], p["percentage"]) for p in rc["top_parties"]] == [
        ("CustA", 65.12), ("CustC", 18.60), ("CustB", 9.30), ("CustD", 6.98)]
    pc = _one(analytics.payables_concentration(spark, seed, as_of=AS_OF))
    assert pc["value"] == pytest.approx(100.0)


def test_cash_and_working_capital(spark, seed):
    cf = _one(analytics.net_operating_cash_flow(spark, seed, as_of=AS_OF))
    assert (cf["inflows_paise"], cf["outflows_paise"], cf["net_cf_paise"]) == (60_000_000, 75_000_000, -15_000_000)
    burn = _one(analytics.burn_rate_runway(spark, seed, as_of=AS_OF))
    assert burn["monthly_burn_paise"] == 25_000_000 and burn["cash_on_hand_paise"] == 110_000_000
    assert burn["runway_days"] == pytest.approx(132.0)
    cr = _one(analytics.current_ratio(spark, seed, as_of=AS_OF))
    assert cr["value"] == pytest.approx(3.0682)
    assert (cr["current_assets_paise"], cr["current_liabilities_paise"]) == (270_000_000, 88_000_000)
    nwc = _one(analytics.net_working_capital(spark, seed, as_of=AS_OF))
    assert nwc["nwc_paise"] == 182_000_000


def test_revenue_and_cycle(spark, seed):
    trend = _one(analytics.monthly_revenue_trend(spark, seed, as_of=AS_OF))
    assert trend["total_paise"] == 215_000_000 and len(trend["months"]) == 6
    growth = _one(analytics.mom_revenue_growth(spark, seed, as_of=AS_OF))
    assert [g["growth_pct"] for g in growth["growth_series"]] == [-40.0, -33.33, 100.0, 50.0, -75.0]
    assert growth["value"] == -75.0
    ccc = _one(analytics.cash_conversion_cycle(spark, seed, as_of=AS_OF))
    assert (ccc["value"], ccc["dso"], ccc["dio"], ccc["dpo"]) == (34.15, 100.47, 75.79, 142.11)
    assert _one(analytics.inventory_dio(spark, seed, as_of=AS_OF))["value"] == 75.79
    assert _one(analytics.stock_turnover(spark, seed, as_of=AS_OF))["value"] == 2.375


def test_alerts(spark, seed):
    alerts = analytics.detect_alerts(spark, seed, as_of=AS_OF, now=NOW).collect()
    assert sorted((a["detector_code"], a["severity"]) for a in alerts) == [
        ("aging_deterioration", "critical"), ("concentration_risk", "critical")]
    assert {a["alert_count"] for a in alerts} == {2}
    aging = _one(analytics.aging_deterioration(spark, seed, as_of=AS_OF))
    assert aging["overdue_pct"] == pytest.approx(100_000_000 * 100 / 215_000_000)
    for row in alerts:
        for item in row["evidence"]:
            json.loads(item["value"])


def test_insights(spark, seed):
    graded = {(r["metric_code"], r["severity"]) for r in analytics.grade_metrics(spark, seed, as_of=AS_OF).collect()}
    assert graded == {
        ("cash_flow.net_operating", "critical"), ("payables.concentration", "critical"),
        ("receivables.dso", "critical"), ("receivables.concentration", "critical"),
        ("payables.dpo", "warning"), ("cash_flow.burn_rate", "info"),
        ("working_capital.current_ratio", "info"), ("ccc.cash_conversion_cycle", "info")}
    bodies = {r["metric_code"]: r["body"] for r in analytics.render_insights(spark, seed, as_of=AS_OF).collect()}
    assert "-1.50L" in bodies["cash_flow.net_operating"]


def test_loans_first_run(spark, seed):
    offers = {r["product"]: r for r in lending.recommend_loans(spark, seed, as_of=AS_OF, now=NOW).collect()}
    assert set(offers) == {"cash_credit"}
    cash = offers["cash_credit"]
    assert (float(cash["score"]), cash["confidence"], cash["amount_paise"]) == (0.5, "low", 136_500_000)
    assert cash["failed_rules"] == ["dso_reasonable", "no_critical_alerts"]
    assert cash["valid_until"] == dt.date(2025, 7, 30)
    scored = {r["product"]: float(r["score"]) for r in lending.score_loan_products(spark, seed, as_of=AS_OF, now=NOW).collect()}
    assert scored == {"cash_credit": 0.5}
    chain = _one(lending.loan_evidence_chain(spark, seed, as_of=AS_OF, now=NOW))
    assert chain["evidence_types"] == ["computation"] + ["eligibility"] * 4 + ["metric"] * 4
    assert chain["evidence_ids"][5:] == ["revenue.monthly_trend", "working_capital.net_working_capital",
                                         "receivables.dso", "cash_flow.net_operating"]


def test_loans_rerun_within_cooldown(spark, seed):
    """A run a day later sees the first run's alerts, raises none, so both products qualify."""
    first = portfolio(spark, seed, as_of=AS_OF, now=NOW, run_id="first")
    stored = D.append_alerts(first.books.alerts, first.alerted, first.params)
    later = run_params(AS_OF, NOW + dt.timedelta(days=1), "second")
    second = Portfolio(first.books.with_tables(alerts=stored), later)
    assert D.detect_alerts(second.alerted).count() == 0
    offers = {r["product"]: r for r in L.recommend_loans(second.offers, later).collect()}
    cash = offers["cash_credit"]
    assert (float(cash["score"]), cash["confidence"], cash["amount_paise"]) == (0.8, "high", 136_500_000)
    inv = offers["invoice_discounting"]
    assert (float(inv["score"]), inv["confidence"], inv["amount_paise"]) == (0.7, "medium", 92_000_000)


def test_scorecard(spark, seed):
    card = _one(reports.client_scorecard(spark, seed, as_of=AS_OF, now=NOW))
    assert card["best_product"] == "cash_credit" and card["best_amount_paise"] == 136_500_000
    assert card["alert_count"] == 2
