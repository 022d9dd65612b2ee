"""Keyed merges and request logs on small tables built here."""

from __future__ import annotations

import datetime as dt

from ledgerflow.operators import insights as I
from ledgerflow.operators import loans as L
from ledgerflow.operators import merges as W
from ledgerflow.operators import reports as R
from ledgerflow.params import RunParams
from ledgerflow.schemas import SOURCE_SCHEMAS, STATE_SCHEMAS

NOW = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
T = dt.datetime(2026, 12, 1)
PARAMS = RunParams(now=NOW, run_id="run-b")


def test_store_insights_keeps_identity_and_read_time(spark):
    stored = spark.createDataFrame([
        ("i1", "c1", "receivables.dso", "receivables", "warning", "old", "old body", "{}", dt.date(2027, 1, 1),
         T, T, True, T),
        ("i2", "c1", "payables.dpo", "payables", "info", "t", "b", "{}", dt.date(2026, 12, 1), T, T, None, None),
    ], SOURCE_SCHEMAS["insights"])
    incoming = spark.createDataFrame([
        ("c1", "receivables.dso", "ignored", "critical", "new", "new body", "{}", dt.date(2027, 1, 1)),
        ("c2", "receivables.dso", "receivables", "info", "t2", "b2", "{}", dt.date(2027, 1, 1)),
    ], "client_id string, metric_code string, category string, severity string, title string, body string, "
       "data_json string, period_end date")
    rows = {(r["client_id"], r["metric_code"]): r for r in I.store_insights(stored, incoming, PARAMS).collect()}
    hit = rows[("c1", "receivables.dso")]
    assert (hit["insight_id"], hit["category"], hit["created_at"], hit["read_at"]) == ("i1", "receivables", T, T)
    assert (hit["severity"], hit["title"], hit["is_read"]) == ("critical", "new", False)
    assert hit["expires_at"] == dt.datetime(2027, 1, 31)
    new = rows[("c2", "receivables.dso")]
    assert new["created_at"] == dt.datetime(2027, 1, 1) and new["is_read"] is False and new["read_at"] is None
    assert rows[("c1", "payables.dpo")]["is_read"] is None


def test_supersede_expires_only_reissued_products_and_replays_cleanly(spark):
    stored = spark.createDataFrame([
        ("r1", "c1", "cash_credit", 100, "low", "x", "[]", "[]", "active", dt.date(2026, 12, 31), T, "run-a"),
        ("r2", "c1", "invoice_discounting", 200, "low", "x", "[]", "[]", "active", dt.date(2026, 12, 31), T,
         "run-a"),
    ], SOURCE_SCHEMAS["loan_recommendations"])
    recos = spark.createDataFrame([("c1", "cash_credit", 300, "high", "fine", dt.date(2027, 1, 31))],
                                  "client_id string, product string, amount_paise long, confidence string, "
                                  "rationale string, valid_until date") \
        .selectExpr("*", "array() as evidence", "array() as eligibility")
    first = L.supersede_recommendations(stored, recos, PARAMS)
    status = {r["reco_id"]: r["status"] for r in first.collect()}
    assert status["r1"] == "expired" and status["r2"] == "active"
    assert sorted(status.values()).count("active") == 2
    replay = L.supersede_recommendations(first, recos, PARAMS)
    assert replay.count() == first.count()
    assert sorted(r["status"] for r in replay.collect()) == sorted(status.values())


def test_merge_ledgers_overwrites_balances_and_keeps_names(spark):
    current = spark.createDataFrame([
        ("c1", 1, "g1", "Old name", "Sundry Debtors", None, "sundry_debtors", False, False, 10, 20, T),
        ("c1", 2, "g2", "Kept", None, None, "other", False, False, 5, 5, T),
    ], STATE_SCHEMAS["classified_ledgers"])
    incoming = spark.createDataFrame([
        ("c1", 1, "g1", "New name", "Bank Accounts", None, "bank", True, False, None, 30),
        ("c1", 3, "g3", "Fresh", None, None, "cash", False, True, 1, 2),
    ], "client_id string, ledger_id long, ledger_guid string, name string, source_parent string, "
       "source_type_name string, standard_category string, is_bank_account boolean, is_cash_account boolean, "
       "opening_balance_paise long, closing_balance_paise long")
    rows = {r["ledger_id"]: r for r in W.merge_ledgers(current, incoming, PARAMS).collect()}
    one = rows[1]
    assert (one["name"], one["source_parent"], one["standard_category"]) == ("Old name", "Sundry Debtors", "bank")
    assert (one["opening_balance_paise"], one["closing_balance_paise"]) == (None, 30)
    assert one["updated_at"] == dt.datetime(2027, 1, 1)
    assert rows[2]["updated_at"] == T and rows[3]["name"] == "Fresh"


def test_merge_parties_moves_only_the_last_date(spark):
    schema = "client_id string, canonical_name string, party_type string, first_seen_date date, last_seen_date date"
    current = spark.createDataFrame([("c1", "Acme", "customer", dt.date(2024, 1, 1), dt.date(2024, 6, 1)),
                                     ("c1", "Gone", "supplier", None, None)], schema)
    incoming = spark.createDataFrame([("c1", "Acme", "both", dt.date(2023, 1, 1), dt.date(2025, 1, 1)),
                                      ("c1", "Gone", "supplier", None, None)], schema)
    rows = {r["canonical_name"]: r for r in W.merge_parties(current, incoming).collect()}
    assert (rows["Acme"]["party_type"], rows["Acme"]["first_seen_date"], rows["Acme"]["last_seen_date"]) == (
        "customer", dt.date(2024, 1, 1), dt.date(2025, 1, 1))
    assert rows["Gone"]["last_seen_date"] is None


def _alerts(spark):
    return spark.createDataFrame([
        ("a1", "c1", "ccc_stretch", "warning", "t", "d", "[]", "open", None, T, None, "run-a"),
        ("a2", "c1", "payable_cliff", "critical", "t", "d", "[]", None, None, T, None, "run-a"),
        ("a3", "c2", "ccc_stretch", "warning", "t", "d", "[]", "open", None, T, None, "run-a"),
    ], SOURCE_SCHEMAS["alerts"])


def test_alert_updates_reject_foreign_and_invalid_requests(spark):
    # Made-up request log for the test: one valid resolve, a snooze, a foreign target,
    # an unknown status, a body that is not JSON, and a duplicated delivery.
    requests = spark.createDataFrame([
        ("q1", "c1", "alert_status", "a1", '{"status": "snoozed", "snoozed_until": "2027-01-09T09:00:00Z"}',
         dt.datetime(2026, 12, 20)),
        ("q2", "c1", "alert_status", "a1", '{"status": "resolved"}', dt.datetime(2026, 12, 21)),
        ("q2", "c1", "alert_status", "a1", '{"status": "resolved"}', dt.datetime(2026, 12, 21)),
        ("q3", "c1", "alert_status", "a3", '{"status": "resolved"}', dt.datetime(2026, 12, 22)),
        ("q4", "c1", "alert_status", "a2", '{"status": "closed"}', dt.datetime(2026, 12, 22)),
        ("q5", "c1", "alert_status", "a2", '{"status": ', dt.datetime(2026, 12, 22)),
    ], SOURCE_SCHEMAS["api_requests"])
    alerts = _alerts(spark)
    rows = {r["alert_id"]: r for r in W.apply_alert_updates(alerts, requests).collect()}
    assert rows["a1"]["status"] == "resolved"
    assert rows["a1"]["resolved_at"] == dt.datetime(2026, 12, 21)
    assert rows["a1"]["snoozed_until"] == dt.datetime(2027, 1, 9, 9)
    assert rows["a2"]["status"] is None and rows["a3"]["status"] == "open"
    rejected = {r["request_id"]: r["reason"] for r in W.rejected_alert_requests(requests, alerts).collect()}
    assert set(rejected) == {"q3", "q4", "q5"}


def test_list_alerts_filters_and_counts(spark):
    alerts = _alerts(spark)
    open_rows = R.list_alerts(alerts).collect()
    assert {r["alert_id"] for r in open_rows} == {"a1", "a3"}
    every = {r["alert_id"]: (r["rank"], r["total"]) for r in R.list_alerts(alerts, status="all").collect()}
    assert every["a3"] == (1, 1) and sorted(every[a][0] for a in ("a1", "a2")) == [1, 2]
    assert {r["alert_id"] for r in R.list_alerts(alerts, status="all", detector="payable_cliff").collect()} == {"a2"}
