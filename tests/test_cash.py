"""Jobs that look ahead or search for mistakes, against plain Python over the same books."""

from __future__ import annotations

import datetime as dt
import os
import string
from collections import defaultdict

import numpy as np
import pytest

from conftest import write_books
from ledgerflow.plans import analytics, books, cash, history
from ledgerflow.plans.context import run_params
from ledgerflow.plans.portfolio import Portfolio
from ledgerflow.sources.tables import Books

AS_OF = dt.date(2026, 9, 30)


def _folders() -> list[str]:
    base = os.environ.get("TEST_DATA_DIR", "")
    return [name for name in ("sf0.001", "odd") if base and os.path.isdir(os.path.join(base, name))]


@pytest.fixture(scope="module", params=_folders())
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def mart(spark, folder):
    return books.mart_vouchers(spark, folder).drop("narration").collect()


def _close(found: dict, expected: dict) -> None:
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, rel=1e-9, abs=1e-6, nan_ok=True), key


@pytest.mark.parametrize("max_days, max_diff_pct", [(7, 1), (40, 30), (90, 0)])
def test_double_payments_are_all_near_pairs(spark, folder, mart, max_days, max_diff_pct):
    groups = {(r["client_id"], r["canonical_name"]): r["group_name"] for r in books.match_parties(spark, folder).collect()}
    p = Portfolio.load(spark, folder)
    newest = {}
    for r in p.voucher_rows.select("client_id", "company_guid", "voucher_guid", "id").collect():
        key = tuple(r)[:3]
        newest[key] = max(newest.get(key, r["id"]), r["id"])
    paid = defaultdict(list)
    for r in mart:
        name = r["party"].strip()
        if (r["voucher_type"] == "Payment" and r["voucher_date"] and r["amount_paise"] > 0 and name
                and newest[r["client_id"], r["company_guid"], r["voucher_guid"]] == r["id"]):
            paid[r["client_id"], groups[r["client_id"], name]].append((r["voucher_date"], r["id"], r["amount_paise"]))
    expected = set()
    for (client, group), rows in paid.items():
        rows.sort()
        for i, (day, first, a) in enumerate(rows):
            for later, second, b in rows[i + 1:]:
                if (later - day).days <= max_days and 100 * abs(a - b) <= max_diff_pct * max(a, b):
                    expected.add((client, first, second, group, a, b, (later - day).days))
    found = cash.double_payments(spark, folder, max_days, max_diff_pct).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def _plain_projection(opening, flows):
    """Thirty days of one client; ``flows`` maps type and party to amounts by day."""
    days = [AS_OF + dt.timedelta(days=i) for i in range(1, 31)]
    expected = {"Receipt": np.zeros(30), "Payment": np.zeros(30)}
    for (kind, party), by_day in flows.items():
        dates = sorted(by_day)
        gaps = sorted((b - a).days for a, b in zip(dates, dates[1:]))
        gap = gaps[(len(gaps) - 1) // 2] if gaps else 0
        if party and len(dates) >= 4 and gap >= 7 and sum(abs(g - gap) <= 3 for g in gaps) >= 0.75 * len(gaps):
            due = dates[-1] + dt.timedelta(days=gap)
            while (AS_OF - dates[-1]).days <= 2 * gap and due <= days[-1]:
                if due > AS_OF:
                    expected[kind][days.index(due)] += sum(by_day.values()) / len(dates)
                due += dt.timedelta(days=gap)
        else:
            expected[kind] += sum(by_day.values()) / 180
    balance = opening + np.cumsum(expected["Receipt"] - expected["Payment"])
    receipts, payments = expected["Receipt"].sum(), expected["Payment"].sum()
    ratio = (opening + receipts) / payments if payments > 0 else None
    short = payments - opening - receipts >= 5_000_000
    severity = None if ratio is None or not short else "critical" if ratio < 0.5 else "warning" if ratio < 0.8 else None
    out = next((day for day, left in zip(days, balance) if left < 0), None)
    return [opening, receipts, payments, ratio], (severity, out)


def test_cash_projection(spark, folder, mart):
    flows = defaultdict(lambda: defaultdict(lambda: defaultdict(int)))
    for r in mart:
        if r["voucher_type"] in ("Receipt", "Payment") and r["voucher_date"] and 0 <= (AS_OF - r["voucher_date"]).days <= 180:
            flows[r["client_id"]][r["voucher_type"], r["party"].strip()][r["voucher_date"]] += r["amount_paise"]
    opening = defaultdict(int)
    for r in books.mart_ledgers(spark, folder).collect():
        opening[r["client_id"]] += r["closing_balance_paise"] * (r["is_bank_account"] or r["is_cash_account"])
    clients = [r["client_id"] for r in analytics.monthly_revenue_trend(spark, folder).collect()]
    found = {r["client_id"]: tuple(r)[1:] for r in cash.cash_projection(spark, folder, as_of=AS_OF).collect()}
    assert set(clients) <= set(found)
    expected = {client: _plain_projection(opening[client], flows[client]) for client in found}
    _close({c: [np.nan if v is None else v for v in row[:4]] for c, row in found.items()},
           {c: [np.nan if v is None else v for v in figures] for c, (figures, _) in expected.items()})
    assert {c: row[4:] for c, row in found.items()} == {c: marks for c, (_, marks) in expected.items()}


def test_expected_collections(spark, folder, mart):
    invoices = analytics.open_receivables(spark, folder, as_of=AS_OF).collect()
    owing = {r["client_id"] for r in invoices}
    sides = defaultdict(lambda: ([], []))
    for r in sorted((r for r in mart if r["voucher_date"]), key=lambda r: (r["voucher_date"], r["id"])):
        if r["client_id"] in owing and r["party"].strip() and r["amount_paise"] > 0 and r["voucher_date"] <= AS_OF:
            if r["voucher_type"] in ("Sales", "Receipt"):
                sides[r["client_id"], r["party"].strip()][r["voucher_type"] == "Receipt"].append([r["voucher_date"], r["amount_paise"]])
    waits, everyone = {}, defaultdict(lambda: [0, 0])
    for (client, party), (sales, receipts) in sides.items():
        waited = paid = 0
        while sales and receipts:
            part = min(sales[0][1], receipts[0][1])
            waited += part * max(0, (receipts[0][0] - sales[0][0]).days)
            paid += part
            for side in (sales, receipts):
                side[0][1] -= part
                if not side[0][1]:
                    side.pop(0)
        if paid:
            waits[client, party] = waited / paid
            everyone[client][0] += waited
            everyone[client][1] += paid
    found = cash.expected_collections(spark, folder, as_of=AS_OF).collect()
    assert len(found) == len(invoices) and {(r["client_id"], r["id"], r["open_paise"]) for r in found} == {
        (r["client_id"], r["id"], r["open_paise"]) for r in invoices}
    for r in found:
        total, paid = everyone[r["client_id"]]
        usual = waits.get((r["client_id"], r["party"]), total / paid if paid else None)
        assert r["usual_days"] == (None if usual is None else pytest.approx(usual))
        due = None if usual is None else max(r["voucher_date"] + dt.timedelta(days=int(r["usual_days"])), AS_OF + dt.timedelta(days=1))
        assert r["expected_date"] == due


def test_reconciled_parties(spark, folder):
    p = Portfolio.load(spark, folder)
    paise = {(r["client_id"], r["id"]): r["amount_paise"] or 0 for r in books.normalize_amounts(spark, folder).collect()}
    newest = {}
    for r in p.voucher_rows.where("known").drop("raw_data", "narration").collect():
        key = r["client_id"], r["tenant_id"], r["company_guid"], r["voucher_guid"]
        newest[key] = max(newest.get(key, r), r, key=lambda row: row["id"])
    rows = defaultdict(lambda: [None, 0, None, 0, False])
    for r in newest.values():
        sign = {"Sales": 1, "Payment": 1, "Debit Note": 1, "Purchase": -1, "Receipt": -1, "Credit Note": -1}.get(r["voucher_type"])
        party = (r["party"] or "").strip().lower()
        if sign and party:
            row = rows[r["client_id"], r["tenant_id"], party]
            row[1] += sign * paise[r["client_id"], r["id"]]
            row[3] += 1
    classified = {(r["client_id"], r["ledger_id"]): r for r in books.classify_ledgers(spark, folder).collect()}
    newest = {}
    for r in p.ledger_rows.where("known").collect():
        key = r["client_id"], r["tenant_id"], r["company_guid"], r["ledger_guid"]
        newest[key] = max(newest.get(key, r), r, key=lambda row: row["id"])
    for r in newest.values():
        ledger, party = classified[r["client_id"], r["id"]], r["name"].strip().lower()
        if party:
            row = rows[r["client_id"], r["tenant_id"], party]
            row[0] = (row[0] or 0) + (ledger["opening_balance_paise"] or 0)
            row[2] = (row[2] or 0) + (ledger["closing_balance_paise"] or 0)
            row[4] |= ledger["standard_category"] in ("sundry_debtors", "sundry_creditors")
    expected = {(*key, opening, moved, closing, None if closing is None else closing - opening - moved, n)
                for key, (opening, moved, closing, n, partner) in rows.items() if n or partner}
    found = cash.reconcile_parties(spark, folder).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def _form(name: str) -> str:
    return "".join(c for c in name.lower() if not c.isspace() and c not in string.punctuation)


def test_shared_customer_risk_solves_its_equations(spark, folder):
    owed, late = defaultdict(float), defaultdict(float)
    for r in analytics.open_receivables(spark, folder, as_of=AS_OF).collect():
        owed[r["client_id"], _form(r["party"])] += r["open_paise"]
        late[_form(r["party"])] += r["open_paise"] * (r["age_days"] > 90)
    clients, parties = ({key[i]: None for key in owed} for i in (0, 1))
    clients, parties = ({name: i for i, name in enumerate(names)} for names in (clients, parties))
    owes = np.zeros((len(clients), len(parties)))
    for (client, party), paise in owed.items():
        owes[clients[client], parties[party]] = paise
    own = np.array([late[party] for party in parties]) / owes.sum(axis=0)
    buys = np.zeros((len(parties), len(clients)))
    for r in books.purchases_by_party(spark, folder).collect():
        if r["client_id"] in clients and _form(r["party"]) in parties:
            buys[parties[_form(r["party"])], clients[r["client_id"]]] += r["total_paise"]
    buys = np.maximum(buys, 0)
    sold = buys.sum(axis=1, keepdims=True)
    mix = np.where(sold > 0, 0.5, 0) * buys / np.where(sold > 0, sold, 1)
    share = owes / owes.sum(axis=1, keepdims=True)
    fixed = own * np.where(sold[:, 0] > 0, 0.5, 1)
    risk = np.linalg.solve(np.eye(len(clients)) - share @ mix, share @ fixed)
    found = {r["client_id"]: list(r)[1:] for r in cash.shared_customer_risk(spark, folder, as_of=AS_OF).collect()}
    shared = (owes > 0) & ((owes > 0).sum(axis=0) > 1)
    _close(found, {c: [risk[i], (share @ own)[i], shared[i].sum()] for c, i in clients.items()})


def test_expected_collections_of_odd_vouchers(spark, tmp_path):
    """Vouchers without party, amount or readable date don't count, repeated ones do, and a failed client has no rows."""
    # Made-up vouchers; type, date, party and amount are odd on purpose.
    rows = [("c1", "Sales", "2026-01-01", " P ", "100"), ("c1", "Sales", "2026-01-01", "P", "100"), ("c1", "Receipt", "2026-01-11", "P", "150"),
            ("c1", "Sales", "2026-01-01", None, "7"), ("c1", "Sales", "no date", "P", "7"), ("c1", "Sales", "2026-01-02", "P", None),
            ("c1", "Purchase", "2026-01-02", "P", "7"), ("c1", "Sales", "2026-09-29", "Q", "1"), ("c2", "Sales", "2026-01-01", "P", "5"),
            ("c3", "Sales", "2026-01-01", "P", "5"), ("c3", "Sales", "2026-01-01", "P", "1.2.3")]
    now = dt.datetime(2026, 1, 1)
    vouchers = [(i, client, "co", f"v{i}", kind, "N", date, party, "", amount, None, now, "1")
                for i, (client, kind, date, party, amount) in enumerate(rows)]
    profiles = [(client, "trading", "manual", None, "INR", 4, now, now) for client in ("c1", "c2", "c3")]
    root = write_books(spark, str(tmp_path / "b"), vouchers=vouchers, client_profiles=profiles)
    tomorrow = AS_OF + dt.timedelta(days=1)
    assert sorted(map(tuple, cash.expected_collections(spark, root, as_of=AS_OF).collect())) == [
        ("c1", 1, "P", dt.date(2026, 1, 1), 5000, 10.0, tomorrow),
        ("c1", 7, "Q", dt.date(2026, 9, 29), 100, 10.0, dt.date(2026, 10, 9)),
        ("c2", 8, "P", dt.date(2026, 1, 1), 500, None, None)]


def test_metric_versions_are_the_metrics_of_what_was_received(spark, folder):
    versions = history.metric_versions(spark, folder, "2026-06", "2026-12").collect()

    def known(day, seen):
        return {(r["client_id"], r["metric_code"]): r["value_numeric"] for r in versions
                if r["period_end"] == day and r["known_from"] <= seen and (r["known_to"] is None or seen < r["known_to"])}

    books_now = Books(spark, folder)
    for day, seen in [(dt.date(2026, 6, 30), dt.date(2026, 6, 30)), (dt.date(2026, 7, 31), dt.date(2026, 11, 30))]:
        before = f"received_at < timestamp'{seen + dt.timedelta(days=1)} 00:00:00Z'"
        received = books_now.with_tables(vouchers=books_now.vouchers.where(before), ledgers=books_now.ledgers.where(before))
        metrics = Portfolio(received, run_params(day)).compute_metrics.collect()
        assert known(day, seen) == {(r["client_id"], r["metric_code"]): r["value_numeric"] for r in metrics}
    rows = defaultdict(list)
    for r in versions:
        rows[r["client_id"], r["metric_code"], r["period_end"]].append(r)
    for revisions in rows.values():
        revisions.sort(key=lambda r: r["revision"])
        assert [r["revision"] for r in revisions] == list(range(1, len(revisions) + 1))
        for old, new in zip(revisions, revisions[1:]):
            assert old["known_to"] < new["known_from"] or (
                old["known_to"] == new["known_from"] and old["value_numeric"] != new["value_numeric"])
