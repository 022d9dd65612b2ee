"""Month-end history, trends, peers, open invoices, party spellings and group trees.

Each job is compared with a plain computation of its rule on small made-up books or on the
smallest book folder.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
import os
import string
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import write_books
from ledgerflow.operators import party_names
from ledgerflow.operators.receivables import open_receivables
from ledgerflow.params import RunParams
from ledgerflow.plans import analytics, books, history
from ledgerflow.plans.portfolio import Portfolio
from ledgerflow.sources.tables import Books

T0 = dt.datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def half_year(spark, folder):
    return history.backfill_metrics(spark, folder, "2026-06", "2026-12").cache()


def _profile(client, vertical="trading", overrides=None):
    return client, vertical, "manual", overrides, "INR", 4, T0, T0


@pytest.mark.parametrize("day", [dt.date(2026, 6, 30), dt.date(2026, 11, 30)])
def test_backfill_equals_metrics_of_the_books_as_received_by_then(spark, folder, half_year, day):
    everything = Books(spark, folder)
    cut = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
    then = everything.with_tables(**{name: everything.table(name).where(F.col("received_at") < F.lit(cut))
                                     for name in ("vouchers", "ledgers")})
    expected = Portfolio(then, RunParams(as_of=day)).compute_metrics
    columns = ["client_id", "metric_code", "period_start", "period_end", "value_numeric", "value_json", "unit"]
    got = sorted(map(tuple, half_year.where(F.col("period_end") == day).select(*columns).collect()), key=repr)
    assert got and got == sorted(map(tuple, expected.select(*columns).collect()), key=repr)


def test_trend_alerts_follow_the_month_end_figures(spark, folder, half_year):
    figures = {(r["client_id"], r["metric_code"], r["period_end"]): r for r in half_year.collect()}
    ends = history.month_ends("2026-06", "2026-12")
    enabled = {(r["client_id"], r["code"]) for r in books.enabled_codes(spark, folder).collect()}

    def overdue(client, day):
        row = figures.get((client, "receivables.aging_buckets", day))
        a = json.loads(row["value_json"]) if row else {"total": 0}
        return (a["b91_180"] + a["b180_plus"]) * 100.0 / a["total"] if a["total"] else None

    def cycle(client, day):
        row = figures.get((client, "ccc.cash_conversion_cycle", day))
        return row["value_numeric"] if row else None

    expected = {}
    for client in {c for c, _, day in figures if day == ends[-1]}:
        now, before = overdue(client, ends[-1]), overdue(client, ends[-4])
        if now is not None and before and before > 0 and (now - before) * 100 / before >= 10:
            growth = (now - before) * 100 / before
            expected[client, "aging_deterioration"] = ("critical" if growth >= 20 else "warning", growth)
        now = cycle(client, ends[-1])
        known = [c for c in (cycle(client, e) for e in ends[:-1]) if c is not None]
        mean = sum(known) / len(known) if known else None
        growth = (now - mean) * 100 / mean if now is not None and mean is not None and mean > 0 else None
        is_long = now is not None and now > 60
        if is_long or growth is not None and growth >= 15:
            critical = is_long and growth is not None and growth >= 30
            expected[client, "ccc_stretch"] = ("critical" if critical else "warning", growth)
    expected = {k: v for k, v in expected.items() if k in enabled}
    got = {(r["client_id"], r["detector_code"]): (r["severity"], r["measure"])
           for r in history.trend_alerts(spark, folder).collect() if r["detector_code"] != "sales_decline"}
    assert set(got) == set(expected)
    for key, (severity, measure) in expected.items():
        assert got[key] == (severity, measure if measure is None else pytest.approx(measure))


def test_declining_months_in_a_row(spark, tmp_path):
    """Six level months, then months 20% below their half-year mean: none, one, two and three of them."""
    vouchers = []
    for n in range(4):
        sales = [1000.0] * 6
        for _ in range(n):
            sales.append(round(0.8 * sum(sales[-6:]) / 6, 2))
        for back, amount in enumerate(reversed(sales)):
            month = dt.date(2026, 12 - back, 5)
            vouchers.append((len(vouchers) + 1, f"c{n}", "co", f"v{len(vouchers)}", "Sales", "N", str(month), "P", "",
                             str(amount), None, dt.datetime(month.year, month.month, 6), "1"))
    root = write_books(spark, str(tmp_path / "b"), vouchers=vouchers, client_profiles=[_profile(f"c{n}") for n in range(4)])
    got = {(r["client_id"], r["severity"], r["measure"]) for r in history.trend_alerts(spark, root).collect()
           if r["detector_code"] == "sales_decline"}
    assert got == {("c2", "warning", 2.0), ("c3", "critical", 3.0)}


def test_peer_percentiles(spark, folder):
    rows = history.peer_benchmarks(spark, folder).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r["vertical"], r["metric_code"]].append(r)
    assert len(rows) == analytics.compute_metrics(spark, folder).where("value_numeric is not null").count()
    for peers in groups.values():
        values = np.array([r["value_numeric"] for r in peers])
        for r in peers:
            assert r["sample_size"] == len(values)
            assert [r["p25"], r["p50"], r["p75"], r["p90"]] == pytest.approx(list(np.percentile(values, [25, 50, 75, 90])))
            assert r["share_below"] == pytest.approx(100 * np.mean(values < r["value_numeric"]))


def test_receipts_pay_the_oldest_sales(spark, folder):
    mart = books.mart_vouchers(spark, folder).cache()
    as_of = dt.date(2026, 12, 31)
    groups = defaultdict(list)
    for r in mart.collect():
        if r["voucher_date"] and r["voucher_date"] <= as_of and r["party"].strip():
            groups[r["client_id"], r["party"].strip()].append(r)
    expected = {}
    for (client, _), rows in groups.items():
        credit = max(0, sum(r["amount_paise"] for r in rows if r["voucher_type"] == "Receipt")
                     - sum(min(0, r["amount_paise"]) for r in rows if r["voucher_type"] == "Sales"))
        for r in sorted(rows, key=lambda r: (r["voucher_date"], r["id"])):
            if r["voucher_type"] == "Sales" and r["amount_paise"] > 0:
                paid = min(credit, r["amount_paise"])
                credit -= paid
                if paid < r["amount_paise"]:
                    expected[client, r["id"]] = r["amount_paise"] - paid
    got = {(r["client_id"], r["id"]): r["open_paise"] for r in open_receivables(mart, RunParams(as_of=as_of)).collect()}
    assert expected and got == expected


def _linked(a: str, b: str) -> bool:
    def form(name):
        return "".join(c for c in name.lower() if not c.isspace() and c not in string.punctuation)

    a, b = sorted((form(a), form(b)), key=len)
    if a == b:
        return True
    if len(a) < 8 or [c for c in a if c.isdigit()] != [c for c in b if c.isdigit()]:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b))) and len(b) == len(a) + 1


def test_party_spellings_are_grouped_like_all_pairs(spark):
    names = ["Acme Traders", "ACME-traders", "Acme Trader", "Acme Tradars", "Axme Tradars", "Axme Tradirs", "Unit 12 Mills",
             "Unit 13 Mills", "Unit12Mill", "Unit 1 2 Millz", "Ravi", "Ravi.", "Rabi", "--", "...", "Bookkeeper", "Bokkeeper",
             "Bookkeperr", "é" * 9, "é" * 8, "x" * 3000, "x" * 2999 + "y"]
    rows = [(client, name, i % 4 + 1) for client in ("a", "b") for i, name in enumerate(names)]
    daily = spark.createDataFrame(rows + [("a", " Ravi ", 9), ("a", "", 5)], "client_id string, party string, row_count long")
    group = {name: {name} for name in names}
    for a, b in itertools.combinations(names, 2):
        if _linked(a, b) and group[a] is not group[b]:
            group[a] |= group[b]
            for name in group[b]:
                group[name] = group[a]
    got = party_names.match_parties(daily).collect()
    assert len(got) == 2 * len(names)
    for r in got:
        members = group[r["canonical_name"]]
        used = {n: names.index(n) % 4 + 1 + (9 if (r["client_id"], n) == ("a", "Ravi") else 0) for n in members}
        assert (r["group_size"], r["voucher_count"]) == (len(members), used[r["canonical_name"]])
        assert r["group_name"] == min(members, key=lambda n: (-used[n], n))


def test_ledgers_find_a_known_group_at_any_depth(spark, tmp_path):
    chain = ["Sundry Debtors"] + [f"Region {i}" for i in range(9)]
    groups = [(child, parent) for parent, child in zip(chain, chain[1:])]
    groups += [("Loop A", "Loop B"), ("Loop B", "loop a "), ("Into loop", "Loop A"), ("Root", None), ("Region 0", "Sundry Debtors")]
    parents = ["Region 8", " region 0", "Sundry Debtors", "Into loop", "Loop A", "Root", "Nowhere", None, " "]
    ledgers = [(i, "t", "co", f"l{i}", f"Party {i}", p, None, "0", "10", T0) for i, p in enumerate(parents)]
    ledgers.append((50, "t", "co", "l50", "Typed", "Region 3", "Fixed Assets", "0", "10", T0))
    root = write_books(
        spark, str(tmp_path / "b"), ledgers=ledgers, client_profiles=[_profile("t")],
        account_groups=[(i, "t", "co", f"g{i}", n, p, "No", T0) for i, (n, p) in enumerate(groups)])
    got = {r["ledger_id"]: (r["tree_category"], r["matched_group"], r["depth"])
           for r in books.classify_by_group_tree(spark, root).collect()}
    nothing = ("other", None, None)
    assert got == {0: ("sundry_debtors", "sundry debtors", 9), 1: ("sundry_debtors", "sundry debtors", 1),
                   2: ("sundry_debtors", "sundry debtors", 0), 3: nothing, 4: nothing, 5: nothing, 6: nothing,
                   7: nothing, 8: nothing, 50: ("fixed_asset", None, None)}


def test_detail_amounts_and_chosen_clients(spark, folder):
    rows = analytics.metric_detail_amounts(spark, folder).collect()
    stored = {(r["client_id"], r["metric_code"]): json.loads(r["value_json"])
              for r in analytics.compute_metrics(spark, folder).collect()}
    assert rows and all(stored[r["client_id"], r["metric_code"]][r["field"]] == r["paise"] for r in rows)
    assert all(r["money_text"] == "0" for r in rows if r["paise"] == 0)
    client = rows[0]["client_id"]
    chosen = analytics.metric_detail_amounts(spark, folder, clients=[client]).collect()
    assert sorted(chosen) == sorted(r for r in rows if r["client_id"] == client)


def test_detectors_at_each_severity(spark, tmp_path):
    """Three clients whose runway, coverage, sales growth and cash cycle are silent, warning and critical.

    Cash is 10,000 rupees; sales run over seven months with a steady growth factor.
    """
    levels = {  # payments of one month, purchases of the last 30 days, growth factor, days of sales outstanding
        "silent": (6_000, 5_000, 1.0, 30), "warning": (15_000, 12_500, 0.85, 75), "critical": (30_000, 25_000, 0.7, 120)}
    vouchers, ledgers = [], []
    for client, (payment, purchase, factor, days) in levels.items():
        sales = [round(100_000 * factor ** k, 2) for k in range(7)]
        rows = [("Payment", "2026-12-10", payment), ("Purchase", "2026-12-20", purchase)]
        rows += [("Sales", f"2026-{6 + k:02}-15", amount) for k, amount in enumerate(sales)]
        vouchers += [(len(vouchers) + i, client, "co", f"{client}{i}", kind, "N", day, "P", "", str(amount), None, T0, "1")
                     for i, (kind, day, amount) in enumerate(rows)]
        receivable = round(sum(sales[1:]) * days / 180, 2)
        ledgers += [(len(ledgers) + i, client, "co", f"{client}{i}", name, parent, None, "0", str(balance), T0)
                    for i, (name, parent, balance) in enumerate([("Till", "Cash-in-Hand", 10_000),
                                                                 ("Buyer", "Sundry Debtors", receivable)])]
    root = write_books(spark, str(tmp_path / "b"), vouchers=vouchers, ledgers=ledgers,
                       client_profiles=[_profile(c) for c in levels])
    for job in (analytics.liquidity_shortfall, analytics.payable_cliff, analytics.sales_decline, analytics.ccc_stretch):
        got = {r["client_id"]: r["severity"] for r in job(spark, root, as_of="2026-12-31").collect()}
        assert got == {"warning": "warning", "critical": "critical"}, job.__name__
    runway = {r["client_id"]: r["runway_days"] for r in analytics.liquidity_shortfall(spark, root, as_of="2026-12-31").collect()}
    assert runway == {"warning": pytest.approx(20.0), "critical": pytest.approx(10.0)}


def test_metric_versions_follow_late_and_unreadable_vouchers(spark, tmp_path):
    """A late sale changes January's figure, a late payment gives it a burn rate, an unreadable amount ends both."""
    def voucher(i, kind, amount, month, client="c1"):
        received = month and dt.datetime(2026, month, 20)
        return i, client, "co", f"v{i}", kind, "N", "2026-01-10", None if i == 2 else "P", "", amount, None, received, "1"

    # Made-up amounts; "1.2.3" is unreadable on purpose.
    vouchers = [voucher(1, "Sales", "100", 1), voucher(2, "Sales", "50", 3), voucher(3, "Payment", "30", 4),
                voucher(4, "Sales", "1.2.3", 6), voucher(5, "Sales", "70", None), voucher(6, "Sales", None, 2)]
    root = write_books(spark, str(tmp_path / "b"), vouchers=vouchers, client_profiles=[_profile("c1"), _profile("c2")])
    ends = history.month_ends("2026-01", "2026-07")
    got = defaultdict(list)
    for r in history.metric_versions(spark, root, "2026-01", "2026-07").collect():
        if r["period_end"] == ends[0]:
            got[r["client_id"], r["metric_code"]].append(tuple(r)[3:])
    assert sorted(got["c1", "revenue.monthly_trend"]) == [(1, ends[0], ends[2], 10000.0), (2, ends[2], ends[5], 15000.0)]
    assert got["c1", "cash_flow.burn_rate"] == [(1, ends[3], ends[5], 0.0)]
    assert got["c1", "receivables.aging_buckets"] == [(1, ends[0], ends[5], None)]
    assert got["c2", "revenue.monthly_trend"] == [(1, ends[0], None, 0.0)]
    assert ("c2", "cash_flow.burn_rate") not in got


def test_backfill_keeps_odd_vouchers(spark, tmp_path):
    """Vouchers without party, amount or readable date, and the same voucher twice, count as in the metrics of one day."""
    # Made-up vouchers; type, date, party and amount are odd on purpose.
    odd = [("Sales", "2026-01-10", None, "100"), ("Sales", "2026-01-10", "P", "100"), ("Sales", "2026-01-10", "P", "100"),
           ("Sales", "no date", "P", "40"), ("Purchase", "2026-02-03", " Q ", None), ("Purchase", "2026-02-03", "Q", "-20"),
           ("Payment", "2026-02-04", "", "30"), ("Other", "2026-02-05", "P", "5")]
    vouchers = [(i, "c1", "co", f"v{i}", kind, "N", date, party, "", amount, None, dt.datetime(2026, 1 + i % 2, 28), "1")
                for i, (kind, date, party, amount) in enumerate(odd)]
    root = write_books(spark, str(tmp_path / "b"), vouchers=vouchers, client_profiles=[_profile("c1"), _profile("c2")])
    columns = ["client_id", "metric_code", "period_start", "period_end", "value_numeric", "value_json", "unit"]
    day = dt.date(2026, 2, 28)
    expected = Portfolio(Books(spark, root), RunParams(as_of=day)).compute_metrics.select(*columns).collect()
    got = history.backfill_metrics(spark, root, "2026-01", "2026-02").where(F.col("period_end") == day).select(*columns).collect()
    assert got and sorted(map(tuple, got), key=repr) == sorted(map(tuple, expected), key=repr)
