"""Batch and streaming refresh on small books built here: isolation, replay and restart.

Two clients share nothing; ``bad`` has one unreadable amount and must fail alone, and
``unknown`` has a vertical the library does not know.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from conftest import write_books
from ledgerflow.plans import analytics, books as book_jobs, reports
from ledgerflow.plans.refresh import read_result, refresh_portfolio
from ledgerflow.schemas import PIPELINE_RUNS, SOURCE_SCHEMAS
from ledgerflow.streaming.arrival import refresh_on_arrival

T0 = dt.datetime(2026, 12, 1)
NOW = "2027-01-01T00:00:00Z"


def _voucher(i, tenant, vtype, date, party, amount):
    return (i, tenant, "co", f"g{i}", vtype, f"N{i}", date, party, None, amount, None, T0, "1")


def _books(spark, folder):
    vouchers = [
        _voucher(1, "t-good", "Sales", "2026-11-02", "Acme", "1,00,000.00"),
        _voucher(2, "t-good", "Sales", "2026-12-05", "Beta", "50000"),
        _voucher(3, "t-good", "Payment", "2026-12-10", "Supp", "20000"),
        _voucher(4, "t-good", "Purchase", "2026-12-11", "Supp", "30000"),
        _voucher(5, "t-bad", "Sales", "2026-12-05", "Acme", "1.2.3"),
        _voucher(6, "t-bad", "Sales", "2026-12-06", "Acme", "500"),
        _voucher(7, "t-unknown", "Sales", "2026-12-06", "Acme", "500"),
    ]
    ledgers = [
        (1, "t-good", "co", "l1", "Cash", "Cash-in-Hand", None, "0", "40000", T0),
        (2, "t-good", "co", "l2", "Acme", "Sundry Debtors", None, "0", "25000", T0),
        (3, "t-bad", "co", "l3", "Cash", "Cash-in-Hand", None, "0", "100", T0),
    ]
    profiles = [("good", "trading", "m", None, "INR", 4, T0, T0),
                ("bad", "services", "m", None, "INR", 4, T0, T0),
                ("unknown", "retail", "m", None, "INR", 4, T0, T0)]
    syncs = [("s1", "good", "d", "t-good", 1, 1, 1, "success", T0, T0),
             ("s2", "bad", "d", "t-bad", 1, 1, 1, "success", T0, T0),
             ("s3", "unknown", "d", "t-unknown", 1, 1, 1, "success", T0, T0)]
    return write_books(spark, folder, vouchers=vouchers, ledgers=ledgers, client_profiles=profiles,
                       sync_records=syncs)


@pytest.fixture(scope="module")
def books(spark, tmp_path_factory):
    return _books(spark, str(tmp_path_factory.mktemp("books")))


def test_bad_clients_fail_alone_and_replay_skips(spark, books, tmp_path):
    first_dir = str(tmp_path / "run1")
    audit = {r["client_id"]: r for r in refresh_portfolio(spark, books, out_dir=first_dir, now=NOW,
                                                            run_id="r1").collect()}
    assert audit["good"]["status"] == "success" and audit["good"]["layer_reached"] == 7
    assert audit["good"]["metrics_computed"] == 15
    assert (audit["bad"]["status"], audit["bad"]["layer_reached"]) == ("failed", 3)
    assert (audit["unknown"]["status"], audit["unknown"]["layer_reached"]) == ("failed", 0)
    snapshots = read_result(spark, first_dir, "metric_snapshots")
    assert {r[0] for r in snapshots.select("client_id").distinct().collect()} == {"good"}
    rejects = spark.read.parquet(os.path.join(first_dir, "amount_rejects")).collect()
    assert [tuple(r) for r in rejects] == [("bad", "vouchers", 5, "amount", "1.2.3")]
    marks = read_result(spark, first_dir, "sync_watermarks")
    moved = {(r["client_id"], r["entity_type"]): r["last_synced_id"] for r in marks.collect()}
    assert moved[("good", "voucher")] == 4
    assert moved[("bad", "voucher")] == 0

    second_dir = str(tmp_path / "run2")
    again = {r["client_id"]: r for r in refresh_portfolio(spark, books, out_dir=second_dir, now=NOW, run_id="r2",
                                                            state_dir=first_dir).collect()}
    assert again["good"]["status"] == "skipped"
    assert again["bad"]["status"] == "failed"
    for table in ("metric_snapshots", "alerts", "insights", "loan_recommendations"):
        before = read_result(spark, first_dir, table)
        after = read_result(spark, second_dir, table)
        assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0, table


def test_forced_replay_of_same_run_adds_nothing(spark, books, tmp_path):
    first_dir, second_dir = str(tmp_path / "a"), str(tmp_path / "b")
    refresh_portfolio(spark, books, out_dir=first_dir, now=NOW, run_id="same").collect()
    refresh_portfolio(spark, books, out_dir=second_dir, now=NOW, run_id="same", force=True,
                      state_dir=first_dir).collect()
    for table in ("metric_snapshots", "alerts", "loan_recommendations"):
        a = read_result(spark, first_dir, table)
        b = read_result(spark, second_dir, table)
        assert a.count() == b.count(), table


def test_streaming_refreshes_touched_clients_and_restarts_cleanly(spark, books, tmp_path):
    landing = str(tmp_path / "landing")
    schema = SOURCE_SCHEMAS["vouchers"]
    spark.createDataFrame([_voucher(8, "t-good", "Sales", "2026-12-20", "Gamma", "7000")], schema) \
        .write.parquet(os.path.join(landing, "vouchers", "part1"))
    out = str(tmp_path / "stream")
    runs = refresh_on_arrival(spark, books, out_dir=out, landing=landing, now=NOW)
    latest = {r["client_id"]: r for r in runs.where(F.col("run_id") == "arrival-0").collect()}
    assert latest["good"]["status"] == "success"
    assert latest["bad"]["status"] == "skipped"
    assert latest["unknown"]["status"] == "failed"
    again = refresh_on_arrival(spark, books, out_dir=out, landing=landing, now=NOW)
    assert again.count() == runs.count()
    commits = spark.read.parquet(os.path.join(out, "commits"))
    assert commits.count() == 1


def test_rows_that_land_later_are_in_the_next_batch(spark, books, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "stream")

    def land(i, amount):
        row = _voucher(i, "t-good", "Sales", "2026-12-20", "Gamma", amount)
        spark.createDataFrame([row], SOURCE_SCHEMAS["vouchers"]).write.parquet(os.path.join(landing, "vouchers", f"part{i}"))

    def sales():
        state = max(spark.read.parquet(os.path.join(out, "commits")).collect())["state_dir"]
        marks = read_result(spark, state, "sync_watermarks").where("client_id = 'good' AND entity_type = 'voucher'")
        value = (read_result(spark, state, "metric_snapshots").where("metric_code = 'revenue.monthly_trend'")
                 .select("value_numeric").first()[0])
        return value, marks.first()["last_synced_id"]

    land(8, "7000")
    refresh_on_arrival(spark, books, out_dir=out, landing=landing, now=NOW)
    assert sales() == (15_700_000.0, 8)
    land(9, "700")
    refresh_on_arrival(spark, books, out_dir=out, landing=landing, now=NOW,
                       processing_time="1 second", timeout_s=60)
    assert sales() == (15_770_000.0, 9)
    assert not spark.streams.active


def test_a_file_added_to_a_partitioned_table_counts_at_once(spark, books, tmp_path):
    folder = str(tmp_path / "books")
    shutil.copytree(books, folder, ignore=shutil.ignore_patterns("vouchers.parquet"))
    table = os.path.join(folder, "vouchers.parquet")
    (spark.read.parquet(os.path.join(books, "vouchers.parquet")).withColumn("batch", F.col("id") % 2)
     .write.partitionBy("batch").parquet(table))

    def sales():
        return {r["client_id"]: r["sales_paise"] for r in analytics.receivables_dso(spark, folder).collect()}["good"]

    assert sales() == 15_000_000
    row = _voucher(20, "t-good", "Sales", "2026-12-20", "Gamma", "900")
    spark.createDataFrame([row], SOURCE_SCHEMAS["vouchers"]).write.mode("append").parquet(os.path.join(table, "batch=1"))
    assert sales() == 15_090_000


def test_a_new_ledger_alone_refreshes_its_client(spark, books, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "stream")
    refresh_on_arrival(spark, books, out_dir=out, now=NOW)
    ledger = (9, "t-good", "co", "l9", "Loan", "Current Liabilities", None, "0", "-13000", T0)
    spark.createDataFrame([ledger], SOURCE_SCHEMAS["ledgers"]).write.parquet(os.path.join(landing, "ledgers", "new"))
    runs = refresh_on_arrival(spark, books, out_dir=str(tmp_path / "next"), landing=landing, now=NOW).collect()
    assert {r["client_id"]: r["status"] for r in runs} == {"good": "success", "bad": "skipped", "unknown": "failed"}

    def ratio(folder):
        state = max(spark.read.parquet(os.path.join(folder, "commits")).collect())["state_dir"]
        rows = read_result(spark, state, "metric_snapshots").where("metric_code = 'working_capital.current_ratio'")
        return [r["value_numeric"] for r in rows.collect()]

    assert ratio(out) == [None] and ratio(str(tmp_path / "next")) == [5.0]


def _files(folder, table):
    return {os.path.join(base, f) for base, _, files in os.walk(os.path.join(folder, table)) for f in files if f.endswith(".parquet")}


def test_a_refresh_reads_new_vouchers_and_replaces_only_its_clients(spark, books, tmp_path):
    folder, first, second = str(tmp_path / "books"), str(tmp_path / "1"), str(tmp_path / "2")
    shutil.copytree(books, folder)
    refresh_portfolio(spark, folder, out_dir=first, now=NOW, run_id="r1").collect()
    before = read_result(spark, first, "metric_snapshots").collect()
    table = os.path.join(folder, "vouchers.parquet")
    rows = [_voucher(21, "t-good", "Sales", "2026-12-20", "Beta", "900"), _voucher(22, "t-good", "Sales", "2026-12-05", "Beta", "1")]
    # An old voucher that was changed in place isn't read again: only vouchers with a new id are.
    old = spark.read.parquet(table).where("id <> 1").collect()
    changed = spark.createDataFrame([*old, _voucher(1, "t-good", "Sales", "2026-11-02", "Acme", "7"), *rows], SOURCE_SCHEMAS["vouchers"])
    folder = str(tmp_path / "later")
    shutil.copytree(books, folder, ignore=shutil.ignore_patterns("vouchers.parquet"))
    changed.write.parquet(os.path.join(folder, "vouchers.parquet"))
    refresh_portfolio(spark, folder, out_dir=second, now=NOW, run_id="r2", state_dir=first, clients=["good"]).collect()

    def sales(version):
        rows = read_result(spark, version, "daily_totals").where("client_id = 'good' AND voucher_type = 'Sales'")
        return {(r["party"], r["date"]): int(r["total_paise"]) for r in rows.collect()}

    assert sales(second) == {("Acme", "2026-11-02"): 10_000_000, ("Beta", "2026-12-05"): 5_000_100, ("Beta", "2026-12-20"): 90_000}
    assert len({os.path.dirname(f) for f in _files(second, "daily_totals")}) == 1
    assert read_result(spark, first, "metric_snapshots").collect() == before
    third = str(tmp_path / "3")
    refresh_portfolio(spark, folder, out_dir=third, now=NOW, run_id="r3", state_dir=second, clients=["good"], force=True).collect()
    assert sales(third)[("Acme", "2026-11-02")] == 700


def test_a_version_without_manifest_does_not_count(spark, books, tmp_path):
    first = str(tmp_path / "1")
    refresh_portfolio(spark, books, out_dir=first, now=NOW, run_id="r1").collect()
    died = str(tmp_path / "2")
    shutil.copytree(first, died, ignore=shutil.ignore_patterns("manifest"))
    assert read_result(spark, died, "metric_snapshots").count() == 0
    assert read_result(spark, first, "metric_snapshots").count() == 15


def test_overflowing_sums_fail_no_client(spark, tmp_path):
    folder = _books(spark, str(tmp_path / "books"))
    huge = "90000000000000000"  # paise near the largest long
    rows = [_voucher(30 + i, "t-bad", "Sales", date, "Huge", huge) for i, date in enumerate(["2026-12-01", "2026-12-01", "2026-11-01"])]
    spark.createDataFrame(rows, SOURCE_SCHEMAS["vouchers"]).write.mode("append").parquet(os.path.join(folder, "vouchers.parquet"))
    ledgers = [(40 + i, "t-unknown", "co", f"h{i}", "Cash", "Cash-in-Hand", None, "0", huge, T0) for i in range(3)]
    spark.createDataFrame(ledgers, SOURCE_SCHEMAS["ledgers"]).write.mode("append").parquet(os.path.join(folder, "ledgers.parquet"))
    audit = {r["client_id"]: r["status"] for r in refresh_portfolio(spark, folder, out_dir=str(tmp_path / "run"), now=NOW).collect()}
    assert audit == {"good": "success", "unknown": "failed", "bad": "failed"}  # bad for its unreadable text
    spark.createDataFrame([_voucher(50 + i, "t-good", "Sales", "2026-12-01", "Huge", huge) for i in range(3)]
                          + [_voucher(60 + i, "t-good", "Sales", "2026-12-02", "Even", sign + huge) for i, sign in enumerate(["", "", "-", "-"])],
                          SOURCE_SCHEMAS["vouchers"]).write.mode("append").parquet(os.path.join(folder, "vouchers.parquet"))
    dso = {r["client_id"]: (r["sales_paise"], r["value"]) for r in analytics.receivables_dso(spark, folder).collect()}
    assert dso == {"good": (None, None)}
    totals = {r["party"]: r["total_paise"] for r in book_jobs.sales_by_party(spark, folder).where("client_id = 'good'").collect()}
    assert totals == {"Acme": 10_000_000, "Beta": 5_000_000, "Huge": None, "Even": 0}
    assert analytics.compute_metrics(spark, folder).where("client_id = 'good'").count() == 15


def test_clients_without_new_rows_are_skipped_whatever_their_books_hold(spark, books, tmp_path):
    folder = str(tmp_path / "books")
    shutil.copytree(books, folder, ignore=shutil.ignore_patterns("sync_watermarks.parquet"))
    marks = [("bad", "voucher", 6, T0), ("bad", "ledger", 3, T0)]
    spark.createDataFrame(marks, SOURCE_SCHEMAS["sync_watermarks"]).write.parquet(os.path.join(folder, "sync_watermarks.parquet"))

    def outcome(client, **args):
        rows = {r["client_id"]: r for r in reports.run_audit(spark, folder, now=NOW, **args).collect()}
        return tuple(rows[client])[2:7] + (rows[client]["error_message"] is None,)

    assert outcome("bad") == ("skipped", 1, 0, 0, 0, True)
    assert outcome("bad", force=True) == ("failed", 3, 0, 0, 0, False)
    assert outcome("unknown", force=True) == ("failed", 0, 0, 0, 0, False)
    assert outcome("good")[:4] == ("success", 7, 4, 15)


def test_promised_tables_are_written(spark, books):
    marks = book_jobs.advance_watermarks(spark, books, now=NOW)
    snapshots = analytics.store_metric_snapshots(spark, books, now=NOW)
    assert marks.inputFiles() and marks.count() == 12
    assert snapshots.inputFiles() and snapshots.count() == 15


def test_recent_runs_read_the_stored_history(spark, books, tmp_path):
    runs = [(f"r{i:02d}", "good", T0 + dt.timedelta(days=i // 2), None, "success", 7, None, 1, 1, 0) for i in range(25)]
    spark.createDataFrame(runs + [("x", "bad", T0, None, "running", None, None, None, None, None)],
                          PIPELINE_RUNS).write.parquet(str(tmp_path / "pipeline_runs.parquet"))
    found = reports.recent_runs(spark, str(tmp_path)).collect()
    assert sorted(r["run_id"] for r in found if r["client_id"] == "good") == [f"r{i:02d}" for i in range(5, 25)]
    assert [r["run_id"] for r in found if r["client_id"] == "bad"] == ["x"]
