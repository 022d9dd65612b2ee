"""Books laid out by tenant: equal results, fewer files for a few clients; ids of new snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import write_books
from ledgerflow.operators.merges import largest_id, merge_snapshots, with_new_ids
from ledgerflow.params import RunParams
from ledgerflow.plans import analytics, books as book_jobs
from ledgerflow.plans.refresh import read_result, refresh_portfolio
from ledgerflow.schemas import SOURCE_SCHEMAS
from ledgerflow.sources.layout import add_rows, lay_out_books
from ledgerflow.sources.tables import Books

T0 = dt.datetime(2026, 12, 1)
NOW = "2027-01-01T00:00:00Z"
CLIENTS = [f"c{i}" for i in range(12)]


def voucher(i, tenant, amount):
    return (i, tenant, "co", f"g{i}", "Sales", f"N{i}", "2026-12-05", "Acme", None, amount, None, T0, "1")


def small_books(spark, folder):
    """Client ``c<i>`` sold for ``i + 1`` rupees; every second one books under its own id."""
    tenants = [f"t-{c}" if i % 2 else c for i, c in enumerate(CLIENTS)]
    return write_books(
        spark, folder, vouchers=[voucher(i, tenant, str(i + 1)) for i, tenant in enumerate(tenants, 1)],
        client_profiles=[(c, "trading", "m", None, "INR", 4, T0, T0) for c in CLIENTS],
        sync_records=[(f"s{c}", c, "d", t, 1, 1, 1, "success", T0, T0) for c, t in zip(CLIENTS, tenants, strict=True) if t != c])


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_one_client_reads_only_its_files(spark, tmp_path):
    plain, laid_out = small_books(spark, str(tmp_path / "plain")), str(tmp_path / "laid-out")
    lay_out_books(spark, plain, laid_out)
    for job in (book_jobs.client_books, book_jobs.sales_by_party, analytics.compute_metrics):
        assert rows_of(job(spark, laid_out)) == rows_of(job(spark, plain))
    for client in ("c3", "c4"):
        one = spark.createDataFrame([(client,)], "client_id string")
        vouchers = Books(spark, laid_out).of_clients(one).vouchers
        read = vouchers.select(F.input_file_name().alias("file")).distinct().count()
        assert read < len(CLIENTS) / 2 and vouchers.count() < len(CLIENTS) / 2
        assert "PartitionFilters: [isnotnull(tenant_bucket" in vouchers._jdf.queryExecution().toString()
        assert (rows_of(analytics.compute_metrics(spark, laid_out, clients=[client]))
                == rows_of(analytics.compute_metrics(spark, plain, clients=[client])))
    nobody = spark.createDataFrame([], "client_id string")
    assert Books(spark, laid_out).of_clients(nobody).vouchers.count() == 0


def test_refresh_takes_up_rows_added_to_the_layout(spark, tmp_path):
    laid_out = str(tmp_path / "laid-out")
    lay_out_books(spark, small_books(spark, str(tmp_path / "plain")), laid_out)
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    refresh_portfolio(spark, laid_out, out_dir=first, now=NOW, run_id="r1")
    add_rows(spark.createDataFrame([voucher(100, "t-c3", "50")], SOURCE_SCHEMAS["vouchers"]), laid_out, "vouchers")
    audit = refresh_portfolio(spark, laid_out, out_dir=second, now="2027-01-02T00:00:00Z", run_id="r2", state_dir=first)
    assert [r["client_id"] for r in audit.where("status = 'success'").collect()] == ["c3"]
    totals = read_result(spark, second, "daily_totals").groupBy("client_id").agg(F.sum("total_paise").cast("long"))
    assert dict(map(tuple, totals.collect())) == {c: 100 * (i + 2) + 5000 * (c == "c3") for i, c in enumerate(CLIENTS)}
    snapshots = read_result(spark, second, "metric_snapshots")
    before = read_result(spark, first, "metric_snapshots").select("id")
    assert snapshots.select("id").distinct().count() == snapshots.count() > before.count()
    assert before.join(snapshots, "id", "left_anti").isEmpty()


def test_new_snapshots_get_unused_ids_that_a_replay_repeats(spark):
    keys = ["client_id", "metric_code", "period_end", "version"]
    new = spark.range(20_000).select(
        F.concat(F.lit("c"), F.col("id") % 5_000).alias("client_id"), F.concat(F.lit("m"), F.floor(F.col("id") / 5_000)).alias("metric_code"),
        F.lit(dt.date(2027, 1, 1)).alias("period_end"), F.lit(1).alias("version"))
    ids = with_new_ids(new, keys, 70, "new_id")
    found = ids.agg(F.count_distinct("new_id"), F.min("new_id")).first()
    assert found[0] == 20_000 and found[1] > 70
    again = with_new_ids(new.repartition(7, "metric_code"), keys, 70, "new_id")
    assert ids.exceptAll(again).isEmpty()

    stored = spark.createDataFrame(
        [(70, "c1", "m0", dt.date(2026, 1, 1), dt.date(2027, 1, 1), 1.0, None, "days", T0, "r0", 1)], SOURCE_SCHEMAS["metric_snapshots"])
    incoming = new.select("*", F.col("period_end").alias("period_start"), F.lit(2.0).alias("value_numeric"),
                          F.lit(None).cast("string").alias("value_json"), F.lit("days").alias("unit"))
    merged = merge_snapshots(stored, incoming, RunParams(), largest_id(stored))
    assert merged.count() == merged.select("id").distinct().count() == 20_000
    kept = merged.where("id = 70").first()
    assert (kept["client_id"], kept["metric_code"], kept["value_numeric"]) == ("c1", "m0", 2.0)
