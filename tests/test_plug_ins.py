"""Metrics and detectors supplied by the caller run beside the built-in ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.operators import detectors as D
from ledgerflow.operators import metrics as M
from ledgerflow.plans.context import portfolio
from test_seed_books import AS_OF, NOW, seed


def _gross_sales(wide, params):
    return wide.select("client_id", F.lit("revenue.gross_sales").alias("metric_code"),
                       F.col("sales").cast("double").alias("value_numeric"),
                       F.to_json(F.struct(F.col("sales").alias("sales_paise"))).alias("value_json"),
                       F.lit("inr_paise").alias("unit"))


def _no_receipts(wide):
    return F.when(F.col("inflows") < F.col("sales"), F.struct(
        F.lit("collections_lag").alias("detector_code"), F.lit("warning").alias("severity"),
        F.lit("Collections lag sales").alias("title"), F.lit("Receipts are below sales.").alias("description"),
        F.array().alias("evidence"), F.lit("Chase open invoices.").alias("suggested_action"),
        F.lit(3).alias("cooldown_days")))


def test_extra_metric_and_detector(spark, seed):
    p = portfolio(spark, seed, as_of=AS_OF, now=NOW)
    long = M.compute_metrics(p.healthy_metrics, p.params, extra=[_gross_sales])
    extra = long.where(F.col("metric_code") == "revenue.gross_sales").collect()
    assert len(extra) == 1 and extra[0]["value_numeric"] == 215_000_000.0
    assert extra[0]["period_end"] == dt.date(2025, 6, 30)
    alerted = D.with_alerts(p.healthy_metrics, p.books.alerts, p.params, extra=[_no_receipts])
    codes = {r["detector_code"] for r in D.detect_alerts(alerted).collect()}
    assert codes == {"aging_deterioration", "concentration_risk", "collections_lag"}


def test_extra_detector_keeps_its_own_cooldown(spark, seed):
    p = portfolio(spark, seed, as_of=AS_OF, now=NOW)
    alerted_at = p.params.now_utc - dt.timedelta(days=20)
    stored = spark.createDataFrame(
        [(f"a-{r['client_id']}", r["client_id"], "collections_lag", "earlier-run", alerted_at)
         for r in p.healthy_metrics.select("client_id").collect()],
        "alert_id string, client_id string, detector_code string, pipeline_run_id string, created_at timestamp")

    def lag(days):
        return lambda wide: _no_receipts(wide).withField("cooldown_days", F.lit(days))

    for days, silent in ((30, True), (19, False)):
        found = D.detect_alerts(D.with_alerts(p.healthy_metrics, stored, p.params, extra=[lag(days)])).collect()
        assert ("collections_lag" not in {r["detector_code"] for r in found}) == silent
