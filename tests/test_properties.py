"""A client's results depend only on its own books, not on other clients or partitioning."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import spark_rows
from ledgerflow.params import RunParams
from ledgerflow.plans.portfolio import Portfolio
from ledgerflow.sources.tables import Books

COLUMNS = ["client_id", "metric_code", "value_numeric", "value_json", "unit"]


def _metrics(spark, books, clients=None):
    if clients is not None:
        keep = spark.createDataFrame([(c,) for c in clients], "client_id string")
        books = books.with_tables(
            client_profiles=books.client_profiles.join(keep, "client_id", "left_semi"),
            sync_records=books.sync_records.join(keep, "client_id", "left_semi"))
    return Portfolio(books, RunParams()).compute_metrics


def test_alone_equals_together(spark, data_dir):
    books = Books(spark, os.path.join(data_dir, "sf0.001"))
    together = _metrics(spark, books)
    chosen = [r[0] for r in together.select("client_id").distinct().orderBy("client_id").limit(3).collect()]
    alone = _metrics(spark, books, chosen)
    subset = together.where(F.col("client_id").isin(chosen))
    assert spark_rows(alone, COLUMNS) == spark_rows(subset, COLUMNS)


def test_partition_count_does_not_change_results(spark, data_dir):
    books = Books(spark, os.path.join(data_dir, "sf0.001"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(_metrics(spark, books), COLUMNS)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_rows(_metrics(spark, Books(spark, os.path.join(data_dir, "sf0.001"))), COLUMNS)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_session_time_zone_does_not_change_results(spark, data_dir):
    from ledgerflow.plans import analytics, books as jobs
    folder = os.path.join(data_dir, "sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append((spark_rows(jobs.advance_watermarks(spark, folder)),
                            spark_rows(analytics.apply_cooldown(spark, folder)),
                            spark_rows(analytics.receivables_aging(spark, folder))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
