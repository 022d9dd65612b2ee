"""Read-side reports over the stored result tables, answered for every client at once.

A per-client "newest N" is a ``row_number`` over a window partitioned by client with the
filter right after it, which Spark plans as a per-partition group limit before the
shuffle; no report sorts a whole table or collects one client's rows into one value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def newest(df: DataFrame, limit: int, *order: Column, rank: str = "rank") -> DataFrame:
    """The ``limit`` first rows of each client in ``order``, with their rank from 1."""
    w = Window.partitionBy("client_id").orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= limit)


def latest_metrics(snapshots: DataFrame, profiles: DataFrame, recent: int = 50) -> DataFrame:
    """Newest value of every metric among each client's ``recent`` newest snapshots, with its vertical."""
    order = (F.col("period_end").desc(), F.col("computed_at").desc(), F.col("id").desc())
    kept = newest(snapshots, recent, *order, rank="_recent")
    per_code = Window.partitionBy("client_id", "metric_code").orderBy(*order)
    best = kept.withColumn("_n", F.row_number().over(per_code)).where(F.col("_n") == 1)
    verticals = profiles.select("client_id", "vertical").dropDuplicates(["client_id"])
    return (best.join(verticals, "client_id", "left")
            .select("client_id", "metric_code", "id", "period_end", "value_numeric", "unit",
                    F.coalesce("vertical", F.lit("trading")).alias("vertical")))


SNAPSHOT_HISTORY_COLUMNS = ["id", "client_id", "metric_code", "period_start", "period_end", "value_numeric",
                            "value_json", "unit", "computed_at", "version"]


def metric_history(snapshots: DataFrame, code: str, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Snapshots of one metric with ``period_end`` in a closed range, newest first per client.

    Both bounds are literals, so the filter reaches the Parquet scan.
    """
    rows = snapshots.where((F.col("metric_code") == code)
                           & F.col("period_end").between(F.lit(from_date), F.lit(to_date)))
    return (rows.select(*SNAPSHOT_HISTORY_COLUMNS)
            .sortWithinPartitions("client_id", F.col("period_end").desc()))


def list_alerts(alerts: DataFrame, status: str | None = "open", detector: str | None = None,
                limit: int = 100) -> DataFrame:
    """Each client's newest alerts by status and detector, with their rank and the client's total."""
    rows = alerts
    if status is not None and status != "all":
        rows = rows.where(F.col("status") == status)
    if detector is not None:
        rows = rows.where(F.col("detector_code") == detector)
    kept = newest(rows, limit, F.col("created_at").desc(), F.col("alert_id").asc())
    total = F.count(F.lit(1)).over(Window.partitionBy("client_id"))
    return kept.select("client_id", "alert_id", "detector_code", "severity", "status", "created_at",
                       F.col("rank").cast("int").alias("rank"), total.cast("long").alias("total"))


def list_insights(insights: DataFrame, category: str | None = None, severity: str | None = None,
                  limit: int = 50) -> DataFrame:
    """Each client's newest insights, expired ones included; a null read flag reads as false."""
    rows = insights
    if category is not None:
        rows = rows.where(F.col("category") == category)
    if severity is not None:
        rows = rows.where(F.col("severity") == severity)
    kept = newest(rows, limit, F.col("created_at").desc(), F.col("insight_id").asc())
    return kept.select("client_id", "insight_id", "metric_code", "category", "severity", "created_at",
                       F.coalesce("is_read", F.lit(False)).alias("is_read"), F.col("rank").cast("int").alias("rank"))


def active_recommendations(recommendations: DataFrame) -> DataFrame:
    """Every active offer, newest first within each partition; nothing expires by date."""
    return (recommendations.where(F.col("status") == "active")
            .select("reco_id", "client_id", "product_type", "recommended_amount_paise", "confidence",
                    "valid_until", "created_at")
            .sortWithinPartitions(F.col("created_at").desc()))


def recommendation_evidence(recommendations: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per evidence and eligibility item of the requested recommendations, any status.

    ``keys`` holds ``client_id`` and ``reco_id``; a semi join keeps the matching offers.
    Items are the array elements as compact JSON text, keys in their stored order.
    """
    wanted = recommendations.join(keys.select("client_id", "reco_id").distinct(), ["client_id", "reco_id"],
                                  "left_semi")

    def exploded(column: str, kind: str) -> DataFrame:
        items = F.from_json(F.col(column), T.ArrayType(T.StringType()))
        return wanted.select("client_id", "reco_id", F.lit(kind).alias("kind"),
                             F.posexplode(items).alias("position", "item")).select(
            "client_id", "reco_id", "kind", F.col("position").cast("int").alias("position"), "item")

    return exploded("evidence_json", "evidence").unionByName(exploded("eligibility_json", "eligibility"))


def recent_runs(runs: DataFrame, limit: int = 20) -> DataFrame:
    """Each client's ``limit`` newest refresh runs by start time."""
    return newest(runs, limit, F.col("started_at").desc(), F.col("run_id").desc())
