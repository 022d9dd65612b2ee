"""Report jobs over stored results, plus the refresh audit and the client scorecard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import audit as A
from ledgerflow.operators import reports as R
from ledgerflow.plans.context import as_date, portfolio
from ledgerflow.schemas import PIPELINE_RUNS
from ledgerflow.sources import changes
from ledgerflow.sources.tables import Books, table_path


def latest_metrics(spark: SparkSession, root: str, recent: int = 50) -> DataFrame:
    """Newest value of each metric among every client's recent snapshots, with its vertical."""
    books = Books(spark, root)
    return R.latest_metrics(books.metric_snapshots, books.client_profiles, recent)


def metric_history(spark: SparkSession, root: str, code: str = "receivables.dso", to_date=None,
                   from_date=None) -> DataFrame:
    """Snapshots of one metric over a closed date range (default the year up to the reporting day)."""
    end = as_date(to_date) or portfolio(spark, root).params.as_of
    start = as_date(from_date) or end - dt.timedelta(days=365)
    return R.metric_history(Books(spark, root).metric_snapshots, code, start, end)


def list_alerts(spark: SparkSession, root: str, status: str | None = "open", detector: str | None = None) -> DataFrame:
    """Each client's newest 100 alerts by status ('all' for any) and detector."""
    return R.list_alerts(Books(spark, root).alerts, status, detector)


def list_insights(spark: SparkSession, root: str, category: str | None = None,
                  severity: str | None = None) -> DataFrame:
    """Each client's newest 50 insights, optionally by category and severity."""
    return R.list_insights(Books(spark, root).insights, category, severity)


def active_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Every active loan offer."""
    return R.active_recommendations(Books(spark, root).loan_recommendations)


def recommendation_evidence(spark: SparkSession, root: str, keys=None) -> DataFrame:
    """Evidence and eligibility items of the requested offers (default: every stored offer).

    ``keys`` is a DataFrame with ``client_id`` and ``reco_id`` or a list of such pairs.
    """
    recos = Books(spark, root).loan_recommendations
    if keys is None:
        wanted = recos.select("client_id", "reco_id")
    elif isinstance(keys, DataFrame):
        wanted = keys
    else:
        wanted = spark.createDataFrame([tuple(k) for k in keys], "client_id string, reco_id string")
    return R.recommendation_evidence(recos, wanted)


def run_audit(spark: SparkSession, root: str, as_of=None, now=None, run_id=None, force: bool = False) -> DataFrame:
    """One audit row per profile client for a refresh: outcome, stage reached and counts."""
    p = portfolio(spark, root, as_of=as_of, now=now, run_id=run_id, force=force)
    counts = changes.new_rows(p.books, p.tenants, p.bridge_rows)
    audit = A.run_audit(p.resolved, p.outcomes, counts, p.params)
    return audit.select(*A.RUN_COLUMNS)


def recent_runs(spark: SparkSession, root: str, runs: DataFrame | None = None) -> DataFrame:
    """Each client's 20 newest runs among ``runs`` (default: the stored run history of the books).

    Running, failed and skipped runs count; of runs that started together the larger run id is first.
    """
    if runs is None:
        runs = spark.read.schema(PIPELINE_RUNS).parquet(table_path(root, "pipeline_runs"))
    return R.recent_runs(runs)


def client_scorecard(spark: SparkSession, root: str, as_of=None, now=None, run_id=None) -> DataFrame:
    """One row per healthy client: key metrics, alert count and the largest loan offer."""
    p = portfolio(spark, root, as_of=as_of, now=now, run_id=run_id)
    return A.client_scorecard(p.offers)
