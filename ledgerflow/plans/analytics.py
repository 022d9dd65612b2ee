"""Jobs that compute metrics, risk alerts and insights for every client of a book folder.

All fifteen metrics come from one wide row per client (two conditional aggregates plus the
party and month marts); each metric job selects its struct from that row, so asking for
several metrics in one plan scans the books once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import detectors as D
from ledgerflow.operators import insights as I
from ledgerflow.operators import merges as W
from ledgerflow.operators import receivables
from ledgerflow.plans.context import portfolio
from ledgerflow.sources.tables import new_location, write_new

# metrics


def receivables_dso(spark: SparkSession, root: str, as_of=None, clients=None) -> DataFrame:
    """Days sales outstanding over the trailing 180 days."""
    return portfolio(spark, root, as_of=as_of, clients=clients).metric("receivables.dso")


def receivables_aging(spark: SparkSession, root: str, as_of=None, clients=None) -> DataFrame:
    """Gross sales of all history by age bucket as of ``as_of``."""
    return portfolio(spark, root, as_of=as_of, clients=clients).metric("receivables.aging_buckets")


def receivables_concentration(spark: SparkSession, root: str, as_of=None, clients=None) -> DataFrame:
    """Share of lifetime sales held by the largest customers."""
    return portfolio(spark, root, as_of=as_of, clients=clients).metric("receivables.concentration")


def payables_dpo(spark: SparkSession, root: str, as_of=None, clients=None) -> DataFrame:
    """Days payables outstanding over the trailing 180 days."""
    return portfolio(spark, root, as_of=as_of, clients=clients).metric("payables.dpo")


def payables_aging(spark: SparkSession, root: str, as_of=None, clients=None) -> DataFrame:
    """Gross purchases of all history by age bucket as of ``as_of``."""
    return portfolio(spark, root, as_of=as_of, clients=clients).metric("payables.aging_buckets")


def payables_concentration(spark: SparkSession, root: str, as_of=None, clients=None) -> DataFrame:
    """Share of lifetime purchases held by the largest suppliers."""
    return portfolio(spark, root, as_of=as_of, clients=clients).metric("payables.concentration")


def net_operating_cash_flow(spark: SparkSession, root: str, as_of=None, clients=None) -> DataFrame:
    """Receipts minus payments over the trailing 180 days."""
    return portfolio(spark, root, as_of=as_of, clients=clients).metric("cash_flow.net_operating")


def burn_rate_runway(spark: SparkSession, root: str, as_of=None, clients=None) -> DataFrame:
    """Monthly cash burn and days of runway; clients without payments in the period have no row."""
    return portfolio(spark, root, as_of=as_of, clients=clients).metric("cash_flow.burn_rate")


def current_ratio(spark: SparkSession, root: str, as_of=None, clients=None) -> DataFrame:
    """Current assets over current liabilities."""
    return portfolio(spark, root, as_of=as_of, clients=clients).metric("working_capital.current_ratio")


def net_working_capital(spark: SparkSession, root: str, as_of=None, clients=None) -> DataFrame:
    """Current assets minus current liabilities in paise."""
    return portfolio(spark, root, as_of=as_of, clients=clients).metric("working_capital.net_working_capital")


def monthly_revenue_trend(spark: SparkSession, root: str, as_of=None, clients=None) -> DataFrame:
    """Sales per whole calendar month touched by the trailing period."""
    return portfolio(spark, root, as_of=as_of, clients=clients).metric("revenue.monthly_trend")


def mom_revenue_growth(spark: SparkSession, root: str, as_of=None, clients=None) -> DataFrame:
    """Month-over-month sales growth series and its latest value."""
    return portfolio(spark, root, as_of=as_of, clients=clients).metric("revenue.mom_growth")


def cash_conversion_cycle(spark: SparkSession, root: str, as_of=None, clients=None) -> DataFrame:
    """DSO plus DIO minus DPO, with its rounded components."""
    return portfolio(spark, root, as_of=as_of, clients=clients).metric("ccc.cash_conversion_cycle")


def inventory_dio(spark: SparkSession, root: str, as_of=None, clients=None) -> DataFrame:
    """Days inventory outstanding."""
    return portfolio(spark, root, as_of=as_of, clients=clients).metric("inventory.dio")


def stock_turnover(spark: SparkSession, root: str, as_of=None, clients=None) -> DataFrame:
    """Purchases over closing stock, not annualised."""
    return portfolio(spark, root, as_of=as_of, clients=clients).metric("inventory.stock_turnover")


def compute_metrics(spark: SparkSession, root: str, as_of=None, clients=None) -> DataFrame:
    """Every enabled metric of every healthy client in the long snapshot layout."""
    return portfolio(spark, root, as_of=as_of, clients=clients).compute_metrics


SNAPSHOT_OUTPUT = ["id", "client_id", "metric_code", "period_start", "period_end", "value_numeric", "unit",
                   "computed_at", "pipeline_run_id", "version"]


def store_metric_snapshots(spark: SparkSession, root: str, as_of=None, now=None, run_id=None,
                           out_dir: str | None = None) -> DataFrame:
    """The next metric snapshot history after upserting this run's metrics.

    The whole next table (value_json included) is written to ``out_dir``, a new location, by
    default under the session's work folder, and the written table is returned.
    """
    p = portfolio(spark, root, as_of=as_of, now=now, run_id=run_id)
    snapshots = W.merge_snapshots(p.books.metric_snapshots, p.compute_metrics, p.params,
                                  W.largest_id(p.books.metric_snapshots))
    return write_new(snapshots, out_dir or new_location(spark, "metric-snapshots")).select(*SNAPSHOT_OUTPUT)


def metric_report(spark: SparkSession, root: str, as_of=None, clients=None) -> DataFrame:
    """Display-ready text of every computed metric."""
    return I.metric_report(portfolio(spark, root, as_of=as_of, clients=clients).compute_metrics)



def metric_detail_amounts(spark: SparkSession, root: str, as_of=None, clients=None) -> DataFrame:
    """Display text of the money figures among the details of every computed metric."""
    return I.detail_amounts(portfolio(spark, root, as_of=as_of, clients=clients).healthy_metrics)


def open_receivables(spark: SparkSession, root: str, as_of=None, clients=None) -> DataFrame:
    """Invoices still unpaid once receipts have paid each customer's oldest sales, with their age."""
    p = portfolio(spark, root, as_of=as_of, clients=clients)
    healthy = p.wide.where(~F.col("failed")).select("client_id")
    return receivables.open_receivables(p.mart_vouchers.join(healthy, "client_id", "left_semi"), p.params)


# risk detectors


def _detector(code: str, spark: SparkSession, root: str, as_of=None, clients=None) -> DataFrame:
    return D.detector_table(portfolio(spark, root, as_of=as_of, clients=clients).healthy_metrics, code)


def liquidity_shortfall(spark: SparkSession, root: str, as_of=None, clients=None) -> DataFrame:
    """Clients whose cash runway is 30 days or less."""
    return _detector("liquidity_shortfall", spark, root, as_of, clients)


def concentration_risk(spark: SparkSession, root: str, as_of=None, clients=None) -> DataFrame:
    """Clients whose three largest customers hold 60% or more of lifetime sales."""
    return _detector("concentration_risk", spark, root, as_of, clients)


def aging_deterioration(spark: SparkSession, root: str, as_of=None, clients=None) -> DataFrame:
    """Clients with 15% or more of gross sales older than 90 days."""
    return _detector("aging_deterioration", spark, root, as_of, clients)


def payable_cliff(spark: SparkSession, root: str, as_of=None, clients=None) -> DataFrame:
    """Clients whose cash does not cover purchases of the last 30 days."""
    return _detector("payable_cliff", spark, root, as_of, clients)


def sales_decline(spark: SparkSession, root: str, as_of=None, clients=None) -> DataFrame:
    """Clients whose recent month-over-month sales growth averages -10% or less."""
    return _detector("sales_decline", spark, root, as_of, clients)


def ccc_stretch(spark: SparkSession, root: str, as_of=None, clients=None) -> DataFrame:
    """Clients with a cash conversion cycle of 60 days or more, with its main driver."""
    return _detector("ccc_stretch", spark, root, as_of, clients)


def apply_cooldown(spark: SparkSession, root: str, as_of=None, now=None, run_id=None) -> DataFrame:
    """Candidate alerts that survive the per-detector cooldown."""
    return D.apply_cooldown(portfolio(spark, root, as_of=as_of, now=now, run_id=run_id).alerted)


def detect_alerts(spark: SparkSession, root: str, as_of=None, now=None, run_id=None) -> DataFrame:
    """This run's alerts with evidence and the client's alert count."""
    return D.detect_alerts(portfolio(spark, root, as_of=as_of, now=now, run_id=run_id).alerted)


ALERT_OUTPUT = ["alert_id", "client_id", "detector_code", "severity", "status", "created_at", "resolved_at",
                "pipeline_run_id"]


def append_alerts(spark: SparkSession, root: str, as_of=None, now=None, run_id=None) -> DataFrame:
    """The next alerts table: stored alerts plus this run's alerts not stored yet."""
    p = portfolio(spark, root, as_of=as_of, now=now, run_id=run_id)
    return D.append_alerts(p.books.alerts, p.alerted, p.params).select(*ALERT_OUTPUT)


# insights


def grade_metrics(spark: SparkSession, root: str, as_of=None, clients=None) -> DataFrame:
    """Insight severity of each graded metric per client."""
    return I.grade_metrics(portfolio(spark, root, as_of=as_of, clients=clients).healthy_metrics)


def render_insights(spark: SparkSession, root: str, as_of=None, language: str = "en", clients=None) -> DataFrame:
    """Plain-language insight messages for every graded metric."""
    p = portfolio(spark, root, as_of=as_of, clients=clients)
    return I.render_insights(p.healthy_metrics, p.params, language)


INSIGHT_OUTPUT = ["insight_id", "client_id", "metric_code", "category", "severity", "period_end", "created_at",
                  "expires_at", "is_read", "read_at"]


def store_insights(spark: SparkSession, root: str, as_of=None, now=None) -> DataFrame:
    """The next insights table after upserting this run's insights."""
    p = portfolio(spark, root, as_of=as_of, now=now)
    incoming = I.render_insights(p.healthy_metrics, p.params, "en")
    return I.store_insights(p.books.insights, incoming, p.params).select(*INSIGHT_OUTPUT)

