"""One refresh of every client's results, as a graph of lazy DataFrames.

``Portfolio`` wires the operators together once per book folder and run parameters.
Each property is a lazy DataFrame; a consumer that needs several of them gets one plan in
which Catalyst reuses the shared exchanges, so the books are scanned once per query.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import books as B
from ledgerflow.operators import detectors as D
from ledgerflow.operators import loans as L
from ledgerflow.operators import metrics as M
from ledgerflow.operators import settings as S
from ledgerflow.params import RunParams
from ledgerflow.session import ensure_checkpoint_dir
from ledgerflow.sources.tables import Books, WorkTables
from ledgerflow.sources.tenancy import attach_clients, client_tenants


class Portfolio:
    def __init__(self, books: Books, params: RunParams | None = None):
        self.books = books
        self.params = params or RunParams()
        self.work = WorkTables(books.spark, "portfolio")

    @classmethod
    def load(cls, spark: SparkSession, root: str, params: RunParams | None = None) -> "Portfolio":
        return cls(Books(spark, root), params)

    def release(self) -> None:
        """Remove the daily totals that this portfolio stored, once none of its results is read any more."""
        self.work.drop()

    @property
    def spark(self) -> SparkSession:
        return self.books.spark

    def only(self, clients: DataFrame) -> "Portfolio":
        """The same portfolio limited to ``clients``: other clients' books are not summed."""
        return Portfolio(self.books.of_clients(clients), self.params)

    # settings
    @cached_property
    def resolved(self) -> DataFrame:
        """Resolved settings of every profile, checkpointed: one row per client, read by every
        later stage, so cutting its lineage keeps each plan small."""
        ensure_checkpoint_dir(self.spark)
        return S.resolve_settings(self.books.client_profiles).checkpoint()

    @cached_property
    def settings(self) -> DataFrame:
        return S.client_settings(self.books.client_profiles)

    @cached_property
    def tenants(self) -> DataFrame:
        return client_tenants(self.books.client_profiles, self.books.sync_records)

    @cached_property
    def bridge(self) -> DataFrame:
        """Client, tenant and known flag; checkpointed, since every book table is joined to it."""
        return B.client_bridge(self.tenants, self.resolved).checkpoint()

    @cached_property
    def client_rows(self) -> int:
        """Measured number of profile clients."""
        return self.resolved.count()

    @cached_property
    def bridge_rows(self) -> int:
        """Measured size of the bridge, which decides whether it is broadcast."""
        return self.bridge.count()

    # attached books
    def attached(self, table: str) -> DataFrame:
        return attach_clients(self.books.table(table), self.bridge, self.bridge_rows)

    @cached_property
    def voucher_rows(self) -> DataFrame:
        return self.attached("vouchers")

    @cached_property
    def ledger_rows(self) -> DataFrame:
        return self.attached("ledgers")

    @cached_property
    def parsed_vouchers(self) -> DataFrame:
        return B.parsed_vouchers(self.voucher_rows)

    @cached_property
    def classified(self) -> DataFrame:
        return B.classify_ledgers(B.with_category_maps(self.ledger_rows, self.resolved, self.client_rows))

    @cached_property
    def mart_vouchers(self) -> DataFrame:
        return B.mart_vouchers(self.parsed_vouchers)

    @cached_property
    def mart_ledgers(self) -> DataFrame:
        return B.mart_ledgers(self.classified)

    @cached_property
    def daily(self) -> DataFrame:
        """The one pass over the voucher rows that every voucher aggregate starts from.

        Stored as Parquet in the session's work folder: period terms, aging, party and month
        totals and party activity each read their own columns of it, instead of scanning and
        parsing the vouchers again.
        """
        return self.work.store(B.daily_party_totals(self.voucher_rows))

    @cached_property
    def party_activity(self) -> DataFrame:
        return B.party_activity(self.daily)

    @cached_property
    def party_roles(self) -> DataFrame:
        return B.party_roles(self.party_activity)

    @cached_property
    def sales_by_party(self) -> DataFrame:
        return B.sales_by_party(self.daily)

    @cached_property
    def purchases_by_party(self) -> DataFrame:
        return B.purchases_by_party(self.daily)

    @cached_property
    def monthly_summary(self) -> DataFrame:
        return B.monthly_summary(self.daily)

    # metrics
    @cached_property
    def known_clients(self) -> DataFrame:
        return self.resolved.where(F.col("known")).select(
            "client_id", "vertical", "metrics_enabled", "detectors_enabled")

    @cached_property
    def wide(self) -> DataFrame:
        """Known clients with every per-client term; failed clients are flagged, not dropped."""
        return M.wide_inputs(
            self.known_clients,
            M.voucher_terms(self.daily, self.params),
            M.ledger_terms(self.classified),
            M.concentration_terms(self.sales_by_party, "rc"),
            M.concentration_terms(self.purchases_by_party, "pc"),
            M.sales_month_terms(self.monthly_summary),
        )

    @cached_property
    def metrics(self) -> DataFrame:
        """The wide row with one struct column per metric."""
        return M.with_metrics(self.wide, self.params)

    @cached_property
    def healthy_metrics(self) -> DataFrame:
        """Wide metric rows of clients that are not failed."""
        return self.metrics.where(~F.col("failed"))

    def metric(self, code: str) -> DataFrame:
        return M.metric_table(self.healthy_metrics, code)

    @cached_property
    def compute_metrics(self) -> DataFrame:
        return M.compute_metrics(self.healthy_metrics, self.params)

    # alerts and loans
    @cached_property
    def alerted(self) -> DataFrame:
        """Healthy metric rows with this run's alerts after cooldown and their count."""
        return D.with_alerts(self.healthy_metrics, self.books.alerts, self.params)

    @cached_property
    def offers(self) -> DataFrame:
        """Alerted rows with every loan product evaluated, scored and sized."""
        return L.with_offers(self.alerted, self.params)

    @cached_property
    def outcomes(self) -> DataFrame:
        """Metric rows of all known clients, failed ones too, with this run's alerts."""
        return D.with_alerts(self.metrics, self.books.alerts, self.params)
