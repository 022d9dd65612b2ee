"""Jobs that look ahead or search the books for mistakes: expected cash and collections, customers that
several clients depend on, double payments and incomplete books.

Every job takes a session and a book folder and returns a DataFrame over all clients.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import books as B
from ledgerflow.operators import payments, receivables
from ledgerflow.operators.party_names import match_parties
from ledgerflow.plans.context import portfolio
from ledgerflow.plans.portfolio import Portfolio
from ledgerflow.sources.tables import new_location, write_new


def cash_projection(spark: SparkSession, root: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Each client's cash over the next 30 days, with a warning where it will not cover the payments.

    The balance of every client and day is written to ``out_dir``, a new location, by default under
    the session's work folder.
    """
    p = portfolio(spark, root, as_of=as_of)
    cash = p.wide.where(~F.col("failed")).select("client_id", F.col("cash").alias("opening_paise"))
    balances = payments.projected_balances(cash, payments.expected_flows(p.daily, p.params), p.params)
    return payments.cash_projection(write_new(balances, out_dir or new_location(spark, "projected-balances")))


def double_payments(spark: SparkSession, root: str, max_days: int = 7, max_diff_pct: float = 1) -> DataFrame:
    """Supplier bills that were probably paid twice, whatever the spelling of the supplier's name."""
    p = portfolio(spark, root)
    return payments.double_payments(p.voucher_rows, match_parties(p.daily), max_days, max_diff_pct)


def reconcile_parties(spark: SparkSession, root: str) -> DataFrame:
    """Trading partners whose ledger balance doesn't follow from their vouchers, and those where it does."""
    p = portfolio(spark, root)
    return payments.reconcile_parties(p.voucher_rows, p.ledger_rows, lambda rows: B.classify_ledgers(
        B.with_category_maps(rows, p.resolved, p.client_rows), keep=("tenant_id",)))


def _healthy_vouchers(p: Portfolio) -> DataFrame:
    return p.mart_vouchers.join(p.wide.where(~F.col("failed")).select("client_id"), "client_id", "left_semi")


def expected_collections(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """When each unpaid invoice will probably be paid, from how long its customer usually takes."""
    p = portfolio(spark, root, as_of=as_of)
    # Stored, since invoices, receipts and habits are each found from these rows, whose money text would be parsed every time.
    mart = p.work.store(_healthy_vouchers(p).where(F.col("voucher_type").isin("Sales", "Receipt")).select(
        "client_id", "id", "voucher_type", "party", "voucher_date", "amount_paise"))
    return receivables.expected_collections(receivables.open_receivables(mart, p.params),
                                            receivables.payment_habits(mart, p.params), p.params)


def shared_customer_risk(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """How far each client depends on customers who leave it or others unpaid, directly or through chains of trade."""
    p = portfolio(spark, root, as_of=as_of)
    return receivables.shared_customer_risk(receivables.open_receivables(_healthy_vouchers(p), p.params),
                                            p.purchases_by_party, lambda df: write_new(df, new_location(spark, "shared-risk")))
