"""Jobs over the source books: tenancy, change detection, settings, normalisation and marts.

Every job takes a session and a book folder (plus run parameters where the result depends
on the clock) and returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import books as B
from ledgerflow.operators import settings as S
from ledgerflow.operators import group_tree, party_names
from ledgerflow.plans.context import portfolio
from ledgerflow.sources import changes
from ledgerflow.sources.tables import new_location, write_new


def client_tenants(spark: SparkSession, root: str) -> DataFrame:
    """Every client with the tenants whose books it owns (itself when it names none)."""
    return portfolio(spark, root).tenants


def client_books(spark: SparkSession, root: str, table: str = "vouchers") -> DataFrame:
    """Rows of a source table with their owning client; shared tenants give rows to each owner."""
    p = portfolio(spark, root)
    rows = p.attached(table).drop("known")
    if table == "vouchers":
        return rows.select("client_id", "id", "tenant_id", "voucher_guid", "voucher_type", "date", "party",
                           "amount", "received_at")
    return rows


def new_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per profile client and entity type: rows above the stored watermark and the largest such id."""
    p = portfolio(spark, root)
    return changes.new_rows(p.books, p.tenants, p.bridge_rows)


def changed_clients(spark: SparkSession, root: str) -> DataFrame:
    """Profile clients with any new source row, with the number of new rows."""
    return changes.changed_clients(new_rows(spark, root))


def advance_watermarks(spark: SparkSession, root: str, now=None, out_dir: str | None = None) -> DataFrame:
    """The whole next watermark table after a refresh at ``now``.

    The table is written to ``out_dir`` (a new location; an existing one is an error), by
    default a new folder under the session's work folder, and read back. Within a refresh, ``refresh_portfolio`` writes it after every
    result table, so a failed run leaves the previous watermarks in force.
    """
    p = portfolio(spark, root, now=now)
    counts = changes.new_rows(p.books, p.tenants, p.bridge_rows)
    marks = changes.advance_watermarks(p.books.sync_watermarks, counts, p.params)
    return write_new(marks, out_dir or new_location(spark, "watermarks"))


def client_settings(spark: SparkSession, root: str) -> DataFrame:
    """Vertical, known flag and resolved metric and detector lists of every profile."""
    return portfolio(spark, root).settings


def enabled_codes(spark: SparkSession, root: str) -> DataFrame:
    """Metric and detector codes each known client actually runs."""
    return S.enabled_codes(portfolio(spark, root).resolved)


def detector_params(spark: SparkSession, root: str) -> DataFrame:
    """Effective thresholds and cooldown of every enabled detector per client."""
    return S.detector_params(portfolio(spark, root).resolved)


def client_products(spark: SparkSession, root: str) -> DataFrame:
    """Loan products of every known client with their ordered rules."""
    return S.client_products(portfolio(spark, root).resolved)


def category_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Per known client, lower-cased account group name to standard ledger category."""
    return S.category_lookup(portfolio(spark, root).resolved)


def normalize_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Voucher amounts of every attached row in paise, with unreadable text flagged."""
    return B.normalize_amounts(portfolio(spark, root).voucher_rows)


def amount_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine list of unreadable money text in vouchers and ledgers."""
    p = portfolio(spark, root)
    return B.amount_rejects(p.voucher_rows, p.ledger_rows)


def classify_ledgers(spark: SparkSession, root: str) -> DataFrame:
    """Ledgers of known clients with standard category, flags and paise balances."""
    return portfolio(spark, root).classified.select(*B.CLASSIFIED_COLUMNS)


def mart_vouchers(spark: SparkSession, root: str) -> DataFrame:
    """Clean voucher rows of known clients with paise amounts and parsed dates."""
    return portfolio(spark, root).mart_vouchers


def mart_ledgers(spark: SparkSession, root: str) -> DataFrame:
    """Classified ledger balances with nulls made zero."""
    return portfolio(spark, root).mart_ledgers


def party_activity(spark: SparkSession, root: str) -> DataFrame:
    """Trading partners by stripped name with voucher types and first and last dates."""
    return portfolio(spark, root).party_activity


def party_roles(spark: SparkSession, root: str) -> DataFrame:
    """Customer, supplier, both or unknown for every trading partner."""
    return portfolio(spark, root).party_roles


def mart_parties(spark: SparkSession, root: str) -> DataFrame:
    """Party dimension with a stable id and dates as text."""
    return B.mart_parties(portfolio(spark, root).party_roles)


def sales_by_party(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime sales per client and customer name."""
    return portfolio(spark, root).sales_by_party


def purchases_by_party(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime purchases per client and supplier name."""
    return portfolio(spark, root).purchases_by_party


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals and counts per client and voucher type."""
    return portfolio(spark, root).monthly_summary


def match_parties(spark: SparkSession, root: str) -> DataFrame:
    """Trading partner names grouped where they spell the same partner, per client."""
    return party_names.match_parties(portfolio(spark, root).daily)


def classify_by_group_tree(spark: SparkSession, root: str) -> DataFrame:
    """Ledgers with the category of the nearest known group above them in the tenant's own tree."""
    p = portfolio(spark, root)
    return group_tree.classify_by_group_tree(*(
        B.with_category_maps(p.attached(table), p.resolved, p.client_rows) for table in ("ledgers", "account_groups")))
