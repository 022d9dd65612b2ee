"""Jobs that compute the next version of stored dimension and state tables.

``merge_ledgers`` and ``merge_parties`` replay two refreshes from one book folder: the
earlier refresh saw only rows received before ``cutoff``, the later one sees them all.
The request jobs apply the users' request log (status changes, read receipts, profile
edits) to the stored tables and return the rejected requests alongside on request.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import books as B
from ledgerflow.operators import merges as W
from ledgerflow.plans.context import as_time, portfolio
from ledgerflow.sources.tables import Books

# Default time of the earlier refresh replayed by the ledger and party merges.
DEFAULT_CUTOFF = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def _before(p, table: str, cutoff: dt.datetime):
    """The portfolio as an earlier refresh saw it: rows of ``table`` received before ``cutoff``."""
    rows = p.books.table(table).where(F.col("received_at") < F.lit(cutoff))
    earlier = type(p)(p.books.with_tables(**{table: rows}), p.params)
    return earlier


MERGED_LEDGER_OUTPUT = ["client_id", "ledger_id", "name", "standard_category", "is_bank_account", "is_cash_account",
                        "opening_balance_paise", "closing_balance_paise", "updated_at"]


def merge_ledgers(spark: SparkSession, root: str, cutoff=None, now=None) -> DataFrame:
    """Classified ledgers stored at ``cutoff`` upserted with those of a refresh at ``now``."""
    cut = as_time(cutoff) or DEFAULT_CUTOFF
    p = portfolio(spark, root, now=now)
    earlier = _before(p, "ledgers", cut)
    current = earlier.classified.select(*B.CLASSIFIED_COLUMNS).withColumn(
        "updated_at", F.lit(cut))
    incoming = p.classified.select(*B.CLASSIFIED_COLUMNS)
    return W.merge_ledgers(current, incoming, p.params).select(*MERGED_LEDGER_OUTPUT)


def merge_parties(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    """Parties stored at ``cutoff`` upserted with those of a later refresh."""
    cut = as_time(cutoff) or DEFAULT_CUTOFF
    p = portfolio(spark, root)
    earlier = _before(p, "vouchers", cut)
    return W.merge_parties(earlier.party_roles, p.party_roles)


PROFILE_OUTPUT = ["client_id", "vertical", "fiscal_year_start_month", "config_overrides", "created_at", "updated_at"]


def merge_profiles(spark: SparkSession, root: str, rejected: bool = False) -> DataFrame:
    """The next client profiles after valid profile edits; ``rejected`` returns the refused requests."""
    books = Books(spark, root)
    if rejected:
        return W.rejected_profile_requests(books.api_requests)
    return W.merge_profiles(books.client_profiles, books.api_requests).select(*PROFILE_OUTPUT)


ALERT_UPDATE_OUTPUT = ["alert_id", "client_id", "status", "snoozed_until", "resolved_at"]


def apply_alert_updates(spark: SparkSession, root: str, rejected: bool = False) -> DataFrame:
    """The next alerts after users' status changes; ``rejected`` returns the refused requests."""
    books = Books(spark, root)
    if rejected:
        return W.rejected_alert_requests(books.api_requests, books.alerts)
    return W.apply_alert_updates(books.alerts, books.api_requests).select(*ALERT_UPDATE_OUTPUT)


READ_OUTPUT = ["insight_id", "client_id", "is_read", "read_at"]


def apply_read_receipts(spark: SparkSession, root: str, rejected: bool = False) -> DataFrame:
    """The next insights after read receipts; ``rejected`` returns the refused receipts."""
    books = Books(spark, root)
    if rejected:
        return W.rejected_read_receipts(books.api_requests, books.insights)
    return W.apply_read_receipts(books.insights, books.api_requests).select(*READ_OUTPUT)
