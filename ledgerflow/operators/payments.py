"""Payments that were probably made twice, and cash flows that come back at regular intervals."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import strip_ws
from ledgerflow.operators.books import as_paise, parsed_vouchers
from ledgerflow.params import PERIOD_DAYS, RunParams


def latest_uploads(rows: DataFrame, guid: str, keys: list[str], columns: list[str]) -> DataFrame:
    """The row of greatest id among the uploads of one record, with ``keys``, ``id`` and ``columns``."""
    newest = F.max(F.struct("id", *columns)).alias("_newest")
    return rows.groupBy(*keys, "company_guid", guid).agg(newest).select(*keys, "_newest.*")


def double_payments(voucher_rows: DataFrame, groups: DataFrame, max_days: int, max_diff_pct: float) -> DataFrame:
    """Pairs of payments to one supplier with near dates and amounts.

    Days and the logarithms of amounts are cut into ranges as wide as the allowed difference, so two
    payments of a pair lie in the same or neighbouring ranges: each payment looks only there for later
    ones. A busy supplier's payments are thus spread over many keys, not compared with each other.
    """
    latest = latest_uploads(voucher_rows.where("known"), "voucher_guid", ["client_id"], ["voucher_type", "party", "date", "amount"])
    payments = (parsed_vouchers(latest.where(F.col("voucher_type") == "Payment"))
                .where(F.col("voucher_date").isNotNull() & (F.col("amount_paise") > 0))
                .select("client_id", "id", strip_ws(F.col("party")).alias("canonical_name"), "voucher_date", "amount_paise")
                .join(groups.select("client_id", "canonical_name", "group_name"), ["client_id", "canonical_name"]))
    share = Decimal(str(max_diff_pct)) / 100
    width = 1e-9 - (math.log1p(-float(share)) if share < 1 else -100.0)
    days = F.floor(F.unix_date("voucher_date") / (max_days + 1))
    sizes = F.floor(F.log(F.col("amount_paise").cast("double")) / width)
    later = payments.select("client_id", "group_name", F.col("id").alias("second_id"), F.col("voucher_date").alias("_date"),
                            F.col("amount_paise").alias("second_paise"), days.alias("_days"), sizes.alias("_size"))
    first = (payments.withColumn("_days", F.explode(F.array(days, days + 1)))
             .withColumn("_size", F.explode(F.array(sizes - 1, sizes, sizes + 1))))
    apart = F.datediff("_date", "voucher_date")
    larger = F.greatest("amount_paise", "second_paise")
    difference = (larger - F.least("amount_paise", "second_paise")).cast("decimal(19,0)")
    return (first.join(later, ["client_id", "group_name", "_days", "_size"])
            .where(((apart > 0) | ((apart == 0) & (F.col("second_id") > F.col("id")))) & (apart <= max_days)
                   & (difference <= larger.cast("decimal(19,0)") * F.lit(share)))
            .select("client_id", F.col("id").alias("first_id"), "second_id", "group_name",
                    F.col("amount_paise").alias("first_paise"), "second_paise", apart.alias("days_apart")))


FORECAST_DAYS = 30
# A flow recurs from this many dates on, if they lie this many days apart and most gaps are alike.
MIN_DATES, MIN_GAP, GAP_TOLERANCE = 4, 7, 3
WARNING_RATIO, CRITICAL_RATIO, IGNORED_SHORTFALL_PAISE = 0.8, 0.5, 5_000_000


def _recurring_gap(days: Column) -> Column:
    """Usual days between the sorted ``days`` of a flow, or null if it doesn't recur."""
    gaps = F.transform(F.sequence(F.lit(1), F.greatest(F.size(days) - 1, F.lit(1))),
                       lambda i: F.datediff(F.get(days, i), F.get(days, i - 1)))
    median = F.get(F.sort_array(gaps), F.floor(F.size(days) / 2).cast("int") - 1)
    alike = F.size(F.filter(gaps, lambda gap: F.abs(gap - median) <= GAP_TOLERANCE))
    return F.when(F.size(days) >= MIN_DATES, F.when((median >= MIN_GAP) & (alike * 4 >= F.size(gaps) * 3), median))


def expected_flows(daily: DataFrame, params: RunParams) -> DataFrame:
    """Receipts and payments expected on each of the next days: ``client_id``, ``day``, ``receipts``, ``payments``.

    Flows of one type and party that recur are expected every usual gap after their last date, at
    their mean; all others evenly. A recurring flow that stayed away for two gaps has ended.
    """
    name = strip_ws(F.col("party"))
    flows = (daily.where(F.col("voucher_type").isin("Receipt", "Payment") & (F.col("voucher_count") > 0)
                         & F.col("voucher_date").between(params.first_day, params.last_day))
             .groupBy("client_id", "voucher_type", name.alias("party"))
             .agg(F.sum("total_paise").cast("double").alias("total"), F.sort_array(F.collect_set("voucher_date")).alias("days")))
    flows = flows.withColumn("gap", F.when(F.col("party") != "", _recurring_gap(F.col("days"))))
    ahead = F.sequence(F.lit(1), F.lit(FORECAST_DAYS))
    since = F.datediff(params.last_day, F.element_at("days", -1))
    due = F.filter(ahead, lambda day: (day + since) % F.col("gap") == 0)
    recurring = flows.where(since <= 2 * F.col("gap")).select(
        "client_id", "voucher_type", (F.col("total") / F.size("days")).alias("paise"), F.explode(due).alias("ahead"))
    even = flows.where(F.col("gap").isNull()).groupBy("client_id", "voucher_type").agg(
        (F.sum("total") / PERIOD_DAYS).alias("paise")).select("*", F.explode(ahead).alias("ahead"))
    expected = recurring.unionByName(even)

    def total(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("voucher_type") == kind, F.col("paise"))), F.lit(0.0))

    return expected.groupBy("client_id", F.date_add(params.last_day, F.col("ahead")).alias("day")).agg(
        total("Receipt").alias("receipts"), total("Payment").alias("payments"))


def projected_balances(cash: DataFrame, flows: DataFrame, params: RunParams) -> DataFrame:
    """Every client's balance at the end of each of the next days, from ``cash`` (``opening_paise``) and ``flows``."""
    days = F.explode(F.transform(F.sequence(F.lit(1), F.lit(FORECAST_DAYS)), lambda i: F.date_add(params.last_day, i)))
    so_far = Window.partitionBy("client_id").orderBy("day")
    flow = [F.coalesce(c, F.lit(0.0)).alias(c) for c in ("receipts", "payments")]
    return (cash.select("client_id", "opening_paise", days.alias("day")).join(flows, ["client_id", "day"], "left")
            .select("client_id", "day", "opening_paise", *flow)
            .withColumn("balance_paise", F.col("opening_paise") + F.sum(F.col("receipts") - F.col("payments")).over(so_far)))


def cash_projection(balances: DataFrame) -> DataFrame:
    """Expected receipts and payments of each client, how far cash covers them, and when it runs out."""
    funds = F.col("opening_paise") + F.col("receipts_paise")
    payments = F.col("payments_paise")
    ratio = F.when(payments > 0, F.try_divide(funds, payments))
    severity = F.when(payments - funds >= IGNORED_SHORTFALL_PAISE, F.when(ratio < CRITICAL_RATIO, "critical")
                      .when(ratio < WARNING_RATIO, "warning"))
    return (balances.groupBy("client_id", "opening_paise")
            .agg(F.sum("receipts").alias("receipts_paise"), F.sum("payments").alias("payments_paise"),
                 F.min(F.when(F.col("balance_paise") < 0, F.col("day"))).alias("out_of_cash"))
            .select("client_id", "opening_paise", "receipts_paise", "payments_paise", ratio.alias("projected_ratio"),
                    severity.alias("severity"), "out_of_cash"))


# What each voucher type does to the balance of a trading partner.
_MOVES = {"Sales": 1, "Payment": 1, "Debit Note": 1, "Purchase": -1, "Receipt": -1, "Credit Note": -1}


def reconcile_parties(voucher_rows: DataFrame, ledger_rows: DataFrame, classify) -> DataFrame:
    """Every trading partner's ledger balance beside what its vouchers moved.

    ``classify`` gives ledger rows their ``standard_category``. Only the newest upload of a voucher or
    ledger counts. Sums beyond a long are null.
    """
    keys = ["client_id", "tenant_id", "party"]
    name = F.lower(strip_ws(F.col("party")))
    uploads = latest_uploads(voucher_rows.where("known"), "voucher_guid", keys[:2], ["voucher_type", "party", "date", "amount"])
    sign = F.create_map(*(F.lit(x) for pair in _MOVES.items() for x in pair))
    moves = (parsed_vouchers(uploads.where(F.col("voucher_type").isin(*_MOVES)))
             .groupBy(*keys[:2], name.alias("party")).agg(
                 F.sum(F.coalesce("amount_paise", F.lit(0)).cast("decimal(28,0)") * sign[F.col("voucher_type")]).alias("moved"),
                 F.count(F.lit(1)).alias("voucher_count")))
    partner = F.col("standard_category").isin("sundry_debtors", "sundry_creditors")
    newest = ledger_rows.groupBy(*keys[:2], "company_guid", "ledger_guid").agg(F.max_by(F.struct(*ledger_rows.columns), "id").alias("row"))
    balances = (classify(newest.select("row.*")).groupBy(*keys[:2], F.lower(strip_ws(F.col("name"))).alias("party")).agg(
        *(F.sum(F.coalesce(f"{side}_balance_paise", F.lit(0)).cast("decimal(28,0)")).alias(side) for side in ("opening", "closing")),
        F.max(partner).alias("partner")))
    moved = F.coalesce("moved", F.lit(0).cast("decimal(38,0)"))
    return (balances.join(moves, keys, "full_outer")
            .where((F.col("party") != "") & (F.col("partner") | F.col("voucher_count").isNotNull()))
            .select(*keys, as_paise(F.col("opening")).alias("opening_paise"), as_paise(moved).alias("movement_paise"),
                    as_paise(F.col("closing")).alias("closing_paise"),
                    as_paise(F.col("closing") - F.col("opening") - moved).alias("difference_paise"),
                    F.coalesce("voucher_count", F.lit(0).cast("long")).alias("voucher_count")))
