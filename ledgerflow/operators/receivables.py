"""Unpaid invoices, found by paying each customer's oldest sales first, and what they say about customers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import strip_ws
from ledgerflow.operators.party_names import name_form
from ledgerflow.params import RunParams


def open_receivables(mart: DataFrame, params: RunParams) -> DataFrame:
    """Every sale with an unpaid rest at the reporting day, and its age.

    A customer's receipts and credit sales (negative amounts) pay its sales by date, then id;
    credit left over is dropped. Sales are summed per day before they are put in order, so a
    customer with very many vouchers costs one row per day there, and the sales themselves
    are ordered only within their day.
    """
    amount, sale = F.col("amount_paise"), F.col("voucher_type") == "Sales"
    party_days = ["client_id", "party", "voucher_date"]
    rows = (mart.where(F.col("voucher_type").isin("Sales", "Receipt") & (F.col("voucher_date") <= params.last_day))
            .select("client_id", "id", strip_ws(F.col("party")).alias("party"), "voucher_date", "voucher_type",
                    "amount_paise")
            .where(F.col("party") != ""))
    party = Window.partitionBy("client_id", "party")
    earlier = party.orderBy("voucher_date").rowsBetween(Window.unboundedPreceding, -1)
    days = (rows.groupBy(*party_days).agg(
        F.sum(F.when(sale & (amount > 0), amount).otherwise(0)).alias("invoiced"),
        F.sum(F.when(~sale, amount).when(amount < 0, -amount).otherwise(0)).alias("credit"))
        .select(*party_days, "invoiced",
                (F.greatest(F.sum("credit").over(party), F.lit(0))
                 - F.coalesce(F.sum("invoiced").over(earlier), F.lit(0))).alias("credit_left"))
        .where(F.col("invoiced") > F.col("credit_left"))
        .select(*party_days, F.greatest("credit_left", F.lit(0)).alias("credit_left")))
    so_far = Window.partitionBy(*party_days).orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    unpaid = F.least(amount, F.sum(amount).over(so_far) - F.col("credit_left"))
    return (rows.where(sale & (amount > 0)).join(days, party_days)
            .select("client_id", "id", "party", "voucher_date", "amount_paise", unpaid.alias("open_paise"),
                    F.datediff(params.last_day, F.col("voucher_date")).alias("age_days"))
            .where(F.col("open_paise") > 0))


def payment_habits(mart: DataFrame, params: RunParams) -> DataFrame:
    """How long each customer takes to pay: ``client_id``, ``party``, ``waited`` (days times paise) and ``paid``.

    Receipts pay invoices in the order of their dates. On the line of all money invoiced to a customer,
    invoices and receipts are two rows of intervals; between two neighbouring ends lies money of one
    invoice day and one receipt day.
    """
    amount, sale = F.col("amount_paise").cast("decimal(28,0)"), F.col("voucher_type") == "Sales"
    keys = ["client_id", "party"]
    days = (mart.where(F.col("voucher_type").isin("Sales", "Receipt") & (F.col("voucher_date") <= params.last_day) & (amount > 0))
            .groupBy("client_id", strip_ws(F.col("party")).alias("party"), sale.alias("sale"), "voucher_date")
            .agg(F.sum(amount).alias("paise")).where(F.col("party") != ""))
    ends = days.select(
        *keys, F.sum("paise").over(Window.partitionBy(*keys, "sale").orderBy("voucher_date")).alias("end"),
        F.when(F.col("sale"), F.col("voucher_date")).alias("invoiced"), F.when(~F.col("sale"), F.col("voucher_date")).alias("received"))
    line = Window.partitionBy(*keys).orderBy("end", F.col("invoiced").isNull())
    onward = line.rowsBetween(0, Window.unboundedFollowing)
    paid = F.col("end") - F.coalesce(F.lag("end").over(line), F.lit(0))
    waited = F.greatest(F.datediff(F.first("received", True).over(onward), F.first("invoiced", True).over(onward)), F.lit(0))
    both = F.first("received", True).over(onward).isNotNull() & F.first("invoiced", True).over(onward).isNotNull()
    return (ends.select(*keys, F.when(both, paid).alias("paid"), F.when(both, waited * paid).alias("waited"))
            .groupBy(*keys).agg(F.sum("waited").alias("waited"), F.sum("paid").alias("paid")))


def expected_collections(open_invoices: DataFrame, habits: DataFrame, params: RunParams) -> DataFrame:
    """When each unpaid invoice will probably be paid, from its customer's habits or else those of all the client's customers."""
    days = F.sum("waited").cast("double") / F.sum("paid").cast("double")
    paid = habits.where(F.col("paid") > 0)
    own = paid.groupBy("client_id", "party").agg(days.alias("own"))
    common = paid.groupBy("client_id").agg(days.alias("common"))
    usual = F.coalesce("own", "common")
    return (open_invoices.join(own, ["client_id", "party"], "left").join(common, "client_id", "left")
            .select("client_id", "id", "party", "voucher_date", "open_paise", usual.alias("usual_days"),
                    F.when(usual.isNotNull(), F.greatest(F.date_add("voucher_date", F.floor(usual).cast("int")),
                                                         F.date_add(params.last_day, 1))).alias("expected_date")))


OVERDUE_DAYS = 90
SETTLED = 1e-12
ROUNDS_AT_ONCE = 8


def shared_customer_risk(open_invoices: DataFrame, purchases: DataFrame, store) -> DataFrame:
    """How far each client depends on customers who leave anyone unpaid.

    A customer's risk is half its own overdue share and half the mean risk of the clients that buy from it; a
    client's risk is the mean over its customers. ``purchases`` has what clients bought from each party.
    The equations are solved by repetition: each round halves the error at least, so it ends after some
    forty rounds whatever loops the trade has. ``store`` writes a table and reads it back.
    """
    amount, late = F.col("open_paise").cast("decimal(28,0)"), F.col("age_days") > OVERDUE_DAYS
    owed = store(open_invoices.groupBy("client_id", name_form(F.col("party")).alias("form")).agg(
        F.sum(amount).cast("double").alias("owed"), F.coalesce(F.sum(F.when(late, amount)), F.lit(0)).cast("double").alias("late")))
    parties = owed.groupBy("form").agg((F.sum("late") / F.sum("owed")).alias("own"), F.count(F.lit(1)).alias("creditors"))
    weights = owed.groupBy("client_id").agg(F.sum("owed").alias("all_owed"))
    debts = store(owed.join(parties, "form").join(weights, "client_id")
                  .select("client_id", "form", (F.col("owed") / F.col("all_owed")).alias("share"), "own", "creditors"))
    bought = (purchases.join(weights.select("client_id"), "client_id", "left_semi")
              .groupBy("client_id", name_form(strip_ws(F.col("party"))).alias("form"))
              .agg(F.sum(F.col("total_paise").cast("decimal(28,0)")).cast("double").alias("bought")).where(F.col("bought") > 0)
              .join(parties.select("form"), "form", "left_semi"))
    trade = store(bought.join(bought.groupBy("form").agg(F.sum("bought").alias("sold")), "form")
                  .select("client_id", "form", (F.col("bought") / F.col("sold")).alias("weight")))
    direct = store(debts.groupBy("client_id").agg(F.sum(F.col("share") * F.col("own")).alias("direct_risk"),
                                            F.count(F.when(F.col("creditors") > 1, 1)).alias("shared_customers")))

    def following(risks: DataFrame) -> DataFrame:
        buyers = trade.join(risks, "client_id").groupBy("form").agg(F.sum(F.col("weight") * F.col("risk")).alias("buyers"))
        party = F.when(F.col("buyers").isNull(), F.col("own")).otherwise((F.col("own") + F.col("buyers")) / 2)
        return debts.join(buyers, "form", "left").groupBy("client_id").agg(F.sum(F.col("share") * party).alias("risk"))

    risks, moved = direct.select("client_id", F.col("direct_risk").alias("risk")), True
    while moved:
        later = store(reduce(lambda found, _: following(found), range(ROUNDS_AT_ONCE), risks))
        change = F.abs(F.col("risk") - F.col("before"))
        moved = not later.join(risks.withColumnRenamed("risk", "before"), "client_id").where(change > SETTLED).isEmpty()
        risks = later
    return direct.join(risks, "client_id").select("client_id", "risk", "direct_risk", "shared_customers")
