"""The fifteen working-capital metrics of every client in one wide row.

Two conditional aggregates (one over the daily voucher totals, one over ledgers) give
every shared term, so purchases are summed once however many metrics use them. Party
concentration and the sales month series come from the party and month totals, which are
derived from the same daily voucher totals. Each metric is a struct column of
the wide row that is null when the metric is absent for the client (not enabled, or no
row, as for burn rate without payments); a null field inside it means "undefined".
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import policy
from ledgerflow.functions.dates import month_text
from ledgerflow.functions.numbers import round_even
from ledgerflow.operators.books import as_paise, exact_sum
from ledgerflow.params import PERIOD_DAYS, RunParams

# Short column names of the metric structs in the wide row, by metric code.
METRIC_COLUMNS = {
    "receivables.dso": "m_dso",
    "receivables.aging_buckets": "m_receivables_aging",
    "receivables.concentration": "m_receivables_concentration",
    "payables.dpo": "m_dpo",
    "payables.aging_buckets": "m_payables_aging",
    "payables.concentration": "m_payables_concentration",
    "cash_flow.net_operating": "m_net_cash_flow",
    "cash_flow.burn_rate": "m_burn_rate",
    "working_capital.current_ratio": "m_current_ratio",
    "working_capital.net_working_capital": "m_nwc",
    "revenue.monthly_trend": "m_revenue_trend",
    "revenue.mom_growth": "m_mom_growth",
    "ccc.cash_conversion_cycle": "m_ccc",
    "inventory.dio": "m_dio",
    "inventory.stock_turnover": "m_stock_turnover",
}

BUCKETS = ("b0_30", "b31_60", "b61_90", "b91_180", "b180_plus")
TOP_PARTIES = 10


def _zero() -> Column:
    return F.lit(0).cast("long")


def _sum_if(cond: Column, amount: Column | None = None) -> Column:
    """The sum of the amounts that meet ``cond``; null if it exceeds a long."""
    amount = F.col("total_paise") if amount is None else amount
    return as_paise(F.coalesce(exact_sum(F.when(cond, amount)), F.lit(0)))


def _bucket_sums(prefix: str, cond: Column, age: Column) -> list[Column]:
    edges = [(None, 30), (31, 60), (61, 90), (91, 180), (181, None)]
    out = []
    for name, (lo, hi) in zip(BUCKETS, edges):
        test = cond
        if lo is not None:
            test = test & (age >= lo)
        if hi is not None:
            test = test & (age <= hi)
        out.append(_sum_if(test).alias(f"{prefix}_{name}"))
    return out


def voucher_terms(daily: DataFrame, params: RunParams, also: tuple[str, ...] = ()) -> DataFrame:
    """Per-client sums over vouchers: period flows, payment months, aging buckets, rejects.

    ``also`` names further columns to group by.

    Computed from the daily party totals; a partial-then-final hash aggregate, so a very
    large client is pre-aggregated on every map task before the shuffle.
    """
    as_of, start = params.last_day, params.first_day
    day = F.col("voucher_date")
    vtype = F.col("voucher_type")
    readable = F.col("voucher_count") > 0
    in_period = day.isNotNull() & (day >= start) & (day <= as_of) & readable
    age = F.datediff(as_of, day)
    month_index = (F.year(day) - F.year(start)) * 12 + F.month(day) - F.month(start)
    payment_in_period = in_period & (vtype == "Payment")
    amount = F.col("total_paise")
    return daily.groupBy("client_id", *also).agg(
        (F.sum("rejects") > 0).cast("int").alias("voucher_rejects"),
        _sum_if(in_period & (vtype == "Sales"), amount).alias("sales"),
        _sum_if(in_period & (vtype == "Purchase"), amount).alias("purchases"),
        _sum_if(in_period & (vtype == "Receipt"), amount).alias("inflows"),
        _sum_if(in_period & (vtype == "Payment"), amount).alias("outflows"),
        F.coalesce(F.bit_or(F.when(payment_in_period, F.pow(F.lit(2.0), month_index).cast("long"))),
                   _zero()).alias("payment_month_mask"),
        *_bucket_sums("ra", day.isNotNull() & readable & (vtype == "Sales"), age),
        *_bucket_sums("pa", day.isNotNull() & readable & (vtype == "Purchase"), age),
    )


def ledger_terms(classified: DataFrame) -> DataFrame:
    """Per-client balance sums: receivables, payables, cash, stock, current assets and liabilities."""
    cat = F.col("standard_category")
    bal = F.coalesce(F.col("closing_balance_paise"), _zero())
    size = F.abs(bal.cast("decimal(19,0)"))
    stock_name = F.lower(F.col("name")).contains("stock") | F.lower(F.col("name")).contains("inventory")
    return classified.groupBy("client_id").agg(
        F.max(F.col("balance_rejected").cast("int")).alias("ledger_rejects"),
        _sum_if(cat == "sundry_debtors", bal).alias("ar"),
        _sum_if(cat == "sundry_creditors", size).alias("ap"),
        _sum_if(cat.isin("cash", "bank"), bal).alias("cash"),
        _sum_if((cat == "current_asset") & stock_name, bal).alias("stock"),
        _sum_if(cat.isin("cash", "bank", "sundry_debtors", "current_asset", "loans_advances"), bal).alias("ca"),
        _sum_if(cat.isin("sundry_creditors", "current_liability", "duties_taxes"), size).alias("cl"),
    )


def concentration_terms(by_party: DataFrame, prefix: str) -> DataFrame:
    """Lifetime total and the ten largest parties per client, each with its rounded share.

    The top ten come from a ranked window that Catalyst limits per client before the
    shuffle; the total is a separate per-client sum, so no task holds all of a client's
    parties at once.
    """
    rank_window = Window.partitionBy("client_id").orderBy(F.col("total_paise").desc(), F.col("party").asc())
    top = (by_party.select("client_id", "party", "total_paise", "voucher_count",
                           F.row_number().over(rank_window).alias("rank"))
           .where(F.col("rank") <= TOP_PARTIES))
    whole = exact_sum("total_paise")
    totals = by_party.groupBy("client_id").agg(
        F.when(F.count("total_paise") == F.count(F.lit(1)), as_paise(whole)).alias("all_paise"))
    listed = top.groupBy("client_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "party", "total_paise", "voucher_count"))).alias("ranked"))
    joined = totals.join(listed, "client_id", "left")
    total = F.col("all_paise")
    positive = total > 0
    parties = F.transform(F.coalesce("ranked", F.array().cast(listed.schema["ranked"].dataType)), lambda p: F.struct(
        p["party"].alias("party"), p["total_paise"].alias("total_paise"),
        round_even(p["total_paise"].cast("double") * F.lit(100.0) / total.cast("double"), 2).alias("percentage"),
        p["voucher_count"].alias("voucher_count")))
    parties = F.when(positive, parties)
    hundredths = F.aggregate(F.slice(parties, 1, 3), F.lit(0).cast("long"),
                             lambda acc, p: acc + F.rint(p["percentage"] * F.lit(100.0)).cast("long"))
    top3 = F.when(positive, hundredths.cast("double") / F.lit(100.0))
    return joined.select(
        "client_id", F.lit(True).alias(f"{prefix}_parties"),
        total.alias(f"{prefix}_total"),
        parties.alias(f"{prefix}_top"),
        top3.alias(f"{prefix}_top3"))


def sales_month_terms(monthly: DataFrame) -> DataFrame:
    """Every Sales month of each client in ascending order (bounded by the calendar)."""
    return (monthly.where(F.col("voucher_type") == "Sales")
            .groupBy("client_id")
            .agg(F.array_sort(F.collect_list(F.struct("month", "total_paise", "voucher_count"))).alias("sales_months")))


def wide_inputs(clients: DataFrame, vouchers: DataFrame, ledgers: DataFrame, receivable_parties: DataFrame,
                payable_parties: DataFrame, months: DataFrame) -> DataFrame:
    """Known clients left-joined to every per-client term; empty books give zeros."""
    return with_zeros(with_terms(clients, vouchers, ledgers, receivable_parties, payable_parties, months))


def with_terms(clients: DataFrame, *terms: DataFrame) -> DataFrame:
    """Clients left-joined to per-client terms."""
    return reduce(lambda wide, more: wide.join(more, "client_id", "left"), terms, clients)


def with_zeros(wide: DataFrame) -> DataFrame:
    """Clients joined to every term, with zeros for empty books, and whether they failed.

    A sum that exceeds a long is null, and so is every figure built on it.
    """
    buckets = [f"{p}_{b}" for p in ("ra", "pa") for b in BUCKETS]
    terms = {"voucher_rejects": ["sales", "purchases", "inflows", "outflows", "payment_month_mask", *buckets],
             "ledger_rejects": ["ar", "ap", "cash", "stock", "ca", "cl"], "rc_parties": ["rc_total"], "pc_parties": ["pc_total"]}
    filled = {c: F.when(F.col(present).isNotNull(), F.col(c)).otherwise(_zero())
              for present, columns in terms.items() for c in columns}
    filled["failed"] = (F.coalesce("voucher_rejects", F.lit(0)) + F.coalesce("ledger_rejects", F.lit(0))) > 0
    filled["failed_layer"] = (F.when(F.coalesce("ledger_rejects", F.lit(0)) > 0, F.lit(2))
                              .when(F.coalesce("voucher_rejects", F.lit(0)) > 0, F.lit(3)))
    filled["sales_months"] = F.coalesce("sales_months", F.array().cast("array<struct<month:string,total_paise:bigint,voucher_count:bigint>>"))
    return wide.withColumns(filled)


def _ratio(num: Column, den: Column) -> Column:
    return num.cast("double") / den.cast("double")


def _days_ratio(num: Column, den: Column) -> Column:
    return num.cast("double") * F.lit(float(PERIOD_DAYS)) / den.cast("double")


def _aging(prefix: str) -> Column:
    cols = [F.col(f"{prefix}_{b}").alias(b) for b in BUCKETS]
    total = reduce(F.try_add, (F.col(f"{prefix}_{b}") for b in BUCKETS))
    return F.struct(F.lit(None).cast("double").alias("value"), *cols, total.alias("total"))


def _concentration(prefix: str) -> Column:
    total = F.col(f"{prefix}_total")
    positive = total > 0
    top = F.col(f"{prefix}_top")
    empty = F.array().cast("array<struct<party:string,total_paise:bigint,percentage:double,voucher_count:bigint>>")
    return F.struct(
        F.when(positive, F.col(f"{prefix}_top3")).when(total.isNotNull(), F.lit(0.0)).alias("value"),
        F.when(positive, F.col(f"{prefix}_top3")).alias("top_3_pct"),
        F.col(f"{prefix}_total").alias("total_paise"),
        F.when(positive, top).otherwise(empty).alias("top_parties"))


def _growth_series(months: Column) -> Column:
    """(month, growth_pct, current, previous) for every month after the first."""
    n = F.size(months)
    idx = F.sequence(F.lit(2), F.greatest(n, F.lit(2)))
    series = F.transform(idx, lambda i: F.struct(
        F.element_at(months, i)["month"].alias("month"),
        F.when(F.element_at(months, i - 1)["total_paise"] > 0, round_even(
            F.try_subtract(F.element_at(months, i)["total_paise"], F.element_at(months, i - 1)["total_paise"]).cast("double")
            * F.lit(100.0) / F.element_at(months, i - 1)["total_paise"].cast("double"), 2)).alias("growth_pct"),
        F.element_at(months, i)["total_paise"].alias("current_paise"),
        F.element_at(months, i - 1)["total_paise"].alias("previous_paise")))
    return F.when(n >= 2, series).otherwise(
        F.array().cast("array<struct<month:string,growth_pct:double,current_paise:bigint,previous_paise:bigint>>"))


def _null_if_zero_round(x: Column) -> Column:
    return F.when(x.isNotNull() & (x != 0), round_even(x, 2))


def metric_structs(params: RunParams) -> dict[str, Column]:
    """Column expression of every metric's struct over the wide row, before enablement."""
    sales, purchases = F.col("sales"), F.col("purchases")
    ar, ap, cash, stock = F.col("ar"), F.col("ap"), F.col("cash"), F.col("stock")
    ca, cl = F.col("ca"), F.col("cl")
    net, nwc = F.try_subtract("inflows", "outflows"), F.try_subtract("ca", "cl")
    dso = F.when(sales > 0, _days_ratio(ar, sales))
    dpo = F.when(purchases > 0, _days_ratio(ap, purchases))
    dio_raw = F.when(purchases > 0, _days_ratio(stock, purchases))
    pay_months = F.bit_count(F.col("payment_month_mask"))
    burn = F.col("outflows").cast("double") / pay_months.cast("double")
    runway = F.when(burn > 0, cash.cast("double") / (burn / F.lit(30.0)))
    ccc_raw = F.when(dso.isNotNull() & dpo.isNotNull(), dso + F.coalesce(dio_raw, F.lit(0.0)) - dpo)
    start_month, end_month = month_text(params.first_day), month_text(params.last_day)
    trend_months = F.filter("sales_months", lambda m: (m["month"] >= start_month) & (m["month"] <= end_month))
    trend_total = F.aggregate(trend_months, _zero(), lambda acc, m: F.try_add(acc, m["total_paise"]))
    growth = _growth_series(F.col("sales_months"))
    return {
        "receivables.dso": F.struct(dso.alias("value"), ar.alias("ar_paise"), sales.alias("sales_paise")),
        "receivables.aging_buckets": _aging("ra"),
        "receivables.concentration": _concentration("rc"),
        "payables.dpo": F.struct(dpo.alias("value"), ap.alias("ap_paise"), purchases.alias("purchases_paise")),
        "payables.aging_buckets": _aging("pa"),
        "payables.concentration": _concentration("pc"),
        "cash_flow.net_operating": F.struct(
            net.cast("double").alias("value"),
            F.col("inflows").alias("inflows_paise"), F.col("outflows").alias("outflows_paise"),
            sales.alias("sales_paise"), purchases.alias("purchases_paise"),
            net.alias("net_cf_paise")),
        "cash_flow.burn_rate": F.when(pay_months > 0, F.struct(
            runway.alias("value"), burn.cast("long").alias("monthly_burn_paise"),
            cash.alias("cash_on_hand_paise"), runway.alias("runway_days"))),
        "working_capital.current_ratio": F.struct(
            F.when(cl > 0, round_even(_ratio(ca, cl), 4)).alias("value"),
            ca.alias("current_assets_paise"), cl.alias("current_liabilities_paise")),
        "working_capital.net_working_capital": F.struct(
            nwc.cast("double").alias("value"), ca.alias("current_assets_paise"),
            cl.alias("current_liabilities_paise"), nwc.alias("nwc_paise")),
        "revenue.monthly_trend": F.struct(
            trend_total.cast("double").alias("value"), trend_total.alias("total_paise"),
            trend_months.alias("months")),
        "revenue.mom_growth": F.struct(
            F.when(F.size(growth) > 0, F.element_at(growth, -1)["growth_pct"]).alias("value"),
            growth.alias("growth_series")),
        "ccc.cash_conversion_cycle": F.struct(
            round_even(ccc_raw, 2).alias("value"),
            _null_if_zero_round(dso).alias("dso"),
            _null_if_zero_round(F.when(purchases > 0, dio_raw).otherwise(F.lit(0.0))).alias("dio"),
            _null_if_zero_round(dpo).alias("dpo"),
            _null_if_zero_round(ccc_raw).alias("ccc")),
        "inventory.dio": F.struct(
            F.when(purchases > 0, round_even(dio_raw, 2)).alias("value"),
            stock.alias("stock_paise"), purchases.alias("purchases_paise")),
        "inventory.stock_turnover": F.struct(
            F.when(stock > 0, round_even(_ratio(purchases, stock), 4)).alias("value"),
            stock.alias("stock_paise"), purchases.alias("purchases_paise")),
    }


def with_metrics(wide: DataFrame, params: RunParams) -> DataFrame:
    """Add one struct column per metric; null where the metric is disabled or the client failed."""
    enabled = F.col("metrics_enabled")
    structs = metric_structs(params)
    return wide.withColumns({
        METRIC_COLUMNS[code]: F.when(~F.col("failed") & F.coalesce(F.array_contains(enabled, code), F.lit(False)),
                                     structs[code])
        for code in policy.ALL_METRICS
    })


def metric_table(metrics: DataFrame, code: str) -> DataFrame:
    """The rows of one metric: clients for which it is present, with its fields."""
    col = METRIC_COLUMNS[code]
    return metrics.where(F.col(col).isNotNull()).select("client_id", f"{col}.*")


LONG_METRIC_COLUMNS = ["client_id", "metric_code", "value_numeric", "value_json", "unit"]


def compute_metrics(metrics: DataFrame, params: RunParams, extra=()) -> DataFrame:
    """Every present metric of every client in long form, as stored snapshots.

    ``value_json`` holds the metric's fields other than its value, nulls kept. ``extra``
    adds metrics of the caller's own: each is a function of the wide metric rows and the
    run parameters returning ``client_id, metric_code, value_numeric, value_json, unit``
    rows, which are stored alongside the built-in metrics.
    """
    entries = []
    for code in policy.ALL_METRICS:
        col = F.col(METRIC_COLUMNS[code])
        detail_fields = [f for f in metrics.schema[METRIC_COLUMNS[code]].dataType.fieldNames() if f != "value"]
        detail = F.to_json(F.struct(*[col[f].alias(f) for f in detail_fields]), {"ignoreNullFields": "false"})
        entries.append(F.when(col.isNotNull(), F.struct(
            F.lit(code).alias("metric_code"), col["value"].cast("double").alias("value_numeric"),
            detail.alias("value_json"), F.lit(policy.METRIC_UNITS[code]).alias("unit"))))
    rows = metrics.select("client_id", F.inline(F.array_compact(F.array(*entries))))
    for plug_in in extra:
        rows = rows.unionByName(plug_in(metrics, params).select(*LONG_METRIC_COLUMNS))
    return rows.select("client_id", "metric_code", params.first_day.alias("period_start"),
                       params.last_day.alias("period_end"), F.col("value_numeric").cast("double"),
                       "value_json", "unit", F.lit(1).alias("version"))
