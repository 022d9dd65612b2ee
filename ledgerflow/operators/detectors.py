"""Risk detectors, alert cooldown and the alert list of a run.

Each detector is a column expression over the wide metric row that yields at most one
candidate struct per client, so running all six costs no extra pass over the data.
Cooldown is checked against the stored alerts aggregated to the latest alert per client
and detector; only the recent slice of the alert history is read, because the widest
cooldown bounds how far back an alert can matter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow import policy
from ledgerflow.functions.numbers import fixed
from ledgerflow.operators.metrics import METRIC_COLUMNS
from ledgerflow.params import RunParams

EVIDENCE_TYPE = "array<struct<source_type:string,source_id:string,description:string,value:string>>"


def _m(code: str) -> Column:
    return F.col(METRIC_COLUMNS[code])


def _enabled(code: str) -> Column:
    return F.coalesce(F.array_contains(F.col("detectors_enabled"), code), F.lit(False))


def _grade(measure: Column, code: str, higher_is_worse: bool) -> Column:
    warning, critical, _, _ = policy.DETECTOR_PARAMS[code]
    if higher_is_worse:
        return F.when(measure >= critical, "critical").when(measure >= warning, "warning")
    return F.when(measure <= critical, "critical").when(measure <= warning, "warning")


def _json_value(x: Column) -> Column:
    """A value as JSON text."""
    return F.regexp_extract(F.to_json(F.struct(x.alias("v")), {"ignoreNullFields": "false"}), r'^\{"v":(.*)\}$', 1)


def _evidence(*items) -> Column:
    return F.array(*[F.struct(F.lit(t).alias("source_type"), F.lit(i).alias("source_id"),
                              F.lit(d).alias("description"), _json_value(v).alias("value"))
                     for t, i, d, v in items])


def detector_rows(metrics: DataFrame) -> dict[str, tuple[Column, list[tuple[str, Column]]]]:
    """Severity and measured figures of every detector, as expressions over the wide row."""
    burn = _m("cash_flow.burn_rate")
    conc = _m("receivables.concentration")
    aging = _m("receivables.aging_buckets")
    pay_aging = _m("payables.aging_buckets")
    growth = _m("revenue.mom_growth")
    ccc = _m("ccc.cash_conversion_cycle")

    runway = burn["runway_days"]
    liquidity = F.when(burn.isNotNull() & runway.isNotNull(), _grade(runway, "liquidity_shortfall", False))

    top3 = F.coalesce(conc["top_3_pct"], F.lit(0.0))
    concentration = F.when(conc.isNotNull(), _grade(top3, "concentration_risk", True))

    overdue = F.try_add(aging["b91_180"], aging["b180_plus"])
    overdue_pct = F.try_divide(overdue.cast("double") * F.lit(100.0), aging["total"].cast("double"))
    aging_sev = F.when(aging.isNotNull() & (aging["total"] != 0), _grade(overdue_pct, "aging_deterioration", True))

    due = pay_aging["b0_30"]
    cash = burn["cash_on_hand_paise"]
    coverage = F.try_divide(cash.cast("double"), due.cast("double"))
    cliff = F.when(pay_aging.isNotNull() & burn.isNotNull() & (due != 0) & (cash != 0),
                   _grade(coverage, "payable_cliff", False))

    lookback = policy.DETECTOR_PARAMS["sales_decline"][3]
    series = growth["growth_series"]
    recent = F.slice(series, -lookback, lookback)
    growths = F.filter(F.transform(recent, lambda e: e["growth_pct"]), lambda g: g.isNotNull())
    mean = F.aggregate(growths, F.lit(0.0), lambda acc, g: acc + g) / F.size(growths).cast("double")
    negatives = F.size(F.filter(recent, lambda e: e["growth_pct"] < 0)).cast("int")
    decline = F.when(growth.isNotNull() & (F.size(series) >= lookback) & (F.size(growths) > 0),
                     _grade(mean, "sales_decline", False))

    ccc_value = ccc["ccc"]
    driver = F.when(F.coalesce(ccc["dso"], F.lit(0.0)) >= F.coalesce(ccc["dio"], F.lit(0.0)), "dso").otherwise("dio")
    stretch = F.when(ccc.isNotNull() & ccc_value.isNotNull(), _grade(ccc_value, "ccc_stretch", True))

    top = F.get(conc["top_parties"], 0)
    return {
        "liquidity_shortfall": (liquidity, [
            ("runway_days", runway), ("cash_on_hand_paise", cash), ("monthly_burn_paise", burn["monthly_burn_paise"])]),
        "concentration_risk": (concentration, [
            ("top_3_pct", top3), ("top_party", top["party"]), ("top_party_pct", top["percentage"])]),
        "aging_deterioration": (aging_sev, [
            ("overdue_paise", overdue), ("total_paise", aging["total"]), ("overdue_pct", overdue_pct)]),
        "payable_cliff": (cliff, [
            ("due_soon_paise", due), ("cash_paise", cash), ("coverage", coverage)]),
        "sales_decline": (decline, [
            ("mean_growth_pct", mean), ("negative_months", negatives), ("recent", recent)]),
        "ccc_stretch": (stretch, [
            ("ccc", ccc_value), ("dso", ccc["dso"]), ("dio", ccc["dio"]), ("dpo", ccc["dpo"]), ("driver", driver)]),
    }


DETECTOR_COLUMNS = {
    "liquidity_shortfall": ["runway_days", "cash_on_hand_paise", "monthly_burn_paise"],
    "concentration_risk": ["top_3_pct", "top_party", "top_party_pct"],
    "aging_deterioration": ["overdue_paise", "total_paise", "overdue_pct"],
    "payable_cliff": ["due_soon_paise", "cash_paise", "coverage"],
    "sales_decline": ["mean_growth_pct", "negative_months"],
    "ccc_stretch": ["ccc", "dso", "dio", "dpo", "driver"],
}


def detector_table(metrics: DataFrame, code: str) -> DataFrame:
    """Clients the detector flags, with severity and its measured figures."""
    severity, figures = detector_rows(metrics)[code]
    cols = [f.alias(n) for n, f in figures if n in DETECTOR_COLUMNS[code]]
    return (metrics.where(_enabled(code))
            .select("client_id", severity.alias("severity"), *cols)
            .where(F.col("severity").isNotNull()))


# Alert titles by detector.
DETECTOR_LABELS = {
    "liquidity_shortfall": "Cash runway is short",
    "concentration_risk": "Sales depend on few customers",
    "aging_deterioration": "Old receivables are piling up",
    "payable_cliff": "Cash may not cover upcoming supplier payments",
    "sales_decline": "Sales are declining",
    "ccc_stretch": "Cash conversion cycle is stretched",
}


def _title_and_evidence(code: str, figures: dict[str, Column]) -> tuple[Column, Column, Column]:
    label = DETECTOR_LABELS[code]
    if code == "liquidity_shortfall":
        desc = F.format_string("Cash covers about %s days of payments at the recent monthly burn.",
                               fixed(figures["runway_days"], 0))
        ev = _evidence(("metric", "cash_flow.burn_rate", "Cash and bank balance in paise", figures["cash_on_hand_paise"]),
                       ("metric", "cash_flow.burn_rate", "Average monthly payments in paise", figures["monthly_burn_paise"]),
                       ("metric", "cash_flow.burn_rate", "Runway in days", figures["runway_days"]))
    elif code == "concentration_risk":
        desc = F.format_string("The three largest customers hold %s%% of lifetime sales; %s alone holds %s%%.",
                               fixed(figures["top_3_pct"], 1), F.coalesce(figures["top_party"], F.lit("-")),
                               fixed(figures["top_party_pct"], 1))
        ev = _evidence(("metric", "receivables.concentration", "Share of the top three customers", figures["top_3_pct"]),
                       ("metric", "receivables.concentration", "Largest customer", figures["top_party"]),
                       ("metric", "receivables.concentration", "Share of the largest customer",
                        F.round(figures["top_party_pct"], 1)))
    elif code == "aging_deterioration":
        desc = F.format_string("%s%% of gross sales are more than 90 days old.", fixed(figures["overdue_pct"], 1))
        ev = _evidence(("metric", "receivables.aging_buckets", "Sales older than 90 days in paise", figures["overdue_paise"]),
                       ("metric", "receivables.aging_buckets", "All sales in paise", figures["total_paise"]),
                       ("metric", "receivables.aging_buckets", "Overdue share in percent",
                        F.round(figures["overdue_pct"], 1)))
    elif code == "payable_cliff":
        gap = (F.lit(1.0) / figures["coverage"] - F.lit(1.0)) * F.lit(100.0)
        desc = F.format_string("Purchases of the last 30 days exceed cash by %s%%; cash covers %s of them.",
                               fixed(gap, 0), fixed(figures["coverage"], 2))
        ev = _evidence(("metric", "payables.aging_buckets", "Purchases of the last 30 days in paise", figures["due_soon_paise"]),
                       ("metric", "cash_flow.burn_rate", "Cash and bank balance in paise", figures["cash_paise"]),
                       ("computed", "coverage", "Cash over recent purchases", F.round(figures["coverage"], 2)))
    elif code == "sales_decline":
        desc = F.format_string("Sales growth averaged %s%% over the recent months, with %s months below zero.",
                               fixed(figures["mean_growth_pct"], 1), figures["negative_months"].cast("string"))
        ev = _evidence(("metric", "revenue.mom_growth", "Mean month-over-month growth in percent",
                        F.round(figures["mean_growth_pct"], 1)),
                       ("metric", "revenue.mom_growth", "Months with negative growth", figures["negative_months"]),
                       ("metric", "revenue.mom_growth", "Recent growth by month",
                        F.transform(figures["recent"], lambda e: F.struct(e["month"].alias("month"),
                                                                          e["growth_pct"].alias("growth")))))
    else:
        def show(x):
            return F.when(x.isNull() | (x == 0), F.lit("N/A")).otherwise(fixed(x, 0))
        desc = F.format_string("The cash conversion cycle is %s days (DSO %s, DIO %s, DPO %s), driven by %s.",
                               show(figures["ccc"]), show(figures["dso"]), show(figures["dio"]),
                               show(figures["dpo"]), F.upper(figures["driver"]))
        ev = _evidence(("metric", "ccc.cash_conversion_cycle", "Cash conversion cycle in days", figures["ccc"]),
                       ("metric", "ccc.cash_conversion_cycle", "Days sales outstanding", figures["dso"]),
                       ("metric", "ccc.cash_conversion_cycle", "Days payables outstanding", figures["dpo"]),
                       ("metric", "ccc.cash_conversion_cycle", "Days inventory outstanding", figures["dio"]))
    return label, desc, ev.cast(EVIDENCE_TYPE)


SUGGESTED_ACTIONS = {
    "liquidity_shortfall": "Defer non-essential payments and speed up collections, or arrange a working-capital line.",
    "concentration_risk": "Widen the customer base and review credit terms of the largest customers.",
    "aging_deterioration": "Follow up on invoices older than 90 days and tighten credit for slow payers.",
    "payable_cliff": "Plan the coming supplier payments against expected receipts, or negotiate longer terms.",
    "sales_decline": "Review pricing, demand and customer churn behind the recent fall in sales.",
    "ccc_stretch": "Shorten the main driver of the cycle: collect faster or hold less stock.",
}


CANDIDATE_TYPE = ("struct<detector_code:string,severity:string,title:string,description:string,"
                  f"evidence:{EVIDENCE_TYPE},suggested_action:string,cooldown_days:int>")


def candidates(metrics: DataFrame, extra=()) -> Column:
    """Array of this run's candidate alerts of a client (before cooldown).

    ``extra`` adds detectors of the caller's own: each is a function of the wide metric
    rows returning a column of ``CANDIDATE_TYPE`` that is null when the client is silent.
    """
    rows = detector_rows(metrics)
    items = []
    for code in policy.DETECTORS:
        severity, figures = rows[code]
        fig = dict(figures)
        label, desc, ev = _title_and_evidence(code, fig)
        title = F.format_string(f"{label} (%s)", severity)
        items.append(F.when(_enabled(code) & severity.isNotNull(), F.struct(
            F.lit(code).alias("detector_code"), severity.alias("severity"), title.alias("title"),
            desc.alias("description"), ev.alias("evidence"),
            F.lit(SUGGESTED_ACTIONS[code]).alias("suggested_action"),
            F.lit(policy.DETECTOR_PARAMS[code][2]).cast("int").alias("cooldown_days"))))
    items += [plug_in(metrics).cast(CANDIDATE_TYPE) for plug_in in extra]
    return F.array_compact(F.array(*items))


def recent_alerts(alerts: DataFrame, params: RunParams, shipped_only: bool = True) -> DataFrame:
    """Latest stored alert time per client and detector.

    Alerts of the current run are ignored so that a replayed run finds the same survivors.
    With the shipped detectors only, alerts older than the widest cooldown are left out by a
    literal filter that reaches the Parquet scan. A caller's detector sets its cooldown in
    each candidate, so then the alerts of any age are read.
    """
    since = params.now_utc - dt.timedelta(days=max(c for _, _, c, _ in policy.DETECTOR_PARAMS.values()))
    in_window = F.col("created_at") >= F.lit(since) if shipped_only else F.col("created_at").isNotNull()
    return (alerts.where(in_window & F.col("client_id").isNotNull()
                         & ~F.col("pipeline_run_id").eqNullSafe(params.run_id))
            .groupBy("client_id", "detector_code").agg(F.max("created_at").alias("last_created_at"))
            .groupBy("client_id").agg(F.map_from_entries(F.collect_list(
                F.struct("detector_code", "last_created_at"))).alias("last_alerts")))


def with_alerts(metrics: DataFrame, alerts: DataFrame, params: RunParams, extra=()) -> DataFrame:
    """Add ``alerts``, the candidates that survive cooldown, and ``alert_count``.

    A candidate is dropped when the client had an alert of the same detector at or after
    ``now - cooldown_days``, whatever its status or severity; a cooldown of 0 or less
    never drops. ``extra`` are the caller's own detectors (see ``candidates``).
    """
    now = F.lit(params.now_utc)
    joined = metrics.withColumn("_candidates", candidates(metrics, extra)).join(
        recent_alerts(alerts, params, shipped_only=not extra), "client_id", "left")

    def survives(c: Column) -> Column:
        last = F.try_element_at(F.col("last_alerts"), c["detector_code"])
        cutoff = now - F.make_dt_interval(c["cooldown_days"])
        return ~F.coalesce((c["cooldown_days"] > 0) & (last >= cutoff), F.lit(False))

    survivors = F.filter(F.col("_candidates"), survives)
    return (joined.withColumn("alerts", survivors)
            .withColumn("alert_count", F.size("alerts").cast("long"))
            .drop("_candidates", "last_alerts"))


def apply_cooldown(with_alert_rows: DataFrame) -> DataFrame:
    return with_alert_rows.select("client_id", F.inline("alerts")).select("client_id", "detector_code", "severity")


def detect_alerts(with_alert_rows: DataFrame) -> DataFrame:
    """One row per surviving alert with title, description, evidence and the client's alert count."""
    return with_alert_rows.select("client_id", "alert_count", F.inline("alerts")).select(
        "client_id", "detector_code", "severity", "title", "description", "evidence", "alert_count")


def alert_id(run_id: str) -> Column:
    """Alert id fixed by client, detector and run, so a replayed run writes the same ids."""
    return F.sha2(F.to_json(F.struct(F.col("client_id").alias("c"), F.col("detector_code").alias("d"),
                                     F.lit(run_id).alias("r"))), 256)


def new_alert_rows(with_alert_rows: DataFrame, params: RunParams) -> DataFrame:
    """This run's alerts in the stored alert layout, status ``open``."""
    rows = with_alert_rows.select("client_id", F.inline("alerts"))
    return rows.select(
        alert_id(params.run_id).alias("alert_id"), "client_id", "detector_code", "severity", "title",
        "description", F.to_json("evidence").alias("evidence_json"), F.lit("open").alias("status"),
        F.lit(None).cast("timestamp").alias("snoozed_until"),
        F.lit(params.now_utc).alias("created_at"), F.lit(None).cast("timestamp").alias("resolved_at"),
        F.lit(params.run_id).alias("pipeline_run_id"), "suggested_action")


def append_alerts(stored: DataFrame, with_alert_rows: DataFrame, params: RunParams) -> DataFrame:
    """The next alerts table: stored rows unchanged plus this run's alerts not stored yet."""
    incoming = new_alert_rows(with_alert_rows, params)
    fresh = incoming.join(stored.select("alert_id"), "alert_id", "left_anti")
    current = stored
    if "suggested_action" not in stored.columns:
        current = stored.withColumn("suggested_action", F.lit(None).cast("string"))
    return current.unionByName(fresh)
