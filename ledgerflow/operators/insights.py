"""Display figures, insight grading and plain-language insight messages.

Grading rules are data (``policy.INSIGHT_RULES``) compiled into one ``CASE`` per metric
over the wide metric row, so grading needs no join and no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow import policy
from ledgerflow.functions.numbers import fixed
from ledgerflow.operators.metrics import METRIC_COLUMNS
from ledgerflow.params import RunParams


def money_text(paise: Column) -> Column:
    """Paise as rupees scaled to crore (Cr), lakh (L) or thousand (K) with two decimals.

    Below a thousand rupees the whole rupee amount is shown; rounding is half away from
    zero and keeps the sign, so 1234560000 paise reads ``1.23Cr`` and -15000000 ``-1.50L``.
    """
    rupees = paise.cast("double") / F.lit(100.0)
    size = F.abs(rupees)
    return (F.when(paise.isNull(), F.lit(None).cast("string"))
            .when(size >= 1e7, F.concat(fixed(rupees / F.lit(1e7), 2), F.lit("Cr")))
            .when(size >= 1e5, F.concat(fixed(rupees / F.lit(1e5), 2), F.lit("L")))
            .when(size >= 1e3, F.concat(fixed(rupees / F.lit(1e3), 2), F.lit("K")))
            .otherwise(fixed(rupees, 0)))


def plain_rupees(paise: Column) -> Column:
    """Paise as plain rupees with two decimals, exactly, for exports (-5000000 reads -50000.00)."""
    size = F.abs(paise.cast("decimal(20,0)"))
    whole = F.floor(size / F.lit(100)).cast("string")
    cents = F.lpad(F.pmod(size, F.lit(100)).cast("int").cast("string"), 2, "0")
    sign = F.when(paise < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(paise.isNotNull(), F.concat(sign, whole, F.lit("."), cents))


def formatted(value: Column, unit: Column) -> Column:
    """A figure as shown to users, by its own unit; a missing figure shows ``N/A``."""
    return (F.when(value.isNull(), F.lit("N/A"))
            .when(unit == "days", fixed(value, 0))
            .when(unit == "percent", F.concat(fixed(value, 1), F.lit("%")))
            .when(unit == "ratio", fixed(value, 2))
            .when(unit == "inr_paise", money_text(value.cast("long")))
            .otherwise(fixed(value, 2)))


def metric_report(long_metrics: DataFrame) -> DataFrame:
    """Display-ready text of every metric row."""
    value = F.col("value_numeric")
    money = F.when((F.col("unit") == "inr_paise") & value.isNotNull(), money_text(value.cast("long")))
    return long_metrics.select("client_id", "metric_code", "unit", money.alias("money_text"),
                               formatted(value, F.col("unit")).alias("formatted_value"))


# Money figures of the metric details that are shown as text.
DETAIL_AMOUNTS = {
    "cash_flow.burn_rate": ("cash_on_hand_paise", "monthly_burn_paise"),
    "cash_flow.net_operating": ("net_cf_paise",),
    "working_capital.net_working_capital": ("nwc_paise", "current_assets_paise", "current_liabilities_paise"),
    "working_capital.current_ratio": ("current_assets_paise", "current_liabilities_paise"),
    "receivables.concentration": ("total_paise",),
    "payables.concentration": ("total_paise",),
    "revenue.monthly_trend": ("total_paise",),
}


def detail_amounts(metrics: DataFrame) -> DataFrame:
    """One row per client, metric and money figure among its details, with its display text."""
    figures = [F.when(F.col(METRIC_COLUMNS[code]).isNotNull(), F.struct(
        F.lit(code).alias("metric_code"), F.lit(field).alias("field"), _figure(code, field).alias("paise")))
        for code, fields in DETAIL_AMOUNTS.items() for field in fields]
    rows = metrics.select("client_id", F.inline(F.array_compact(F.array(*figures))))
    return rows.withColumn("money_text", money_text(F.col("paise")))


_COMPARE = {"<": Column.__lt__, "<=": Column.__le__, ">": Column.__gt__, ">=": Column.__ge__}


def _figure(code: str, field: str) -> Column:
    return F.col(METRIC_COLUMNS[code])[field]


def graded(metrics: DataFrame) -> Column:
    """Array of (metric_code, category, severity, figure, unit) for every graded metric."""
    items = []
    for code, category, field, rules in policy.INSIGHT_RULES:
        metric = F.col(METRIC_COLUMNS[code])
        figure = _figure(code, field)
        severity = None
        for sev, op, threshold in rules:
            test = F.lit(True) if op is None else F.coalesce(_COMPARE[op](figure, F.lit(threshold)), F.lit(False))
            severity = F.when(test, F.lit(sev)) if severity is None else severity.when(test, F.lit(sev))
        unit = "percent" if field == "top_3_pct" else ("days" if field == "runway_days" else policy.METRIC_UNITS[code])
        items.append(F.when(metric.isNotNull() & metric["value"].isNotNull() & severity.isNotNull(), F.struct(
            F.lit(code).alias("metric_code"), F.lit(category).alias("category"), severity.alias("severity"),
            figure.cast("double").alias("figure"), F.lit(field).alias("figure_name"), F.lit(unit).alias("unit"),
            metric["value"].cast("double").alias("value"))))
    return F.array_compact(F.array(*items))


def grade_metrics(metrics: DataFrame) -> DataFrame:
    """Insight severity of each graded metric: first true of critical, warning, info."""
    return metrics.select("client_id", F.inline(graded(metrics))).select(
        "client_id", "metric_code", "category", "severity")


# English message templates by metric code and severity: title, then body. ``{v}`` is the
# formatted figure.
MESSAGES_EN = {
    "cash_flow.net_operating": {
        "critical": ("Operations are consuming cash",
                     "Payments exceeded receipts over the last 180 days; net operating cash flow was {v}."),
        "info": ("Operations are generating cash", "Receipts exceeded payments, giving a net operating cash flow of {v}."),
    },
    "cash_flow.burn_rate": {
        "critical": ("Cash runway below 30 days", "At the recent rate of payments, cash lasts about {v} days."),
        "warning": ("Cash runway below 60 days", "At the recent rate of payments, cash lasts about {v} days."),
        "info": ("Comfortable cash runway", "At the recent rate of payments, cash lasts about {v} days."),
    },
    "payables.dpo": {
        "warning": ("Suppliers are paid slowly", "Payables stand at {v} days of purchases; suppliers may tighten terms."),
        "info": ("Supplier payments on track", "Payables stand at {v} days of purchases."),
    },
    "payables.concentration": {
        "critical": ("Purchases depend on few suppliers", "The three largest suppliers account for {v} of purchases."),
        "warning": ("Supplier base is narrow", "The three largest suppliers account for {v} of purchases."),
    },
    "receivables.dso": {
        "critical": ("Collections are very slow", "Customers take about {v} days to pay."),
        "warning": ("Collections are slowing", "Customers take about {v} days to pay."),
        "info": ("Collections on track", "Customers take about {v} days to pay."),
    },
    "receivables.concentration": {
        "critical": ("Sales depend on few customers", "The three largest customers account for {v} of sales."),
        "warning": ("Customer base is narrow", "The three largest customers account for {v} of sales."),
    },
    "working_capital.current_ratio": {
        "critical": ("Current liabilities exceed current assets", "The current ratio is {v}."),
        "warning": ("Thin liquidity cushion", "The current ratio is {v}."),
        "info": ("Healthy liquidity", "The current ratio is {v}."),
    },
    "ccc.cash_conversion_cycle": {
        "critical": ("Cash is tied up for long", "The cash conversion cycle is {v} days."),
        "warning": ("Cash conversion cycle is stretching", "The cash conversion cycle is {v} days."),
        "info": ("Cash conversion cycle is healthy", "The cash conversion cycle is {v} days."),
    },
}
MESSAGES = {"en": MESSAGES_EN}


def _template(kind: int, lang: str) -> Column:
    expr = None
    for code, by_sev in MESSAGES[lang].items():
        for sev, pair in by_sev.items():
            cond = (F.col("metric_code") == code) & (F.col("severity") == sev)
            text = F.lit(pair[kind])
            expr = F.when(cond, text) if expr is None else expr.when(cond, text)
    return expr


def render_insights(metrics: DataFrame, params: RunParams, language: str = "en") -> DataFrame:
    """Title, body and figures of every graded metric; a missing figure drops the row."""
    rows = metrics.select("client_id", F.inline(graded(metrics)))
    shown = formatted(F.col("figure"), F.col("unit"))
    title, body = _template(0, language), _template(1, language)
    data = F.to_json(F.struct(F.col("value").alias("value"), F.col("figure_name").alias("figure"),
                              F.col("figure").alias("figure_value"), shown.alias("formatted")),
                     {"ignoreNullFields": "false"})
    return (rows.where(F.col("figure").isNotNull() & title.isNotNull())
            .select("client_id", "metric_code", "category", "severity",
                    title.alias("title"), F.replace(body, F.lit("{v}"), shown).alias("body"),
                    data.alias("data_json"), F.lit(params.as_of).alias("period_end")))


def insight_id() -> Column:
    """Id fixed by client, metric and period end, so a rerun of the same period finds the row."""
    return F.sha2(F.to_json(F.struct(F.col("client_id").alias("c"), F.col("metric_code").alias("m"),
                                     F.col("period_end").cast("string").alias("p"))), 256)


INSIGHT_COLUMNS = ["insight_id", "client_id", "metric_code", "category", "severity", "title", "body", "data_json",
                   "period_end", "created_at", "expires_at", "is_read", "read_at"]


def store_insights(stored: DataFrame, incoming: DataFrame, params: RunParams) -> DataFrame:
    """The next insights table after upserting the run's insights on client, metric and period end.

    A match takes the new content, a new expiry and ``is_read = false``, and keeps its id,
    category, creation time and read time; an unmatched incoming row is added.
    """
    now = F.lit(params.now_utc)
    expires = F.lit(params.now_utc + dt.timedelta(days=policy.INSIGHT_VALID_DAYS))
    keys = ["client_id", "metric_code", "period_end"]
    new = incoming.select(*keys, *[F.col(c).alias(f"n_{c}") for c in
                                   ("category", "severity", "title", "body", "data_json")],
                          F.lit(True).alias("_incoming"))
    old = stored.select(*INSIGHT_COLUMNS).withColumn("_stored", F.lit(True))
    both = old.join(new, keys, "full_outer")
    hit = F.col("_incoming").isNotNull()
    was = F.col("_stored").isNotNull()
    fresh_id = insight_id()
    return both.select(
        F.when(was, F.col("insight_id")).otherwise(fresh_id).alias("insight_id"),
        *keys[:2],
        F.when(was, F.col("category")).otherwise(F.col("n_category")).alias("category"),
        F.when(hit, F.col("n_severity")).otherwise(F.col("severity")).alias("severity"),
        F.when(hit, F.col("n_title")).otherwise(F.col("title")).alias("title"),
        F.when(hit, F.col("n_body")).otherwise(F.col("body")).alias("body"),
        F.when(hit, F.col("n_data_json")).otherwise(F.col("data_json")).alias("data_json"),
        "period_end",
        F.when(was, F.col("created_at")).otherwise(now).alias("created_at"),
        F.when(hit, expires).otherwise(F.col("expires_at")).alias("expires_at"),
        F.when(hit, F.lit(False)).otherwise(F.col("is_read")).alias("is_read"),
        F.when(was, F.col("read_at")).otherwise(F.lit(None).cast("timestamp")).alias("read_at"),
    )
