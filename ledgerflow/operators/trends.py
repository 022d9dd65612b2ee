"""Early warnings from the course of month-end figures.

The level detectors look at one day; these compare a month end with the ones before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.metrics import METRIC_COLUMNS

# Growth of the overdue share over three months, in percent: warning, critical.
OVERDUE_GROWTH = (10.0, 20.0)
# Growth of the cash conversion cycle over its half-year mean, in percent, and its length in days.
CYCLE_GROWTH, CYCLE_DAYS = (15.0, 30.0), 60.0
# Declining months in a row; a month declines at this percentage of the half-year mean or less.
DECLINING_MONTHS, DECLINE_PCT = (2, 3), 85
MONTHS_BEFORE = 6


def _growth(value: Column, base: Column) -> Column:
    """Percent growth, null unless the base is positive."""
    return F.when(base > 0, (value - base) * 100.0 / base)


def _declining_months(last: dt.date) -> Column:
    """Months in a row, up to that of ``last``, whose sales fell well below the half year before."""
    month_start = F.lit(last.replace(day=1))
    in_time = F.filter("sales_months", lambda m: m["month"] <= last.strftime("%Y-%m"))
    totals = F.map_from_entries(F.transform(in_time, lambda m: F.struct(m["month"], m["total_paise"])))
    first = F.add_months(F.to_date(F.concat(F.element_at(in_time, 1)["month"], F.lit("-01"))), -MONTHS_BEFORE)
    months = F.sequence(first, month_start, F.expr("interval 1 month"))
    sales = F.transform(months, lambda m: F.coalesce(
        F.try_element_at(totals, F.date_format(m, "yyyy-MM")), F.lit(0)).cast("decimal(20,0)"))
    # The half year before each month as a running sum, so the walk is linear in the months.
    start = F.struct(F.array_repeat(F.lit(0).cast("decimal(20,0)"), MONTHS_BEFORE).alias("before"),
                     F.lit(0).alias("streak"))

    def step(state: Column, total: Column) -> Column:
        base = F.aggregate(state["before"], F.lit(0).cast("decimal(24,0)"),
                           lambda acc, t: (acc + t).cast("decimal(24,0)"))
        declines = (base > 0) & (total * (100 * MONTHS_BEFORE) <= base * DECLINE_PCT)
        return F.struct(F.concat(F.slice(state["before"], 2, MONTHS_BEFORE - 1), F.array(total)).alias("before"),
                        F.when(declines, state["streak"] + 1).otherwise(F.lit(0)).alias("streak"))

    return F.when(F.size(in_time) > 0, F.aggregate(sales, start, step)["streak"]).otherwise(F.lit(0))


def trend_alerts(history: DataFrame, ends: list[dt.date]) -> DataFrame:
    """Worsening trends of every healthy client at the last of ``ends``.

    ``history`` has the wide metric row of each client (``client``) and month end (``day``);
    ``ends`` are the last month end and the six before it, in order.
    """
    last, quarter_ago = ends[-1], ends[-4]
    aging = F.col(METRIC_COLUMNS["receivables.aging_buckets"])
    overdue = F.when(aging["total"] != 0,
                     F.try_add(aging["b91_180"], aging["b180_plus"]).cast("double") * 100.0 / aging["total"].cast("double"))
    cycle = F.col(METRIC_COLUMNS["ccc.cash_conversion_cycle"])["value"]
    now = F.col("day") == F.lit(last)
    rows = history.groupBy("client").agg(
        F.max(F.when(now, ~F.col("failed"))).alias("healthy"),
        F.max(F.when(now, F.col("detectors_enabled"))).alias("enabled"),
        F.max(F.when(now, overdue)).alias("overdue"),
        F.max(F.when(F.col("day") == F.lit(quarter_ago), overdue)).alias("overdue_before"),
        F.max(F.when(now, cycle)).alias("cycle"), F.avg(F.when(~now, cycle)).alias("cycle_before"),
        F.max(F.when(now, _declining_months(last))).alias("months"))
    overdue_growth = _growth(F.col("overdue"), F.col("overdue_before"))
    cycle_growth = _growth(F.col("cycle"), F.col("cycle_before"))
    is_long = F.col("cycle") > CYCLE_DAYS
    tests = {
        "aging_deterioration": (overdue_growth, overdue_growth >= OVERDUE_GROWTH[1], overdue_growth >= OVERDUE_GROWTH[0]),
        "ccc_stretch": (cycle_growth, is_long & (cycle_growth >= CYCLE_GROWTH[1]),
                        is_long | (cycle_growth >= CYCLE_GROWTH[0])),
        "sales_decline": (F.col("months"), F.col("months") >= DECLINING_MONTHS[1], F.col("months") >= DECLINING_MONTHS[0]),
    }
    found = F.array(*(F.struct(F.lit(code).alias("detector_code"),
                               F.when(critical, "critical").when(warning, "warning").alias("severity"),
                               measure.cast("double").alias("measure"))
                      for code, (measure, critical, warning) in tests.items()))
    return (rows.where("healthy").select(F.col("client").alias("client_id"), "enabled", F.inline(found))
            .where(F.col("severity").isNotNull() & F.array_contains("enabled", F.col("detector_code")))
            .drop("enabled"))
