"""Loan eligibility, scoring, sizing, evidence and recommendations.

All of it is computed inside each client's wide metric row: the client's products and
their ordered rules are an array column, rules are evaluated with ``transform``, and
scores are exact decimal sums, so no join or shuffle is needed beyond the metric row.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow import policy
from ledgerflow.operators.detectors import _json_value
from ledgerflow.operators.metrics import METRIC_COLUMNS
from ledgerflow.operators.settings import products_column
from ledgerflow.params import RunParams

EVIDENCE_TYPE = "array<struct<source_type:string,source_id:string,description:string,value:string>>"


def _m(code: str) -> Column:
    return F.col(METRIC_COLUMNS[code])


def _rule_result(rule: Column) -> Column:
    """Whether a rule passes for the client in the surrounding row; missing figures fail."""
    code, limit = rule["rule_code"], rule["limit_value"]
    trend, nwc, dso = _m("revenue.monthly_trend"), _m("working_capital.net_working_capital"), _m("receivables.dso")
    aging = _m("receivables.aging_buckets")
    overdue_pct = F.when(aging["total"] != 0, F.try_add(aging["b91_180"], aging["b180_plus"]).cast("double")
                         * F.lit(100.0) / aging["total"].cast("double"))
    passed = (F.when(code == "min_revenue_6m", trend["total_paise"] >= limit)
              .when(code == "positive_nwc", nwc["nwc_paise"] > 0)
              .when(code == "dso_reasonable", dso["value"] <= limit)
              .when(code == "no_critical_alerts", F.col("alert_count") == 0)
              .when(code == "min_receivables", aging["total"] >= limit)
              .when(code == "debtor_quality", overdue_pct <= limit)
              .otherwise(F.lit(False)))
    figure = (F.when(code == "min_revenue_6m", trend["total_paise"].cast("double"))
              .when(code == "positive_nwc", nwc["nwc_paise"].cast("double"))
              .when(code == "dso_reasonable", dso["value"])
              .when(code == "no_critical_alerts", F.col("alert_count").cast("double"))
              .when(code == "min_receivables", aging["total"].cast("double"))
              .when(code == "debtor_quality", overdue_pct))
    detail = F.concat(F.coalesce(F.format_string("measured %.2f", figure), F.lit("no figure")),
                      F.coalesce(F.format_string(", limit %.2f", limit), F.lit("")))
    return F.struct(rule["position"].alias("position"), code.alias("rule_code"), rule["weight"].alias("weight"),
                    limit.alias("limit_value"), F.coalesce(passed, F.lit(False)).alias("passed"),
                    detail.alias("detail"))


def _score(rules: Column) -> tuple[Column, Column]:
    zero = F.lit(Decimal("0.00")).cast("decimal(10,2)")
    total = F.aggregate(rules, zero, lambda acc, r: (acc + r["weight"]).cast("decimal(10,2)"))
    won = F.aggregate(rules, zero, lambda acc, r: (acc + F.when(r["passed"], r["weight"]).otherwise(zero))
                      .cast("decimal(10,2)"))
    score = F.when(total > 0, (won / total).cast("decimal(10,4)"))
    return total, score


def _amount(product: Column) -> Column:
    basis = product["basis"]
    nwc = _m("working_capital.net_working_capital")["nwc_paise"]
    aging = _m("receivables.aging_buckets")
    clean = F.try_subtract(F.try_subtract(aging["total"], aging["b91_180"]), aging["b180_plus"])
    raw = (F.when(basis == "nwc", (nwc.cast("decimal(20,0)") * F.lit(Decimal(policy.NWC_MULTIPLIER))).cast("long"))
           .when(basis == "receivables",
                 (clean.cast("decimal(20,0)") * F.lit(Decimal(policy.RECEIVABLES_MULTIPLIER))).cast("long")))
    return raw


def with_offers(metrics: DataFrame, params: RunParams) -> DataFrame:
    """Add ``offers``: every product with evaluated rules, score, confidence and amount."""
    products = products_column(F.col("vertical"))

    def evaluate(p: Column) -> Column:
        rules = F.transform(p["rules"], _rule_result)
        return F.struct(p["product"].alias("product"), p["basis"].alias("basis"),
                        p["min_amount_paise"].alias("min_amount_paise"),
                        p["max_amount_paise"].alias("max_amount_paise"), rules.alias("rules"))

    evaluated = F.transform(products, evaluate)

    def scored(p: Column) -> Column:
        total, score = _score(p["rules"])
        confidence = (F.when(score >= Decimal("0.8"), "high").when(score >= Decimal("0.6"), "medium")
                      .otherwise("low"))
        raw = _amount(p)
        amount = F.when(raw > 0, F.greatest(p["min_amount_paise"], F.least(p["max_amount_paise"], raw)))
        return p.withField("total_weight", total).withField("score", score) \
            .withField("confidence", confidence).withField("amount_paise", amount)

    return metrics.withColumns({"offers": F.transform(evaluated, scored), "metric_evidence": _metric_evidence()})


def loan_eligibility(offers: DataFrame) -> DataFrame:
    rows = offers.select("client_id", F.explode("offers").alias("p"))
    return rows.select("client_id", F.col("p.product").alias("product"), F.explode("p.rules").alias("r")).select(
        "client_id", "product", F.col("r.position").alias("position"), F.col("r.rule_code").alias("rule_code"),
        F.col("r.passed").alias("passed"), F.col("r.weight").alias("weight"))


def _scored_rows(offers: DataFrame) -> DataFrame:
    rows = offers.select("client_id", "metric_evidence", F.explode("offers").alias("p")).select(
        "client_id", "metric_evidence", "p.*")
    return rows.where((F.col("total_weight") > 0) & (F.col("score") >= Decimal("0.5")))


def score_loan_products(offers: DataFrame) -> DataFrame:
    return _scored_rows(offers).select("client_id", "product", "score", "confidence")


def _sized_rows(offers: DataFrame) -> DataFrame:
    return _scored_rows(offers).where(F.col("amount_paise").isNotNull())


def best_offer() -> Column:
    """The largest sized offer of a row (ties: first product name), as a struct, or null."""
    sized = F.filter("offers", lambda o: (o["total_weight"] > 0) & (o["score"] >= Decimal("0.5"))
                     & o["amount_paise"].isNotNull())
    return F.array_min(F.transform(sized, lambda o: F.struct(
        (-o["amount_paise"]).alias("order"), o["product"].alias("product"), o["amount_paise"].alias("amount_paise"))))


def size_loans(offers: DataFrame) -> DataFrame:
    return _sized_rows(offers).select("client_id", "product", "score", "confidence", "amount_paise")


def _metric_evidence() -> Column:
    items = []
    for code, description in (
            ("revenue.monthly_trend", "Sales in the whole months of the period in paise"),
            ("working_capital.net_working_capital", "Net working capital in paise"),
            ("receivables.dso", "Days sales outstanding"),
            ("receivables.aging_buckets", "Receivables aging"),
            ("cash_flow.net_operating", "Net operating cash flow in paise")):
        value = _m(code)["value"]
        items.append(F.when(value.isNotNull(), F.struct(
            F.lit("metric").alias("source_type"), F.lit(code).alias("source_id"),
            F.lit(description).alias("description"), _json_value(value).alias("value"))))
    return F.array_compact(F.array(*items))


def _evidence() -> Column:
    computation = F.array(F.struct(
        F.lit("computation").alias("source_type"), F.col("product").alias("source_id"),
        F.format_string("Amount sized on the %s basis and clamped to the product range",
                        F.coalesce(F.col("basis"), F.lit("unknown"))).alias("description"),
        _json_value(F.col("amount_paise")).alias("value")))
    eligibility = F.transform(F.col("rules"), lambda r: F.struct(
        F.lit("eligibility").alias("source_type"), r["rule_code"].alias("source_id"),
        r["detail"].alias("description"), _json_value(r["passed"]).alias("value")))
    return F.concat(computation, eligibility, F.col("metric_evidence")).cast(EVIDENCE_TYPE)


def loan_evidence_chain(offers: DataFrame) -> DataFrame:
    rows = _sized_rows(offers).withColumn("evidence", _evidence())
    return rows.select("client_id", "product", "evidence",
                       F.transform("evidence", lambda e: e["source_type"]).alias("evidence_types"),
                       F.transform("evidence", lambda e: e["source_id"]).alias("evidence_ids"))


def recommendations(offers: DataFrame, params: RunParams) -> DataFrame:
    """Sized offers with failed rules, rationale, eligibility, evidence and validity."""
    failed = F.transform(F.filter("rules", lambda r: ~r["passed"]), lambda r: r["rule_code"])
    rationale = F.when(F.size(failed) == 0, F.format_string(
        "Meets every %s rule; score %s, %s confidence.", F.col("product"), F.col("score").cast("string"),
        F.col("confidence"))).otherwise(F.format_string(
            "Score %s (%s confidence) for %s; rules not met: %s.", F.col("score").cast("string"),
            F.col("confidence"), F.col("product"), F.array_join(failed, ", ")))
    eligibility = F.transform("rules", lambda r: F.struct(r["rule_code"].alias("rule_code"),
                                                          r["passed"].alias("passed"), r["weight"].alias("weight"),
                                                          r["detail"].alias("detail")))
    valid_until = F.lit(params.as_of + dt.timedelta(days=policy.OFFER_VALID_DAYS))
    return _sized_rows(offers).select(
        "client_id", "product", "amount_paise", "score", "confidence", failed.alias("failed_rules"),
        rationale.alias("rationale"), valid_until.alias("valid_until"), eligibility.alias("eligibility"),
        _evidence().alias("evidence"))


def recommend_loans(offers: DataFrame, params: RunParams) -> DataFrame:
    return recommendations(offers, params).select(
        "client_id", "product", "amount_paise", "score", "confidence", "failed_rules", "rationale", "valid_until")


def reco_id(run_id: str) -> Column:
    return F.sha2(F.to_json(F.struct(F.col("client_id").alias("c"), F.col("product_type").alias("p"),
                                     F.lit(run_id).alias("r"))), 256)


def supersede_recommendations(stored: DataFrame, recos: DataFrame, params: RunParams) -> DataFrame:
    """The next loan_recommendations table.

    Stored active offers of a client and product re-issued in this run become expired;
    the run's offers are added as active with an id fixed by client, product and run, so a
    replay changes nothing. Nothing expires by date.
    """
    incoming = recos.select(
        "client_id", F.col("product").alias("product_type"),
        F.col("amount_paise").alias("recommended_amount_paise"), "confidence", "rationale",
        F.to_json("evidence").alias("evidence_json"), F.to_json("eligibility").alias("eligibility_json"),
        F.lit("active").alias("status"), "valid_until", F.lit(params.now_utc).alias("created_at"),
        F.lit(params.run_id).alias("pipeline_run_id")).withColumn("reco_id", reco_id(params.run_id))
    issued = incoming.select("client_id", "product_type", F.col("reco_id").alias("_new_id"))
    marked = stored.join(issued, ["client_id", "product_type"], "left")
    expire = (F.col("status") == "active") & F.col("_new_id").isNotNull() & (F.col("reco_id") != F.col("_new_id"))
    current = marked.withColumn("status", F.when(expire, F.lit("expired")).otherwise(F.col("status"))).drop("_new_id")
    fresh = incoming.join(stored.select("reco_id"), "reco_id", "left_anti")
    return current.unionByName(fresh.select(*current.columns))
