"""Jobs that turn metrics and alert counts into sized, evidenced loan offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import loans as L
from ledgerflow.plans.context import portfolio


def _offers(spark: SparkSession, root: str, as_of=None, now=None, run_id=None):
    p = portfolio(spark, root, as_of=as_of, now=now, run_id=run_id)
    return p, p.offers


def loan_eligibility(spark: SparkSession, root: str, as_of=None, now=None, run_id=None) -> DataFrame:
    """Every loan rule of every product evaluated for each healthy client."""
    return L.loan_eligibility(_offers(spark, root, as_of, now, run_id)[1])


def score_loan_products(spark: SparkSession, root: str, as_of=None, now=None, run_id=None) -> DataFrame:
    """Products scoring at least 0.5 by passed rule weight, with confidence."""
    return L.score_loan_products(_offers(spark, root, as_of, now, run_id)[1])


def size_loans(spark: SparkSession, root: str, as_of=None, now=None, run_id=None) -> DataFrame:
    """Scored products sized from working capital or clean receivables, within product limits."""
    return L.size_loans(_offers(spark, root, as_of, now, run_id)[1])


def loan_evidence_chain(spark: SparkSession, root: str, as_of=None, now=None, run_id=None) -> DataFrame:
    """Ordered evidence behind each sized offer."""
    return L.loan_evidence_chain(_offers(spark, root, as_of, now, run_id)[1])


def recommend_loans(spark: SparkSession, root: str, as_of=None, now=None, run_id=None) -> DataFrame:
    """Loan recommendations with failed rules, rationale and validity."""
    p, offers = _offers(spark, root, as_of, now, run_id)
    return L.recommend_loans(offers, p.params)


RECO_OUTPUT = ["reco_id", "client_id", "product_type", "recommended_amount_paise", "confidence", "status",
               "valid_until", "created_at"]


def supersede_recommendations(spark: SparkSession, root: str, as_of=None, now=None, run_id=None) -> DataFrame:
    """The next loan recommendation table with earlier active offers of re-issued products expired."""
    p, offers = _offers(spark, root, as_of, now, run_id)
    recos = L.recommendations(offers, p.params)
    return L.supersede_recommendations(p.books.loan_recommendations, recos, p.params).select(*RECO_OUTPUT)
