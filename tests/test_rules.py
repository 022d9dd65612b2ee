"""Row-level rules on small rows built here: money text, book dates, settings and categories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.functions.amounts import with_paise
from ledgerflow.functions.dates import with_book_date
from ledgerflow.functions.numbers import round_even
from ledgerflow.operators import settings as S
from ledgerflow.operators.insights import money_text, plain_rupees

AMOUNTS = [
    ("1,23,456.50", 12345650, False),
    ("1,234,567.50", 123456750, False),
    ("-50,000.00", -5000000, False),
    ("1234.50", 123450, False),
    ("5000", 500000, False),
    ("0", 0, False),
    ("100.5", 10050, False),
    ("100.999", 10099, False),
    ("10,00,00,000.00", 10000000000, False),
    (None, None, False),
    ("", None, False),
    ("   ", None, False),
    ("\t 12  ", 1200, False),
    ("abc", None, False),
    ("-", None, False),
    (".", 0, False),
    ("(500)", 50000, False),
    ("500 Cr", 50000, False),
    ("500 Dr", 50000, False),
    ("Rs. 500", 50, False),
    ("1e3", 1300, False),
    (".5", 50, False),
    ("1.2.3", None, True),
    ("Rs. 1,000.00", None, True),
    ("500-", None, True),
    ("--5", 500, False),
    ("INR -5.50", -450, False),
    ("500.00-", 50000, False),
    ("-INR -5.50", 450, False),
    ("5.-", 500, False),
    ("---5", None, True),
    ("INR -", None, True),
    ("5-5", None, True),
    ("5.5-", None, True),
    ("-92233720368547758.08", -(2**63), False),
    ("92233720368547758.07", 2**63 - 1, False),
    ("92233720368547758.08", None, True),
    ("INR -92233720368547759.99", -9223372036854775801, False),
    ("१२३", None, True),
    ("99999999999999999999", None, True),
]


def test_amount_rule(spark):
    rows = [(i, text) for i, (text, _, _) in enumerate(AMOUNTS)]
    df = with_paise(spark.createDataFrame(rows, "i int, amount string"), "amount", "paise", "rejected")
    got = {r["i"]: (r["paise"], r["rejected"]) for r in df.collect()}
    for i, (text, paise, rejected) in enumerate(AMOUNTS):
        assert got[i] == (paise, rejected), text


DATES = [
    ("2025-01-15", dt.date(2025, 1, 15)),
    ("2025-1-5", dt.date(2025, 1, 5)),
    ("2025/01/15", dt.date(2025, 1, 15)),
    (" 2025-01-15 ", dt.date(2025, 1, 15)),
    ("20250115", None),
    ("15-01-2025", None),
    ("2025-02-30", None),
    ("2024-02-29", dt.date(2024, 2, 29)),
    ("2025-01-15 10:00:00", None),
    ("2025-01", None),
    ("2025", None),
    ("", None),
]


def test_book_date_rule(spark):
    rows = [(i, text) for i, (text, _) in enumerate(DATES)]
    df = with_book_date(spark.createDataFrame(rows, "i int, date string"), "date", "day")
    got = {r["i"]: r["day"] for r in df.collect()}
    for i, (text, day) in enumerate(DATES):
        assert got[i] == day, text


def test_round_even_ties_and_display(spark):
    df = spark.createDataFrame([(0.125,), (2.5,), (-2.5,), (1.2345,)], "x double")
    got = [r[0] for r in df.select(round_even(F.col("x"), 2)).collect()]
    assert got == [0.12, 2.5, -2.5, 1.23]
    money = spark.createDataFrame([(10000000000,), (1234560000,), (-15000000,), (500000,), (5000,), (0,)],
                                  "p long")
    texts = [r[0] for r in money.select(money_text(F.col("p"))).collect()]
    assert texts == ["10.00Cr", "1.23Cr", "-1.50L", "5.00K", "50", "0"]
    plain = [r[0] for r in spark.createDataFrame([(12345650,), (0,), (-5000000,), (50,)], "p long")
             .select(plain_rupees(F.col("p"))).collect()]
    assert plain == ["123456.50", "0.00", "-50000.00", "0.50"]


def _settings(spark, rows):
    schema = ("client_id string, vertical string, vertical_source string, config_overrides string, "
              "currency string, fiscal_year_start_month int, created_at timestamp, updated_at timestamp")
    return S.resolve_settings(spark.createDataFrame(
        [(c, v, None, o, "INR", 4, None, None) for c, v, o in rows], schema))


def test_overrides_replace_or_extend(spark):
    resolved = _settings(spark, [
        ("plain", "services", None),
        ("extend", "services", '{"metrics": {"enabled": ["$inherit", "inventory.dio"]}}'),
        ("replace", "trading", '{"detectors": {"enabled": ["liquidity_shortfall", "payable_cliff"]}}'),
        ("broken", "agri", '{"metrics": {"enabled": ["$inherit"]'),
        ("odd", "Trading", None),
    ])
    got = {r["client_id"]: r for r in resolved.collect()}
    assert len(got["plain"]["metrics_enabled"]) == 13
    assert got["extend"]["metrics_enabled"][-1] == "inventory.dio" and len(got["extend"]["metrics_enabled"]) == 14
    assert got["replace"]["detectors_enabled"] == ["liquidity_shortfall", "payable_cliff"]
    assert len(got["broken"]["metrics_enabled"]) == 15
    assert got["odd"]["known"] is False and got["odd"]["metrics_enabled"] is None
    codes = S.enabled_codes(resolved).where("client_id = 'extend' and kind = 'metric'").count()
    assert codes == 14


def test_category_lookup_last_listed_wins(spark):
    resolved = _settings(spark, [
        ("c1", "manufacturing",
         '{"ledger_classification": {"cash": ["$inherit", "Petty Cash Fund", "Shared"],'
         ' "bank": ["Shared", "$inherit"], "sundry_debtors": ["Debtors - North"]}}'),
    ])
    lookup = {r["group_lower"]: r["category"] for r in S.category_lookup(resolved).collect()}
    assert lookup["petty cash fund"] == "cash"
    assert lookup["shared"] == "bank"
    assert lookup["debtors - north"] == "sundry_debtors"
    assert "sundry debtors" not in lookup
    assert lookup["factory expenses"] == "direct_expense"
    assert lookup["bank od a/c"] == "bank"

