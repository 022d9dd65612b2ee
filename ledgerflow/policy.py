"""Shipped policy: verticals, metric and detector codes, thresholds, loan products and
insight rules.

These are the values the analytics must reproduce; they are kept here as plain data and
turned into column expressions by the operators, so no settings table needs a shuffle.
"""

from __future__ import annotations

# Standard ledger categories and the account-group names that map to them, in the order
# in which a later category wins a name listed twice.
BASE_CATEGORY_GROUPS = (
    ("cash", ("Cash-in-Hand", "Cash")),
    ("bank", ("Bank Accounts", "Bank OD A/c", "Bank OCC A/c")),
    ("sundry_debtors", ("Sundry Debtors",)),
    ("sundry_creditors", ("Sundry Creditors",)),
    ("sales", ("Sales Accounts", "Sales")),
    ("purchase", ("Purchase Accounts", "Purchases")),
    ("direct_expense", ("Direct Expenses",)),
    ("indirect_expense", ("Indirect Expenses",)),
    ("fixed_asset", ("Fixed Assets",)),
    ("current_asset", ("Current Assets",)),
    ("current_liability", ("Current Liabilities", "Provisions")),
    ("capital", ("Capital Account", "Reserves & Surplus")),
    ("duties_taxes", ("Duties & Taxes",)),
    ("loans_advances", ("Loans & Advances (Asset)", "Secured Loans", "Unsecured Loans", "Loans (Liability)")),
)
STANDARD_CATEGORIES = tuple(c for c, _ in BASE_CATEGORY_GROUPS)

# Extra direct-expense group names of the manufacturing vertical.
MANUFACTURING_DIRECT_EXPENSES = ("Manufacturing Expenses", "Factory Expenses", "Power & Fuel", "Consumable Stores")

# Marker inside an override list that stands for the inherited list.
INHERIT = "$inherit"

# Metric codes of the base profile, then the two inventory metrics.
BASE_METRICS = (
    "receivables.dso",
    "receivables.aging_buckets",
    "receivables.concentration",
    "payables.dpo",
    "payables.aging_buckets",
    "payables.concentration",
    "cash_flow.net_operating",
    "cash_flow.burn_rate",
    "working_capital.current_ratio",
    "working_capital.net_working_capital",
    "revenue.monthly_trend",
    "revenue.mom_growth",
    "ccc.cash_conversion_cycle",
)
INVENTORY_METRICS = ("inventory.dio", "inventory.stock_turnover")
ALL_METRICS = BASE_METRICS + INVENTORY_METRICS

# Risk detectors of every vertical.
DETECTORS = (
    "liquidity_shortfall",
    "concentration_risk",
    "aging_deterioration",
    "payable_cliff",
    "sales_decline",
    "ccc_stretch",
)

# Metric list of each known vertical.
VERTICAL_METRICS = {
    "trading": ALL_METRICS,
    "manufacturing": ALL_METRICS,
    "agri": ALL_METRICS,
    "services": BASE_METRICS,
}
KNOWN_VERTICALS = tuple(VERTICAL_METRICS)

# Effective detector parameters: warning threshold, critical threshold, cooldown days,
# lookback months. A cooldown of 0 or less disables cooldown.
DETECTOR_PARAMS = {
    "liquidity_shortfall": (30.0, 15.0, 7, None),
    "concentration_risk": (60.0, 80.0, 14, None),
    "aging_deterioration": (15.0, 30.0, 14, None),
    "payable_cliff": (1.0, 0.5, 7, None),
    "sales_decline": (-10.0, -20.0, 14, 6),
    "ccc_stretch": (60.0, 90.0, 14, None),
}

# Unit of each metric.
METRIC_UNITS = {
    "receivables.dso": "days",
    "receivables.aging_buckets": "inr_paise",
    "receivables.concentration": "percent",
    "payables.dpo": "days",
    "payables.aging_buckets": "inr_paise",
    "payables.concentration": "percent",
    "cash_flow.net_operating": "inr_paise",
    "cash_flow.burn_rate": "days",
    "working_capital.current_ratio": "ratio",
    "working_capital.net_working_capital": "inr_paise",
    "revenue.monthly_trend": "inr_paise",
    "revenue.mom_growth": "percent",
    "ccc.cash_conversion_cycle": "days",
    "inventory.dio": "days",
    "inventory.stock_turnover": "ratio",
}

# Loan products: name, rules as (rule_code, limit, weight), sizing basis, minimum and
# maximum amount in paise. The basis multipliers are 0.75 of NWC and 0.80 of receivables
# that are at most 90 days old.
BASE_LOAN_PRODUCTS = (
    ("cash_credit",
     (("min_revenue_6m", 50000000.0, "0.30"), ("positive_nwc", None, "0.20"),
      ("dso_reasonable", 90.0, "0.20"), ("no_critical_alerts", None, "0.30")),
     "nwc", 10000000, 5000000000),
    ("invoice_discounting",
     (("min_receivables", 20000000.0, "0.40"), ("debtor_quality", 30.0, "0.30"),
      ("no_critical_alerts", None, "0.30")),
     "receivables", 5000000, 2000000000),
)
MANUFACTURING_LOAN_PRODUCTS = (
    ("purchase_finance",
     (("min_revenue_6m", 100000000.0, "0.30"), ("positive_nwc", None, "0.20"),
      ("healthy_inventory_turnover", 2.0, "0.20"), ("no_critical_alerts", None, "0.30")),
     None, 20000000, 3000000000),
)
NWC_MULTIPLIER = "0.75"
RECEIVABLES_MULTIPLIER = "0.80"
OFFER_VALID_DAYS = 30

# Insight grading: metric code, category, the figure graded, and rules tried in the order
# critical, warning, info as (severity, comparison, threshold); a None comparison always
# holds. A metric whose rules all fail gets no insight.
INSIGHT_RULES = (
    ("cash_flow.net_operating", "cash_flow", "value", (("critical", "<", 0.0), ("info", None, None))),
    ("cash_flow.burn_rate", "cash_flow", "runway_days",
     (("critical", "<", 30.0), ("warning", "<", 60.0), ("info", None, None))),
    ("payables.dpo", "payables", "value", (("warning", ">", 60.0), ("info", None, None))),
    ("payables.concentration", "payables", "top_3_pct", (("critical", ">=", 60.0), ("warning", ">=", 40.0))),
    ("receivables.dso", "receivables", "value",
     (("critical", ">", 90.0), ("warning", ">", 60.0), ("info", None, None))),
    ("receivables.concentration", "receivables", "top_3_pct",
     (("critical", ">=", 60.0), ("warning", ">=", 40.0))),
    ("working_capital.current_ratio", "working_capital", "value",
     (("critical", "<", 1.0), ("warning", "<", 1.2), ("info", None, None))),
    ("ccc.cash_conversion_cycle", "working_capital", "value",
     (("critical", ">", 90.0), ("warning", ">", 60.0), ("info", None, None))),
)
INSIGHT_VALID_DAYS = 30
