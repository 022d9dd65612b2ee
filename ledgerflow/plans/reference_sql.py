"""DuckDB reference SQL of the jobs whose result a plain SQL statement can state.

Each constant computes what the job of the same (lower-case) name returns with its
default parameters (reporting day 2027-01-01, clock 2027-01-01 00:00 UTC), over the book
tables registered as views under their own names. The statements share the common
table expressions below: tenancy, resolved settings, money and date parsing, and the
failed-client test. Tests run each statement and the Spark job on the same tables and
compare the results.
"""

from __future__ import annotations

# White space removed around money and date text: the characters Python's str.strip
# removes, which are the Unicode White_Space characters plus the ASCII separators 1C-1F.
_WS = (r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
       r"\x{202F}\x{205F}\x{3000}]")

AS_OF = "DATE '2027-01-01'"
NOW = "TIMESTAMP '2027-01-01 00:00:00'"
RUN_ID = "run-20270101T000000Z"

_BASE_METRICS = ("receivables.dso", "receivables.aging_buckets", "receivables.concentration", "payables.dpo",
                 "payables.aging_buckets", "payables.concentration", "cash_flow.net_operating",
                 "cash_flow.burn_rate", "working_capital.current_ratio", "working_capital.net_working_capital",
                 "revenue.monthly_trend", "revenue.mom_growth", "ccc.cash_conversion_cycle")
_INVENTORY_METRICS = ("inventory.dio", "inventory.stock_turnover")
_DETECTORS = ("liquidity_shortfall", "concentration_risk", "aging_deterioration", "payable_cliff",
              "sales_decline", "ccc_stretch")


def _list(values) -> str:
    return "[" + ", ".join(f"'{v}'" for v in values) + "]"


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _paise(col: str, p: str) -> str:
    """Select-list items that read money text ``col``; ``{p}_paise`` and ``{p}_rejected`` are the results."""
    return f"""
      {_strip(col)} AS {p}_s,
      coalesce(starts_with({p}_s, '-'), false) AS {p}_neg,
      regexp_replace(CASE WHEN {p}_neg THEN substr({p}_s, 2) ELSE {p}_s END, '[^0-9.\\-]', '', 'g') AS {p}_c,
      ({col} IS NULL OR {p}_s = '') AS {p}_blank,
      coalesce(regexp_matches(regexp_replace({col}, '[0-9]', '', 'g'), '\\p{{Nd}}'), false) AS {p}_foreign,
      ({p}_c = '') AS {p}_empty,
      (length({p}_c) - length(replace({p}_c, '.', '')) > 1) AS {p}_dots,
      CASE WHEN split_part({p}_c, '.', 1) = '' THEN 0::HUGEINT
           ELSE try_cast(split_part({p}_c, '.', 1) AS HUGEINT) END AS {p}_whole,
      try_cast(rpad(left(split_part({p}_c, '.', 2), 2), 2, '0') AS HUGEINT) AS {p}_frac,
      try_cast(CASE WHEN {p}_neg THEN -1 ELSE 1 END * ({p}_whole * 100 + {p}_frac) AS BIGINT) AS {p}_value,
      coalesce(NOT {p}_blank AND ({p}_foreign OR (NOT {p}_empty AND ({p}_dots OR {p}_value IS NULL))), false)
        AS {p}_rejected,
      CASE WHEN NOT ({p}_blank OR {p}_rejected OR {p}_empty) THEN {p}_value END AS {p}_paise"""


def _date(col: str, out: str) -> str:
    return f"""
      {_strip(col)} AS {out}_s,
      CASE WHEN regexp_matches({out}_s, '^[0-9]{{4}}[-/][0-9]{{1,2}}[-/][0-9]{{1,2}}$')
            AND left({out}_s, 4) <> '0000'
           THEN try_cast(concat_ws('-', split_part(replace({out}_s, '/', '-'), '-', 1),
                                   lpad(split_part(replace({out}_s, '/', '-'), '-', 2), 2, '0'),
                                   lpad(split_part(replace({out}_s, '/', '-'), '-', 3), 2, '0')) AS DATE)
      END AS {out}"""


_OVERRIDE_LIST = """CASE WHEN ov IS NOT NULL AND json_type(ov, '{path}') = 'ARRAY'
            THEN json_extract_string(ov, '{path}[*]') END"""


def _resolved(inherited: str, override: str) -> str:
    return (f"CASE WHEN {override} IS NULL THEN {inherited} "
            f"WHEN list_contains({override}, '$inherit') "
            f"THEN list_concat({inherited}, list_filter({override}, lambda x: x <> '$inherit')) "
            f"ELSE {override} END")


_CATEGORIES = (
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
_MANUFACTURING_DIRECT = ("Manufacturing Expenses", "Factory Expenses", "Power & Fuel", "Consumable Stores")

_CATEGORY_ROWS = ",\n    ".join(f"('{c}', {i}, {_list(n)})" for i, (c, n) in enumerate(_CATEGORIES))

COMMON = f"""
clients AS (
  SELECT client_id FROM client_profiles UNION SELECT client_id FROM sync_records
),
named AS (
  SELECT DISTINCT client_id, tenant_id FROM sync_records WHERE tenant_id IS NOT NULL
),
tenants AS (
  SELECT c.client_id, coalesce(n.tenant_id, c.client_id) AS tenant_id
  FROM clients c LEFT JOIN named n ON n.client_id = c.client_id
),
prof_raw AS (
  SELECT client_id, vertical, CASE WHEN json_valid(config_overrides) THEN config_overrides END AS raw_ov
  FROM client_profiles
),
prof AS (
  SELECT client_id, vertical,
         vertical IN ('trading', 'manufacturing', 'agri', 'services') AS known,
         CASE WHEN json_type(raw_ov) = 'OBJECT' THEN raw_ov END AS ov
  FROM prof_raw
),
settings AS (
  SELECT client_id, vertical, known, ov,
    CASE WHEN known THEN {_resolved(
        f"CASE WHEN vertical = 'services' THEN {_list(_BASE_METRICS)} "
        f"ELSE {_list(_BASE_METRICS + _INVENTORY_METRICS)} END",
        _OVERRIDE_LIST.format(path="$.metrics.enabled"))} END AS metrics_enabled,
    CASE WHEN known THEN {_resolved(_list(_DETECTORS), _OVERRIDE_LIST.format(path="$.detectors.enabled"))}
    END AS detectors_enabled
  FROM prof
),
base_categories(category, pos, names) AS (
  VALUES
    {_CATEGORY_ROWS}
),
category_names AS (
  SELECT s.client_id, b.category, b.pos,
    {_resolved(
        f"CASE WHEN s.vertical = 'manufacturing' AND b.category = 'direct_expense' "
        f"THEN list_concat(b.names, {_list(_MANUFACTURING_DIRECT)}) ELSE b.names END",
        "CASE WHEN s.ov IS NOT NULL AND json_type(s.ov, '$.ledger_classification.' || b.category) = 'ARRAY' "
        "THEN json_extract_string(json_extract(s.ov, '$.ledger_classification.' || b.category), '$[*]') END")} AS names
  FROM settings s CROSS JOIN base_categories b
  WHERE s.known
),
category_lookup AS (
  SELECT client_id, lower(name) AS group_lower, arg_max(category, pos) AS category
  FROM (SELECT client_id, category, pos, unnest(names) AS name FROM category_names)
  WHERE name IS NOT NULL AND name <> '$inherit'
  GROUP BY client_id, lower(name)
),
vrows AS (
  SELECT t.client_id, v.*, {_paise("v.amount", "a")}, {_date("v.date", "voucher_date")}
  FROM vouchers v JOIN tenants t ON v.tenant_id = t.tenant_id
),
lrows AS (
  SELECT t.client_id, l.*, {_paise("l.opening_balance", "o")}, {_paise("l.closing_balance", "c")}
  FROM ledgers l JOIN tenants t ON l.tenant_id = t.tenant_id
),
classified AS (
  SELECT l.client_id, l.id AS ledger_id, l.ledger_guid, l.name, l.parent AS source_parent,
    l.ledger_type AS source_type_name,
    coalesce(ct.category, cp.category,
             CASE WHEN contains(lower(l.name), 'cash') AND NOT contains(lower(l.name), 'discount') THEN 'cash' END,
             CASE WHEN contains(lower(l.name), 'bank') THEN 'bank' END,
             'other') AS standard_category,
    l.o_paise AS opening_balance_paise, l.c_paise AS closing_balance_paise,
    l.o_rejected OR l.c_rejected AS balance_rejected
  FROM lrows l
  JOIN settings s ON s.client_id = l.client_id AND s.known
  LEFT JOIN category_lookup ct ON ct.client_id = l.client_id AND ct.group_lower = lower(l.ledger_type)
  LEFT JOIN category_lookup cp ON cp.client_id = l.client_id AND cp.group_lower = lower(l.parent)
),
mart_vouchers AS (
  SELECT v.client_id, v.id, v.voucher_guid, v.voucher_type, v.voucher_number, v.date, v.voucher_date,
    coalesce(v.party, '') AS party, coalesce(v.a_paise, 0) AS amount_paise,
    coalesce(v.narration, '') AS narration, v.company_guid
  FROM vrows v JOIN settings s ON s.client_id = v.client_id AND s.known
  WHERE NOT v.a_rejected
),
mart_ledgers AS (
  SELECT client_id, ledger_id, ledger_guid, name, standard_category,
    standard_category = 'bank' AS is_bank_account, standard_category = 'cash' AS is_cash_account,
    coalesce(opening_balance_paise, 0) AS opening_balance_paise,
    coalesce(closing_balance_paise, 0) AS closing_balance_paise
  FROM classified
),
failed AS (
  SELECT client_id FROM vrows WHERE a_rejected
  UNION SELECT client_id FROM classified WHERE balance_rejected
),
healthy AS (
  SELECT s.* FROM settings s WHERE s.known AND s.client_id NOT IN (SELECT client_id FROM failed)
),
period_terms AS (
  SELECT client_id,
    sum(CASE WHEN voucher_type = 'Sales' THEN amount_paise ELSE 0 END)::BIGINT AS sales,
    sum(CASE WHEN voucher_type = 'Purchase' THEN amount_paise ELSE 0 END)::BIGINT AS purchases,
    sum(CASE WHEN voucher_type = 'Receipt' THEN amount_paise ELSE 0 END)::BIGINT AS inflows,
    sum(CASE WHEN voucher_type = 'Payment' THEN amount_paise ELSE 0 END)::BIGINT AS outflows,
    count(DISTINCT CASE WHEN voucher_type = 'Payment' THEN strftime(voucher_date, '%Y-%m') END) AS pay_months
  FROM mart_vouchers
  WHERE voucher_date BETWEEN {AS_OF} - INTERVAL 180 DAY AND {AS_OF}
  GROUP BY client_id
),
balance_terms AS (
  SELECT client_id,
    sum(CASE WHEN standard_category = 'sundry_debtors' THEN closing_balance_paise ELSE 0 END)::BIGINT AS ar,
    sum(CASE WHEN standard_category = 'sundry_creditors' THEN abs(closing_balance_paise) ELSE 0 END)::BIGINT AS ap,
    sum(CASE WHEN standard_category IN ('cash', 'bank') THEN closing_balance_paise ELSE 0 END)::BIGINT AS cash,
    sum(CASE WHEN standard_category = 'current_asset'
              AND (contains(lower(name), 'stock') OR contains(lower(name), 'inventory'))
             THEN closing_balance_paise ELSE 0 END)::BIGINT AS stock,
    sum(CASE WHEN standard_category IN ('cash', 'bank', 'sundry_debtors', 'current_asset', 'loans_advances')
             THEN closing_balance_paise ELSE 0 END)::BIGINT AS ca,
    sum(CASE WHEN standard_category IN ('sundry_creditors', 'current_liability', 'duties_taxes')
             THEN abs(closing_balance_paise) ELSE 0 END)::BIGINT AS cl
  FROM mart_ledgers GROUP BY client_id
),
terms AS (
  SELECT h.client_id, h.vertical, h.metrics_enabled, h.detectors_enabled,
    coalesce(p.sales, 0) AS sales, coalesce(p.purchases, 0) AS purchases,
    coalesce(p.inflows, 0) AS inflows, coalesce(p.outflows, 0) AS outflows,
    coalesce(p.pay_months, 0) AS pay_months,
    coalesce(b.ar, 0) AS ar, coalesce(b.ap, 0) AS ap, coalesce(b.cash, 0) AS cash,
    coalesce(b.stock, 0) AS stock, coalesce(b.ca, 0) AS ca, coalesce(b.cl, 0) AS cl
  FROM healthy h
  LEFT JOIN period_terms p ON p.client_id = h.client_id
  LEFT JOIN balance_terms b ON b.client_id = h.client_id
)"""


def _with(select: str) -> str:
    return f"WITH {COMMON}\n{select}\n"


def _metric(code: str, select: str) -> str:
    return _with(f"{select}\nFROM terms WHERE list_contains(metrics_enabled, '{code}')")


CLIENT_TENANTS = _with("SELECT client_id, tenant_id FROM tenants")

CLIENT_BOOKS = _with(
    "SELECT t.client_id, v.id, v.tenant_id, v.voucher_guid, v.voucher_type, v.date, v.party, v.amount, "
    "v.received_at FROM vouchers v JOIN tenants t ON v.tenant_id = t.tenant_id")

_ENTITY_IDS = """
ids AS (
  SELECT 'voucher' AS entity_type, tenant_id, id FROM vouchers
  UNION ALL SELECT 'ledger', tenant_id, id FROM ledgers
  UNION ALL SELECT 'account_group', tenant_id, id FROM account_groups
  UNION ALL SELECT 'stock_item', tenant_id, id FROM stock_items
),
marks AS (
  SELECT client_id, entity_type, max(last_synced_id) AS last_synced_id, max(last_synced_at) AS last_synced_at
  FROM sync_watermarks GROUP BY client_id, entity_type
),
grid AS (
  SELECT DISTINCT p.client_id, e.entity_type FROM client_profiles p
  CROSS JOIN (VALUES ('voucher'), ('ledger'), ('account_group'), ('stock_item')) e(entity_type)
),
fresh AS (
  SELECT t.client_id, i.entity_type, count(*) AS n, max(i.id) AS max_id
  FROM ids i JOIN tenants t ON i.tenant_id = t.tenant_id
  LEFT JOIN marks m ON m.client_id = t.client_id AND m.entity_type = i.entity_type
  WHERE i.id > coalesce(m.last_synced_id, 0)
  GROUP BY t.client_id, i.entity_type
),
new_rows AS (
  SELECT g.client_id, g.entity_type, coalesce(f.n, 0)::BIGINT AS n, f.max_id
  FROM grid g LEFT JOIN fresh f ON f.client_id = g.client_id AND f.entity_type = g.entity_type
)"""

NEW_ROWS = f"WITH {COMMON},{_ENTITY_IDS}\nSELECT client_id, entity_type, n, max_id FROM new_rows\n"

CHANGED_CLIENTS = (f"WITH {COMMON},{_ENTITY_IDS}\nSELECT client_id, sum(n)::BIGINT AS total FROM new_rows "
                   "GROUP BY client_id HAVING sum(n) > 0\n")

ADVANCE_WATERMARKS = f"""WITH {COMMON},{_ENTITY_IDS}
SELECT n.client_id, n.entity_type,
  CASE WHEN n.n > 0 THEN n.max_id ELSE coalesce(m.last_synced_id, 0) END AS last_synced_id,
  CASE WHEN n.n > 0 THEN {NOW} ELSE coalesce(m.last_synced_at, {NOW}) END AS last_synced_at
FROM new_rows n LEFT JOIN marks m ON m.client_id = n.client_id AND m.entity_type = n.entity_type
UNION ALL
SELECT client_id, entity_type, last_synced_id, last_synced_at FROM marks
WHERE client_id NOT IN (SELECT client_id FROM client_profiles)
"""

CLIENT_SETTINGS = _with("SELECT client_id, vertical, known, metrics_enabled, detectors_enabled FROM settings")

ENABLED_CODES = _with(f"""
SELECT DISTINCT client_id, 'metric' AS kind, code FROM (
  SELECT client_id, unnest(metrics_enabled) AS code FROM settings WHERE known)
WHERE code IN (SELECT unnest({_list(_BASE_METRICS + _INVENTORY_METRICS)}))
UNION ALL
SELECT DISTINCT client_id, 'detector' AS kind, code FROM (
  SELECT client_id, unnest(detectors_enabled) AS code FROM settings WHERE known)
WHERE code IN (SELECT unnest({_list(_DETECTORS)}))""")

CATEGORY_LOOKUP = _with("SELECT client_id, group_lower, category FROM category_lookup")

NORMALIZE_AMOUNTS = _with("SELECT client_id, id, amount, a_paise AS amount_paise, a_rejected AS rejected FROM vrows")

AMOUNT_REJECTS = _with("""
SELECT client_id, 'vouchers' AS source, id AS row_id, 'amount' AS column_name, amount AS raw
FROM vrows WHERE a_rejected
UNION ALL
SELECT client_id, 'ledgers', id, 'opening_balance', opening_balance FROM lrows WHERE o_rejected
UNION ALL
SELECT client_id, 'ledgers', id, 'closing_balance', closing_balance FROM lrows WHERE c_rejected""")

CLASSIFY_LEDGERS = _with("""
SELECT client_id, ledger_id, ledger_guid, name, source_parent, source_type_name, standard_category,
  standard_category = 'bank' AS is_bank_account, standard_category = 'cash' AS is_cash_account,
  opening_balance_paise, closing_balance_paise
FROM classified""")

MART_VOUCHERS = _with("SELECT * FROM mart_vouchers")

MART_LEDGERS = _with("SELECT * FROM mart_ledgers")

def _party_ctes(prefix: str = "", where: str = "true") -> str:
    """Party activity and roles of the voucher rows that satisfy ``where``, named with ``prefix``."""
    return f"""
{prefix}party_rows AS (
  SELECT v.client_id, {_strip("v.party")} AS canonical_name, v.voucher_type, v.date
  FROM vrows v JOIN settings s ON s.client_id = v.client_id AND s.known
  WHERE v.party IS NOT NULL AND {where}
),
{prefix}party_groups AS (
  SELECT client_id, canonical_name, list_sort(list_distinct(list(voucher_type))) AS types,
    min(CASE WHEN date <> '' THEN date END) AS first_text, max(CASE WHEN date <> '' THEN date END) AS last_text
  FROM {prefix}party_rows WHERE canonical_name <> '' GROUP BY client_id, canonical_name
),
{prefix}party_dates AS (
  SELECT client_id, canonical_name, types, {_date("first_text", "first_d")}, {_date("last_text", "last_d")}
  FROM {prefix}party_groups
),
{prefix}party_activity AS (
  SELECT client_id, canonical_name, types, first_d AS first_seen_date,
    CASE WHEN first_d IS NOT NULL THEN last_d END AS last_seen_date, [canonical_name] AS aliases
  FROM {prefix}party_dates
),
{prefix}party_roles AS (
  SELECT client_id, canonical_name,
    CASE WHEN list_has_any(types, ['Sales', 'Receipt', 'Debit Note'])
          AND list_has_any(types, ['Purchase', 'Payment', 'Credit Note']) THEN 'both'
         WHEN list_has_any(types, ['Sales', 'Receipt', 'Debit Note']) THEN 'customer'
         WHEN list_has_any(types, ['Purchase', 'Payment', 'Credit Note']) THEN 'supplier'
         ELSE 'unknown' END AS party_type,
    first_seen_date, last_seen_date
  FROM {prefix}party_activity
)"""


_PARTY_ACTIVITY = _party_ctes()

PARTY_ACTIVITY = (f"WITH {COMMON},{_PARTY_ACTIVITY}\nSELECT client_id, canonical_name, types, first_seen_date, "
                  "last_seen_date, aliases FROM party_activity\n")

PARTY_ROLES = f"""WITH {COMMON},{_PARTY_ACTIVITY}
SELECT client_id, canonical_name, party_type, first_seen_date, last_seen_date FROM party_roles
"""

_CUTOFF = "TIMESTAMPTZ '2026-12-01 00:00:00+00'"

MERGE_PARTIES = f"""WITH {COMMON},{_PARTY_ACTIVITY},{_party_ctes("early_", f"v.received_at < {_CUTOFF}")}
SELECT coalesce(c.client_id, n.client_id) AS client_id, coalesce(c.canonical_name, n.canonical_name) AS canonical_name,
  CASE WHEN c.client_id IS NOT NULL THEN c.party_type ELSE n.party_type END AS party_type,
  CASE WHEN c.client_id IS NOT NULL THEN c.first_seen_date ELSE n.first_seen_date END AS first_seen_date,
  greatest(c.last_seen_date, n.last_seen_date) AS last_seen_date
FROM early_party_roles c
FULL OUTER JOIN party_roles n ON n.client_id = c.client_id AND n.canonical_name = c.canonical_name
"""

MERGE_LEDGERS = _with(f"""
, early AS (
  SELECT c.* FROM classified c JOIN ledgers l ON l.id = c.ledger_id AND l.received_at < {_CUTOFF}
)
SELECT coalesce(e.client_id, n.client_id) AS client_id, coalesce(e.ledger_id, n.ledger_id) AS ledger_id,
  CASE WHEN e.client_id IS NOT NULL THEN e.name ELSE n.name END AS name,
  CASE WHEN n.client_id IS NOT NULL THEN n.standard_category ELSE e.standard_category END AS standard_category,
  CASE WHEN n.client_id IS NOT NULL THEN n.standard_category ELSE e.standard_category END = 'bank' AS is_bank_account,
  CASE WHEN n.client_id IS NOT NULL THEN n.standard_category ELSE e.standard_category END = 'cash' AS is_cash_account,
  CASE WHEN n.client_id IS NOT NULL THEN n.opening_balance_paise ELSE e.opening_balance_paise END
    AS opening_balance_paise,
  CASE WHEN n.client_id IS NOT NULL THEN n.closing_balance_paise ELSE e.closing_balance_paise END
    AS closing_balance_paise,
  CASE WHEN n.client_id IS NOT NULL THEN {NOW} ELSE TIMESTAMP '2026-12-01 00:00:00' END AS updated_at
FROM early e FULL OUTER JOIN classified n ON n.client_id = e.client_id AND n.ledger_id = e.ledger_id""")


def _by_party(kind: str, first: str, last: str) -> str:
    return _with(f"""
SELECT client_id, party, sum(amount_paise)::BIGINT AS total_paise, count(*) AS voucher_count,
  min(date) AS {first}, max(date) AS {last}
FROM mart_vouchers WHERE voucher_type = '{kind}' AND party <> ''
GROUP BY client_id, party""")


SALES_BY_PARTY = _by_party("Sales", "first_sale_date", "last_sale_date")
PURCHASES_BY_PARTY = _by_party("Purchase", "first_purchase_date", "last_purchase_date")

MONTHLY_SUMMARY = _with("""
SELECT client_id, voucher_type, strftime(voucher_date, '%Y-%m') AS month,
  sum(amount_paise)::BIGINT AS total_paise, count(*) AS voucher_count
FROM mart_vouchers WHERE voucher_date IS NOT NULL
GROUP BY client_id, voucher_type, strftime(voucher_date, '%Y-%m')""")

RECEIVABLES_DSO = _metric("receivables.dso", """
SELECT client_id, CASE WHEN sales > 0 THEN ar::DOUBLE * 180 / sales::DOUBLE END AS value,
  ar AS ar_paise, sales AS sales_paise""")

PAYABLES_DPO = _metric("payables.dpo", """
SELECT client_id, CASE WHEN purchases > 0 THEN ap::DOUBLE * 180 / purchases::DOUBLE END AS value,
  ap AS ap_paise, purchases AS purchases_paise""")

NET_OPERATING_CASH_FLOW = _metric("cash_flow.net_operating", """
SELECT client_id, (inflows - outflows)::DOUBLE AS value, inflows AS inflows_paise, outflows AS outflows_paise,
  sales AS sales_paise, purchases AS purchases_paise, inflows - outflows AS net_cf_paise""")

BURN_RATE_RUNWAY = _with("""
SELECT client_id,
  CASE WHEN outflows::DOUBLE / pay_months > 0 THEN cash::DOUBLE / ((outflows::DOUBLE / pay_months) / 30) END AS value,
  trunc(outflows::DOUBLE / pay_months)::BIGINT AS monthly_burn_paise, cash AS cash_on_hand_paise,
  CASE WHEN outflows::DOUBLE / pay_months > 0 THEN cash::DOUBLE / ((outflows::DOUBLE / pay_months) / 30) END
    AS runway_days
FROM terms WHERE list_contains(metrics_enabled, 'cash_flow.burn_rate') AND pay_months > 0""")

CURRENT_RATIO = _metric("working_capital.current_ratio", """
SELECT client_id, CASE WHEN cl > 0 THEN round_even(ca::DOUBLE / cl::DOUBLE * 10000, 0) / 10000 END AS value,
  ca AS current_assets_paise, cl AS current_liabilities_paise""")

NET_WORKING_CAPITAL = _metric("working_capital.net_working_capital", """
SELECT client_id, (ca - cl)::DOUBLE AS value, ca AS current_assets_paise, cl AS current_liabilities_paise,
  ca - cl AS nwc_paise""")

INVENTORY_DIO = _metric("inventory.dio", """
SELECT client_id,
  CASE WHEN purchases > 0 THEN round_even(stock::DOUBLE * 180 / purchases::DOUBLE * 100, 0) / 100 END AS value,
  stock AS stock_paise, purchases AS purchases_paise""")

STOCK_TURNOVER = _metric("inventory.stock_turnover", """
SELECT client_id,
  CASE WHEN stock > 0 THEN round_even(purchases::DOUBLE / stock::DOUBLE * 10000, 0) / 10000 END AS value,
  stock AS stock_paise, purchases AS purchases_paise""")


def _aging(code: str, kind: str) -> str:
    return _with(f"""
, aging AS (
  SELECT client_id,
    sum(CASE WHEN {AS_OF} - voucher_date <= 30 THEN amount_paise ELSE 0 END)::BIGINT AS b0_30,
    sum(CASE WHEN {AS_OF} - voucher_date BETWEEN 31 AND 60 THEN amount_paise ELSE 0 END)::BIGINT AS b31_60,
    sum(CASE WHEN {AS_OF} - voucher_date BETWEEN 61 AND 90 THEN amount_paise ELSE 0 END)::BIGINT AS b61_90,
    sum(CASE WHEN {AS_OF} - voucher_date BETWEEN 91 AND 180 THEN amount_paise ELSE 0 END)::BIGINT AS b91_180,
    sum(CASE WHEN {AS_OF} - voucher_date > 180 THEN amount_paise ELSE 0 END)::BIGINT AS b180_plus
  FROM mart_vouchers WHERE voucher_type = '{kind}' AND voucher_date IS NOT NULL GROUP BY client_id
)
SELECT t.client_id, NULL::DOUBLE AS value,
  coalesce(a.b0_30, 0) AS b0_30, coalesce(a.b31_60, 0) AS b31_60, coalesce(a.b61_90, 0) AS b61_90,
  coalesce(a.b91_180, 0) AS b91_180, coalesce(a.b180_plus, 0) AS b180_plus,
  (coalesce(a.b0_30, 0) + coalesce(a.b31_60, 0) + coalesce(a.b61_90, 0) + coalesce(a.b91_180, 0)
   + coalesce(a.b180_plus, 0))::BIGINT AS total
FROM terms t LEFT JOIN aging a ON a.client_id = t.client_id
WHERE list_contains(t.metrics_enabled, '{code}')""")


RECEIVABLES_AGING = _aging("receivables.aging_buckets", "Sales")
PAYABLES_AGING = _aging("payables.aging_buckets", "Purchase")

_METRIC_CTES = f"""
sales_months AS (
  SELECT client_id, strftime(voucher_date, '%Y-%m') AS month, sum(amount_paise)::BIGINT AS total_paise,
    count(*) AS voucher_count
  FROM mart_vouchers WHERE voucher_type = 'Sales' AND voucher_date IS NOT NULL
  GROUP BY client_id, strftime(voucher_date, '%Y-%m')
),
trend AS (
  SELECT t.client_id,
    coalesce(sum(m.total_paise), 0)::BIGINT AS total_paise,
    coalesce(list(struct_pack(month := m.month, total_paise := m.total_paise, voucher_count := m.voucher_count)
                  ORDER BY m.month) FILTER (WHERE m.month IS NOT NULL), []) AS months
  FROM terms t LEFT JOIN sales_months m ON m.client_id = t.client_id
    AND m.month BETWEEN strftime({AS_OF} - INTERVAL 180 DAY, '%Y-%m') AND strftime({AS_OF}, '%Y-%m')
  GROUP BY t.client_id
),
growth_rows AS (
  SELECT client_id, month, total_paise AS current_paise,
    lag(total_paise) OVER (PARTITION BY client_id ORDER BY month) AS previous_paise,
    row_number() OVER (PARTITION BY client_id ORDER BY month) AS k
  FROM sales_months
),
growth AS (
  SELECT t.client_id,
    coalesce(list(struct_pack(
        month := g.month,
        growth_pct := CASE WHEN g.previous_paise > 0 THEN
          round_even((g.current_paise - g.previous_paise)::DOUBLE * 100 / g.previous_paise::DOUBLE * 100, 0) / 100
        END,
        current_paise := g.current_paise, previous_paise := g.previous_paise) ORDER BY g.month)
      FILTER (WHERE g.k > 1), []) AS growth_series
  FROM terms t LEFT JOIN growth_rows g ON g.client_id = t.client_id
  GROUP BY t.client_id
),
party_share AS (
  SELECT client_id, kind, party, total_paise, voucher_count,
    sum(total_paise) OVER (PARTITION BY client_id, kind) AS all_paise,
    row_number() OVER (PARTITION BY client_id, kind ORDER BY total_paise DESC, party) AS r
  FROM (
    SELECT client_id, voucher_type AS kind, party, sum(amount_paise)::BIGINT AS total_paise, count(*) AS voucher_count
    FROM mart_vouchers WHERE voucher_type IN ('Sales', 'Purchase') AND party <> ''
    GROUP BY client_id, voucher_type, party)
),
concentration AS (
  SELECT t.client_id, k.kind,
    coalesce(max(p.all_paise), 0)::BIGINT AS total_paise,
    coalesce(list(struct_pack(party := p.party, total_paise := p.total_paise,
                  percentage := round_even(p.total_paise::DOUBLE * 100 / p.all_paise::DOUBLE * 100, 0) / 100,
                  voucher_count := p.voucher_count) ORDER BY p.r)
             FILTER (WHERE p.r <= 10 AND p.all_paise > 0), []) AS top_parties,
    sum(CASE WHEN p.r <= 3 AND p.all_paise > 0 THEN
        round_even(p.total_paise::DOUBLE * 100 / p.all_paise::DOUBLE * 100, 0) END) AS top3_hundredths
  FROM terms t CROSS JOIN (VALUES ('Sales'), ('Purchase')) k(kind)
  LEFT JOIN party_share p ON p.client_id = t.client_id AND p.kind = k.kind
  GROUP BY t.client_id, k.kind
),
aging AS (
  SELECT t.client_id, k.kind,
    coalesce(sum(CASE WHEN {AS_OF} - v.voucher_date <= 30 THEN v.amount_paise END), 0)::BIGINT AS b0_30,
    coalesce(sum(CASE WHEN {AS_OF} - v.voucher_date BETWEEN 31 AND 60 THEN v.amount_paise END), 0)::BIGINT AS b31_60,
    coalesce(sum(CASE WHEN {AS_OF} - v.voucher_date BETWEEN 61 AND 90 THEN v.amount_paise END), 0)::BIGINT AS b61_90,
    coalesce(sum(CASE WHEN {AS_OF} - v.voucher_date BETWEEN 91 AND 180 THEN v.amount_paise END), 0)::BIGINT
      AS b91_180,
    coalesce(sum(CASE WHEN {AS_OF} - v.voucher_date > 180 THEN v.amount_paise END), 0)::BIGINT AS b180_plus,
    coalesce(sum(v.amount_paise), 0)::BIGINT AS total
  FROM terms t CROSS JOIN (VALUES ('Sales'), ('Purchase')) k(kind)
  LEFT JOIN mart_vouchers v ON v.client_id = t.client_id AND v.voucher_type = k.kind AND v.voucher_date IS NOT NULL
  GROUP BY t.client_id, k.kind
),
cycle AS (
  SELECT client_id,
    CASE WHEN sales > 0 THEN ar::DOUBLE * 180 / sales::DOUBLE END AS dso,
    CASE WHEN purchases > 0 THEN ap::DOUBLE * 180 / purchases::DOUBLE END AS dpo,
    CASE WHEN purchases > 0 THEN stock::DOUBLE * 180 / purchases::DOUBLE ELSE 0 END AS dio
  FROM terms
),
cycle_value AS (
  SELECT client_id, dso, dio, dpo, CASE WHEN dso IS NOT NULL AND dpo IS NOT NULL THEN dso + dio - dpo END AS ccc
  FROM cycle
),
burn AS (
  SELECT client_id, outflows::DOUBLE / pay_months AS rate, cash
  FROM terms WHERE pay_months > 0
)"""


def _metrics(select: str) -> str:
    return f"WITH {COMMON},{_METRIC_CTES}\n{select}\n"


def _r2(x: str) -> str:
    return f"round_even(({x}) * 100, 0) / 100"


def _concentration(code: str, kind: str) -> str:
    return _metrics(f"""
SELECT c.client_id,
  CASE WHEN c.total_paise > 0 THEN c.top3_hundredths / 100 ELSE 0.0 END AS value,
  CASE WHEN c.total_paise > 0 THEN c.top3_hundredths / 100 END AS top_3_pct,
  c.total_paise, c.top_parties
FROM concentration c JOIN terms t ON t.client_id = c.client_id
WHERE c.kind = '{kind}' AND list_contains(t.metrics_enabled, '{code}')""")


RECEIVABLES_CONCENTRATION = _concentration("receivables.concentration", "Sales")
PAYABLES_CONCENTRATION = _concentration("payables.concentration", "Purchase")

MONTHLY_REVENUE_TREND = _metrics("""
SELECT r.client_id, r.total_paise::DOUBLE AS value, r.total_paise, r.months
FROM trend r JOIN terms t ON t.client_id = r.client_id
WHERE list_contains(t.metrics_enabled, 'revenue.monthly_trend')""")

MOM_REVENUE_GROWTH = _metrics("""
SELECT g.client_id, CASE WHEN len(g.growth_series) > 0 THEN g.growth_series[-1].growth_pct END AS value,
  g.growth_series
FROM growth g JOIN terms t ON t.client_id = g.client_id
WHERE list_contains(t.metrics_enabled, 'revenue.mom_growth')""")

CASH_CONVERSION_CYCLE = _metrics(f"""
SELECT c.client_id, {_r2("c.ccc")} AS value,
  CASE WHEN c.dso <> 0 THEN {_r2("c.dso")} END AS dso,
  CASE WHEN c.dio <> 0 THEN {_r2("c.dio")} END AS dio,
  CASE WHEN c.dpo <> 0 THEN {_r2("c.dpo")} END AS dpo,
  CASE WHEN c.ccc <> 0 THEN {_r2("c.ccc")} END AS ccc
FROM cycle_value c JOIN terms t ON t.client_id = c.client_id
WHERE list_contains(t.metrics_enabled, 'ccc.cash_conversion_cycle')""")


_DETECTOR_BODIES: dict[str, str] = {}


def _detector(code: str, metric_codes: tuple[str, ...], select: str) -> str:
    enabled = " AND ".join(f"list_contains(t.metrics_enabled, '{m}')" for m in metric_codes)
    body = select.replace("{ENABLED}", f"list_contains(t.detectors_enabled, '{code}') AND {enabled}")
    _DETECTOR_BODIES[code] = body
    return _metrics(body)


LIQUIDITY_SHORTFALL = _detector("liquidity_shortfall", ("cash_flow.burn_rate",), """
SELECT client_id, severity, runway_days, cash_on_hand_paise, monthly_burn_paise FROM (
  SELECT t.client_id, b.cash::DOUBLE / (b.rate / 30) AS runway_days, b.cash AS cash_on_hand_paise,
    trunc(b.rate)::BIGINT AS monthly_burn_paise,
    CASE WHEN b.rate > 0 AND b.cash::DOUBLE / (b.rate / 30) <= 15 THEN 'critical'
         WHEN b.rate > 0 AND b.cash::DOUBLE / (b.rate / 30) <= 30 THEN 'warning' END AS severity
  FROM terms t JOIN burn b ON b.client_id = t.client_id
  WHERE {ENABLED}) WHERE severity IS NOT NULL""")

CONCENTRATION_RISK = _detector("concentration_risk", ("receivables.concentration",), """
SELECT client_id, severity, top_3_pct, top_party, top_party_pct FROM (
  SELECT t.client_id,
    coalesce(CASE WHEN c.total_paise > 0 THEN c.top3_hundredths / 100 END, 0.0) AS top_3_pct,
    c.top_parties[1].party AS top_party, c.top_parties[1].percentage AS top_party_pct,
    CASE WHEN coalesce(CASE WHEN c.total_paise > 0 THEN c.top3_hundredths / 100 END, 0.0) >= 80 THEN 'critical'
         WHEN coalesce(CASE WHEN c.total_paise > 0 THEN c.top3_hundredths / 100 END, 0.0) >= 60 THEN 'warning'
    END AS severity
  FROM terms t JOIN concentration c ON c.client_id = t.client_id AND c.kind = 'Sales'
  WHERE {ENABLED}) WHERE severity IS NOT NULL""")

AGING_DETERIORATION = _detector("aging_deterioration", ("receivables.aging_buckets",), """
SELECT client_id, severity, overdue_paise, total_paise, overdue_pct FROM (
  SELECT t.client_id, a.b91_180 + a.b180_plus AS overdue_paise, a.total AS total_paise,
    (a.b91_180 + a.b180_plus)::DOUBLE * 100 / a.total::DOUBLE AS overdue_pct,
    CASE WHEN (a.b91_180 + a.b180_plus)::DOUBLE * 100 / a.total::DOUBLE >= 30 THEN 'critical'
         WHEN (a.b91_180 + a.b180_plus)::DOUBLE * 100 / a.total::DOUBLE >= 15 THEN 'warning' END AS severity
  FROM terms t JOIN aging a ON a.client_id = t.client_id AND a.kind = 'Sales'
  WHERE {ENABLED} AND a.total <> 0) WHERE severity IS NOT NULL""")

PAYABLE_CLIFF = _detector("payable_cliff", ("payables.aging_buckets", "cash_flow.burn_rate"), """
SELECT client_id, severity, due_soon_paise, cash_paise, coverage FROM (
  SELECT t.client_id, a.b0_30 AS due_soon_paise, b.cash AS cash_paise, b.cash::DOUBLE / a.b0_30::DOUBLE AS coverage,
    CASE WHEN b.cash::DOUBLE / a.b0_30::DOUBLE <= 0.5 THEN 'critical'
         WHEN b.cash::DOUBLE / a.b0_30::DOUBLE <= 1.0 THEN 'warning' END AS severity
  FROM terms t JOIN aging a ON a.client_id = t.client_id AND a.kind = 'Purchase'
  JOIN burn b ON b.client_id = t.client_id
  WHERE {ENABLED} AND a.b0_30 <> 0 AND b.cash <> 0) WHERE severity IS NOT NULL""")

SALES_DECLINE = _detector("sales_decline", ("revenue.mom_growth",), """
SELECT client_id, severity, mean_growth_pct, negative_months FROM (
  SELECT t.client_id,
    list_avg(list_filter(list_transform(g.growth_series[-6:], lambda e: e.growth_pct), lambda x: x IS NOT NULL))
      AS mean_growth_pct,
    len(list_filter(g.growth_series[-6:], lambda e: e.growth_pct < 0))::INTEGER AS negative_months,
    len(list_filter(g.growth_series[-6:], lambda e: e.growth_pct IS NOT NULL)) AS known_months
  FROM terms t JOIN growth g ON g.client_id = t.client_id
  WHERE {ENABLED} AND len(g.growth_series) >= 6)
CROSS JOIN LATERAL (SELECT CASE WHEN known_months = 0 THEN NULL WHEN mean_growth_pct <= -20 THEN 'critical'
                                WHEN mean_growth_pct <= -10 THEN 'warning' END AS severity)
WHERE severity IS NOT NULL""")

CCC_STRETCH = _detector("ccc_stretch", ("ccc.cash_conversion_cycle",), f"""
SELECT client_id, severity, ccc, dso, dio, dpo, driver FROM (
  SELECT t.client_id,
    CASE WHEN c.ccc <> 0 THEN {_r2("c.ccc")} END AS ccc,
    CASE WHEN c.dso <> 0 THEN {_r2("c.dso")} END AS dso,
    CASE WHEN c.dio <> 0 THEN {_r2("c.dio")} END AS dio,
    CASE WHEN c.dpo <> 0 THEN {_r2("c.dpo")} END AS dpo
  FROM terms t JOIN cycle_value c ON c.client_id = t.client_id
  WHERE {{ENABLED}})
CROSS JOIN LATERAL (SELECT CASE WHEN ccc >= 90 THEN 'critical' WHEN ccc >= 60 THEN 'warning' END AS severity,
                           CASE WHEN coalesce(dso, 0) >= coalesce(dio, 0) THEN 'dso' ELSE 'dio' END AS driver)
WHERE severity IS NOT NULL""")

_COOLDOWN_DAYS = {"liquidity_shortfall": 7, "concentration_risk": 14, "aging_deterioration": 14,
                  "payable_cliff": 7, "sales_decline": 14, "ccc_stretch": 14}


def _cooldown_ctes() -> str:
    candidates = "\n  UNION ALL ".join(
        f"SELECT client_id, '{code}' AS detector_code, severity, {_COOLDOWN_DAYS[code]} AS cooldown_days "
        f"FROM ({body})" for code, body in _DETECTOR_BODIES.items())
    return f"""
candidates AS (
  {candidates}
),
survivors AS (
  SELECT c.client_id, c.detector_code, c.severity FROM candidates c
  WHERE c.cooldown_days <= 0 OR NOT EXISTS (
    SELECT 1 FROM alerts a
    WHERE a.client_id = c.client_id AND a.detector_code = c.detector_code
      AND a.pipeline_run_id IS DISTINCT FROM '{RUN_ID}'
      AND a.created_at >= {NOW} - to_days(c.cooldown_days))
),
alert_counts AS (
  SELECT t.client_id, count(s.detector_code) AS alert_count
  FROM terms t LEFT JOIN survivors s ON s.client_id = t.client_id GROUP BY t.client_id
)"""


APPLY_COOLDOWN = f"WITH {COMMON},{_METRIC_CTES},{_cooldown_ctes()}\nSELECT * FROM survivors\n"

_GRADED = f"""
graded AS (
  SELECT t.client_id, 'cash_flow.net_operating' AS metric_code, 'cash_flow' AS category,
    CASE WHEN t.inflows - t.outflows < 0 THEN 'critical' ELSE 'info' END AS severity
  FROM terms t WHERE list_contains(t.metrics_enabled, 'cash_flow.net_operating')
  UNION ALL
  SELECT t.client_id, 'cash_flow.burn_rate', 'cash_flow',
    CASE WHEN b.cash::DOUBLE / (b.rate / 30) < 30 THEN 'critical'
         WHEN b.cash::DOUBLE / (b.rate / 30) < 60 THEN 'warning' ELSE 'info' END
  FROM terms t JOIN burn b ON b.client_id = t.client_id
  WHERE list_contains(t.metrics_enabled, 'cash_flow.burn_rate') AND b.rate > 0
  UNION ALL
  SELECT client_id, 'payables.dpo', 'payables',
    CASE WHEN ap::DOUBLE * 180 / purchases::DOUBLE > 60 THEN 'warning' ELSE 'info' END
  FROM terms WHERE list_contains(metrics_enabled, 'payables.dpo') AND purchases > 0
  UNION ALL
  SELECT c.client_id, CASE c.kind WHEN 'Sales' THEN 'receivables.concentration' ELSE 'payables.concentration' END,
    CASE c.kind WHEN 'Sales' THEN 'receivables' ELSE 'payables' END,
    CASE WHEN c.top3_hundredths / 100 >= 60 THEN 'critical' WHEN c.top3_hundredths / 100 >= 40 THEN 'warning' END
  FROM concentration c JOIN terms t ON t.client_id = c.client_id
  WHERE c.total_paise > 0 AND list_contains(t.metrics_enabled,
    CASE c.kind WHEN 'Sales' THEN 'receivables.concentration' ELSE 'payables.concentration' END)
  UNION ALL
  SELECT client_id, 'receivables.dso', 'receivables',
    CASE WHEN ar::DOUBLE * 180 / sales::DOUBLE > 90 THEN 'critical'
         WHEN ar::DOUBLE * 180 / sales::DOUBLE > 60 THEN 'warning' ELSE 'info' END
  FROM terms WHERE list_contains(metrics_enabled, 'receivables.dso') AND sales > 0
  UNION ALL
  SELECT client_id, 'working_capital.current_ratio', 'working_capital',
    CASE WHEN round_even(ca::DOUBLE / cl::DOUBLE * 10000, 0) / 10000 < 1.0 THEN 'critical'
         WHEN round_even(ca::DOUBLE / cl::DOUBLE * 10000, 0) / 10000 < 1.2 THEN 'warning' ELSE 'info' END
  FROM terms WHERE list_contains(metrics_enabled, 'working_capital.current_ratio') AND cl > 0
  UNION ALL
  SELECT c.client_id, 'ccc.cash_conversion_cycle', 'working_capital',
    CASE WHEN {_r2("c.ccc")} > 90 THEN 'critical' WHEN {_r2("c.ccc")} > 60 THEN 'warning' ELSE 'info' END
  FROM cycle_value c JOIN terms t ON t.client_id = c.client_id
  WHERE list_contains(t.metrics_enabled, 'ccc.cash_conversion_cycle') AND c.ccc IS NOT NULL
)"""

GRADE_METRICS = f"WITH {COMMON},{_METRIC_CTES},{_GRADED}\nSELECT * FROM graded WHERE severity IS NOT NULL\n"

_PRODUCT_RULES = """
products(product, position, rule_code, weight, limit_value, basis, min_amount_paise, max_amount_paise, vertical_only) AS (
  VALUES
    ('cash_credit', 1, 'min_revenue_6m', 0.30, 50000000.0, 'nwc', 10000000, 5000000000, NULL),
    ('cash_credit', 2, 'positive_nwc', 0.20, NULL, 'nwc', 10000000, 5000000000, NULL),
    ('cash_credit', 3, 'dso_reasonable', 0.20, 90.0, 'nwc', 10000000, 5000000000, NULL),
    ('cash_credit', 4, 'no_critical_alerts', 0.30, NULL, 'nwc', 10000000, 5000000000, NULL),
    ('invoice_discounting', 1, 'min_receivables', 0.40, 20000000.0, 'receivables', 5000000, 2000000000, NULL),
    ('invoice_discounting', 2, 'debtor_quality', 0.30, 30.0, 'receivables', 5000000, 2000000000, NULL),
    ('invoice_discounting', 3, 'no_critical_alerts', 0.30, NULL, 'receivables', 5000000, 2000000000, NULL),
    ('purchase_finance', 1, 'min_revenue_6m', 0.30, 100000000.0, NULL, 20000000, 3000000000, 'manufacturing'),
    ('purchase_finance', 2, 'positive_nwc', 0.20, NULL, NULL, 20000000, 3000000000, 'manufacturing'),
    ('purchase_finance', 3, 'healthy_inventory_turnover', 0.20, 2.0, NULL, 20000000, 3000000000, 'manufacturing'),
    ('purchase_finance', 4, 'no_critical_alerts', 0.30, NULL, NULL, 20000000, 3000000000, 'manufacturing')
),
eligibility AS (
  SELECT t.client_id, p.product, p.position, p.rule_code, p.weight::DECIMAL(4, 2) AS weight, p.basis,
    p.min_amount_paise, p.max_amount_paise,
    coalesce(CASE p.rule_code
      WHEN 'min_revenue_6m' THEN CASE WHEN list_contains(t.metrics_enabled, 'revenue.monthly_trend')
                                      THEN r.total_paise >= p.limit_value END
      WHEN 'positive_nwc' THEN CASE WHEN list_contains(t.metrics_enabled, 'working_capital.net_working_capital')
                                    THEN t.ca - t.cl > 0 END
      WHEN 'dso_reasonable' THEN CASE WHEN list_contains(t.metrics_enabled, 'receivables.dso') AND t.sales > 0
                                      THEN t.ar::DOUBLE * 180 / t.sales::DOUBLE <= p.limit_value END
      WHEN 'no_critical_alerts' THEN n.alert_count = 0
      WHEN 'min_receivables' THEN CASE WHEN list_contains(t.metrics_enabled, 'receivables.aging_buckets')
                                       THEN a.total >= p.limit_value END
      WHEN 'debtor_quality' THEN CASE WHEN list_contains(t.metrics_enabled, 'receivables.aging_buckets')
                                      AND a.total <> 0
                                      THEN (a.b91_180 + a.b180_plus)::DOUBLE * 100 / a.total::DOUBLE <= p.limit_value END
      ELSE false END, false) AS passed
  FROM terms t
  JOIN products p ON p.vertical_only IS NULL OR p.vertical_only = t.vertical
  LEFT JOIN trend r ON r.client_id = t.client_id
  LEFT JOIN aging a ON a.client_id = t.client_id AND a.kind = 'Sales'
  LEFT JOIN alert_counts n ON n.client_id = t.client_id
),
scored AS (
  SELECT client_id, product, any_value(basis) AS basis, any_value(min_amount_paise) AS min_amount_paise,
    any_value(max_amount_paise) AS max_amount_paise,
    (sum(CASE WHEN passed THEN weight ELSE 0 END) / sum(weight))::DECIMAL(10, 4) AS score
  FROM eligibility GROUP BY client_id, product HAVING sum(weight) > 0
),
confident AS (
  SELECT *, CASE WHEN score >= 0.8 THEN 'high' WHEN score >= 0.6 THEN 'medium' ELSE 'low' END AS confidence
  FROM scored WHERE score >= 0.5
),
sized AS (
  SELECT c.client_id, c.product, c.score, c.confidence,
    greatest(c.min_amount_paise, least(c.max_amount_paise, raw.amount)) AS amount_paise
  FROM confident c JOIN terms t ON t.client_id = c.client_id
  LEFT JOIN aging a ON a.client_id = c.client_id AND a.kind = 'Sales'
  CROSS JOIN LATERAL (SELECT CASE
      WHEN c.basis = 'nwc' AND list_contains(t.metrics_enabled, 'working_capital.net_working_capital')
        THEN trunc((t.ca - t.cl)::DECIMAL(20, 0) * 0.75)::BIGINT
      WHEN c.basis = 'receivables' AND list_contains(t.metrics_enabled, 'receivables.aging_buckets')
        THEN trunc((a.total - a.b91_180 - a.b180_plus)::DECIMAL(20, 0) * 0.80)::BIGINT
    END AS amount) raw
  WHERE raw.amount > 0
)"""


def _lending(select: str) -> str:
    return f"WITH {COMMON},{_METRIC_CTES},{_cooldown_ctes()},{_PRODUCT_RULES}\n{select}\n"


LOAN_ELIGIBILITY = _lending("SELECT client_id, product, position, rule_code, passed, weight FROM eligibility")
SCORE_LOAN_PRODUCTS = _lending("SELECT client_id, product, score, confidence FROM confident")
SIZE_LOANS = _lending("SELECT client_id, product, score, confidence, amount_paise FROM sized")

CLIENT_SCORECARD = _lending("""
SELECT t.client_id,
  CASE WHEN list_contains(t.metrics_enabled, 'receivables.dso') AND t.sales > 0
       THEN t.ar::DOUBLE * 180 / t.sales::DOUBLE END AS dso,
  CASE WHEN list_contains(t.metrics_enabled, 'working_capital.current_ratio') AND t.cl > 0
       THEN round_even(t.ca::DOUBLE / t.cl::DOUBLE * 10000, 0) / 10000 END AS current_ratio,
  CASE WHEN list_contains(t.metrics_enabled, 'working_capital.net_working_capital') THEN t.ca - t.cl END AS nwc_paise,
  CASE WHEN list_contains(t.metrics_enabled, 'cash_flow.burn_rate') AND b.rate > 0
       THEN b.cash::DOUBLE / (b.rate / 30) END AS runway_days,
  CASE WHEN list_contains(t.metrics_enabled, 'ccc.cash_conversion_cycle')
       THEN round_even(c.ccc * 100, 0) / 100 END AS ccc,
  n.alert_count,
  best.product AS best_product, best.amount_paise AS best_amount_paise
FROM terms t
LEFT JOIN burn b ON b.client_id = t.client_id
LEFT JOIN cycle_value c ON c.client_id = t.client_id
LEFT JOIN alert_counts n ON n.client_id = t.client_id
LEFT JOIN (SELECT * FROM sized QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY amount_paise DESC, product) = 1)
  best ON best.client_id = t.client_id""")

RECOMMENDATION_EVIDENCE = """
WITH items AS (
  SELECT client_id, reco_id, 'evidence' AS kind, evidence_json AS j FROM loan_recommendations
  UNION ALL
  SELECT client_id, reco_id, 'eligibility', eligibility_json FROM loan_recommendations
),
arrays AS (
  SELECT * FROM items WHERE json_valid(j) AND json_type(j) = 'ARRAY'
)
SELECT client_id, reco_id, kind, i::INTEGER AS position, json_extract(j, '$[' || i || ']')::VARCHAR AS item
FROM arrays, LATERAL (SELECT unnest(range(json_array_length(j)::BIGINT)) AS i)
"""

MERGE_PROFILES = """
WITH requests AS (
  SELECT DISTINCT * FROM api_requests WHERE kind = 'profile_upsert'
),
valid AS (
  SELECT * FROM requests
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.vertical') = 'VARCHAR'
),
winners AS (
  SELECT client_id, json_extract_string(body, '$.vertical') AS vertical,
    coalesce(try_cast(json_extract(body, '$.fiscal_year_start_month') AS INTEGER), 4) AS fiscal_year_start_month,
    CASE WHEN json_type(body, '$.config_overrides') IS NULL OR json_type(body, '$.config_overrides') = 'NULL'
         THEN NULL ELSE json_extract(body, '$.config_overrides')::VARCHAR END AS config_overrides,
    received_at
  FROM valid
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY received_at DESC, request_id DESC) = 1
)
SELECT coalesce(p.client_id, w.client_id) AS client_id,
  CASE WHEN w.client_id IS NOT NULL THEN w.vertical ELSE p.vertical END AS vertical,
  CASE WHEN w.client_id IS NOT NULL THEN w.fiscal_year_start_month ELSE p.fiscal_year_start_month END
    AS fiscal_year_start_month,
  CASE WHEN w.client_id IS NOT NULL THEN w.config_overrides ELSE p.config_overrides END AS config_overrides,
  CASE WHEN p.client_id IS NOT NULL THEN p.created_at ELSE w.received_at END AS created_at,
  CASE WHEN w.client_id IS NOT NULL THEN w.received_at ELSE p.updated_at END AS updated_at
FROM client_profiles p FULL OUTER JOIN winners w ON w.client_id = p.client_id
"""

APPLY_ALERT_UPDATES = """
WITH requests AS (
  SELECT DISTINCT * FROM api_requests WHERE kind = 'alert_status'
),
valid AS (
  SELECT r.*, json_extract_string(r.body, '$.status') AS new_status,
    try_cast(json_extract_string(r.body, '$.snoozed_until') AS TIMESTAMPTZ) AS new_snooze
  FROM requests r JOIN alerts a ON a.alert_id = r.target_id AND a.client_id = r.client_id
  WHERE json_valid(r.body) AND json_extract_string(r.body, '$.status') IN ('acknowledged', 'resolved', 'snoozed')
),
updates AS (
  SELECT target_id AS alert_id,
    arg_max(new_status, (received_at, request_id)) AS status,
    max(received_at) FILTER (WHERE new_status = 'resolved') AS resolved_at,
    arg_max(new_snooze, (received_at, request_id)) FILTER (WHERE new_status = 'snoozed' AND new_snooze IS NOT NULL)
      AS snoozed_until
  FROM valid GROUP BY target_id
)
SELECT a.alert_id, a.client_id, coalesce(u.status, a.status) AS status,
  coalesce(u.snoozed_until, a.snoozed_until) AS snoozed_until,
  coalesce(u.resolved_at, a.resolved_at) AS resolved_at
FROM alerts a LEFT JOIN updates u ON u.alert_id = a.alert_id
"""

DETECTOR_PARAMS = _with("""
, shipped(detector_code, warning, critical, cooldown_days, lookback_months) AS (
  VALUES ('liquidity_shortfall', 30.0, 15.0, 7, NULL), ('concentration_risk', 60.0, 80.0, 14, NULL),
         ('aging_deterioration', 15.0, 30.0, 14, NULL), ('payable_cliff', 1.0, 0.5, 7, NULL),
         ('sales_decline', -10.0, -20.0, 14, 6), ('ccc_stretch', 60.0, 90.0, 14, NULL)
)
SELECT e.client_id, e.detector_code, p.warning::DOUBLE AS warning, p.critical::DOUBLE AS critical,
  p.cooldown_days::INTEGER AS cooldown_days, p.lookback_months::INTEGER AS lookback_months
FROM (SELECT DISTINCT client_id, unnest(detectors_enabled) AS detector_code FROM settings WHERE known) e
JOIN shipped p ON p.detector_code = e.detector_code""")

CLIENT_PRODUCTS = _with("""
, products(product, position, rule_code, weight, limit_value, basis, min_amount_paise, max_amount_paise,
           vertical_only) AS (
  VALUES
    ('cash_credit', 1, 'min_revenue_6m', 0.30, 50000000.0, 'nwc', 10000000, 5000000000, NULL),
    ('cash_credit', 2, 'positive_nwc', 0.20, NULL, 'nwc', 10000000, 5000000000, NULL),
    ('cash_credit', 3, 'dso_reasonable', 0.20, 90.0, 'nwc', 10000000, 5000000000, NULL),
    ('cash_credit', 4, 'no_critical_alerts', 0.30, NULL, 'nwc', 10000000, 5000000000, NULL),
    ('invoice_discounting', 1, 'min_receivables', 0.40, 20000000.0, 'receivables', 5000000, 2000000000, NULL),
    ('invoice_discounting', 2, 'debtor_quality', 0.30, 30.0, 'receivables', 5000000, 2000000000, NULL),
    ('invoice_discounting', 3, 'no_critical_alerts', 0.30, NULL, 'receivables', 5000000, 2000000000, NULL),
    ('purchase_finance', 1, 'min_revenue_6m', 0.30, 100000000.0, NULL, 20000000, 3000000000, 'manufacturing'),
    ('purchase_finance', 2, 'positive_nwc', 0.20, NULL, NULL, 20000000, 3000000000, 'manufacturing'),
    ('purchase_finance', 3, 'healthy_inventory_turnover', 0.20, 2.0, NULL, 20000000, 3000000000, 'manufacturing'),
    ('purchase_finance', 4, 'no_critical_alerts', 0.30, NULL, NULL, 20000000, 3000000000, 'manufacturing')
)
SELECT s.client_id, p.product, p.position::INTEGER AS position, p.rule_code, p.weight::DECIMAL(4, 2) AS weight,
  p.limit_value::DOUBLE AS limit_value, p.basis, p.min_amount_paise::BIGINT AS min_amount_paise,
  p.max_amount_paise::BIGINT AS max_amount_paise
FROM settings s JOIN products p ON p.vertical_only IS NULL OR p.vertical_only = s.vertical
WHERE s.known""")

MART_PARTIES = f"""WITH {COMMON},{_PARTY_ACTIVITY}
SELECT client_id,
  sha256('{{"c":' || to_json(client_id) || ',"n":' || to_json(canonical_name) || '}}') AS party_id,
  canonical_name, party_type,
  strftime(first_seen_date, '%Y-%m-%d') AS first_seen_date, strftime(last_seen_date, '%Y-%m-%d') AS last_seen_date
FROM party_roles
"""

_ALL_METRICS = _BASE_METRICS + _INVENTORY_METRICS

RUN_AUDIT = f"""WITH {COMMON},{_ENTITY_IDS},{_METRIC_CTES},{_cooldown_ctes()},
totals AS (
  SELECT client_id, sum(n) AS total FROM new_rows GROUP BY client_id
),
layers AS (
  SELECT s.client_id,
    CASE WHEN NOT s.known THEN 0
         WHEN coalesce(tt.total, 0) = 0 THEN 1
         WHEN s.client_id IN (SELECT client_id FROM classified WHERE balance_rejected) THEN 2
         WHEN s.client_id IN (SELECT v.client_id FROM vrows v WHERE v.a_rejected) THEN 3 ELSE 7 END AS layer
  FROM settings s LEFT JOIN totals tt ON tt.client_id = s.client_id
),
computed AS (
  SELECT t.client_id,
    len(list_distinct(list_filter(t.metrics_enabled, lambda c: list_contains({_list(_ALL_METRICS)}, c))))
      - CASE WHEN list_contains(t.metrics_enabled, 'cash_flow.burn_rate') AND t.pay_months = 0 THEN 1 ELSE 0 END
      AS metrics
  FROM terms t
)
SELECT '{RUN_ID}' AS run_id, l.client_id,
  CASE l.layer WHEN 7 THEN 'success' WHEN 1 THEN 'skipped' ELSE 'failed' END AS status,
  l.layer::INTEGER AS layer_reached,
  CASE WHEN l.layer = 0 THEN 0 ELSE coalesce(nv.n, 0) END::BIGINT AS vouchers_pulled,
  CASE WHEN l.layer = 7 THEN coalesce(c.metrics, 0) ELSE 0 END::BIGINT AS metrics_computed,
  CASE WHEN l.layer = 7 THEN coalesce(a.alert_count, 0) ELSE 0 END::BIGINT AS alerts_raised,
  CASE l.layer WHEN 0 THEN 'unknown vertical' WHEN 2 THEN 'unreadable ledger balance'
               WHEN 3 THEN 'unreadable voucher amount' END AS error_message
FROM layers l
LEFT JOIN new_rows nv ON nv.client_id = l.client_id AND nv.entity_type = 'voucher'
LEFT JOIN computed c ON c.client_id = l.client_id
LEFT JOIN alert_counts a ON a.client_id = l.client_id
"""


def _key_hash(*pairs: tuple[str, str]) -> str:
    """SHA-256 of the compact JSON object of (key, SQL value) pairs, as the jobs derive ids."""
    body = " || ',' || ".join(f"'\"{k}\":' || to_json({v})" for k, v in pairs)
    return f"sha256('{{' || {body} || '}}')"


APPEND_ALERTS = f"""WITH {COMMON},{_METRIC_CTES},{_cooldown_ctes()}
SELECT alert_id, client_id, detector_code, severity, status, created_at, resolved_at, pipeline_run_id FROM alerts
UNION ALL
SELECT {_key_hash(("c", "client_id"), ("d", "detector_code"), ("r", f"'{RUN_ID}'"))} AS alert_id,
  client_id, detector_code, severity, 'open', {NOW}, NULL, '{RUN_ID}'
FROM survivors
WHERE {_key_hash(("c", "client_id"), ("d", "detector_code"), ("r", f"'{RUN_ID}'"))}
  NOT IN (SELECT alert_id FROM alerts)
"""

STORE_INSIGHTS = f"""WITH {COMMON},{_METRIC_CTES},{_GRADED},
incoming AS (
  SELECT client_id, metric_code, category, severity, {AS_OF} AS period_end FROM graded WHERE severity IS NOT NULL
)
SELECT
  CASE WHEN s.insight_id IS NOT NULL THEN s.insight_id
       ELSE {_key_hash(("c", "n.client_id"), ("m", "n.metric_code"), ("p", "strftime(n.period_end, '%Y-%m-%d')"))}
  END AS insight_id,
  coalesce(s.client_id, n.client_id) AS client_id, coalesce(s.metric_code, n.metric_code) AS metric_code,
  CASE WHEN s.insight_id IS NOT NULL THEN s.category ELSE n.category END AS category,
  CASE WHEN n.client_id IS NOT NULL THEN n.severity ELSE s.severity END AS severity,
  coalesce(s.period_end, n.period_end) AS period_end,
  CASE WHEN s.insight_id IS NOT NULL THEN s.created_at ELSE {NOW} END AS created_at,
  CASE WHEN n.client_id IS NOT NULL THEN {NOW} + INTERVAL 30 DAY ELSE s.expires_at END AS expires_at,
  CASE WHEN n.client_id IS NOT NULL THEN false ELSE s.is_read END AS is_read,
  CASE WHEN s.insight_id IS NOT NULL THEN s.read_at END AS read_at
FROM insights s FULL OUTER JOIN incoming n
  ON n.client_id = s.client_id AND n.metric_code = s.metric_code AND n.period_end = s.period_end
"""

SUPERSEDE_RECOMMENDATIONS = f"""WITH {COMMON},{_METRIC_CTES},{_cooldown_ctes()},{_PRODUCT_RULES},
issued AS (
  SELECT client_id, product AS product_type, amount_paise, confidence,
    {_key_hash(("c", "client_id"), ("p", "product"), ("r", f"'{RUN_ID}'"))} AS reco_id
  FROM sized
)
SELECT r.reco_id, r.client_id, r.product_type, r.recommended_amount_paise, r.confidence,
  CASE WHEN r.status = 'active' AND i.reco_id IS NOT NULL AND r.reco_id <> i.reco_id THEN 'expired'
       ELSE r.status END AS status,
  r.valid_until, r.created_at
FROM loan_recommendations r
LEFT JOIN issued i ON i.client_id = r.client_id AND i.product_type = r.product_type
UNION ALL
SELECT reco_id, client_id, product_type, amount_paise, confidence, 'active', ({AS_OF} + INTERVAL 30 DAY)::DATE, {NOW}
FROM issued WHERE reco_id NOT IN (SELECT reco_id FROM loan_recommendations)
"""

RECOMMEND_LOANS = _lending(f"""
, failures AS (
  SELECT client_id, product, coalesce(list(rule_code ORDER BY position) FILTER (WHERE NOT passed), [])
    AS failed_rules
  FROM eligibility GROUP BY client_id, product
)
SELECT z.client_id, z.product, z.amount_paise, z.score, z.confidence, f.failed_rules,
  CASE WHEN len(f.failed_rules) = 0
       THEN printf('Meets every %s rule; score %s, %s confidence.', z.product, z.score::VARCHAR, z.confidence)
       ELSE printf('Score %s (%s confidence) for %s; rules not met: %s.', z.score::VARCHAR, z.confidence,
                   z.product, array_to_string(f.failed_rules, ', ')) END AS rationale,
  ({AS_OF} + INTERVAL 30 DAY)::DATE AS valid_until
FROM sized z JOIN failures f ON f.client_id = z.client_id AND f.product = z.product""")

def _fixed(x: str, digits: int) -> str:
    """Text of ``x`` with ``digits`` decimals, half away from zero on its shortest decimal form."""
    rounded = f"round(({x})::VARCHAR::DECIMAL(38, 10), {digits})"
    return (f"CASE WHEN {rounded} = 0 THEN printf('%.{digits}f', 0.0) "
            f"ELSE printf('%.{digits}f', {rounded}::DOUBLE) END")


def _money(paise: str) -> str:
    rupees = f"(({paise})::DOUBLE / 100.0)"
    return (f"CASE WHEN {paise} IS NULL THEN NULL "
            f"WHEN abs({rupees}) >= 1e7 THEN {_fixed(f'{rupees} / 1e7', 2)} || 'Cr' "
            f"WHEN abs({rupees}) >= 1e5 THEN {_fixed(f'{rupees} / 1e5', 2)} || 'L' "
            f"WHEN abs({rupees}) >= 1e3 THEN {_fixed(f'{rupees} / 1e3', 2)} || 'K' "
            f"ELSE {_fixed(rupees, 0)} END")


METRIC_REPORT = f"""WITH {COMMON},{_METRIC_CTES},
long AS (
  SELECT client_id, 'receivables.dso' AS metric_code, 'days' AS unit,
    CASE WHEN sales > 0 THEN ar::DOUBLE * 180 / sales::DOUBLE END AS value
  FROM terms WHERE list_contains(metrics_enabled, 'receivables.dso')
  UNION ALL SELECT client_id, 'receivables.aging_buckets', 'inr_paise', NULL FROM terms
    WHERE list_contains(metrics_enabled, 'receivables.aging_buckets')
  UNION ALL SELECT c.client_id, 'receivables.concentration', 'percent',
    CASE WHEN c.total_paise > 0 THEN c.top3_hundredths / 100 ELSE 0.0 END
    FROM concentration c JOIN terms t ON t.client_id = c.client_id
    WHERE c.kind = 'Sales' AND list_contains(t.metrics_enabled, 'receivables.concentration')
  UNION ALL SELECT client_id, 'payables.dpo', 'days',
    CASE WHEN purchases > 0 THEN ap::DOUBLE * 180 / purchases::DOUBLE END
    FROM terms WHERE list_contains(metrics_enabled, 'payables.dpo')
  UNION ALL SELECT client_id, 'payables.aging_buckets', 'inr_paise', NULL FROM terms
    WHERE list_contains(metrics_enabled, 'payables.aging_buckets')
  UNION ALL SELECT c.client_id, 'payables.concentration', 'percent',
    CASE WHEN c.total_paise > 0 THEN c.top3_hundredths / 100 ELSE 0.0 END
    FROM concentration c JOIN terms t ON t.client_id = c.client_id
    WHERE c.kind = 'Purchase' AND list_contains(t.metrics_enabled, 'payables.concentration')
  UNION ALL SELECT client_id, 'cash_flow.net_operating', 'inr_paise', (inflows - outflows)::DOUBLE FROM terms
    WHERE list_contains(metrics_enabled, 'cash_flow.net_operating')
  UNION ALL SELECT t.client_id, 'cash_flow.burn_rate', 'days',
    CASE WHEN b.rate > 0 THEN b.cash::DOUBLE / (b.rate / 30) END
    FROM terms t JOIN burn b ON b.client_id = t.client_id
    WHERE list_contains(t.metrics_enabled, 'cash_flow.burn_rate')
  UNION ALL SELECT client_id, 'working_capital.current_ratio', 'ratio',
    CASE WHEN cl > 0 THEN round_even(ca::DOUBLE / cl::DOUBLE * 10000, 0) / 10000 END FROM terms
    WHERE list_contains(metrics_enabled, 'working_capital.current_ratio')
  UNION ALL SELECT client_id, 'working_capital.net_working_capital', 'inr_paise', (ca - cl)::DOUBLE FROM terms
    WHERE list_contains(metrics_enabled, 'working_capital.net_working_capital')
  UNION ALL SELECT r.client_id, 'revenue.monthly_trend', 'inr_paise', r.total_paise::DOUBLE
    FROM trend r JOIN terms t ON t.client_id = r.client_id
    WHERE list_contains(t.metrics_enabled, 'revenue.monthly_trend')
  UNION ALL SELECT g.client_id, 'revenue.mom_growth', 'percent',
    CASE WHEN len(g.growth_series) > 0 THEN g.growth_series[-1].growth_pct END
    FROM growth g JOIN terms t ON t.client_id = g.client_id
    WHERE list_contains(t.metrics_enabled, 'revenue.mom_growth')
  UNION ALL SELECT c.client_id, 'ccc.cash_conversion_cycle', 'days', {_r2("c.ccc")}
    FROM cycle_value c JOIN terms t ON t.client_id = c.client_id
    WHERE list_contains(t.metrics_enabled, 'ccc.cash_conversion_cycle')
  UNION ALL SELECT client_id, 'inventory.dio', 'days',
    CASE WHEN purchases > 0 THEN round_even(stock::DOUBLE * 180 / purchases::DOUBLE * 100, 0) / 100 END
    FROM terms WHERE list_contains(metrics_enabled, 'inventory.dio')
  UNION ALL SELECT client_id, 'inventory.stock_turnover', 'ratio',
    CASE WHEN stock > 0 THEN round_even(purchases::DOUBLE / stock::DOUBLE * 10000, 0) / 10000 END
    FROM terms WHERE list_contains(metrics_enabled, 'inventory.stock_turnover')
)
SELECT client_id, metric_code, unit,
  CASE WHEN unit = 'inr_paise' AND value IS NOT NULL THEN {_money("trunc(value)::BIGINT")} END AS money_text,
  CASE WHEN value IS NULL THEN 'N/A'
       WHEN unit = 'days' THEN {_fixed("value", 0)}
       WHEN unit = 'percent' THEN {_fixed("value", 1)} || '%'
       WHEN unit = 'ratio' THEN {_fixed("value", 2)}
       WHEN unit = 'inr_paise' THEN {_money("trunc(value)::BIGINT")}
       ELSE {_fixed("value", 2)} END AS formatted_value
FROM long
"""

LIST_ALERTS = """
SELECT client_id, alert_id, detector_code, severity, status, created_at, rank::INTEGER AS rank,
  least(total_all, 100)::BIGINT AS total
FROM (
  SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY created_at DESC, alert_id) AS rank,
    count(*) OVER (PARTITION BY client_id) AS total_all
  FROM alerts WHERE status = 'open'
) WHERE rank <= 100
"""

LIST_INSIGHTS = """
SELECT client_id, insight_id, metric_code, category, severity, created_at, coalesce(is_read, false) AS is_read,
  rank::INTEGER AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY created_at DESC, insight_id) AS rank
      FROM insights) WHERE rank <= 50
"""

ACTIVE_RECOMMENDATIONS = """
SELECT reco_id, client_id, product_type, recommended_amount_paise, confidence, valid_until, created_at
FROM loan_recommendations WHERE status = 'active'
"""

METRIC_HISTORY = """
SELECT id, client_id, metric_code, period_start, period_end, value_numeric, value_json, unit, computed_at, version
FROM metric_snapshots
WHERE metric_code = 'receivables.dso' AND period_end BETWEEN DATE '2027-01-01' - INTERVAL 365 DAY AND DATE '2027-01-01'
"""

LATEST_METRICS = """
WITH recent AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY period_end DESC, computed_at DESC, id DESC) AS r
    FROM metric_snapshots) WHERE r <= 50
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY client_id, metric_code
                                 ORDER BY period_end DESC, computed_at DESC, id DESC) AS k
    FROM recent) WHERE k = 1
)
SELECT b.client_id, b.metric_code, b.id, b.period_end, b.value_numeric, b.unit,
  coalesce((SELECT any_value(p.vertical) FROM client_profiles p WHERE p.client_id = b.client_id), 'trading')
    AS vertical
FROM best b
"""

APPLY_READ_RECEIPTS = """
WITH receipts AS (
  SELECT DISTINCT r.* FROM api_requests r WHERE r.kind = 'insight_read'
),
valid AS (
  SELECT i.insight_id, max(r.received_at) AS read_at
  FROM receipts r JOIN insights i ON i.insight_id = r.target_id AND i.client_id = r.client_id
  GROUP BY i.insight_id
)
SELECT i.insight_id, i.client_id,
  CASE WHEN v.read_at IS NOT NULL THEN true ELSE i.is_read END AS is_read,
  CASE WHEN v.read_at IS NOT NULL THEN v.read_at ELSE i.read_at END AS read_at
FROM insights i LEFT JOIN valid v ON v.insight_id = i.insight_id
"""


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL text for every job with a reference statement."""
    return {name.lower(): text for name, text in globals().items()
            if name.isupper() and not name.startswith("_") and isinstance(text, str)
            and name not in ("COMMON", "AS_OF", "NOW", "RUN_ID")}
