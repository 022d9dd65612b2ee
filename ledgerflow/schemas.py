"""Declared schemas of the source books and the stored result tables.

Nothing is inferred from the data: every table is read with the schema below, so a
drifting file fails loudly instead of silently changing a type.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name](), True))
    return T.StructType(fields)


_TYPES = {
    "string": T.StringType,
    "long": T.LongType,
    "total": lambda: T.DecimalType(38, 0),
    "strings": lambda: T.ArrayType(T.StringType()),
    "int": T.IntegerType,
    "double": T.DoubleType,
    "boolean": T.BooleanType,
    "date": T.DateType,
    "timestamp": T.TimestampType,
}

SOURCE_SCHEMAS = {
    "vouchers": _schema(
        "id long, tenant_id string, company_guid string, voucher_guid string, voucher_type string,"
        " voucher_number string, date string, party string, narration string, amount string,"
        " raw_data string, received_at timestamp, agent_version string"),
    "ledgers": _schema(
        "id long, tenant_id string, company_guid string, ledger_guid string, name string, parent string,"
        " ledger_type string, opening_balance string, closing_balance string, received_at timestamp"),
    "account_groups": _schema(
        "id long, tenant_id string, company_guid string, group_guid string, name string, parent string,"
        " is_revenue string, received_at timestamp"),
    "stock_items": _schema(
        "id long, tenant_id string, company_guid string, item_guid string, name string, parent string,"
        " base_units string, opening_balance string, closing_balance string, hsn_code string,"
        " gst_rate string, received_at timestamp"),
    "sync_records": _schema(
        "sync_id string, client_id string, device_id string, tenant_id string, records_count long,"
        " extracted_ledgers long, extracted_vouchers long, sync_status string, sync_timestamp timestamp,"
        " created_at timestamp"),
    "client_profiles": _schema(
        "client_id string, vertical string, vertical_source string, config_overrides string, currency string,"
        " fiscal_year_start_month int, created_at timestamp, updated_at timestamp"),
    "sync_watermarks": _schema(
        "client_id string, entity_type string, last_synced_id long, last_synced_at timestamp"),
    "metric_snapshots": _schema(
        "id long, client_id string, metric_code string, period_start date, period_end date,"
        " value_numeric double, value_json string, unit string, computed_at timestamp,"
        " pipeline_run_id string, version int"),
    "alerts": _schema(
        "alert_id string, client_id string, detector_code string, severity string, title string,"
        " description string, evidence_json string, status string, snoozed_until timestamp,"
        " created_at timestamp, resolved_at timestamp, pipeline_run_id string"),
    "insights": _schema(
        "insight_id string, client_id string, metric_code string, category string, severity string,"
        " title string, body string, data_json string, period_end date, created_at timestamp,"
        " expires_at timestamp, is_read boolean, read_at timestamp"),
    "loan_recommendations": _schema(
        "reco_id string, client_id string, product_type string, recommended_amount_paise long,"
        " confidence string, rationale string, evidence_json string, eligibility_json string, status string,"
        " valid_until date, created_at timestamp, pipeline_run_id string"),
    "api_requests": _schema(
        "request_id string, client_id string, kind string, target_id string, body string,"
        " received_at timestamp"),
}

# Audit rows of refreshes: stored history in the books, and a result table of each refresh.
PIPELINE_RUNS = _schema(
    "run_id string, client_id string, started_at timestamp, finished_at timestamp, status string,"
    " layer_reached int, error_message string, vouchers_pulled long, metrics_computed long,"
    " alerts_raised long")

# Entity types tracked by change detection, with the table each one counts.
ENTITY_TABLES = (
    ("voucher", "vouchers"),
    ("ledger", "ledgers"),
    ("account_group", "account_groups"),
    ("stock_item", "stock_items"),
)

# Result tables the refresh keeps besides the stored tables of the books.
STATE_SCHEMAS = {
    "classified_ledgers": _schema(
        "client_id string, ledger_id long, ledger_guid string, name string, source_parent string,"
        " source_type_name string, standard_category string, is_bank_account boolean, is_cash_account boolean,"
        " opening_balance_paise long, closing_balance_paise long, updated_at timestamp"),
    "parties": _schema(
        "client_id string, canonical_name string, party_type string, first_seen_date date, last_seen_date date"),
    "pipeline_runs": PIPELINE_RUNS,
    # Vouchers summed so far, and up to which id and for which tenants.
    "daily_totals": _schema(
        "client_id string, voucher_type string, party string, date string, total_paise total,"
        " voucher_count long, rejects long, row_count long, voucher_date date"),
    "voucher_marks": _schema("client_id string, last_id long, tenants strings"),
    "alerts": _schema(
        "alert_id string, client_id string, detector_code string, severity string, title string,"
        " description string, evidence_json string, status string, snoozed_until timestamp,"
        " created_at timestamp, resolved_at timestamp, pipeline_run_id string, suggested_action string"),
}
