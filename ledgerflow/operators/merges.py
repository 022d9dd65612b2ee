"""Keyed merges that compute the next version of each stored table.

Plain Parquet has no ``MERGE``; every merge is a join of the stored table with the
incoming rows that yields the whole next table, which the caller writes to a fresh
location. Requests from users (status changes, read receipts, profile edits) arrive as a
log with possible duplicate deliveries; each merge collapses them per target first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.params import RunParams

LEDGER_MERGE_COLUMNS = ["client_id", "ledger_id", "ledger_guid", "name", "source_parent", "source_type_name",
                        "standard_category", "is_bank_account", "is_cash_account", "opening_balance_paise",
                        "closing_balance_paise", "updated_at"]


def merge_ledgers(current: DataFrame, incoming: DataFrame, params: RunParams) -> DataFrame:
    """Upsert classified ledgers on client and ledger id.

    A match refreshes category, flags and both balances (a null balance overwrites) and
    keeps the stored name, parent and type; new keys are added.
    """
    now = F.lit(params.now_utc)
    keys = ["client_id", "ledger_id"]
    fresh = ["standard_category", "is_bank_account", "is_cash_account", "opening_balance_paise",
             "closing_balance_paise"]
    kept = ["ledger_guid", "name", "source_parent", "source_type_name"]
    old = current.select(*LEDGER_MERGE_COLUMNS).withColumn("_old", F.lit(True))
    new = incoming.select(*keys, *[F.col(c).alias(f"n_{c}") for c in kept + fresh]).withColumn("_new", F.lit(True))
    both = old.join(new, keys, "full_outer")
    hit, was = F.col("_new").isNotNull(), F.col("_old").isNotNull()
    return both.select(
        *keys,
        *[F.when(was, F.col(c)).otherwise(F.col(f"n_{c}")).alias(c) for c in kept],
        *[F.when(hit, F.col(f"n_{c}")).otherwise(F.col(c)).alias(c) for c in fresh],
        F.when(hit, now).otherwise(F.col("updated_at")).alias("updated_at"))


def merge_parties(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert parties on client and canonical name; only ``last_seen_date`` moves forward."""
    keys = ["client_id", "canonical_name"]
    old = current.select(*keys, "party_type", "first_seen_date", "last_seen_date").withColumn("_old", F.lit(True))
    new = incoming.select(*keys, *[F.col(c).alias(f"n_{c}") for c in ("party_type", "first_seen_date",
                                                                     "last_seen_date")])
    both = old.join(new, keys, "full_outer")
    was = F.col("_old").isNotNull()
    return both.select(
        *keys,
        F.when(was, F.col("party_type")).otherwise(F.col("n_party_type")).alias("party_type"),
        F.when(was, F.col("first_seen_date")).otherwise(F.col("n_first_seen_date")).alias("first_seen_date"),
        F.greatest("last_seen_date", "n_last_seen_date").alias("last_seen_date"))


def _requests(api_requests: DataFrame, kind: str) -> DataFrame:
    """Requests of one kind, with identical repeated deliveries counted once."""
    return api_requests.where(F.col("kind") == kind).dropDuplicates(["request_id"])


def _latest(value, *, when=None):
    order = F.struct("received_at", "request_id")
    return F.max_by(value, order if when is None else F.when(when, order))


def profile_requests(api_requests: DataFrame) -> DataFrame:
    """Profile edit requests with their parsed fields and a rejection reason (null when valid)."""
    body = F.expr("try_parse_json(body)")
    rows = _requests(api_requests, "profile_upsert").withColumn("_v", body)
    v = F.col("_v")
    kind = F.expr("schema_of_variant(_v)")
    vertical_kind = F.expr("schema_of_variant(try_variant_get(_v, '$.vertical', 'variant'))")
    reason = (F.when(v.isNull(), F.lit("body is not valid JSON"))
              .when(~kind.startswith("OBJECT"), F.lit("body is not a JSON object"))
              .when(F.coalesce(vertical_kind != "STRING", F.lit(True)), F.lit("vertical missing or not a string")))
    overrides = F.get_json_object(F.col("body"), "$.config_overrides")
    return rows.select(
        "request_id", "client_id", "kind", "target_id", "body", "received_at", reason.alias("reason"),
        F.expr("try_variant_get(_v, '$.vertical', 'string')").alias("vertical"),
        F.coalesce(F.expr("try_variant_get(_v, '$.fiscal_year_start_month', 'int')"), F.lit(4))
        .alias("fiscal_year_start_month"),
        F.when(F.col("_v").isNotNull(), overrides).alias("config_overrides"))


PROFILE_COLUMNS = ["client_id", "vertical", "vertical_source", "config_overrides", "currency",
                   "fiscal_year_start_month", "created_at", "updated_at"]


def merge_profiles(profiles: DataFrame, api_requests: DataFrame) -> DataFrame:
    """The next client_profiles table after applying valid profile edits.

    Per client the latest request wins (ties: greatest request id); it replaces the
    vertical, fiscal start month (4 when absent) and the whole override object.
    """
    valid = profile_requests(api_requests).where(F.col("reason").isNull())
    order = F.struct("received_at", "request_id")
    winners = valid.groupBy("client_id").agg(
        F.max_by(F.struct("vertical", "fiscal_year_start_month", "config_overrides", "received_at"), order)
        .alias("w"))
    both = profiles.select(*PROFILE_COLUMNS).withColumn("_old", F.lit(True)).join(winners, "client_id", "full_outer")
    hit, was = F.col("w").isNotNull(), F.col("_old").isNotNull()
    return both.select(
        "client_id",
        F.when(hit, F.col("w.vertical")).otherwise(F.col("vertical")).alias("vertical"),
        F.when(was, F.col("vertical_source")).otherwise(F.lit("manual")).alias("vertical_source"),
        F.when(hit, F.col("w.config_overrides")).otherwise(F.col("config_overrides")).alias("config_overrides"),
        F.when(was, F.col("currency")).otherwise(F.lit("INR")).alias("currency"),
        F.when(hit, F.col("w.fiscal_year_start_month")).otherwise(F.col("fiscal_year_start_month"))
        .alias("fiscal_year_start_month"),
        F.when(was, F.col("created_at")).otherwise(F.col("w.received_at")).alias("created_at"),
        F.when(hit, F.col("w.received_at")).otherwise(F.col("updated_at")).alias("updated_at"))


def rejected_profile_requests(api_requests: DataFrame) -> DataFrame:
    return profile_requests(api_requests).where(F.col("reason").isNotNull()).select(
        "request_id", "client_id", "kind", "body", "received_at", "reason")


ALERT_STATUSES = ("acknowledged", "resolved", "snoozed")


def alert_requests(api_requests: DataFrame, alerts: DataFrame) -> DataFrame:
    """Alert status requests with parsed status, snooze time and a rejection reason."""
    rows = _requests(api_requests, "alert_status").withColumn("_v", F.expr("try_parse_json(body)"))
    status = F.expr("try_variant_get(_v, '$.status', 'string')")
    snooze = F.expr("try_cast(try_variant_get(_v, '$.snoozed_until', 'string') as timestamp)")
    owners = alerts.select(F.col("alert_id").alias("target_id"), F.col("client_id").alias("_owner"))
    joined = rows.join(owners, "target_id", "left")
    reason = (F.when(F.col("_v").isNull(), F.lit("body is not valid JSON"))
              .when(F.coalesce(~status.isin(*ALERT_STATUSES), F.lit(True)), F.lit("unknown status"))
              .when(F.col("_owner").isNull(), F.lit("unknown alert"))
              .when(F.col("_owner") != F.col("client_id"), F.lit("alert of another client")))
    return joined.select("request_id", "client_id", "kind", "target_id", "body", "received_at",
                         status.alias("status"), snooze.alias("snoozed_until"), reason.alias("reason"))


def apply_alert_updates(alerts: DataFrame, api_requests: DataFrame) -> DataFrame:
    """The next alerts table after users' status changes.

    The latest valid request sets the status; the latest resolve stamps ``resolved_at``
    and the latest snooze with a time sets ``snoozed_until``. Neither is ever cleared.
    """
    valid = alert_requests(api_requests, alerts).where(F.col("reason").isNull())
    updates = valid.groupBy(F.col("target_id").alias("alert_id")).agg(
        _latest(F.col("status")).alias("n_status"),
        F.max(F.when(F.col("status") == "resolved", F.col("received_at"))).alias("n_resolved_at"),
        _latest(F.col("snoozed_until"), when=(F.col("status") == "snoozed") & F.col("snoozed_until").isNotNull())
        .alias("n_snoozed_until"))
    joined = alerts.join(updates, "alert_id", "left")
    return joined.select(
        *[c for c in alerts.columns if c not in ("status", "resolved_at", "snoozed_until")],
        F.coalesce("n_status", "status").alias("status"),
        F.coalesce("n_snoozed_until", "snoozed_until").alias("snoozed_until"),
        F.coalesce("n_resolved_at", "resolved_at").alias("resolved_at")).select(*alerts.columns)


def reopen_snoozed(alerts: DataFrame, api_requests: DataFrame, now: Column) -> DataFrame:
    """The next alerts table at ``now``, in which alerts are open again once their snooze has ended.

    Also says how often (``reopen_count``) and when last (``reopened_at``) an alert was reopened so. Valid
    requests set an alert's status one after another; a snooze that ends before the next of them
    reopens it. Everything follows from the requests themselves, so a repeated run gives the same.
    """
    asked = api_requests.where(F.col("received_at") <= now)
    requests = alert_requests(asked, alerts).where(F.col("reason").isNull()).select(
        F.col("target_id").alias("alert_id"), "received_at", "request_id", "status",
        F.when(F.col("snoozed_until").isNotNull(), F.greatest("snoozed_until", "received_at")).alias("until"))
    stored = alerts.select("alert_id", F.lit(None).cast("timestamp").alias("received_at"), F.lit(None).cast("string").alias("request_id"),
                           "status", F.col("snoozed_until").alias("until"))
    turn = Window.partitionBy("alert_id").orderBy(F.col("received_at").asc_nulls_first(), "request_id")
    following = F.lead("received_at").over(turn)
    ended = (F.col("status") == "snoozed") & (F.col("until") <= now) & (following.isNull() | (following > F.col("until")))
    steps = stored.unionByName(requests).select("alert_id", following.isNull().alias("last"), "status", "until",
                                                F.coalesce(ended, F.lit(False)).alias("ended"))
    outcome = steps.groupBy("alert_id").agg(
        F.max(F.when(F.col("last"), F.when(F.col("ended"), "open").otherwise(F.col("status")))).alias("_status"),
        F.count(F.when(F.col("ended"), 1)).alias("reopen_count"), F.max(F.when(F.col("ended"), F.col("until"))).alias("reopened_at"))
    return (apply_alert_updates(alerts, asked).join(outcome, "alert_id")
            .withColumn("status", F.col("_status")).drop("_status"))


def rejected_alert_requests(api_requests: DataFrame, alerts: DataFrame) -> DataFrame:
    return alert_requests(api_requests, alerts).where(F.col("reason").isNotNull()).select(
        "request_id", "client_id", "kind", "target_id", "body", "received_at", "reason")


def receipt_requests(api_requests: DataFrame, insights: DataFrame) -> DataFrame:
    rows = _requests(api_requests, "insight_read")
    owners = insights.select(F.col("insight_id").alias("target_id"), F.col("client_id").alias("_owner"))
    joined = rows.join(owners, "target_id", "left")
    reason = (F.when(F.col("_owner").isNull(), F.lit("unknown insight"))
              .when(F.col("_owner") != F.col("client_id"), F.lit("insight of another client")))
    return joined.select("request_id", "client_id", "kind", "target_id", "body", "received_at",
                         reason.alias("reason"))


def apply_read_receipts(insights: DataFrame, api_requests: DataFrame) -> DataFrame:
    """The next insights table with read receipts applied: read, at the latest receipt time."""
    valid = receipt_requests(api_requests, insights).where(F.col("reason").isNull())
    reads = valid.groupBy(F.col("target_id").alias("insight_id")).agg(F.max("received_at").alias("n_read_at"))
    joined = insights.join(reads, "insight_id", "left")
    hit = F.col("n_read_at").isNotNull()
    return joined.select(
        *[c for c in insights.columns if c not in ("is_read", "read_at")],
        F.when(hit, F.lit(True)).otherwise(F.col("is_read")).alias("is_read"),
        F.when(hit, F.col("n_read_at")).otherwise(F.col("read_at")).alias("read_at")).select(*insights.columns)


def rejected_read_receipts(api_requests: DataFrame, insights: DataFrame) -> DataFrame:
    return receipt_requests(api_requests, insights).where(F.col("reason").isNotNull())


SNAPSHOT_COLUMNS = ["id", "client_id", "metric_code", "period_start", "period_end", "value_numeric", "value_json",
                    "unit", "computed_at", "pipeline_run_id", "version"]


# Lanes in which new snapshots are numbered side by side, so that no task sees all of them.
ID_LANES = 4_096


def with_new_ids(rows: DataFrame, keys: list[str], last_id: int, name: str) -> DataFrame:
    """``rows`` with a column of ids above ``last_id`` that no two of them share.

    Clients are dealt to lanes; a lane numbers its rows in key order and uses every ``ID_LANES``-th id.
    The same rows get the same ids again, however they are partitioned.
    """
    lane = F.pmod(F.xxhash64("client_id"), F.lit(ID_LANES))
    turn = F.row_number().over(Window.partitionBy(lane).orderBy(*keys)).cast("long")
    return rows.withColumn(name, F.lit(last_id).cast("long") + (turn - 1) * ID_LANES + lane + 1)


def largest_id(snapshots: DataFrame) -> int:
    """The largest id of the stored snapshots, 0 if there is none."""
    return snapshots.agg(F.max("id")).first()[0] or 0


def merge_snapshots(stored: DataFrame, incoming: DataFrame, params: RunParams, last_id: int) -> DataFrame:
    """The next metric_snapshots table after upserting the run's metrics.

    Keyed on client, code, period end and version. A match takes the new value, detail,
    unit, start, time and run id and keeps its id; a new key gets an unused id above ``last_id``,
    the largest that any stored snapshot has. A replay produces the same table.
    """
    keys = ["client_id", "metric_code", "period_end", "version"]
    now = F.lit(params.now_utc)
    new = with_new_ids(incoming, keys, last_id, "n_id").select(
        *keys, *[F.col(c).alias(f"n_{c}") for c in ("period_start", "value_numeric", "value_json", "unit")],
        "n_id", F.lit(True).alias("_new"))
    old = stored.select(*SNAPSHOT_COLUMNS).withColumn("_old", F.lit(True))
    both = old.join(new, keys, "full_outer")
    hit, was = F.col("_new").isNotNull(), F.col("_old").isNotNull()
    return both.select(
        F.when(was, F.col("id")).otherwise(F.col("n_id")).alias("id"),
        "client_id", "metric_code",
        F.when(hit, F.col("n_period_start")).otherwise(F.col("period_start")).alias("period_start"),
        "period_end",
        F.when(hit, F.col("n_value_numeric")).otherwise(F.col("value_numeric")).alias("value_numeric"),
        F.when(hit, F.col("n_value_json")).otherwise(F.col("value_json")).alias("value_json"),
        F.when(hit, F.col("n_unit")).otherwise(F.col("unit")).alias("unit"),
        F.when(hit, now).otherwise(F.col("computed_at")).alias("computed_at"),
        F.when(hit, F.lit(params.run_id)).otherwise(F.col("pipeline_run_id")).alias("pipeline_run_id"),
        "version")
