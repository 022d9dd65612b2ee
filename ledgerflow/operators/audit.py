"""The refresh audit and the per-client scorecard.

Both read one wide row per client. The audit joins it to the client list, so every client gets
exactly one row whatever happened to its books.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.loans import best_offer
from ledgerflow.operators.metrics import METRIC_COLUMNS
from ledgerflow.params import RunParams

RUN_COLUMNS = ["run_id", "client_id", "status", "layer_reached", "vouchers_pulled", "metrics_computed",
               "alerts_raised", "error_message"]

_FAILURE_TEXT = {
    0: "unknown vertical",
    2: "unreadable ledger balance",
    3: "unreadable voucher amount",
}


def _failure_message(layer: Column) -> Column:
    expr = None
    for code, text in _FAILURE_TEXT.items():
        expr = F.when(layer == code, F.lit(text)) if expr is None else expr.when(layer == code, F.lit(text))
    return expr


def run_audit(settings: DataFrame, outcomes: DataFrame, counts: DataFrame, params: RunParams,
              refreshed: DataFrame | None = None) -> DataFrame:
    """One audit row per profile client for this run.

    ``settings`` lists the profile clients; ``outcomes`` has the wide row of the known ones with
    the stage at which they fail, their metrics and alerts; ``counts`` is the new-row count
    per client and entity type; ``refreshed`` lists the clients whose results are recomputed
    (default: those with new rows, or all when the run is forced). Other clients are skipped,
    whatever their books hold.
    """
    vouchers = F.when(F.col("entity_type") == "voucher", F.col("n"))
    new = counts.groupBy("client_id").agg(F.sum("n").alias("_total"), F.sum(vouchers).alias("_pulled"))
    computed = sum(F.col(column).isNotNull().cast("long") for column in METRIC_COLUMNS.values())
    results = outcomes.select("client_id", F.col("failed_layer").alias("_layer"), computed.alias("_metrics"),
                              F.col("alert_count").alias("_alerts"))
    rows = settings.select("client_id", "known").join(new, "client_id", "left").join(results, "client_id", "left")
    if refreshed is None:
        rows = rows.withColumn("_todo", F.lit(params.force) | (F.col("_total") > 0))
    else:
        rows = rows.join(refreshed.select("client_id").distinct().withColumn("_todo", F.lit(True)), "client_id", "left")
    todo = F.coalesce(F.col("_todo"), F.lit(False))
    rows = rows.withColumn("failed_layer", F.when(~F.col("known"), F.lit(0)).when(todo, F.col("_layer")))
    layer = F.col("failed_layer")
    failed = layer.isNotNull()
    success = ~failed & todo
    zero = F.lit(0).cast("long")
    return rows.select(
        F.lit(params.run_id).alias("run_id"), "client_id",
        F.when(failed, "failed").when(success, "success").otherwise("skipped").alias("status"),
        F.when(failed, layer).when(success, F.lit(7)).otherwise(F.lit(1)).cast("int").alias("layer_reached"),
        F.when(layer == 0, zero).otherwise(F.coalesce("_pulled", zero)).alias("vouchers_pulled"),
        F.when(success, F.coalesce("_metrics", zero)).otherwise(zero).alias("metrics_computed"),
        F.when(success, F.coalesce("_alerts", zero)).otherwise(zero).alias("alerts_raised"),
        F.when(failed, _failure_message(layer)).alias("error_message"),
        F.lit(params.now_utc).alias("started_at"),
        F.lit(params.now_utc).alias("finished_at"))


def client_scorecard(offers: DataFrame) -> DataFrame:
    """Key metrics, alert count and the largest loan offer of every healthy client."""
    m = {code: F.col(col) for code, col in METRIC_COLUMNS.items()}
    return offers.withColumn("_best", best_offer()).select(
        "client_id",
        m["receivables.dso"]["value"].alias("dso"),
        m["working_capital.current_ratio"]["value"].alias("current_ratio"),
        m["working_capital.net_working_capital"]["nwc_paise"].alias("nwc_paise"),
        m["cash_flow.burn_rate"]["runway_days"].alias("runway_days"),
        m["ccc.cash_conversion_cycle"]["value"].alias("ccc"),
        "alert_count", F.col("_best.product").alias("best_product"), F.col("_best.amount_paise").alias("best_amount_paise"))
