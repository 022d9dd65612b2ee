"""One batch refresh of the whole portfolio, replacing the results of the clients that need it.

The flow is the lazy graph of ``Portfolio`` restricted to the clients that need a refresh
(those with new source rows, or all when forced, optionally intersected with a given
list). Clients with an unknown vertical or unreadable money text fail on their own: they
get a ``failed`` audit row and no results, and their watermarks do not move, so the next
run retries them, while every other client is refreshed normally.

Results live in client buckets (``sources.results``). A refresh reads and rewrites only the
buckets of its clients and commits them together, so a run that dies midway changes nothing and is
simply repeated. The vouchers' daily totals are such a table too: a refresh parses only the
vouchers above the id that the totals reach, and adds them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import audit as A
from ledgerflow.operators import books as B
from ledgerflow.operators import detectors as D
from ledgerflow.operators import insights as I
from ledgerflow.operators import loans as L
from ledgerflow.operators import merges as W
from ledgerflow.operators.metrics import compute_metrics as _long_metrics
from ledgerflow.params import RunParams
from ledgerflow.plans.context import client_table, run_params
from ledgerflow.plans.portfolio import Portfolio
from ledgerflow.schemas import PIPELINE_RUNS, SOURCE_SCHEMAS, STATE_SCHEMAS
from ledgerflow.session import work_dir
from ledgerflow.sources import changes
from ledgerflow.sources.results import ResultTables
from ledgerflow.sources.tables import Books, WorkTables, join_path, path_exists, table_path
from ledgerflow.sources.tenancy import attach_clients


def _schema(table: str):
    return STATE_SCHEMAS.get(table) or SOURCE_SCHEMAS[table]


def read_result(spark: SparkSession, version: str, table: str) -> DataFrame:
    """A result table as of one refresh, ``version`` being the folder that it wrote."""
    return ResultTables(spark, version).read(table, _schema(table))


def _stored(books: Books, results: ResultTables, table: str, buckets: set[int] | None) -> DataFrame:
    """The rows of a stored table, in all or some ``buckets``; before the first refresh all that the books carry."""
    if results.paths:
        return results.read(table, _schema(table), buckets)
    if table == "pipeline_runs" and path_exists(books.spark, table_path(books.root, table)):
        return books.spark.read.schema(PIPELINE_RUNS).parquet(table_path(books.root, table))
    return books.table(table) if table in SOURCE_SCHEMAS else books.spark.createDataFrame([], _schema(table))


def _voucher_totals(p: Portfolio, totals: DataFrame, marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Daily totals of all vouchers of the portfolio's clients, and how far they reach.

    Stored ``totals`` are extended by the vouchers above their mark. They don't serve clients
    whose tenants have changed since.
    """
    last = p.books.vouchers.agg(F.max("id")).first()[0] or 0
    tenants = p.bridge.where("known").groupBy("client_id").agg(F.sort_array(F.collect_set("tenant_id")).alias("tenants"))
    reached = tenants.join(marks, ["client_id", "tenants"], "left").select("client_id", F.col("last_id").alias("_from"))
    lowest, whole = reached.agg(F.min("_from"), F.count(F.when(F.col("_from").isNull(), 1))).first()
    ids = F.col("id").between(F.lit(lowest + 1 if lowest is not None and not whole else -2**63), F.lit(last))
    rows = attach_clients(p.books.vouchers.where(ids), p.bridge.join(reached, "client_id", "left"), p.bridge_rows)
    new = B.daily_party_totals(rows.where(F.col("_from").isNull() | (F.col("id") > F.col("_from"))))
    old = totals.join(reached.where(F.col("_from").isNotNull()), "client_id", "left_semi")
    both = old.unionByName(new).groupBy("client_id", "voucher_type", "party", "date", "voucher_date").agg(
        B.exact_sum("total_paise").cast(B.TOTAL_TYPE).alias("total_paise"),
        *(F.sum(n).alias(n) for n in ("voucher_count", "rejects", "row_count")))
    return both.select(*totals.columns), tenants.select("client_id", F.lit(last).cast("long").alias("last_id"), "tenants")


def refresh(books: Books, params: RunParams, version: str, results: ResultTables, clients: DataFrame | None = None,
            recount: bool = False) -> DataFrame:
    """Refresh the portfolio of ``books`` from the stored ``results`` and write the new version.

    ``clients`` limits the run to those clients; ``params.force`` refreshes them even without new
    rows; ``recount`` reads all their vouchers again, for books whose old rows were changed.
    Returns the run's audit rows.
    """
    work = WorkTables(books.spark, "refresh")
    if results.paths:
        books = books.with_tables(sync_watermarks=results.read("sync_watermarks", _schema("sync_watermarks")))
    full = Portfolio(books, params)
    counts = work.store(changes.new_rows(books, full.tenants, full.bridge_rows))
    todo = counts.groupBy("client_id").agg(F.sum("n").alias("total")).where(F.lit(params.force) | (F.col("total") > 0))
    if clients is not None:
        todo = todo.join(clients.select("client_id").distinct(), "client_id", "left_semi")
    todo = work.store(todo.select("client_id"))
    buckets = set(range(results.buckets))
    if results.paths:
        buckets = {row[0] for row in todo.select(results.bucket()).distinct().collect()}

    def stored(table: str) -> DataFrame:
        return _stored(books, results, table, buckets)

    replaced = {}  # new rows of each table, for all clients of the buckets
    p = full.only(todo)
    totals, marks = stored("daily_totals"), stored("voucher_marks")
    nothing = F.lit(not recount)
    p.daily, reached = _voucher_totals(p, totals.where(nothing), marks.where(nothing))
    p.daily = work.store(p.daily)
    for table, old, new in (("daily_totals", totals, p.daily), ("voucher_marks", marks, reached)):
        replaced[table] = old.join(todo, "client_id", "left_anti").unionByName(new)

    wide = work.store(p.metrics)
    alerted = work.store(D.with_alerts(wide.where(~F.col("failed")), stored("alerts"), params))
    healthy = alerted.select("client_id")
    last_id = W.largest_id(_stored(books, results, "metric_snapshots", None))
    replaced["metric_snapshots"] = W.merge_snapshots(stored("metric_snapshots"), _long_metrics(alerted, params), params, last_id)
    replaced["alerts"] = D.append_alerts(stored("alerts"), alerted, params)
    replaced["insights"] = I.store_insights(stored("insights"), I.render_insights(alerted, params), params)
    replaced["loan_recommendations"] = L.supersede_recommendations(
        stored("loan_recommendations"), L.recommendations(L.with_offers(alerted, params), params), params)
    classified = p.classified.join(healthy, "client_id", "left_semi").select(*B.CLASSIFIED_COLUMNS)
    replaced["classified_ledgers"] = W.merge_ledgers(stored("classified_ledgers"), classified, params)
    replaced["parties"] = W.merge_parties(stored("parties"), p.party_roles.join(healthy, "client_id", "left_semi"))

    outcomes = alerted.unionByName(wide.where("failed"), allowMissingColumns=True)
    audit = work.store(A.run_audit(full.resolved, outcomes, counts, params, refreshed=todo))
    succeeded = audit.where(F.col("status") == "success").select("client_id")
    replaced["sync_watermarks"] = changes.advance_watermarks(
        stored("sync_watermarks"), counts.where(results.bucket().isin(buckets)), params, succeeded=succeeded)
    runs = audit.select(*PIPELINE_RUNS.fieldNames())

    # The money text that failed a client; the books are read again only if there is such a client.
    failed = wide.where("failed").select("client_id")
    rejects = B.amount_rejects(p.voucher_rows, p.ledger_rows).join(failed, "client_id", "left_semi")
    (rejects.limit(0) if failed.isEmpty() else rejects).write.parquet(join_path(version, "amount_rejects"))
    history = runs if results.paths else stored("pipeline_runs").unionByName(runs)
    for table, rows in replaced.items():
        results.replace(version, table, rows, buckets)
    results.append(version, "pipeline_runs", history)
    results.commit(version)
    work.drop()
    return results.read("pipeline_runs", PIPELINE_RUNS).where(F.col("run_id") == params.run_id)


def refresh_portfolio(spark: SparkSession, root: str, out_dir: str | None = None, as_of=None, now=None,
                      run_id: str | None = None, force: bool = False, clients=None,
                      state_dir: str | None = None) -> DataFrame:
    """Refresh all results of the given clients (default: every client with new rows) in one run.

    Stored results come from ``state_dir`` when given (the ``out_dir`` of an earlier run),
    else from the book folder; ``read_result`` reads those of this run. A forced run also reads all
    vouchers again. Returns this run's audit rows.
    """
    params = run_params(as_of, now, run_id, force)
    version = out_dir or work_dir(spark, "refresh", f"{params.run_id}-{uuid.uuid4().hex[:12]}")
    wanted = None if clients is None else client_table(spark, clients)
    runs = refresh(Books(spark, root), params, version, ResultTables(spark, state_dir), wanted, recount=force)
    return runs.select(*A.RUN_COLUMNS)
