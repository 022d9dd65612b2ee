"""Keep every client's results current as new book rows arrive.

New files of vouchers, ledgers, account groups and stock items are read as one stream of tenant
ids. Each micro-batch names the clients it touches (its tenants joined to the client bridge); the
batch refresh then recomputes just those clients, adding their new vouchers to the totals of their
whole history, because aging, concentration and growth span all of it and a late row changes old
months. No event-time watermark is used: a row arriving 400 days after its date still counts.

Every micro-batch writes a new version of the result tables and then a one-row commit
marker naming its folder. A replayed batch (the sink is at-least-once) finds its marker
and does nothing; a batch that died before its marker is redone in a new folder, and its
ids are derived from the batch number, so the redo writes the same rows.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans.context import run_params
from ledgerflow.plans.refresh import read_result, refresh
from ledgerflow.schemas import ENTITY_TABLES, PIPELINE_RUNS, SOURCE_SCHEMAS
from ledgerflow.session import work_dir
from ledgerflow.sources.results import ResultTables
from ledgerflow.sources.tables import Books, join_path, path_exists, table_path
from ledgerflow.sources.tenancy import client_tenants

COMMIT_SCHEMA = "batch_id long, state_dir string"


def _last_commit(spark: SparkSession, commits: str, before: int | None = None):
    """Batch id and state folder of the newest committed batch (before ``before`` if given)."""
    if not path_exists(spark, commits):
        return None
    marks = spark.read.schema(COMMIT_SCHEMA).parquet(commits)
    if before is not None:
        marks = marks.where(F.col("batch_id") < before)
    row = marks.orderBy(F.col("batch_id").desc()).limit(1).collect()
    return (row[0]["batch_id"], row[0]["state_dir"]) if row else None


def _arrivals(spark: SparkSession, root: str, landing: str | None, max_files: int | None) -> DataFrame:
    """Tenants of new rows, whatever table they are for."""
    streams = []
    for _, table in ENTITY_TABLES:
        reader = spark.readStream.schema(SOURCE_SCHEMAS[table]).option("recursiveFileLookup", True)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        # As a glob on its own name a path may be a single file, or not exist yet.
        path = join_path(landing, table) if landing else table_path(root, table)
        streams.append(reader.parquet(path[:-1] + "[" + path[-1] + "]").select("tenant_id"))
    return reduce(DataFrame.union, streams)


def refresh_on_arrival(spark: SparkSession, root: str, out_dir: str | None = None, landing: str | None = None,
                       as_of=None, now=None, run_prefix: str = "arrival", processing_time: str | None = None,
                       max_files_per_trigger: int | None = None, timeout_s: float | None = None) -> DataFrame:
    """Stream new files of the books and refresh the clients each batch touches.

    ``landing`` is a folder that receives new files in a folder per table (``vouchers``, ``ledgers``,
    ``account_groups``, ``stock_items``); without it the tables of ``root`` themselves are streamed.
    The books are the tables of ``root`` plus every landed file. ``processing_time`` runs continuously at that interval; by default the stream
    processes what is there and stops. After ``timeout_s`` seconds the stream is stopped; the next
    call takes up what it left. Returns the audit rows of every refresh so far.
    """
    out = out_dir or work_dir(spark, "arrival", uuid.uuid4().hex[:12])
    commits = join_path(out, "commits")
    params = run_params(as_of, now)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        done = _last_commit(spark, commits)
        if done is not None and done[0] >= batch_id:
            return
        # Files are listed here, for each batch, so that its own rows and all before are in the books.
        previous = _last_commit(spark, commits, before=batch_id)
        books = Books(spark, root)
        for _, table in ENTITY_TABLES:
            if landing and path_exists(spark, join_path(landing, table)):
                landed = spark.read.schema(SOURCE_SCHEMAS[table]).option("recursiveFileLookup", True).parquet(
                    join_path(landing, table))
                books = books.with_tables(**{table: books.table(table).unionByName(landed)})
        tenants = client_tenants(books.client_profiles, books.sync_records)
        touched = batch.select("tenant_id").distinct().join(tenants, "tenant_id").select("client_id").distinct()
        state = join_path(out, "batches", f"{batch_id:010d}-{uuid.uuid4().hex[:8]}")
        batch_params = run_params(params.as_of, params.now, f"{run_prefix}-{batch_id}", force=True)
        refresh(books, batch_params, state, ResultTables(spark, previous[1] if previous else None), clients=touched)
        spark.createDataFrame([(batch_id, state)], COMMIT_SCHEMA).write.mode("append").parquet(commits)

    writer = (_arrivals(spark, root, landing, max_files_per_trigger).writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", join_path(out, "checkpoint")))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    query = writer.start()
    try:
        query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    finally:
        query.stop()
    last = _last_commit(spark, commits)
    if last is None:
        return spark.createDataFrame([], PIPELINE_RUNS)
    return read_result(spark, last[1], "pipeline_runs").where(F.col("run_id").startswith(f"{run_prefix}-"))
