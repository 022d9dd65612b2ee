"""Books laid out by tenant, so that a job for a few clients reads only those clients' files.

Vouchers, ledgers, account groups and stock items lie in a folder per bucket of tenants. Jobs read
such a book folder like any other; one that is limited to some clients skips the other buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schemas import ENTITY_TABLES, SOURCE_SCHEMAS
from ledgerflow.sources.tables import TENANT_BUCKET, path_exists, read_table, table_path, tenant_bucket


def add_rows(rows: DataFrame, root: str, table: str, mode: str = "append") -> None:
    """Write rows of a book table to the folders of their tenants, beside what these hold.

    Rebalancing gives each bucket few files and splits that of a tenant with very many rows.
    """
    (rows.select(*SOURCE_SCHEMAS[table].names, tenant_bucket().alias(TENANT_BUCKET)).hint("rebalance", TENANT_BUCKET)
     .write.mode(mode).partitionBy(TENANT_BUCKET).parquet(table_path(root, table)))


def lay_out_books(spark: SparkSession, root: str, target: str) -> None:
    """Copy the books in ``root`` to the new folder ``target``, laid out by tenant."""
    by_tenant = {table for _, table in ENTITY_TABLES}
    for table in SOURCE_SCHEMAS:
        if table in by_tenant:
            add_rows(read_table(spark, root, table), target, table, mode="errorifexists")
        else:
            read_table(spark, root, table).write.mode("errorifexists").parquet(table_path(target, table))
    runs = table_path(root, "pipeline_runs")
    if path_exists(spark, runs):
        spark.read.parquet(runs).write.mode("errorifexists").parquet(table_path(target, "pipeline_runs"))
