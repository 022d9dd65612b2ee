"""Stored result tables in client buckets, of which a refresh replaces only those it touches.

Every refresh writes a new version folder. It holds the buckets that the refresh replaced and, written
last, a manifest that names the current folder of every bucket of every table, in this version or
an earlier one. A version without a manifest doesn't count, so a refresh that dies midway leaves
the one before it in force, and readers of an earlier version keep its files. A version folder
can be removed once no manifest in use names it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.sources.tables import join_path, list_folder, path_exists

BUCKETS = 64
_MANIFEST = "table string, bucket int, buckets int, path string"


class ResultTables:
    """The result tables of one version, or of none yet."""

    def __init__(self, spark: SparkSession, version: str | None = None, buckets: int = BUCKETS):
        self.spark = spark
        self.buckets = buckets
        self.paths: dict[tuple[str, int], str] = {}
        if version and path_exists(spark, join_path(version, "manifest", "_SUCCESS")):
            # One row per table and bucket, whatever the tables hold.
            for row in spark.read.schema(_MANIFEST).parquet(join_path(version, "manifest")).collect():
                self.buckets = row["buckets"]
                self.paths[row["table"], row["bucket"]] = row["path"]

    def __contains__(self, table: str) -> bool:
        return any(name == table for name, _ in self.paths)

    def bucket(self, client: Column | str = "client_id") -> Column:
        return F.pmod(F.xxhash64(client), F.lit(self.buckets)).cast("int")

    def read(self, table: str, schema: StructType, buckets: set[int] | None = None) -> DataFrame:
        """A table, or the rows of some of its buckets."""
        paths = [path for (name, bucket), path in sorted(self.paths.items())
                 if name == table and (buckets is None or bucket in buckets)]
        reader = self.spark.read.schema(schema)
        return reader.parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def replace(self, version: str, table: str, rows: DataFrame, buckets: set[int]) -> None:
        """Write ``rows`` to the new version as all that ``buckets`` of ``table`` hold."""
        target = join_path(version, table)
        (rows.withColumn("bucket", self.bucket()).hint("rebalance", "bucket")
         .write.mode("errorifexists").partitionBy("bucket").parquet(target))
        for bucket in buckets:
            self.paths.pop((table, bucket), None)
        for name in list_folder(self.spark, target):
            if name.startswith("bucket="):
                self.paths[table, int(name.removeprefix("bucket="))] = join_path(target, name)

    def append(self, version: str, table: str, rows: DataFrame) -> None:
        """Write ``rows`` to the new version beside all that ``table`` holds already."""
        target = join_path(version, table)
        rows.write.mode("errorifexists").parquet(target)
        self.paths[table, 1 + max((part for name, part in self.paths if name == table), default=-1)] = target

    def commit(self, version: str) -> None:
        """Make the new version valid by writing its manifest."""
        rows = [(table, bucket, self.buckets, path) for (table, bucket), path in self.paths.items()]
        self.spark.createDataFrame(rows, _MANIFEST).coalesce(1).write.mode("errorifexists").parquet(
            join_path(version, "manifest"))
