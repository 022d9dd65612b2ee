"""Parquet readers for the source books and stored state, and new locations for results."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.schemas import ENTITY_TABLES, SOURCE_SCHEMAS
from ledgerflow.session import work_dir
from ledgerflow.sources.tenancy import client_tenants

# The folders of books laid out by tenant. Stored copies depend on the number.
TENANT_BUCKET = "tenant_bucket"
TENANT_BUCKETS = 256


def tenant_bucket(tenant: Column | str = "tenant_id") -> Column:
    return F.pmod(F.xxhash64(tenant), F.lit(TENANT_BUCKETS)).cast("int")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a book folder with its declared schema.

    Column pruning and filters reach the Parquet scan because every consumer selects
    from this DataFrame declaratively.
    """
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(root, name))


def join_path(base: str, *parts: str) -> str:
    return os.path.join(base, *parts) if "://" not in base else "/".join([base.rstrip("/"), *parts])


def _file_system(spark: SparkSession, path: str):
    """A path as the file system of the session knows it, and that file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system the session can reach."""
    hadoop_path, files = _file_system(spark, path)
    return files.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder."""
    hadoop_path, files = _file_system(spark, path)
    return [status.getPath().getName() for status in files.listStatus(hadoop_path)]


class WorkTables:
    """Tables that one run writes for itself, in a new folder under the session's work folder."""

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._folder = new_location(spark, job)
        self._written = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back."""
        self._written += 1
        return write_new(df, join_path(self._folder, str(self._written)))

    def drop(self) -> None:
        """Remove the tables; what was read from them must be finished."""
        if self._written:
            hadoop_path, files = _file_system(self._spark, self._folder)
            files.delete(hadoop_path, True)
            self._written = 0


def new_location(spark: SparkSession, job: str) -> str:
    """A path for a job's result table that nothing uses yet, under the session's work folder."""
    return work_dir(spark, job, uuid.uuid4().hex)


def write_new(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a location that must not exist yet, and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Books:
    """The tables of one book folder, each read lazily and at most once per instance.

    Of books laid out by tenant (``sources.layout``), only the folders in ``buckets`` are read when given.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None,
                 buckets: set[int] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(overrides or {})
        self._buckets = buckets

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def _read(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def table(self, name: str) -> DataFrame:
        rows = self._read(name)
        if TENANT_BUCKET not in rows.columns:
            return rows
        if self._buckets is not None:
            rows = rows.where(F.col(TENANT_BUCKET).isin(sorted(self._buckets)))
        return rows.drop(TENANT_BUCKET)

    def of_clients(self, clients: DataFrame) -> "Books":
        """The same books with the profiles and upload sessions of ``clients`` alone.

        Of books laid out by tenant, only the folders that hold these clients' tenants are read.
        """
        keep = clients.select("client_id").distinct()
        chosen = self.with_tables(
            client_profiles=self.table("client_profiles").join(keep, "client_id", "left_semi"),
            sync_records=self.table("sync_records").join(keep, "client_id", "left_semi"))
        if any(TENANT_BUCKET in self._read(table).columns for _, table in ENTITY_TABLES):
            tenants = client_tenants(chosen.client_profiles, chosen.sync_records)
            # At most TENANT_BUCKETS numbers, whatever the number of clients.
            chosen._buckets = {row[0] for row in tenants.select(tenant_bucket()).distinct().collect()}
        return chosen

    def with_tables(self, **frames: DataFrame) -> "Books":
        """A copy whose named tables are replaced, for incremental and replayed runs."""
        return Books(self.spark, self.root, self._frames | frames, self._buckets)
