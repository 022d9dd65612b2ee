"""Helpers shared by the corpus operators: scratch tables on shared storage and Arrow conversions."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import work_dir
from ledgerflow.sources.tables import WorkTables

# Longer pieces of text are worked out anew each time, so that the caches of pieces, limited by
# their number, are limited in bytes too.
CACHED_LENGTH = 64
TEMPORARY: ContextVar[WorkTables | None] = ContextVar("temporary", default=None)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new path in the session's shared checkpoint folder; nothing exists there yet."""
    return work_dir(spark, f"{purpose}-{uuid.uuid4().hex}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    The result survives the loss of executors, its lineage is one scan, and values that
    depend on the row order of one execution (row numbers) are fixed from here on.
    """
    temporary = TEMPORARY.get()
    if temporary:
        return temporary.store(df)
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables ``stored`` inside when leaving; results made from them must be written by then."""
    tables = WorkTables(spark, "temporary")
    before = TEMPORARY.set(tables)
    try:
        yield
    finally:
        TEMPORARY.reset(before)
        tables.drop()


def numbered(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` packed into one column ``row`` beside a unique ``row_id``, stored.

    Packing keeps the operators clear of extra columns whatever their names, and the row
    number tells apart repeated rows and rows without a document id.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row")), "numbered")


def byte_values(array: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of every text of an Arrow column, nulls as empty."""
    return [value or b"" for value in array.cast(pa.binary()).to_pylist()]


def without_cycle_search(batches: Iterator) -> Iterator:
    """Pass batches on while Python's search for reference cycles is off.

    Its time grows with the objects that a task keeps, here caches of millions of entries
    that hold no garbage.
    """
    gc.disable()
    try:
        yield from batches
    finally:
        gc.enable()


def slices(batches: Iterator[pa.Array], rows: int = 1_000) -> Iterator[pa.Array]:
    """The values of ``batches`` in portions of at most ``rows``, so that few Python objects live at a time."""
    for batch in batches:
        for at in range(0, max(1, len(batch)), rows):
            yield batch.slice(at, rows)
