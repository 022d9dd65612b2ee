"""Change detection by id high-water marks.

Source ids grow in arrival order, so a client has new rows of an entity type exactly when
its tenants hold ids above the stored watermark. Edits without a new id, deletions and
the passing of time do not count as changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.params import RunParams
from ledgerflow.schemas import ENTITY_TABLES
from ledgerflow.sources.tables import Books
from ledgerflow.sources.tenancy import attach_clients


def stored_watermarks(watermarks: DataFrame) -> DataFrame:
    """Stored watermarks with exact copies removed (one row per client and entity type)."""
    return (watermarks.where(F.col("client_id").isNotNull() & F.col("entity_type").isNotNull())
            .groupBy("client_id", "entity_type")
            .agg(F.max("last_synced_id").alias("last_synced_id"), F.max("last_synced_at").alias("last_synced_at")))


def profile_entity_grid(profiles: DataFrame) -> DataFrame:
    """Every profile client with each of the four entity types (an explode, not a join)."""
    types = F.array(*[F.lit(t) for t, _ in ENTITY_TABLES])
    return (profiles.where(F.col("client_id").isNotNull()).select("client_id").distinct()
            .select("client_id", F.explode(types).alias("entity_type")))


def new_rows(books: Books, tenants: DataFrame, bridge_rows: int | None = None) -> DataFrame:
    """Rows above each client's watermark, per entity type; four rows per profile client.

    Only ``tenant_id`` and ``id`` are read from each source table. The watermarks travel with
    the tenants (whose measured number is ``bridge_rows``), so new rows are counted where
    they are read and a client with very many rows sends one count per task.
    """
    ids = None
    for entity, table in ENTITY_TABLES:
        part = books.table(table).select("tenant_id", "id", F.lit(entity).alias("entity_type"))
        ids = part if ids is None else ids.unionByName(part)
    marks = (stored_watermarks(books.sync_watermarks).where(F.col("entity_type").isin(*(e for e, _ in ENTITY_TABLES)))
             .groupBy("client_id").agg(F.map_from_entries(F.collect_list(
                 F.struct("entity_type", "last_synced_id"))).alias("marks")))
    owned = attach_clients(ids, tenants.join(marks, "client_id", "left"), bridge_rows)
    fresh = (owned.where(F.col("id") > F.coalesce(F.try_element_at("marks", F.col("entity_type")), F.lit(0)))
             .groupBy("client_id", "entity_type")
             .agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("max_id")))
    return (profile_entity_grid(books.client_profiles).join(fresh, ["client_id", "entity_type"], "left")
            .select("client_id", "entity_type", F.coalesce("n", F.lit(0).cast("long")).alias("n"), "max_id"))


def changed_clients(counts: DataFrame) -> DataFrame:
    """Profile clients with at least one new row of any type, with the total count."""
    return (counts.groupBy("client_id").agg(F.sum("n").alias("total"))
            .where(F.col("total") > 0))


def advance_watermarks(watermarks: DataFrame, counts: DataFrame, params: RunParams,
                       succeeded: DataFrame | None = None) -> DataFrame:
    """The whole next watermark table.

    A profile client's type moves to its largest new id, stamped ``now``, when it has new
    rows; otherwise it keeps its stored row, or starts at id 0 when none was stored. When
    ``succeeded`` is given, only those clients move, so a failed refresh is retried.
    Stored rows of clients without a profile stay as they are.
    """
    now = F.lit(params.now_utc)
    stored = stored_watermarks(watermarks)
    moving = counts
    if succeeded is not None:
        ok = succeeded.select("client_id").distinct().withColumn("_ok", F.lit(True))
        moving = counts.join(ok, "client_id", "left").withColumn(
            "n", F.when(F.col("_ok"), F.col("n")).otherwise(F.lit(0).cast("long")))
    joined = moving.join(stored, ["client_id", "entity_type"], "left")
    advance = F.col("n") > 0
    next_rows = joined.select(
        "client_id", "entity_type",
        F.when(advance, F.col("max_id")).otherwise(F.coalesce("last_synced_id", F.lit(0).cast("long")))
        .alias("last_synced_id"),
        F.when(advance, now).otherwise(F.coalesce("last_synced_at", now)).alias("last_synced_at"))
    others = stored.join(counts.select("client_id").distinct(), "client_id", "left_anti")
    return next_rows.unionByName(others)
