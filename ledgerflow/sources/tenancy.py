"""Which client owns which tenant's books.

A client owns the tenants its upload sessions name; a client without any such tenant
books under its own id. A tenant named by two clients belongs to both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def all_clients(profiles: DataFrame, sync_records: DataFrame) -> DataFrame:
    """Distinct client ids of the profiles and the upload sessions together."""
    return (profiles.select("client_id").unionByName(sync_records.select("client_id"))
            .where(F.col("client_id").isNotNull()).distinct())


def client_tenants(profiles: DataFrame, sync_records: DataFrame) -> DataFrame:
    """One row per client and owned tenant; ids are compared as exact text."""
    named = (sync_records.where(F.col("client_id").isNotNull() & F.col("tenant_id").isNotNull())
             .select("client_id", "tenant_id").distinct())
    return (all_clients(profiles, sync_records).join(named, "client_id", "left")
            .select("client_id", F.coalesce("tenant_id", "client_id").alias("tenant_id")))


# Largest bridge, in rows, that is broadcast to every task of a join with the books. A
# bridge row is a client id, a tenant id and a flag (about 100 bytes), so this keeps the
# broadcast near 25 MB; a larger bridge is joined by shuffling both sides on the tenant.
BROADCAST_BRIDGE_ROWS = 250_000


def attach_clients(rows: DataFrame, bridge: DataFrame, bridge_rows: int | None = None) -> DataFrame:
    """Rows of a source table with the owning client in front.

    ``bridge`` holds ``client_id`` and ``tenant_id`` and may carry a few more per-client
    columns. Rows of tenants nobody owns are dropped; a shared tenant's rows go to each
    owner. When the bridge's measured row count ``bridge_rows`` is at most
    ``BROADCAST_BRIDGE_ROWS`` it is broadcast, so the books are joined where they are read
    and never shuffled; otherwise both sides are shuffled on the tenant and adaptive
    execution splits the partition of a tenant that holds a large share of the rows.
    """
    side = F.broadcast(bridge) if bridge_rows is not None and bridge_rows <= BROADCAST_BRIDGE_ROWS else bridge
    joined = rows.join(side, "tenant_id", "inner")
    front = ["client_id"] + [c for c in bridge.columns if c not in ("client_id", "tenant_id")]
    return joined.select(*front, *rows.columns)
