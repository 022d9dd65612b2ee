"""Metrics compared with those of other clients in the same vertical.

There are few verticals and metrics but any number of clients, so a group of peers is never
sorted in one task: its distinct values are range partitioned, counted within each partition,
and shifted by the counts of the partitions before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PEERS = ["vertical", "metric_code", "period_end"]
PERCENTILES = (25, 50, 75, 90)


def value_ranks(values: DataFrame) -> DataFrame:
    """Distinct values of each peer group in sorted partitions, with their counts.

    The result must be stored before ``with_peers_below`` reads it, as a second execution may
    draw the partition borders elsewhere.
    """
    return (values.groupBy(*PEERS, "value_numeric").agg(F.count(F.lit(1)).alias("n"))
            .repartitionByRange(*PEERS, "value_numeric").withColumn("part", F.spark_partition_id()))


def with_peers_below(ranks: DataFrame) -> DataFrame:
    """Stored value ranks with the number of peers whose value is smaller, and of all peers."""
    parts = ranks.groupBy(*PEERS, "part").agg(F.sum("n").alias("part_size"))
    group = Window.partitionBy(*PEERS)
    before = Window.unboundedPreceding, -1
    # A partition holds few groups, so there are about as many rows here as partitions and groups.
    shifts = parts.select(*PEERS, "part", F.sum("part_size").over(group).alias("sample_size"),
                          F.coalesce(F.sum("part_size").over(group.orderBy("part").rowsBetween(*before)),
                                     F.lit(0)).alias("shift"))
    inside = Window.partitionBy(*PEERS, "part").orderBy("value_numeric").rowsBetween(*before)
    return (ranks.withColumn("inside", F.coalesce(F.sum("n").over(inside), F.lit(0)))
            .join(F.broadcast(shifts), [*PEERS, "part"])
            .select(*PEERS, "value_numeric", "n", "sample_size", (F.col("shift") + F.col("inside")).alias("below")))


def _value_at(position: Column) -> Column:
    return F.max(F.when((F.col("below") <= position) & (position < F.col("below") + F.col("n")),
                        F.col("value_numeric")))


def percentiles(below: DataFrame) -> DataFrame:
    """Peer count and exact percentiles, linear between neighbours, of every group."""
    figures = []
    for p in PERCENTILES:
        hundredths = (F.col("sample_size") - 1) * p
        figures += [_value_at(F.floor(hundredths / 100)).alias(f"low{p}"),
                    _value_at(F.ceil(hundredths / 100)).alias(f"high{p}")]
    found = below.groupBy(*PEERS, "sample_size").agg(*figures)
    return found.select(*PEERS, "sample_size", *(
        (F.col(f"low{p}") + (F.col(f"high{p}") - F.col(f"low{p}"))
         * (F.pmod((F.col("sample_size") - 1) * p, F.lit(100)) / 100.0)).alias(f"p{p}") for p in PERCENTILES))


def peer_benchmarks(values: DataFrame, below: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Every client's figures beside the percentiles of its peers and the share it exceeds.

    ``benchmarks`` has a row per vertical, metric and day, far below any broadcast limit.
    """
    share = F.col("below") * 100.0 / F.col("sample_size")
    return (values.join(below.select(*PEERS, "value_numeric", "below"), [*PEERS, "value_numeric"])
            .join(F.broadcast(benchmarks), PEERS)
            .select("client_id", "vertical", "metric_code", "period_end", "value_numeric", "sample_size",
                    *(f"p{p}" for p in PERCENTILES), share.alias("share_below")))
