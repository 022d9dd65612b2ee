"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (long columns ``a`` and ``b``): ``node``, ``component``.

    ``component`` is one node of the component. In each round every node moves to the neighbour
    (or itself) that comes first in a random order, and the links follow; the order changes from
    round to round, so the links die out after a number of rounds logarithmic in their number.
    Nothing is collected; hot nodes are aggregated before their shuffle.
    """
    both = links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a"))
    edges = stored(both.distinct(), "links")
    labels = edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    turn = 0
    while not edges.isEmpty():
        order = F.struct(F.xxhash64("b", F.lit(turn)), F.col("b").alias("node"))
        itself = F.struct(F.xxhash64("a", F.lit(turn)), F.col("a").alias("node"))
        moves = stored(edges.groupBy("a").agg(F.min(order).alias("first"))
                       .select(F.col("a").alias("old"), F.least("first", itself)["node"].alias("new")), "moves")
        labels = stored(labels.join(moves, labels.component == moves.old, "left")
                        .select("node", F.coalesce("new", "component").alias("component")), "labels")
        edges = stored(edges.join(moves.select(F.col("old").alias("a"), F.col("new").alias("x")), "a")
                       .join(moves.select(F.col("old").alias("b"), F.col("new").alias("y")), "b")
                       .where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "links")
        turn += 1
    return labels
