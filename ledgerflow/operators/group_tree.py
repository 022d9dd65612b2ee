"""Ledger categories found by walking up a tenant's own account group tree.

Custom groups hang below standard ones at any depth. Every group first points to its parent;
each round then lets it point where its target points, so the reach doubles and a tree of
depth ``d`` needs about ``log2(d)`` joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import strip_ws
from ledgerflow.operators.books import classify_ledgers

TREE = ["client_id", "tenant_id"]


def _group_name(name: Column) -> Column:
    return F.nullif(F.lower(strip_ws(name)), F.lit(""))


def _category(name: Column) -> Column:
    return F.try_element_at(F.col("category_map"), name)


def known_ancestors(groups: DataFrame) -> DataFrame:
    """The nearest ancestor with a category, and the steps to it, of every account group.

    ``groups`` are account groups with their client and its category map. Groups above which
    no name is known, or which lead into a loop, have a null ``matched_group``.
    """
    parent = _group_name(F.col("parent"))
    found = _category(parent)
    nodes = (groups.groupBy(*TREE, _group_name(F.col("name")).alias("group_name"))
             .agg(F.max_by(F.struct(parent.alias("parent"), found.alias("category")), "id").alias("up"))
             .where(F.col("group_name").isNotNull())
             .select(*TREE, "group_name", F.when(F.col("up.category").isNull(), F.col("up.parent")).alias("next"),
                     F.when(F.col("up.category").isNotNull(), F.col("up.parent")).alias("matched_group"),
                     "up.category", F.lit(1).alias("depth"))
             .checkpoint())
    largest = nodes.groupBy(*TREE).count().agg(F.max("count")).first()[0] or 0
    reach = 1
    # A path without a repeated name has at most as many steps as its tenant has groups.
    while reach <= largest and not nodes.where(F.col("next").isNotNull()).isEmpty():
        target = nodes.select(*TREE, F.col("group_name").alias("next"), F.col("next").alias("_next"),
                              F.col("matched_group").alias("_matched"), F.col("category").alias("_category"),
                              F.col("depth").alias("_depth"))
        nodes = (nodes.join(target, [*TREE, "next"], "left")
                 .select(*TREE, "group_name", F.col("_next").alias("next"),
                         F.coalesce("matched_group", "_matched").alias("matched_group"),
                         F.coalesce("category", "_category").alias("category"),
                         (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"))
                 .checkpoint())
        reach *= 2
    return nodes.where(F.col("matched_group").isNotNull()).drop("next")


def classify_by_group_tree(ledgers: DataFrame, groups: DataFrame) -> DataFrame:
    """Ledgers with the category of the nearest known group above them.

    Both inputs carry their client's category map. A category that the ledger type decides
    stays; a ledger without a known group above it keeps its standard category.
    """
    by_type = _category(F.lower("ledger_type")).isNotNull()
    parent = _group_name(F.col("parent"))
    rows = classify_ledgers(
        ledgers.withColumns({"by_type": by_type, "group_name": parent, "own": _category(parent)}),
        keep=("tenant_id", "by_type", "group_name", "own"))
    joined = rows.join(known_ancestors(groups), [*TREE, "group_name"], "left")
    direct, walked = F.col("own").isNotNull(), ~F.col("by_type")
    return joined.select(
        "client_id", "ledger_id", "standard_category",
        F.when(walked, F.coalesce("own", "category")).otherwise(F.col("standard_category")).alias("found"),
        F.when(walked, F.when(direct, F.col("group_name")).otherwise(F.col("matched_group"))).alias("matched_group"),
        F.when(walked, F.when(direct, 0).otherwise(F.col("depth"))).alias("depth"),
        "closing_balance_paise").select(
        "client_id", "ledger_id", "standard_category", F.coalesce("found", "standard_category").alias("tree_category"),
        "matched_group", "depth", "closing_balance_paise")
