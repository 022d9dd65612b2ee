"""Spellings of one trading partner, grouped per client.

Names meet through keys instead of pairwise comparison: two texts of equal length differ in one
character exactly when they agree after dropping it from both, and one text has an extra
character exactly when dropping it gives the other.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import WHITE_SPACE, strip_ws

# Shorter names are linked only when their forms are equal.
MIN_FUZZY_LENGTH = 8


def name_form(name: Column) -> Column:
    """A name in lower case without white space and ASCII punctuation."""
    return F.translate(F.lower(name), WHITE_SPACE + string.punctuation, "")


def _one_character_links(forms: DataFrame) -> DataFrame:
    """Links between forms of a client that differ in one character that is not a digit.

    Forms that differ at the same place are all linked to the smallest of them, not to each other.
    """
    form = F.col("form")
    places = F.sequence(F.lit(1), F.length(form))
    shorter = F.transform(
        F.filter(places, lambda i: ~F.substring(form, i, F.lit(1)).rlike(r"\p{Nd}")),
        lambda i: F.struct(i.alias("place"), F.md5(F.concat(
            F.substring(form, F.lit(1), i - 1), F.substring(form, i + 1, F.length(form)))).alias("rest")))
    cut = (forms.where(F.length(form) >= MIN_FUZZY_LENGTH)
           .select("client_id", "form", F.length(form).alias("length"), F.explode(shorter).alias("cut"))
           .select("client_id", "form", "length", "cut.*"))
    place = ["client_id", "length", "place", "rest"]
    smallest = cut.groupBy(*place).agg(F.min("form").alias("other"), F.count(F.lit(1)).alias("n")).where("n > 1")
    replaced = cut.join(smallest, place).select("client_id", "form", "other")
    whole = forms.where(F.length(form) >= MIN_FUZZY_LENGTH).select(
        "client_id", form.alias("other"), F.md5(form).alias("rest"))
    inserted = cut.join(whole, ["client_id", "rest"]).select("client_id", "form", "other")
    return replaced.unionByName(inserted).where(F.col("form") != F.col("other")).distinct()


def smallest_connected(links: DataFrame) -> DataFrame:
    """The smallest form connected to each linked form, per client.

    Each round links the larger neighbours of every form, then the smaller ones, to its smallest
    neighbour, until only stars are left; the number of rounds grows with the logarithm of
    the longest chain.
    """
    edges = links.select("client_id", F.greatest("form", "other").alias("form"),
                         F.least("form", "other").alias("other")).distinct().checkpoint()
    while True:
        both = edges.unionByName(edges.select("client_id", F.col("other").alias("form"), F.col("form").alias("other")))
        lowest = both.groupBy("client_id", "form").agg(F.least(F.min("other"), F.col("form")).alias("root"))
        large = (both.where(F.col("other") > F.col("form")).join(lowest, ["client_id", "form"])
                 .select("client_id", F.col("other").alias("form"), F.col("root").alias("other")).distinct())
        lower = large.groupBy("client_id", "form").agg(F.min("other").alias("root"))
        small = large.join(lower, ["client_id", "form"])
        stars = (small.select("client_id", "form", F.col("root").alias("other"))
                 .unionByName(small.select("client_id", F.col("other").alias("form"), F.col("root").alias("other")))
                 .where(F.col("form") != F.col("other")).distinct().checkpoint())
        if stars.exceptAll(edges).isEmpty() and edges.exceptAll(stars).isEmpty():
            return stars.withColumnRenamed("other", "root")
        edges = stars


def match_parties(daily: DataFrame) -> DataFrame:
    """Every party name of a client with the most used name of its group.

    Names are linked when their forms are equal, or when forms of eight characters or more
    with the same digits differ by one inserted, deleted or replaced character. ``daily``
    holds the client's vouchers summed per party.
    """
    named = daily.withColumn("canonical_name", strip_ws(F.col("party"))).where(F.col("canonical_name") != "")
    names = (named.groupBy("client_id", "canonical_name").agg(F.sum("row_count").alias("voucher_count"))
             .withColumn("form", name_form(F.col("canonical_name"))).checkpoint())
    roots = smallest_connected(_one_character_links(names.select("client_id", "form").distinct()))
    rooted = (names.join(roots, ["client_id", "form"], "left")
              .withColumn("root", F.coalesce("root", "form")))
    best = rooted.groupBy("client_id", "root").agg(
        F.min(F.struct(-F.col("voucher_count"), "canonical_name"))["canonical_name"].alias("group_name"),
        F.count(F.lit(1)).alias("group_size"))
    return rooted.join(best, ["client_id", "root"]).select(
        "client_id", "canonical_name", "group_name", "group_size", "voucher_count")
