"""Right names for misspelt customers: the most used name that differs by one character."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparable(name: Column) -> Column:
    """Lower case, without outer blanks, and with single blanks inside."""
    return F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def name_proposals(typed: DataFrame, column: str) -> DataFrame:
    """One row per different name in `column`: its entries and, if one is used more, the neighbour to replace it by.

    Neighbours differ by one character that is added, missing or another. They are found without comparing names in
    pairs: names that are equal without their k-th character are all neighbours, so only the most used one of them
    matters, and a name with a character less is looked up among all names. Missing names are left out.
    """
    names = typed.select(comparable(F.col(column)).alias("name")).filter("name is not null").groupBy("name").agg(F.count(F.lit(1)).alias("entries"))
    without = F.transform(F.sequence(F.lit(1), F.char_length("name")), lambda k: F.concat(
        F.substring("name", F.lit(1), k - 1), F.substring("name", k + 1, F.char_length("name"))))
    cut = names.filter("name <> ''").select("name", "entries", F.posexplode(without).alias("place", "rest"))
    best = F.min(F.struct((-F.col("entries")).alias("size"), F.col("name").alias("other"))).alias("best")
    replaced = cut.join(cut.groupBy("place", "rest").agg(best), ["place", "rest"]).select("name", "best")
    shorter = names.select(F.col("name").alias("rest"), F.col("entries").alias("rest_entries"))
    missing = cut.select("name", "entries", "rest").distinct().join(shorter, "rest")
    as_best = lambda entries, other: F.struct((-F.col(entries)).alias("size"), F.col(other).alias("other")).alias("best")
    found = replaced.unionByName(missing.select("name", as_best("rest_entries", "rest"))).unionByName(
        missing.select(F.col("rest").alias("name"), as_best("entries", "name")))
    found = found.groupBy("name").agg(F.min("best").alias("best"))
    more = -F.col("best.size") > F.col("entries")
    return names.join(found, "name", "left").select(
        "name", "entries", F.when(more, F.col("best.other")).alias("proposed_name"), F.when(more, -F.col("best.size")).alias("proposed_entries"))
