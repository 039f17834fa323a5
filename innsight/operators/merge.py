"""Hotel rows that share a code merged into one, with their facts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions.months import month_of
from innsight.operators.feed_health import FACTS
from innsight.sources.tables import Tables


def survivors(hotel: DataFrame) -> DataFrame:
    """``(id, code, survivor_id, group_size)`` of every hotel row.

    Rows with the same exact code survive as the smallest active id, or as the
    smallest id if none is active. A row without code stands alone.
    """
    groups = hotel.where("code is not null").groupBy("code").agg(
        F.coalesce(F.min(F.when(F.col("is_active"), F.col("id"))), F.min("id")).alias("survivor_id"),
        F.count(F.lit(1)).alias("group_size"))
    return hotel.select("id", "code").join(groups, "code", "left").select(
        "id", "code", F.coalesce("survivor_id", "id").alias("survivor_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"))


def merged_hotels(hotel: DataFrame, merged: DataFrame) -> DataFrame:
    """The survivors' registry rows, unchanged."""
    return hotel.join(merged.where("id = survivor_id").select("id"), "id", "left_semi").select(*hotel.columns)


def merged_facts(fact: DataFrame, merged: DataFrame) -> DataFrame:
    """All rows of a fact table, each under its hotel's survivor; those of unknown hotels stay as they are."""
    moved = merged.where("id <> survivor_id").select(F.col("id").alias("_from"), F.col("survivor_id").alias("_to"))
    hotel_id = F.coalesce("_to", "hotel_id").alias("hotel_id")
    return fact.join(moved, F.col("hotel_id") == F.col("_from"), "left").select(
        *[hotel_id if c == "hotel_id" else F.col(c) for c in fact.columns])


def merge_report(tables: Tables, merged: DataFrame) -> DataFrame:
    """Every hotel row with its survivor, its number of facts and the months it shares with others of its group.

    ``shared_months`` counts the months of each fact table in which another id
    of the group has rows too: merging may then count the same business twice.
    Facts are reduced to one row per hotel and month before they meet the registry.
    """
    monthly = reduce(DataFrame.unionByName, [
        tables[name].groupBy("hotel_id", month_of("date").alias("month_start")).agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(name).alias("feed"), "*") for name in FACTS])
    held = monthly.join(merged.select(F.col("id").alias("hotel_id"), "survivor_id", "group_size"), "hotel_id")
    shared = (held.where("group_size > 1").groupBy("survivor_id", "feed", "month_start").agg(F.count(F.lit(1)).alias("ids"))
              .where("ids > 1"))
    counts = held.join(shared, ["survivor_id", "feed", "month_start"], "left").groupBy(F.col("hotel_id").alias("id")).agg(
        F.sum("n").alias("fact_rows"), F.count("ids").alias("shared_months"))
    return merged.join(counts, "id", "left").select(
        "id", "code", "survivor_id", "group_size", F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"),
        F.coalesce("shared_months", F.lit(0)).alias("shared_months"))
