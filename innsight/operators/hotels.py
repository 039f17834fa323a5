"""Hotel registry listings.

A NULL ``is_active`` is neither active nor inactive. Codes compare as exact text;
a NULL code is never a duplicate. Listings keep every registry column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hotels_all(hotel: DataFrame) -> DataFrame:
    return hotel.orderBy(F.col("id").asc())


def hotels_active(hotel: DataFrame) -> DataFrame:
    return hotel.where(F.col("is_active") == F.lit(True)).orderBy(F.col("id").asc())


def hotels_inactive(hotel: DataFrame) -> DataFrame:
    return hotel.where(F.col("is_active") == F.lit(False))


def duplicate_codes(hotel: DataFrame) -> DataFrame:
    """Codes carried by two or more hotel rows, with their row count.

    A grouped count with map-side partial aggregation, so a code shared by a
    large share of the registry never sits whole in one task.
    """
    return (hotel.where(F.col("code").isNotNull())
            .groupBy("code").agg(F.count(F.lit(1)).alias("n_hotels"))
            .where(F.col("n_hotels") > 1))


def hotels_duplicate(hotel: DataFrame) -> DataFrame:
    """Every hotel row, active or not, whose code is duplicated."""
    dups = duplicate_codes(hotel).select(F.col("code").alias("_dup_code"))
    return hotel.join(dups, hotel["code"] == dups["_dup_code"], "left_semi")


def hotel_counts(hotel: DataFrame) -> DataFrame:
    """Row totals of the four listings in one pass: all, active, inactive, duplicate."""
    dups = duplicate_codes(hotel).select(F.col("code").alias("_dup_code"),
                                         F.lit(True).alias("_dup"))
    flagged = hotel.select("code", "is_active").join(
        dups, F.col("code") == F.col("_dup_code"), "left")
    totals = flagged.agg(
        F.count(F.lit(1)).alias("all"),
        F.count_if(F.col("is_active") == F.lit(True)).alias("active"),
        F.count_if(F.col("is_active") == F.lit(False)).alias("inactive"),
        F.count_if(F.coalesce(F.col("_dup"), F.lit(False))).alias("duplicate"),
    )
    return totals.unpivot([], ["all", "active", "inactive", "duplicate"], "listing", "n")


def active_hotel_keys(hotel: DataFrame) -> DataFrame:
    """``(hotel_id, hotel_code)`` of active hotels; codes exactly as stored, NULL kept."""
    return (hotel.where(F.col("is_active") == F.lit(True))
            .select(F.col("id").alias("hotel_id"), F.col("code").alias("hotel_code")))


def forecast_hotels(hotel: DataFrame, hotel_codes: Sequence[str] | None = None) -> DataFrame:
    """Active hotels with a code, optionally restricted to ``hotel_codes`` (exact text)."""
    keys = active_hotel_keys(hotel).where(F.col("hotel_code").isNotNull())
    if hotel_codes is not None:
        keys = keys.where(F.col("hotel_code").isin(list(hotel_codes)))
    return keys


def requested_codes(hotel: DataFrame, hotel_codes: Sequence[str] | None = None) -> DataFrame:
    """Distinct codes a forecast run reports on: the given list, else every active code."""
    if hotel_codes is not None:
        spark = hotel.sparkSession
        return spark.createDataFrame([(c,) for c in dict.fromkeys(hotel_codes)],
                                     "hotel_code string")
    return forecast_hotels(hotel).select("hotel_code").distinct()
