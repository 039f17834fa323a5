"""Jobs that compare what marketing brings in: referring domains, traffic sources and paid media."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.functions.months import in_range, month_of
from innsight.operators import panel
from innsight.operators.hotels import forecast_hotels
from innsight.operators.ranking import with_rank
from innsight.operators.series import history_window, monthly_series
from innsight.plans.params import HISTORY_MONTHS, report_date
from innsight.plans.presets import SOURCES
from innsight.sources.tables import Tables


def _tables(spark: SparkSession, root: str | Tables) -> Tables:
    return root if isinstance(root, Tables) else Tables.parquet(spark, root)


def ref_domain_ranking(spark: SparkSession, root: str | Tables, *, as_of: date | None = None,
                       hotel_codes: Sequence[str] | None = None, top: int = 10) -> DataFrame:
    """Each hotel code's ``top`` referring domains by revenue in the last twelve complete months.

    Domains that differ only in case or outer blanks count as one; ``spellings``
    tells how many texts were merged. ``share`` is of the revenue of all domains
    with any, ``previous_rank`` the rank in the twelve months before. Ties share a
    rank and are all kept.
    """
    tables = _tables(spark, root)
    start, end = history_window(report_date(as_of), 24)
    middle, _ = history_window(report_date(as_of), 12)
    later = F.col("date") >= F.lit(middle)
    sums = {"visits": F.when(later, F.col("visits")), "bookings": F.when(later, F.col("booking")),
            "revenue": F.when(later, F.col("revenue")), "before": F.when(~later, F.col("revenue")),
            "spellings": F.when(later, 1)}
    by_id = (tables["top_ref_domain"].where(in_range("date", start, end) & F.col("domain").isNotNull())
             .groupBy("hotel_id", "domain").agg(*[F.sum(c).alias(name) for name, c in sums.items()]))
    texts = by_id.join(forecast_hotels(tables["hotel"], hotel_codes), "hotel_id").groupBy("hotel_code", "domain").agg(
        *[F.max(name).alias(name) if name == "spellings" else F.sum(name).alias(name) for name in sums])
    keys = (texts.withColumn("domain_key", F.trim(F.lower("domain"))).where("domain_key <> ''")
            .groupBy("hotel_code", "domain_key").agg(
                *[F.count(name).alias(name) if name == "spellings" else F.sum(name).alias(name) for name in sums]))
    ranked = with_rank(keys.where("revenue > 0"), ["hotel_code"], "revenue")
    before = with_rank(keys.where("before > 0").select("hotel_code", "domain_key", "before"), ["hotel_code"], "before",
                       "previous_rank").drop("before")
    whole = keys.where("revenue > 0").groupBy("hotel_code").agg(F.sum("revenue").alias("_whole"))
    return (ranked.where(F.col("rank") <= top).join(whole, "hotel_code").join(before, ["hotel_code", "domain_key"], "left")
            .select("hotel_code", "domain_key", "rank", "visits", "bookings", F.col("revenue").cast("double").alias("revenue"),
                    (F.col("revenue").cast("double") / F.col("_whole").cast("double")).alias("share"), "previous_rank",
                    "spellings"))


def _ratio(part: str, whole: str) -> Column:
    """NULL where a part is NULL or the divisor is 0."""
    return F.when(F.col(whole) != 0, F.col(part) / F.col(whole))


def _paid_by_month(tables: Tables, as_of: date, history: int, hotel_codes: Sequence[str] | None, measures: Sequence[str]) -> DataFrame:
    """Sums of paid-media ``measures`` per hotel code, channel name and month."""
    names = tables["media_channel"].where("name is not null").select(F.col("id").alias("media_id"), F.col("name").alias("channel"))
    by_id = (tables["paid_media"].where(in_range("date", *history_window(as_of, history)))
             .groupBy("hotel_id", "media_id", month_of("date").alias("ds")).agg(*[F.sum(m).alias(m) for m in measures]))
    return (by_id.join(forecast_hotels(tables["hotel"], hotel_codes), "hotel_id").join(names, "media_id")
            .groupBy("hotel_code", "channel", "ds").agg(*[F.sum(m).alias(m) for m in measures]))


def paid_media_return(spark: SparkSession, root: str | Tables, *, as_of: date | None = None,
                      hotel_codes: Sequence[str] | None = None, history: int = HISTORY_MONTHS) -> DataFrame:
    """Paid-media figures per hotel code, channel and month, beside the website revenue of the month.

    Both feeds are summed up by month before they meet, so that no sum counts
    twice. Website revenue is not attributed to channels: ``total_spend``,
    ``website_revenue`` and ``revenue_per_spend`` repeat on each channel's row.
    """
    tables, as_of = _tables(spark, root), report_date(as_of)
    measures = ("impressions", "clicks", "spend")
    paid = _paid_by_month(tables, as_of, history, hotel_codes, measures)
    paid = paid.withColumn("total_spend", F.sum("spend").over(Window.partitionBy("hotel_code", "ds")).cast("double"))
    website = monthly_series(tables, SOURCES["visit_revenue"], as_of, history, hotel_codes).select(
        "hotel_code", "ds", F.col("revenue").alias("website_revenue"))
    return paid.withColumn("spend", F.col("spend").cast("double")).join(website, ["hotel_code", "ds"], "left").select(
        "hotel_code", "channel", "ds", *measures, _ratio("clicks", "impressions").alias("click_rate"),
        _ratio("spend", "clicks").alias("cost_per_click"), "total_spend", "website_revenue",
        _ratio("website_revenue", "total_spend").alias("revenue_per_spend"))


def paid_media_effect(spark: SparkSession, root: str | Tables, *, as_of: date | None = None,
                      hotel_codes: Sequence[str] | None = None, history: int = HISTORY_MONTHS) -> DataFrame:
    """Website revenue that comes with each unit of spend, per paid-media channel.

    A joint least-squares fit of monthly website revenue on the spend of all
    channels, a level per hotel code and one per month. Standard errors allow for
    errors that depend on each other within a hotel code. Channels without any
    spend are left out; an effect that the data cannot tell apart is NULL.
    """
    tables, as_of = _tables(spark, root), report_date(as_of)
    # A label table of a few rows.
    channels = sorted(r.name for r in tables["media_channel"].where("name is not null").select("name").distinct().collect())
    spend = _paid_by_month(tables, as_of, history, hotel_codes, ["spend"]).groupBy("hotel_code", "ds").agg(
        F.array(*[F.coalesce(F.sum(F.when(F.col("channel") == c, F.col("spend"))).cast("double"), F.lit(0.0)) for c in channels])
        .alias("x"))
    start, _ = history_window(as_of, history)
    none = F.array(*[F.lit(0.0) for _ in channels]).cast("array<double>")
    seen = (monthly_series(tables, SOURCES["visit_revenue"], as_of, history, hotel_codes).where("revenue is not null")
            .join(spend, ["hotel_code", "ds"], "left")
            .select("hotel_code", F.months_between("ds", F.lit(start)).cast("int").alias("month"),
                    F.coalesce("x", none).alias("x"), F.col("revenue").alias("y")))
    hotels = seen.groupBy("hotel_code").agg(F.sort_array(F.collect_list(F.struct("month", "x", "y"))).alias("o")).select(
        F.col("o.month").alias("months"), F.col("o.x").alias("xs"), F.col("o.y").alias("ys")).persist()
    spent = {r.at: r for r in hotels.select(F.explode("xs").alias("x")).select(F.posexplode("x").alias("at", "x")).where("x <> 0")
             .groupBy("at").agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("total")).collect()}
    found = panel.effects(hotels, history, len(channels))
    hotels.unpersist()
    return spark.createDataFrame([(channels[at], r.n, r.total, *found[at]) for at, r in sorted(spent.items())],
                                 "channel string, n_obs bigint, spend double, revenue_per_unit double, std_error double")


def feed_reconciliation(spark: SparkSession, root: str | Tables, *, website_channels: Sequence[str], as_of: date | None = None,
                        hotel_codes: Sequence[str] | None = None, history: int = HISTORY_MONTHS) -> DataFrame:
    """What four feeds report about a hotel's website in the same month, one row per measure.

    ``website_channels`` names the booking channels that stand for the website.
    Traffic sources and domains count with or without a known name. A sum is NULL
    where its feed lacks the measure or has no value; ratios are to the website feed.
    """
    tables, as_of = _tables(spark, root), report_date(as_of)
    whole = lambda name: monthly_series(tables, replace(SOURCES[name], dimension=None, label_table=None, label_key=None,
                                                        label_column=None), as_of, history, hotel_codes)
    channels = (monthly_series(tables, SOURCES["channel_mix"], as_of, history, hotel_codes)
                .where(F.col("channel_type").isin(list(website_channels)))
                .groupBy("hotel_code", "ds").agg(F.sum("room_nights").alias("room_nights"), F.sum("revenue").alias("revenue")))
    feeds = {"website": whole("visit_revenue"), "sources": whole("source_traffic"), "domains": whole("ref_domain"),
             "channels": channels}

    def by_measure(feed: str, monthly: DataFrame) -> DataFrame:
        value = lambda m: (F.col(m) if m in monthly.columns else F.lit(None)).cast("double")
        return monthly.select("hotel_code", "ds", F.inline(F.array(*[
            F.struct(F.lit(m).alias("measure"), value(m).alias(feed)) for m, _ in SOURCES["visit_revenue"].measures])))

    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [by_measure(*item) for item in feeds.items()])
    return rows.groupBy("hotel_code", "ds", "measure").agg(*[F.max(feed).alias(feed) for feed in feeds]).select(
        "*", _ratio("sources", "website").alias("source_ratio"), _ratio("domains", "website").alias("domain_ratio"),
        _ratio("channels", "website").alias("channel_ratio"))


def revenue_change_drivers(spark: SparkSession, root: str | Tables, *, as_of: date | None = None,
                           hotel_codes: Sequence[str] | None = None) -> DataFrame:
    """Why a hotel code's website revenue changed against the year before, per traffic source.

    The change of the last twelve complete months is parted into what more visits,
    more bookings per visit and a higher value per booking brought, in this order.
    Where visits or bookings of a year are not above 0, as for a new or lost
    source, the whole change is ``unexplained``.
    """
    as_of = report_date(as_of)
    middle, _ = history_window(as_of, 12)
    later = F.col("ds") >= F.lit(middle)
    year = lambda c, when, kind: F.coalesce(F.sum(F.when(when, F.col(c).cast(kind))), F.lit(0))
    sums = monthly_series(_tables(spark, root), SOURCES["source_traffic"], as_of, 24, hotel_codes).groupBy("hotel_code", "source").agg(
        *[year(c, when, "decimal(28,2)" if c == "revenue" else "bigint").cast("double" if c == "revenue" else "bigint").alias(name + c)
          for c in ("visits", "bookings", "revenue") for name, when in (("", later), ("previous_", ~later))])
    known = reduce(lambda a, b: a & b, [F.col(c) > 0 for c in ("visits", "previous_visits", "bookings", "previous_bookings")])
    visits, bookings = F.col("visits") / F.col("previous_visits"), F.col("bookings") / F.col("previous_bookings")
    before, change = F.col("previous_revenue"), F.col("revenue") - F.col("previous_revenue")
    return sums.select("*", change.alias("change"), F.when(known, before * (visits - 1)).alias("from_visits"),
                       F.when(known, before * (bookings - visits)).alias("from_conversion"),
                       F.when(known, F.col("revenue") - before * bookings).alias("from_booking_value"),
                       F.when(known, 0.0).otherwise(change).alias("unexplained"))
