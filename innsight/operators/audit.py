"""Completeness audits: which active hotels lack usable feed data in which months.

The expected cells are every active hotel times every audited month (and, for
multi-feed runs, every feed). A cell is present when its feed has usable rows:

* any row at all, for feeds without watched measures (channel mix, paid media);
* a month whose sums of the watched measures are not all zero, otherwise.
  Sums skip NULLs and count every row, so repeats count twice and sign-flipped
  corrections cancel.

Plan shape: the fact scan carries the audited date range as a pushed filter,
facts are reduced to one row per (feed, hotel, month) with map-side partial
aggregation (so a hotel holding a large share of the rows costs one row per
task and month), and the expected grid is an ``explode`` of a literal month
list per hotel. One anti join on (feed, hotel_id, month_start) yields the gaps;
the paid-media channels share a single scan of ``paid_media``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.functions.months import in_range, month_label, month_of, span
from innsight.operators.hotels import active_hotel_keys
from innsight.plans.feeds import Feed
from innsight.sources.tables import Tables

CELL_KEYS = ["feed", "hotel_id", "month_start"]


def hotel_month_grid(hotel: DataFrame, months: Sequence[date]) -> DataFrame:
    """Every expected cell: active hotel id x audited month, code as stored."""
    return (active_hotel_keys(hotel)
            .select("hotel_id", "hotel_code",
                    F.explode(F.array(*[F.lit(m) for m in months])).alias("month_start")))


def expected_cells(hotel: DataFrame, feeds: Sequence[Feed], months: Sequence[date]) -> DataFrame:
    """Grid of (feed, hotel_id, hotel_code, month_start); repeated months repeat."""
    pairs = [F.struct(F.lit(f.name).alias("feed"), F.lit(m).alias("month_start"))
             for f in feeds for m in months]
    return (active_hotel_keys(hotel)
            .select("hotel_id", "hotel_code", F.inline(F.array(*pairs))))


def _nonzero_any(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c) != 0 for c in cols])


def watched_totals(fact: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Per hotel and month, ``coalesce(sum(m), 0)`` of each measure."""
    return (fact.groupBy("hotel_id", month_of("date").alias("month_start"))
            .agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures]))


def _month_filter(fact: DataFrame, months: Sequence[date] | None) -> DataFrame:
    if months is None:
        return fact
    lo, hi = span(months)
    # The raw-date range reaches the Parquet scan; the month list then keeps
    # exactly the chosen months when they are not contiguous.
    return (fact.where(in_range("date", lo, hi))
            .where(month_of("date").isin(sorted(set(months)))))


def _table_presence(tables: Tables, feed: Feed, months: Sequence[date] | None) -> DataFrame:
    fact = _month_filter(tables[feed.table], months)
    if feed.watched:
        totals = watched_totals(fact, feed.watched)
        cells = totals.where(_nonzero_any(feed.watched)).select("hotel_id", "month_start")
    else:
        cells = (fact.select("hotel_id", month_of("date").alias("month_start"))
                 .distinct())
    return cells.select(F.lit(feed.name).alias("feed"), "hotel_id", "month_start")


def _paid_presence(tables: Tables, feeds: Sequence[Feed], months: Sequence[date] | None,
                   sources: Mapping[str, Sequence[str] | None]) -> DataFrame:
    """Present cells of several paid channels from one scan of ``paid_media``.

    A row counts for a feed when its media_id names the feed's channel exactly
    and, for source-filtered feeds given a non-empty list, its ad product's
    ``normalized_source`` is in the list. No list means no filter, so rows with
    a NULL or unknown product count too.
    """
    fact = _month_filter(tables["paid_media"], months).select(
        "hotel_id", "media_id", "paid_media_source_id", month_of("date").alias("month_start")).distinct()
    channels = tables["media_channel"].where(
        F.col("name").isin([f.media_channel for f in feeds])).select(
        F.col("id").alias("_media_id"), F.col("name").alias("_channel"))
    fact = fact.join(channels, fact["media_id"] == channels["_media_id"], "inner")
    filtered = {f.name: list(sources.get(f.name) or []) for f in feeds if f.source_filtered}
    if any(filtered.values()):
        names = tables["paid_media_source"].select(
            F.col("id").alias("_source_id"), F.col("normalized_source").alias("_source"))
        fact = fact.join(names, fact["paid_media_source_id"] == names["_source_id"], "left")
    feed_of = None
    for f in feeds:
        keep = F.col("_channel") == F.lit(f.media_channel)
        if filtered.get(f.name):
            keep = keep & F.col("_source").isin(filtered[f.name])
        feed_of = (F.when(keep, F.lit(f.name)) if feed_of is None
                   else feed_of.when(keep, F.lit(f.name)))
    return (fact.select(feed_of.alias("feed"), "hotel_id", "month_start")
            .where(F.col("feed").isNotNull())
            .distinct())


def present_cells(tables: Tables, feeds: Sequence[Feed], months: Sequence[date] | None,
                  sources: Mapping[str, Sequence[str] | None] | None = None) -> DataFrame:
    """Distinct (feed, hotel_id, month_start) cells with usable data.

    ``months`` limits the scan to the audited months; ``None`` reads all dates.
    Fact rows of unknown hotel ids are kept here and fall away against the grid.
    """
    sources = dict(sources or {})
    paid = [f for f in feeds if f.media_channel is not None]
    parts = [_table_presence(tables, f, months) for f in feeds if f.media_channel is None]
    if paid:
        parts.append(_paid_presence(tables, paid, months, sources))
    return reduce(DataFrame.unionByName, parts)


def missing_cells(tables: Tables, feeds: Sequence[Feed], months: Sequence[date],
                  sources: Mapping[str, Sequence[str] | None] | None = None) -> DataFrame:
    """Expected cells without usable data: (feed, hotel_id, hotel_code, month_start)."""
    expected = expected_cells(tables["hotel"], feeds, months)
    present = present_cells(tables, feeds, months, sources)
    return expected.join(present, CELL_KEYS, "left_anti")


def missing_months(tables: Tables, feed: Feed, months: Sequence[date],
                   sources: Sequence[str] | None = None) -> DataFrame:
    """One feed's gaps as ``(hotel_code, month 'YYYY-MM')``; shared codes repeat."""
    gaps = missing_cells(tables, [feed], months, {feed.name: sources})
    return gaps.select("hotel_code", month_label("month_start").alias("month"))


def missing_months_by_feed(tables: Tables, feeds: Sequence[Feed], months: Sequence[date],
                           sources: Mapping[str, Sequence[str] | None] | None = None
                           ) -> DataFrame:
    """Several audits in one plan: ``(feed, hotel_code, month)``."""
    gaps = missing_cells(tables, feeds, months, sources)
    return gaps.select("feed", "hotel_code", month_label("month_start").alias("month"))


def coverage_matrix(tables: Tables, feeds: Sequence[Feed], months: Sequence[date],
                    sources: Mapping[str, Sequence[str] | None] | None = None) -> DataFrame:
    """One row per expected (hotel, month) with a present/absent flag per feed.

    The present cells of all feeds are folded into one row per hotel-month with
    a grouped ``max`` per feed (one shuffle), then left-joined to the grid.
    """
    present = present_cells(tables, feeds, months, sources)
    flags = present.groupBy("hotel_id", "month_start").agg(
        *[F.max(F.col("feed") == F.lit(f.name)).alias(f.name) for f in feeds])
    grid = hotel_month_grid(tables["hotel"], sorted(set(months)))
    joined = grid.join(flags, ["hotel_id", "month_start"], "left")
    return joined.select(
        "hotel_id", "hotel_code", month_label("month_start").alias("month"),
        *[F.coalesce(F.col(f.name), F.lit(False)).alias(f.name) for f in feeds])


def missing_months_summary(missing: DataFrame) -> DataFrame:
    """Roll gaps up to one ascending month list per code; repeats kept, NULL codes grouped.

    The list per code is bounded by the audited months times the hotels that
    share the code, so it never grows with the fact tables.
    """
    return (missing.groupBy("hotel_code")
            .agg(F.sort_array(F.collect_list("month")).alias("missing_months")))


def summary_lines(summary: DataFrame) -> DataFrame:
    """Report text: code (NULL printed as ``None``) and a printed list ``['2024-08', '2024-09']``."""
    quoted = F.transform("missing_months", lambda m: F.concat(F.lit("'"), m, F.lit("'")))
    return summary.select(
        F.coalesce(F.col("hotel_code"), F.lit("None")).alias("hotel_code"),
        F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]")).alias("missing_months"))


def monthly_presence(fact: DataFrame) -> DataFrame:
    """Distinct (hotel_id, month_start) with at least one row, whatever its values."""
    return fact.select("hotel_id", month_of("date").alias("month_start")).distinct()


def monthly_totals(visit_revenue: DataFrame) -> DataFrame:
    """Website sums per hotel and month; NULLs skipped, an empty sum is 0."""
    sums = {"traffic": "total_traffic", "booking": "total_booking",
            "room_nights": "total_room_nights", "revenue": "total_revenue"}
    aggs = []
    for src, out in sums.items():
        total = F.sum(src)
        zero = F.lit(0).cast("decimal(28,2)") if src == "revenue" else F.lit(0).cast("bigint")
        aggs.append(F.coalesce(total, zero).alias(out))
    return visit_revenue.groupBy("hotel_id", month_of("date").alias("month_start")).agg(*aggs)


def monthly_entry_counts(paid_media: DataFrame, media_channel: DataFrame) -> DataFrame:
    """Paid-media rows per hotel, channel name and month; unknown media ids drop out."""
    channels = media_channel.select(F.col("id").alias("_media_id"), F.col("name").alias("channel"))
    counts = (paid_media.groupBy("hotel_id", "media_id", month_of("date").alias("month_start"))
              .agg(F.count(F.lit(1)).alias("entries")))
    return (counts.join(channels, counts["media_id"] == channels["_media_id"], "inner")
            .groupBy("hotel_id", "channel", "month_start").agg(F.sum("entries").alias("entries")))


def zero_activity_months(tables: Tables, feeds: Sequence[Feed]) -> DataFrame:
    """Hotel-months with rows whose watched sums are all zero, per feed table, all dates."""
    parts = []
    for f in feeds:
        totals = watched_totals(tables[f.table], f.watched)
        parts.append(totals.where(~_nonzero_any(f.watched))
                     .select(F.lit(f.table).alias("feed"), "hotel_id", "month_start"))
    return reduce(DataFrame.unionByName, parts)
