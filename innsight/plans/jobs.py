"""Runnable jobs: registry listings and completeness audits.

Every job takes a Spark session and the folder holding the tables
(``<root>/<table>.parquet``), plus keyword parameters with the defaults of
:mod:`innsight.plans.params`, and returns a lazy DataFrame. Jobs that produce a
report write it when given ``report_root``.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions.months import month_start, parse_months, trailing_months
from innsight.operators import audit, audit_history, feed_health, hotels, merge
from innsight.plans.feeds import FEED_ORDER, FEEDS
from innsight.plans.params import CUSTOM_MONTHS, HISTORY_MONTHS, RECENT_MONTHS, report_date
from innsight.session import shared_dir
from innsight.sinks.csv_reports import write_missing_months_csv
from innsight.sources.tables import Tables


def _tables(spark: SparkSession, root: str | Tables) -> Tables:
    return root if isinstance(root, Tables) else Tables.parquet(spark, root)


def _by_code_and_month(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("hotel_code").asc_nulls_last(), F.col("month").asc())


# --------------------------------------------------------------------------- registry

def hotels_all(spark: SparkSession, root: str) -> DataFrame:
    """Every hotel row with all its columns, by id."""
    return hotels.hotels_all(_tables(spark, root)["hotel"])


def hotels_active(spark: SparkSession, root: str) -> DataFrame:
    """Hotels whose active flag is true, by id."""
    return hotels.hotels_active(_tables(spark, root)["hotel"])


def hotels_inactive(spark: SparkSession, root: str) -> DataFrame:
    """Hotels whose active flag is false; unknown status is excluded."""
    return hotels.hotels_inactive(_tables(spark, root)["hotel"])


def hotels_duplicate(spark: SparkSession, root: str) -> DataFrame:
    """Every hotel row whose exact code is carried by two or more rows."""
    return hotels.hotels_duplicate(_tables(spark, root)["hotel"])


def duplicate_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes used more than once, with their row counts."""
    return hotels.duplicate_codes(_tables(spark, root)["hotel"])


def hotel_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row totals of the all, active, inactive and duplicate listings."""
    return hotels.hotel_counts(_tables(spark, root)["hotel"])


def hotel_merge(spark: SparkSession, root: str | Tables, *, out_dir: str | None = None) -> DataFrame:
    """Merge hotel rows that share a code, move their facts to the survivor and report on every hotel row.

    The merged registry and the five fact tables go to
    ``<out_dir>/run=<id>/<table>.parquet``, without ``out_dir`` in the session's
    shared folder. Merging them again changes nothing.
    """
    tables = _tables(spark, root)
    folder = f"{(out_dir or shared_dir(spark)).rstrip('/')}/run={uuid.uuid4().hex}"
    merged = merge.survivors(tables["hotel"])
    merge.merged_hotels(tables["hotel"], merged).write.parquet(f"{folder}/hotel.parquet")
    for table in feed_health.FACTS:
        merge.merged_facts(tables[table], merged).write.parquet(f"{folder}/{table}.parquet")
    return merge.merge_report(tables, merged)


# --------------------------------------------------------------------------- audits

def run_audit(spark: SparkSession, root: str | Tables, feed: str, *, as_of: date | None = None,
              months: Sequence[str] | None = None, sources: Sequence[str] | None = None,
              report_root: str | None = None) -> DataFrame:
    """Gaps of one feed as ``(hotel_code, month)``.

    With ``months`` (``'YYYY-MM'`` strings, repeats kept) the custom months are
    audited, else the ``RECENT_MONTHS`` complete months before ``as_of``
    (today, if not given). Month strings are validated before any table is read.
    With ``report_root`` the code-to-months summary CSV is written to the feed's
    report folder, replacing an earlier one.
    """
    custom = months is not None
    month_starts = (parse_months(months) if custom
                    else trailing_months(report_date(as_of), RECENT_MONTHS))
    tables = _tables(spark, root)
    gaps = audit.missing_months(tables, FEEDS[feed], month_starts, sources)
    if report_root is not None:
        lines = audit.summary_lines(audit.missing_months_summary(gaps))
        write_missing_months_csv(lines, FEEDS[feed].report_path(report_root, custom))
    return _by_code_and_month(gaps)


def missing_channel_mix_recent(spark, root, **kw):
    """Recent months in which an active hotel has no channel-mix row at all."""
    return run_audit(spark, root, "channel_mix", **kw)


def missing_channel_mix_custom(spark, root, months=CUSTOM_MONTHS, **kw):
    """Listed months in which an active hotel has no channel-mix row at all."""
    return run_audit(spark, root, "channel_mix", months=months, **kw)


def missing_visit_revenue_recent(spark, root, **kw):
    """Recent months with no website row, or with visits and revenue both summing to 0."""
    return run_audit(spark, root, "visit_revenue", **kw)


def missing_visit_revenue_custom(spark, root, months=CUSTOM_MONTHS, **kw):
    """Listed months with no website row, or with visits and revenue both summing to 0."""
    return run_audit(spark, root, "visit_revenue", months=months, **kw)


def missing_source_traffic_recent(spark, root, **kw):
    """Recent months with no traffic-source row, or visits and revenue summing to 0."""
    return run_audit(spark, root, "source_traffic", **kw)


def missing_source_traffic_custom(spark, root, months=CUSTOM_MONTHS, **kw):
    """Listed months with no traffic-source row, or visits and revenue summing to 0."""
    return run_audit(spark, root, "source_traffic", months=months, **kw)


def missing_ref_domain_recent(spark, root, **kw):
    """Recent months with no referring-domain row, or all four measures summing to 0."""
    return run_audit(spark, root, "ref_domain", **kw)


def missing_ref_domain_custom(spark, root, months=CUSTOM_MONTHS, **kw):
    """Listed months with no referring-domain row, or all four measures summing to 0."""
    return run_audit(spark, root, "ref_domain", months=months, **kw)


def missing_paid_search_recent(spark, root, **kw):
    """Recent months without a PAID SEARCH paid-media entry."""
    return run_audit(spark, root, "paid_search", **kw)


def missing_paid_search_custom(spark, root, months=CUSTOM_MONTHS, **kw):
    """Listed months without a PAID SEARCH paid-media entry."""
    return run_audit(spark, root, "paid_search", months=months, **kw)


def missing_paid_social_recent(spark, root, **kw):
    """Recent months without a PAID SOCIAL paid-media entry."""
    return run_audit(spark, root, "paid_social", **kw)


def missing_paid_social_custom(spark, root, months=CUSTOM_MONTHS, **kw):
    """Listed months without a PAID SOCIAL paid-media entry."""
    return run_audit(spark, root, "paid_social", months=months, **kw)


def missing_display_ads_recent(spark, root, **kw):
    """Recent months without a DISPLAY ADS paid-media entry."""
    return run_audit(spark, root, "display_ads", **kw)


def missing_display_ads_custom(spark, root, months=CUSTOM_MONTHS, **kw):
    """Listed months without a DISPLAY ADS paid-media entry."""
    return run_audit(spark, root, "display_ads", months=months, **kw)


def missing_ota_recent(spark, root, sources=None, **kw):
    """Recent months without an OTA entry from the chosen ad products."""
    return run_audit(spark, root, "ota", sources=sources, **kw)


def missing_ota_custom(spark, root, months=CUSTOM_MONTHS, sources=None, **kw):
    """Listed months without an OTA entry from the chosen ad products."""
    return run_audit(spark, root, "ota", months=months, sources=sources, **kw)


def missing_metasearch_recent(spark, root, sources=None, **kw):
    """Recent months without a METASEARCH entry from the chosen ad products."""
    return run_audit(spark, root, "metasearch", sources=sources, **kw)


def missing_metasearch_custom(spark, root, months=CUSTOM_MONTHS, sources=None, **kw):
    """Listed months without a METASEARCH entry from the chosen ad products."""
    return run_audit(spark, root, "metasearch", months=months, sources=sources, **kw)


def missing_sponsored_listing_recent(spark, root, sources=None, **kw):
    """Recent months without a SPONSORED LISTING entry from the chosen ad products."""
    return run_audit(spark, root, "sponsored_listing", sources=sources, **kw)


def missing_sponsored_listing_custom(spark, root, months=CUSTOM_MONTHS, sources=None,
                                     **kw):
    """Listed months without a SPONSORED LISTING entry from the chosen ad products."""
    return run_audit(spark, root, "sponsored_listing", months=months, sources=sources, **kw)


def missing_months_summary(spark, root, *, as_of: date | None = None):
    """The website audit rolled up to one ascending month list per hotel code."""
    months = trailing_months(report_date(as_of), RECENT_MONTHS)
    return audit.missing_months_summary(
        audit.missing_months(_tables(spark, root), FEEDS["visit_revenue"], months))


def missing_months_csv(spark, root, *, as_of: date | None = None,
                       report_path: str | None = None):
    """The website audit summary as report lines; written as one CSV when given a path."""
    lines = audit.summary_lines(missing_months_summary(spark, root, as_of=as_of))
    if report_path is not None:
        write_missing_months_csv(lines, report_path)
    return lines


def missing_months_all_feeds(spark, root, *, as_of: date | None = None,
                             sources: Mapping[str, Sequence[str] | None] | None = None,
                             report_root: str | None = None):
    """All ten recent audits in one plan, tagged by feed: ``(feed, hotel_code, month)``."""
    tables = _tables(spark, root)
    months = trailing_months(report_date(as_of), RECENT_MONTHS)
    feeds = [FEEDS[n] for n in FEED_ORDER]
    result = audit.missing_months_by_feed(tables, feeds, months, sources)
    if report_root is not None:
        gaps = result.persist()
        for f in feeds:
            part = gaps.where(F.col("feed") == f.name).select("hotel_code", "month")
            lines = audit.summary_lines(audit.missing_months_summary(part))
            write_missing_months_csv(lines, f.report_path(report_root, custom=False))
        gaps.unpersist()
    return result


def feed_coverage_matrix(spark, root, *, as_of: date | None = None,
                         sources: Mapping[str, Sequence[str] | None] | None = None):
    """Per active hotel and recent month, whether each of the ten feeds has usable data."""
    tables = _tables(spark, root)
    months = trailing_months(report_date(as_of), RECENT_MONTHS)
    return audit.coverage_matrix(tables, [FEEDS[n] for n in FEED_ORDER], months, sources)


def missing_months_custom_all_feeds(spark, root, *, months: Sequence[str] = CUSTOM_MONTHS,
                                    sources: Mapping[str, Sequence[str] | None] | None = None):
    """All ten audits over listed months in one plan, tagged by feed."""
    month_starts = parse_months(months)
    feeds = [FEEDS[n] for n in FEED_ORDER]
    return audit.missing_months_by_feed(_tables(spark, root), feeds, month_starts, sources)


def feed_coverage_rate(spark, root, *, as_of: date | None = None,
                       sources: Mapping[str, Sequence[str] | None] | None = None):
    """Per feed and recent month, how many active hotels have usable data, and the share.

    A portfolio view of the coverage matrix: a feed outage shows as a month
    whose share drops for every hotel at once.
    """
    matrix = feed_coverage_matrix(spark, root, as_of=as_of, sources=sources)
    long = matrix.unpivot(["hotel_id", "month"], list(FEED_ORDER), "feed", "present")
    return long.groupBy("feed", "month").agg(
        F.count(F.lit(1)).alias("hotels"),
        F.count_if(F.col("present")).alias("hotels_present"),
        (F.count_if(F.col("present")) / F.count(F.lit(1))).alias("share_present"))


def hotel_month_grid(spark, root, *, as_of: date | None = None):
    """Every expected cell of a recent audit: active hotel times recent month."""
    months = trailing_months(report_date(as_of), RECENT_MONTHS)
    return audit.hotel_month_grid(_tables(spark, root)["hotel"], months)


def monthly_presence(spark, root):
    """Distinct hotel-months with any channel-mix row, all dates."""
    return audit.monthly_presence(_tables(spark, root)["channel_mix"])


def monthly_totals(spark, root):
    """Website sums per hotel and month, all dates; an empty sum is 0."""
    return audit.monthly_totals(_tables(spark, root)["visit_revenue"])


def monthly_entry_counts(spark, root):
    """Paid-media rows per hotel, channel name and month, all dates."""
    t = _tables(spark, root)
    return audit.monthly_entry_counts(t["paid_media"], t["media_channel"])


def zero_activity_months(spark, root):
    """Hotel-months whose website, traffic-source or referring-domain sums are all zero."""
    feeds = [FEEDS["visit_revenue"], FEEDS["source_traffic"], FEEDS["ref_domain"]]
    return audit.zero_activity_months(_tables(spark, root), feeds)


# --------------------------------------------------------------------------- feed health

def feed_outages(spark, root, *, as_of: date | None = None):
    """Every run of months without usable data per active hotel and feed since the hotel opened."""
    return feed_health.outages(_tables(spark, root), [FEEDS[n] for n in FEED_ORDER], month_start(report_date(as_of)))


def feed_quarantine(spark, root, *, out_dir: str | None = None):
    """Check every row of the five fact feeds, part them into clean and set aside, and count them by month.

    Clean rows go to ``<out_dir>/run=<id>/clean/<table>`` with their columns
    unchanged, the others to ``.../aside/<table>`` with all their ``reasons``.
    Without ``out_dir`` a new folder in the session's shared folder takes them.
    Rows without values stay clean, as audits may count their month as present.
    """
    tables = _tables(spark, root)
    folder = f"{(out_dir or shared_dir(spark)).rstrip('/')}/run={uuid.uuid4().hex}"
    counts = []
    for table in feed_health.FACTS:
        feed_health.checked_rows(tables, table).write.parquet(f"{folder}/checked/{table}")
        checked = spark.read.parquet(f"{folder}/checked/{table}")
        feed_health.clean_rows(checked).write.parquet(f"{folder}/clean/{table}")
        feed_health.rows_set_aside(checked).write.parquet(f"{folder}/aside/{table}")
        counts.append(feed_health.quarantine_counts(checked, table))
    return reduce(DataFrame.unionByName, counts)


def late_data_triangle(spark, root, *, as_of: date | None = None):
    """How much of each month's revenue was known at each later month end, per website feed."""
    feeds = ("visit_revenue", "channel_mix", "source_traffic", "top_ref_domain")
    return feed_health.late_data(_tables(spark, root), dict.fromkeys(feeds, "revenue"), month_start(report_date(as_of)))


def missing_months_history(spark, root, *, as_of: date | None = None, history: int = HISTORY_MONTHS):
    """Months that past monthly audits reported missing: since when, how often, and whether data has come in."""
    return audit_history.reported_gaps(_tables(spark, root), [FEEDS[n] for n in FEED_ORDER], month_start(report_date(as_of)), history)
