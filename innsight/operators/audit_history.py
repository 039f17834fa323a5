"""What the monthly audits of the past found missing, worked out again from load times."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions.months import in_range, month_label, month_of, trailing_months
from innsight.operators.audit import CELL_KEYS, expected_cells
from innsight.plans.feeds import Feed
from innsight.sources.tables import Tables

#: Monthly audits that look at a month, the first at its end.
AUDITS = 6


def _presence(fact: DataFrame, watched: Sequence[str]) -> DataFrame:
    """Per ``(feed, hotel_id, month)``, whether each audit finds usable data, and whether there is some by now.

    The month's sums are kept per audit in one row, so facts are shuffled once,
    already added up by task.
    """
    lag = F.months_between(month_of("loaded_at"), month_of("date")).cast("int") + 1

    def usable(audit: int | None):
        known = F.lit(True) if audit is None else lag <= audit
        if not watched:
            return F.count_if(known) > 0
        found = [F.coalesce(F.sum(F.when(known, F.col(m))), F.lit(0)) != 0 for m in watched]
        return reduce(lambda a, b: a | b, found)

    return fact.groupBy("feed", "hotel_id", month_of("date").alias("month_start")).agg(
        F.array(*[usable(audit) for audit in range(1, AUDITS + 1)]).alias("seen"), usable(None).alias("filled"))


def reported_gaps(tables: Tables, feeds: Sequence[Feed], end: date, history: int) -> DataFrame:
    """Active hotels' months among the ``history`` before ``end`` that an audit found missing.

    Each month is audited at the six month starts after it, none later than
    ``end``. An audit knows the facts loaded before its day; what was loaded from
    ``end`` on counts nowhere. Paid-media feeds take every ad product.
    """
    months = trailing_months(end, history)

    def known(table: str) -> DataFrame:
        return tables[table].where(in_range("date", min(months), end) & (F.col("loaded_at") < F.lit(end).cast("timestamp_ntz")))

    parts = [_presence(known(f.table).withColumn("feed", F.lit(f.name)), f.watched) for f in feeds if f.media_channel is None]
    paid = {f.media_channel: f.name for f in feeds if f.media_channel is not None}
    if paid:
        names = F.create_map(*[F.lit(text) for pair in paid.items() for text in pair])
        channels = tables["media_channel"].where(F.col("name").isin(list(paid))).select(
            F.col("id").alias("media_id"), names[F.col("name")].alias("feed"))
        parts.append(_presence(known("paid_media").join(channels, "media_id"), ()))
    cells = expected_cells(tables["hotel"], feeds, months).join(reduce(DataFrame.unionByName, parts), CELL_KEYS, "left")
    held = F.least(F.months_between(F.lit(end), "month_start").cast("int"), F.lit(AUDITS))
    missed = cells.withColumn("missed", F.filter(F.sequence(F.lit(1), held), lambda audit: ~F.coalesce(
        F.get("seen", audit - 1), F.lit(False)))).where(F.size("missed") > 0)
    last = F.element_at("missed", -1)
    return missed.select(
        "hotel_id", "hotel_code", "feed", month_label("month_start").alias("month"),
        F.add_months("month_start", F.get("missed", F.lit(0))).alias("first_report"),
        F.add_months("month_start", last).alias("last_report"), F.size("missed").cast("bigint").alias("n_reports"),
        # Sums can fall back to zero, so present and missing audits may alternate.
        F.exists(F.sequence(F.lit(1), last), lambda audit: F.coalesce(F.get("seen", audit - 1), F.lit(False))).alias("lost_again"),
        F.coalesce("filled", F.lit(False)).alias("filled"))
