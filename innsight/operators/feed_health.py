"""How sound the fact feeds are: outages over all history, rows to set aside, and late data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.functions.months import month_of
from innsight.operators.audit import present_cells
from innsight.operators.hotels import active_hotel_keys
from innsight.plans.feeds import Feed
from innsight.sources.schemas import SCHEMAS
from innsight.sources.tables import Tables

#: Label tables of the fact tables: key in the fact table, then the table.
LABELS = {"channel_mix": ("channel_type_id", "channel_type"), "source_traffic": ("source_id", "traffic_source"),
          "paid_media": ("media_id", "media_channel")}
FACTS = ("visit_revenue", "channel_mix", "source_traffic", "top_ref_domain", "paid_media")
#: Columns of a fact table that are not measures.
NOT_MEASURES = {"hotel_id", "date", "loaded_at", "domain", "channel_type_id", "source_id", "media_id",
                "paid_media_source_id"}
#: Copies of one row that a task writes.
COPIES = 1_000_000


def outages(tables: Tables, feeds: Sequence[Feed], end: date) -> DataFrame:
    """Longest runs of months without usable data per active hotel and feed, from its opening to before ``end``.

    A hotel opens in the first month in which any feed has usable data; those
    without one give no rows. Facts are reduced to one row per feed, hotel and
    month first. A hotel's present months then fit into one row, whatever the
    number of its facts, and the runs are the gaps between them.
    """
    earlier = Tables.frames(tables.spark, {name: tables[name].where(F.col("date") < F.lit(end)) if name in FACTS else tables[name]
                                           for name in SCHEMAS})
    cells = present_cells(earlier, feeds, None).join(active_hotel_keys(tables["hotel"]), "hotel_id")
    hotels = cells.groupBy("hotel_id", "hotel_code").agg(
        F.min("month_start").alias("opened"), F.collect_set(F.struct("feed", "month_start")).alias("cells"))

    def present(feed: str) -> Column:
        months = F.transform(F.filter("cells", lambda c: c["feed"] == feed), lambda c: c["month_start"])
        return F.struct(F.lit(feed).alias("feed"), F.concat(
            F.array(F.add_months("opened", -1)), F.array_sort(months), F.array(F.lit(end))).alias("months"))

    runs = F.transform(F.sequence(F.lit(1), F.size("months") - 1), lambda i: F.struct(
        F.add_months(F.get("months", i - 1), 1).alias("first_month"), F.add_months(F.get("months", i), -1).alias("last_month"),
        (i > 1).alias("had_data")))
    return (hotels.select("hotel_id", "hotel_code", F.inline(F.array(*[present(f.name) for f in feeds])))
            .select("hotel_id", "hotel_code", "feed", F.inline(runs)).where("first_month <= last_month")
            .select("hotel_id", "hotel_code", "feed", "first_month", "last_month",
                    (F.months_between("last_month", "first_month") + 1).cast("bigint").alias("n_months"),
                    (F.col("last_month") == F.add_months(F.lit(end), -1)).alias("ongoing"), "had_data"))


def checked_rows(tables: Tables, table: str) -> DataFrame:
    """Every distinct row of a fact table in ``row``, with its ``copies`` and what is wrong with it.

    ``unknown_hotel``: its hotel is not in the registry. ``no_label``: its label
    key or domain is null, unknown or names nothing. Rows are equal if all
    columns are; counting them starts within each task, so that a row with very
    many copies is no hot group.
    """
    fact = tables[table]
    rows = fact.groupBy(*fact.columns).agg(F.count(F.lit(1)).alias("copies")).select(
        F.struct(*fact.columns).alias("row"), "copies")
    known = tables["hotel"].select(F.col("id").alias("_hotel")).distinct()
    rows = rows.join(known, F.col("row.hotel_id") == F.col("_hotel"), "left").withColumn("unknown_hotel", F.col("_hotel").isNull())
    if table in LABELS:
        key, labels = LABELS[table]
        named = tables[labels].where("name is not null").select(F.col("id").alias("_label")).distinct()
        rows = rows.join(named, F.col(f"row.{key}") == F.col("_label"), "left")
        no_label = F.col("_label").isNull()
    else:
        no_label = F.col("row.domain").isNull() if table == "top_ref_domain" else F.lit(False)
    return rows.select("row", "copies", "unknown_hotel", no_label.alias("no_label"))


def clean_rows(checked: DataFrame) -> DataFrame:
    """One of each group of equal rows with a known hotel and label, with the columns of its table."""
    return checked.where("not unknown_hotel and not no_label").select("row.*")


def rows_set_aside(checked: DataFrame) -> DataFrame:
    """All other rows, with all reasons that apply: ``unknown_hotel``, ``no_label``, ``repeat``.

    Of a stored ``checked`` only the parts that hold a row with very many copies are read twice.
    """
    # Copies are counted from 0. The first one is set aside only if something else is wrong with it.
    first = F.when(F.col("unknown_hotel") | F.col("no_label"), 0).otherwise(1)
    columns = ["row", "unknown_hotel", "no_label"]
    usual = checked.where(f"copies <= {COPIES} and (unknown_hotel or no_label or copies > 1)").select(
        *columns, F.explode(F.sequence(first, F.col("copies") - 1)).alias("_copy"))
    # A row with very many copies is written by several tasks.
    batches = checked.where(f"copies > {COPIES}").select(
        *columns, "copies", F.explode(F.sequence(first, F.col("copies") - 1, F.lit(COPIES))).alias("at")).hint("rebalance")
    many = batches.select(*columns, F.explode(F.expr(f"sequence(at, least(at + {COPIES}, copies) - 1)")).alias("_copy"))
    reasons = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in ("unknown_hotel", "no_label")],
                                      F.when(F.col("_copy") > 0, F.lit("repeat"))))
    return usual.unionByName(many).select("row.*", reasons.alias("reasons"))


def quarantine_counts(checked: DataFrame, table: str) -> DataFrame:
    """Rows of each month of a feed: all, those with each fault, those without values, and clean ones."""
    measures = [c for c in checked.schema["row"].dataType.names if c in SCHEMAS[table].names and c not in NOT_MEASURES]
    empty = reduce(lambda a, b: a & b, [F.col(f"row.{c}").isNull() for c in measures])
    total = lambda where, n="copies": F.sum(F.when(where, F.col(n)).otherwise(0)).cast("bigint")
    return checked.groupBy(month_of("row.date").alias("month_start")).agg(
        F.sum("copies").alias("n_rows"), total(F.col("unknown_hotel")).alias("unknown_hotel"),
        total(F.col("no_label")).alias("no_label"), F.sum(F.col("copies") - 1).alias("repeats"),
        total(empty).alias("no_values"), F.count_if(~F.col("unknown_hotel") & ~F.col("no_label")).alias("clean")
    ).select(F.lit(table).alias("feed"), "*")


def late_data(tables: Tables, measures: Mapping[str, str], end: date) -> DataFrame:
    """What was known of each month at its end and at every later month end before or at ``end``.

    ``measures`` names the money column of each fact table. Facts are summed up
    by month and lag first, so each month's few sums fit into one row, from
    which the running totals follow, also for lags in which nothing came.
    """
    def summed(table: str, column: str) -> DataFrame:
        fact = tables[table].where((F.col("date") < F.lit(end)) & (F.col("loaded_at") < F.lit(end).cast("timestamp_ntz")))
        lag = F.greatest(F.months_between(month_of("loaded_at"), month_of("date")).cast("int"), F.lit(0))
        return fact.groupBy(F.lit(table).alias("feed"), month_of("date").alias("month_start"), lag.alias("lag")).agg(
            F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(column), F.lit(0)).cast("decimal(28,2)").alias("revenue"))

    sums = reduce(DataFrame.unionByName, [summed(*item) for item in measures.items()])
    months = sums.groupBy("feed", "month_start").agg(F.collect_list(F.struct("lag", "n", "revenue")).alias("sums"))
    lags = F.sequence(F.lit(0), F.months_between(F.lit(end), "month_start").cast("int") - 1)

    def known(name: str, kind: str, at: Column | None = None) -> Column:
        some = F.col("sums") if at is None else F.filter("sums", lambda s: s["lag"] <= at)
        return F.aggregate(some, F.lit(0).cast(kind), lambda total, s: (total + s[name]).cast(kind))

    final = known("revenue", "decimal(28,2)")
    return months.select("*", F.explode(lags).alias("at")).select(
        "feed", "month_start", F.col("at").cast("bigint").alias("lag"), known("n", "bigint", F.col("at")).alias("known_rows"),
        known("revenue", "decimal(28,2)", F.col("at")).alias("known_revenue"), final.alias("_final")).withColumn(
        "share", F.when(F.col("_final") != 0, F.col("known_revenue").cast("double") / F.col("_final").cast("double"))
    ).drop("_final")
