"""Monthly series for forecasting: sums, gap filling, train/test split and gating.

Series are keyed by ``(preset, hotel_code, dimension)``; ``dimension`` is the
label (traffic source, referring domain or booking channel), NULL for
hotel-level series. Only active hotels with a code count, and hotels sharing a
code are summed together.

Plan shape: the fact scan carries the history window as a pushed date filter
and is reduced to one row per hotel id, label key and month with map-side
partial aggregation, before any join. The much smaller monthly rows are then
joined to the registry and the label table and re-summed per code and label;
every measure of a table comes out of that one pass. The months of a code and label
are then packed into one row, which becomes one series for each preset that uses the
table, holding its points as an array sorted by month (at most one point per month of the
window, so a group never grows with the fact tables); gap filling, split, gate
and status are array expressions on that row, with no window sort and no
further shuffle. The fit reads the same packed rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.functions.months import add_months, in_range, month_of, month_start
from innsight.operators.hotels import forecast_hotels, requested_codes
from innsight.plans.presets import PRESETS, SOURCES, Preset, SeriesSource
from innsight.sources.tables import Tables

SERIES_KEYS = ["preset", "hotel_code", "dimension"]
MIN_POINTS = 6
MIN_VALUES = 2
TRAIN_SHARE = 0.75


def history_window(as_of: date, months: int) -> tuple[date, date]:
    """``[m0 - months, m0)`` where ``m0`` is ``as_of``'s month start."""
    m0 = month_start(as_of)
    return add_months(m0, -months), m0


def monthly_series(tables: Tables, source: SeriesSource, as_of: date, history: int = 36,
                   hotel_codes: Sequence[str] | None = None,
                   fanout: int | None = None) -> DataFrame:
    """Monthly sums of every measure of ``source`` per hotel code, label and month.

    A sum is NULL when all its values are NULL. With ``fanout`` every sum is
    multiplied by that count (an empty result for 0).
    """
    lo, hi = history_window(as_of, history)
    fact = tables[source.table].where(in_range("date", lo, hi))
    group = ["hotel_id"]
    if source.label_table is not None:
        group.append(source.label_key)
    elif source.label_column is not None:
        fact = fact.where(F.col(source.label_column).isNotNull())
        group.append(source.label_column)
    measures = [out for out, _ in source.measures]
    monthly_by_id = fact.groupBy(*group, month_of("date").alias("ds")).agg(
        *[F.sum(col).alias(out) for out, col in source.measures])
    labelled = monthly_by_id.join(forecast_hotels(tables["hotel"], hotel_codes), "hotel_id")
    keys = ["hotel_code"]
    if source.label_table is not None:
        labels = tables[source.label_table].where(F.col(source.label_column).isNotNull()).select(
            F.col("id").alias("_label_id"), F.col(source.label_column).alias(source.dimension))
        labelled = labelled.join(labels, labelled[source.label_key] == labels["_label_id"])
        keys.append(source.dimension)
    elif source.label_column is not None:
        labelled = labelled.withColumnRenamed(source.label_column, source.dimension)
        keys.append(source.dimension)
    sums = labelled.groupBy(*keys, "ds").agg(*[F.sum(m).alias(m) for m in measures])
    out = []
    for m in measures:
        c = F.col(m)
        if fanout is not None:
            c = c * F.lit(fanout)
        out.append(c.cast("double").alias(m) if m == "revenue" else c.alias(m))
    result = sums.select(*keys, "ds", *out)
    if fanout is not None and fanout == 0:
        result = result.where(F.lit(False))
    return result


def source_frame(tables: Tables, presets: Sequence[Preset], as_of: date, history: int = 36,
                 hotel_codes: Sequence[str] | None = None) -> DataFrame:
    """Frame ``(source, hotel_code, dimension, ds, ys)``, ``ys`` being the values of the source's presets in their order.

    Each source table is scanned once for all its presets.
    """
    parts = []
    for source_name, chosen in _by_source(presets).items():
        source = SOURCES[source_name]
        monthly = monthly_series(tables, source, as_of, history, hotel_codes)
        dim = F.col(source.dimension) if source.dimension else F.lit(None).cast("string")
        parts.append(monthly.select(
            F.lit(source_name).alias("source"), F.col("hotel_code"), dim.alias("dimension"), F.col("ds"),
            F.array(*[F.col(p.measure).cast("double") for p in chosen]).alias("ys")))
    frame = parts[0]
    for p in parts[1:]:
        frame = frame.unionByName(p)
    return frame


def preset_frame(tables: Tables, presets: Sequence[Preset], as_of: date, history: int = 36,
                 hotel_codes: Sequence[str] | None = None) -> DataFrame:
    """:func:`source_frame` as long rows ``(preset, hotel_code, dimension, ds, y)``."""
    frame = _per_preset(source_frame(tables, presets, as_of, history, hotel_codes), presets)
    return frame.select(*SERIES_KEYS, "ds", F.get("ys", F.col("_at")).alias("y"))


def _by_source(presets: Sequence[Preset]) -> dict[str, list[Preset]]:
    return {name: [p for p in presets if p.source == name] for name in dict.fromkeys(p.source for p in presets)}


def _per_preset(rows: DataFrame, presets: Sequence[Preset]) -> DataFrame:
    """``rows`` once for each preset of their source, with its name and its place ``_at`` among them."""
    names = F.create_map(*[c for source, chosen in _by_source(presets).items()
                           for c in (F.lit(source), F.array(*[F.lit(p.name) for p in chosen]))])
    return rows.select("*", F.posexplode(names[F.col("source")]).alias("_at", "preset"))


def _flag(presets: Sequence[Preset], attr: str, default) -> Column:
    expr = None
    for p in presets:
        cond = F.col("preset") == F.lit(p.name)
        value = F.lit(getattr(p, attr))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(default))


def pack(frame: DataFrame, presets: Sequence[Preset], partitions: int | None = None) -> DataFrame:
    """One row per series of a :func:`source_frame` with ``pts: array<struct<ds, y, filled>>`` sorted by month.

    Series of gap-filled presets get every absent month between their first
    and last month, with ``y`` NULL and ``filled`` true. ``n_months`` counts the
    points, ``n_values`` those with a value, and ``last_value`` is the month of the
    last of these: plain numbers, so that series can be left out before their points
    are looked at. Months are shuffled and collected once for all presets of a source.
    ``partitions`` fixes the number of tasks downstream (the fit is CPU-bound, so it
    is not left to size-based coalescing).
    """
    keys = ["source", "hotel_code", "dimension"]
    if partitions:
        # Only by columns that vary: after a constant one the grouping would shuffle again, into tasks by size.
        frame = frame.repartition(partitions, "hotel_code", *(["dimension"] if any(p.dimension for p in presets) else []))
    values = [F.get("ys", F.lit(i)) for i in range(max(map(len, _by_source(presets).values())))]
    collected = frame.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("ds", "ys"))).alias("_all"),
        F.count(F.lit(1)).alias("_n"), F.min("ds").alias("_first"), F.max("ds").alias("_last"),
        F.array(*[F.count(y) for y in values]).alias("_values"),
        F.array(*[F.max(F.when(y.isNotNull(), F.col("ds"))) for y in values]).alias("_last_values"))
    at = F.col("_at")
    packed = _per_preset(collected, presets).select(
        *SERIES_KEYS, "_n", "_first", "_last", F.get("_values", at).alias("n_values"),
        F.get("_last_values", at).alias("last_value"), F.transform("_all", lambda p: F.struct(
            p["ds"].alias("ds"), F.get(p["ys"], at).alias("y"), F.lit(False).alias("filled"))).alias("_pts"))
    span = F.months_between("_last", "_first").cast("bigint") + 1
    n_months = F.when(_flag(presets, "gap_fill", False), span).otherwise(F.col("_n"))
    months = F.sequence("_first", "_last", F.expr("interval 1 month"))
    absent = F.transform(F.array_except(months, F.col("_pts")["ds"]), lambda d: F.struct(
        d.alias("ds"), F.lit(None).cast("double").alias("y"), F.lit(True).alias("filled")))
    pts = F.when(n_months > F.col("_n"), F.sort_array(F.concat("_pts", absent))).otherwise(F.col("_pts"))
    return packed.select(*SERIES_KEYS, pts.alias("pts"), n_months.alias("n_months"), "n_values", "last_value")


def gap_fill(frame: DataFrame, presets: Sequence[Preset]) -> DataFrame:
    """Long rows ``(preset, hotel_code, dimension, ds, y, filled)`` after gap filling."""
    return pack(frame, presets).select(*SERIES_KEYS, F.inline("pts"))


def prepare(frame: DataFrame, presets: Sequence[Preset], partitions: int | None = None
            ) -> DataFrame:
    """Pack the series of a :func:`source_frame` and add split, gate and status.

    Standard presets count every point (NULL ``y`` included) and split the first
    ``floor(0.75 n)`` points by date into train, the rest into test. Presets
    gated on values count non-NULL points only, split those, and leave the split
    of NULL points empty. A series passes the gate with at least 6 counted points
    and 2 non-NULL values; it is ``ok`` when some test point has a value.

    Returns one row per series: keys, ``pts: array<struct<ds, y, filled, split>>``,
    ``horizon``, ``n_points``, ``n_values``, ``n_test``, ``gate_ok``, ``status``.
    """
    on_values = _flag(presets, "gate_non_null", False)
    counted = pack(frame, presets, partitions).select(
        "*", on_values.alias("_on_values"), _flag(presets, "horizon", 0).alias("horizon"),
        F.when(on_values, F.col("n_values")).otherwise(F.col("n_months")).alias("n_points"))
    n_train = F.floor(F.col("n_points") * F.lit(TRAIN_SHARE))
    gate = (F.col("n_points") >= MIN_POINTS) & (F.col("n_values") >= MIN_VALUES)
    split_at = F.when(F.col("_on_values"), F.filter("pts", lambda p: p["y"].isNotNull())).otherwise(F.col("pts"))
    counted = counted.select("*", n_train.alias("_n_train"), gate.alias("gate_ok"),
                             F.get(split_at, (n_train - 1).cast("int"))["ds"].alias("_last_train"))

    def with_split(p):
        split = (F.when(F.col("_on_values") & p["y"].isNull(), F.lit(None).cast("string"))
                 .when(p["ds"] <= F.col("_last_train"), F.lit("train")).otherwise(F.lit("test")))
        return F.struct(p["ds"].alias("ds"), p["y"].alias("y"), p["filled"].alias("filled"),
                        split.alias("split"))

    status = (F.when(~F.col("gate_ok"), F.lit("not_enough_data"))
              .when(F.col("last_value") <= F.col("_last_train"), F.lit("no_test_overlap")).otherwise(F.lit("ok")))
    return counted.select(
        *SERIES_KEYS, F.transform("pts", with_split).alias("pts"), "horizon", "n_points", "n_values",
        F.when(F.col("gate_ok"), F.col("n_points") - F.col("_n_train")).cast("bigint")
        .alias("n_test"), "gate_ok", status.alias("status"))


def series_rows(prepared: DataFrame) -> DataFrame:
    """Prepared series back as rows ``(keys, ds, y, filled, split)`` plus series columns."""
    return prepared.select(*SERIES_KEYS, "n_points", "gate_ok", "status", F.inline("pts"))


def codes_with_series(tables: Tables, presets: Sequence[Preset], as_of: date, history: int = 36,
                      hotel_codes: Sequence[str] | None = None) -> DataFrame:
    """``(preset, hotel_code)`` for which :func:`source_frame` has any month, found without summing up months.

    Only the distinct hotel and label ids of the facts are shuffled.
    """
    lo, hi = history_window(as_of, history)
    parts = []
    for source_name, chosen in _by_source(presets).items():
        source = SOURCES[source_name]
        fact = tables[source.table].where(in_range("date", lo, hi))
        if source.label_table is not None:
            named = tables[source.label_table].where(F.col(source.label_column).isNotNull())
            ids = fact.select("hotel_id", source.label_key).distinct().join(
                named.select(F.col("id").alias(source.label_key)), source.label_key, "left_semi")
        elif source.label_column is not None:
            ids = fact.where(F.col(source.label_column).isNotNull()).select("hotel_id").distinct()
        else:
            ids = fact.select("hotel_id").distinct()
        codes = ids.join(forecast_hotels(tables["hotel"], hotel_codes), "hotel_id").select("hotel_code").distinct()
        parts.append(codes.select(F.explode(F.array(*[F.lit(p.name) for p in chosen])).alias("preset"), "hotel_code"))
    return reduce(DataFrame.unionByName, parts)


def series_status(tables: Tables, prepared: DataFrame, presets: Sequence[Preset],
                  hotel_codes: Sequence[str] | None = None, present: DataFrame | None = None) -> DataFrame:
    """Why each series of each requested code is or is not scored.

    A requested code with no series in a preset gets one ``no_data`` row.
    ``present`` lists the codes that have series, see :func:`codes_with_series`.
    Without it they are read off ``prepared``, which suits a stored table; another
    one would be computed twice. Either way it is a distinct with partial
    aggregation, so a hotel with very many series is never brought together in one task.
    """
    cols = ["preset", "hotel_code", "dimension", "status", "n_points", "n_test"]
    codes = requested_codes(tables["hotel"], hotel_codes)
    absent = codes.select(
        F.explode(F.array(*[F.lit(p.name) for p in presets])).alias("preset"), "hotel_code",
        F.lit(None).cast("string").alias("dimension"), F.lit("no_data").alias("status"),
        F.lit(0).cast("bigint").alias("n_points"), F.lit(None).cast("bigint").alias("n_test")
    ).join(prepared.select("preset", "hotel_code").distinct() if present is None else present,
           ["preset", "hotel_code"], "left_anti")
    return prepared.select(*cols).unionByName(absent.select(*cols))


def presets_named(names: Sequence[str]) -> list[Preset]:
    return [PRESETS[n] for n in names]
