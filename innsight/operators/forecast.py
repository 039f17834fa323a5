"""Fit every gated series in parallel and score the fits.

Plan shape: the packed series (one row per series, already hash-partitioned
by series key) get their future months appended, are turned into parallel
arrays (at most 37 points each), and go through ``mapInPandas`` in Arrow
batches. Each Python task fits its series in vectorised chunks
(:mod:`innsight.operators.model`) and returns the predictions as arrays.
Clipping, band, scores and chart markers are native array expressions on the
same one-row-per-series output, so nothing after the fit shuffles; ``inline``
turns the arrays into rows only at the end. The fit is deterministic, so a
lost task is simply recomputed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.functions.metrics import error_metrics
from innsight.operators import model
from innsight.operators.series import MIN_POINTS, SERIES_KEYS

EPOCH = date(1970, 1, 1)
CHUNK = 4096

FORECAST_COLUMNS = ["preset", "hotel_code", "dimension", "ds", "y", "yhat", "yhat_lower",
                    "yhat_upper", "split"]

_PACKED_SCHEMA = ("preset string, hotel_code string, dimension string, days array<int>, "
                  "ys array<double>, splits array<string>, y_lo double, y_hi double, "
                  "yhat array<double>, noise_sd double, change_rate double, change_size double")

#: What a fit says about its series as a whole, beside its points.
MODEL_COLUMNS = ["noise_sd", "change_rate", "change_size"]

# Ship this package's code with the tasks, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules["innsight"])


def with_future(prepared: DataFrame) -> DataFrame:
    """Gated packed series with ``horizon`` future months appended to their points."""
    kept = prepared.where(F.col("gate_ok"))
    last = F.element_at("pts", -1)["ds"]
    future = F.transform(F.sequence(F.lit(1), F.col("horizon")), lambda h: F.struct(
        F.add_months(last, h).alias("ds"), F.lit(None).cast("double").alias("y"),
        F.lit(False).alias("filled"), F.lit("future").alias("split")))
    pts = F.when(F.col("horizon") > 0, F.concat("pts", future)).otherwise(F.col("pts"))
    return kept.select(*SERIES_KEYS, pts.alias("pts"))


def with_months(prepared: DataFrame, start: date, months: int) -> DataFrame:
    """Gated packed series with the ``months`` months from ``start`` on as future points."""
    future = F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda h: F.struct(
        F.add_months(F.lit(start), h).alias("ds"), F.lit(None).cast("double").alias("y"),
        F.lit(False).alias("filled"), F.lit("future").alias("split")))
    return prepared.where("gate_ok").select(*SERIES_KEYS, F.concat("pts", future).alias("pts"))


def _fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), CHUNK):
            part = batch.iloc[start:start + CHUNK].copy()
            days = [np.asarray(d, dtype=float) for d in part["days"]]
            ys = [np.asarray(v, dtype=float) for v in part["ys"]]
            fits = [np.asarray(f, dtype=bool) for f in part["fits"]]
            found = model.fit_series(days, ys, fits)
            part = part.drop(columns=["fits"])
            part["yhat"] = [f.yhat for f in found]
            for name in MODEL_COLUMNS:
                part[name] = [getattr(f, name) for f in found]
            yield part


def _nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def fit_packed(rows: DataFrame, fit_on: str = "all") -> DataFrame:
    """Fit each packed series and predict all its points, keeping one row per series.

    Returns the series keys, MODEL_COLUMNS and ``pts: array<struct<ds, y, yhat,
    yhat_lower, yhat_upper, split, fit>>`` in month order, ``fit`` being the
    unclipped prediction. ``fit_on='all'`` fits on every point
    with a value (train and test); ``fit_on='train'`` on train points only, a
    true holdout. ``yhat`` is clipped to the range of the fitted values; the
    band is around the unclipped fit. The rows keep the series partitioning of
    their input, so per-series scores and markers need no further shuffle.
    """
    if fit_on not in ("all", "train"):
        raise ValueError("fit_on must be 'all' or 'train'")

    def fitted_on(p):
        has_value = p["y"].isNotNull()
        if fit_on == "all":
            return has_value & p["split"].isin("train", "test")
        return has_value & (p["split"] == F.lit("train"))

    fit_values = F.filter(F.transform("pts", lambda p: F.when(fitted_on(p), p["y"])),
                          lambda v: v.isNotNull())
    arrays = rows.select(
        *SERIES_KEYS, F.transform("pts", lambda p: F.datediff(p["ds"], F.lit(EPOCH))).alias("days"),
        F.transform("pts", lambda p: p["y"]).alias("ys"),
        F.transform("pts", lambda p: p["split"]).alias("splits"),
        F.transform("pts", fitted_on).alias("fits"),
        F.array_min(fit_values).alias("y_lo"), F.array_max(fit_values).alias("y_hi"))
    fitted = arrays.mapInPandas(_fit_batches, _PACKED_SCHEMA)
    zipped = F.arrays_zip(F.col("days").alias("day"), F.col("ys").alias("y"),
                          F.col("splits").alias("split"), F.col("yhat").alias("raw"))
    half = F.col("noise_sd") * model.BAND_Z

    def point(p):
        raw = _nan_to_null(p["raw"])
        clipped = F.when(raw.isNotNull(),
                         F.least(F.greatest(raw, F.col("y_lo")), F.col("y_hi")))
        return F.struct(F.date_add(F.lit(EPOCH), p["day"]).alias("ds"),
                        _nan_to_null(p["y"]).alias("y"), clipped.alias("yhat"),
                        (raw - half).alias("yhat_lower"), (raw + half).alias("yhat_upper"),
                        p["split"].alias("split"), raw.alias("fit"))

    return fitted.select(*SERIES_KEYS, *[_nan_to_null(F.col(c)).alias(c) for c in MODEL_COLUMNS],
                         F.transform(zipped, point).alias("pts"))


def fit(rows: DataFrame, fit_on: str = "all") -> DataFrame:
    """:func:`fit_packed` as long rows, one per series point."""
    return fit_packed(rows, fit_on).select(*SERIES_KEYS, F.inline("pts")).drop("fit")


def accuracy(packed: DataFrame) -> DataFrame:
    """MAE, RMSE and MAPE per ``ok`` series of :func:`fit_packed` output.

    A series is ``ok`` when some test point has a value; ``n_test`` counts its
    test points. Only test points with a value and a prediction are scored,
    with ``e = y - yhat``: MAE ``mean |e|``, RMSE ``sqrt(mean e^2)``, MAPE
    ``100 * mean |e / y|`` over points with ``y != 0``. A point with ``y = 0``
    and ``e != 0`` makes MAPE infinite: NULL, with ``mape_infinite`` true.
    Everything is an array expression on the series row: no shuffle.
    """
    test = F.filter("pts", lambda p: p["split"] == F.lit("test"))
    return packed.where(F.exists(test, lambda p: p["y"].isNotNull())).select(
        *SERIES_KEYS, F.size(test).cast("bigint").alias("n_test"), *error_metrics(test))


def rolling_origins(packed: DataFrame, first: date) -> DataFrame:
    """One packed row per month to predict from ``first`` on, with what was known before it.

    ``packed`` comes from :func:`innsight.operators.series.pack`. Only months
    with a value count; a month needs MIN_POINTS earlier ones. The month to
    predict is the last point and has split ``test``, all others ``train``, so
    that :func:`fit_packed` on train points never sees it or anything later.
    """
    points = packed.select(*SERIES_KEYS, F.filter("pts", lambda p: p["y"].isNotNull()).alias("_all"))
    first_place = F.greatest(F.size(F.filter("_all", lambda p: p["ds"] < F.lit(first))), F.lit(MIN_POINTS)) + 1
    places = F.when(first_place <= F.size("_all"), F.sequence(first_place, F.size("_all")))

    def known(p, i):
        return F.struct(p["ds"].alias("ds"), p["y"].alias("y"),
                        F.when(i + 1 < F.col("_place"), "train").otherwise("test").alias("split"))

    return (points.select("*", F.explode(places).alias("_place"))
            .select(*SERIES_KEYS, F.transform(F.slice("_all", F.lit(1), F.col("_place")), known).alias("pts")))


def backtest(fitted: DataFrame) -> DataFrame:
    """Predicted and actual value of the last point of each fitted row of :func:`rolling_origins`."""
    target = F.element_at("pts", -1)
    year_ago = F.filter("pts", lambda p: p["ds"] == F.add_months(target["ds"], -12))
    return fitted.select(
        *SERIES_KEYS, target["ds"].alias("ds"), target["y"].alias("y"),
        (F.size("pts") - 1).cast("bigint").alias("n_train"), F.get(year_ago, F.lit(0))["y"].alias("y_last_year"),
        *[target[c].alias(c) for c in ("yhat", "yhat_lower", "yhat_upper")],
        ((target["y"] < target["yhat_lower"]) | (target["y"] > target["yhat_upper"])).alias("outside"))
