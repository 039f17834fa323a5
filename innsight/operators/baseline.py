"""A simple, exact seasonal baseline in native Spark.

Per series, over rows with a value: ``t`` counts months from 1970-01; ``a`` and
``b`` are the least-squares intercept and slope of ``y`` on ``t`` (``b = 0`` when
there is one distinct ``t``); ``s(m)`` is the mean residual ``y - (a + b t)`` of
calendar month ``m`` (0 when the month has no value). The prediction is
``a + b t + s(month)``. Being closed-form, it doubles as a reference for the
scoring steps around the model fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions.metrics import error_aggregates


def _months_since_epoch(ds):
    return (F.year(ds) - 1970) * 12 + F.month(ds) - 1


def seasonal_baseline(rows: DataFrame, keys: Sequence[str], fit_on: str = "all",
                      out: str = "yhat") -> DataFrame:
    """``rows`` (keys, ds, y, split and any other columns) with the prediction
    ``out`` appended; NULL ``y`` rows kept.

    ``fit_on='all'`` fits the line and the monthly means on every row with a
    value; ``fit_on='train'`` on train rows only, so test rows are predicted
    out of sample (a calendar month without train values gets no adjustment).

    The line and the monthly residual means are window aggregates: one shuffle
    by series key, then a second window over (key, month) on the same
    partitioning. Rows with a NULL ``y`` take part only as prediction points.
    """
    if fit_on not in ("all", "train"):
        raise ValueError("fit_on must be 'all' or 'train'")
    keys = list(keys)
    per_series = Window.partitionBy(*keys)
    per_month = Window.partitionBy(*keys, "_m")
    valued = F.col("y").isNotNull()
    if fit_on == "train":
        valued = valued & (F.col("split") == F.lit("train"))
    fit_y = F.when(valued, F.col("y"))
    staged = rows.select("*", _months_since_epoch(F.col("ds")).cast("double").alias("_t"),
                         F.month("ds").alias("_m"))
    b = F.coalesce(F.regr_slope(fit_y, "_t").over(per_series), F.lit(0.0))
    tbar = F.avg(F.when(valued, F.col("_t"))).over(per_series)
    line = staged.select("*", b.alias("_b"),
                         (F.avg(fit_y).over(per_series) - b * tbar).alias("_a"))
    fitted = F.col("_a") + F.col("_b") * F.col("_t")
    season = F.avg(F.when(valued, F.col("y") - fitted)).over(per_month)
    yhat = fitted + F.coalesce(season, F.lit(0.0))
    return line.select(*rows.columns, yhat.alias(out))


def baseline_accuracy(forecast: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Metrics over test rows with a value, per series with at least one."""
    scored = forecast.where((F.col("split") == F.lit("test")) & F.col("y").isNotNull())
    return scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_test"),
                                     *error_aggregates("y", "yhat"))
