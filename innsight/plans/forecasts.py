"""Runnable forecast jobs: monthly series, splits, fits, accuracy and reports.

Each job takes a session and the table folder plus keyword parameters
(``as_of``, ``hotel_codes``, ``history``); see :mod:`innsight.plans.params`.
All thirteen presets can run in one plan: every fact table is scanned once and
every series of every preset is fitted in the same distributed pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions.metrics import error_aggregates, round2, thousands
from innsight.functions.months import add_months, month_start, month_title
from innsight.functions.naming import safe_name
from innsight.operators import baseline, forecast, series
from innsight.operators.future_band import future_half_width
from innsight.plans.params import HISTORY_MONTHS, RECENT_MONTHS, report_date
from innsight.plans.presets import PRESET_ORDER, PRESETS, SOURCES
from innsight.sinks.csv_reports import write_metrics_csv
from innsight.sinks.forecast_outputs import read_forecasts, write_chart_data, write_forecasts
from innsight.sources.tables import Tables

ALL = PRESET_ORDER
METRIC_NAMES = ("mae", "rmse", "mape")


def _tables(spark: SparkSession, root: str | Tables) -> Tables:
    return root if isinstance(root, Tables) else Tables.parquet(spark, root)


def fit_partitions(spark: SparkSession) -> int:
    """Tasks for the fit: the session's shuffle partition count (fits are CPU-bound)."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def prepared_series(spark: SparkSession, root: str | Tables, names: Sequence[str] = ALL, *,
                    as_of: date | None = None, hotel_codes: Sequence[str] | None = None,
                    history: int = HISTORY_MONTHS) -> tuple[Tables, DataFrame]:
    """Series rows of the named presets with split, gate and status columns."""
    tables = _tables(spark, root)
    presets = series.presets_named(names)
    frame = series.source_frame(tables, presets, report_date(as_of), history, hotel_codes)
    return tables, series.prepare(frame, presets, partitions=fit_partitions(spark))


def series_digest(spark: SparkSession, root: str | Tables, name: str, *, as_of: date, history: int) -> str:
    """Number and order-free hash of a preset's monthly values: differs when the tables give other series."""
    frame = series.preset_frame(_tables(spark, root), [PRESETS[name]], as_of, history)
    n, total = frame.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*frame.columns).cast("decimal(38,0)"))).first()
    return f"{n}/{total}"


def packed_forecasts(spark: SparkSession, root: str | Tables, names: Sequence[str] = ALL, *,
                     fit_on: str = "all", **kw) -> DataFrame:
    """Fitted series of the named presets, one row per series (see ``forecast.fit_packed``)."""
    _, prepared = prepared_series(spark, root, names, **kw)
    return forecast.fit_packed(forecast.with_future(prepared), fit_on=fit_on)


def forecasts(spark: SparkSession, root: str | Tables, names: Sequence[str] = ALL, *,
              fit_on: str = "all", **kw) -> tuple[DataFrame, DataFrame]:
    """Long forecast rows ``(preset, hotel_code, dimension, ds, y, yhat, band, split)``
    of the named presets, and the prepared series they came from."""
    _, prepared = prepared_series(spark, root, names, **kw)
    rows = forecast.fit(forecast.with_future(prepared), fit_on=fit_on)
    return rows.select(*forecast.FORECAST_COLUMNS), prepared


def _shaped(rows: DataFrame, name: str) -> DataFrame:
    dim = PRESETS[name].dimension
    keys = ["hotel_code"] + ([F.col("dimension").alias(dim)] if dim else [])
    return rows.select(*keys, "ds", "y", "yhat", "yhat_lower", "yhat_upper", "split")


def run_forecast(spark: SparkSession, root: str | Tables, name: str, **kw) -> DataFrame:
    """One preset's forecast rows, keyed as its monthly series."""
    rows, _ = forecasts(spark, root, [name], **kw)
    return _shaped(rows, name)


def forecast_visit_revenue_visits(spark, root, **kw):
    """Monthly website visits per hotel code, fitted and predicted in-sample."""
    return run_forecast(spark, root, "forecast_visit_revenue_visits", **kw)


def forecast_visit_revenue_bookings(spark, root, **kw):
    """Monthly website bookings per hotel code, fitted and predicted in-sample."""
    return run_forecast(spark, root, "forecast_visit_revenue_bookings", **kw)


def forecast_visit_revenue_room_nights(spark, root, **kw):
    """Monthly website room nights per hotel code, fitted and predicted in-sample."""
    return run_forecast(spark, root, "forecast_visit_revenue_room_nights", **kw)


def forecast_visit_revenue_revenue(spark, root, **kw):
    """Monthly website revenue per hotel code, fitted and predicted in-sample."""
    return run_forecast(spark, root, "forecast_visit_revenue_revenue", **kw)


def forecast_source_traffic_visits(spark, root, **kw):
    """Monthly visits per hotel code and traffic source."""
    return run_forecast(spark, root, "forecast_source_traffic_visits", **kw)


def forecast_source_traffic_bookings(spark, root, **kw):
    """Monthly bookings per hotel code and traffic source."""
    return run_forecast(spark, root, "forecast_source_traffic_bookings", **kw)


def forecast_source_traffic_revenue(spark, root, **kw):
    """Monthly revenue per hotel code and traffic source."""
    return run_forecast(spark, root, "forecast_source_traffic_revenue", **kw)


def forecast_ref_domain_visits(spark, root, **kw):
    """Monthly visits per hotel code and referring domain."""
    return run_forecast(spark, root, "forecast_ref_domain_visits", **kw)


def forecast_ref_domain_bookings(spark, root, **kw):
    """Monthly bookings per hotel code and referring domain."""
    return run_forecast(spark, root, "forecast_ref_domain_bookings", **kw)


def forecast_ref_domain_room_nights(spark, root, **kw):
    """Monthly room nights per hotel code and referring domain."""
    return run_forecast(spark, root, "forecast_ref_domain_room_nights", **kw)


def forecast_ref_domain_revenue(spark, root, **kw):
    """Monthly revenue per hotel code and referring domain."""
    return run_forecast(spark, root, "forecast_ref_domain_revenue", **kw)


def forecast_channel_mix_room_nights(spark, root, **kw):
    """Monthly room nights per hotel code and booking channel."""
    return run_forecast(spark, root, "forecast_channel_mix_room_nights", **kw)


def forecast_channel_mix_revenue(spark, root, **kw):
    """Monthly revenue per hotel code and booking channel, gap-filled, one month ahead."""
    return run_forecast(spark, root, "forecast_channel_mix_revenue", **kw)


def forecast_all_presets(spark, root, *, out_dir: str | None = None, **kw):
    """All thirteen forecasts in one long table tagged by preset.

    With ``out_dir`` the forecasts are written partitioned by preset and hotel
    code (restartable per preset, see :func:`innsight.sinks.forecast_outputs.write_forecasts`)
    and the written table is returned.
    """
    if out_dir is not None:
        write_forecasts(spark, root, out_dir, ALL, **kw)
        return read_forecasts(spark, out_dir).select(*forecast.FORECAST_COLUMNS)
    rows, _ = forecasts(spark, root, ALL, **kw)
    return rows


def forecast_accuracy(spark, root, names: Sequence[str] = ALL, **kw):
    """In-sample MAE, RMSE and MAPE of every scored series of the presets."""
    return forecast.accuracy(packed_forecasts(spark, root, names, fit_on="all", **kw))


def forecast_holdout_accuracy(spark, root, names: Sequence[str] = ALL, **kw):
    """Out-of-sample accuracy: each series fitted on its train months only."""
    return forecast.accuracy(packed_forecasts(spark, root, names, fit_on="train", **kw))


def forecast_rolling_backtest(spark, root, names: Sequence[str] = ALL, *, as_of: date | None = None,
                              hotel_codes: Sequence[str] | None = None, history: int = HISTORY_MONTHS,
                              months: int = RECENT_MONTHS):
    """The last ``months`` months of every series, each predicted from earlier months only.

    One row per series and month, with the value a year before as a yardstick
    and ``outside`` where the actual value lies outside the 80% band. Every
    series is read and packed once and fitted once per month, all in one pass.
    """
    as_of = report_date(as_of)
    presets = series.presets_named(names)
    frame = series.source_frame(_tables(spark, root), presets, as_of, history, hotel_codes)
    origins = forecast.rolling_origins(series.pack(frame, presets, fit_partitions(spark)),
                                       add_months(as_of, -months))
    return forecast.backtest(forecast.fit_packed(origins, fit_on="train"))


def forecast_future_band(spark, root, **kw):
    """Next month's revenue per booking channel with a band that also covers changes of the trend.

    See :mod:`innsight.operators.future_band`.
    """
    fitted = packed_forecasts(spark, root, ["forecast_channel_mix_revenue"], **kw)
    last = F.array_max(F.transform(F.filter("pts", lambda p: p["y"].isNotNull()), lambda p: p["ds"]))
    future = F.element_at("pts", -1)
    ahead = F.months_between(future["ds"], last).cast("bigint")
    half = future_half_width(F.col("noise_sd"), F.col("change_rate"), F.col("change_size"), F.col("months_ahead"))
    return fitted.select(
        "hotel_code", F.col("dimension").alias("channel_type"), future["ds"].alias("ds"), ahead.alias("months_ahead"),
        future["fit"].alias("fit"), future["yhat"].alias("yhat"), *forecast.MODEL_COLUMNS).withColumn("_half", half).select(
        "hotel_code", "channel_type", "ds", "months_ahead", "fit", "yhat", (F.col("fit") - F.col("_half")).alias("yhat_lower"),
        (F.col("fit") + F.col("_half")).alias("yhat_upper"), *forecast.MODEL_COLUMNS)


def revenue_outlook(spark, root, *, as_of: date | None = None, horizon: int = 12, **kw):
    """Revenue of the next ``horizon`` months per booking channel, hotel code and the whole portfolio.

    Counts series with a value in the last six complete months. ``yhat`` and
    ``last_year``, the same months a year before, are sums over those with enough
    data to forecast (``n_series``); ``n_short`` tells how many have too little.
    Levels add up, as each is a sum of the same series.
    """
    start = month_start(report_date(as_of))
    _, prepared = prepared_series(spark, root, ["forecast_channel_mix_revenue"], as_of=start, **kw)
    running = prepared.where(F.exists("pts", lambda p: p["y"].isNotNull() & (p["ds"] >= F.lit(add_months(start, -RECENT_MONTHS)))))
    fitted = forecast.fit_packed(forecast.with_months(running, start, horizon))
    before = lambda p: F.filter("pts", lambda q: q["ds"] == F.add_months(p["ds"], -12))
    points = F.transform(F.filter("pts", lambda p: p["split"] == "future"), lambda p: F.struct(
        p["ds"].alias("ds"), p["yhat"].alias("yhat"), F.get(before(p), F.lit(0))["y"].alias("last_year"),
        F.lit(1).alias("forecast")))
    short = running.where("not gate_ok").select("hotel_code", "dimension", F.explode(
        F.array(*[F.lit(add_months(start, i)) for i in range(horizon)])).alias("ds"), F.lit(0).alias("forecast"))
    rows = fitted.select("hotel_code", "dimension", F.inline(points)).unionByName(short, allowMissingColumns=True)
    level = F.grouping_id()
    return (rows.rollup("ds", "hotel_code", "dimension").agg(
        F.when(level == 0, "channel").when(level == 1, "hotel").when(level == 3, "portfolio").alias("level"),
        F.sum("yhat").alias("yhat"), F.sum("last_year").alias("last_year"), F.sum("forecast").alias("n_series"),
        F.sum(1 - F.col("forecast")).alias("n_short")).where("level is not null")
        .select("level", "hotel_code", F.col("dimension").alias("channel_type"), "ds", "yhat", "last_year", "n_series", "n_short"))


def chart_data(packed: DataFrame) -> DataFrame:
    """Chart content of fitted series: markers, labels, title and file names.

    The split and forecast-start markers are the first test and first future
    month of each series row, found before its points become rows, so no
    window or shuffle follows the fit.
    """
    def first_ds(split: str):
        return F.try_element_at(F.filter("pts", lambda p: p["split"] == F.lit(split)),
                                F.lit(1))["ds"]

    rows = packed.select(*series.SERIES_KEYS, first_ds("test").alias("_split_start"),
                         first_ds("future").alias("_forecast_start"), F.inline("pts"))
    split_start, forecast_start = F.col("_split_start"), F.col("_forecast_start")
    measure = F.regexp_replace(
        F.regexp_extract(F.col("preset"), r"^forecast_(?:visit_revenue|source_traffic|ref_domain"
                                          r"|channel_mix)_(.*)$", 1), "_", " ")
    title = F.concat_ws(" - ", F.concat(F.initcap(measure), F.lit(" forecast for "),
                                        F.col("hotel_code")), F.col("dimension"))
    stem = F.when(F.col("dimension").isNotNull(), safe_name("dimension")).otherwise(
        safe_name("hotel_code"))
    return rows.select(
        "preset", "hotel_code", "dimension", "ds", month_title("ds").alias("month_label"),
        "y", "yhat", "yhat_lower", "yhat_upper", "split",
        F.coalesce(F.col("ds") == split_start, F.lit(False)).alias("is_split_start"),
        F.coalesce(F.col("ds") == forecast_start, F.lit(False)).alias("is_forecast_start"),
        title.alias("title"), stem.alias("file_stem"),
        thousands("y").alias("y_label"), thousands("yhat").alias("yhat_label"))


def forecast_chart_data(spark, root, names: Sequence[str] = ALL, *,
                        out_dir: str | None = None, **kw):
    """Chart content of every forecast series as rows, ready to plot or export.

    With ``out_dir`` the rows are also written, one folder per preset, hotel
    code and file-safe series name.
    """
    chart = chart_data(packed_forecasts(spark, root, names, **kw))
    if out_dir is not None:
        write_chart_data(chart, out_dir)
    return chart


def channel_mix_metrics(accuracy_rows: DataFrame) -> DataFrame:
    """Report rows: metrics rounded to 2 places, an infinite MAPE as NULL."""
    return accuracy_rows.select(
        "hotel_code", F.col("dimension").alias("channel_type"), round2("mae").alias("mae"),
        round2("rmse").alias("rmse"), round2("mape").alias("mape"))


def _metrics_report(spark, root, name: str, report_root: str | None, **kw):
    metrics = channel_mix_metrics(forecast_accuracy(spark, root, [name], **kw))
    if report_root is not None:
        metrics = metrics.persist()  # so that the files and the result come from one fit
        write_metrics_csv(metrics, f"{report_root.rstrip('/')}/{PRESETS[name].metrics_folder}")
    return metrics


def channel_mix_room_nights_metrics_csv(spark, root, *, report_root: str | None = None, **kw):
    """Rounded accuracy per hotel and booking channel of the room-nights forecast.

    With ``report_root`` one CSV per hotel code is written to a new run folder under
    the preset's metrics folder; nothing, with a warning, when no series is scored.
    """
    return _metrics_report(spark, root, "forecast_channel_mix_room_nights", report_root, **kw)


def channel_mix_revenue_metrics_csv(spark, root, *, report_root: str | None = None, **kw):
    """Rounded accuracy per hotel and booking channel of the revenue forecast."""
    return _metrics_report(spark, root, "forecast_channel_mix_revenue", report_root, **kw)


def series_status(spark, root, names: Sequence[str] = ALL, *, as_of: date | None = None,
                  hotel_codes: Sequence[str] | None = None, history: int = HISTORY_MONTHS):
    """Per preset, requested code and series: ok, no_test_overlap, not_enough_data or no_data."""
    tables, prepared = prepared_series(spark, root, names, as_of=as_of, hotel_codes=hotel_codes, history=history)
    presets = series.presets_named(names)
    present = series.codes_with_series(tables, presets, report_date(as_of), history, hotel_codes)
    return series.series_status(tables, prepared, presets, hotel_codes, present)


def series_train_test_split(spark, root, **kw):
    """Train and test months of each website revenue series that passes the gate."""
    _, prepared = prepared_series(spark, root, ["forecast_visit_revenue_revenue"], **kw)
    kept = prepared.where(F.col("n_points") >= series.MIN_POINTS)
    return series.series_rows(kept).select("hotel_code", "ds", "y", "split")


def series_gap_fill_channel_mix(spark, root, *, as_of: date | None = None,
                                hotel_codes: Sequence[str] | None = None,
                                history: int = HISTORY_MONTHS):
    """Channel-mix revenue series with their absent months filled in as empty."""
    tables = _tables(spark, root)
    presets = [PRESETS["forecast_channel_mix_revenue"]]
    frame = series.source_frame(tables, presets, report_date(as_of), history, hotel_codes)
    return series.gap_fill(frame, presets).select(
        "hotel_code", F.col("dimension").alias("channel_type"), "ds", "y", "filled")


def _monthly(spark, root, source, as_of, hotel_codes, history, fanout=None):
    tables = _tables(spark, root)
    out = series.monthly_series(tables, SOURCES[source], report_date(as_of), history,
                                hotel_codes, fanout)
    return out.orderBy(*out.columns[:out.columns.index("ds") + 1])


def monthly_series_visit_revenue(spark, root, *, as_of=None, hotel_codes=None,
                                 history=HISTORY_MONTHS):
    """Website sums per hotel code and month over the history window."""
    return _monthly(spark, root, "visit_revenue", as_of, hotel_codes, history)


def monthly_series_source_traffic(spark, root, *, as_of=None, hotel_codes=None,
                                  history=HISTORY_MONTHS):
    """Sums per hotel code, traffic source name and month over the history window."""
    return _monthly(spark, root, "source_traffic", as_of, hotel_codes, history)


def monthly_series_ref_domain(spark, root, *, as_of=None, hotel_codes=None,
                              history=HISTORY_MONTHS):
    """Sums per hotel code, referring domain and month over the history window."""
    return _monthly(spark, root, "ref_domain", as_of, hotel_codes, history)


def monthly_series_channel_mix(spark, root, *, as_of=None, hotel_codes=None,
                               history=HISTORY_MONTHS):
    """Sums per hotel code, booking channel name and month over the history window."""
    return _monthly(spark, root, "channel_mix", as_of, hotel_codes, history)


def monthly_series_ref_domain_parity(spark, root, *, as_of=None, hotel_codes=None,
                                     history=HISTORY_MONTHS):
    """Referring-domain sums multiplied by the row count of ``traffic_source``.

    Reproduces figures of an older report whose join compared the domain with
    itself and so repeated every row once per traffic source.
    """
    tables = _tables(spark, root)
    fanout = tables["traffic_source"].count()
    return _monthly(spark, tables, "ref_domain", as_of, hotel_codes, history, fanout)


def series_file_names(spark, root):
    """File-safe names of every series label, flagging labels whose names collide."""
    t = _tables(spark, root)
    labels = (t["channel_type"].select(F.lit("channel_type").alias("kind"),
                                       F.col("name").alias("label"))
              .unionByName(t["traffic_source"].select(F.lit("source").alias("kind"),
                                                      F.col("name").alias("label")))
              .unionByName(t["top_ref_domain"].select(F.lit("domain").alias("kind"),
                                                      F.col("domain").alias("label")))
              .where(F.col("label").isNotNull()).distinct())
    named = labels.select("kind", "label", safe_name("label").alias("safe_name"))
    counts = named.groupBy("kind", "safe_name").agg(F.count(F.lit(1)).alias("_n"))
    return named.join(counts, ["kind", "safe_name"]).select(
        "kind", "label", "safe_name", (F.col("_n") > 1).alias("collides"))


def baseline_forecast(spark, root, **kw):
    """Exact seasonal baseline on the website revenue series: trend line plus
    mean calendar-month residual."""
    kept = series_train_test_split(spark, root, **kw)
    return baseline.seasonal_baseline(kept, ["hotel_code"]).select(
        "hotel_code", "ds", "y", "yhat", "split")


def baseline_holdout_accuracy(spark, root, **kw):
    """Out-of-sample accuracy of the baseline: fitted on train months, scored on test months.

    The yardstick for ``forecast_holdout_accuracy``: a model that does not beat
    it on a series adds nothing there.
    """
    kept = series_train_test_split(spark, root, **kw)
    predicted = baseline.seasonal_baseline(kept, ["hotel_code"], fit_on="train")
    return baseline.baseline_accuracy(predicted, ["hotel_code"])


def forecast_vs_baseline(spark, root, names: Sequence[str] = ALL, **kw):
    """Holdout accuracy of the model next to the seasonal baseline's, per scored series.

    Both are fitted on the train months of every series of every preset and
    scored on the same test months. The model's fitted points feed the
    baseline's windows directly, so the fit runs once; ``winner`` compares MAE
    (``tie`` when equal, NULL when either has none).
    """
    packed = packed_forecasts(spark, root, names, fit_on="train", **kw)
    points = packed.select(*series.SERIES_KEYS, F.inline("pts")).select(
        *series.SERIES_KEYS, "ds", "y", F.col("yhat").alias("model_yhat"), "split")
    both = baseline.seasonal_baseline(points, series.SERIES_KEYS, fit_on="train",
                                      out="baseline_yhat")
    test = F.col("split") == F.lit("test")

    model = error_aggregates("y", "model_yhat", where=test)
    base = error_aggregates("y", "baseline_yhat", where=test)
    scores = both.groupBy(*series.SERIES_KEYS).agg(
        F.count_if(test).cast("bigint").alias("n_test"),
        F.max(test & F.col("y").isNotNull()).alias("_ok"),
        *[m.alias(f"model_{n}") for m, n in zip(model[:3], METRIC_NAMES)],
        *[m.alias(f"baseline_{n}") for m, n in zip(base[:3], METRIC_NAMES)])
    winner = (F.when(F.col("model_mae") < F.col("baseline_mae"), F.lit("model"))
              .when(F.col("model_mae") > F.col("baseline_mae"), F.lit("baseline"))
              .when(F.col("model_mae") == F.col("baseline_mae"), F.lit("tie")))
    return scores.where(F.col("_ok")).select(
        *series.SERIES_KEYS, "n_test", *[f"model_{n}" for n in METRIC_NAMES],
        *[f"baseline_{n}" for n in METRIC_NAMES], winner.alias("winner"))


def baseline_forecast_accuracy(spark, root, **kw):
    """MAE, RMSE and MAPE of the baseline on each series' test months."""
    return baseline.baseline_accuracy(baseline_forecast(spark, root, **kw), ["hotel_code"])
