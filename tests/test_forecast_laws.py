"""Forecast jobs on the odd tables (NULLs, repeated rows and keys), checked by brute force.

Scores and chart markers are recomputed in pandas from the collected forecast
rows; the series values are checked against the monthly series job.
"""

import math

import numpy as np
import pandas as pd
import pytest

from innsight.operators.series import SERIES_KEYS
from innsight.plans import forecasts
from innsight.plans.presets import PRESETS

NAMES = ["forecast_visit_revenue_revenue", "forecast_source_traffic_visits",
         "forecast_ref_domain_bookings", "forecast_channel_mix_revenue"]


@pytest.fixture(scope="module")
def rows(spark, odd):
    df, _ = forecasts.forecasts(spark, odd, NAMES)
    return df.toPandas()


def _by_series(frame):
    return frame.fillna({"dimension": "\u0000"}).groupby(SERIES_KEYS, sort=False)


def _brute_metrics(test):
    scored = test.dropna(subset=["y", "yhat"])
    if scored.empty:
        return None, None, None, False
    e = scored["y"] - scored["yhat"]
    infinite = bool(((scored["y"] == 0) & (e != 0)).any())
    nonzero = scored[scored["y"] != 0]
    mape = None
    if not infinite and not nonzero.empty:
        mape = 100.0 * float(np.mean(np.abs((nonzero["y"] - nonzero["yhat"]) / nonzero["y"])))
    return float(np.mean(np.abs(e))), math.sqrt(float(np.mean(e * e))), mape, infinite


def test_rows_are_unique_ordered_and_clipped(rows):
    assert not rows.empty
    assert set(rows["split"].dropna()) <= {"train", "test", "future"}
    for (preset, *_), s in _by_series(rows):
        unsplit = s[s["split"].isna()]
        # Only gap months of presets that split their values alone stay unsplit.
        assert unsplit.empty or (PRESETS[preset].gate_non_null and unsplit["y"].isna().all())
        assert s["ds"].is_unique and s["ds"].is_monotonic_increasing
        values = s["y"].dropna()
        pred = s["yhat"].dropna()
        assert ((pred >= values.min() - 1e-9) & (pred <= values.max() + 1e-9)).all()
        band = s.dropna(subset=["yhat_lower", "yhat_upper"])
        assert (band["yhat_lower"] <= band["yhat_upper"] + 1e-9).all()
        kinds = list(s["split"].dropna())
        assert kinds == sorted(kinds, key=["train", "test", "future"].index)


def test_actuals_are_the_monthly_series(spark, odd, rows):
    series = forecasts.monthly_series_visit_revenue(spark, odd).toPandas()
    want = {(r.hotel_code, r.ds): r.revenue for r in series.itertuples()}
    got = rows[rows["preset"] == "forecast_visit_revenue_revenue"]
    assert not got.empty
    for r in got.itertuples():
        expected = want[(r.hotel_code, r.ds)]
        if expected is None or (isinstance(expected, float) and math.isnan(expected)):
            assert r.y is None or math.isnan(r.y)
        else:
            assert r.y == pytest.approx(float(expected))


def test_only_the_look_ahead_preset_has_a_future_month(rows):
    for (preset, *_), s in _by_series(rows):
        futures = (s["split"] == "future").sum()
        assert futures == PRESETS[preset].horizon
        if futures:
            assert s["y"].iloc[-1] is None or math.isnan(s["y"].iloc[-1])


def test_accuracy_equals_brute_force(spark, odd, rows):
    acc = forecasts.forecast_accuracy(spark, odd, NAMES).toPandas()
    want = {}
    for key, s in _by_series(rows):
        test = s[s["split"] == "test"]
        if test["y"].notna().any():
            want[key] = (len(test), *_brute_metrics(test))
    got = {}
    for r in acc.fillna({"dimension": "\u0000"}).itertuples():
        got[(r.preset, r.hotel_code, r.dimension)] = (
            r.n_test, r.mae, r.rmse, None if pd.isna(r.mape) else r.mape, r.mape_infinite)
    assert set(got) == set(want) and got
    for key, (n, mae, rmse, mape, infinite) in want.items():
        g = got[key]
        assert g[0] == n and g[4] == infinite, key
        for have, expect in zip(g[1:4], (mae, rmse, mape)):
            if expect is None:
                assert have is None or math.isnan(have), key
            else:
                assert have == pytest.approx(expect), key


def test_chart_markers_equal_brute_force(spark, odd, rows):
    chart = forecasts.forecast_chart_data(spark, odd, NAMES).toPandas()
    assert len(chart) == len(rows)
    for key, s in _by_series(chart):
        for split, marker in (("test", "is_split_start"), ("future", "is_forecast_start")):
            days = s.loc[s["split"] == split, "ds"]
            flagged = s.loc[s[marker], "ds"]
            assert list(flagged) == ([days.min()] if len(days) else []), (key, marker)


def test_model_versus_baseline(spark, odd):
    both = forecasts.forecast_vs_baseline(spark, odd, NAMES).toPandas()
    holdout = forecasts.forecast_holdout_accuracy(spark, odd, NAMES).toPandas()
    assert len(both) == len(holdout) and len(both) > 0
    merged = both.merge(holdout, on=SERIES_KEYS, how="left")
    assert (merged["n_test_x"] == merged["n_test_y"]).all()
    assert np.allclose(merged["model_mae"], merged["mae"], equal_nan=True)
    website = both[both["preset"] == "forecast_visit_revenue_revenue"]
    alone = forecasts.baseline_holdout_accuracy(spark, odd).toPandas()
    joined = website.merge(alone, on="hotel_code")
    assert len(joined) == len(alone)
    assert np.allclose(joined["baseline_mae"], joined["mae"], equal_nan=True)
    for r in both.itertuples():
        if pd.isna(r.model_mae) or pd.isna(r.baseline_mae):
            assert r.winner is None
        else:
            want = ("model" if r.model_mae < r.baseline_mae
                    else "baseline" if r.model_mae > r.baseline_mae else "tie")
            assert r.winner == want
