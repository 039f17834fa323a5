"""Rolling backtest and future band. All series are made up for the tests."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from innsight.functions.months import add_months
from innsight.operators import model
from innsight.operators.future_band import half_width
from innsight.plans import forecasts

from .builders import LOADED, hotel, tables

AS_OF = date(2025, 1, 15)
VISITS = "forecast_visit_revenue_visits"


def _visits(values, hotel_id=1):
    """One row per value, the last one in December 2024; None gives a row without visits."""
    months = [add_months(AS_OF, i - len(values)) for i in range(len(values))]
    return [(hotel_id, m, v, 0, 0, Decimal(0), LOADED) for m, v in zip(months, values)]


def _backtest(spark, values, **kw):
    t = tables(spark, hotel=[hotel(1, "AAAAAAA")], visit_revenue=_visits(values))
    return {r.ds: r for r in forecasts.forecast_rolling_backtest(spark, t, [VISITS], as_of=AS_OF, **kw).collect()}


def test_months_are_predicted_from_earlier_ones_only(spark):
    rng = np.random.default_rng(1)
    values = [int(v) for v in 500 + 5 * np.arange(30) + rng.normal(0, 20, 30)]
    values[25] = None
    before = _backtest(spark, values)
    assert sorted(before) == [add_months(AS_OF, -i) for i in (6, 4, 3, 2, 1)]
    days = np.array([(add_months(AS_OF, i - 30) - date(1970, 1, 1)).days for i in range(30)], float)
    for back in (6, 4, 1):
        k, row = 30 - back, before[add_months(AS_OF, -back)]
        y = np.array([np.nan if v is None else v for v in values[:k + 1]], float)
        (yhat,), (lo,), (hi,) = model.fit_predict([days[:k + 1]], [y], [np.arange(k + 1) < k])
        assert (row.y, row.y_last_year) == (values[k], values[k - 12])
        assert row.n_train == k - (back < 5)
        assert row.yhat == pytest.approx(np.clip(yhat[-1], np.nanmin(y[:k]), np.nanmax(y[:k])))
        assert (row.yhat_lower, row.yhat_upper) == pytest.approx((lo[-1], hi[-1]))
        assert row.outside == (not row.yhat_lower <= row.y <= row.yhat_upper)
    changed = _backtest(spark, values[:27] + [9 * v for v in values[27:]])
    for ds in [d for d in before if d <= add_months(AS_OF, -3)]:
        assert [before[ds][c] for c in ("yhat", "yhat_lower", "yhat_upper")] == [
            changed[ds][c] for c in ("yhat", "yhat_lower", "yhat_upper")]


def test_short_series_have_fewer_months_or_none(spark):
    assert sorted(_backtest(spark, [10, 20, 30, 20, 10, 30, 25, 15])) == [add_months(AS_OF, -2), add_months(AS_OF, -1)]
    assert _backtest(spark, [10, 20, 30, 20, 10, 30]) == {} and _backtest(spark, []) == {}


@pytest.mark.parametrize("noise, changes, size", [
    (1.0, 0.7, 0.0), (1.0, 0.7, 0.5), (1.0, 3.0, 2.0), (0.05, 0.7, 1.0), (0.01, 5.0, 1.0), (1.0, 0.05, 30.0)])
def test_half_width_matches_simulation(noise, changes, size):
    rng, n = np.random.default_rng(7), 2_000_000
    count = rng.poisson(changes, n)
    moves = rng.random(count.sum()) * rng.laplace(0, 1, count.sum()) * size
    total = rng.normal(0, noise, n) + np.bincount(np.repeat(np.arange(n), count), moves, minlength=n)
    assert half_width(noise, changes, size) == pytest.approx(np.quantile(np.abs(total), 0.8), rel=0.02)


def test_future_band_surrounds_the_fit(spark, sf001):
    rows = forecasts.forecast_future_band(spark, sf001).collect()
    usual = {(r.hotel_code, r.channel_type): r for r in forecasts.forecast_channel_mix_revenue(spark, sf001).where(
        "split = 'future'").collect()}
    assert len(rows) == len(usual) > 0
    for r in rows:
        same = usual[r.hotel_code, r.channel_type]
        assert (r.ds, r.yhat) == (same.ds, same.yhat) and r.months_ahead >= 1
        assert r.yhat_upper - r.fit == pytest.approx(r.fit - r.yhat_lower)
        assert r.yhat_upper - r.yhat_lower >= (same.yhat_upper - same.yhat_lower) * 0.999
