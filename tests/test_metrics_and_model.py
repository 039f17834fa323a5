"""Error metrics and the trend-plus-seasonality model."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from innsight.operators import model


def _monthly_days(n, start=date(2022, 1, 1)):
    out, y, m = [], start.year, start.month
    for _ in range(n):
        out.append((date(y, m, 1) - date(1970, 1, 1)).days)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return np.array(out, dtype=float)


def test_recovers_linear_plus_yearly_cycle():
    days = _monthly_days(36)
    i = np.arange(36)
    y = 1000 + 25 * i + 300 * np.sin(2 * np.pi * i / 12) + 80 * np.cos(4 * np.pi * i / 12)
    yhat, lo, hi = model.fit_predict([days], [y], [np.ones(36, bool)])
    assert np.max(np.abs(yhat[0] - y)) < 0.005 * np.max(np.abs(y))
    assert np.all(lo[0] <= yhat[0]) and np.all(yhat[0] <= hi[0])


def test_scale_equivariance_and_short_series():
    rng = np.random.default_rng(3)
    days = _monthly_days(20)
    y = 50 + rng.normal(0, 5, 20)
    base, _, _ = model.fit_predict([days], [y], [np.ones(20, bool)])
    scaled, _, _ = model.fit_predict([days], [y * 1000], [np.ones(20, bool)])
    assert np.allclose(scaled[0], base[0] * 1000, rtol=1e-6)
    six, _, _ = model.fit_predict([days[:6]], [y[:6]], [np.ones(6, bool)])
    assert np.all(np.isfinite(six[0]))


def test_constant_zero_and_too_short_series():
    days = _monthly_days(8)
    out, _, _ = model.fit_predict([days, days, days[:3]],
                                  [np.full(8, 7.0), np.zeros(8), np.array([1.0, np.nan, np.nan])],
                                  [np.ones(8, bool), np.ones(8, bool), np.ones(3, bool)])
    assert np.allclose(out[0], 7.0, atol=1e-6)
    assert np.allclose(out[1], 0.0)
    assert np.all(np.isnan(out[2]))


def test_holdout_does_not_leak():
    rng = np.random.default_rng(5)
    days = _monthly_days(24)
    y = 100 + rng.normal(0, 10, 24)
    fit = np.arange(24) < 18
    a, _, _ = model.fit_predict([days], [y], [fit])
    y2 = y.copy()
    y2[18:] *= 3
    b, _, _ = model.fit_predict([days], [y2], [fit])
    assert np.array_equal(a[0], b[0])


def test_systems_of_many_series_are_solved_at_once():
    rng = np.random.default_rng(8)
    n, count = 9, 40
    t = np.sort(rng.random((n, count)), axis=0)
    hinge = np.maximum(t[:, None] - t[None, :5], 0.0)
    size, s2, y = rng.random((5, count)), rng.uniform(1e-3, 1, count), rng.normal(size=(n, count))
    other = rng.normal(size=(n, 3, count))
    fixed = np.einsum("apb,cpb->acb", other, other)
    dual, trace = model._solve(fixed, t - t[:, None], np.einsum("njb,jb->nb", hinge, size),
                               np.einsum("njb,jb->nb", hinge ** 2, size), s2, y, np.empty((n, 2 * n, count)))
    for b in range(count):
        system = fixed[..., b] + (hinge[..., b] * size[:, b]) @ hinge[..., b].T + s2[b] * np.eye(n)
        assert np.allclose(dual[:, b], np.linalg.solve(system, y[:, b]))
        assert np.isclose(trace[b], np.trace(np.linalg.inv(system)))


def test_changepoints_follow_the_default_rule():
    t = np.linspace(0, 1, 36)
    cps = model.changepoints(t)
    assert len(cps) == 25 and cps[0] > 0 and cps[-1] <= t[27]
    assert len(model.changepoints(t[:6])) == 3
    assert list(model.changepoints(t[:2])) == [0.0]


def test_days_are_calendar_days():
    days = _monthly_days(2)
    assert days[1] - days[0] == (date(2022, 2, 1) - date(2022, 1, 1)).days
    assert date(1970, 1, 1) + timedelta(days=int(days[0])) == date(2022, 1, 1)


def test_spark_accuracy_laws(spark, sf001):
    from innsight.plans import forecasts
    acc = forecasts.forecast_accuracy(spark, sf001,
                                      ["forecast_visit_revenue_revenue",
                                       "forecast_channel_mix_revenue"])
    bad = acc.where((F.col("rmse") < F.col("mae") - 1e-9) | (F.col("mae") < 0)).count()
    assert acc.count() > 0 and bad == 0


def _monthly(n=36):
    days = np.arange(np.datetime64("2022-01"), np.datetime64("2022-01") + n).astype("datetime64[D]").astype(float)
    return days, np.arange(n)


@pytest.mark.parametrize("shape", ["random", "alternating", "bend"])
def test_model_recovers_any_cycle_and_a_bend(shape):
    days, i = _monthly()
    y = {"random": 100.0 + i + 40 * np.random.default_rng(3).normal(size=12)[i % 12],
         "alternating": 100.0 + i + 30 * (-1.0) ** i,
         "bend": 50.0 + 2 * i + 6 * np.maximum(i - 14, 0)}[shape]
    (yhat,), _, _ = model.fit_predict([days], [y], [np.ones(36, bool)])
    assert np.abs(yhat - y).max() <= 0.02 * np.ptp(y)


def _two_bends(count):
    """Exact trends with two clear bends, every second one with a cycle; not all changes can be large."""
    rng, i = np.random.default_rng(8), np.arange(36)
    for k in range(count):
        first, second = rng.integers(5, 12), rng.integers(16, 25)
        turns = rng.choice([-1, 1], 2) * rng.uniform(3, 8, 2)
        trend = 100 + rng.normal() * 2 * i + turns[0] * np.maximum(i - first, 0) + turns[1] * np.maximum(i - second, 0)
        yield trend + (k % 2) * 20 * rng.normal(size=12)[i % 12]


def test_two_bends_are_recovered_with_and_without_a_cycle():
    days, _ = _monthly()
    series = list(_two_bends(100))
    yhat, _, _ = model.fit_predict([days] * 100, series, [np.ones(36, bool)] * 100)
    missed = np.array([np.abs(f - y).max() / np.ptp(y) for f, y in zip(yhat, series)])
    assert (missed <= 0.02).mean() >= 0.9 and missed.max() <= 0.06


def test_other_starts_lead_to_no_better_fit(monkeypatch):
    days, i = _monthly()
    noise = np.random.default_rng(4).normal(0, 12, (40, 36))
    series = [*_two_bends(40), *(100 + i + noise)]
    found = []
    real = model.best_mode

    def both(x, y, w, cp_on):
        for starts in (model.SIGMA_STARTS, (0.3, 0.1, 0.03, 0.01, 0.003, 0.001)):
            found.append(model.log_density(x, y, w, cp_on, *real(x, y, w, cp_on, starts)))
        return real(x, y, w, cp_on)

    monkeypatch.setattr(model, "best_mode", both)
    model.fit_series([days] * 80, series, [np.ones(36, bool)] * 80)
    assert np.mean(found[1] > found[0] + 0.5) <= 0.05


def test_band_holds_its_share_of_fresh_values():
    rng, (days, i) = np.random.default_rng(9), _monthly()
    signal = [100 + k % 7 * i / 3 + 15 * rng.normal(size=12)[i % 12] for k in range(300)]
    _, lo, hi = model.fit_predict([days] * 300, [s + rng.normal(0, 8, 36) for s in signal], [np.ones(36, bool)] * 300)
    fresh = [s + rng.normal(0, 8, 36) for s in signal]
    assert 0.65 <= np.mean([(a <= y) & (y <= b) for a, b, y in zip(lo, hi, fresh)]) <= 0.9


def test_fit_is_the_ridge_solution_where_months_lack_values():
    """With fewer values than parameters, months without a value depend on the prior alone."""
    days = _monthly(36)[0][[0, 3, 6, 14, 15, 19, 21, 25, 28, 34]]
    y = np.array([0, 0, 0, 0, 2, 4, 3, 2, np.nan, 2])
    found = []

    def kept(x, y, w, cp_on, real=model.best_mode):
        found.append((x[0], y[0], w[0] > 0, *(v[0] for v in real(x, y, w, cp_on))))
        return real(x, y, w, cp_on)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(model, "best_mode", kept)
        model.fit_series([days], [y], [np.ones(10, bool)])
    (x, scaled, used, theta, sigma2), = found
    free = model._PRECISION > 0
    rest = scaled[used] - x[used][:, ~free] @ theta[~free]
    rows = np.concatenate([x[used][:, free] / np.sqrt(sigma2), np.diag(np.sqrt(model._PRECISION[free]))])
    want = np.linalg.lstsq(rows, np.concatenate([rest / np.sqrt(sigma2), np.zeros(free.sum())]))[0]
    assert np.abs(x[:, free] @ (want - theta[free])).max() < 1e-6
