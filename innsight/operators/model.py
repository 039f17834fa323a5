"""Trend plus yearly seasonality, fitted at the posterior mode, many series at once.

The model is the additive one of Taylor and Letham, "Forecasting at Scale"
(The American Statistician 72(1), 2018), with its default priors:

* ``y`` is divided by ``max |y|`` of the fitted points (1 when that is 0), and
  dates are mapped to ``t`` in [0, 1] over the fitted span;
* trend ``k t + m + sum_j delta_j max(t - s_j, 0)``, with
  ``min(25, floor(0.8 n) - 1)`` changepoints ``s_j`` on evenly spaced fitted
  points within the first 80% of them (one changepoint at 0 when none fit);
* yearly seasonality: six Fourier harmonics of the calendar month. One value per
  month has a cycle of twelve numbers, which six harmonics describe in full;
  higher ones would repeat lower ones;
* priors ``k, m ~ N(0, 5)``, ``beta ~ N(0, 10)``, ``delta ~ Laplace(0, 0.05)``,
  ``sigma ~ half-N(0, 0.5)``.

The mode is found by majorize-minimize: for fixed ``sigma`` and the current
``|delta|`` the Laplace terms are bounded by quadratics, giving one ridge
system per series; ``sigma`` then has the closed form
``sigma^2 = (sqrt(m^2 + 16 RSS) - m) / 8``. With ``m = n`` this is the joint
posterior mode, which short monthly series can push to ``sigma -> 0`` by
interpolating; ``m`` is therefore the residual degrees of freedom, ``n`` minus
the fit's effective number of parameters (a restricted estimate), and
``sigma`` has a floor of 0.1% of the scale. Series that have not settled after
MAX_ITER rounds are logged.

Where a search ends depends on the ``sigma`` it starts from: from a large one,
slope changes shrink to zero at once and stay there; from a small one, they are found
first and dropped where noise explains them as well. Both are tried, and the one with
the higher joint posterior density is kept.

Predictions cover every given date, fitted or not. The band is
``yhat +/- 1.2816 sigma`` (80%), around the unclipped fit.

Everything is vectorised over a batch of series padded to a common length,
so a Spark task fits thousands of series with a few hundred rounds of array
operations.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

log = logging.getLogger(__name__)

HARMONICS = 6
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
TREND_SD = 5.0
SEASON_SD = 10.0
CHANGEPOINT_SCALE = 0.05
SIGMA_SD = 0.5
BAND_Z = 1.2815515655446004  # central 80% of a normal
SIGMA_FLOOR = 1e-3
SIGMA_STARTS = (0.1, 0.001)
MAX_ITER = 300
TOL = 1e-6
_DELTA_EPS = 1e-7
#: Rounds of the search, and by how many fitted points series may differ that are solved together.
STAGES = ((40, 1), (MAX_ITER - 40, 6))
#: Matrix cells of the series that are solved together.
GROUP_CELLS = 65536
_CHANGES = slice(2, 2 + N_CHANGEPOINTS)
_PRECISION = np.concatenate([np.full(2, 1.0 / TREND_SD ** 2), np.zeros(N_CHANGEPOINTS),
                             np.full(2 * HARMONICS - 1, 1.0 / SEASON_SD ** 2)])


@dataclass
class Fit:
    """A fitted series: predictions, noise, and how often and how much its slope may change.

    ``change_rate`` counts possible slope changes per month of history,
    ``change_size`` is their mean absolute size in y per month.
    """

    yhat: np.ndarray
    noise_sd: float = np.nan
    change_rate: float = np.nan
    change_size: float = np.nan


def changepoints(t_fit: np.ndarray) -> np.ndarray:
    """Changepoint locations on the sorted fitted times ``t_fit``."""
    hist = int(np.floor(len(t_fit) * CHANGEPOINT_RANGE))
    count = min(N_CHANGEPOINTS, hist - 1)
    if count > 0:
        idx = np.linspace(0, hist - 1, count + 1).round().astype(int)[1:]
        return t_fit[idx]
    return np.zeros(1)


def season(days: np.ndarray) -> np.ndarray:
    """Fourier features of the calendar month; the last sine is zero in every month and left out."""
    angle = 2.0 * np.pi * (_months(days) % 12)[..., None] * np.arange(1, HARMONICS + 1) / 12
    return np.concatenate([np.sin(angle[..., :-1]), np.cos(angle)], axis=-1)


def _months(days: np.ndarray) -> np.ndarray:
    return days.astype("datetime64[D]").astype("datetime64[M]").astype(int)


def _design(days: np.ndarray, t: np.ndarray, cps: np.ndarray, cp_on: np.ndarray) -> np.ndarray:
    hinge = np.maximum(t[:, :, None] - cps[:, None, :], 0.0) * cp_on[:, None, :]
    ones = np.ones_like(t)[..., None]
    return np.concatenate([t[..., None], ones, hinge, season(days)], axis=-1)


def fit_predict(days: Sequence[np.ndarray], ys: Sequence[np.ndarray], fit: Sequence[np.ndarray]
                ) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
    """:func:`fit_series` as lists of ``yhat``, ``lower`` and ``upper``, the 80% band of the noise."""
    fits = fit_series(days, ys, fit)
    return ([f.yhat for f in fits], [f.yhat - BAND_Z * f.noise_sd for f in fits],
            [f.yhat + BAND_Z * f.noise_sd for f in fits])


def fit_series(days: Sequence[np.ndarray], ys: Sequence[np.ndarray], fit: Sequence[np.ndarray]) -> list[Fit]:
    """Fit each series on its ``fit`` points with finite ``y`` and predict all its dates.

    ``days`` are days since 1970-01-01 in ascending order. All values are NaN
    for series with under 2 fitted points.
    """
    b_count = len(days)
    if b_count == 0:
        return []
    lengths = np.array([len(d) for d in days])
    width = int(lengths.max())
    day = np.zeros((b_count, width))
    y = np.zeros((b_count, width))
    w = np.zeros((b_count, width))
    for b in range(b_count):
        n = lengths[b]
        day[b, :n] = days[b]
        yb = np.asarray(ys[b], dtype=float)
        use = np.asarray(fit[b], dtype=bool) & np.isfinite(yb)
        y[b, :n] = np.where(use, yb, 0.0)
        w[b, :n] = use
        if n < width:
            day[b, n:] = day[b, n - 1] if n else 0.0
    n_fit = w.sum(axis=1)
    fitted = n_fit >= 2

    big = np.where(w > 0, day, np.inf).min(axis=1)
    small = np.where(w > 0, day, -np.inf).max(axis=1)
    start = np.where(fitted, big, 0.0)
    span = np.where(fitted & (small > big), small - big, 1.0)
    t = (day - start[:, None]) / span[:, None]
    y_scale = np.abs(y * w).max(axis=1)
    y_scale = np.where(y_scale > 0, y_scale, 1.0)
    ys_scaled = y / y_scale[:, None]

    cps = np.zeros((b_count, N_CHANGEPOINTS))
    cp_on = np.zeros((b_count, N_CHANGEPOINTS))
    for n in np.unique(n_fit[fitted]).astype(int):
        some = np.nonzero(n_fit == n)[0]
        s = changepoints(t[some][w[some] > 0].reshape(-1, n).T)
        cps[some, :len(s)] = s.T
        cp_on[some, :len(s)] = 1.0

    x = _design(day, t, cps, cp_on)
    out = [Fit(np.full(n, np.nan)) for n in lengths]
    known = np.nonzero(fitted)[0]
    if not known.size:
        return out
    data = x[known], ys_scaled[known], w[known], cp_on[known]
    theta, sigma2 = best_mode(*data)
    pred = np.einsum("bnp,bp->bn", data[0], theta) * y_scale[known, None]
    months = np.maximum(_months(small[known]) - _months(big[known]), 1)
    changes = np.maximum(cp_on[known].sum(axis=1), 1)
    size = np.abs(theta[:, _CHANGES] * cp_on[known]).sum(axis=1) / changes * y_scale[known] / months
    for i, b in enumerate(known):
        out[b] = Fit(pred[i, :lengths[b]], float(np.sqrt(sigma2[i]) * y_scale[b]),
                     float(changes[i] / months[i]), float(size[i]))
    return out


def best_mode(x: np.ndarray, y: np.ndarray, w: np.ndarray, cp_on: np.ndarray,
              starts: Sequence[float] = SIGMA_STARTS) -> tuple[np.ndarray, np.ndarray]:
    """Parameters and noise variance of each series, from the start that leads to the highest density."""
    modes = _posterior_modes(x, y, w, cp_on, starts)
    theta, sigma2 = modes[0]
    best = log_density(x, y, w, cp_on, theta, sigma2)
    for found in modes[1:]:
        value = log_density(x, y, w, cp_on, *found)
        better = value > best + TOL
        theta[better], sigma2[better], best[better] = found[0][better], found[1][better], value[better]
    return theta, sigma2


def log_density(x: np.ndarray, y: np.ndarray, w: np.ndarray, cp_on: np.ndarray, theta: np.ndarray,
                sigma2: np.ndarray) -> np.ndarray:
    """Logarithm of each series' joint posterior density, but for a constant."""
    rss = (((y - np.einsum("bnp,bp->bn", x, theta)) * w) ** 2).sum(axis=1)
    changes = (np.abs(theta[:, _CHANGES]) * cp_on).sum(axis=1)
    return -(rss / sigma2 + w.sum(axis=1) * np.log(sigma2) + (_PRECISION * theta ** 2).sum(axis=1)
             + sigma2 / SIGMA_SD ** 2) / 2 - changes / CHANGEPOINT_SCALE


def _posterior_modes(x: np.ndarray, y: np.ndarray, w: np.ndarray, cp_on: np.ndarray,
                     starts: Sequence[float]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Parameters and noise variance where the search of each series ends, for each of ``starts``.

    Series of similar length are solved together, in groups that fit the processor's
    cache. The few that take many rounds are then brought together in wider groups.
    """
    count, width, p = x.shape
    theta = np.zeros((len(starts) * count, p))
    theta[:, _CHANGES] = 1.0
    sigma2 = np.repeat(np.square(starts), count)
    n = np.tile(w.sum(axis=1).astype(int), len(starts))
    fitted_last = np.argsort(w > 0, axis=1, kind="stable")
    todo = np.arange(len(n))
    for rounds, step in STAGES:
        widths = np.minimum(-(-n[todo] // step) * step, width)
        left = [todo[:0]]
        for m in np.unique(widths):
            group = todo[widths == m]
            for some in np.array_split(group, -(-len(group) * m * m // GROUP_CELLS)):
                at = some % count
                points = fitted_last[at, width - m:]
                used = np.take_along_axis(w[at], points, axis=1)
                theta[some], sigma2[some], going = _search(
                    x[at[:, None], points] * used[..., None], np.take_along_axis(y[at], points, axis=1) * used,
                    m - n[some], cp_on[at].any(axis=0), theta[some], sigma2[some], rounds)
                left.append(some[going])
        todo = np.concatenate(left)
    if todo.size:
        log.warning("%d of %d searches have not settled after %d rounds", todo.size, len(n), MAX_ITER)
    return [(theta[i:i + count], sigma2[i:i + count]) for i in range(0, len(n), count)]


def _search(x: np.ndarray, y: np.ndarray, padding: np.ndarray, cp_on: np.ndarray, theta: np.ndarray,
            sigma2: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``theta`` and ``sigma2`` after up to ``rounds`` more rounds, and which series have not settled.

    The points of a series are in order of time, after ``padding`` points of zeros.
    The ridge system is solved in its dual form, with one unknown per point instead
    of one per parameter: with the prior variances ``V``, ``theta = V X' a`` where
    ``(X V X' + sigma^2 I) a = y``. The residuals are ``sigma^2 a``, their degrees of
    freedom ``sigma^2`` times the trace of the inverse. Short series then cost little,
    and the system stays well conditioned where there are fewer points than parameters.

    Series are the last axis of every array, so that each step runs over all of them.
    """
    columns = np.concatenate([[True, True], cp_on, np.ones(2 * HARMONICS - 1, bool)]).nonzero()[0]
    changes = slice(2, 2 + int(cp_on.sum()))
    steady = _PRECISION > 0
    scaled = x[..., steady] / np.sqrt(_PRECISION[steady])
    fixed = np.ascontiguousarray((scaled @ scaled.transpose(0, 2, 1)).transpose(1, 2, 0))
    x = np.ascontiguousarray(x[..., columns].transpose(1, 2, 0))
    y = np.ascontiguousarray(y.T)
    variance = np.zeros((len(columns), len(theta)))
    variance[:2] = TREND_SD ** 2
    variance[changes.stop:] = SEASON_SD ** 2
    sigma_prec = 1.0 / SIGMA_SD ** 2
    theta, sigma2 = theta.copy(), sigma2.copy()
    going = np.ones(len(theta), bool)
    # What follows shrinks now and then to the series that have not settled.
    todo, old, s2 = np.arange(len(theta)), theta[:, columns].T, sigma2
    squares = x[:, changes] ** 2
    later = x[:, 0] - x[:, None, 0]
    room = np.empty((len(fixed), 2 * len(fixed), len(theta)))  # used again in every round
    for _ in range(rounds):
        variance[changes] = CHANGEPOINT_SCALE * np.maximum(np.abs(old[changes]), _DELTA_EPS)
        dual, trace = _solve(fixed, later, np.einsum("ncb,cb->nb", x[:, changes], variance[changes]),
                             np.einsum("ncb,cb->nb", squares, variance[changes]), s2, y, room)
        new = variance * np.einsum("npb,nb->pb", x, dual)
        rss = s2 ** 2 * (dual ** 2).sum(axis=0)
        # Residual degrees of freedom: points minus the fit's effective parameters.
        nt = np.maximum(s2 * trace - padding, 1.0)
        # Stationary point of RSS/(2 s2) + (nt/2) log s2 + s2 * sigma_prec / 2.
        found = np.maximum((np.sqrt(nt ** 2 + 4.0 * sigma_prec * rss) - nt) / (2.0 * sigma_prec), SIGMA_FLOOR ** 2)
        settled = (np.abs(new - old).max(axis=0) + np.abs(found - s2) <= TOL) & going[todo]
        old, s2 = new, found
        if settled.any():
            theta[todo[settled][:, None], columns], sigma2[todo[settled]] = new[:, settled].T, found[settled]
            going[todo[settled]] = False
            live = going[todo]
            if not live.any():
                return theta, sigma2, going
            if live.mean() < 0.8:
                todo, padding, s2 = todo[live], padding[live], s2[live]
                fixed, later, x, squares, y, variance, old = (
                    v[..., live] for v in (fixed, later, x, squares, y, variance, old))
                room = np.empty((*room.shape[:2], len(todo)))
    live = going[todo]
    theta[todo[live][:, None], columns], sigma2[todo[live]] = old[:, live].T, s2[live]
    return theta, sigma2, going


def _solve(fixed: np.ndarray, later: np.ndarray, slope: np.ndarray, square: np.ndarray, s2: np.ndarray,
           y: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solution ``a`` of ``(K + s2 I) a = y`` and the trace of the inverse, for all series at once.

    ``K`` is ``fixed`` plus the covariance of the slope changes. Of two points that is
    ``square + slope * later``, both taken at the earlier one and ``later`` being the time
    between them, as a change adds to every later point in proportion to the time since. The matrix is
    factored as ``L D L'``, row by row along with the inverse of ``L``.
    """
    n = len(fixed)
    # In ``rows`` the matrix, right of its diagonal only, and beside it the identity.
    rows[:, n:] = 0.0
    pivot = np.empty_like(slope)
    for i in range(n):
        cov = np.multiply(later[i, i:], slope[i], out=rows[i, i:n])
        cov += fixed[i, i:]
        cov += square[i]
        cov[0] += s2
        rows[i, n + i] = 1.0
        if i:
            row = rows[i, i:n + i + 1]
            row -= np.einsum("kb,kjb->jb", rows[:i, i] / pivot[:i], rows[:i, i:n + i + 1])
        pivot[i] = cov[0]
    inverse = rows[:, n:]
    dual = np.einsum("ijb,ib->jb", inverse, np.einsum("ijb,jb->ib", inverse, y) / pivot)
    return dual, (np.einsum("ijb,ijb->ib", inverse, inverse) / pivot).sum(axis=0)
