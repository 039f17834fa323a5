"""Feed reconciliation, change drivers, paid-media effect and outlook against results worked out row by row."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from innsight.functions.months import add_months
from innsight.plans import forecasts, insights

from .builders import LOADED, hotel, tables
from .plain import month, months_from, read, total


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def _codes(root):
    return {h.id: h.code for h in read(root, "hotel") if h.is_active and h.code is not None}


def _close(found, want):
    assert found.keys() == want.keys()
    for key, values in want.items():
        assert [v is None for v in found[key]] == [v is None for v in values], key
        assert [v or 0 for v in found[key]] == pytest.approx([float(v or 0) for v in values], rel=1e-9, abs=1e-4), key


def test_feeds_side_by_side(spark, root):
    codes = _codes(root)
    website = {r.id for r in read(root, "channel_type") if r.name == "Website Direct"}
    columns = {"visits": ("traffic", "visits", "visits", None), "bookings": ("booking", "booking", "booking", None),
               "room_nights": ("room_nights", None, "room_nights", "room_nights"), "revenue": ("revenue",) * 4}
    rows = defaultdict(lambda: ([], [], [], []))
    for at, table in enumerate(("visit_revenue", "source_traffic", "top_ref_domain", "channel_mix")):
        for r in read(root, table):
            if r.hotel_id in codes and date(2022, 1, 1) <= r.date < date(2025, 1, 1) and (at < 3 or r.channel_type_id in website):
                rows[codes[r.hotel_id], month(r.date)][at].append(r)
    want = {}
    for (code, ds), feeds in rows.items():
        for measure, names in columns.items():
            sums = [total(getattr(r, name) for r in feed) if name else None for name, feed in zip(names, feeds)]
            sums = [None if v is None else float(v) for v in sums]
            want[code, ds, measure] = (*sums, *[v / sums[0] if sums[0] and v is not None else None for v in sums[1:]])
    found = insights.feed_reconciliation(spark, root, website_channels=["Website Direct"]).collect()
    assert len(found) == len(want)
    _close({tuple(r)[:3]: tuple(r)[3:] for r in found}, want)


def test_drivers_explain_the_change(spark, root):
    codes, names = _codes(root), {r.id: r.name for r in read(root, "traffic_source") if r.name is not None}
    sums = defaultdict(lambda: {2023: [0, 0, 0], 2024: [0, 0, 0]})
    for r in read(root, "source_traffic"):
        if r.hotel_id in codes and r.source_id in names and r.date.year in (2023, 2024):
            year = sums[codes[r.hotel_id], names[r.source_id]][r.date.year]
            for i, v in enumerate((r.visits, r.booking, r.revenue)):
                year[i] += v or 0
    want = {}
    for key, years in sums.items():
        (v0, b0, r0), (v1, b1, r1) = [[float(x) for x in years[y]] for y in (2023, 2024)]
        parts = (None, None, None, r1 - r0)
        if min(v0, b0, v1, b1) > 0:
            parts = (r0 * (v1 / v0 - 1), r0 * (b1 / b0 - v1 / v0), r1 - r0 * b1 / b0, 0.0)
        want[key] = (v1, v0, b1, b0, r1, r0, r1 - r0, *parts)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in insights.revenue_change_drivers(spark, root).collect()}
    _close(found, want)
    for *_, change, visits, conversion, value, unexplained in found.values():
        assert sum(p or 0 for p in (visits, conversion, value, unexplained)) == pytest.approx(change, abs=1e-4)


def _least_squares(codes, months, x, y):
    """Slopes and errors by a regression with one column per hotel code and month."""
    dummies = [[v == u for u in sorted(set(of))] for of in (codes, months) for v in of]
    levels = np.hstack([np.array(dummies[:len(y)], float), np.array(dummies[len(y):], float)])
    rest = lambda v: v - levels @ np.linalg.lstsq(levels, v, rcond=None)[0]
    x, y = rest(x), rest(y)
    slopes = np.linalg.lstsq(x, y, rcond=None)[0]
    scores = defaultdict(lambda: np.zeros(x.shape[1]))
    for code, row, e in zip(codes, x, y - x @ slopes):
        scores[code] += row * e
    inverse = np.linalg.pinv(x.T @ x)
    return slopes, np.sqrt(np.diag(inverse @ sum(np.outer(s, s) for s in scores.values()) @ inverse))


def test_effect_of_spend_equals_a_regression_with_all_levels(spark, sf001):
    revenue = {(r.hotel_code, r.ds): r.revenue for r in forecasts.monthly_series_visit_revenue(spark, sf001).collect()
               if r.revenue is not None}
    spend = {(r.hotel_code, r.ds, r.channel): r.spend or 0 for r in insights.paid_media_return(spark, sf001).collect()}
    keys = sorted(revenue)
    channels = sorted({c for code, ds, c in spend if (code, ds) in revenue and spend[code, ds, c]})
    x = np.array([[spend.get((*k, c), 0) for c in channels] for k in keys])
    slopes, errors = _least_squares([k[0] for k in keys], [k[1] for k in keys], x, np.array([revenue[k] for k in keys]))
    found = {r.channel: r for r in insights.paid_media_effect(spark, sf001).collect()}
    assert sorted(found) == channels
    for i, c in enumerate(channels):
        assert found[c].n_obs == (x[:, i] != 0).sum() and found[c].spend == pytest.approx(x[:, i].sum())
        assert (found[c].revenue_per_unit, found[c].std_error) == pytest.approx((slopes[i], errors[i]), rel=1e-6)


def _paid(spend, revenue):
    """Tables with monthly spend per hotel and channel, and revenue per hotel, from January 2024 on."""
    days = months_from(date(2024, 1, 1), 12)
    return dict(
        hotel=[hotel(h, f"H{h}") for h in revenue], media_channel=[(1, "OTA"), (2, "METASEARCH"), (3, "DISPLAY ADS")],
        visit_revenue=[(h, day, 1, 1, 1, v, LOADED) for h, values in revenue.items() for day, v in zip(days, values)],
        paid_media=[(h, c, None, day, 1, 1, v, LOADED) for (h, c), values in spend.items() for day, v in zip(days, values)])


def test_effects_that_cannot_be_told_apart_are_null(spark):
    from decimal import Decimal as D
    one, two = [D(v) for v in (5, 0, 3, 8)], [D(v) for v in (1, 7, 7, 2)]
    # Hotel 1 and 2 spend on one channel; two others always move together; one never changes within a hotel.
    alone = {(1, 1): one, (2, 1): two, (1, 3): [D(4)] * 4}
    revenue = {1: [100 + 3 * v for v in one], 2: [50 + 3 * v for v in two]}
    rows = {r.channel: r for r in insights.paid_media_effect(spark, tables(spark, **_paid(alone, revenue))).collect()}
    assert rows["OTA"].revenue_per_unit == pytest.approx(3) and rows["OTA"].std_error == pytest.approx(0, abs=1e-6)
    assert (rows["DISPLAY ADS"].n_obs, rows["DISPLAY ADS"].revenue_per_unit, rows["DISPLAY ADS"].std_error) == (4, None, None)
    together = alone | {(1, 2): [2 * v for v in one], (2, 2): [2 * v for v in two]}
    rows = {r.channel: r for r in insights.paid_media_effect(spark, tables(spark, **_paid(together, revenue))).collect()}
    assert [rows[c].revenue_per_unit for c in ("OTA", "METASEARCH", "DISPLAY ADS")] == [None] * 3
    assert insights.paid_media_effect(spark, tables(spark)).collect() == []


def test_outlook_adds_up_and_agrees_with_the_forecast(spark, root):
    start = date(2025, 1, 1)
    series, ahead = defaultdict(dict), {}
    for r in forecasts.monthly_series_channel_mix(spark, root).collect():
        series[r.hotel_code, r.channel_type][r.ds] = r.revenue
    for r in forecasts.forecast_channel_mix_revenue(spark, root).collect():
        ahead.setdefault((r.hotel_code, r.channel_type), {})[r.ds] = (r.split, r.yhat)
    running = {k for k, y in series.items() if any(y.get(add_months(start, -i)) is not None for i in range(1, 7))}
    rows = {tuple(r)[:4]: tuple(r)[4:] for r in forecasts.revenue_outlook(spark, root).collect()}
    sums = defaultdict(list)
    for key in running:
        for ds in months_from(start, 12):
            yhat, last_year, n_series, n_short = rows["channel", *key, ds]
            assert (n_series, n_short) == ((1, 0) if key in ahead else (0, 1))
            assert (yhat is not None) == (key in ahead)
            assert last_year == (series[key].get(add_months(ds, -12)) if key in ahead else None)
            if key in ahead and ahead[key].get(ds, ("",))[0] == "future":
                assert yhat == pytest.approx(ahead[key][ds][1])
            for up in (("hotel", key[0], None, ds), ("portfolio", None, None, ds)):
                sums[up].append((yhat, last_year, n_series, n_short))
    assert len(rows) == 12 * len(running) + len(sums)
    _close({k: rows[k] for k in sums}, {k: [total(column) for column in zip(*values)] for k, values in sums.items()})
