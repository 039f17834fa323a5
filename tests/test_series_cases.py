"""Gate, split and status on made-up series."""

from datetime import date
from decimal import Decimal

import pytest

from innsight.functions.months import add_months
from innsight.operators import baseline, series
from innsight.plans import forecasts

from .builders import LOADED, hotel, tables

AS_OF = date(2025, 1, 15)


def _series(spark, sizes, nulls=None):
    """Hotel i has a website series of sizes[i] months ending December 2024."""
    nulls = nulls or {}
    hotels, facts = [], []
    for i, n in enumerate(sizes, start=1):
        hotels.append(hotel(i, f"H{i:06d}"))
        for k in range(n):
            month = add_months(date(2024, 12, 1), -(n - 1 - k))
            revenue = None if k in nulls.get(i, ()) else Decimal(100 + k)
            facts.append((i, month, 1, 1, 1, revenue, LOADED))
    return tables(spark, hotel=hotels, visit_revenue=facts)


def test_gate_and_split_sizes(spark):
    t = _series(spark, [5, 6, 7, 36])
    split = forecasts.series_train_test_split(spark, t, as_of=AS_OF)
    counts = {}
    for r in split.collect():
        counts.setdefault(r.hotel_code, {"train": 0, "test": 0})[r.split] += 1
    assert "H000001" not in counts
    assert counts["H000002"] == {"train": 4, "test": 2}
    assert counts["H000003"] == {"train": 5, "test": 2}
    assert counts["H000004"] == {"train": 27, "test": 9}


def test_status_with_null_months(spark):
    # Hotel 1: 6 rows, one NULL; hotel 2: 8 rows, the last two NULL.
    t = _series(spark, [6, 8], nulls={1: (2,), 2: (6, 7)})
    status = forecasts.series_status(
        spark, t, ["forecast_visit_revenue_revenue", "forecast_visit_revenue_visits"],
        as_of=AS_OF)
    got = {(r.preset, r.hotel_code): (r.status, r.n_points, r.n_test) for r in status.collect()}
    assert got[("forecast_visit_revenue_revenue", "H000001")] == ("ok", 6, 2)
    assert got[("forecast_visit_revenue_revenue", "H000002")] == ("no_test_overlap", 8, 2)
    assert got[("forecast_visit_revenue_visits", "H000002")] == ("ok", 8, 2)


def test_requested_code_without_series_is_no_data(spark):
    t = _series(spark, [6])
    status = forecasts.series_status(spark, t, ["forecast_channel_mix_revenue"], as_of=AS_OF,
                                     hotel_codes=["H000001", "NOSUCH1"])
    got = sorted((r.hotel_code, r.dimension, r.status, r.n_points) for r in status.collect())
    assert got == [("H000001", None, "no_data", 0), ("NOSUCH1", None, "no_data", 0)]


def test_codes_with_series_are_those_with_months(spark):
    inside, outside = date(2024, 5, 3), date(2021, 12, 31)
    hotels = [hotel(1, "AAAAAAA"), hotel(2, "BBBBBBB"), hotel(2, "CCCCCCC"), hotel(3, "DDDDDDD", active=False), hotel(4, None)]
    ids = [1, 2, 2, 3, 4, 9, None]
    t = tables(spark, hotel=hotels, channel_type=[(1, "Voice"), (1, "Phone"), (2, None)], traffic_source=[(1, "Mail"), (None, "None")],
               visit_revenue=[(i, inside, None, 1, 1, None, LOADED) for i in ids[1:]] + [(1, outside, 1, 1, 1, None, LOADED)],
               channel_mix=[(1, 1, inside, 1, None, LOADED), (2, 2, inside, 1, None, LOADED)],
               source_traffic=[(i, key, inside, 1, 1, None, LOADED) for i, key in zip(ids, (None, 1, 1, 1, 1, 1, 1))],
               top_ref_domain=[(1, None, inside, 1, 1, 1, None, LOADED), (2, "", inside, 1, 1, 1, None, LOADED)])
    presets = series.presets_named(forecasts.ALL)
    found = series.codes_with_series(t, presets, AS_OF).collect()
    months = series.preset_frame(t, presets, AS_OF).select("preset", "hotel_code").distinct().collect()
    assert sorted(found) == sorted(months) and {r.hotel_code for r in found} == {"AAAAAAA", "BBBBBBB", "CCCCCCC"}
    status = forecasts.series_status(spark, t, as_of=AS_OF)
    assert status.where("status = 'no_data'").count() == 3 * len(presets) - len(found)


def test_gap_filled_series_gate_on_values(spark):
    hotels = [hotel(1, "AAAAAAA")]
    # Six months with rows, one of them all NULL, and one absent month inside.
    months = [date(2024, m, 1) for m in (4, 5, 7, 8, 9, 10)]
    mix = [(1, 1, m, 1, None if m.month == 8 else Decimal(10 * m.month), LOADED) for m in months]
    t = tables(spark, hotel=hotels, channel_type=[(1, "Voice")], channel_mix=mix)
    filled = forecasts.series_gap_fill_channel_mix(spark, t, as_of=AS_OF)
    got = sorted((r.ds.month, r.y, r.filled) for r in filled.collect())
    assert [g[0] for g in got] == [4, 5, 6, 7, 8, 9, 10]
    assert got[2] == (6, None, True) and got[4] == (8, None, False)
    status = forecasts.series_status(spark, t, ["forecast_channel_mix_revenue",
                                                "forecast_channel_mix_room_nights"], as_of=AS_OF)
    got = {r.preset: (r.status, r.n_points) for r in status.collect()}
    assert got["forecast_channel_mix_revenue"] == ("not_enough_data", 5)
    assert got["forecast_channel_mix_room_nights"] == ("ok", 6)


def test_months_are_packed_once_for_all_presets_of_a_table(spark):
    t, presets = _series(spark, [3, 8], nulls={2: (0, 7)}), series.presets_named(
        ["forecast_visit_revenue_revenue", "forecast_visit_revenue_visits"])
    frame = series.source_frame(t, presets, AS_OF)
    assert frame.count() == 3 + 8
    got = {(r.preset, r.hotel_code): r for r in series.pack(frame, presets, 2).collect()}
    assert len(got) == 4
    revenue, visits = got["forecast_visit_revenue_revenue", "H000002"], got["forecast_visit_revenue_visits", "H000002"]
    assert [p.y for p in revenue.pts] == [None, *range(101, 107), None] and [p.y for p in visits.pts] == [1] * 8
    assert (revenue.n_months, revenue.n_values, revenue.last_value) == (8, 6, date(2024, 11, 1))
    assert (visits.n_months, visits.n_values, visits.last_value) == (8, 8, date(2024, 12, 1))


@pytest.mark.parametrize("names", [["forecast_visit_revenue_visits"],
                                   ["forecast_visit_revenue_visits", "forecast_channel_mix_revenue"]])
def test_series_are_packed_in_the_given_number_of_tasks(spark, names):
    frame = series.source_frame(_series(spark, [8, 8]), series.presets_named(names), AS_OF)
    assert series.pack(frame, series.presets_named(names), partitions=5).rdd.getNumPartitions() == 5


def test_forecast_rows_and_future_month(spark):
    months = [add_months(date(2024, 12, 1), -k) for k in range(12)]
    mix = [(1, 1, m, 5, Decimal(100 + m.month), LOADED) for m in months]
    t = tables(spark, hotel=[hotel(1, "AAAAAAA")], channel_type=[(1, "Voice")], channel_mix=mix)
    out = forecasts.forecast_channel_mix_revenue(spark, t, as_of=AS_OF).collect()
    future = [r for r in out if r.split == "future"]
    assert len(out) == 13 and len(future) == 1
    assert future[0].ds == date(2025, 1, 1) and future[0].y is None
    lo, hi = min(r.y for r in out if r.y is not None), max(r.y for r in out if r.y is not None)
    assert all(lo <= r.yhat <= hi for r in out)
    assert all(r.yhat_lower <= r.yhat_upper for r in out)


def _revenue_series(spark, values):
    """One hotel with made-up monthly website revenue ending December 2024."""
    n = len(values)
    facts = [(1, add_months(date(2024, 12, 1), -(n - 1 - k)), 1, 1, 1, Decimal(v), LOADED)
             for k, v in enumerate(values)]
    return tables(spark, hotel=[hotel(1, "H000001")], visit_revenue=facts)


def test_baseline_holdout_ignores_test_values(spark):
    values = [100 + 3 * k + (k % 12) for k in range(24)]
    changed = values[:18] + [v * 5 for v in values[18:]]

    def predictions(vals):
        rows = forecasts.series_train_test_split(spark, _revenue_series(spark, vals), as_of=AS_OF)
        out = baseline.seasonal_baseline(rows, ["hotel_code"], fit_on="train")
        return [r.yhat for r in out.orderBy("ds").collect()]

    assert predictions(values) == predictions(changed)
    scores = [forecasts.baseline_holdout_accuracy(spark, _revenue_series(spark, v), as_of=AS_OF)
              .collect()[0] for v in (values, changed)]
    assert scores[0].n_test == scores[1].n_test == 6
    assert scores[1].mae > scores[0].mae
