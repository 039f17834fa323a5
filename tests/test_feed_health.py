"""Outages, quarantine and late data against results worked out row by row."""

import re
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

from innsight.functions.months import add_months
from innsight.operators import feed_health
from innsight.plans import jobs
from innsight.plans.feeds import FEED_ORDER

from .builders import d, hotel, tables
from .plain import month, read, read_folder
from .test_audits import usable_months

END = date(2025, 1, 1)


def test_outages_are_the_gaps_since_opening(spark, odd):
    usable = {feed: {c for c in usable_months(odd, feed) if c[1] < END} for feed in FEED_ORDER}
    opened = defaultdict(lambda: END)
    for h, m in set().union(*usable.values()):
        opened[h] = min(opened[h], m)
    want = set()
    for h in read(odd, "hotel"):
        for feed in FEED_ORDER if h.is_active and h.id in opened else ():
            run, m = [], opened[h.id]
            while m <= END:
                if m < END and (h.id, m) not in usable[feed]:
                    run.append(m)
                elif run:
                    had = any(i == h.id and x < run[0] for i, x in usable[feed])
                    want.add((h.id, h.code, feed, run[0], run[-1], len(run), m == END, had))
                    run = []
                m = add_months(m, 1)
    found = [tuple(r) for r in jobs.feed_outages(spark, odd).collect()]
    assert set(found) == want and len(found) == len(want)


def _key(row):
    return tuple(sorted((name, str(value)) for name, value in vars(row).items()))


@pytest.mark.parametrize("copies", [feed_health.COPIES, 1])
def test_quarantine_parts_all_rows(spark, odd, tmp_path, monkeypatch, copies):
    monkeypatch.setattr(feed_health, "COPIES", copies)
    found = {(r.feed, r.month_start): r for r in jobs.feed_quarantine(spark, odd, out_dir=str(tmp_path)).collect()}
    (run,) = tmp_path.iterdir()
    hotels = {h.id for h in read(odd, "hotel")}
    n = 0
    for table in feed_health.FACTS:
        key, labels = feed_health.LABELS.get(table, (None, None))
        named = {r.id for r in read(odd, labels) if r.name is not None} if labels else set()
        clean, aside, months, seen = Counter(), Counter(), defaultdict(Counter), set()
        for r in read(odd, table):
            row, m = _key(r), months[month(r.date)]
            unlabelled = getattr(r, key) not in named if key else table == "top_ref_domain" and r.domain is None
            measures = [v for c, v in vars(r).items() if c not in feed_health.NOT_MEASURES]
            reasons = [n for n, x in (("unknown_hotel", r.hotel_id not in hotels), ("no_label", unlabelled), ("repeat", row in seen)) if x]
            m.update(["n_rows", *reasons, *["no_values"] * all(v is None for v in measures), *["clean"] * (not reasons)])
            if reasons:
                aside[row, tuple(reasons)] += 1
            else:
                clean[row] += 1
            seen.add(row)
        for m, counts in months.items():
            r = found[table, m]
            assert (r.n_rows, r.unknown_hotel, r.no_label, r.repeats, r.no_values, r.clean) == tuple(
                counts[c] for c in ("n_rows", "unknown_hotel", "no_label", "repeat", "no_values", "clean"))
        n += len(months)
        assert Counter(map(_key, read_folder(run / "clean" / table))) == clean
        written = Counter()
        for r in read_folder(run / "aside" / table):
            reasons = tuple(vars(r).pop("reasons"))
            written[_key(r), reasons] += 1
        assert written == aside
    assert n == len(found)


def test_rows_are_set_aside_in_one_pass(spark, tmp_path):
    t = tables(spark, hotel=[hotel(1, "AAAAAAA")], visit_revenue=[(i, d("2024-05-01"), 1, 1, 1, None, None) for i in (1, 1, 1, 2, 2, None)])
    feed_health.checked_rows(t, "visit_revenue").write.parquet(str(tmp_path / "checked"))
    aside = feed_health.rows_set_aside(spark.read.parquet(str(tmp_path / "checked")))
    assert Counter((r.hotel_id, *r.reasons) for r in aside.collect()) == {
        (1, "repeat"): 2, (2, "unknown_hotel"): 1, (2, "unknown_hotel", "repeat"): 1, (None, "unknown_hotel"): 1}
    plan = aside._jdf.queryExecution().optimizedPlan().toString()
    # The second reading skips all parts without a row of very many copies.
    assert plan.count("Relation [") == 2 and re.search(rf"Filter \(.*copies#\d+L > {feed_health.COPIES}\)", plan)


def test_late_data_grows_by_what_was_loaded(spark, odd):
    want = {}
    for table in ("visit_revenue", "channel_mix", "source_traffic", "top_ref_domain"):
        rows = [r for r in read(odd, table) if r.date < END and r.loaded_at < datetime(2025, 1, 1)]
        for m in {month(r.date) for r in rows}:
            known, lag = [], 0
            while add_months(m, lag + 1) <= END:
                until = datetime.combine(add_months(m, lag + 1), datetime.min.time())
                some = [r for r in rows if month(r.date) == m and r.loaded_at < until]
                known.append((len(some), sum(r.revenue or 0 for r in some)))
                lag += 1
            for lag, (n, revenue) in enumerate(known):
                want[table, m, lag] = n, revenue, float(revenue) / float(known[-1][1]) if known[-1][1] else None
    found = {(r.feed, r.month_start, r.lag): (r.known_rows, r.known_revenue, r.share)
             for r in jobs.late_data_triangle(spark, odd).collect()}
    assert found.keys() == want.keys()
    assert all(found[k][:2] == want[k][:2] and found[k][2] == pytest.approx(want[k][2]) for k in want)


def test_no_rows_no_results(spark):
    t = tables(spark, hotel=[hotel(1, "AAAAAAA")], channel_mix=[(1, 1, d("2025-01-02"), 1, None, datetime(2025, 1, 3))])
    assert jobs.feed_outages(spark, t).count() == 0 == jobs.late_data_triangle(spark, t).count()
