"""Domain ranking and paid-media return against results worked out row by row."""

from collections import defaultdict
from datetime import date

import pytest

from innsight.operators.ranking import with_rank
from innsight.plans import insights

from .plain import month, read, total


def _codes(root):
    return {h.id: h.code for h in read(root, "hotel") if h.is_active and h.code is not None}


def _close(found, want):
    assert found.keys() == want.keys()
    for key, values in want.items():
        assert list(found[key]) == pytest.approx(list(values)), key


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_domains_are_ranked_beside_the_year_before(spark, root):
    codes, groups = _codes(root), defaultdict(list)
    for r in read(root, "top_ref_domain"):
        key = (r.domain or "").lower().strip(" ")
        if key and r.hotel_id in codes and date(2023, 1, 1) <= r.date < date(2025, 1, 1):
            groups[codes[r.hotel_id], r.date.year, key].append(r)
    revenue = defaultdict(dict)
    for (code, year, key), rows in groups.items():
        if (total(r.revenue for r in rows) or 0) > 0:
            revenue[code, year][key] = total(r.revenue for r in rows)
    rank = lambda code, year, key: (1 + sum(v > revenue[code, year][key] for v in revenue[code, year].values())
                                    if key in revenue[code, year] else None)
    want = {}
    for code, year in [k for k in revenue if k[1] == 2024]:
        for key, value in revenue[code, year].items():
            if rank(code, year, key) <= 10:
                rows = groups[code, year, key]
                want[code, key] = (rank(code, year, key), total(r.visits for r in rows), total(r.booking for r in rows), float(value),
                                   float(value / sum(revenue[code, year].values())), rank(code, 2023, key), len({r.domain for r in rows}))
    _close({tuple(r)[:2]: tuple(r)[2:] for r in insights.ref_domain_ranking(spark, root).collect()}, want)


def test_ranks_with_ties_over_many_steps(spark):
    values = [1, 1, 2, 2, 2, 3, 1000, 10**6, 10**6, 7]
    rows = with_rank(spark.createDataFrame([("g", v) for v in values], "g string, v long"), ["g"], "v").collect()
    assert sorted((r.v, r["rank"]) for r in rows) == sorted((v, 1 + sum(x > v for x in values)) for v in values)


def test_paid_media_beside_website_revenue(spark, root):
    codes, names = _codes(root), {r.id: r.name for r in read(root, "media_channel") if r.name is not None}
    window = lambda r: r.hotel_id in codes and date(2022, 1, 1) <= r.date < date(2025, 1, 1)
    paid, spent, website = defaultdict(list), defaultdict(list), defaultdict(list)
    for r in filter(window, read(root, "paid_media")):
        if r.media_id in names:
            paid[codes[r.hotel_id], names[r.media_id], month(r.date)].append(r)
            spent[codes[r.hotel_id], month(r.date)].append(r.spend)
    for r in filter(window, read(root, "visit_revenue")):
        website[codes[r.hotel_id], month(r.date)].append(r.revenue)
    ratio = lambda a, b: float(a) / float(b) if a is not None and b else None
    number = lambda x: None if x is None else float(x)
    want = {}
    for (code, channel, ds), rows in paid.items():
        impressions, clicks, spend = (total(getattr(r, m) for r in rows) for m in ("impressions", "clicks", "spend"))
        whole, revenue = total(spent[code, ds]), total(website[code, ds])
        want[code, channel, ds] = (impressions, clicks, number(spend), ratio(clicks, impressions), ratio(spend, clicks),
                                   number(whole), number(revenue), ratio(revenue, whole))
    _close({tuple(r)[:3]: tuple(r)[3:] for r in insights.paid_media_return(spark, root).collect()}, want)
