"""Merged hotels and the history of audits against results worked out row by row."""

from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

from innsight.functions.months import add_months
from innsight.operators.feed_health import FACTS
from innsight.plans import jobs
from innsight.plans.feeds import FEEDS

from .plain import month, months_from, read


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def _groups(hotels):
    groups = defaultdict(list)
    for h in hotels:
        groups[("code", h.code) if h.code is not None else ("id", h.id)].append(h)
    return groups.values()


def test_hotels_of_a_code_become_one(spark, root, tmp_path):
    facts = {t: read(root, t) for t in FACTS}
    counts = Counter(r.hotel_id for rows in facts.values() for r in rows)
    held = defaultdict(set)
    for t, rows in facts.items():
        for r in rows:
            held[r.hotel_id].add((t, month(r.date)))
    want, survivor = {}, {}
    for group in _groups(read(root, "hotel")):
        first = min([h.id for h in group if h.is_active] or [h.id for h in group])
        for h in group:
            survivor[h.id] = first
            others = set().union(*[held[o.id] for o in group if o.id != h.id])
            want[h.id] = (h.code, first, len(group), counts[h.id], len(held[h.id] & others))
    found = {r.id: tuple(r)[1:] for r in jobs.hotel_merge(spark, root, out_dir=str(tmp_path)).collect()}
    assert found == want

    (merged,) = [str(p) for p in tmp_path.iterdir()]
    plain = lambda row: tuple(vars(row).items())
    assert sorted(map(repr, map(plain, read(merged, "hotel")))) == sorted(
        repr(plain(h)) for h in read(root, "hotel") if survivor[h.id] == h.id)
    for t, rows in facts.items():
        for r in rows:
            r.hotel_id = survivor.get(r.hotel_id, r.hotel_id)
        assert Counter(map(plain, read(merged, t))) == Counter(map(plain, rows))
    again = jobs.hotel_merge(spark, merged, out_dir=str(tmp_path / "again")).collect()
    assert all(r.id == r.survivor_id and r.group_size == 1 and r.shared_months == 0 for r in again)


def test_gaps_as_past_audits_saw_them(spark, root):
    end = date(2025, 1, 1)
    channels = {r.id: r.name for r in read(root, "media_channel")}
    facts = defaultdict(list)
    for t in FACTS:
        feeds = [f for f in FEEDS.values() if f.table == t]
        for r in read(root, t):
            for f in feeds:
                if f.media_channel is None or channels.get(r.media_id) == f.media_channel:
                    facts[f.name, r.hotel_id, month(r.date)].append(r)

    def usable(feed, rows, day):
        known = [r for r in rows if r.loaded_at < datetime(day.year, day.month, 1)]
        if not feed.watched:
            return bool(known)
        return any(sum(getattr(r, m) or 0 for r in known) != 0 for m in feed.watched)

    want = {}
    for h in read(root, "hotel"):
        for feed in FEEDS.values() if h.is_active else ():
            for m in months_from(date(2022, 1, 1), 36):
                rows = facts.get((feed.name, h.id, m), [])
                audits = [a for a in months_from(add_months(m, 1), 6) if a <= end]
                missed = [a for a in audits if not usable(feed, rows, a)]
                if missed:
                    want[h.id, feed.name, m.strftime("%Y-%m")] = (
                        h.code, missed[0], missed[-1], len(missed), any(a not in missed for a in audits if a < missed[-1]),
                        usable(feed, rows, end))
    found = jobs.missing_months_history(spark, root).collect()
    assert len(found) == len(want)
    assert {(r.hotel_id, r.feed, r.month): (r.hotel_code, r.first_report, r.last_report, r.n_reports, r.lost_again, r.filled)
            for r in found} == want
