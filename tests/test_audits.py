"""Every audit against months worked out row by row."""

from collections import Counter, defaultdict
from datetime import date

import pytest

from innsight.plans import forecasts, jobs

from .plain import month, months_from, read, total

WATCHED = {"visit_revenue": ("visit_revenue", ["traffic", "revenue"]), "source_traffic": ("source_traffic", ["visits", "revenue"]),
           "ref_domain": ("top_ref_domain", ["visits", "booking", "room_nights", "revenue"]), "channel_mix": ("channel_mix", [])}
CHANNELS = {"paid_search": "PAID SEARCH", "paid_social": "PAID SOCIAL", "display_ads": "DISPLAY ADS", "ota": "OTA",
            "metasearch": "METASEARCH", "sponsored_listing": "SPONSORED LISTING"}
RECENT = months_from(date(2024, 7, 1), 6)
LISTED = ["2023-12", "2024-01", "2024-03"]
PRODUCT = "Searchgrid Property Promotion Ads"


def usable_months(root, feed, product=None):
    """Hotel ids and months in which a feed has usable data."""
    if feed in CHANNELS:
        channels = {r.id for r in read(root, "media_channel") if r.name == CHANNELS[feed]}
        products = {r.id for r in read(root, "paid_media_source") if r.normalized_source == product}
        return {(r.hotel_id, month(r.date)) for r in read(root, "paid_media")
                if r.media_id in channels and (product is None or r.paid_media_source_id in products)}
    table, measures = WATCHED[feed]
    cells = defaultdict(list)
    for r in read(root, table):
        cells[r.hotel_id, month(r.date)].append(r)
    return {cell for cell, rows in cells.items()
            if not measures or any(total(getattr(r, m) for r in rows) for m in measures)}


def _gaps(root, feed, months, product=None):
    usable = usable_months(root, feed, product)
    return Counter((h.code, f"{m:%Y-%m}") for h in read(root, "hotel") if h.is_active for m in months
                   if (h.id, m) not in usable)


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("feed", [*WATCHED, *CHANNELS])
def test_recent_and_listed_months(spark, root, feed):
    recent, custom = (getattr(jobs, f"missing_{feed}_{kind}") for kind in ("recent", "custom"))
    assert Counter(map(tuple, recent(spark, root).collect())) == _gaps(root, feed, RECENT)
    listed = [date.fromisoformat(f"{m}-01") for m in LISTED]
    assert Counter(map(tuple, custom(spark, root, months=LISTED).collect())) == _gaps(root, feed, listed)
    if feed in ("ota", "metasearch", "sponsored_listing"):
        found = recent(spark, root, sources=[PRODUCT]).collect()
        assert Counter(map(tuple, found)) == _gaps(root, feed, RECENT, PRODUCT)


def test_all_feeds_and_summaries(spark, root):
    want = {feed: _gaps(root, feed, RECENT) for feed in [*WATCHED, *CHANNELS]}
    found = defaultdict(Counter)
    for r in jobs.missing_months_all_feeds(spark, root).collect():
        found[r.feed][r.hotel_code, r.month] += 1
    assert found == {feed: gaps for feed, gaps in want.items() if gaps}
    listed = Counter((r.feed, r.hotel_code, r.month) for r in jobs.missing_months_custom_all_feeds(spark, root, months=LISTED).collect())
    dates = [date.fromisoformat(f"{m}-01") for m in LISTED]
    assert listed == Counter({(feed, *gap): n for feed in want for gap, n in _gaps(root, feed, dates).items()})

    by_code = defaultdict(list)
    for code, label in sorted(want["visit_revenue"].elements(), key=lambda gap: gap[1]):
        by_code[code].append(label)
    assert {r.hotel_code: r.missing_months for r in jobs.missing_months_summary(spark, root).collect()} == by_code
    lines = {r.hotel_code: r.missing_months for r in jobs.missing_months_csv(spark, root).collect()}
    assert lines == {str(code): str(labels) for code, labels in by_code.items()}


def test_reports_are_in_order(spark, root):
    ids = [r.id for r in jobs.hotels_active(spark, root).collect()]
    assert ids == sorted(ids)
    series = [(r.hotel_code, r.channel_type, r.ds) for r in forecasts.monthly_series_channel_mix(spark, root).collect()]
    assert series == sorted(series)
    rows = [(r.hotel_code is None, r.hotel_code or "", r.month) for r in jobs.missing_visit_revenue_recent(spark, root).collect()]
    assert rows == sorted(rows)
