"""Audit properties on generated (made-up) tables."""

from datetime import date
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from innsight.plans import jobs
from innsight.sources.tables import Tables

from .builders import LOADED, hotel, tables

AS_OF = date(2024, 7, 15)
MONTHS = [date(2024, m, 1) for m in range(1, 8)]

hotels = st.lists(st.tuples(st.sampled_from(["AAAAAAA", "BBBBBBB", None]),
                            st.sampled_from([True, False, None])), min_size=1, max_size=5)
website = st.lists(st.tuples(st.integers(1, 6), st.sampled_from(MONTHS), st.integers(1, 28),
                             st.sampled_from([None, 0, 3, -3]), st.sampled_from([None, 0, 5])),
                   max_size=25)
paid = st.lists(st.tuples(st.integers(1, 6), st.sampled_from(MONTHS),
                          st.sampled_from([None, 1, 2, 3])), max_size=20)
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _tables(spark, hotel_rows, website_rows, paid_rows=()):
    h = [hotel(i + 1, code, active) for i, (code, active) in enumerate(hotel_rows)]
    vr = [(hid, m.replace(day=day), traffic, 1, 1,
           None if revenue is None else Decimal(revenue), LOADED)
          for hid, m, day, traffic, revenue in website_rows]
    pm = [(hid, 1, source, m.replace(day=3), 1, 1, Decimal(1), LOADED)
          for hid, m, source in paid_rows]
    return tables(spark, hotel=h, visit_revenue=vr, paid_media=pm,
                  media_channel=[(1, "OTA")],
                  paid_media_source=[(1, "Roomseeker TravelAds"), (2, "Staywise Partner Ads")])


@SLOW
@given(hotel_rows=hotels, website_rows=website)
def test_missing_and_present_partition_the_grid(spark, hotel_rows, website_rows):
    t = _tables(spark, hotel_rows, website_rows)
    grid = jobs.hotel_month_grid(spark, t, as_of=AS_OF).count()
    missing = jobs.missing_visit_revenue_recent(spark, t, as_of=AS_OF).count()
    matrix = jobs.feed_coverage_matrix(spark, t, as_of=AS_OF)
    present = matrix.where(matrix["visit_revenue"]).count()
    assert grid == 6 * sum(1 for _, active in hotel_rows if active is True)
    assert missing + present == grid


@SLOW
@given(hotel_rows=hotels, paid_rows=paid)
def test_wider_source_list_never_adds_gaps(spark, hotel_rows, paid_rows):
    t = _tables(spark, hotel_rows, [], paid_rows)

    def gaps(sources):
        df = jobs.run_audit(spark, t, "ota", as_of=AS_OF, sources=sources)
        return sorted(((r.hotel_code, r.month) for r in df.collect()), key=repr)

    narrow = gaps(["Roomseeker TravelAds"])
    wide = gaps(["Roomseeker TravelAds", "Staywise Partner Ads"])
    unfiltered = gaps(None)
    assert set(wide) <= set(narrow) and set(unfiltered) <= set(wide)
    assert len(wide) <= len(narrow)


@SLOW
@given(hotel_rows=hotels, website_rows=website)
def test_results_ignore_partitioning(spark, hotel_rows, website_rows):
    t = _tables(spark, hotel_rows, website_rows)
    spread = Tables.frames(spark, {name: t[name].repartition(7) for name in
                                   ("hotel", "visit_revenue", "channel_mix", "source_traffic",
                                    "top_ref_domain", "paid_media", "media_channel",
                                    "paid_media_source")})
    a = jobs.missing_months_all_feeds(spark, t, as_of=AS_OF).collect()
    b = jobs.missing_months_all_feeds(spark, spread, as_of=AS_OF).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))
