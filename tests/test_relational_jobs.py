"""Each relational job against its reference SQL, on two table sets."""

import pytest

from innsight.plans import forecasts, jobs
from innsight.plans.sql import available, reference_sql

from .conftest import assert_same_rows, duck


def _job(name):
    return getattr(jobs, name, None) or getattr(forecasts, name)


NAMES = available()


def test_every_reference_sql_has_a_job():
    for name in NAMES:
        assert callable(_job(name)), name


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, sf001, name):
    df = _job(name)(spark, sf001)
    assert_same_rows(df, duck(sf001), reference_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql_on_odd_tables(spark, odd, name):
    df = _job(name)(spark, odd)
    assert_same_rows(df, duck(odd), reference_sql(name))
