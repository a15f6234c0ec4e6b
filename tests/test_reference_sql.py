"""Every job that has a reference SQL statement returns the same rows as it."""

import pytest

from tests.compare import assert_same, duck, duck_rows, spark_rows
from tidewater.plans import reference_sql, reference_sql_names
from tidewater.plans.catalog import JOBS

NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_sf001(spark, sf001, name):
    got = spark_rows(JOBS[name](spark, sf001))
    want = duck_rows(duck(sf001), reference_sql(name))
    assert_same(got, want, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_odd(spark, odd_dir, name):
    got = spark_rows(JOBS[name](spark, odd_dir))
    want = duck_rows(duck(odd_dir), reference_sql(name))
    assert_same(got, want, name)
