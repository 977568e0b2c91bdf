"""Every job with reference SQL returns exactly the SQL's rows."""

import pytest

from quire.plans import job
from quire.plans.compare import compare
from quire.plans.reference import reference_sql

SQL = reference_sql()
# Stream jobs keep the first copy of an event id that arrives; the odd tables
# hold copies that disagree on slug, where "first" depends on arrival order.
ODD_SKIP = {"stream_post_views", "stream_daily_post_traffic"}


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sf001(spark, data_dir, name):
    root = f"{data_dir}/sf0.01"
    ok, why = compare(job(name)(spark, root), root, SQL[name])
    assert ok, why


@pytest.mark.parametrize("name", sorted(set(SQL) - ODD_SKIP))
def test_matches_reference_odd(spark, data_dir, name):
    root = f"{data_dir}/odd"
    ok, why = compare(job(name)(spark, root), root, SQL[name])
    assert ok, why
