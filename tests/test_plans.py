"""Physical plans stay on the JVM and push work into the scan."""

import pytest

from pricewatch.plans import encoding, listings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [listings.clean_listings, listings.box_stats, listings.describe_numeric,
                                 encoding.one_hot_align
                                 ])
def test_no_python_in_plan(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_clean_filters_reach_the_scan(spark, sf0001):
    plan = _plan(listings.clean_frame(spark, sf0001))
    assert "PushedFilters: [IsNotNull(price), GreaterThan(price,500)" in plan
    assert "description" not in plan.split("ReadSchema")[1].split("\n")[0]
