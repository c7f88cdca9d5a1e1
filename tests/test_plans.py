"""Physical-plan properties that keep the jobs scalable."""

import re

import pytest

from shopmetrics import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["customer_spend_patterns", "product_growth_trends", "traffic_conversion_trends",
                                  "monthly_churn", "fact_sessions", "fact_pageviews", "fact_transactions"])
def test_no_python_udf(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


@pytest.mark.parametrize("name", ["fact_sessions", "fact_pageviews", "fact_transactions"])
def test_facts_shuffle_only_to_resolve_versions(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    exchanges = re.findall(r"Exchange (\w+)", text)
    assert exchanges == ["hashpartitioning"], exchanges
    assert "hashpartitioning(fullVisitorId" in text


def test_version_resolution_is_partial_before_the_shuffle(spark, sf001):
    text = plan(jobs.fact_sessions(spark, sf001))
    assert text.count("WindowGroupLimit") >= 2


def test_scans_read_only_used_hit_fields(spark, sf001):
    text = plan(jobs.fact_transactions(spark, sf001))
    assert "ReadSchema" in text
    assert "pagePath" not in text and "totals" not in text
