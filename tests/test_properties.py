"""Properties that must hold whatever the data: identities and partition independence."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopmetrics import jobs
from shopmetrics.operators.tiles import ntile_all


def test_retained_plus_churned_is_previous(spark, sf001):
    for r in jobs.monthly_churn(spark, sf001).collect():
        assert r.retained_users + r.churned_users == r.previous_active_users
        assert r.new_users + r.retained_users == r.current_active_users
        assert r.churn_rate + r.retention_rate == pytest.approx(1.0)


def test_segment_revenue_shares_sum_to_one(spark, sf001):
    rows = jobs.engagement_revenue_summary(spark, sf001).collect()
    assert [r.engagement_segment for r in rows] == sorted(
        [r.engagement_segment for r in rows], key=["Low", "Medium", "High"].index)
    assert sum(r.pct_of_total_revenue for r in rows) == pytest.approx(1.0)
    users = jobs.user_engagement(spark, sf001).count()
    assert sum(r.user_count for r in rows) == users


@pytest.mark.parametrize("name", ["engagement_segments", "monthly_churn", "customer_spend_patterns", "rfm_scores"])
def test_results_do_not_depend_on_partitioning(spark, sf001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(map(tuple, getattr(jobs, name)(spark, sf001).collect()), key=str))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


@settings(max_examples=8, deadline=None)
@given(values=st.lists(st.one_of(st.none(), st.integers(0, 4)), min_size=1, max_size=60),
       k=st.integers(1, 6), parts=st.integers(1, 9))
def test_distributed_ntile_property(spark, values, k, parts):
    df = spark.createDataFrame([(f"u{i:03d}", v) for i, v in enumerate(values)], "user_id string, x int")
    order = [F.col("x").asc_nulls_first(), F.col("user_id").asc()]
    got = dict(ntile_all(df, k, order, "t", partitions=parts).select("user_id", "t").collect())
    exp = dict(df.select("user_id", F.ntile(k).over(Window.orderBy(*order))).collect())
    assert got == exp


@pytest.mark.parametrize("name", ["purchase_orders", "weekday_hour_traffic", "export_landing_audit",
                                  "daily_site_kpis", "catalog_price_history"])
def test_results_do_not_depend_on_session_time_zone(spark, sf001, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(map(tuple, getattr(jobs, name)(spark, sf001).collect()), key=str))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1]
