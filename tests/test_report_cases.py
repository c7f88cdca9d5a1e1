"""Hand-worked report cases on small made-up visits."""

import datetime as dt

import pytest

from shopmetrics.operators.star import build_star
from shopmetrics.plans import churn, customers, model, traffic
from shopmetrics.session import scratch_path
from shopmetrics.sources.export import current_visits, valid_visits
from tests.visits import frame, hit, product, visit


def star_of(spark, rows):
    return build_star(valid_visits(current_visits(frame(spark, rows))))


def test_spend_pattern_counts_each_dimension_row(spark):
    # One purchase of 30 with two products; the buyer used two browsers in one country and device.
    buy = hit(1, action="6", tx=("T1", 30_000_000), products=[product("A", 1, 10_000_000, 10_000_000),
                                                           product("B", 1, 20_000_000, 20_000_000)])
    rows = [visit("u1", 1, "20260110", hits=[buy], transactions=1, revenue=30_000_000),
            visit("u1", 2, "20260112", hits=[hit(1)], browser="Safari")]
    out = customers.customer_spend_patterns(star_of(spark, rows), dt.date(2026, 3, 1)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.monthly_revenue, r.yearly_revenue, r.pct_of_yearly_spend, r.transaction_count) == (60.0, 120.0, 0.5, 1)
    assert r.spending_pattern == "High Spending Month" and r.mom_change_pct is None


def test_monthly_churn_case(spark):
    months = {"20250115": "abcd", "20250215": "abe", "20250315": "ac", "20250515": "a"}
    rows = [visit(u, i, day, hits=[hit(1)]) for i, (day, users) in enumerate(months.items()) for u in users]
    out = churn.monthly_churn(star_of(spark, rows), dt.date(2025, 6, 1)).collect()
    assert [r.current_month for r in out] == ["2025-02", "2025-03"]
    feb, mar = out
    assert (feb.retained_users, feb.churn_rate, feb.new_users, feb.growth_rate) == (2, 0.5, 1, -0.25)
    assert feb.churn_trend == "Stable Churn" and feb.rolling_avg_churn_rate == 0.5
    assert (mar.retained_users, mar.new_users) == (1, 1)
    assert mar.churn_rate == pytest.approx(2 / 3) and mar.growth_rate == pytest.approx(-1 / 3)
    assert mar.churn_trend == "Increasing Churn" and mar.rolling_avg_churn_rate == pytest.approx(7 / 12)
    assert feb.top_traffic_source == "google" and feb.top_device_category == "desktop"


def test_conversion_trend_repeats_rows_per_dimension_row(spark):
    # One channel with two keywords; January 5 of 50 visits convert, March 20 of 100.
    rows = []
    for i in range(150):
        day = "20250110" if i < 50 else "20250310"
        converted = (i < 5) or (50 <= i < 70)
        v = visit(f"u{i}", i, day, hits=[hit(1)], transactions=1 if converted else None,
                  revenue=1_000_000 if converted else None, campaign="c1")
        traffic_ = (v[6][0], v[6][1], v[6][2], v[6][3], "k1" if i % 2 else "k2", v[6][5], v[6][6])
        rows.append(v[:6] + (traffic_,) + v[7:])
    out = traffic.traffic_conversion_trends(star_of(spark, rows), dt.date(2025, 4, 1)).collect()
    assert len(out) == 2 and out[0] == out[1]
    r = out[0]
    assert (r.year_month, r.sessions, r.conversion_rate_pct) == ("2025-03", 100, 20.0)
    assert (r.conversion_rate_pct_point_change, r.conversion_rate_pct_change) == (10.0, 100.0)
    assert r.conversion_trend == "Strong Improvement"


def test_sessions_without_shopping_products_have_no_transactions(spark):
    rows = [visit("u1", 1, "20260110", hits=[]),
            visit("u2", 2, "20260110", hits=[hit(1, action="1", products=[product("A")]),
                                             hit(2, action="2", products=[product(None)]),
                                             hit(3, action="3")])]
    star = star_of(spark, rows)
    assert star.fact_sessions.count() == 2
    assert star.fact_transactions.count() == 0


def test_published_reports_can_be_empty(spark):
    # A purchase that is in some reports of March 2026; on the rerun no visit is left.
    buy = hit(1, action="6", tx=("T1", 30_000_000), products=[product("A", 1, 30_000_000, 30_000_000)])
    visits = [visit("u1", 1, "20260110", hits=[buy], transactions=1, revenue=30_000_000)]
    root, day = scratch_path(spark, "reports"), dt.date(2026, 3, 1)
    rows = {r.report_name: r.row_count for r in model.publish_reports(star_of(spark, visits), root, day).collect()}
    assert rows["customer_spend_patterns"] == 1 and rows["traffic_conversion_trends"] == 0
    nothing = build_star(valid_visits(current_visits(frame(spark, visits))).where("false"))
    assert {r.row_count for r in model.publish_reports(nothing, root, day).collect()} == {0}
