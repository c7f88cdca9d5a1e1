"""Revenue per customer and per engagement segment, against sums made in Python."""

import datetime as dt
import os
from collections import Counter, defaultdict
from statistics import mean

import pytest

from shopmetrics import jobs

FOLDERS = ["odd", "sf0.01"]


@pytest.fixture(scope="module", params=FOLDERS)
def data_dir(data_root, request):
    return os.path.join(data_root, request.param)


def purchases(spark, data_dir, since):
    rows = defaultdict(list)
    for r in jobs.fact_transactions(spark, data_dir).collect():
        if r.action_type == "6" and r.date_id >= since:
            rows[r.user_id].append(r)
    return rows


def revenue(rows):
    return sum(round((r.transaction_revenue or 0) * 10**6) for r in rows) / 10**6


def transactions(rows):
    return len({r.transaction_id for r in rows} - {None})


def test_top_customers_and_their_months(spark, data_dir):
    bought = purchases(spark, data_dir, dt.date(2025, 3, 1))
    groups = Counter((r.user_id, r.country, r.device_category) for r in jobs.dim_user(spark, data_dir).collect() if r.user_id in bought)
    totals = [(*group, revenue(bought[group[0]]) * n, transactions(bought[group[0]])) for group, n in groups.items()]
    expected = sorted(totals, key=lambda t: (-t[3], *[(x is not None, x or "") for x in t[:3]]))[:5]
    got = sorted((tuple(r) for r in jobs.top_customers(spark, data_dir).collect()), key=lambda t: expected.index(
        next(e for e in expected if e[:3] == t[:3])))
    assert [t[:3] + t[4:] for t in got] == [t[:3] + t[4:] for t in expected]
    assert [t[3] for t in got] == pytest.approx([t[3] for t in expected])

    months = defaultdict(list)
    for user in {t[0] for t in expected}:
        for r in bought[user]:
            months[user, r.date_id.strftime("%Y-%m")].append(r)
    got = {(r.user_id, r.year_month): (r.monthly_revenue, r.monthly_quantity, r.transaction_count)
           for r in jobs.monthly_purchases(spark, data_dir).collect()}
    assert got.keys() == months.keys()
    for key, rows in months.items():
        quantities = [r.quantity for r in rows if r.quantity is not None]
        assert got[key] == (pytest.approx(revenue(rows)), sum(quantities) if quantities else None, transactions(rows))


def test_revenue_of_users_and_segments(spark, data_dir):
    bought = purchases(spark, data_dir, jobs.AS_OF - dt.timedelta(days=90))
    users = {r.user_id: r for r in jobs.user_revenue(spark, data_dir).collect()}
    assert users.keys() == bought.keys() and users
    for user, rows in bought.items():
        r, days = users[user], {p.date_id for p in rows}
        assert (r.total_transactions, r.purchase_days, r.last_purchase_date) == (transactions(rows), len(days), max(days))
        assert r.total_revenue == pytest.approx(revenue(rows))
        assert r.avg_transaction_value == (pytest.approx(revenue(rows) / transactions(rows)) if transactions(rows) else None)

    segments = defaultdict(list)
    for r in jobs.engagement_segments(spark, data_dir).collect():
        segments[r.engagement_segment].append((r.user_id, r.engagement_score))
    pageviews = {r.user_id: r.total_pageviews or 0 for r in jobs.user_engagement(spark, data_dir).collect()}
    everything = sum(revenue(bought[user]) for members in segments.values() for user, _ in members if user in bought)
    report = {r.engagement_segment: r for r in jobs.engagement_revenue_summary(spark, data_dir).collect()}
    assert report.keys() == segments.keys()
    for name, members in segments.items():
        r, buyers = report[name], [users[user] for user, _ in members if user in users]
        total = sum(b.total_revenue for b in buyers)
        assert (r.user_count, r.purchasing_user_count) == (len(members), sum(b.total_transactions > 0 for b in buyers))
        assert r.total_segment_revenue == pytest.approx(total)
        assert (r.revenue_per_user, r.avg_revenue) == pytest.approx((total / len(members),) * 2)
        assert r.pct_of_total_revenue == pytest.approx(total / everything)
        assert r.avg_transactions == pytest.approx(sum(b.total_transactions for b in buyers) / len(members))
        assert r.avg_transaction_value == pytest.approx(sum(b.avg_transaction_value or 0 for b in buyers) / len(members))
        assert r.avg_purchase_days == pytest.approx(sum(b.purchase_days for b in buyers) / len(members))
        waits = [(jobs.AS_OF - b.last_purchase_date).days for b in buyers]
        assert r.avg_days_since_purchase == (pytest.approx(mean(waits)) if waits else None)
        assert r.revenue_per_pageview == pytest.approx(total / sum(pageviews[user] for user, _ in members))
        assert r.revenue_to_engagement_ratio == pytest.approx(total / len(members) / mean(score for _, score in members))
