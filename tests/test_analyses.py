"""Analyses checked against brute-force Python versions, error bounds or held-out accuracy."""

import math
import os
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shopmetrics import jobs
from shopmetrics.functions.columns import session_id
from shopmetrics.plans import attribution
from shopmetrics.sources import export
from tests.visits import frame, visit


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


def visit_rows(spark, data_dir):
    v = jobs.load_valid_visits(spark, data_dir)
    return v.select(session_id().alias("sid"), "fullVisitorId", "visitId", "visitStartTime", "date_id",
                    "trafficSource", "totals", "hits").collect()


def test_search_terms_brute_force(spark, odd):
    searches, sessions, converting = Counter(), defaultdict(set), defaultdict(set)
    for v in visit_rows(spark, odd):
        for h in v.hits or []:
            if h is None or h.type != "PAGE" or h.page is None or h.page.searchKeyword is None:
                continue
            term = unicodedata.normalize("NFKC", h.page.searchKeyword).strip().lower()
            if not term:
                continue
            searches[term] += 1
            sessions[term].add(v.sid)
            if v.totals and v.totals.transactions and v.totals.transactions > 0:
                converting[term].add(v.sid)
    got = {r.term: (r.searches, r.sessions, r.converting_sessions) for r in jobs.site_search_terms(spark, odd).collect()}
    assert got == {t: (searches[t], len(sessions[t]), len(converting[t])) for t in searches}


def test_page_rank_brute_force(spark, odd):
    edges, nodes = Counter(), set()
    for v in visit_rows(spark, odd):
        pages = [h.page.pagePath for h in sorted((h for h in v.hits or [] if h is not None and h.type == "PAGE"),
                                                  key=lambda h: h.hitNumber)]
        nodes.update(p for p in pages if p is not None)
        for a, b in zip(pages, pages[1:]):
            if a is not None and b is not None and a != b:
                edges[(a, b)] += 1
    names = sorted(nodes)
    idx = {p: i for i, p in enumerate(names)}
    n = len(names)
    out_w = np.zeros(n)
    m = np.zeros((n, n))
    for (a, b), w in edges.items():
        m[idx[b], idx[a]] += w
        out_w[idx[a]] += w
    for j in range(n):
        if out_w[j]:
            m[:, j] /= out_w[j]
    rank = np.full(n, 1.0 / n)
    while True:
        dangling = rank[out_w == 0].sum()
        new = 0.15 / n + 0.85 * (m @ rank + dangling / n)
        delta = np.abs(new - rank).sum()
        rank = new
        if delta < 1e-12:
            break
    got = {r.page_path: r for r in jobs.page_rank(spark, odd).collect()}
    assert set(got) == set(names)
    for p in names:
        assert got[p].rank == pytest.approx(rank[idx[p]], abs=1e-10)
        assert got[p].out_links == len({b for (a, b) in edges if a == p})
        assert got[p].in_links == len({a for (a, b) in edges if b == p})
    assert sum(r.rank for r in got.values()) == pytest.approx(1.0, abs=1e-9)


def _absorb(trans, removed=None, iterations=5000):
    """Probability of reaching conversion from start, by value iteration."""
    states = {s for s, _ in trans} | {d for _, d in trans}
    out = Counter()
    for (s, d), n in trans.items():
        out[s] += n
    p = {s: 0.0 for s in states}
    p["conversion"] = 1.0
    for _ in range(iterations):
        nxt = dict(p)
        for s in states:
            if s in ("conversion", "null") or s == removed:
                continue
            nxt[s] = sum(n / out[s] * (0.0 if d == removed else p[d]) for (a, d), n in trans.items() if a == s)
        p = nxt
    return p["start"]


def test_channel_attribution_brute_force(spark, odd):
    by_user = defaultdict(list)
    for v in visit_rows(spark, odd):
        ts = v.trafficSource
        ch = f"{(ts.source if ts and ts.source is not None else '(none)')}/{(ts.medium if ts and ts.medium is not None else '(none)')}"
        conv = bool(v.totals and v.totals.transactions and v.totals.transactions > 0)
        by_user[v.fullVisitorId].append((v.visitStartTime, v.visitId, ch, conv))
    trans, conversions = Counter(), 0
    for visits in by_user.values():
        prev = "start"
        for k, (_, _, ch, conv) in enumerate(sorted(visits)):
            trans[(prev, ch)] += 1
            if conv:
                trans[(ch, "conversion")] += 1
                conversions += 1
                prev = "start"
            else:
                prev = ch
                if k == len(visits) - 1:
                    trans[(ch, "null")] += 1
    base = _absorb(trans)
    channels = {s for s, _ in trans if s != "start"}
    effects = {c: 1 - _absorb(trans, c) / base for c in channels}
    total = sum(effects.values())
    got = {r.channel: r for r in jobs.channel_attribution(spark, odd).collect()}
    assert set(got) == channels
    for c in channels:
        assert got[c].removal_effect == pytest.approx(effects[c], abs=1e-9)
        assert got[c].attributed == pytest.approx(conversions * effects[c] / total, abs=1e-6)


def test_channel_attribution_of_long_journeys_and_without_purchases(spark):
    # One visitor alternates between channels hundreds of times before buying; another never buys.
    days = [f"2025{m:02}{d:02}" for m in range(1, 11) for d in range(1, 29)]
    long = [visit("1", n, day, source="ab"[n % 2], transactions=int(n == len(days) - 1) or None) for n, day in enumerate(days)]
    other = [visit("2", 1, "20250101", source="a"), visit("3", 1, "20250101", source="c", transactions=1)]
    valid = lambda rows: export.valid_visits(export.current_visits(frame(spark, rows)))
    got = {r.channel: (r.removal_effect, r.attributed) for r in attribution.channel_attribution(valid(long + other)).collect()}
    # By hand: journeys start at a twice and at c once. From a, 140 of 141 go to b; from b, 139 of 140 go back to a.
    from_a = (140 / 141 / 140) / (1 - 140 / 141 * 139 / 140)
    base = 2 / 3 * from_a + 1 / 3
    effects = {"a/organic": 2 / 3 * from_a / base, "b/organic": 2 / 3 * from_a / base, "c/organic": 1 / 3 / base}
    for channel, effect in effects.items():
        assert got[channel] == pytest.approx((effect, 2 * effect / sum(effects.values())), rel=1e-9)
    assert len(got) == 3
    assert [tuple(r) for r in attribution.channel_attribution(valid(other[:1])).collect()] == [("a/organic", None, None)]
    assert attribution.channel_attribution(valid([])).collect() == []


def test_approx_bounds(spark, small):
    visits = jobs.load_valid_visits(spark, small)
    exact = {(r.ym, r.medium): (r.users, r.sessions) for r in visits.groupBy(
        F.date_format("date_id", "yyyy-MM").alias("ym"), F.col("trafficSource.medium").alias("medium")).agg(
        F.count_distinct("fullVisitorId").alias("users"), F.count(F.lit(1)).alias("sessions")).collect()}
    got = {(r.year_month, r.medium): r for r in jobs.approx_monthly_unique_visitors(spark, small).collect()}
    assert set(got) == set(exact)
    for k, (users, sessions) in exact.items():
        assert got[k].exact_sessions == sessions
        assert abs(got[k].approx_users - users) <= 0.05 * users and got[k].approx_users <= sessions

    values = defaultdict(list)
    for r in visits.select(F.date_format("date_id", "yyyy-MM").alias("ym"), "device.deviceCategory",
                           "totals.timeOnSite").collect():
        if r.timeOnSite is not None:
            values[(r.ym, r.deviceCategory)].append(r.timeOnSite)
    for r in jobs.approx_duration_percentiles(spark, small).collect():
        xs = sorted(values[(r.year_month, r.device_category)])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo, hi = xs.index(v) + 1, n - xs[::-1].index(v)
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n or lo <= target <= hi

    pages = Counter(r.page_id for r in jobs.fact_pageviews(spark, small).select("page_id").collect())
    n = sum(pages.values())
    top = {r.page_id: r.approx_pageviews for r in jobs.approx_top_pages(spark, small).collect()}
    assert len(top) <= 50
    assert all(p in top for p, c in pages.items() if c > n / 50)
    assert all(pages[p] > n / 1000 and abs(c - pages[p]) <= n / 1000 for p, c in top.items())


def test_approx_tiles_only_differ_near_boundaries(spark, small):
    exact = {r.user_id: r for r in jobs.engagement_segments(spark, small).collect()}
    approx = {r.user_id: r for r in jobs.approx_engagement_segments(spark, small).collect()}
    assert set(exact) == set(approx)
    eng = jobs.user_engagement(spark, small).collect()
    n = len(eng)
    for measure, tile in (("total_pageviews", "pageview_tile"), ("avg_session_duration", "duration_tile"),
                          ("days_active", "frequency_tile")):
        ordered = sorted(eng, key=lambda r: (getattr(r, measure) is not None, getattr(r, measure) or 0, r.user_id))
        # Equal values share a tile, so a user's rank may be anywhere in its block of ties.
        first, last = {}, {}
        for i, r in enumerate(ordered, start=1):
            key = getattr(r, measure)
            first.setdefault(key, i)
            last[key] = i
        for r in ordered:
            if getattr(exact[r.user_id], tile) != getattr(approx[r.user_id], tile):
                key = getattr(r, measure)
                near = any(first[key] - 0.01 * n <= b <= last[key] + 0.01 * n for b in (n / 3, 2 * n / 3))
                assert near, (measure, r.user_id)


def test_session_sample_is_reproducible_and_stratified(spark, small):
    a = jobs.session_sample(spark, small)
    rows = a.collect()
    assert sorted(r.session_id for r in rows) == sorted(r.session_id for r in jobs.session_sample(spark, small).collect())
    sizes = {r.medium: r.stratum_size for r in rows}
    per = Counter(r.medium for r in rows)
    for medium, size in sizes.items():
        if size <= 1000:
            assert per[medium] == size
        else:
            assert abs(per[medium] - 1000) < 200


def test_conversion_propensity_holds_out_recent_visits(spark, small):
    scored = jobs.conversion_propensity(spark, small).withColumn("y", F.col("label").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="y").evaluate(scored)
    assert auc >= 0.65
    valid = jobs.load_valid_visits(spark, small).where(F.col("date_id") >= "2026-01-01")
    assert scored.count() == valid.count()
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_recommendations_skip_bought_products(spark, small):
    recs = jobs.product_recommendations(spark, small)
    bought = jobs.fact_transactions(spark, small).where("action_type = '6'").select("user_id", "product_id").distinct()
    assert recs.join(bought, ["user_id", "product_id"]).count() == 0
    assert recs.groupBy("user_id").count().where("count <> 10").count() == 0
    assert recs.select("user_id").distinct().count() == bought.select("user_id").distinct().count()


def test_revenue_forecast_matches_least_squares(spark, small):
    got = {r.medium: r for r in jobs.revenue_forecast(spark, small).collect()}
    visits = jobs.load_valid_visits(spark, small).where(F.col("date_id") < "2026-03-01")
    series = defaultdict(lambda: np.zeros(14))
    for r in visits.select("trafficSource.medium", "date_id", "totals.transactionRevenue").collect():
        k = (r.date_id.year - 2025) * 12 + r.date_id.month - 1
        series[r.medium][k] += (r.transactionRevenue or 0) / 1e6
    for medium, ys in series.items():
        slope, intercept = np.polyfit(np.arange(14), ys, 1)
        assert got[medium].forecast_revenue == pytest.approx(max(0.0, intercept + slope * 14), abs=1e-6)


def test_churn_risk_and_clusters_cover_their_users(spark, small):
    risk = jobs.churn_risk(spark, small)
    feb = jobs.fact_sessions(spark, small).where("date_id >= '2026-02-01' AND date_id < '2026-03-01'")
    assert risk.count() == feb.select("user_id").distinct().count()
    assert risk.where("churn_probability < 0 OR churn_probability > 1").count() == 0
    clusters = jobs.user_clusters(spark, small)
    assert clusters.count() == jobs.fact_sessions(spark, small).select("user_id").distinct().count()
    assert clusters.select("cluster").distinct().count() == 4
