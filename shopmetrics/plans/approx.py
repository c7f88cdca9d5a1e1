"""Approximate aggregates for dashboards over very many visits and users.

They trade a stated, small error for mergeable fixed-size sketches that are
combined map-side: HyperLogLog++ for distinct visitors, a quantile sketch for
percentiles and for engagement tertile cut values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.columns import year_month
from shopmetrics.plans.engagement import segment_label
from shopmetrics.sources.tables import Tables

VISITOR_SKETCHES = "monthly_visitor_sketches"


def approx_monthly_unique_visitors(visits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct visitors per month and medium, never above the exact visit count."""
    g = visits.groupBy(year_month("date_id").alias("year_month"),
                       F.col("trafficSource.medium").alias("medium")).agg(
        F.approx_count_distinct("fullVisitorId", rsd).alias("_approx"),
        F.count(F.lit(1)).alias("exact_sessions"))
    return g.select("year_month", "medium", F.least("_approx", "exact_sessions").alias("approx_users"),
                    "exact_sessions")


def monthly_visitor_sketches(visits: DataFrame) -> DataFrame:
    """Mergeable HLL sketches of visitors per month and medium, for re-aggregation later.

    ``hll_union_agg`` over these gives distinct visitors over any set of
    months or media without rescanning visits.
    """
    g = visits.groupBy(year_month("date_id").alias("year_month"),
                       F.col("trafficSource.medium").alias("medium")).agg(
        F.hll_sketch_agg("fullVisitorId").alias("visitor_sketch"))
    return g.select("year_month", "medium", "visitor_sketch",
                    F.hll_sketch_estimate("visitor_sketch").alias("approx_users"))


#: Sketches that are kept for any later question: 2**14 slots, a standard error of 0.8%.
STORED_SKETCH_BITS = 14


def store_visitor_sketches(visits: DataFrame, store: Tables) -> None:
    """Publish a mergeable sketch of the visitors of each month and medium."""
    sketches = visits.groupBy(year_month("date_id").alias("year_month"), F.col("trafficSource.medium").alias("medium")).agg(
        F.hll_sketch_agg("fullVisitorId", STORED_SKETCH_BITS).alias("visitor_sketch"))
    store.put(sketches, VISITOR_SKETCHES)
    store.commit()


def visitor_sketch_rollup(store: Tables, first: str, last: str) -> DataFrame:
    """Distinct visitors from month ``first`` to ``last``, per medium and in total, from stored sketches alone.

    A visitor of several months, or in the total of several media, counts once.
    """
    found = store.read(VISITOR_SKETCHES).where(F.col("year_month").between(first, last))
    measures = [F.count_distinct("year_month").alias("months"), F.hll_sketch_estimate(F.hll_union_agg("visitor_sketch")).alias("approx_users")]
    each = found.groupBy("medium").agg(*measures).select("medium", F.lit(False).alias("is_total"), "months", "approx_users")
    total = found.agg(*measures).where("months > 0").select(F.lit(None).cast("string").alias("medium"), F.lit(True).alias("is_total"), "months", "approx_users")
    return each.union(total)


def approx_duration_percentiles(visits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of time on site per month and device."""
    t = F.col("totals.timeOnSite")
    g = (visits.where(t.isNotNull())
         .groupBy(year_month("date_id").alias("year_month"),
                  F.col("device.deviceCategory").alias("device_category"))
         .agg(F.count(F.lit(1)).alias("n"),
              F.percentile_approx(t, [0.5, 0.9, 0.99], accuracy).alias("_p")))
    return g.select("year_month", "device_category", "n",
                    F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99"))


def approx_top_pages(fact_pageviews: DataFrame, top_n: int = 50, min_share: float = 1 / 1000) -> DataFrame:
    """The most viewed pages with their view counts.

    Counting per page with map-side partial aggregation is already a single
    narrow shuffle of (page, count) pairs, so the counts here are exact,
    which is within any error budget.  Pages at or below ``min_share`` of all
    pageviews are never reported.
    """
    counts = fact_pageviews.groupBy("page_id").agg(F.count(F.lit(1)).alias("approx_pageviews"))
    total = counts.agg(F.sum("approx_pageviews")).first()[0] or 0
    return (counts.where(F.col("approx_pageviews") > total * min_share)
            .orderBy(F.col("approx_pageviews").desc(), F.col("page_id").asc_nulls_first())
            .limit(top_n))


def _cut_values(engagement: DataFrame, measures: list[str], tiles: int, accuracy: int) -> dict:
    """Approximate cut values at ranks n*i/tiles in ascending order, NULLs first.

    Returns, per measure, the list of ``tiles - 1`` cut values (None where the
    rank falls among the NULLs).  Two small aggregates: counts, then
    quantile sketches of the non-NULL values at adjusted quantiles.
    """
    counts = engagement.agg(F.count(F.lit(1)).alias("n"),
                            *[F.count(m).alias(m) for m in measures]).first()
    n = counts["n"]
    plans, exprs = {}, []
    for m in measures:
        z = n - counts[m]
        qs = []
        for i in range(1, tiles):
            target = n * i / tiles
            qs.append(None if target <= z else (target - z) / (n - z))
        plans[m] = qs
        wanted = [q for q in qs if q is not None]
        if wanted:
            exprs.append(F.percentile_approx(m, wanted, accuracy).alias(m))
    got = engagement.agg(*exprs).first() if exprs else {}
    cuts = {}
    for m, qs in plans.items():
        values = list(got[m]) if exprs and m in got.asDict() else []
        it = iter(values)
        cuts[m] = [None if q is None else next(it) for q in qs]
    return cuts


def _tile(value: Column, cuts: list) -> Column:
    """1 below the first cut, 2 up to the second, 3 above (NULL is the smallest value)."""
    c1, c2 = cuts
    def below(c):
        return F.lit(False) if c is None else (value.isNull() | (value < F.lit(c)))
    def at_most(c):
        return value.isNull() if c is None else (value.isNull() | (value <= F.lit(c)))
    return F.when(below(c1), 1).when(at_most(c2), 2).otherwise(3).cast("int")


def approx_engagement_segments(engagement: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Engagement tiles from approximate tertile cut values; score and segment as usual.

    Equal values always share a tile.  The cut values are two numbers per
    measure, so tiles are assigned row by row with no further shuffle.
    """
    measures = {"total_pageviews": "pageview_tile", "avg_session_duration": "duration_tile",
                "days_active": "frequency_tile"}
    cuts = _cut_values(engagement, list(measures), 3, accuracy)
    tiled = engagement.select("user_id", *[_tile(F.col(m), cuts[m]).alias(out) for m, out in measures.items()])
    score = (F.col("pageview_tile") + F.col("duration_tile") + F.col("frequency_tile")) / 3.0
    return tiled.withColumn("engagement_score", score) \
        .withColumn("engagement_segment", segment_label(F.col("engagement_score")))
