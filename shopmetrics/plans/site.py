"""Site, funnel and traffic analyses over the current, date-valid visits.

Most of these read one visit row at a time: per-visit facts about the hits
(reached a funnel step, landing page, depth) come from higher-order array
functions on the nested ``hits`` array, so the hits are never flattened and
the only shuffle is the final aggregation, with map-side partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.columns import (MICROS, local_day_of_week, local_hour, micros_sum,
                                           page_section, quarter_label, session_id, year_month)
from shopmetrics.functions.text import search_term

# The shop reports in UTC-8.
REPORTING_OFFSET_HOURS = -8


def _has_action(code: str) -> Column:
    return F.coalesce(F.exists("hits", lambda h: h["eCommerceAction"]["action_type"] == code), F.lit(False))


def _converted() -> Column:
    return F.coalesce(F.col("totals.transactions") > 0, F.lit(False))


def _revenue() -> Column:
    return micros_sum("totals.transactionRevenue", zero_when_empty=True)


def daily_site_kpis(visits: DataFrame) -> DataFrame:
    """Per visit date: sessions, users, new sessions, pageviews, bounces, transactions, revenue."""
    t = F.col("totals")
    return visits.groupBy("date_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("fullVisitorId").alias("users"),
        F.count_if(t["newVisits"] == 1).alias("new_sessions"),
        F.coalesce(F.sum(t["pageviews"]), F.lit(0)).alias("pageviews"),
        F.coalesce(F.sum(t["bounces"]), F.lit(0)).alias("bounces"),
        F.coalesce(F.sum(t["transactions"]), F.lit(0)).alias("transactions"),
        _revenue().alias("revenue"))


def shopping_funnel(visits: DataFrame) -> DataFrame:
    """Per month: visits reaching product view, add to cart, checkout and purchase."""
    steps = visits.select(year_month("date_id").alias("year_month"),
                          _has_action("2").alias("v"), _has_action("3").alias("a"),
                          _has_action("5").alias("c"), _has_action("6").alias("p"))
    g = steps.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("v").alias("viewed"),
        F.count_if("a").alias("added"), F.count_if("c").alias("checked_out"),
        F.count_if("p").alias("purchased"))
    return g.select("*",
                    F.try_divide(F.col("added"), F.col("viewed")).alias("view_to_cart"),
                    F.try_divide(F.col("checked_out"), F.col("added")).alias("cart_to_checkout"),
                    F.try_divide(F.col("purchased"), F.col("checked_out")).alias("checkout_to_purchase"))


def cart_abandonment(visits: DataFrame) -> DataFrame:
    """Per month and device: cart sessions, those without purchase, and the value left behind."""
    cart_products = F.flatten(F.transform(
        F.filter("hits", lambda h: h["eCommerceAction"]["action_type"] == "3"),
        lambda h: F.coalesce(h["product"], F.array())))
    values = F.filter(F.transform(cart_products, lambda p: p["productPrice"] * p["productQuantity"]),
                      lambda x: x.isNotNull())
    per_visit = (visits.where(_has_action("3"))
                 .select(year_month("date_id").alias("year_month"),
                         F.col("device.deviceCategory").alias("device_category"),
                         (~_has_action("6")).alias("abandoned"),
                         F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x).alias("_value"),
                         F.size(values).alias("_n")))
    g = per_visit.groupBy("year_month", "device_category").agg(
        F.count(F.lit(1)).alias("cart_sessions"), F.count_if("abandoned").alias("abandoned"),
        F.sum(F.when(F.col("abandoned") & (F.col("_n") > 0), F.col("_value"))).alias("_value"))
    return g.select("year_month", "device_category", "cart_sessions", "abandoned",
                    (F.col("abandoned") / F.col("cart_sessions")).alias("abandonment_rate"),
                    (F.col("_value") / float(MICROS)).alias("abandoned_value"))


def landing_page_performance(visits: DataFrame) -> DataFrame:
    """Per landing page: entrances, bounces, bounce rate, converting visits and revenue."""
    entrances = F.filter("hits", lambda h: F.coalesce(h["isEntrance"], F.lit(False)))
    first = F.array_min(F.transform(entrances, lambda h: F.struct(
        h["hitNumber"].alias("n"), h["page"]["pagePath"].alias("path"))))
    landed = visits.select(first.alias("_landing"), "totals").where(F.col("_landing").isNotNull())
    g = landed.groupBy(F.col("_landing.path").alias("page_path")).agg(
        F.count(F.lit(1)).alias("entrances"),
        F.count_if(F.col("totals.bounces") == 1).alias("bounces"),
        F.count_if(_converted()).alias("conversions"),
        _revenue().alias("revenue"))
    return g.select("page_path", "entrances", "bounces",
                    (F.col("bounces") / F.col("entrances")).alias("bounce_rate"),
                    "conversions", "revenue")


def exit_page_rates(fact_pageviews: DataFrame) -> DataFrame:
    """Per page: pageviews, exits, exit rate and distinct visits."""
    g = fact_pageviews.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("pageviews"),
        F.count_if(F.col("is_exit")).alias("exits"),
        F.count_distinct("session_id").alias("sessions"))
    return g.select("page_id", "pageviews", "exits",
                    (F.col("exits") / F.col("pageviews")).alias("exit_rate"), "sessions")


def page_section_traffic(fact_pageviews: DataFrame) -> DataFrame:
    """Per month and site section: pageviews, visits and users."""
    return (fact_pageviews
            .groupBy(year_month("date_id").alias("year_month"), page_section("page_id").alias("page_section"))
            .agg(F.count(F.lit(1)).alias("pageviews"),
                 F.count_distinct("session_id").alias("sessions"),
                 F.count_distinct("user_id").alias("users")))


def site_search_terms(visits: DataFrame) -> DataFrame:
    """Internal search terms: searches, searching visits and the share of them that buy."""
    hits = (visits.select(session_id().alias("session_id"), _converted().alias("_conv"),
                          F.explode("hits").alias("h"))
            .where((F.col("h.type") == "PAGE") & F.col("h.page.searchKeyword").isNotNull())
            .select("session_id", "_conv", search_term(F.col("h.page.searchKeyword")).alias("term"))
            .where(F.col("term") != ""))
    g = hits.groupBy("term").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct(F.when(F.col("_conv"), F.col("session_id"))).alias("converting_sessions"))
    return g.select("*", (F.col("converting_sessions") / F.col("sessions")).alias("conversion_rate"))


def device_geo_mix(visits: DataFrame) -> DataFrame:
    """Per month, device category and country: visits, visitors and revenue."""
    return visits.groupBy(year_month("date_id").alias("year_month"),
                          F.col("device.deviceCategory").alias("device_category"),
                          F.col("geoNetwork.country").alias("country")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("fullVisitorId").alias("users"),
        _revenue().alias("revenue"))


def new_vs_returning(visits: DataFrame) -> DataFrame:
    """Per month: visits, conversions, revenue and mean pageviews of new versus returning visits."""
    kind = F.when(F.col("totals.newVisits") == 1, "new").otherwise("returning")
    return visits.groupBy(year_month("date_id").alias("year_month"), kind.alias("visitor_type")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(_converted()).alias("conversions"),
        _revenue().alias("revenue"),
        F.avg(F.coalesce(F.col("totals.pageviews"), F.lit(0))).alias("avg_pageviews"))


def weekday_hour_traffic(visits: DataFrame, offset_hours: int = REPORTING_OFFSET_HOURS) -> DataFrame:
    """Visits and conversions by weekday and hour of the local visit start."""
    start = F.col("visitStartTime")
    return visits.groupBy(local_day_of_week(start, offset_hours).alias("day_of_week"),
                          local_hour(start, offset_hours).alias("hour")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(_converted()).alias("conversions"))


DEPTH_BUCKETS = [(0, 0, "0"), (1, 1, "1"), (2, 2, "2"), (3, 5, "3-5"), (6, 10, "6-10"),
                 (11, 20, "11-20"), (21, 50, "21-50")]


def session_depth_histogram(visits: DataFrame) -> DataFrame:
    """Visits by number of hits in buckets, with share and conversions per bucket."""
    depth = F.coalesce(F.size("hits"), F.lit(0))
    bucket = None
    for low, high, label in DEPTH_BUCKETS:
        cond = depth.between(low, high)
        bucket = F.when(cond, label) if bucket is None else bucket.when(cond, label)
    bucket = bucket.otherwise("51+")
    g = visits.groupBy(bucket.alias("depth_bucket")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(_converted()).alias("conversions"))
    # At most eight rows: the total is a window over the bucket rows.
    total = F.sum("sessions").over(Window.partitionBy())
    return g.select("depth_bucket", "sessions", (F.col("sessions") / total).alias("share"), "conversions")


def channel_revenue_share(visits: DataFrame) -> DataFrame:
    """Per quarter, source and medium: visits and revenue, with shares of the quarter."""
    g = visits.groupBy(quarter_label("date_id").alias("quarter"),
                       F.col("trafficSource.source").alias("source"),
                       F.col("trafficSource.medium").alias("medium")).agg(
        F.count(F.lit(1)).alias("sessions"), _revenue().alias("revenue"))
    # One row per channel and quarter: a per-quarter window over that small table.
    q = Window.partitionBy("quarter")
    return g.select("quarter", "source", "medium", "sessions", "revenue",
                    (F.col("sessions") / F.sum("sessions").over(q)).alias("session_share"),
                    F.try_divide(F.col("revenue"), F.nullif(F.sum("revenue").over(q), F.lit(0.0)))
                    .alias("revenue_share"))


def time_to_purchase(visits: DataFrame) -> DataFrame:
    """Per medium: converting visits and lower-median, mean and max seconds to first purchase."""
    purchase_times = F.transform(F.filter("hits", lambda h: h["eCommerceAction"]["action_type"] == "6"),
                                 lambda h: h["time"])
    per_visit = (visits.where(_has_action("6"))
                 .select(F.col("trafficSource.medium").alias("medium"),
                         (F.array_min(purchase_times) / 1000.0).alias("seconds")))
    return per_visit.groupBy("medium").agg(
        F.count(F.lit(1)).alias("converting_sessions"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds)").alias("median_seconds"),
        F.avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"))


# Reference SQL (DuckDB) over the raw export; flattens hits with UNNEST and
# aggregates, independently of the array functions used above.
_VISIT_FLAGS_CTE = """
visit_actions AS (
  SELECT v.fullVisitorId, v.visitId,
         bool_or(h.eCommerceAction.action_type = '2') AS a2,
         bool_or(h.eCommerceAction.action_type = '3') AS a3,
         bool_or(h.eCommerceAction.action_type = '5') AS a5,
         bool_or(h.eCommerceAction.action_type = '6') AS a6,
         min(h.time) FILTER (WHERE h.eCommerceAction.action_type = '6') AS first_purchase_ms
  FROM valid_visits v, unnest(v.hits) AS t(h) GROUP BY 1, 2),
flagged AS (
  SELECT v.*, coalesce(a.a2, false) AS a2, coalesce(a.a3, false) AS a3, coalesce(a.a5, false) AS a5,
         coalesce(a.a6, false) AS a6, a.first_purchase_ms,
         coalesce(v.totals.transactions > 0, false) AS converted
  FROM valid_visits v LEFT JOIN visit_actions a USING (fullVisitorId, visitId))
"""


def _sql(select: str) -> str:
    from shopmetrics.operators.star import star_sql

    return star_sql(select, _VISIT_FLAGS_CTE)


DAILY_SITE_KPIS_SQL = _sql("""
SELECT date_id, count(*) AS sessions, count(DISTINCT fullVisitorId) AS users,
       count(*) FILTER (WHERE totals.newVisits = 1) AS new_sessions,
       CAST(coalesce(sum(totals.pageviews), 0) AS BIGINT) AS pageviews,
       CAST(coalesce(sum(totals.bounces), 0) AS BIGINT) AS bounces,
       CAST(coalesce(sum(totals.transactions), 0) AS BIGINT) AS transactions,
       coalesce(sum(totals.transactionRevenue), 0) / 1000000 AS revenue
FROM valid_visits GROUP BY date_id
""")

SHOPPING_FUNNEL_SQL = _sql("""
SELECT year_month, sessions, viewed, added, checked_out, purchased,
       added / NULLIF(viewed, 0) AS view_to_cart, checked_out / NULLIF(added, 0) AS cart_to_checkout,
       purchased / NULLIF(checked_out, 0) AS checkout_to_purchase
FROM (SELECT strftime(date_id, '%Y-%m') AS year_month, count(*) AS sessions,
             count(*) FILTER (WHERE a2) AS viewed, count(*) FILTER (WHERE a3) AS added,
             count(*) FILTER (WHERE a5) AS checked_out, count(*) FILTER (WHERE a6) AS purchased
      FROM flagged GROUP BY 1)
""")

CART_ABANDONMENT_SQL = _sql("""
SELECT year_month, device_category, count(*) AS cart_sessions,
       count(*) FILTER (WHERE NOT a6) AS abandoned,
       count(*) FILTER (WHERE NOT a6) / count(*) AS abandonment_rate,
       sum(cart_value) FILTER (WHERE NOT a6) / 1000000 AS abandoned_value
FROM (SELECT f.fullVisitorId, f.visitId, strftime(f.date_id, '%Y-%m') AS year_month,
             f.device.deviceCategory AS device_category, f.a6,
             (SELECT sum(p.productPrice * p.productQuantity)
              FROM unnest(f.hits) AS t(h), unnest(h.product) AS u(p)
              WHERE h.eCommerceAction.action_type = '3') AS cart_value
      FROM flagged f WHERE f.a3)
GROUP BY 1, 2
""")

LANDING_PAGE_PERFORMANCE_SQL = _sql("""
SELECT page_path, count(*) AS entrances, count(*) FILTER (WHERE totals.bounces = 1) AS bounces,
       count(*) FILTER (WHERE totals.bounces = 1) / count(*) AS bounce_rate,
       count(*) FILTER (WHERE converted) AS conversions,
       coalesce(sum(totals.transactionRevenue), 0) / 1000000 AS revenue
FROM (SELECT f.*, e.page_path FROM flagged f JOIN (
        SELECT fullVisitorId, visitId, page_path FROM (
          SELECT v.fullVisitorId, v.visitId, h.page.pagePath AS page_path,
                 row_number() OVER (PARTITION BY v.fullVisitorId, v.visitId
                                    ORDER BY h.hitNumber, h.page.pagePath NULLS FIRST) AS rn
          FROM valid_visits v, unnest(v.hits) AS t(h) WHERE h.isEntrance) WHERE rn = 1) e
      USING (fullVisitorId, visitId))
GROUP BY page_path
""")

EXIT_PAGE_RATES_SQL = _sql("""
SELECT page_id, count(*) AS pageviews, count(*) FILTER (WHERE is_exit) AS exits,
       count(*) FILTER (WHERE is_exit) / count(*) AS exit_rate, count(DISTINCT session_id) AS sessions
FROM fact_pageviews GROUP BY page_id
""")

PAGE_SECTION_TRAFFIC_SQL = _sql("""
SELECT strftime(date_id, '%Y-%m') AS year_month,
       CASE WHEN starts_with(page_id, '/') THEN regexp_extract(page_id, '^/([^/?]*)', 1) END AS page_section,
       count(*) AS pageviews, count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users
FROM fact_pageviews GROUP BY 1, 2
""")

DEVICE_GEO_MIX_SQL = _sql("""
SELECT strftime(date_id, '%Y-%m') AS year_month, device.deviceCategory AS device_category,
       geoNetwork.country AS country, count(*) AS sessions, count(DISTINCT fullVisitorId) AS users,
       coalesce(sum(totals.transactionRevenue), 0) / 1000000 AS revenue
FROM valid_visits GROUP BY 1, 2, 3
""")

NEW_VS_RETURNING_SQL = _sql("""
SELECT strftime(date_id, '%Y-%m') AS year_month,
       CASE WHEN totals.newVisits = 1 THEN 'new' ELSE 'returning' END AS visitor_type,
       count(*) AS sessions, count(*) FILTER (WHERE converted) AS conversions,
       coalesce(sum(totals.transactionRevenue), 0) / 1000000 AS revenue,
       avg(coalesce(totals.pageviews, 0)) AS avg_pageviews
FROM flagged GROUP BY 1, 2
""")

WEEKDAY_HOUR_TRAFFIC_SQL = _sql("""
SELECT strftime(local_start, '%A') AS day_of_week, CAST(hour(local_start) AS INTEGER) AS hour,
       count(*) AS sessions, count(*) FILTER (WHERE converted) AS conversions
FROM (SELECT *, make_timestamp((visitStartTime - 8 * 3600) * 1000000) AS local_start FROM flagged)
GROUP BY 1, 2
""")

SESSION_DEPTH_HISTOGRAM_SQL = _sql("""
SELECT depth_bucket, count(*) AS sessions, count(*) / sum(count(*)) OVER () AS share,
       count(*) FILTER (WHERE converted) AS conversions
FROM (SELECT *, CASE WHEN depth = 0 THEN '0' WHEN depth = 1 THEN '1' WHEN depth = 2 THEN '2'
                     WHEN depth <= 5 THEN '3-5' WHEN depth <= 10 THEN '6-10' WHEN depth <= 20 THEN '11-20'
                     WHEN depth <= 50 THEN '21-50' ELSE '51+' END AS depth_bucket
      FROM (SELECT *, coalesce(len(hits), 0) AS depth FROM flagged))
GROUP BY depth_bucket
""")

CHANNEL_REVENUE_SHARE_SQL = _sql("""
SELECT quarter, source, medium, sessions, revenue,
       sessions / sum(sessions) OVER (PARTITION BY quarter) AS session_share,
       revenue / NULLIF(sum(revenue) OVER (PARTITION BY quarter), 0) AS revenue_share
FROM (SELECT CAST(year(date_id) AS VARCHAR) || '-Q' || CAST(quarter(date_id) AS VARCHAR) AS quarter,
             trafficSource.source AS source, trafficSource.medium AS medium, count(*) AS sessions,
             coalesce(sum(totals.transactionRevenue), 0) / 1000000 AS revenue
      FROM valid_visits GROUP BY 1, 2, 3)
""")

TIME_TO_PURCHASE_SQL = _sql("""
SELECT medium, count(*) AS converting_sessions,
       max(seconds) FILTER (WHERE rn = CAST(ceil(n / 2.0) AS BIGINT)) AS median_seconds,
       avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM (SELECT trafficSource.medium AS medium, first_purchase_ms / 1000.0 AS seconds,
             row_number() OVER (PARTITION BY trafficSource.medium ORDER BY first_purchase_ms NULLS LAST) AS rn,
             count(first_purchase_ms) OVER (PARTITION BY trafficSource.medium) AS n
      FROM flagged WHERE a6)
GROUP BY medium
""")
