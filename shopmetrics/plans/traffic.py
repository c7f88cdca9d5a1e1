"""Conversion by traffic channel and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.columns import (asc_nf, band, exact_sum, growth_pct, round_half_away, shift_months,
                                           year_month)
from shopmetrics.operators.star import Star, star_sql


def monthly_conversion(star: Star, as_of, months: int = 6) -> DataFrame:
    """Sessions, converting sessions, revenue and rates per channel id and month.

    The NULL channel id is its own group.  No rounding and no threshold.
    """
    since = shift_months(as_of, -months)
    s = star.fact_sessions.where(F.col("date_id") >= F.lit(since))
    grouped = (s.groupBy("traffic_source_id", year_month("date_id").alias("year_month"))
               .agg(F.count_distinct("session_id").alias("sessions"),
                    F.count_distinct(F.when(F.col("transactions") > 0, F.col("session_id")))
                    .alias("converting_sessions"),
                    exact_sum("transaction_revenue").alias("revenue")))
    return grouped.select(
        "traffic_source_id", "year_month", "sessions", "converting_sessions", "revenue",
        F.try_divide(F.col("converting_sessions"), F.col("sessions")).alias("conversion_rate"),
        F.try_divide(F.col("revenue"), F.col("sessions")).alias("revenue_per_session"))


def traffic_conversion_trends(star: Star, as_of, months: int = 6,
                              min_sessions: int = 100) -> DataFrame:
    """Monthly conversion rate per channel with its change and a trend label.

    The change is computed per channel id before the dimension join and the
    session threshold, so a month may compare with one the threshold hides.
    The dimension may hold several rows per id; each repeats the row.
    """
    mc = monthly_conversion(star, as_of, months).where(F.col("traffic_source_id").isNotNull())
    w = Window.partitionBy("traffic_source_id").orderBy("year_month")
    rate = F.col("conversion_rate")
    prev = F.lag("conversion_rate").over(w)
    changed = (mc.withColumn("_prev", prev)
               .withColumn("_pct_change", growth_pct(rate, F.col("_prev"))))
    dims = star.dim_traffic_source.select("traffic_source_id", "source", "medium", "campaign")
    joined = changed.join(dims, "traffic_source_id", "inner").where(F.col("sessions") >= min_sessions)
    joined = joined.orderBy(rate.desc_nulls_last(), *asc_nf("source", "medium", "year_month"))
    pc = F.col("_pct_change")
    return joined.select(
        "year_month", "source", "medium", "campaign", "sessions", "converting_sessions",
        round_half_away(rate * 100).alias("conversion_rate_pct"),
        round_half_away("revenue_per_session").alias("revenue_per_session"),
        round_half_away((rate - F.col("_prev")) * 100).alias("conversion_rate_pct_point_change"),
        round_half_away(pc).alias("conversion_rate_pct_change"),
        band(pc, [(lambda v: v > 15, "Strong Improvement"), (lambda v: v >= 5, "Moderate Improvement"),
                  (lambda v: v >= -5, "Stable"), (lambda v: v >= -15, "Moderate Decline"),
                  (lambda v: v < -15, "Significant Decline")], "First Month Data")
        .alias("conversion_trend"))


# Reference SQL (DuckDB) for the reporting date 2026-03-01, over the raw export.
_MONTHLY_CONVERSION_CTE = """
channel_months AS (
  SELECT traffic_source_id, strftime(date_id, '%Y-%m') AS year_month,
         count(DISTINCT session_id) AS sessions,
         count(DISTINCT CASE WHEN transactions > 0 THEN session_id END) AS converting_sessions,
         sum(transaction_revenue) AS revenue
  FROM fact_sessions WHERE date_id >= DATE '2026-03-01' - INTERVAL 6 MONTH
  GROUP BY 1, 2),
channel_rates AS (
  SELECT *, converting_sessions / sessions AS conversion_rate, revenue / sessions AS revenue_per_session
  FROM channel_months)
"""

MONTHLY_CONVERSION_SQL = star_sql("SELECT * FROM channel_rates", _MONTHLY_CONVERSION_CTE)

TRAFFIC_CONVERSION_TRENDS_SQL = star_sql("""
SELECT year_month, d.source, d.medium, d.campaign, sessions, converting_sessions,
       sign(conversion_rate * 100) * floor(abs(conversion_rate * 100) * 100 + 0.5) / 100 + 0.0
         AS conversion_rate_pct,
       sign(revenue_per_session) * floor(abs(revenue_per_session) * 100 + 0.5) / 100 + 0.0
         AS revenue_per_session,
       sign((conversion_rate - prev) * 100) * floor(abs((conversion_rate - prev) * 100) * 100 + 0.5) / 100
         + 0.0 AS conversion_rate_pct_point_change,
       sign(pc) * floor(abs(pc) * 100 + 0.5) / 100 + 0.0 AS conversion_rate_pct_change,
       CASE WHEN pc > 15 THEN 'Strong Improvement' WHEN pc >= 5 THEN 'Moderate Improvement'
            WHEN pc >= -5 THEN 'Stable' WHEN pc >= -15 THEN 'Moderate Decline'
            WHEN pc < -15 THEN 'Significant Decline' ELSE 'First Month Data' END AS conversion_trend
FROM (SELECT *, CASE WHEN prev > 0 THEN (conversion_rate - prev) / prev * 100 END AS pc
      FROM (SELECT *, lag(conversion_rate) OVER (PARTITION BY traffic_source_id ORDER BY year_month)
                        AS prev
            FROM channel_rates WHERE traffic_source_id IS NOT NULL)) r
JOIN dim_traffic_source d ON r.traffic_source_id = d.traffic_source_id
WHERE sessions >= 100
""", _MONTHLY_CONVERSION_CTE)
