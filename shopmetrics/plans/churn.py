"""Monthly active users, retention, churn and the month's leading source and device."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.columns import month_index, shift_months, year_month
from shopmetrics.operators.star import Star, star_sql


def _label_from_index(idx) -> F.Column:
    """``yyyy-MM`` label of a month index (months since year 0)."""
    year = F.floor(idx / 12).cast("int")
    month = (F.pmod(idx, F.lit(12)) + 1).cast("int")
    return F.format_string("%04d-%02d", year, month)


def active_pairs(star: Star, as_of, months: int = 13) -> DataFrame:
    """Distinct (month, user) pairs with a session since ``as_of - months``."""
    since = shift_months(as_of, -months)
    return (star.fact_sessions.where(F.col("date_id") >= F.lit(since))
            .select(month_index("date_id").alias("m"), "user_id").distinct())


def monthly_retention(star: Star, as_of, months: int = 13) -> DataFrame:
    """Active users per month and how many were also active the calendar month before.

    Each user's active months are ordered with a per-user window (at most
    ``months`` rows per user, so a very active visitor cannot skew it); a user
    is retained in month m when their previous active month is m - 1.
    """
    pairs = active_pairs(star, as_of, months)
    w = Window.partitionBy("user_id").orderBy("m")
    flagged = pairs.withColumn("_ret", F.lag("m").over(w) == F.col("m") - 1)
    counts = flagged.groupBy("m").agg(F.count(F.lit(1)).alias("active_users"),
                                     F.count_if(F.col("_ret")).alias("_retained"))
    prev = counts.select((F.col("m") + 1).alias("m"), F.col("active_users").alias("previous_active_users"))
    joined = counts.join(prev, "m", "left")
    return joined.select(
        _label_from_index(F.col("m")).alias("year_month"), "active_users",
        _label_from_index(F.col("m") - 1).alias("previous_month"),
        "previous_active_users",
        F.when(F.col("previous_active_users").isNotNull(), F.col("_retained")).alias("retained_users"))


def monthly_leaders(star: Star, as_of, months: int = 13) -> DataFrame:
    """Source and device category with the most sessions in each month.

    Sessions count once per (source, medium, device category, country)
    combination they join to.  Distinct sessions are first counted per
    (month, channel id, user), so the dimension joins see one row per user and
    channel per month, then the groups add those counts.
    """
    since = shift_months(as_of, -months)
    s = star.fact_sessions.where((F.col("date_id") >= F.lit(since)) & F.col("traffic_source_id").isNotNull())
    per_user = (s.groupBy(year_month("date_id").alias("year_month"), "traffic_source_id", "user_id")
                .agg(F.count_distinct("session_id").alias("_n")))
    channels = star.dim_traffic_source.select("traffic_source_id", "source", "medium").distinct()
    places = star.dim_user.select("user_id", "device_category", "country").distinct()
    joined = per_user.join(channels, "traffic_source_id").join(places, "user_id")
    context = (joined.groupBy("year_month", "source", "medium", "device_category", "country")
               .agg(F.sum("_n").alias("sessions")))

    def leader(col: str, out: str) -> DataFrame:
        totals = context.groupBy("year_month", col).agg(F.sum("sessions").alias("_s"))
        w = Window.partitionBy("year_month").orderBy(F.col("_s").desc(), F.col(col).asc_nulls_first())
        return (totals.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
                .select("year_month", F.col(col).alias(out)))

    return leader("source", "top_traffic_source").join(
        leader("device_category", "top_device_category"), "year_month", "full")


def monthly_churn(star: Star, as_of, months: int = 13) -> DataFrame:
    """Churn, retention and growth by month, with trend, rolling mean and leaders."""
    ret = monthly_retention(star, as_of, months).where(F.col("previous_active_users").isNotNull())
    p, c, k = F.col("previous_active_users"), F.col("active_users"), F.col("retained_users")
    base = ret.select(
        F.col("year_month").alias("current_month"), "previous_month",
        p.alias("previous_active_users"), c.alias("current_active_users"), k.alias("retained_users"),
        (p - k).alias("churned_users"), ((p - k) / p).alias("churn_rate"), (k / p).alias("retention_rate"),
        (c - k).alias("new_users"), ((c - p) / p).alias("growth_rate"))
    # One row per month (about ``months`` rows): a global ordered window is fine here.
    w = Window.orderBy("current_month")
    prev = F.lag("churn_rate").over(w)
    rate = F.col("churn_rate")
    trended = base.withColumn(
        "churn_trend",
        F.when(prev < rate, "Increasing Churn").when(prev > rate, "Decreasing Churn").otherwise("Stable Churn"),
    ).withColumn("rolling_avg_churn_rate", F.avg("churn_rate").over(w.rowsBetween(-2, 0)))
    leaders = monthly_leaders(star, as_of, months).withColumnRenamed("year_month", "current_month")
    return trended.join(leaders, "current_month", "left").orderBy("current_month")


# Reference SQL (DuckDB) for the reporting date 2026-03-01, over the raw export.
_RETENTION_CTE = """
active_pairs AS (
  SELECT DISTINCT year(date_id) * 12 + month(date_id) - 1 AS m, user_id
  FROM fact_sessions WHERE date_id >= DATE '2026-03-01' - INTERVAL 13 MONTH),
month_counts AS (SELECT m, count(*) AS active_users FROM active_pairs GROUP BY m),
retained AS (
  SELECT a.m, count(*) AS n FROM active_pairs a JOIN active_pairs b
    ON a.user_id = b.user_id AND a.m = b.m + 1 GROUP BY a.m),
retention AS (
  SELECT printf('%04d-%02d', c.m // 12, c.m % 12 + 1) AS year_month, c.active_users,
         printf('%04d-%02d', (c.m - 1) // 12, (c.m - 1) % 12 + 1) AS previous_month,
         p.active_users AS previous_active_users,
         CASE WHEN p.active_users IS NOT NULL THEN coalesce(r.n, 0) END AS retained_users
  FROM month_counts c LEFT JOIN month_counts p ON p.m = c.m - 1 LEFT JOIN retained r ON r.m = c.m),
context AS (
  SELECT strftime(fs.date_id, '%Y-%m') AS year_month, d.source, d.medium, u.device_category,
         u.country, count(DISTINCT fs.session_id) AS sessions
  FROM fact_sessions fs
  JOIN dim_traffic_source d ON fs.traffic_source_id = d.traffic_source_id
  JOIN dim_user u ON fs.user_id = u.user_id
  WHERE fs.date_id >= DATE '2026-03-01' - INTERVAL 13 MONTH
  GROUP BY 1, 2, 3, 4, 5),
top_sources AS (
  SELECT year_month, source FROM (
    SELECT year_month, source, row_number() OVER (PARTITION BY year_month
             ORDER BY sum(sessions) DESC, source NULLS FIRST) AS rn
    FROM context GROUP BY year_month, source) WHERE rn = 1),
top_devices AS (
  SELECT year_month, device_category FROM (
    SELECT year_month, device_category, row_number() OVER (PARTITION BY year_month
             ORDER BY sum(sessions) DESC, device_category NULLS FIRST) AS rn
    FROM context GROUP BY year_month, device_category) WHERE rn = 1),
leaders AS (
  SELECT coalesce(s.year_month, d.year_month) AS year_month, s.source AS top_traffic_source,
         d.device_category AS top_device_category
  FROM top_sources s FULL JOIN top_devices d ON s.year_month = d.year_month)
"""

MONTHLY_RETENTION_SQL = star_sql("SELECT * FROM retention", _RETENTION_CTE)
MONTHLY_LEADERS_SQL = star_sql("SELECT * FROM leaders", _RETENTION_CTE)

MONTHLY_CHURN_SQL = star_sql("""
SELECT r.*,
       CASE WHEN lag(churn_rate) OVER w < churn_rate THEN 'Increasing Churn'
            WHEN lag(churn_rate) OVER w > churn_rate THEN 'Decreasing Churn'
            ELSE 'Stable Churn' END AS churn_trend,
       avg(churn_rate) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_avg_churn_rate,
       l.top_traffic_source, l.top_device_category
FROM (SELECT year_month AS current_month, previous_month, previous_active_users,
             active_users AS current_active_users, retained_users,
             previous_active_users - retained_users AS churned_users,
             (previous_active_users - retained_users) / previous_active_users AS churn_rate,
             retained_users / previous_active_users AS retention_rate,
             active_users - retained_users AS new_users,
             (active_users - previous_active_users) / previous_active_users AS growth_rate
      FROM retention WHERE previous_active_users IS NOT NULL) r
LEFT JOIN leaders l ON l.year_month = r.current_month
WINDOW w AS (ORDER BY r.current_month)
""", _RETENTION_CTE)
