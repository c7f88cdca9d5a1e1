"""How daily figures change as late and restated visits land."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.columns import micros_sum, parse_visit_date
from shopmetrics.sources.export import VALID_VISITS_CTE, VISIT_KEY

AGES = (2, 7, 14, 30, 60)


def kpi_revisions(export: DataFrame, ages: tuple[int, ...] = AGES) -> DataFrame:
    """Each visit date's figures as they were known at midnight UTC some days later.

    A version of a visit is known from its landing until the next one's. It
    counts at every age whose time lies in between, so one shuffle by visit
    answers all ages. Copies end when they begin and count nothing.
    ``session_share`` compares with the sessions known today.
    """
    following = F.lead("export_ts").over(Window.partitionBy(*VISIT_KEY).orderBy("export_ts"))
    rows = export.select(*VISIT_KEY, "export_ts", parse_visit_date("date").alias("date_id"), F.col("totals.timeOnSite").alias("time"),
                         F.col("totals.transactionRevenue").alias("micros"))
    rows = rows.withColumn("until", following).where("date_id is not null")

    def known(age):
        at = F.date_add("date_id", age).cast("timestamp_ntz")
        return (F.col("export_ts") < at) & (F.col("until").isNull() | (F.col("until") >= at))

    today = -1
    held = F.array_compact(F.array(*(F.when(known(F.lit(age)), F.lit(age)) for age in ages), F.when(F.col("until").isNull(), F.lit(today))))
    sums = rows.withColumn("age_days", F.explode(held)).groupBy("date_id", "age_days").agg(
        F.count(F.lit(1)).alias("sessions"), F.coalesce(F.sum("time"), F.lit(0)).alias("time_on_site"), micros_sum("micros", zero_when_empty=True).alias("revenue"))
    # At most a row per age and date.
    now = F.max(F.when(F.col("age_days") == today, F.col("sessions"))).over(Window.partitionBy("date_id"))
    return sums.withColumn("session_share", F.col("sessions") / now).where(F.col("age_days") != today)


KPI_REVISIONS_SQL = "WITH " + VALID_VISITS_CTE + """,
rows AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS day FROM visit_export),
asked AS (SELECT DISTINCT fullVisitorId, visitId, day AS date_id, age AS age_days, day + to_days(CAST(age AS INTEGER)) AS at
          FROM rows, unnest([2, 7, 14, 30, 60]) t(age) WHERE day IS NOT NULL),
known AS (SELECT DISTINCT ON (date_id, age_days, fullVisitorId, visitId) date_id, age_days, totals, day
          FROM asked a JOIN rows r USING (fullVisitorId, visitId) WHERE r.export_ts < a.at
          ORDER BY date_id, age_days, fullVisitorId, visitId, export_ts DESC)
, now AS (SELECT date_id, count(*) AS n FROM valid_visits GROUP BY date_id)
SELECT date_id, CAST(age_days AS INTEGER) AS age_days, count(*) AS sessions, CAST(coalesce(sum(totals.timeOnSite), 0) AS BIGINT) AS time_on_site,
       coalesce(sum(totals.transactionRevenue), 0) / 1000000 AS revenue,
       count(*) / any_value(n) AS session_share
FROM known LEFT JOIN now USING (date_id) WHERE day = date_id GROUP BY ALL
"""
