"""Days on which a traffic channel behaves unlike the same weekdays before."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.columns import as_date, shift_months
from shopmetrics.operators.star import star_sql

MEASURES = ("sessions", "transactions")


def _median(values: Column, size: int) -> Column:
    """Median of an array of a known size: the mean of the middle two if that is even."""
    ordered = F.sort_array(values)
    return (F.get(ordered, F.lit((size - 1) // 2)) + F.get(ordered, F.lit(size // 2))) / 2.0


def traffic_anomalies(visits: DataFrame, as_of, months: int = 6, weeks: int = 8) -> DataFrame:
    """Score each day of the ``months`` before ``as_of`` per channel and measure.

    A day is compared with the median of the same weekday in the ``weeks``
    before, in units of their median distance from it (1 at least). Visits
    are summed per day first; then a channel is one row with as many numbers
    as there are days. Days without visits count as 0, so a channel that falls
    silent scores below 0.
    """
    as_of = as_date(as_of)
    first = shift_months(as_of, -months)
    start, end = first - _dt.timedelta(weeks=weeks), as_of - _dt.timedelta(days=1)
    last = (end - start).days
    daily = (visits.where(F.col("date_id").between(F.lit(start), F.lit(end)))
             .groupBy(F.col("trafficSource.source").alias("source"), F.col("trafficSource.medium").alias("medium"),
                      F.datediff("date_id", F.lit(start)).alias("day"))
             .agg(F.count(F.lit(1)).alias("sessions"), F.sum(F.coalesce("totals.transactions", F.lit(0))).alias("transactions")))
    channels = daily.groupBy("source", "medium").agg(
        F.map_from_entries(F.collect_list(F.struct("day", F.struct(*MEASURES)))).alias("known"))

    def series(measure: str) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(last)),
                           lambda day: F.coalesce(F.try_element_at("known", day)[measure], F.lit(0).cast("long")))

    rows = channels.select("source", "medium", F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), series(m).alias("values")) for m in MEASURES])))
    days = rows.select("*", F.explode(F.sequence(F.lit(7 * weeks), F.lit(last))).alias("day"))
    earlier = days.select("*", F.transform(F.sequence(F.lit(1), F.lit(weeks)), lambda week: F.get("values", F.col("day") - week * 7)).alias("earlier"))
    expected = earlier.withColumn("expected", _median(F.col("earlier"), weeks))
    spread = expected.withColumn("spread", _median(F.transform("earlier", lambda value: F.abs(value - F.col("expected"))), weeks))
    return spread.select(F.date_add(F.lit(start), F.col("day")).alias("date_id"), "source", "medium", "measure",
                         F.get("values", F.col("day")).alias("actual"), "expected", "spread",
                         ((F.get("values", F.col("day")) - F.col("expected")) / F.greatest("spread", F.lit(1.0))).alias("score"))


TRAFFIC_ANOMALIES_SQL = star_sql("""
SELECT date_id, source, medium, measure, actual, expected, spread, (actual - expected) / greatest(spread, 1) AS score
FROM (SELECT *, list_aggregate(list_transform(earlier, lambda x: abs(x - expected)), 'median') AS spread
      FROM (SELECT a.date_id, a.source, a.medium, a.measure, a.value AS actual, median(b.value) AS expected, list(b.value) AS earlier
            FROM series a JOIN series b ON a.measure = b.measure AND a.source IS NOT DISTINCT FROM b.source
              AND a.medium IS NOT DISTINCT FROM b.medium AND a.date_id - b.date_id BETWEEN 7 AND 56 AND (a.date_id - b.date_id) % 7 = 0
            WHERE a.date_id >= DATE '2025-09-01' GROUP BY 1, 2, 3, 4, 5))
""", """
daily AS (
  SELECT trafficSource.source AS source, trafficSource.medium AS medium, date_id, count(*) AS sessions,
         sum(coalesce(totals.transactions, 0)) AS transactions
  FROM valid_visits WHERE date_id BETWEEN DATE '2025-07-07' AND DATE '2026-02-28' GROUP BY 1, 2, 3),
grid AS (
  SELECT source, medium, measure, CAST(d AS DATE) AS date_id
  FROM (SELECT DISTINCT source, medium FROM daily), (VALUES ('sessions'), ('transactions')) AS m(measure),
       unnest(generate_series(DATE '2025-07-07', DATE '2026-02-28', INTERVAL 1 DAY)) AS t(d)),
series AS (
  SELECT g.*, CAST(coalesce(CASE measure WHEN 'sessions' THEN d.sessions ELSE d.transactions END, 0) AS BIGINT) AS value
  FROM grid g LEFT JOIN daily d ON g.date_id = d.date_id AND g.source IS NOT DISTINCT FROM d.source
    AND g.medium IS NOT DISTINCT FROM d.medium)
""")
