"""A restatement that moves a day's only visit elsewhere empties that day everywhere."""

import datetime as dt

from pyspark.sql import functions as F

from shopmetrics import jobs
from shopmetrics.plans.incremental import IncrementalStar
from shopmetrics.session import scratch_path
from shopmetrics.sources import tables
from shopmetrics.streaming import visits as visit_stream
from tests.visits import frame, hit, visit

# Made-up visits: "a" is the only visit on 2025-03-04 and is later restated with no date.
FIRST = [visit("a", 1, "20250304", hits=[hit(1)], export_ts=dt.datetime(2025, 3, 5)),
         visit("b", 2, "20250305", hits=[hit(1)], export_ts=dt.datetime(2025, 3, 6))]
RESTATED = [visit("a", 1, None, hits=[hit(1)], export_ts=dt.datetime(2025, 3, 8), start=FIRST[0][3])]


def test_incremental_star_drops_the_emptied_day(spark):
    root = scratch_path(spark, "restated")
    star = IncrementalStar(root)
    export = frame(spark, FIRST + RESTATED)
    star.refresh(export, dt.datetime(2025, 3, 7))
    assert tables.read_table(spark, root, "fact_sessions").count() == 2
    star.refresh(export)
    sessions = tables.read_table(spark, root, "fact_sessions")
    assert [r.user_id for r in sessions.collect()] == ["b"]
    assert [str(r.date_id) for r in tables.read_table(spark, root, "dim_date").collect()] == ["2025-03-05"]
    quarantined = tables.read_table(spark, root, "quarantine_invalid_visits").collect()
    assert [(r.fullVisitorId, r.reason) for r in quarantined] == [("a", "null_date")]


def test_stream_outputs_drop_the_emptied_day(spark):
    root = scratch_path(spark, "restated-stream")
    job = visit_stream.VisitStreamJob(root, daily_kpis=True, hourly_traffic=True)
    job(frame(spark, FIRST), 0)
    job(frame(spark, RESTATED), 1)
    kpis = visit_stream.final_daily_kpis(spark, job).collect()
    assert [(str(r.date_id), r.sessions) for r in kpis] == [("2025-03-05", 1)]
    hourly = visit_stream.final_hourly_traffic(spark, job).collect()
    assert sum(r.sessions for r in hourly) == 1
    current = visit_stream.final_current_visits(spark, job)
    assert {(r.fullVisitorId, r.date_valid) for r in current.collect()} == {("a", False), ("b", True)}
