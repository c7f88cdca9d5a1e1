"""Facts with one profile each, visitors who leave every table, and rollups of stored sketches."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shopmetrics import jobs
from shopmetrics.plans import approx, model, profiles, retention
from shopmetrics.session import scratch_path
from shopmetrics.sources.tables import Tables
from tests.frames import assert_same_rows, duckdb_rows
from tests.test_stored_tables import Stopped, rows, stop_after
from tests.visits import frame, hit, product, visit


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_each_fact_has_the_profile_of_its_visit(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    found = jobs.star_profile_join(spark, data_dir)
    columns, expected = duckdb_rows(data_dir, profiles.SESSION_PROFILES_SQL)
    assert_same_rows(found.where("fact_table = 'fact_sessions'").select(*columns), columns, expected)
    counts = {r.fact_table: r["count"] for r in found.groupBy("fact_table").count().collect()}
    assert counts == {name: getattr(jobs, name)(spark, data_dir).count() for name in profiles.FACT_IDS}


def test_profiles_within_one_second_take_the_last_version(spark):
    # Made-up visits of one visitor.
    seen = [("desktop", 10), ("mobile", 20), ("desktop", 20), ("mobile", 20), ("mobile", 9000), ("desktop", 9001)]
    export = frame(spark, [visit("v", n, "20250101", start=start, device=device) for n, (device, start) in enumerate(seen)])
    versions = profiles.visit_versions(export)
    history = sorted((r.version, r.device_category, r.visits, r.valid_from.isoformat()[11:], r.valid_to is None)
                     for r in profiles.profile_history(versions).collect())
    assert history == [(1, "desktop", 1, "00:00:10", False), (2, "mobile", 1, "00:00:20", False), (3, "desktop", 1, "00:00:20", False),
                       (4, "mobile", 2, "00:00:20", False), (5, "desktop", 1, "02:30:01", True)]
    assert [r.profile_version for r in profiles.profile_at_visit(versions).orderBy("session_id").collect()] == [1, 4, 4, 4, 4, 5]


def test_expired_visitors_leave_every_table(spark, monkeypatch):
    # Made-up visits: "old" shares a browser with "new", but alone has its city and product; "back" returned.
    buy = lambda sku: [hit(1, action="6", tx=("t", 1), products=[product(sku, 1, 1, 1)])]
    day = lambda *d: int(dt.datetime(*d, tzinfo=dt.timezone.utc).timestamp())
    rows_in = [visit("old", 1, "20250105", hits=buy("A"), city="Oslo", start=day(2025, 1, 5)), visit("old", 2, None, start=day(2025, 1, 6)),
               visit("new", 3, "20250105", hits=buy("B"), start=day(2025, 1, 5)), visit("new", 4, "20250301", start=day(2025, 3, 1)),
               visit("back", 5, "20250105", hits=buy("B"), start=day(2025, 1, 5)), visit("back", 6, "bad", start=day(2025, 2, 1))]
    export, root = frame(spark, [*rows_in, rows_in[0]]), scratch_path(spark, "retention")
    store = Tables(spark, root)
    retention.store_export_and_star(export, store)
    with monkeypatch.context() as patch:
        stop_after(patch, 6)
        with pytest.raises(Stopped):
            retention.expire_visitors(Tables(spark, root), day(2025, 2, 1))
    found = {r.table_name: tuple(r)[1:] for r in retention.expire_visitors(Tables(spark, root), day(2025, 2, 1)).collect()}
    assert found["visit_export"] == (3, 4) and found["fact_sessions"] == (1, 3) and found["quarantine_invalid_visits"] == (1, 1)
    assert found["dim_date"] == (0, 2) and found["dim_product"] == (1, 1) and len(found) == 10
    fresh = scratch_path(spark, "fresh")
    model.build_star_tables(export.where("fullVisitorId <> 'old'"), fresh)
    for name in model.MODEL_TABLES:
        assert rows(Tables(spark, root).read(name)) == rows(Tables(spark, fresh).read(name)), name
    again = retention.expire_visitors(Tables(spark, root), day(2025, 2, 1)).collect()
    assert {r.removed_rows for r in again} == {0}


def test_sketches_answer_any_range(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    store = Tables(spark, scratch_path(spark, "sketches"))
    visits = jobs.load_valid_visits(spark, data_dir)
    approx.store_visitor_sketches(visits, store)
    for first, last in (("2025-09", "2026-02"), ("2025-03", "2025-03")):
        exact = visits.withColumn("month", F.date_format("date_id", "yyyy-MM")).where(F.col("month").between(first, last))
        counted = exact.groupBy("trafficSource.medium").agg(F.count_distinct("fullVisitorId"), F.count_distinct("month"))
        expected = {(r[0], False): (r[1], r[2]) for r in counted.collect()}
        expected[None, True] = tuple(exact.agg(F.count_distinct("fullVisitorId"), F.count_distinct("month")).first())
        found = {(r.medium, r.is_total): (r.approx_users, r.months) for r in approx.visitor_sketch_rollup(store, first, last).collect()}
        assert found.keys() == expected.keys()
        assert all(found[k][1] == expected[k][1] and abs(found[k][0] - expected[k][0]) <= 0.05 * expected[k][0] for k in found)
    assert approx.visitor_sketch_rollup(store, "1999-01", "1999-12").count() == 0
