"""Stored tables keep one complete version whatever stops a run; the visits are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopmetrics.plans import model
from shopmetrics.plans.incremental import IncrementalStar
from shopmetrics.session import scratch_path
from shopmetrics.sources import export as export_src
from shopmetrics.sources.tables import Tables, read_table, replace_table
from shopmetrics.streaming import catalog as catalog_stream
from shopmetrics.streaming import visits as visit_stream
from tests.visits import frame, hit, product, visit

BUY = [hit(1), hit(2, action="6", tx=("t", 5_000_000), products=[product("SKU", 1, 5_000_000, 5_000_000)])]
# "a" moves from 4 to 8 December; "b" first has a date with slashes in it; "c" starts five days after its visit date.
FIRST = [visit("a", 1, "20251204", hits=BUY, export_ts=dt.datetime(2025, 12, 5)),
         visit("b", 2, "2025/12/04", hits=[hit(1)], export_ts=dt.datetime(2025, 12, 5), start=1764800000),
         visit("c", 3, "20251204", hits=[hit(1)], export_ts=dt.datetime(2025, 12, 10), start=1764800000 + 5 * 86_400)]
SECOND = [visit("a", 1, "20251208", hits=BUY, export_ts=dt.datetime(2025, 12, 11), start=FIRST[0][3]),
          visit("b", 2, "20251204", hits=[hit(1)], export_ts=dt.datetime(2025, 12, 11), start=1764800000)]


class Stopped(Exception):
    pass


def stop_after(monkeypatch, writes):
    """Let a number of tables be written, then fail."""
    real, done = Tables.put, []

    def put(self, *args, **options):
        if len(done) == writes:
            raise Stopped
        done.append(1)
        return real(self, *args, **options)

    monkeypatch.setattr(Tables, "put", put)


def rows(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


def test_readers_see_old_or_new_tables(spark):
    root = scratch_path(spark, "tables")
    one, two = (spark.range(n).withColumn("day", F.lit(f"d{n}")) for n in (3, 4))
    assert replace_table(one, root, "t") == 1
    store = Tables(spark, root)
    store.put(two, "t")
    store.put(two, "u", "day", ["d4"])
    assert read_table(spark, root, "t").count() == 3 and "u" not in Tables(spark, root) and store.read("t").count() == 4
    late = Tables(spark, root)
    assert store.commit() == 2 and read_table(spark, root, "t").count() == 4 and read_table(spark, root, "t", 1).count() == 3
    late.put(one, "t")
    with pytest.raises(OSError):
        late.commit()
    store.put(one, "u", "day", ["d3"])
    assert rows(store.read("u")) == rows(one.union(two)) and rows(store.read("u", ["d4"])) == rows(two)
    store.put(one.where("false"), "u", "day", ["d4"])
    assert rows(store.read("u")) == rows(one)
    store.put(one.where("false"), "u", "day", ["d3"])
    assert store.read("u").count() == 0 and store.read("u").schema == one.schema
    with pytest.raises(ValueError):
        store.put(one, "u", "day", ["d4"])


@pytest.mark.parametrize("writes", [0, 1, 4, 9, 14])
def test_incremental_refresh_survives_a_stop(spark, monkeypatch, writes):
    root = scratch_path(spark, "incremental")
    star, export = IncrementalStar(root), frame(spark, FIRST + SECOND)
    star.refresh(frame(spark, FIRST))
    with monkeypatch.context() as patch:
        stop_after(patch, writes)
        with pytest.raises(Stopped):
            star.refresh(export)
    assert {str(r.date_id) for r in read_table(spark, root, "fact_sessions").collect()} == {"2025-12-04"}
    star.refresh(export)
    full = scratch_path(spark, "full")
    model.build_star_tables(export, full)
    for name in model.MODEL_TABLES:
        assert rows(read_table(spark, root, name)) == rows(read_table(spark, full, name)), name


def test_stream_survives_a_stop_and_counts_visits_far_from_their_date(spark, monkeypatch):
    job = visit_stream.VisitStreamJob(scratch_path(spark, "stream"), daily_kpis=True, hourly_traffic=True)
    job(frame(spark, FIRST), 0)
    assert sum(r.sessions for r in visit_stream.final_hourly_traffic(spark, job).collect()) == 2
    for writes in (1, 2):
        with monkeypatch.context() as patch:
            stop_after(patch, writes)
            with pytest.raises(Stopped):
                job(frame(spark, SECOND), 1)
    job(frame(spark, SECOND), 1)
    job(frame(spark, SECOND), 1)
    export = frame(spark, FIRST + SECOND)
    current = export_src.current_visits(export)
    assert rows(visit_stream.final_hourly_traffic(spark, job)) == rows(visit_stream.hourly_channel_traffic(export_src.valid_visits(current)))
    assert rows(visit_stream.final_current_visits(spark, job)) == rows(export_src.current_visit_summary(export))
    assert {(str(r.date_id), r.sessions) for r in visit_stream.final_daily_kpis(spark, job).collect()} == {("2025-12-04", 2), ("2025-12-08", 1)}


def test_star_without_products_and_emptied_days(spark):
    root = scratch_path(spark, "star")
    counts = {r.table_name: r.row_count for r in model.build_star_tables(frame(spark, FIRST[1:]), root).collect()}
    assert counts["fact_sessions"] == 1 and counts["fact_transactions"] == counts["dim_product"] == 0
    model.build_star_tables(frame(spark, FIRST), root)
    found = model.refresh_fact_partitions(frame(spark, SECOND), root, "2025-12-04", "2025-12-08").collect()
    assert {(r.table_name, str(r.date_id), r.row_count) for r in found if r.table_name != "fact_pageviews"} == {
        ("fact_sessions", "2025-12-04", 1), ("fact_sessions", "2025-12-08", 1), ("fact_transactions", "2025-12-08", 1)}


def test_versions_tell_what_changed(spark, monkeypatch):
    root, export, times = scratch_path(spark, "versions"), frame(spark, FIRST + SECOND), [dt.datetime(2025, 12, 1), dt.datetime(2025, 12, 11), None]
    with monkeypatch.context() as patch:
        stop_after(patch, 12)
        with pytest.raises(Stopped):
            model.publish_versions(export, root, times)
    assert Tables(spark, root).version == 1
    found = {(r.version, r.table_name): tuple(r)[2:] for r in model.publish_versions(export, root, times).collect()}
    assert Tables(spark, root).version == 3 and len(found) == 27
    assert [found[n, "fact_sessions"] for n in (1, 2, 3)] == [(0, 0, 0), (2, 2, 0), (3, 2, 1)]
    assert found[3, "quarantine_invalid_visits"] == (0, 0, 1) and found[3, "dim_product"] == (1, 0, 0)


def test_catalogue_ingest_starts_without_a_valid_response(spark):
    job = catalog_stream.CatalogStreamJob(scratch_path(spark, "catalogue"))
    fetch = lambda n, body: (n, "https://shop/products", 200, dt.datetime(2025, 1, n), body)
    columns = "fetch_id long, url string, status int, fetched_at timestamp_ntz, body string"
    job(spark.createDataFrame([fetch(1, "{}")], columns), 0)
    assert catalog_stream.final_product_state(spark, job).count() == 0
    job(spark.createDataFrame([fetch(2, '[{"id": 1, "title": "x"}]')], columns), 1)
    assert catalog_stream.final_product_state(spark, job).count() == 1 and catalog_stream.final_rejects(spark, job).count() == 1
