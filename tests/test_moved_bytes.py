"""Jobs that store whole visits move few of their bytes between tasks; the visits are made up for the tests."""

import datetime as dt

import pytest

from shopmetrics.operators import star
from shopmetrics.plans import model, models, retention
from shopmetrics.plans.incremental import IncrementalStar
from shopmetrics.session import scratch_path
from shopmetrics.sources import export as export_src
from shopmetrics.sources.tables import Tables
from shopmetrics.streaming import visit_state
from shopmetrics.streaming import visits as visit_stream
from tests.test_stored_tables import BUY, FIRST, SECOND, rows
from tests.visits import frame, hit, visit

# "a" and "b" come twice, "c" once; "d" has no hits, "e" comes as two equal copies.
VISITS = [*FIRST, *SECOND, visit("d", 4, "20251204"), *[visit("e", 5, None, hits=[*BUY, hit(3, type_="EVENT")])] * 2]


@pytest.mark.parametrize("most", [0, 100])
def test_only_repeated_visits_are_compared(spark, monkeypatch, most):
    monkeypatch.setattr(export_src, "MOST_REPEATED", most)
    export = frame(spark, VISITS)
    assert rows(export_src.compare_repeated_visits(export)) == rows(export_src.current_visits(export))


@pytest.mark.parametrize("name", ["fact_sessions", "fact_pageviews", "fact_transactions"])
def test_facts_need_only_part_of_a_visit(spark, name):
    valid = export_src.valid_visits(export_src.current_visits(frame(spark, VISITS)))
    build = star.BUILDERS[name]
    assert rows(build(star.visits_for_fact(valid, name))) == rows(build(valid)) != []


def test_stream_state_leaves_out_hits(spark):
    job = visit_stream.VisitStreamJob(scratch_path(spark, "stream"), daily_kpis=True)
    job(frame(spark, FIRST), 0)
    assert "hits" not in Tables(spark, job.root).read(visit_state.STATE).columns


def test_models_read_their_facts_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(parts):
        for part in parts:
            read.add(len(part))
            yield part

    lines = [(f"u{n % 7}", f"p{n % 5}", "6" if n % 3 else "2", f"t{n}", 1.0, dt.date(2025, 1, 1 + n % 9), 2, 3) for n in range(40)]
    facts = spark.createDataFrame(lines, "user_id string, product_id string, action_type string, transaction_id string, "
                                         "product_revenue double, date_id date, pageviews long, time_on_site long")
    counted = facts.mapInPandas(seen, facts.schema)
    assert models.user_clusters(facts, counted).count() == 7 and read.value == 40
    models.product_recommendations(counted).collect()
    assert read.value == 80


def test_versions_share_the_days_without_changes(spark):
    later = [visit("a", 1, "20251204", hits=BUY, export_ts=dt.datetime(2025, 12, 5)), visit("f", 6, "20251101", hits=BUY, export_ts=dt.datetime(2025, 12, 5)),
             visit("a", 1, "20251208", hits=BUY, export_ts=dt.datetime(2025, 12, 11))]
    root = scratch_path(spark, "versions")
    changes = {(r.version, r.table_name): tuple(r)[2:] for r in model.publish_versions(frame(spark, later), root, [dt.datetime(2025, 12, 10), None]).collect()}
    first, second = (Tables(spark, root, n).folders("fact_sessions") for n in (1, 2))
    assert set(first) == {"2025-11-01", "2025-12-04"} and set(second) == {"2025-11-01", "2025-12-08"}
    assert first["2025-11-01"] == second["2025-11-01"] and changes[2, "fact_sessions"] == (2, 1, 1)


def test_changed_rows_tell_where_a_null_is(spark):
    before, now = (spark.createDataFrame(values, "a long, b long") for values in ([(1, None), (2, 2)], [(None, 1), (2, 2), (2, 2)]))
    assert tuple(model.changed_rows(before, now).first()) == (2, 1)


def shuffled_visits(monkeypatch, module):
    """Per call, the rows that are laid out anew by date."""
    seen, real = [], module.cluster_for_partitions

    def cluster(df, by):
        seen.append(df.count())
        return real(df, by)

    monkeypatch.setattr(module, "cluster_for_partitions", cluster)
    return seen


def test_a_batch_moves_only_visits_that_it_delivers(spark, monkeypatch):
    star = IncrementalStar(scratch_path(spark, "incremental"))
    star.refresh(frame(spark, FIRST))
    moved = shuffled_visits(monkeypatch, visit_state)
    star.refresh(frame(spark, SECOND))
    assert moved == [2]


@pytest.mark.parametrize("most", [0, 100])
def test_visitors_are_told_apart_by_whole_ids(spark, monkeypatch, most):
    monkeypatch.setattr(export_src, "MOST_REPEATED", most)
    people = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("a", 4)], "user_id string, n int")
    others, theirs = retention.split_by_visitor(people, "user_id", spark.createDataFrame([("a",), (None,)], "fullVisitorId string"))
    assert sorted(r.n for r in others.collect()) == [2, 3] and sorted(r.n for r in theirs.collect()) == [1, 4]
