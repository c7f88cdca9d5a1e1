"""Reports made up for several dates from a stored star, on made-up visits."""

import datetime as dt
import threading

from shopmetrics.operators.star import build_star
from shopmetrics.plans import model
from shopmetrics.session import scratch_path
from shopmetrics.sources import export as export_src
from shopmetrics.sources.tables import Tables
from tests.visits import frame, hit, product, visit


def purchases(month: int, until: int) -> list:
    """One purchase each by visitors 1 to `until`, who spend the more the higher their number."""
    return [visit(str(n), month * 100 + n, f"2025{month:02}1{n}", source=f"s{n % 3}", transactions=n % 2 or None, pageviews=n, time_on_site=n * 10,
                  hits=[hit(1, action="6", tx=(f"t{month}-{n}", n * 10**6), products=[product(f"p{n % 4}", n, 10**6, n * 10**6)])])
            for n in range(1, until + 1)]


def stored(spark, root, name, day):
    rows = Tables(spark, f"{root}/reports").read(name, [day]).orderBy("position").drop("position", "as_of").collect()
    return [tuple(r) for r in rows]


def test_reports_for_several_dates(spark):
    root, november, december = scratch_path(spark, "backfill"), dt.date(2025, 11, 1), dt.date(2025, 12, 1)
    model.build_star_tables(frame(spark, purchases(8, 6) + purchases(9, 7) + purchases(10, 8) + purchases(11, 9)), root)
    once = {(r.as_of, r.report_name): (r.row_count, r.control_total) for r in model.backfill_reports(spark, root, [november]).collect()}
    both = {(r.as_of, r.report_name): (r.row_count, r.control_total) for r in model.backfill_reports(spark, root, [december, november]).collect()}
    assert len(both) == 10 and once == {key: value for key, value in both.items() if key[0] == november}

    # Before November, visitors 3 to 6 bought three times and visitor 7 twice: the best five, ahead of visitor 8 with one purchase.
    assert both[november, "customer_spend_patterns"][1] == 3 * (3 + 4 + 5 + 6) + 2 * 7
    for day in (november, december):
        for name, report in model.report_frames(model.star_before(model.read_star(spark, root), day), day).items():
            rows = report.collect()
            assert stored(spark, root, name, day) == [tuple(r) for r in rows], name
            assert both[day, name] == (len(rows), sum(r[model.CONTROL_MEASURES[name]] or 0 for r in rows)), name


def test_default_date_is_today_and_reports_may_be_empty(spark):
    root = scratch_path(spark, "backfill")
    model.build_star_tables(frame(spark, []), root)
    got = model.backfill_reports(spark, root).collect()
    assert [(r.row_count, r.control_total) for r in got] == [(0, 0.0)] * 5
    assert {r.as_of for r in got} <= {dt.date.today(), dt.date.today() - dt.timedelta(days=1)}


def test_reports_of_a_date_run_side_by_side(spark, monkeypatch):
    together = threading.Barrier(2, timeout=60)

    def report(star, day):
        together.wait()
        return star.fact_sessions.select("session_id")

    monkeypatch.setattr(model, "report_plans", lambda: {"first": report, "second": report})
    star = build_star(export_src.valid_visits(export_src.current_visits(frame(spark, [visit("a", 1, "20260101")]))))
    published = model.publish_reports(star, scratch_path(spark, "reports"), dt.date(2026, 3, 1))
    assert {tuple(r) for r in published.collect()} == {("first", 1), ("second", 1)}
