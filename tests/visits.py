"""Builds small made-up session-export rows for hand-worked test cases."""

from __future__ import annotations

import datetime as dt

from shopmetrics import schemas


def product(sku, qty=None, price=None, revenue=None, name="P", category="C", variant=None, brand=None):
    return (sku, name, category, variant, brand, qty, price, revenue)


def hit(n, type_="PAGE", action="0", path="/", time=None, entrance=None, exit_=None, tx=None, products=None,
        keyword=None, title="T"):
    transaction = None if tx is None else (tx[0], tx[1], tx[2] if len(tx) > 2 else None, tx[3] if len(tx) > 3 else None)
    return (n, (n - 1) * 1000 if time is None else time, type_, entrance, exit_,
            (path, title, "shop.example.com", keyword), (action,), transaction, products or [])


def visit(visitor, visit_id, date, hits=None, transactions=None, revenue=None, pageviews=None,
          time_on_site=None, source="google", medium="organic", campaign=None, device="desktop",
          country="Japan", browser="Chrome", city="Tokyo", export_ts=None, visit_number=1, new=None,
          bounces=None, start=None):
    if start is None:
        start = int(dt.datetime.strptime(date, "%Y%m%d").timestamp()) + 36000 if date else 0
    totals = (1, len(hits or []) or None, pageviews, bounces, time_on_site, transactions, revenue, new)
    traffic = (source, medium, campaign, None, None, (None,), None)
    return (visitor, visit_id, visit_number, start, date, totals, traffic,
            (browser, "OS", device != "desktop", device), (country, city), hits,
            export_ts or dt.datetime(2026, 1, 1))


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.VISIT_EXPORT)
