"""Search terms against products sold, on made-up visits and by a brute-force count."""

import datetime as dt
import os
import unicodedata
from collections import Counter, defaultdict

import pytest
import regex

from shopmetrics import jobs
from shopmetrics.functions.columns import session_id
from shopmetrics.plans import demand
from shopmetrics.sources import export
from tests.visits import frame, hit, product, visit


def found(df):
    return {r.term: (r.searches, r.sessions, r.matching_products, r.bought_sessions) for r in df.collect()}


def words(text):
    return frozenset(regex.findall(r"[\p{L}\p{M}\p{Nd}]+", unicodedata.normalize("NFKC", text).lower()))


def search(n, keyword):
    return hit(n, keyword=keyword, path="/search")


def buy(n, *skus):
    return hit(n, action="6", tx=(f"t{n}", 10**6), products=[product(sku) for sku in skus])


def test_words_names_and_purchases(spark):
    named = lambda sku, name: product(sku, name=name)
    rows = [
        visit("1", 1, "20251201", [search(1, " Mug  blue"), search(2, "MUG BLUE "), hit(3, action="2", products=[named("a", "Blue, large mug"), named("b", "Mugs blue")])]),
        # The name that matches is seen in another visit than the purchase.
        visit("2", 1, "20251201", [buy(1, "a"), search(2, "blue mug blue"), search(3, "t-shirt"), search(4, "?!"), search(5, "  ")]),
        visit("3", 1, "20251201", [search(1, "ｓｈｉｒｔ"), buy(2, "c"), hit(3, action="2", products=[named("c", "Shirt T"), named("d", None), named(None, "shirt")])]),
        visit("4", 1, "20251201", [search(1, "unicorn mug"), search(2, "café")]),
        visit("5", 1, "20251201", [hit(1, action="0", products=[named("e", "unicorn mug")]), hit(2, action="3", products=[named("f", "CAFÉ cup")])]),
        visit("6", 1, "20251201", None),
    ]
    got = found(demand.unmet_search_demand(export.valid_visits(export.current_visits(frame(spark, rows)))))
    assert got == {
        "mug  blue": (1, 1, 1, 0), "mug blue": (1, 1, 1, 0), "blue mug blue": (1, 1, 1, 1), "t-shirt": (1, 1, 1, 0), "?!": (1, 1, 0, 0),
        "shirt": (1, 1, 1, 1), "unicorn mug": (1, 1, 0, 0), "café": (1, 1, 1, 0),
    }


def test_no_visits(spark):
    assert found(demand.unmet_search_demand(export.valid_visits(export.current_visits(frame(spark, []))))) == {}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_equals_brute_force(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    searches, sessions, names, bought = Counter(), defaultdict(set), defaultdict(set), defaultdict(set)
    for v in jobs.load_valid_visits(spark, data_dir).select(session_id().alias("sid"), "hits").collect():
        for h in v.hits or []:
            if h.type == "PAGE" and h.page and h.page.searchKeyword is not None:
                term = unicodedata.normalize("NFKC", h.page.searchKeyword).strip().lower()
                if term:
                    searches[term] += 1
                    sessions[term].add(v.sid)
            action = h.eCommerceAction and h.eCommerceAction.action_type
            for p in (h.product or []) if action in ("2", "3", "4", "5", "6") else []:
                if p and p.productSKU is not None:
                    names[p.productSKU] |= {words(p.v2ProductName)} if p.v2ProductName is not None else set()
                    if action == "6":
                        bought[v.sid].add(p.productSKU)
    expected = {}
    for term, n in searches.items():
        wanted = words(term)
        matching = {sku for sku, known in names.items() if wanted and any(wanted <= name for name in known)}
        expected[term] = (n, len(sessions[term]), len(matching), sum(bool(bought[sid] & matching) for sid in sessions[term]))
    assert any(row[2] for row in expected.values())
    assert found(jobs.unmet_search_demand(spark, data_dir)) == expected


def test_versions_of_a_visit_are_compared_without_hits(spark):
    rows = [visit("a", 1, "20250301", hits=[hit(1, keyword="mug")], export_ts=dt.datetime(2025, 3, n)) for n in (2, 3)]
    reduced = demand.searches_and_products(frame(spark, rows))
    assert "hits" not in reduced.columns
    whole = demand.unmet_search_demand(export.valid_visits(export.current_visits(frame(spark, rows))))
    assert found(demand.demand_per_term(export.valid_visits(export.current_visits(reduced)))) == found(whole) != {}
