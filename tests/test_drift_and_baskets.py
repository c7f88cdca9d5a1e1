"""Format changes of catalogue snapshots, and pairs in baskets of any size, on made-up rows."""

from collections import Counter
from itertools import combinations

from shopmetrics import jobs, schemas
from shopmetrics.plans import drift, shopping


def test_fields_of_landed_lines(spark):
    # Made-up lines: nested, repeated, dotted and case-differing keys, bad JSON, and a snapshot that landed twice.
    first, second = "landing/a/products_1.json", "landing/a/products_2.json"
    rows = [(first, 1, ' {"id": 1, "Id": 2.5, "rating": {"rate": 4, "by": {"age": null}}, "tags": [{"x": 1}]} '),
            (first, 1, ' {"id": 1, "Id": 2.5, "rating": {"rate": 4, "by": {"age": null}}, "tags": [{"x": 1}]} '),
            (first, 2, '{"id": 1, "id": "one", "rating.rate": 3, "rating": {"rate": 4}}'),
            (second, 1, '{"id": 7, "on": true}'), (second, 2, '[{"id": 7}]'), (second, 3, '{"id": 7'), (second, 4, '{"id": NaN}'),
            (second, 5, None), (second, 6, ""), (second, 7, "[" * 200_000), ("loose.json", 1, "{}"), ("top.json", 1, '{"": {}}')]
    got = {tuple(r) for r in drift.schema_drift(spark.createDataFrame(rows, schemas.CATALOG_LINES)).collect()}
    assert got == {("landing/a", field, kind, n, n / 3, since, until) for field, kind, n, since, until in [
        ("id", "number", 2, first, second), ("id", "string", 1, first, first), ("Id", "number", 1, first, first),
        ("rating", "object", 2, first, first), ("rating.rate", "number", 2, first, first), ("rating.by", "object", 1, first, first),
        ("rating.by.age", "null", 1, first, first), ("tags", "array", 1, first, first), ("on", "boolean", 1, second, second)]
    } | {("", "", "object", 1, 0.5, "top.json", "top.json")}
    assert drift.schema_drift(spark.createDataFrame([], schemas.CATALOG_LINES)).count() == 0


def test_landed_lines_with_a_field_are_those_that_typed_reading_finds(spark, sf001):
    typed = jobs.read_catalog_snapshots(spark, sf001)
    found = jobs.catalog_schema_drift(spark, sf001).where("field = 'id' and json_type = 'number'")
    assert found.agg({"lines": "sum"}).first()[0] == typed.where("id is not null").count() > 0


def test_pairs_of_large_baskets(spark):
    # Made-up orders: five equal ones of 30 products, five that share 150 products, and small ones.
    baskets = [[f"a{i:02}" for i in range(30)]] * 5 + [[f"b{i:03}" for i in range(150)] + [f"own{n}"] for n in range(5)]
    baskets += [["a00", "b000"]] * 6 + [["a01"]]
    rows = [("6", f"t{n}", sku) for n, basket in enumerate(baskets) for sku in basket] + [("6", None, "a00"), ("3", "t0", "cart"), ("6", "t0", "a00")]
    got = shopping.basket_pairs(spark.createDataFrame(rows, "action_type string, transaction_id string, product_id string")).collect()
    pairs = Counter(pair for basket in baskets for pair in combinations(sorted(basket), 2))
    single = Counter(sku for basket in baskets for sku in basket)
    assert len(got) == len({(r.product_a, r.product_b) for r in got})
    assert {(r.product_a, r.product_b): r.pair_count for r in got} == {pair: n for pair, n in pairs.items() if n >= 5}
    for r in got[:50]:
        assert (r.confidence_ab, r.confidence_ba) == (r.pair_count / single[r.product_a], r.pair_count / single[r.product_b])
        assert abs(r.lift - r.pair_count * len(baskets) / single[r.product_a] / single[r.product_b]) < 1e-9
    assert shopping.basket_pairs(spark.createDataFrame([], "action_type string, transaction_id string, product_id string")).count() == 0
