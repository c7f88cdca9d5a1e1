"""Catalogue lines, snapshots and ingest: round trips and brute-force checks."""

import datetime as dt
from collections import defaultdict
import json
import os

import pytest
from pyspark.sql import functions as F

from shopmetrics import jobs, schemas
from shopmetrics.session import scratch_path
from shopmetrics.sources import catalog


def _rows(df):
    return sorted((json.dumps(r.asDict(recursive=True), sort_keys=True, default=str) for r in df.collect()))


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_ndjson_lines_parse_to_the_array_elements(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {(r.fetch_id, r.position): json.loads(r.line) for r in jobs.catalog_array_to_ndjson(spark, data_dir).collect()}
    fetches = jobs.read_fetches(spark, data_dir).dropDuplicates(["fetch_id"]).collect()
    expected = {}
    for f in fetches:
        if f.status >= 400:
            continue
        try:
            doc = json.loads(f.body)
        except (TypeError, ValueError):
            continue
        if isinstance(doc, list):
            for i, element in enumerate(doc, start=1):
                expected[(f.fetch_id, i)] = element
    assert got == expected


def test_made_up_documents(spark):
    # Made-up responses: empty array, a bare number, an object, a truncated array, a server error.
    docs = [(1, "u", 200, "[]"), (2, "u", 200, "[1]"), (3, "u", 200, '{"id":1}'), (4, "u", 200, "[{"),
            (5, "u", 503, "<html>busy</html>")]
    df = spark.createDataFrame(docs, "fetch_id long, url string, status int, body string") \
        .withColumn("fetched_at", F.lit(dt.datetime(2026, 1, 1)))
    out = {r.fetch_id: (r.outcome, r.element_count) for r in catalog.document_summary(df).collect()}
    assert out == {1: ("valid", 0), 2: ("valid", 1), 3: ("not_array", None), 4: ("malformed", None),
                   5: ("http_error", None)}
    valid, _ = catalog.split_documents(df)
    assert [r.line for r in catalog.json_array_to_ndjson(valid).collect()] == ["1"]


def test_snapshot_round_trip_keeps_nulls_and_earlier_snapshots(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    root = scratch_path(spark, "snap")
    decoded = jobs.decode_catalog_responses(spark, data_dir).select(*schemas.PRODUCT_FIELDS)
    first = jobs.write_catalog_snapshot(spark, data_dir, root, dt.datetime(2026, 3, 1, 6, 0, 0))
    assert _rows(first) == _rows(decoded)
    jobs.write_catalog_snapshot(spark, data_dir, root, dt.datetime(2026, 3, 2, 6, 0, 0))
    again = jobs.write_catalog_snapshot(spark, data_dir, root, dt.datetime(2026, 3, 1, 6, 0, 0))
    assert _rows(again) == _rows(decoded)
    names = sorted(os.listdir(root.replace("file:", "") + "/products"))
    assert names == ["products_2026-03-01_06-00-00", "products_2026-03-02_06-00-00"]
    text = spark.read.text(f"{root}/products/products_2026-03-01_06-00-00").collect()
    assert all("rating" in json.loads(r.value) for r in text)


def test_stopped_and_repeated_snapshots(spark):
    root = scratch_path(spark, "stopped")
    products = lambda n: spark.createDataFrame([(i,) for i in range(n)], "id long").selectExpr(
        "id", *[f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schemas.CATALOG_PRODUCT.fields if f.name != "id"])
    day = dt.datetime(2026, 3, 1)
    path = catalog.write_snapshot(products(3), root, day)
    with pytest.raises(Exception, match="stopped"):
        catalog.write_snapshot(products(5).withColumn("title", F.raise_error(F.lit("stopped")).cast("string")), root, day)
    assert catalog.read_snapshot(spark, path).count() == 3
    assert catalog.write_snapshot(products(4), root, day) == path
    assert catalog.read_snapshot(spark, path).count() == 4
    # The snapshot that was replaced is still there.
    kept = [os.path.join(folder, "products", os.path.basename(path)) for folder in
            (f.path for f in os.scandir(root.replace("file:", "") + "/_replaced"))]
    assert [catalog.read_snapshot(spark, folder).count() for folder in kept] == [3]


def test_ingest_publishes_lines_and_rejects(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    root = scratch_path(spark, "ingest")
    out = {r.outcome: (r.documents, r.elements) for r in jobs.ingest_catalog(spark, data_dir, root).collect()}
    split = jobs.split_catalog_documents(spark, data_dir)
    expected = {r.outcome: (r.n, r.e) for r in split.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("element_count"), F.lit(0)).alias("e")).collect()}
    assert out == expected
    n_lines = spark.read.text(f"{root}/products/products_2026-03-01_06-00-00").count()
    assert n_lines == jobs.catalog_array_to_ndjson(spark, data_dir).count()
    rejects = spark.read.parquet(f"{root}/rejects/products_2026-03-01_06-00-00")
    assert rejects.count() == split.where("outcome != 'valid'").count()
    jobs.ingest_catalog(spark, data_dir, root)
    assert spark.read.text(f"{root}/products/products_2026-03-01_06-00-00").count() == n_lines


def test_ingest_fails_without_valid_documents(spark):
    df = spark.createDataFrame([(1, "u", 500, "oops")], "fetch_id long, url string, status int, body string") \
        .withColumn("fetched_at", F.lit(dt.datetime(2026, 1, 1)))
    root = scratch_path(spark, "ingest-none")
    with pytest.raises(catalog.NothingValidError):
        catalog.ingest(df, root, dt.datetime(2026, 3, 1))
    assert not os.path.exists(root.replace("file:", ""))


def test_product_state_upsert_is_incremental_and_idempotent(spark, data_root):
    from shopmetrics.streaming import catalog as state_tables

    data_dir = os.path.join(data_root, "sf0.1")
    fetches = jobs.read_fetches(spark, data_dir)
    cut = dt.datetime(2025, 8, 1)
    root = scratch_path(spark, "state")
    state = state_tables.CatalogStreamJob(root)
    state(fetches.where(F.col("fetched_at") < cut), state.next_batch(spark))
    state(fetches.where(F.col("fetched_at") >= cut), state.next_batch(spark))
    state(fetches, state.next_batch(spark))
    assert _rows(state_tables.final_product_state(spark, state)) == _rows(jobs.catalog_current_state(spark, data_dir))


def test_snapshot_diff_brute_force(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    valid = jobs.split_catalog_documents(spark, data_dir).where("outcome = 'valid'").collect()
    fetched = {r.fetch_id: r for r in jobs.read_fetches(spark, data_dir).collect()}
    prices = defaultdict(dict)
    for r in jobs.decode_catalog_responses(spark, data_dir).collect():
        if r.id is not None and r.id not in prices[r.fetch_id]:
            prices[r.fetch_id][r.id] = r.price
    by_store = defaultdict(list)
    for r in valid:
        by_store[r.url].append((fetched[r.fetch_id].fetched_at, r.fetch_id))
    expected = {}
    for url, fetches in by_store.items():
        fetches.sort()
        for (_, before), (_, now) in zip(fetches, fetches[1:]):
            a, b = prices[before], prices[now]
            expected[now] = (before, len(b), len(set(b) - set(a)), len(set(a) - set(b)),
                             sum(1 for k in set(a) & set(b) if a[k] != b[k]))
    got = {r.fetch_id: (r.previous_fetch_id, r.products, r.added, r.removed, r.repriced)
           for r in jobs.catalog_snapshot_diff(spark, data_dir).collect()}
    assert got == expected


def test_catalogue_files_as_arrays_and_ndjson(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    decoded = jobs.decode_catalog_responses(spark, data_dir).select(*schemas.PRODUCT_FIELDS)
    rows = [r.asDict(recursive=True) for r in decoded.collect()]
    arrays = tmp_path / "arrays"
    arrays.mkdir()
    half = len(rows) // 2
    (arrays / "a.json").write_text(json.dumps(rows[:half], indent=4))
    (arrays / "b.json").write_text(json.dumps(rows[half:]))
    # Made-up rejects: a bare object and a truncated array.
    (arrays / "c.json").write_text('{"id": 1}')
    (arrays / "d.json").write_text('[{"id": 2')
    out = str(tmp_path / "ndjson")
    rejects = {os.path.basename(r.url): r.outcome
               for r in catalog.convert_files_to_ndjson(spark, str(arrays), out).collect()}
    assert rejects == {"c.json": "not_array", "d.json": "malformed"}
    from_ndjson = catalog.read_catalog_files(spark, out, "ndjson")
    assert _rows(from_ndjson) == _rows(decoded)
    from_arrays = catalog.read_catalog_files(spark, [str(arrays / "a.json"), str(arrays / "b.json")], "array")
    assert _rows(from_arrays) == _rows(decoded)
