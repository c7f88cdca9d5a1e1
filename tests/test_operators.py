"""Operators: distributed NTILE, visitor sequences, shared column expressions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopmetrics.functions.columns import page_section, round_half_away, shift_months, traffic_source_id
from shopmetrics.operators.sequence import with_previous_and_running
from shopmetrics.operators.tiles import ntile_all, tile_from_rank


@pytest.mark.parametrize("n,k,parts", [(1, 3, 4), (2, 3, 4), (29, 3, 5), (200, 5, 7), (1000, 3, 8)])
def test_distributed_ntile_equals_ntile(spark, n, k, parts):
    rnd = random.Random(n)
    rows = [(f"u{i:05d}", rnd.choice([None, 1.0, 2.0, 2.0, 3.5, rnd.random()])) for i in range(n)]
    df = spark.createDataFrame(rows, "user_id string, x double")
    order = [F.col("x").asc_nulls_first(), F.col("user_id").asc()]
    got = {r["user_id"]: r["t"] for r in ntile_all(df, k, order, "t", partitions=parts).collect()}
    exp = {r["user_id"]: r["t"] for r in df.select("user_id", F.ntile(k).over(Window.orderBy(*order)).alias("t")).collect()}
    assert got == exp


def test_tile_sizes_follow_ntile_rule(spark):
    df = spark.range(1, 11).withColumnRenamed("id", "r")
    tiles = [r[0] for r in df.select(tile_from_rank(F.col("r"), 10, 3)).collect()]
    assert tiles == [1, 1, 1, 1, 2, 2, 2, 3, 3, 3]


def test_engagement_tile_case(spark):
    # Users 1-5 with measure 5, NULL, 5, 5, 9 give tiles 1, 1, 2, 2, 3.
    df = spark.createDataFrame([("1", 5.0), ("2", None), ("3", 5.0), ("4", 5.0), ("5", 9.0)], "user_id string, m double")
    out = ntile_all(df, 3, [F.col("m").asc_nulls_first(), F.col("user_id").asc()], "t", partitions=3)
    assert {r["user_id"]: r["t"] for r in out.collect()} == {"1": 1, "2": 1, "3": 2, "4": 2, "5": 3}


def test_sequence_matches_plain_window_with_a_huge_visitor(spark):
    rnd = random.Random(1)
    rows = []
    for u in range(30):
        for i in range(300 if u == 0 else rnd.randint(1, 6)):
            rows.append((f"u{u}", rnd.randint(0, 40 * 3600), i, rnd.choice(["a", "b", None]), rnd.randint(0, 1)))
    df = spark.createDataFrame(rows, "u string, t long, id long, ch string, conv int")
    got = with_previous_and_running(df, "u", ["t", "id"], F.floor(F.col("t") / 3600), ["ch", "conv"], ["conv"])
    w = Window.partitionBy("u").orderBy("t", "id")
    exp = df.select("*", F.lag("ch").over(w).alias("prev_ch"), F.lag("conv").over(w).alias("prev_conv"),
                    F.coalesce(F.sum("conv").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before_conv"),
                    (F.row_number().over(w) == F.count(F.lit(1)).over(Window.partitionBy("u"))).alias("is_last"))
    cols = ["u", "t", "id", "ch", "conv", "prev_ch", "prev_conv", "before_conv", "is_last"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == sorted(map(tuple, exp.select(*cols).collect()), key=str)


def test_page_sections(spark):
    # Paths /a/b, /a?x=/b, /, abc, NULL give sections a, a, '', NULL, NULL.
    df = spark.createDataFrame([("/a/b",), ("/a?x=/b",), ("/",), ("abc",), (None,)], "p string")
    assert [r[0] for r in df.select(page_section("p")).collect()] == ["a", "a", "", None, None]


def test_channel_id(spark):
    df = spark.createDataFrame([(("s", "m", None, None),), ((None, "m", "c", "a"),)],
                               "t struct<source:string,medium:string,campaign:string,adContent:string>")
    assert [r[0] for r in df.select(traffic_source_id("t")).collect()] == ["s-m-not set-not set", None]


def test_rounding_halves_away_from_zero_on_binary_values(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-2.5,), (0.125,), (-0.125,)], "x double")
    assert [r[0] for r in df.select(round_half_away("x")).collect()] == [1.0, 2.68, -2.5, 0.13, -0.13]


def test_shift_months_clamps_to_month_end():
    assert str(shift_months("2026-03-31", -1)) == "2026-02-28"
    assert str(shift_months("2026-03-01", -13)) == "2025-02-01"


def test_period_change_guards(spark):
    from shopmetrics.operators.series import period_change

    df = spark.createDataFrame([("a", "2025-01", 0.0), ("a", "2025-02", 5.0), ("a", "2025-04", 10.0),
                                ("b", "2025-01", -2.0), ("b", "2025-02", 1.0)], "k string, m string, v double")
    pos = {(r.k, r.m): (r.previous_v, r.v_change, r.v_change_pct)
           for r in period_change(df, ["k"], ["m"], "v").collect()}
    assert pos[("a", "2025-01")] == (None, None, None)
    assert pos[("a", "2025-02")] == (0.0, 5.0, None)
    assert pos[("a", "2025-04")] == (5.0, 5.0, 100.0)
    assert pos[("b", "2025-02")] == (-2.0, 3.0, None)
    nz = {(r.k, r.m): r.v_change_pct for r in period_change(df, ["k"], ["m"], "v", guard="nonzero").collect()}
    assert nz[("b", "2025-02")] == -150.0 and nz[("a", "2025-02")] is None
