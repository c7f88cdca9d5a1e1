"""Ordered per-visitor sequences that stay balanced when one visitor is huge.

A window partitioned by visitor alone sends all rows of a visitor to one
task; a monitoring visitor with a tenth of all rows would then hold a tenth
of the data in one task.  These helpers split each visitor's sequence into
time buckets (an hour of visit start by default):

1. inside a (visitor, bucket) window: previous row, running totals, last row;
2. per (visitor, bucket) summary rows (one per non-empty bucket): the
   bucket's last row and totals, shifted and summed across buckets with a
   per-visitor window over these small rows;
3. a join on (visitor, bucket) stitches the two levels together.

Every window partition is then at most one visitor-hour of rows, and the
per-visitor window sees at most one row per active hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hour_bucket(epoch_seconds: str = "visitStartTime") -> Column:
    return F.floor(F.col(epoch_seconds) / 3600)


def with_previous_and_running(df: DataFrame, key: str, order: list[str], bucket: Column,
                              carry: list[str], running: list[str]) -> DataFrame:
    """Add, per ``key`` in ``order``:

    * ``prev_<c>`` for each ``carry`` column: the value on the previous row
      (NULL on the first row of the key);
    * ``is_last``: whether the row is the key's last;
    * ``before_<r>`` for each ``running`` column: the sum over earlier rows
      (0 on the first row).

    ``order`` must be a total order within the key.
    """
    b = df.withColumn("_b", bucket)
    inner = Window.partitionBy(key, "_b").orderBy(*order)
    inner_all = inner.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    inner_before = inner.rowsBetween(Window.unboundedPreceding, -1)
    rows = b.withColumn("_rn", F.row_number().over(inner)).withColumn("_n", F.count(F.lit(1)).over(inner_all))
    for c in carry:
        rows = rows.withColumn(f"_in_prev_{c}", F.lag(c).over(inner))
    for r in running:
        rows = rows.withColumn(f"_in_before_{r}", F.coalesce(F.sum(r).over(inner_before), F.lit(0)))

    last_key = F.struct(*[F.col(o) for o in order])
    summary = b.groupBy(key, "_b").agg(
        F.max_by(F.struct(*[F.col(c) for c in carry]), last_key).alias("_last") if carry else F.lit(None),
        *[F.sum(r).alias(f"_tot_{r}") for r in running])
    outer = Window.partitionBy(key).orderBy("_b")
    outer_before = outer.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_has_later", F.lead("_b").over(outer).isNotNull())
    if carry:
        summary = summary.withColumn("_prev_last", F.lag("_last").over(outer))
    for r in running:
        summary = summary.withColumn(f"_pre_{r}", F.coalesce(F.sum(f"_tot_{r}").over(outer_before), F.lit(0)))
    keep = [key, "_b", "_has_later"] + (["_prev_last"] if carry else []) + [f"_pre_{r}" for r in running]
    joined = rows.join(summary.select(*keep), [key, "_b"])

    out = joined
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_rn") == 1, F.col("_prev_last")[c])
                             .otherwise(F.col(f"_in_prev_{c}")))
    for r in running:
        out = out.withColumn(f"before_{r}", F.col(f"_pre_{r}") + F.col(f"_in_before_{r}"))
    out = out.withColumn("is_last", (F.col("_rn") == F.col("_n")) & ~F.col("_has_later"))
    drop = [c for c in out.columns if c.startswith("_")]
    return out.drop(*drop)
