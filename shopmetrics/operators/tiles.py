"""Equal-count buckets (``NTILE``) over a whole table, without a single-partition window.

``F.ntile(k).over(Window.orderBy(...))`` moves every row into one task.  Here
the rows are range-partitioned on the full sort key, sorted within each
partition, and checkpointed so the partition boundaries are fixed.  The
number of rows per partition (one small row per partition) gives each
partition's offset; a row's global rank is its offset plus its position in the
partition.  The bucket then follows from the rank with ``NTILE``'s rule: with
``n`` rows, ``q, m = divmod(n, k)``, the first ``m`` buckets hold ``q + 1``
rows and the rest ``q``.

The sort key must be a total order (end it with a unique column) so that the
result does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def tile_from_rank(rank: Column, n: int, k: int) -> Column:
    """NTILE bucket (1..k) of a 1-based rank among ``n`` rows."""
    q, m = divmod(n, k)
    c = m * (q + 1)
    first = F.floor((rank - 1) / (q + 1)) + 1
    if q == 0:
        return first.cast("int")
    rest = F.floor((rank - c - 1) / q) + m + 1
    return F.when(rank <= c, first).otherwise(rest).cast("int")


def global_rank(df: DataFrame, order: list[Column], out_col: str = "rank",
                partitions: int | None = None) -> tuple[DataFrame, int]:
    """Add the 1-based position of each row in ``order``; returns (frame, row count)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *order)
              .sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.col("_pid").cast("long") * F.lit(1 << _LOCAL_BITS))
              .checkpoint(eager=True))
    # One row per partition: bounded by the partition count, not the data.
    sizes = {r["_pid"]: r["n"] for r in ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_parts = max(sizes) + 1 if sizes else 0
    offsets, running = [], 0
    for pid in range(n_parts):
        offsets.append(running)
        running += sizes.get(pid, 0)
    total = running
    if n_parts:
        offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col("_pid") + 1)
    else:
        offset = F.lit(0)
    ranked = ranged.withColumn(out_col, offset.cast("long") + F.col("_pos") + 1).drop("_pid", "_pos")
    return ranked, total


def ntile_all(df: DataFrame, k: int, order: list[Column], out_col: str,
              partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = NTILE(k) over all rows in ``order``."""
    ranked, total = global_rank(df, order, "_rank", partitions)
    return ranked.withColumn(out_col, tile_from_rank(F.col("_rank"), total, k)).drop("_rank")
