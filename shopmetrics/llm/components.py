"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def contract(links: DataFrame) -> DataFrame:
    """For each id in `links` (a, b): `id` and `component`, the smallest id that it is linked with.

    In each turn every id joins its smallest neighbour, and links inside the
    merged groups vanish; the graph shrinks at least by half, so that few turns
    are needed. Links and labels stay distributed, and each turn is a checkpoint.
    """
    links = links.select("a", "b").where("a <> b").distinct().checkpoint()
    labels = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        joined = both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("to")).checkpoint()
        if labels is None:
            labels = joined.withColumnRenamed("to", "component")
        else:
            labels = (labels.join(joined.withColumnsRenamed({"id": "component", "to": "_to"}), "component", "left")
                      .select("id", F.coalesce("_to", "component").alias("component")).checkpoint())
        ends = [joined.withColumnsRenamed({"id": c, "to": f"_{c}"}) for c in ("a", "b")]
        links = (links.join(ends[0], "a").join(ends[1], "b").where("_a <> _b")
                 .select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct().checkpoint())
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")) if labels is None else labels
