"""Navigation within visits: frequent page sequences and PageRank of the page graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.columns import asc_nf, session_id


def page_sequence(visits: DataFrame) -> DataFrame:
    """Per visit, page paths of its ``PAGE`` hits in hit-number order (``pages`` array)."""
    ordered = F.array_sort(F.transform(F.filter("hits", lambda h: h["type"] == "PAGE"),
                                       lambda h: F.struct(h["hitNumber"].alias("n"),
                                                          h["page"]["pagePath"].alias("path"))))
    return visits.select(session_id().alias("session_id"),
                         F.transform(ordered, lambda x: x["path"]).alias("pages"))


def _windows(pages, width: int):
    """Consecutive runs of ``width`` entries, as arrays; none when the array is shorter."""
    n = F.size(pages)
    runs = F.transform(F.sequence(F.lit(0), n - width),
                       lambda i: F.array(*[pages[i + k] for k in range(width)]))
    return F.when(n >= width, runs).otherwise(F.array())


def top_navigation_paths(visits: DataFrame, top_n: int = 100) -> DataFrame:
    """Most frequent three-page sequences within visits, with occurrences and visits."""
    seq = page_sequence(visits)
    runs = seq.select("session_id", F.explode(_windows(F.col("pages"), 3)).alias("r"))
    g = runs.groupBy(F.col("r")[0].alias("page_1"), F.col("r")[1].alias("page_2"),
                     F.col("r")[2].alias("page_3")).agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("session_id").alias("sessions"))
    return g.orderBy(F.col("occurrences").desc(), *asc_nf("page_1", "page_2", "page_3")).limit(top_n)


def page_graph(visits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (distinct non-NULL page paths) and weighted edges between consecutive pages."""
    seq = page_sequence(visits)
    nodes = seq.select(F.explode("pages").alias("node")).where(F.col("node").isNotNull()).distinct()
    steps = seq.select(F.explode(_windows(F.col("pages"), 2)).alias("r")).select(
        F.col("r")[0].alias("src"), F.col("r")[1].alias("dst"))
    edges = (steps.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
             .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w")))
    return nodes, edges


def page_rank(visits: DataFrame, damping: float = 0.85, tolerance: float = 1e-12,
              max_iterations: int = 1000, checkpoint_every: int = 10) -> DataFrame:
    """PageRank of the navigation graph by power iteration until the L1 change < tolerance.

    Raises an error when ``max_iterations`` don't suffice.

    rank(b) = (1 - d)/N + d * (sum_a rank(a) * w(a,b)/out(a) + dangling/N), where
    dangling is the total rank of pages without out-links.  Each iteration is
    one join of the ranks with the normalised edges (plus one self row per
    page, which carries the old rank along) and one aggregate by target page,
    so the previous ranks are read once and the plan grows linearly.  The
    L1 change and the next dangling mass come back as two numbers; lineage is
    cut with reliable checkpoints every ``checkpoint_every`` iterations.
    """
    nodes, edges = page_graph(visits)
    edges = edges.checkpoint()
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"), F.count_distinct("dst").alias("out_links"))
    in_links = edges.groupBy("dst").agg(F.count_distinct("src").alias("in_links"))
    info = (nodes.join(out_w.select(F.col("src").alias("node"), "out_links"), "node", "left")
            .join(in_links.select(F.col("dst").alias("node"), "in_links"), "node", "left")
            .select("node", F.coalesce("in_links", F.lit(0)).alias("in_links"),
                    F.coalesce("out_links", F.lit(0)).alias("out_links"))
            .checkpoint())
    n = info.count()
    spark = visits.sparkSession
    if n == 0:
        return spark.createDataFrame([], "page_path string, rank double, in_links bigint, out_links bigint")
    links = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"),
                                            F.lit(False).alias("self"))
    selves = info.select(F.col("node").alias("src"), F.col("node").alias("dst"),
                         F.lit(None).cast("double").alias("p"), F.lit(True).alias("self"))
    moves = links.unionByName(selves).checkpoint()
    ranks = info.select("node", (F.col("out_links") == 0).alias("dangling"),
                        F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    previous = None
    for i in range(max_iterations):
        sent = (ranks.join(moves, ranks["node"] == moves["src"])
                .groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.when(~F.col("self"), F.col("rank") * F.col("p"))).alias("c"),
                     F.max(F.when(F.col("self"), F.col("rank"))).alias("_old"),
                     F.max(F.when(F.col("self"), F.col("dangling"))).alias("dangling")))
        new_rank = (1.0 - damping) / n + damping * (F.coalesce(F.col("c"), F.lit(0.0)) + dangling / n)
        nxt = sent.select("node", "dangling", new_rank.alias("rank"), "_old")
        nxt = nxt.checkpoint() if (i + 1) % checkpoint_every == 0 else nxt.persist()
        stats = nxt.agg(F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
                        F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("dm")).first()
        if previous is not None:
            previous.unpersist()
        previous = nxt
        ranks = nxt.drop("_old")
        dangling = stats["dm"] or 0.0
        if stats["delta"] < tolerance:
            break
    else:
        raise RuntimeError(f"page ranks still change by {stats['delta']:g} after {max_iterations} iterations")
    return (ranks.join(info, "node")
            .select(F.col("node").alias("page_path"), "rank", "in_links", "out_links"))


# Reference SQL (DuckDB): three-page sequences by self-joining numbered page hits.
TOP_NAVIGATION_PATHS_SQL_SELECT = """
SELECT a.path AS page_1, b.path AS page_2, c.path AS page_3, count(*) AS occurrences,
       count(DISTINCT a.fullVisitorId || '-' || CAST(a.visitId AS VARCHAR)) AS sessions
FROM numbered a
JOIN numbered b ON a.fullVisitorId = b.fullVisitorId AND a.visitId = b.visitId AND b.k = a.k + 1
JOIN numbered c ON a.fullVisitorId = c.fullVisitorId AND a.visitId = c.visitId AND c.k = a.k + 2
GROUP BY 1, 2, 3
ORDER BY occurrences DESC, page_1 NULLS FIRST, page_2 NULLS FIRST, page_3 NULLS FIRST
LIMIT 100
"""

NUMBERED_PAGES_CTE = """
numbered AS (
  SELECT fullVisitorId, visitId, h.page.pagePath AS path,
         row_number() OVER (PARTITION BY fullVisitorId, visitId ORDER BY h.hitNumber) AS k
  FROM page_hits)
"""


def _nav_sql() -> str:
    from shopmetrics.operators.star import star_sql

    return star_sql(TOP_NAVIGATION_PATHS_SQL_SELECT, NUMBERED_PAGES_CTE)


TOP_NAVIGATION_PATHS_SQL = _nav_sql()
