"""What visitors left in their carts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.columns import micros
from shopmetrics.operators.star import PURCHASE, star_sql
from shopmetrics.session import ensure_checkpoint_dir

ADD, REMOVE = "3", "4"


def open_carts(visits: DataFrame) -> DataFrame:
    """Per visitor and product still in the cart: units, and price and date of the last add.

    A removal takes a product out whole, and a purchase empties the cart.
    Only adds after a visitor's last purchase and after the product's last
    removal count, so two maxima replace a replay of each visitor's hits: no
    visitor's history has to fit into one task.
    """
    ensure_checkpoint_dir(visits.sparkSession)
    hits = visits.select(F.col("fullVisitorId").alias("user_id"), "visitStartTime", "visitId", "date_id", F.posexplode("hits").alias("hit", "h"))
    present = F.filter("h.product", lambda p: p["productSKU"].isNotNull())
    events = (hits.withColumn("action", F.col("h.eCommerceAction.action_type")).where(F.col("action").isin(ADD, REMOVE, PURCHASE))
              .select("user_id", "action", "date_id", F.struct("visitStartTime", "visitId", "hit").alias("at"),
                      F.transform(present, lambda p: F.struct(p["productSKU"].alias("product_id"), p["productQuantity"].alias("quantity"),
                                                              p["productPrice"].alias("price"))).alias("products"))
              .checkpoint())
    lines = events.where(F.col("action") != PURCHASE).select("user_id", "action", "date_id", "at", F.posexplode("products").alias("line", "p"))
    lines = lines.select("user_id", "p.*", "action", "date_id", "at", "line")
    emptied = events.where(F.col("action") == PURCHASE).groupBy("user_id").agg(F.max("at").alias("emptied"))
    removed = lines.where(F.col("action") == REMOVE).groupBy("user_id", "product_id").agg(F.max("at").alias("removed"))
    after = lambda event: F.col(event).isNull() | (F.col("at") > F.col(event))
    left = (lines.where(F.col("action") == ADD).join(emptied, "user_id", "left").where(after("emptied"))
            .join(removed, ["user_id", "product_id"], "left").where(after("removed")))
    carts = left.groupBy("user_id", "product_id").agg(
        F.sum(F.coalesce("quantity", F.lit(0))).alias("units"),
        F.max_by(F.struct(micros("price").alias("unit_price"), F.col("date_id").alias("added_on")), F.struct("at", "line")).alias("last"))
    return carts.select("user_id", "product_id", "units", "last.*")


OPEN_CARTS_SQL = star_sql("""
SELECT user_id, product_id, units, last.price / 1000000 AS unit_price, last.day AS added_on
FROM (SELECT l.user_id, l.p.productSKU AS product_id, CAST(sum(coalesce(l.p.productQuantity, 0)) AS BIGINT) AS units,
             arg_max(struct_pack(price := l.p.productPrice, day := l.date_id), l.n * 100000 + l.j) AS last
      FROM cart_lines l LEFT JOIN emptied e ON l.user_id = e.user_id
      LEFT JOIN removed r ON l.user_id = r.user_id AND l.p.productSKU = r.product_id
      WHERE l.action = '3' AND l.p.productSKU IS NOT NULL AND l.n > coalesce(e.n, 0) AND l.n > coalesce(r.n, 0)
      GROUP BY 1, 2)
""", """
visitor_hits AS (
  SELECT user_id, date_id, h, h.eCommerceAction.action_type AS action,
         row_number() OVER (PARTITION BY user_id ORDER BY visitStartTime, visitId, i) AS n
  FROM (SELECT fullVisitorId AS user_id, date_id, visitStartTime, visitId, unnest(hits) AS h, unnest(range(len(hits))) AS i
        FROM valid_visits)),
emptied AS (SELECT user_id, max(n) AS n FROM visitor_hits WHERE action = '6' GROUP BY 1),
cart_lines AS (
  SELECT user_id, date_id, action, n, unnest(h.product) AS p, unnest(range(len(h.product))) AS j
  FROM visitor_hits WHERE action IN ('3', '4')),
removed AS (SELECT user_id, p.productSKU AS product_id, max(n) AS n FROM cart_lines WHERE action = '4' GROUP BY 1, 2)
""")
