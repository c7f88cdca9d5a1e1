"""Orders, customers, products and baskets from purchase hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.columns import (MICROS, as_date, epoch_millis_ntz, exact_sum, micros, month_index,
                                           quarter_label, session_id, year_month)
from shopmetrics.operators.series import purchases
from shopmetrics.operators.star import PURCHASE, product_lines
from shopmetrics.operators.tiles import ntile_all
from shopmetrics.session import ensure_checkpoint_dir


def _sum_present(values) -> F.Column:
    """Sum of the non-NULL elements of an array of longs (0 when none)."""
    present = F.filter(values, lambda x: x.isNotNull())
    return F.aggregate(present, F.lit(0).cast("long"), lambda acc, x: acc + x)


def purchase_orders(visits: DataFrame) -> DataFrame:
    """One row per completed order (distinct transaction id on purchase hits).

    An id seen on several hits takes its first hit by hit number for the
    order's attributes and sums product lines over all of them.
    """
    hits = (visits.select("fullVisitorId", "visitId", "date_id", "visitStartTime",
                          F.explode("hits").alias("h"))
            .where((F.col("h.eCommerceAction.action_type") == PURCHASE)
                   & F.col("h.transaction.transactionId").isNotNull()))
    products = F.coalesce(F.col("h.product"), F.array())
    revenues = F.transform(products, lambda p: p["localProductRevenue"])
    per_hit = hits.select(
        F.col("h.transaction.transactionId").alias("transaction_id"),
        F.col("h.hitNumber").alias("_hit"),
        F.struct(session_id().alias("session_id"), F.col("fullVisitorId").alias("user_id"),
                 F.col("date_id"),
                 epoch_millis_ntz(F.col("visitStartTime") * 1000 + F.col("h.time")).alias("order_time"),
                 micros("h.transaction.transactionRevenue").alias("revenue"),
                 micros("h.transaction.transactionTax").alias("tax"),
                 micros("h.transaction.transactionShipping").alias("shipping")).alias("_order"),
        F.size(products).alias("_lines"),
        _sum_present(F.transform(products, lambda p: p["productQuantity"])).alias("_units"),
        _sum_present(revenues).alias("_line_rev"),
        F.size(F.filter(revenues, lambda x: x.isNotNull())).alias("_line_n"))
    g = per_hit.groupBy("transaction_id").agg(
        F.min_by("_order", "_hit").alias("o"),
        F.sum("_lines").cast("long").alias("lines"),
        F.sum("_units").alias("units"),
        F.sum("_line_rev").alias("_line_rev"), F.sum("_line_n").alias("_line_n"))
    return g.select("transaction_id", "o.session_id", "o.user_id", "o.date_id", "o.order_time",
                    "o.revenue", "o.tax", "o.shipping", "lines", "units",
                    F.when(F.col("_line_n") > 0, F.col("_line_rev") / float(MICROS)).alias("line_revenue"))


def customer_lifetime_value(orders: DataFrame) -> DataFrame:
    """Per buying user: orders, revenue, mean order, first and last order, span and units."""
    g = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), exact_sum("revenue").alias("revenue"),
        F.min("date_id").alias("first_order_date"), F.max("date_id").alias("last_order_date"),
        F.sum("units").alias("units"))
    return g.select("user_id", "orders", "revenue",
                    F.try_divide(F.col("revenue"), F.col("orders")).alias("avg_order_value"),
                    "first_order_date", "last_order_date",
                    F.datediff("last_order_date", "first_order_date").alias("span_days"), "units")


def category_quarterly_revenue(visits: DataFrame) -> DataFrame:
    """Per quarter and product category: units, product revenue, orders and products."""
    lines = product_lines(visits, [PURCHASE])
    return lines.groupBy(quarter_label("date_id").alias("quarter"),
                         F.col("p.v2ProductCategory").alias("category")).agg(
        F.sum("p.productQuantity").alias("units"),
        (F.sum("p.localProductRevenue") / float(MICROS)).alias("product_revenue"),
        F.count_distinct("h.transaction.transactionId").alias("orders"),
        F.count_distinct("p.productSKU").alias("products"))


def product_view_to_purchase(fact_transactions: DataFrame) -> DataFrame:
    """Per product: detail views, adds to cart, purchases, units and conversion rates."""
    a = F.col("action_type")
    g = fact_transactions.groupBy("product_id").agg(
        F.count_if(a == "2").alias("views"), F.count_if(a == "3").alias("adds"),
        F.count_if(a == PURCHASE).alias("purchases"),
        F.sum(F.when(a == PURCHASE, F.col("quantity"))).alias("units"))
    return g.select("*",
                    F.try_divide(F.col("purchases"), F.nullif(F.col("views"), F.lit(0))).alias("view_to_purchase"),
                    F.try_divide(F.col("purchases"), F.nullif(F.col("adds"), F.lit(0))).alias("add_to_purchase"))


def refund_summary(visits: DataFrame) -> DataFrame:
    """Per month and SKU with refunds: refund lines, refunded and purchased units."""
    lines = product_lines(visits, [PURCHASE, "7"])
    a, q = F.col("h.eCommerceAction.action_type"), F.coalesce(F.col("p.productQuantity"), F.lit(0))
    g = lines.groupBy(year_month("date_id").alias("year_month"),
                      F.col("p.productSKU").alias("product_sku")).agg(
        F.count_if(a == "7").alias("refund_lines"),
        F.sum(F.when(a == "7", q).otherwise(0)).alias("refunded_units"),
        F.sum(F.when(a == PURCHASE, q).otherwise(0)).alias("purchased_units"))
    return g.where(F.col("refund_lines") > 0)


def _cohort_label(idx) -> F.Column:
    return F.format_string("%04d-%02d", F.floor(idx / 12).cast("int"), (F.pmod(idx, F.lit(12)) + 1).cast("int"))


def cohort_retention(fact_sessions: DataFrame) -> DataFrame:
    """Monthly acquisition cohorts and the share of each active in each later month.

    Users' active months are de-duplicated first, so the per-user window that
    finds the cohort sees at most one row per month for each user.
    """
    pairs = fact_sessions.select("user_id", month_index("date_id").alias("m")).distinct()
    with_cohort = pairs.withColumn("c", F.min("m").over(Window.partitionBy("user_id")))
    g = with_cohort.groupBy("c", (F.col("m") - F.col("c")).cast("int").alias("months_since")) \
        .agg(F.count(F.lit(1)).alias("active_users"))
    # One row per cohort and month offset: a per-cohort window over that small table.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("c"))
    return g.select(_cohort_label(F.col("c")).alias("cohort"), "months_since", "active_users",
                    size.alias("cohort_size"),
                    (F.col("active_users") / size).alias("retention"))


def rfm_scores(fact_transactions: DataFrame, as_of) -> DataFrame:
    """Recency, frequency and monetary quintiles (1-5, higher is better) of every buyer."""
    as_of_d = as_date(as_of)
    per_user = purchases(fact_transactions).groupBy("user_id").agg(
        F.datediff(F.lit(as_of_d), F.max("date_id")).alias("recency_days"),
        F.count_distinct("transaction_id").alias("frequency"),
        exact_sum("product_revenue").alias("monetary"))
    user = F.col("user_id").asc()
    scored = ntile_all(per_user, 5, [F.col("recency_days").desc_nulls_last(), user], "r_score")
    scored = ntile_all(scored, 5, [F.col("frequency").asc_nulls_first(), user], "f_score")
    scored = ntile_all(scored, 5, [F.col("monetary").asc_nulls_first(), user], "m_score")
    return scored.select("user_id", "recency_days", "frequency", "monetary", "r_score", "f_score",
                         "m_score", F.concat_ws("", "r_score", "f_score", "m_score").alias("rfm"))


#: Products of a large basket that are paired with each other in one piece of work.
BASKET_BLOCK = 64


def _product_pairs(items: DataFrame) -> DataFrame:
    """Every pair (product_a < product_b) of each transaction's products.

    A basket of more than ``BASKET_BLOCK`` products is dealt into blocks, and
    each two blocks (and each block with itself) meet in a group of their own,
    so that one huge basket spreads over the cluster.
    """
    sizes = items.groupBy("transaction_id").agg(F.ceil(F.count(F.lit(1)) / BASKET_BLOCK).cast("int").alias("blocks"))
    dealt = items.join(sizes, "transaction_id").withColumn("block", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))
    meetings = dealt.select("transaction_id", F.struct("product_id", "block").alias("item"), "block",
                            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    groups = meetings.groupBy("transaction_id", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")) \
        .agg(F.collect_list("item").alias("items"))
    first = groups.select((F.col("low") == F.col("high")).alias("same"), "items", F.explode("items").alias("a"))
    partners = F.filter("items", lambda b: (b["product_id"] > F.col("a.product_id")) & (F.col("same") | (b["block"] != F.col("a.block"))))
    return first.select(F.col("a.product_id").alias("product_a"), F.explode(partners).alias("b")).select("product_a", F.col("b.product_id").alias("product_b"))


def basket_pairs(fact_transactions: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Pairs of products bought together in at least ``min_baskets`` orders.

    Products in fewer orders than that cannot be in such a pair and are left
    out before pairs are formed. Support, confidence and lift follow from the
    pair and single-item counts.
    """
    ensure_checkpoint_dir(fact_transactions.sparkSession)
    items = (purchases(fact_transactions).where(F.col("transaction_id").isNotNull() & F.col("product_id").isNotNull())
             .select("transaction_id", "product_id").distinct().checkpoint())
    n = float(items.select("transaction_id").distinct().count())
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_item")).where(F.col("n_item") >= min_baskets)
    pairs = (_product_pairs(items.join(counts, "product_id", "left_semi")).groupBy("product_a", "product_b")
             .agg(F.count(F.lit(1)).alias("pair_count")).where(F.col("pair_count") >= min_baskets))
    joined = (pairs.join(counts.toDF("product_a", "n_a"), "product_a").join(counts.toDF("product_b", "n_b"), "product_b"))
    support = F.col("pair_count") / n
    return joined.select(
        "product_a", "product_b", "pair_count", support.alias("support"),
        (F.col("pair_count") / F.col("n_a")).alias("confidence_ab"),
        (F.col("pair_count") / F.col("n_b")).alias("confidence_ba"),
        (support / ((F.col("n_a") / n) * (F.col("n_b") / n))).alias("lift"))


# Reference SQL (DuckDB) over the raw export.
_ORDERS_CTE = """
purchase_hits AS (
  SELECT v.fullVisitorId, v.visitId, v.date_id, v.visitStartTime, h
  FROM valid_visits v, unnest(v.hits) AS t(h)
  WHERE h.eCommerceAction.action_type = '6' AND h.transaction.transactionId IS NOT NULL),
order_lines AS (
  SELECT h.transaction.transactionId AS transaction_id,
         CAST(sum(coalesce(len(h.product), 0)) AS BIGINT) AS lines
  FROM purchase_hits GROUP BY 1),
order_products AS (
  SELECT h.transaction.transactionId AS transaction_id,
         CAST(sum(coalesce(p.productQuantity, 0)) AS BIGINT) AS units,
         sum(p.localProductRevenue) AS line_micros
  FROM purchase_hits, unnest(h.product) AS u(p) GROUP BY 1),
purchase_orders AS (
  SELECT f.transaction_id, f.fullVisitorId || '-' || CAST(f.visitId AS VARCHAR) AS session_id,
         f.fullVisitorId AS user_id, f.date_id,
         make_timestamp((f.visitStartTime * 1000 + f.h.time) * 1000) AS order_time,
         f.h.transaction.transactionRevenue / 1000000 AS revenue,
         f.h.transaction.transactionTax / 1000000 AS tax,
         f.h.transaction.transactionShipping / 1000000 AS shipping,
         l.lines, coalesce(p.units, 0) AS units, p.line_micros / 1000000 AS line_revenue
  FROM (SELECT *, h.transaction.transactionId AS transaction_id,
               row_number() OVER (PARTITION BY h.transaction.transactionId ORDER BY h.hitNumber) AS rn
        FROM purchase_hits) f
  JOIN order_lines l USING (transaction_id) LEFT JOIN order_products p USING (transaction_id)
  WHERE f.rn = 1)
"""


def _sql(select: str, extra: str = "") -> str:
    from shopmetrics.operators.star import star_sql

    return star_sql(select, _ORDERS_CTE + ("," + extra if extra else ""))


PURCHASE_ORDERS_SQL = _sql("SELECT * FROM purchase_orders")

CUSTOMER_LIFETIME_VALUE_SQL = _sql("""
SELECT user_id, count(*) AS orders, sum(revenue) AS revenue, sum(revenue) / count(*) AS avg_order_value,
       min(date_id) AS first_order_date, max(date_id) AS last_order_date,
       CAST(date_diff('day', min(date_id), max(date_id)) AS INTEGER) AS span_days,
       CAST(sum(units) AS BIGINT) AS units
FROM purchase_orders GROUP BY user_id
""")

CATEGORY_QUARTERLY_REVENUE_SQL = _sql("""
SELECT CAST(year(date_id) AS VARCHAR) || '-Q' || CAST(quarter(date_id) AS VARCHAR) AS quarter,
       p.v2ProductCategory AS category, CAST(sum(p.productQuantity) AS BIGINT) AS units,
       sum(p.localProductRevenue) / 1000000 AS product_revenue,
       count(DISTINCT h.transaction.transactionId) AS orders, count(DISTINCT p.productSKU) AS products
FROM product_lines WHERE h.eCommerceAction.action_type = '6' GROUP BY 1, 2
""")

PRODUCT_VIEW_TO_PURCHASE_SQL = _sql("""
SELECT product_id, count(*) FILTER (WHERE action_type = '2') AS views,
       count(*) FILTER (WHERE action_type = '3') AS adds,
       count(*) FILTER (WHERE action_type = '6') AS purchases,
       CAST(sum(quantity) FILTER (WHERE action_type = '6') AS BIGINT) AS units,
       count(*) FILTER (WHERE action_type = '6') / NULLIF(count(*) FILTER (WHERE action_type = '2'), 0)
         AS view_to_purchase,
       count(*) FILTER (WHERE action_type = '6') / NULLIF(count(*) FILTER (WHERE action_type = '3'), 0)
         AS add_to_purchase
FROM fact_transactions GROUP BY product_id
""")

REFUND_SUMMARY_SQL = _sql("""
SELECT year_month, product_sku, refund_lines, refunded_units, purchased_units FROM (
  SELECT strftime(v.date_id, '%Y-%m') AS year_month, p.productSKU AS product_sku,
         count(*) FILTER (WHERE h.eCommerceAction.action_type = '7') AS refund_lines,
         CAST(coalesce(sum(coalesce(p.productQuantity, 0))
              FILTER (WHERE h.eCommerceAction.action_type = '7'), 0) AS BIGINT) AS refunded_units,
         CAST(coalesce(sum(coalesce(p.productQuantity, 0))
              FILTER (WHERE h.eCommerceAction.action_type = '6'), 0) AS BIGINT) AS purchased_units
  FROM valid_visits v, unnest(v.hits) AS t(h), unnest(h.product) AS u(p)
  WHERE h.eCommerceAction.action_type IN ('6', '7') AND p.productSKU IS NOT NULL
  GROUP BY 1, 2)
WHERE refund_lines > 0
""")

COHORT_RETENTION_SQL = _sql("""
SELECT printf('%04d-%02d', c // 12, c % 12 + 1) AS cohort, CAST(m - c AS INTEGER) AS months_since,
       count(*) AS active_users,
       sum(count(*)) FILTER (WHERE m = c) OVER (PARTITION BY c) AS cohort_size,
       count(*) / sum(count(*)) FILTER (WHERE m = c) OVER (PARTITION BY c) AS retention
FROM (SELECT user_id, m, min(m) OVER (PARTITION BY user_id) AS c
      FROM (SELECT DISTINCT user_id, year(date_id) * 12 + month(date_id) - 1 AS m FROM fact_sessions))
GROUP BY c, m
""")

RFM_SCORES_SQL = _sql("""
SELECT user_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm
FROM (SELECT *,
             CAST(ntile(5) OVER (ORDER BY recency_days DESC NULLS LAST, user_id) AS INTEGER) AS r_score,
             CAST(ntile(5) OVER (ORDER BY frequency NULLS FIRST, user_id) AS INTEGER) AS f_score,
             CAST(ntile(5) OVER (ORDER BY monetary NULLS FIRST, user_id) AS INTEGER) AS m_score
      FROM (SELECT user_id, CAST(date_diff('day', max(date_id), DATE '2026-03-01') AS INTEGER) AS recency_days,
                   count(DISTINCT transaction_id) AS frequency, sum(product_revenue) AS monetary
            FROM fact_transactions WHERE action_type = '6' GROUP BY user_id))
""")

BASKET_PAIRS_SQL = _sql("""
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_count,
       count(*) / n.n AS support, count(*) / ca.k AS confidence_ab, count(*) / cb.k AS confidence_ba,
       (count(*) / n.n) / ((ca.k / n.n) * (cb.k / n.n)) AS lift
FROM baskets a JOIN baskets b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
JOIN item_counts ca ON ca.product_id = a.product_id JOIN item_counts cb ON cb.product_id = b.product_id
CROSS JOIN (SELECT count(DISTINCT transaction_id) AS n FROM baskets) n
GROUP BY a.product_id, b.product_id, n.n, ca.k, cb.k HAVING count(*) >= 5
""", """
baskets AS (SELECT DISTINCT transaction_id, product_id FROM fact_transactions
            WHERE action_type = '6' AND transaction_id IS NOT NULL AND product_id IS NOT NULL),
item_counts AS (SELECT product_id, count(*) AS k FROM baskets GROUP BY product_id)
""")
