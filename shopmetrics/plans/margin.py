"""Margin and discount of what was sold, against unit cost and catalogue price at that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.columns import MICROS, epoch_millis_ntz, exact_sum, year_month
from shopmetrics.operators.star import PURCHASE, product_lines, star_sql
from shopmetrics.sources.catalog import CLASSIFIED_DOCUMENTS_CTE


def listing_periods(listings: DataFrame) -> DataFrame:
    """One row per SKU and start of a listing, with its end; of listings with one start the highest id counts."""
    starts = listings.groupBy("productSKU", "valid_from").agg(F.max_by(F.struct("url", "product_id", "unit_cost"), "listing_id").alias("listing"))
    until = F.lead("valid_from").over(Window.partitionBy("productSKU").orderBy("valid_from"))
    return starts.select("productSKU", F.col("valid_from").alias("listed_from"), until.alias("listed_to"), F.col("listing.url").alias("url"),
                         F.col("listing.product_id").alias("listed_id"), F.col("listing.unit_cost").alias("unit_cost"))


def _during(at: str, start: str, end: str) -> F.Column:
    return (F.col(start) <= F.col(at)) & (F.col(end).isNull() | (F.col(at) < F.col(end)))


def product_margin(visits: DataFrame, listings: DataFrame, prices: DataFrame) -> DataFrame:
    """Per month and product: units, revenue, cost, margin, catalogue value and discount.

    ``prices`` are the validity intervals of the catalogue's price history.
    Intervals of a SKU, and of a catalogue product, do not overlap, so each
    sold line meets one listing and one price at most and is counted once.
    """
    lines = product_lines(visits, [PURCHASE], ("visitStartTime",)).select(
        year_month("date_id").alias("year_month"), F.col("p.productSKU").alias("product_id"),
        F.coalesce("p.productQuantity", F.lit(0)).alias("quantity"), F.coalesce("p.localProductRevenue", F.lit(0)).alias("revenue"),
        epoch_millis_ntz(F.col("visitStartTime") * 1000 + F.coalesce("h.time", F.lit(0))).alias("sold_at"))
    listed = lines.join(listing_periods(listings), (F.col("product_id") == F.col("productSKU")) & _during("sold_at", "listed_from", "listed_to"), "left")
    history = prices.select(F.col("url").alias("store"), "id", "valid_from", "valid_to", "price")
    priced = listed.join(history, (F.col("url") == F.col("store")) & (F.col("listed_id") == F.col("id")) & _during("sold_at", "valid_from", "valid_to"), "left")

    def total(value, known=None):
        return F.sum(value if known is None else F.when(F.col(known).isNotNull(), value).otherwise(0))

    g = priced.groupBy("year_month", "product_id").agg(
        total(F.col("quantity")).alias("units"), total(F.col("revenue")).alias("revenue"),
        total(F.col("quantity"), "unit_cost").alias("costed_units"), total(F.col("quantity") * F.col("unit_cost"), "unit_cost").alias("cost"),
        total(F.col("revenue"), "unit_cost").alias("costed_revenue"), total(F.col("quantity"), "price").alias("priced_units"),
        F.coalesce(exact_sum(F.col("quantity") * F.col("price"), 10), F.lit(0.0)).alias("catalog_value"),
        total(F.col("revenue"), "price").alias("priced_revenue"))
    units = lambda name: F.col(name) / float(MICROS)
    return g.select("year_month", "product_id", "units", units("revenue").alias("revenue"), "costed_units", units("cost").alias("cost"),
                    ((F.col("costed_revenue") - F.col("cost")) / float(MICROS)).alias("margin"), "priced_units",
                    F.round("catalog_value", 6).alias("catalog_value"),
                    F.round(F.col("catalog_value") - units("priced_revenue"), 6).alias("discount"))


PRODUCT_MARGIN_SQL = star_sql("""
SELECT strftime(date_id, '%Y-%m') AS year_month, product_id, CAST(sum(q) AS BIGINT) AS units, round(sum(r) / 1000000, 6) AS revenue,
       CAST(coalesce(sum(q) FILTER (unit_cost IS NOT NULL), 0) AS BIGINT) AS costed_units,
       round(coalesce(sum(q * unit_cost), 0) / 1000000, 6) AS cost,
       round(coalesce(sum(r - q * unit_cost), 0) / 1000000, 6) AS margin,
       CAST(coalesce(sum(q) FILTER (price IS NOT NULL), 0) AS BIGINT) AS priced_units,
       round(coalesce(sum(q * price), 0), 6) AS catalog_value,
       round(coalesce(sum(q * price - r / 1000000), 0), 6) AS discount
FROM (SELECT s.*, l.unit_cost, p.price FROM sold s
      LEFT JOIN listed l ON s.n = l.n
      LEFT JOIN price_versions p ON l.url = p.url AND l.listed_id = p.id AND p.valid_from <= s.sold_at
        AND (p.valid_to IS NULL OR s.sold_at < p.valid_to))
GROUP BY 1, 2
""", CLASSIFIED_DOCUMENTS_CTE + """,
price_changes AS (
  SELECT * FROM (SELECT url, id, fetched_at, fetch_id, position, price, lag(price) OVER w AS before, row_number() OVER w AS k
                 FROM decoded WHERE id IS NOT NULL WINDOW w AS (PARTITION BY url, id ORDER BY fetched_at, fetch_id, position))
  WHERE k = 1 OR before IS DISTINCT FROM price),
price_versions AS (
  SELECT url, id, price, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY url, id ORDER BY k) AS valid_to
  FROM price_changes),
sold AS (
  SELECT row_number() OVER () AS n, date_id, p.productSKU AS product_id, coalesce(p.productQuantity, 0) AS q,
         coalesce(p.localProductRevenue, 0) AS r, make_timestamp((visitStartTime * 1000 + coalesce(h.time, 0)) * 1000) AS sold_at
  FROM valid_visits v, unnest(v.hits) AS t(h), unnest(h.product) AS u(p)
  WHERE h.eCommerceAction.action_type = '6' AND p.productSKU IS NOT NULL),
listed AS (
  SELECT s.n, l.url, l.product_id AS listed_id, l.unit_cost FROM sold s JOIN (SELECT DISTINCT * FROM sku_listings) l
    ON l.productSKU = s.product_id AND l.valid_from <= s.sold_at
  QUALIFY row_number() OVER (PARTITION BY s.n ORDER BY l.valid_from DESC, l.listing_id DESC) = 1)
""")
