"""Product state, price history, category profile and data quality of the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics import schemas
from shopmetrics.functions.columns import exact_avg

STATE_KEY = ["url", "id"]
_FIELDS = schemas.PRODUCT_FIELDS[1:]  # product fields other than id


def product_sightings(decoded: DataFrame) -> DataFrame:
    """Per (store url, product id): latest sighting's fields and sighting stats.

    The latest sighting is the one with the greatest (fetched_at, fetch_id),
    then the lowest position.  ``sightings`` counts distinct fetches.
    """
    rows = decoded.where(F.col("id").isNotNull())
    order = F.struct(F.col("fetched_at"), F.col("fetch_id"), (-F.col("position")).alias("neg_pos"))
    return rows.groupBy(*STATE_KEY).agg(
        F.max_by(F.struct(*_FIELDS), order).alias("f"),
        F.max(F.struct(F.col("fetched_at").alias("at"), F.col("fetch_id").alias("fid"))).alias("latest"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
        F.count_distinct("fetch_id").alias("sightings"))


def latest_valid_fetch(valid_docs: DataFrame) -> DataFrame:
    """Per store url, its latest valid fetch as (fetched_at, fetch_id)."""
    return valid_docs.groupBy("url").agg(
        F.max(F.struct(F.col("fetched_at").alias("at"), F.col("fetch_id").alias("fid"))).alias("listed"))


def latest_products(sightings: DataFrame, stores: DataFrame) -> DataFrame:
    """Current state of each store's products.

    Every sighting comes from a valid fetch, so a product is listed exactly
    when its own latest sighting is the store's latest valid fetch.
    """
    joined = sightings.join(stores, "url", "left")
    return joined.select(
        "url", "id", *[F.col(f"f.{c}").alias(c) for c in _FIELDS], "first_seen", "last_seen",
        "sightings", F.coalesce(F.col("latest") == F.col("listed"), F.lit(False)).alias("is_listed"))


def merge_sightings(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch's per-product sightings into the stored sightings.

    Both sides have the shape of :func:`product_sightings`.  The batch must
    hold only fetches not seen before (the caller de-duplicates fetch ids),
    so sighting counts add up.
    """
    both = state.unionByName(batch)
    return both.groupBy(*STATE_KEY).agg(
        F.max_by("f", "latest").alias("f"), F.max("latest").alias("latest"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"))


def merge_stores(state: DataFrame, batch: DataFrame) -> DataFrame:
    return state.unionByName(batch).groupBy("url").agg(F.max("listed").alias("listed"))


def price_history(decoded: DataFrame) -> DataFrame:
    """One row per price version of each store product, as validity intervals.

    A version starts at the first sighting and whenever the price differs
    from the previous sighting's (NULL equals NULL).  The window runs per
    product over its sightings, which number at most the store's fetches.
    """
    rows = decoded.where(F.col("id").isNotNull())
    w = Window.partitionBy(*STATE_KEY).orderBy("fetched_at", "fetch_id", "position")
    prev = F.lag("price").over(w)
    first = F.row_number().over(w) == 1
    flagged = rows.withColumn("_new", (first | ~prev.eqNullSafe(F.col("price"))).cast("int"))
    versions = flagged.withColumn("_v", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    g = versions.groupBy(*STATE_KEY, "_v").agg(
        F.min("fetched_at").alias("valid_from"), F.first("price", ignorenulls=False).alias("price"),
        F.count(F.lit(1)).alias("sightings"))
    nxt = F.lead("valid_from").over(Window.partitionBy(*STATE_KEY).orderBy("_v"))
    return g.select("url", "id", "valid_from", nxt.alias("valid_to"), "price", "sightings")


def category_summary(latest: DataFrame) -> DataFrame:
    """Per store and category of listed products: size, price and rating profile."""
    listed = latest.where(F.col("is_listed"))
    return listed.groupBy("url", "category").agg(
        F.count(F.lit(1)).alias("products"), F.count("price").alias("priced"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        exact_avg("price").alias("avg_price"), exact_avg("rating.rate").alias("avg_rate"),
        F.sum("rating.count").alias("total_ratings"))


QUALITY_RULES = ["null_id", "null_price", "negative_price", "missing_rating", "rate_out_of_range",
                 "untrimmed_title", "null_category"]


def quality_report(decoded: DataFrame) -> DataFrame:
    """Per store and rule: product rows breaking the rule, next to all product rows."""
    rate = F.col("rating.rate")
    trimmed = F.regexp_replace(F.col("title"), r"(?U)^\s+|\s+$", "")
    checks = {
        "null_id": F.col("id").isNull(),
        "null_price": F.col("price").isNull(),
        "negative_price": F.col("price") < 0,
        "missing_rating": F.col("rating").isNull(),
        "rate_out_of_range": rate.isNotNull() & ~rate.between(0, 5),
        "untrimmed_title": F.col("title") != trimmed,
        "null_category": F.col("category").isNull(),
    }
    g = decoded.groupBy("url").agg(F.count(F.lit(1)).alias("products"),
                                   *[F.count_if(F.coalesce(c, F.lit(False))).alias(k) for k, c in checks.items()])
    return g.unpivot(["url", "products"], QUALITY_RULES, "rule", "violations") \
        .select("url", "rule", "violations", "products")


# Reference SQL (DuckDB) over the raw ``catalog_fetches`` table.
def _sql(select: str) -> str:
    from shopmetrics.sources.catalog import CLASSIFIED_DOCUMENTS_CTE

    return "WITH " + CLASSIFIED_DOCUMENTS_CTE + """,
latest AS (
  SELECT d.url, d.id, d.title, d.price, d.description, d.category, d.image, d.rating,
         first_seen, last_seen, sightings, d.fetched_at AS at, d.fetch_id AS fid
  FROM (SELECT *, row_number() OVER (PARTITION BY url, id ORDER BY fetched_at DESC, fetch_id DESC, position)
                    AS rn,
               min(fetched_at) OVER (PARTITION BY url, id) AS first_seen,
               max(fetched_at) OVER (PARTITION BY url, id) AS last_seen
        FROM decoded WHERE id IS NOT NULL) d
  JOIN (SELECT url, id, count(DISTINCT fetch_id) AS sightings FROM decoded WHERE id IS NOT NULL GROUP BY 1, 2) s
    USING (url, id)
  WHERE rn = 1),
store_latest AS (
  SELECT url, fetch_id AS listed_fid FROM (
    SELECT url, fetch_id, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM classified WHERE outcome = 'valid') WHERE rn = 1),
latest_products AS (
  SELECT l.url, l.id, l.title, l.price, l.description, l.category, l.image, l.rating, l.first_seen,
         l.last_seen, l.sightings,
         EXISTS (SELECT 1 FROM decoded x JOIN store_latest s ON x.url = s.url AND x.fetch_id = s.listed_fid
                 WHERE x.url = l.url AND x.id = l.id) AS is_listed
  FROM latest l)
""" + select


CATALOG_LATEST_PRODUCTS_SQL = _sql("SELECT * FROM latest_products")

CATALOG_PRICE_HISTORY_SQL = _sql("""
SELECT url, id, valid_from, lead(valid_from) OVER (PARTITION BY url, id ORDER BY valid_from) AS valid_to,
       price, sightings
FROM (SELECT url, id, v, min(fetched_at) AS valid_from, any_value(price) AS price, count(*) AS sightings
      FROM (SELECT *, sum(CASE WHEN rn = 1 OR prev IS DISTINCT FROM price THEN 1 ELSE 0 END)
                        OVER (PARTITION BY url, id ORDER BY fetched_at, fetch_id, position) AS v
            FROM (SELECT *, lag(price) OVER w AS prev, row_number() OVER w AS rn
                  FROM decoded WHERE id IS NOT NULL
                  WINDOW w AS (PARTITION BY url, id ORDER BY fetched_at, fetch_id, position)))
      GROUP BY url, id, v)
""")

CATALOG_CATEGORY_SUMMARY_SQL = _sql("""
SELECT url, category, count(*) AS products, count(price) AS priced, min(price) AS min_price,
       max(price) AS max_price, avg(price) AS avg_price, avg(rating.rate) AS avg_rate,
       CAST(sum(rating.count) AS BIGINT) AS total_ratings
FROM latest_products WHERE is_listed GROUP BY url, category
""")

CATALOG_QUALITY_REPORT_SQL = _sql("""
SELECT url, rule, violations, products FROM (
  SELECT url, count(*) AS products,
         count(*) FILTER (WHERE id IS NULL) AS null_id,
         count(*) FILTER (WHERE price IS NULL) AS null_price,
         count(*) FILTER (WHERE price < 0) AS negative_price,
         count(*) FILTER (WHERE rating IS NULL) AS missing_rating,
         count(*) FILTER (WHERE rating.rate IS NOT NULL AND NOT (rating.rate BETWEEN 0 AND 5)) AS rate_out_of_range,
         count(*) FILTER (WHERE title <> regexp_replace(title, '^\\s+|\\s+$', '', 'g')) AS untrimmed_title,
         count(*) FILTER (WHERE category IS NULL) AS null_category
  FROM decoded GROUP BY url)
UNPIVOT (violations FOR rule IN (null_id, null_price, negative_price, missing_rating, rate_out_of_range,
                                 untrimmed_title, null_category))
""")


def snapshot_diff(decoded: DataFrame, valid_docs: DataFrame) -> DataFrame:
    """Per store and valid fetch, what changed since the store's previous valid fetch.

    One row per valid fetch that has a predecessor: products listed, and how
    many ids were added, removed or repriced (price differs, NULL equals
    NULL).  Fetches of a store are ordered by (fetched_at, fetch_id); the
    per-store window sees one row per fetch, and the comparison is a full
    outer join of consecutive fetches' (id, price) sets on (store, pair, id).
    """
    w = Window.partitionBy("url").orderBy("fetched_at", "fetch_id")
    pairs = (valid_docs.select("url", "fetch_id", "fetched_at")
             .withColumn("previous_fetch_id", F.lag("fetch_id").over(w))
             .where(F.col("previous_fetch_id").isNotNull()))
    items = (decoded.where(F.col("id").isNotNull())
             .groupBy("fetch_id", "id").agg(F.min_by("price", "position").alias("price")))
    cur = pairs.join(items, "fetch_id").select("url", "fetch_id", "previous_fetch_id", "id",
                                               F.col("price").alias("price_now"), F.lit(True).alias("now"))
    prev = pairs.join(items.withColumnRenamed("fetch_id", "previous_fetch_id"), "previous_fetch_id").select(
        "url", "fetch_id", "previous_fetch_id", "id", F.col("price").alias("price_before"),
        F.lit(True).alias("before"))
    both = cur.join(prev, ["url", "fetch_id", "previous_fetch_id", "id"], "full")
    counts = both.groupBy("url", "fetch_id", "previous_fetch_id").agg(
        F.count_if(F.col("now")).alias("products"),
        F.count_if(F.col("now") & F.col("before").isNull()).alias("added"),
        F.count_if(F.col("before") & F.col("now").isNull()).alias("removed"),
        F.count_if(F.col("now") & F.col("before") & ~F.col("price_now").eqNullSafe(F.col("price_before")))
        .alias("repriced"))
    out = pairs.join(counts, ["url", "fetch_id", "previous_fetch_id"], "left")
    return out.select("url", "fetch_id", "fetched_at", "previous_fetch_id",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("products", "added", "removed", "repriced")])
