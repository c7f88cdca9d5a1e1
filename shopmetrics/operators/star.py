"""Star schema over the session export: five dimensions and three facts.

Each builder maps the valid visits (see ``sources.export.valid_visits``) to
one table.  Facts are row-wise projections and flattens, so they need no
shuffle; each dimension is a ``distinct`` projection, one shuffle each, with
map-side partial de-duplication.  Dimensions keep every distinct combination:
``dim_user`` holds several rows per visitor and ``dim_product`` several per
SKU, and the reports' numbers depend on that.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.columns import (md5_hex, micros, page_section, session_id,
                                           traffic_source_id)

SHOPPING_ACTIONS = ["2", "3", "4", "5", "6"]
PURCHASE = "6"


def page_hits(visits: DataFrame, keep: tuple = ()) -> DataFrame:
    """One row per hit of type ``PAGE`` (empty or NULL hits give none)."""
    return (visits.select("fullVisitorId", "visitId", "date_id", *keep, F.explode("hits").alias("h"))
            .where(F.col("h.type") == "PAGE"))


def product_lines(visits: DataFrame, actions=SHOPPING_ACTIONS, keep: tuple = ()) -> DataFrame:
    """One row per product of each hit whose action is in ``actions``, SKU not NULL.

    The hit filter runs between the two flattens, so products of other hits
    are never materialised.
    """
    hits = (visits.select("fullVisitorId", "visitId", "date_id", *keep, F.explode("hits").alias("h"))
            .where(F.col("h.eCommerceAction.action_type").isin(*actions)))
    return (hits.select("*", F.explode("h.product").alias("p"))
            .where(F.col("p.productSKU").isNotNull()))


def dim_date(visits: DataFrame, keep: tuple = ()) -> DataFrame:
    """One row per date; ``keep`` is accepted for symmetry (a date is its own day)."""
    d = F.col("date_id")
    return (visits.select("date_id").distinct()
            .select(d.alias("date_id"), d.alias("full_date"),
                    F.year(d).cast("long").alias("year"), F.month(d).cast("long").alias("month"),
                    F.dayofmonth(d).cast("long").alias("day"),
                    F.date_format(d, "EEEE").alias("day_of_week"),
                    F.quarter(d).cast("long").alias("quarter")))


def dim_user(visits: DataFrame, keep: tuple = ()) -> DataFrame:
    """``keep`` names columns carried through the distinct (per-day fragments)."""
    return visits.select(
        *keep, F.col("fullVisitorId").alias("user_id"), F.col("device.browser").alias("browser"),
        F.col("device.operatingSystem").alias("operating_system"),
        F.col("device.isMobile").alias("is_mobile"),
        F.col("device.deviceCategory").alias("device_category"),
        F.col("geoNetwork.country").alias("country"), F.col("geoNetwork.city").alias("city"),
    ).distinct()


def dim_traffic_source(visits: DataFrame, keep: tuple = ()) -> DataFrame:
    t = F.col("trafficSource")
    return visits.select(
        *keep, t["source"].alias("source"), t["medium"].alias("medium"), t["campaign"].alias("campaign"),
        t["adContent"].alias("ad_content"), t["keyword"].alias("keyword"),
        t["adwordsClickInfo"]["adNetworkType"].alias("ad_network_type"),
        t["isTrueDirect"].alias("is_direct"),
    ).distinct().select(
        traffic_source_id(F.struct(F.col("source"), F.col("medium"), F.col("campaign").alias("campaign"),
                                   F.col("ad_content").alias("adContent"))).alias("traffic_source_id"),
        "source", "medium", "campaign", "ad_content", "keyword", "ad_network_type", "is_direct", *keep)


def dim_page(visits: DataFrame, keep: tuple = ()) -> DataFrame:
    return (page_hits(visits, keep)
            .select(*keep, F.col("h.page.pagePath").alias("page_path"),
                    F.col("h.page.pageTitle").alias("page_title"),
                    F.col("h.page.hostname").alias("hostname"))
            .distinct()
            .select(F.col("page_path").alias("page_id"), "page_path", "page_title", "hostname",
                    page_section("page_path").alias("page_section"), *keep))


def dim_product(visits: DataFrame, keep: tuple = ()) -> DataFrame:
    return (product_lines(visits, keep=keep)
            .select(*keep, F.col("p.productSKU").alias("product_id"),
                    F.col("p.v2ProductName").alias("product_name"),
                    F.col("p.v2ProductCategory").alias("product_category"),
                    F.col("p.productVariant").alias("product_variant"),
                    F.col("p.productBrand").alias("product_brand"))
            .distinct())


def fact_sessions(visits: DataFrame, keep: tuple = ()) -> DataFrame:
    """``keep`` names columns of the visit that each fact carries besides its own."""
    t = F.col("totals")
    return visits.select(
        session_id().alias("session_id"), F.col("fullVisitorId").alias("user_id"), "date_id",
        traffic_source_id().alias("traffic_source_id"), F.col("visitNumber").alias("visit_number"),
        t["visits"].alias("visits"), t["hits"].alias("total_hits"), t["pageviews"].alias("pageviews"),
        t["bounces"].alias("bounces"), t["timeOnSite"].alias("time_on_site"),
        t["transactions"].alias("transactions"),
        micros(t["transactionRevenue"]).alias("transaction_revenue"),
        t["newVisits"].alias("new_visits"), *keep)


def fact_pageviews(visits: DataFrame, keep: tuple = ()) -> DataFrame:
    h = F.col("h")
    return page_hits(visits, keep).select(
        md5_hex("fullVisitorId", "visitId", h["hitNumber"]).alias("pageview_id"),
        session_id().alias("session_id"), F.col("fullVisitorId").alias("user_id"), "date_id",
        h["page"]["pagePath"].alias("page_id"), h["type"].alias("hit_type"),
        h["hitNumber"].alias("hit_number"), h["time"].alias("hit_time"),
        h["page"]["pageTitle"].alias("page_title"), h["isEntrance"].alias("is_entrance"),
        h["isExit"].alias("is_exit"), h["page"]["searchKeyword"].alias("search_keyword"), *keep)


def transaction_columns() -> list:
    h, p, tx = F.col("h"), F.col("p"), F.col("h.transaction")
    return [
        md5_hex("fullVisitorId", "visitId", h["hitNumber"], p["productSKU"]).alias("transaction_item_id"),
        session_id().alias("session_id"), F.col("fullVisitorId").alias("user_id"), F.col("date_id"),
        p["productSKU"].alias("product_id"), tx["transactionId"].alias("transaction_id"),
        h["hitNumber"].alias("hit_number"), h["time"].alias("hit_time"),
        h["eCommerceAction"]["action_type"].alias("action_type"),
        p["productQuantity"].alias("quantity"), micros(p["productPrice"]).alias("product_price"),
        micros(p["localProductRevenue"]).alias("product_revenue"),
        micros(tx["transactionRevenue"]).alias("transaction_revenue"),
        micros(tx["transactionTax"]).alias("transaction_tax"),
        micros(tx["transactionShipping"]).alias("transaction_shipping"),
    ]


def fact_transactions(visits: DataFrame, keep: tuple = ()) -> DataFrame:
    return product_lines(visits, keep=keep).select(*transaction_columns(), *keep)


def visits_for_fact(visits: DataFrame, name: str) -> DataFrame:
    """The valid visits with only what the fact ``name`` is made of.

    Moving these between tasks before the fact is built takes far fewer bytes
    than moving its rows, which repeat the visit's keys and hold hashed ids.
    """
    keys = ["fullVisitorId", "visitId", "date_id"]
    if name == "fact_sessions":
        return visits.select(*keys, "visitNumber", "trafficSource", "totals")
    pick = lambda row, *fields: F.struct(*(row[field].alias(field) for field in fields))
    if name == "fact_pageviews":
        hits = F.transform(F.filter("hits", lambda h: h["type"] == "PAGE"), lambda h: F.struct(
            *(h[field].alias(field) for field in ("hitNumber", "time", "type", "isEntrance", "isExit")),
            pick(h["page"], "pagePath", "pageTitle", "searchKeyword").alias("page")))
    else:
        hits = F.transform(F.filter("hits", lambda h: h["eCommerceAction"]["action_type"].isin(*SHOPPING_ACTIONS)), lambda h: F.struct(
            *(h[field].alias(field) for field in ("hitNumber", "time", "eCommerceAction", "transaction")),
            F.transform(h["product"], lambda p: pick(p, "productSKU", "productQuantity", "productPrice", "localProductRevenue")).alias("product")))
    return visits.select(*keys, hits.alias("hits")).where(F.size("hits") > 0)


@dataclass
class Star:
    """The eight star tables as DataFrames."""

    dim_date: DataFrame
    dim_user: DataFrame
    dim_traffic_source: DataFrame
    dim_page: DataFrame
    dim_product: DataFrame
    fact_sessions: DataFrame
    fact_pageviews: DataFrame
    fact_transactions: DataFrame

    @classmethod
    def table_names(cls) -> list[str]:
        return [f.name for f in fields(cls)]

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.table_names()}


BUILDERS = {
    "dim_date": dim_date, "dim_user": dim_user, "dim_traffic_source": dim_traffic_source,
    "dim_page": dim_page, "dim_product": dim_product, "fact_sessions": fact_sessions,
    "fact_pageviews": fact_pageviews, "fact_transactions": fact_transactions,
}


PAGE_TABLES = ("dim_page", "fact_pageviews")


def build_star(visits: DataFrame, page_visits: DataFrame | None = None) -> Star:
    """All eight tables from the valid visits (lazy; nothing runs yet).

    ``page_visits`` (valid visits read with the page fields of hits) feeds
    the page dimension and pageview fact when ``visits`` was read without them.
    """
    source = {name: (page_visits if (page_visits is not None and name in PAGE_TABLES) else visits)
              for name in BUILDERS}
    return Star(**{name: build(source[name]) for name, build in BUILDERS.items()})


# Reference SQL (DuckDB): the eight star tables as common table expressions
# over ``valid_visits`` (see ``sources.export.VALID_VISITS_CTE``).
STAR_CTE = """
dim_date AS (
  SELECT DISTINCT date_id, date_id AS full_date, CAST(year(date_id) AS BIGINT) AS year,
         CAST(month(date_id) AS BIGINT) AS month, CAST(day(date_id) AS BIGINT) AS day,
         strftime(date_id, '%A') AS day_of_week, CAST(quarter(date_id) AS BIGINT) AS quarter
  FROM valid_visits),
dim_user AS (
  SELECT DISTINCT fullVisitorId AS user_id, device.browser AS browser,
         device.operatingSystem AS operating_system, device.isMobile AS is_mobile,
         device.deviceCategory AS device_category, geoNetwork.country AS country,
         geoNetwork.city AS city
  FROM valid_visits),
dim_traffic_source AS (
  SELECT DISTINCT
         trafficSource.source || '-' || trafficSource.medium || '-' ||
           coalesce(trafficSource.campaign, 'not set') || '-' ||
           coalesce(trafficSource.adContent, 'not set') AS traffic_source_id,
         trafficSource.source AS source, trafficSource.medium AS medium,
         trafficSource.campaign AS campaign, trafficSource.adContent AS ad_content,
         trafficSource.keyword AS keyword,
         trafficSource.adwordsClickInfo.adNetworkType AS ad_network_type,
         trafficSource.isTrueDirect AS is_direct
  FROM valid_visits),
page_hits AS (
  SELECT v.fullVisitorId, v.visitId, v.date_id, h
  FROM valid_visits v, unnest(v.hits) AS t(h) WHERE h.type = 'PAGE'),
dim_page AS (
  SELECT page_path AS page_id, page_path, page_title, hostname,
         CASE WHEN starts_with(page_path, '/') THEN regexp_extract(page_path, '^/([^/?]*)', 1) END
           AS page_section
  FROM (SELECT DISTINCT h.page.pagePath AS page_path, h.page.pageTitle AS page_title,
               h.page.hostname AS hostname FROM page_hits)),
product_lines AS (
  SELECT v.fullVisitorId, v.visitId, v.date_id, h, p
  FROM valid_visits v, unnest(v.hits) AS t(h), unnest(h.product) AS u(p)
  WHERE h.eCommerceAction.action_type IN ('2', '3', '4', '5', '6') AND p.productSKU IS NOT NULL),
dim_product AS (
  SELECT DISTINCT p.productSKU AS product_id, p.v2ProductName AS product_name,
         p.v2ProductCategory AS product_category, p.productVariant AS product_variant,
         p.productBrand AS product_brand
  FROM product_lines),
fact_sessions AS (
  SELECT fullVisitorId || '-' || CAST(visitId AS VARCHAR) AS session_id, fullVisitorId AS user_id,
         date_id,
         trafficSource.source || '-' || trafficSource.medium || '-' ||
           coalesce(trafficSource.campaign, 'not set') || '-' ||
           coalesce(trafficSource.adContent, 'not set') AS traffic_source_id,
         visitNumber AS visit_number, totals.visits AS visits, totals.hits AS total_hits,
         totals.pageviews AS pageviews, totals.bounces AS bounces,
         totals.timeOnSite AS time_on_site, totals.transactions AS transactions,
         totals.transactionRevenue / 1000000 AS transaction_revenue,
         totals.newVisits AS new_visits
  FROM valid_visits),
fact_pageviews AS (
  SELECT md5(fullVisitorId || '-' || CAST(visitId AS VARCHAR) || '-' || CAST(h.hitNumber AS VARCHAR))
           AS pageview_id,
         fullVisitorId || '-' || CAST(visitId AS VARCHAR) AS session_id, fullVisitorId AS user_id,
         date_id, h.page.pagePath AS page_id, h.type AS hit_type, h.hitNumber AS hit_number,
         h.time AS hit_time, h.page.pageTitle AS page_title, h.isEntrance AS is_entrance,
         h.isExit AS is_exit, h.page.searchKeyword AS search_keyword
  FROM page_hits),
fact_transactions AS (
  SELECT md5(fullVisitorId || '-' || CAST(visitId AS VARCHAR) || '-' || CAST(h.hitNumber AS VARCHAR)
             || '-' || p.productSKU) AS transaction_item_id,
         fullVisitorId || '-' || CAST(visitId AS VARCHAR) AS session_id, fullVisitorId AS user_id,
         date_id, p.productSKU AS product_id, h.transaction.transactionId AS transaction_id,
         h.hitNumber AS hit_number, h.time AS hit_time,
         h.eCommerceAction.action_type AS action_type, p.productQuantity AS quantity,
         p.productPrice / 1000000 AS product_price, p.localProductRevenue / 1000000 AS product_revenue,
         h.transaction.transactionRevenue / 1000000 AS transaction_revenue,
         h.transaction.transactionTax / 1000000 AS transaction_tax,
         h.transaction.transactionShipping / 1000000 AS transaction_shipping
  FROM product_lines)
"""


def star_sql(select: str, extra_cte: str = "") -> str:
    """Reference SQL: valid visits and the star as CTEs, then ``select``."""
    from shopmetrics.sources.export import VALID_VISITS_CTE

    ctes = VALID_VISITS_CTE + "," + STAR_CTE + ("," + extra_cte if extra_cte else "")
    return "WITH " + ctes + "\n" + select


DIM_DATE_SQL = star_sql("SELECT * FROM dim_date")
DIM_USER_SQL = star_sql("SELECT * FROM dim_user")
DIM_TRAFFIC_SOURCE_SQL = star_sql("SELECT * FROM dim_traffic_source")
DIM_PAGE_SQL = star_sql("SELECT * FROM dim_page")
DIM_PRODUCT_SQL = star_sql("SELECT * FROM dim_product")
FACT_SESSIONS_SQL = star_sql("SELECT * FROM fact_sessions")
FACT_PAGEVIEWS_SQL = star_sql("SELECT * FROM fact_pageviews")
FACT_TRANSACTIONS_SQL = star_sql("SELECT * FROM fact_transactions")


VISIT_TABLES = ("dim_date", "dim_user", "dim_traffic_source", "fact_sessions")


class LazyStar:
    """Star tables built on first use from three sources of valid visits.

    ``visit_level`` (no hits) feeds the dimensions and the session fact,
    ``shopping`` the product dimension and transaction fact, ``pages`` the
    page dimension and pageview fact.  The visit-level source is resolved
    once and checkpointed when a visit-level table is first used, so a report
    needing sessions and both dimensions resolves visit versions once.
    """

    def __init__(self, visit_level, shopping, pages):
        self._sources = {"visit": visit_level, "shopping": shopping, "pages": pages}
        self._frames = {}
        self._tables = {}

    def _source(self, kind: str) -> DataFrame:
        if kind not in self._frames:
            frame = self._sources[kind]()
            self._frames[kind] = frame.checkpoint() if kind == "visit" else frame
        return self._frames[kind]

    def _table(self, name: str) -> DataFrame:
        if name not in self._tables:
            kind = "visit" if name in VISIT_TABLES else ("pages" if name in PAGE_TABLES else "shopping")
            self._tables[name] = BUILDERS[name](self._source(kind))
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in BUILDERS:
            return self._table(name)
        raise AttributeError(name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self._table(name) for name in BUILDERS}
