"""Data-quality checks on the export and the star: totals, fact ids, landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.columns import parse_visit_date, session_id, visit_date_is_valid
from shopmetrics.sources.export import VISIT_KEY

MEASURES = ["hits", "pageviews", "transactions", "transactionRevenue"]


def visit_totals_reconciliation(visits: DataFrame) -> DataFrame:
    """Visits whose stated totals (NULL as 0) disagree with values computed from their hits."""
    hits = F.coalesce(F.col("hits"), F.array())
    with_tx = F.filter(hits, lambda h: h["transaction"]["transactionId"].isNotNull())
    t = F.col("totals")
    computed = {
        "hits": F.size(hits),
        "pageviews": F.size(F.filter(hits, lambda h: h["type"] == "PAGE")),
        "transactions": F.size(with_tx),
        "transactionRevenue": F.aggregate(
            with_tx, F.lit(0).cast("long"),
            lambda acc, h: acc + F.coalesce(h["transaction"]["transactionRevenue"], F.lit(0).cast("long"))),
    }
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"),
                               F.coalesce(t[m], F.lit(0)).cast("long").alias("stated"),
                               computed[m].cast("long").alias("computed")) for m in MEASURES])
    rows = visits.select(session_id().alias("session_id"), F.inline(pairs))
    return rows.where(F.col("stated") != F.col("computed"))


def duplicate_fact_ids(fact_pageviews: DataFrame, fact_transactions: DataFrame) -> DataFrame:
    """Fact ids occurring more than once, with occurrences and distinct full rows.

    Rows are compared by a digest of all their columns, so that each fact is
    read once and only ids and digests are shuffled.
    """
    def one(df: DataFrame, table: str, key: str) -> DataFrame:
        digest = F.md5(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}))
        return (df.select(F.col(key).alias("id"), digest.alias("digest"))
                .groupBy("id", "digest").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("id").agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows"))
                .where(F.col("occurrences") > 1)
                .select(F.lit(table).alias("table_name"), "id", "occurrences", "distinct_rows"))

    return one(fact_pageviews, "fact_pageviews", "pageview_id").unionByName(
        one(fact_transactions, "fact_transactions", "transaction_item_id"))


def export_landing_audit(export: DataFrame) -> DataFrame:
    """Per landing day: rows, exact repeats, restatements, late rows and bad dates.

    The per-visit window that finds each visit's first landing reads only
    the key and landing time.
    """
    first_landing = F.min("export_ts").over(Window.partitionBy(*VISIT_KEY))
    landing = F.to_date("export_ts")
    visit_date = parse_visit_date("date")
    rows = export.select(*VISIT_KEY, "export_ts", "date",
                         (F.col("export_ts") > first_landing).alias("_restated"),
                         landing.alias("landing_date"))
    return rows.groupBy("landing_date").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count_distinct(*VISIT_KEY, "export_ts")).alias("exact_repeats"),
        F.count_if("_restated").alias("restated"),
        F.count_if(visit_date_is_valid("date") & (F.datediff("landing_date", visit_date) > 1)).alias("late"),
        F.count_if(~visit_date_is_valid("date")).alias("bad_date"))


# Reference SQL (DuckDB) over the raw export.
def _sql(select: str, extra: str = "") -> str:
    from shopmetrics.operators.star import star_sql

    return star_sql(select, extra)


STAR_JOINS = [(fact, dimension, key) for fact, joins in {
    "fact_sessions": {"dim_date": "date_id", "dim_user": "user_id", "dim_traffic_source": "traffic_source_id"},
    "fact_pageviews": {"dim_date": "date_id", "dim_user": "user_id", "dim_page": "page_id"},
    "fact_transactions": {"dim_date": "date_id", "dim_user": "user_id", "dim_product": "product_id"},
}.items() for dimension, key in joins.items()]


def star_join_audit(star) -> DataFrame:
    """How many rows each join of a fact and a dimension drops or multiplies.

    Both sides are counted by key first, so a join meets each key once and no
    joined row is ever made, however often keys repeat.
    """
    found = None
    for fact, dimension, key in STAR_JOINS:
        rows = getattr(star, fact).groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"))
        matches = getattr(star, dimension).groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("matches"))
        both = rows.join(matches, "key", "left").withColumn("matches", F.coalesce("matches", F.lit(0)))
        total = lambda when: F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0))
        audit = both.agg(
            total(F.lit(True)).alias("fact_rows"), total(F.col("key").isNull()).alias("null_keys"),
            total(F.col("key").isNotNull() & (F.col("matches") == 0)).alias("unmatched"), total(F.col("matches") > 1).alias("multiplied"),
            F.coalesce(F.sum(F.col("n") * F.col("matches")), F.lit(0)).alias("joined_rows"),
            F.coalesce(F.max("matches"), F.lit(0)).alias("max_matches"))
        audit = audit.select(F.lit(fact).alias("fact_table"), F.lit(dimension).alias("dimension"), "*")
        found = audit if found is None else found.union(audit)
    return found


VISIT_TOTALS_RECONCILIATION_SQL = _sql("""
SELECT session_id, measure, stated, computed FROM (
  SELECT v.fullVisitorId || '-' || CAST(v.visitId AS VARCHAR) AS session_id,
         CAST(coalesce(v.totals.hits, 0) AS BIGINT) AS s_hits, coalesce(c.nh, 0) AS c_hits,
         CAST(coalesce(v.totals.pageviews, 0) AS BIGINT) AS s_pageviews, coalesce(c.np, 0) AS c_pageviews,
         CAST(coalesce(v.totals.transactions, 0) AS BIGINT) AS s_transactions, coalesce(c.nt, 0) AS c_transactions,
         CAST(coalesce(v.totals.transactionRevenue, 0) AS BIGINT) AS s_transactionRevenue,
         CAST(coalesce(c.rev, 0) AS BIGINT) AS c_transactionRevenue
  FROM valid_visits v LEFT JOIN hit_counts c USING (fullVisitorId, visitId))
UNPIVOT ((stated, computed) FOR measure IN ((s_hits, c_hits) AS 'hits',
                                            (s_pageviews, c_pageviews) AS 'pageviews',
                                            (s_transactions, c_transactions) AS 'transactions',
                                            (s_transactionRevenue, c_transactionRevenue) AS 'transactionRevenue'))
WHERE stated <> computed
""", """
hit_counts AS (
  SELECT v.fullVisitorId, v.visitId, count(*) AS nh, count(*) FILTER (WHERE h.type = 'PAGE') AS np,
         count(*) FILTER (WHERE h.transaction.transactionId IS NOT NULL) AS nt,
         sum(h.transaction.transactionRevenue) FILTER (WHERE h.transaction.transactionId IS NOT NULL) AS rev
  FROM valid_visits v, unnest(v.hits) AS t(h) GROUP BY 1, 2)
""")

DUPLICATE_FACT_IDS_SQL = _sql("""
SELECT 'fact_pageviews' AS table_name, pageview_id AS id, count(*) AS occurrences,
       count(DISTINCT fp) AS distinct_rows
FROM fact_pageviews fp GROUP BY pageview_id HAVING count(*) > 1
UNION ALL
SELECT 'fact_transactions', transaction_item_id, count(*), count(DISTINCT ft)
FROM fact_transactions ft GROUP BY transaction_item_id HAVING count(*) > 1
""")

EXPORT_LANDING_AUDIT_SQL = """
SELECT landing_date, count(*) AS rows,
       count(*) - count(DISTINCT (fullVisitorId, visitId, export_ts)) AS exact_repeats,
       count(*) FILTER (WHERE restated) AS restated,
       count(*) FILTER (WHERE ok AND date_diff('day', CAST(try_strptime(date, '%Y%m%d') AS DATE), landing_date) > 1)
         AS late,
       count(*) FILTER (WHERE NOT ok) AS bad_date
FROM (SELECT *, CAST(export_ts AS DATE) AS landing_date,
             export_ts > min(export_ts) OVER (PARTITION BY fullVisitorId, visitId) AS restated,
             coalesce(regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL, false) AS ok
      FROM visit_export)
GROUP BY landing_date
"""


STAR_JOIN_AUDIT_SQL = _sql(" UNION ALL ".join(f"""
SELECT '{fact}' AS fact_table, '{dimension}' AS dimension, count(*) AS fact_rows, count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE key IS NOT NULL AND matches = 0) AS unmatched, count(*) FILTER (WHERE matches > 1) AS multiplied,
       CAST(coalesce(sum(matches), 0) AS BIGINT) AS joined_rows, coalesce(max(matches), 0) AS max_matches
FROM (SELECT f.{key} AS key, coalesce(d.n, 0) AS matches
      FROM {fact} f LEFT JOIN (SELECT {key}, count(*) AS n FROM {dimension} GROUP BY 1) d ON d.{key} = f.{key})""" for fact, dimension, key in STAR_JOINS))
