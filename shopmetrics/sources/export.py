"""The nested session export: reading, version resolution and date checks.

The export is delivered with repeats: identical copies, and later restatements
of a visit with a newer ``export_ts``.  Every model job works on the *current*
row of each visit (the most recently landed version) whose visit date parses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmetrics import schemas
from shopmetrics.functions.columns import parse_visit_date, visit_date_is_valid
from shopmetrics.session import scratch_path

VISIT_KEY = ["fullVisitorId", "visitId"]
# So many hashes of visits delivered more than once are sent to every task (about 100 MB); with more, all rows are compared.
MOST_REPEATED = 4_000_000


def read_visit_export(spark: SparkSession, path: str | list[str], hit_fields=None) -> DataFrame:
    """Scan all shards of the export with the declared nested schema.

    ``hit_fields`` narrows each hit to those fields (see ``schemas``), so
    the Parquet reader skips the other nested columns.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(schemas.visit_export_schema(hit_fields)).parquet(*paths)


def current_visits(export: DataFrame) -> DataFrame:
    """One row per (fullVisitorId, visitId): the version with the latest export_ts.

    Adds ``version_count`` (distinct export_ts seen), ``delivered_rows`` (all
    rows, repeats included) and ``date_valid``.  Every other column of the
    kept row passes through.

    Plan: one window partitioned by the visit key and ordered by landing time
    (newest first) computes the counts and numbers the rows, and the first
    row is kept.  That is a single shuffle of the export by the key plus a
    sort, the least any de-duplication needs; identical copies collapse in
    the same step.  The key includes visitId, so a visitor with very many
    visits still spreads over many tasks, and columns not used downstream
    are pruned through the window.
    """
    ordered = Window.partitionBy(*VISIT_KEY).orderBy(F.col("export_ts").desc())
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = (export
              .withColumn("_rn", F.row_number().over(ordered))
              .withColumn("version_count", F.size(F.collect_set("export_ts").over(whole)).cast("long"))
              .withColumn("delivered_rows", F.count(F.lit(1)).over(whole)))
    latest = ranked.where(F.col("_rn") == 1).drop("_rn")
    return latest.withColumn("date_valid", visit_date_is_valid("date"))


def split_repeated_visits(visits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of visits that occur once, and the others, among which versions must be compared.

    A first pass over the keys alone finds the hashes that occur more than
    once, so that whole rows of the first kind need no shuffle. Two visits that
    share a hash are merely compared without need. The pass runs at once.
    """
    spark, work = visits.sparkSession, scratch_path(visits.sparkSession, "repeated-visits")
    rows = visits.withColumn("_hash", F.xxhash64(*VISIT_KEY))
    rows.groupBy("_hash").count().where("count > 1").select("_hash").write.parquet(work)
    repeated = spark.read.schema("_hash long").parquet(work)
    if repeated.count() > MOST_REPEATED:
        return visits.where(F.lit(False)), visits
    return tuple(rows.join(F.broadcast(repeated), "_hash", how).drop("_hash") for how in ("left_anti", "left_semi"))


def compare_repeated_visits(export: DataFrame) -> DataFrame:
    """:func:`current_visits`, for jobs that need whole rows: only visits delivered more than once are shuffled."""
    single, repeated = split_repeated_visits(export)
    single = single.withColumns({
        "version_count": F.col("export_ts").isNotNull().cast("long"), "delivered_rows": F.lit(1).cast("long"),
        "date_valid": visit_date_is_valid("date")})
    return single.unionByName(current_visits(repeated))


def current_visit_summary(export: DataFrame) -> DataFrame:
    """The compared columns of :func:`current_visits`."""
    return current_visits(export).select(*VISIT_KEY, "export_ts", "version_count",
                                         "delivered_rows", "date_valid")


def valid_visits(current: DataFrame) -> DataFrame:
    """Current visits with a parsable visit date, with ``date_id`` added."""
    return (current.where(F.col("date_valid"))
            .withColumn("date_id", parse_visit_date("date")))


def quarantine_invalid_visits(current: DataFrame) -> DataFrame:
    """Current visits whose date is NULL or not a real ``yyyyMMdd`` day, with the reason."""
    return (current.where(~F.col("date_valid"))
            .select(*VISIT_KEY, "export_ts", "date",
                    F.when(F.col("date").isNull(), F.lit("null_date"))
                    .otherwise(F.lit("invalid_date")).alias("reason")))


def load_valid_visits(spark: SparkSession, path: str) -> DataFrame:
    """Read the export and keep the current, date-valid row of each visit."""
    return valid_visits(current_visits(read_visit_export(spark, path)))


# Reference SQL (DuckDB) over the raw ``visit_export`` table: the current row
# of each visit and its date check, as common table expressions.
VALID_VISITS_CTE = """
visit_versions AS (
  SELECT fullVisitorId, visitId, max(export_ts) AS latest_ts,
         count(DISTINCT export_ts) AS version_count, count(*) AS delivered_rows
  FROM visit_export GROUP BY fullVisitorId, visitId),
latest_rows AS (
  SELECT e.*, s.version_count, s.delivered_rows,
         row_number() OVER (PARTITION BY e.fullVisitorId, e.visitId ORDER BY e.export_ts DESC) AS rn
  FROM visit_export e JOIN visit_versions s USING (fullVisitorId, visitId)),
checked_visits AS (
  SELECT * EXCLUDE (rn),
         coalesce(regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL,
                  false) AS date_valid
  FROM latest_rows WHERE rn = 1),
valid_visits AS (
  SELECT *, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS date_id FROM checked_visits WHERE date_valid)
"""

CURRENT_VISITS_SQL = "WITH " + VALID_VISITS_CTE + """
SELECT fullVisitorId, visitId, export_ts, version_count, delivered_rows, date_valid FROM checked_visits
"""

QUARANTINE_INVALID_VISITS_SQL = "WITH " + VALID_VISITS_CTE + """
SELECT fullVisitorId, visitId, export_ts, date,
       CASE WHEN date IS NULL THEN 'null_date' ELSE 'invalid_date' END AS reason
FROM checked_visits WHERE NOT date_valid
"""
