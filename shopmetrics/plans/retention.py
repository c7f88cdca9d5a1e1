"""Data retention: visitors who stayed away too long leave every stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.operators import star as star_ops
from shopmetrics.plans.model import DIM_TABLES, FACT_TABLES, MODEL_TABLES, QUARANTINE, store_star, stored_rows, union_all
from shopmetrics.session import scratch_path
from shopmetrics.sources import export as export_src
from shopmetrics.sources.tables import Tables

EXPORT = "visit_export"


def store_export_and_star(export: DataFrame, store: Tables) -> None:
    """Publish a copy of the export together with the star built from it."""
    store.put(export, EXPORT)
    store_star(export, store)
    store.commit()


def split_by_visitor(rows: DataFrame, column: str, visitors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of other people, and those of ``visitors``, of which ``column`` holds the id.

    Hashes of the visitors go to every task, so that only rows with one of
    these are shuffled to compare whole ids.
    """
    ids = visitors.select(F.col("fullVisitorId").alias(column))
    if ids.count() > export_src.MOST_REPEATED:
        others, near = rows.where(F.lit(False)), rows
    else:
        hashes, hashed = F.broadcast(ids.select(F.xxhash64(column).alias("_hash")).distinct()), rows.withColumn("_hash", F.xxhash64(column))
        others, near = (hashed.join(hashes, "_hash", how).select(*rows.columns) for how in ("left_anti", "left_semi"))
    return others.unionByName(near.join(ids, column, "left_anti").select(*rows.columns)), near.join(ids, column, "left_semi").select(*rows.columns)


def expire_visitors(store: Tables, inactive_since: int) -> DataFrame:
    """Delete visitors whose last visit started before ``inactive_since`` (seconds since 1970, UTC).

    Their rows leave the export copy and the quarantine, and their facts the
    days that have any; other days are not rewritten. A dimension row stays if
    a visit that remains supports it: only rows that the expired visits had are
    looked for among the remaining ones. Everything is published as one
    version, so a stop midway changes nothing, and a second run removes
    nothing. Earlier versions still hold the deleted rows until the storage
    expires their folders. Returns per table the rows removed and left.
    """
    spark, before = store.spark, Tables(store.spark, store.root, store.version)
    export, work = store.read(EXPORT), scratch_path(store.spark, "expired-visitors")
    expired = export.groupBy("fullVisitorId").agg(F.max("visitStartTime").alias("last")).where(F.col("last") < inactive_since)
    expired.select("fullVisitorId").write.parquet(work)
    expired = spark.read.schema("fullVisitorId string").parquet(work)
    left, gone = split_by_visitor(export, "fullVisitorId", expired)

    leaving = export_src.valid_visits(export_src.current_visits(gone)).checkpoint()
    days = [r.date_id for r in leaving.select("date_id").distinct().collect()]  # calendar days
    staying = export_src.valid_visits(stored_rows(export_src.compare_repeated_visits(left), "remaining-visits"))
    for name in FACT_TABLES:
        store.put(split_by_visitor(store.read(name, days), "user_id", expired)[0], name, "date_id", days)
    for name in DIM_TABLES:
        build = star_ops.BUILDERS[name]
        store.put(store.read(name).subtract(build(leaving).subtract(build(staying))), name)
    store.put(split_by_visitor(store.read(QUARANTINE), "fullVisitorId", expired)[0], QUARANTINE)
    store.put(left, EXPORT)
    store.commit()

    count = lambda tables, name, column: tables.read(name).agg(F.count(F.lit(1)).alias(column)).withColumn("table_name", F.lit(name))
    names = [EXPORT, *MODEL_TABLES]
    both = union_all([count(before, n, "old") for n in names]).join(union_all([count(store, n, "row_count") for n in names]), "table_name")
    return both.select("table_name", (F.col("old") - F.col("row_count")).alias("removed_rows"), "row_count")
