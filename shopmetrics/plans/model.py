"""Building, refreshing and publishing the star schema as stored tables."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.functions.columns import as_date, exact_sum, ntz_lit, parse_visit_date
from shopmetrics.operators import star as star_ops
from shopmetrics.session import ensure_checkpoint_dir, scratch_path
from shopmetrics.sources import export as export_src
from shopmetrics.sources import tables

FACT_TABLES = ["fact_sessions", "fact_pageviews", "fact_transactions"]
DIM_TABLES = ["dim_date", "dim_user", "dim_traffic_source", "dim_page", "dim_product"]
QUARANTINE = "quarantine_invalid_visits"
MODEL_TABLES = DIM_TABLES + FACT_TABLES + [QUARANTINE]
CHANGES = "row_count long, added_rows long, removed_rows long"


def store_star(export: DataFrame, store: tables.Tables, days: list | None = None) -> None:
    """Put the five dimensions, three facts and the quarantine into ``store``; with ``days``, replace only these days' facts.

    Every table reads the current visits; resolving them once into a work
    folder (instead of repeating it for each of nine outputs) also cuts
    lineage, so a lost executor's work starts from files.
    """
    current = stored_rows(export_src.compare_repeated_visits(export), "current-visits")
    valid = export_src.valid_visits(current)
    for name in DIM_TABLES:
        store.put(star_ops.BUILDERS[name](valid), name)
    put_facts(valid if days is None else valid.where(F.col("date_id").isin(days)), store, days)
    store.put(export_src.quarantine_invalid_visits(current), QUARANTINE)


def stored_rows(df: DataFrame, name: str) -> DataFrame:
    """``df``, written to a work folder and read from there."""
    work = scratch_path(df.sparkSession, name)
    df.write.parquet(work, compression=tables.COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(work)


def put_facts(valid: DataFrame, store: tables.Tables, days: list | None = None, clustered: bool = False) -> None:
    """Put the three facts of the valid visits into ``store``; with ``days``, replace only these.

    ``clustered`` visits lie together by date already, and are not moved.
    """
    for name in FACT_TABLES:
        visits = star_ops.visits_for_fact(valid, name)
        visits = visits if clustered else tables.cluster_for_partitions(visits, "date_id")
        store.put(star_ops.BUILDERS[name](visits), name, "date_id", days, clustered=True)


def row_counts(store: tables.Tables) -> DataFrame:
    """Rows of each star table, as read back from storage."""
    return union_all([store.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
                      for name in MODEL_TABLES])


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def build_star_tables(export: DataFrame, root: str) -> DataFrame:
    """Build the nine star tables under ``root`` and publish them as one version.

    Facts are partitioned by ``date_id``, so that later refreshes can replace
    single days. Returns one row per table with its row count.
    """
    store = tables.Tables(export.sparkSession, root)
    store_star(export, store)
    store.commit()
    return row_counts(store)


def read_star(spark: SparkSession, root: str, version: int | None = None) -> star_ops.Star:
    """The eight star tables of one stored version, the latest by default, for reports."""
    store = tables.Tables(spark, root, version)
    return star_ops.Star(**{name: store.read(name) for name in star_ops.Star.table_names()})


def publish_versions(export: DataFrame, root: str, landed_before: list) -> DataFrame:
    """Publish the star as it was known at several times, and what changed from one to the next.

    ``landed_before`` lists landing times in order; None stands for all rows.
    Each gives a version. It shares the facts of the days on which nothing
    changed with the version before. Versions that an earlier run published are
    left as they are, so a stopped run can be repeated. Returns :func:`version_changes`.
    """
    spark = export.sparkSession
    landed = lambda until: F.lit(True) if until is None else F.coalesce(F.col("export_ts") < ntz_lit(until), F.lit(False))
    for number, until in enumerate(landed_before, 1):
        store = tables.Tables(spark, root)
        if store.version < number:
            known = export.where(landed(until))
            store_star(known, store, None if number == 1 else changed_days(known, ~landed(landed_before[number - 2])))
            store.commit()
    return version_changes(spark, root, len(landed_before))


def changed_days(export: DataFrame, is_new: Column) -> list[_dt.date]:
    """The dates that the visits among the new rows have, or had in earlier rows."""
    visits = export.select(F.xxhash64(*export_src.VISIT_KEY).alias("visit"), parse_visit_date("date").alias("day"), is_new.alias("is_new"))
    delivered = visits.where("is_new").select("visit").distinct()
    return [r.day for r in visits.where("day IS NOT NULL").join(delivered, "visit", "left_semi").select("day").distinct().collect()]


def version_changes(spark: SparkSession, root: str, last: int) -> DataFrame:
    """Per version 1 to ``last`` and star table: its rows, and those added and removed since the version before.

    Rows are compared whole, with NULL equal to NULL; repeats count. Partitions
    that two versions share are equal, and those that only one has count in
    full, so only rewritten ones are compared. Digests of 128 bits stand for the
    rows there.
    """
    stores, found = [tables.Tables(spark, root, n) for n in range(1, last + 1)], []
    for name in MODEL_TABLES:
        for before, store in zip([None, *stores], stores):
            now, old = store.folders(name), before.folders(name) if before else {}
            rewritten = [part for part in now if part in old and now[part] != old[part]]
            parts = [changed_rows(before.read(name, rewritten), store.read(name, rewritten))] if rewritten else []
            parts += [count_rows(store.read(name, now.keys() - old.keys()), "added_rows")] if now.keys() - old.keys() else []
            parts += [count_rows(before.read(name, old.keys() - now.keys()), "removed_rows")] if old.keys() - now.keys() else []
            parts.append(count_rows(store.read(name), "row_count"))
            total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("long").alias(column)
            found.append(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts, spark.createDataFrame([], CHANGES))
                         .agg(total("row_count"), total("added_rows"), total("removed_rows"))
                         .select(F.lit(store.version).alias("version"), F.lit(name).alias("table_name"), "row_count", "added_rows", "removed_rows"))
    return union_all(found)


def count_rows(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(column))


def changed_rows(before: DataFrame, now: DataFrame) -> DataFrame:
    """How many rows ``now`` has beyond those of ``before``, and the reverse."""
    # A hash passes over NULLs, so it also gets told where they are.
    values = [*now.columns, *(F.col(name).isNull() for name in now.columns)]
    digest = lambda df, sign: df.select(*(F.xxhash64(F.lit(seed), *values).alias(f"digest_{seed}") for seed in (1, 2)), F.lit(sign).alias("sign"))
    change = digest(now, 1).union(digest(before, -1)).groupBy("digest_1", "digest_2").agg(F.sum("sign").alias("change"))
    return change.agg(F.sum(F.greatest("change", F.lit(0))).alias("added_rows"), F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("removed_rows"))


def refresh_fact_partitions(export: DataFrame, root: str, start, end) -> DataFrame:
    """Rebuild the three fact tables for visit dates in [start, end] only.

    The facts of those dates are recomputed from the current export and
    published together; other dates stay as they are, and a date without
    visits loses its rows. Returns rows per (table, date) in the range.
    """
    spark = export.sparkSession
    lo, hi = as_date(start), as_date(end)
    valid = export_src.valid_visits(export_src.compare_repeated_visits(export)).where(F.col("date_id").between(F.lit(lo), F.lit(hi)))
    valid = stored_rows(valid, "visits-in-range")
    days = [lo + _dt.timedelta(days=n) for n in range((hi - lo).days + 1)]
    store = tables.Tables(spark, root)
    put_facts(valid, store, days)
    store.commit()
    return union_all([store.read(name, days).groupBy("date_id").agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "date_id", "row_count") for name in FACT_TABLES])


def report_plans() -> dict[str, Callable]:
    """The five reports, as functions of a star and a date."""
    from shopmetrics.plans import churn, customers, engagement, products, traffic

    return {
        "customer_spend_patterns": customers.customer_spend_patterns,
        "product_growth_trends": products.product_growth_trends,
        "traffic_conversion_trends": traffic.traffic_conversion_trends,
        "engagement_revenue_summary": engagement.engagement_revenue_summary,
        "monthly_churn": churn.monthly_churn,
    }


def report_frames(star: star_ops.Star, day) -> dict[str, DataFrame]:
    """The five reports for one date."""
    return {name: plan(star, day) for name, plan in report_plans().items()}


#: The measure by which a stored report is checked.
CONTROL_MEASURES = {
    "customer_spend_patterns": "monthly_revenue",
    "product_growth_trends": "monthly_revenue",
    "traffic_conversion_trends": "sessions",
    "engagement_revenue_summary": "total_segment_revenue",
    "monthly_churn": "churned_users",
}


def publish_reports(star: star_ops.Star, root: str, as_of) -> DataFrame:
    """Run the five reports for ``as_of`` and publish them together under ``<root>/reports``.

    Each report table is partitioned by ``as_of``; a rerun for the same date
    replaces only that partition, and runs for other dates are kept.  A report
    without rows leaves none stored for its date.  ``position`` grows in the
    report's final order, which files alone would not keep.
    The reports run side by side: each has many small jobs, which alone would
    leave most of a cluster idle.
    Returns one row per report with the row count of its stored partition.
    """
    spark = star.fact_sessions.sparkSession
    ensure_checkpoint_dir(spark)
    day = as_date(as_of)
    store = tables.Tables(spark, f"{root.rstrip('/')}/reports")
    reports = report_plans()

    def run(name: str) -> None:
        rows = reports[name](star, day).withColumns({"position": F.monotonically_increasing_id(), "as_of": F.lit(day)})
        store.put(rows, name, "as_of", [day])

    with ThreadPoolExecutor(len(reports)) as pool:
        for done in [pool.submit(inheritable_thread_target(spark)(run), name) for name in reports]:
            done.result()
    store.commit()
    return union_all([store.read(name, [day]).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report_name"), "row_count")
                      for name in reports])


def star_before(star: star_ops.Star, day) -> star_ops.Star:
    """The star with the facts dated before ``day``; dimensions stay whole."""
    return star_ops.Star(**{name: df.where(F.col("date_id") < F.lit(day)) if name in FACT_TABLES else df for name, df in star.tables().items()})


def backfill_reports(spark: SparkSession, root: str, days: list | None = None) -> DataFrame:
    """Publish the five reports for each of ``days``, by default today, from the star stored under ``root``.

    Each date sees only facts from before it and is published on its own, so
    a stopped run can be repeated, and other dates keep their reports. Returns
    per date and report its stored rows and the sum of its control measure.
    """
    star, days = read_star(spark, root), [as_date(day) for day in days or [_dt.date.today()]]
    for day in days:
        publish_reports(star_before(star, day), root, day)
    store = tables.Tables(spark, f"{root.rstrip('/')}/reports")
    return union_all([
        store.read(name, [day]).agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(exact_sum(measure), F.lit(0.0)).alias("control_total"))
        .select(F.lit(day).alias("as_of"), F.lit(name).alias("report_name"), "row_count", "control_total")
        for day in days for name, measure in CONTROL_MEASURES.items()])
