"""Streaming jobs over the export: current visits, daily KPIs, hourly channel traffic.

The export arrives as a stream of landed rows (any streaming source with the
export schema, e.g. a landing folder of Parquet files).  ``foreachBatch``
merges each micro-batch into the current-visit state and then refreshes the
derived tables for the days the batch touched, so late rows and restatements
correct earlier results.  All tables of a batch and its number are published
together; a batch that the stream repeats after a restart is recognised.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics import schemas
from shopmetrics.functions.columns import epoch_seconds_ntz, micros_sum, parse_visit_date, visit_date_is_valid
from shopmetrics.plans import site
from shopmetrics.sources.tables import Tables
from shopmetrics.streaming import visit_state

EPOCH = _dt.date(1970, 1, 1)
KPIS, HOURLY = "daily_site_kpis", "hourly_channel_traffic"
# None of the tables made here looks into a visit's hits, most of its bytes; merging a batch moves the rest only.
COLUMNS = [name for name in visit_state.EXPORT_COLUMNS if name != "hits"]


def read_landing_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Export rows landing as Parquet files in ``folder``, as a stream."""
    reader = spark.readStream.schema(schemas.VISIT_EXPORT)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _valid(state: DataFrame) -> DataFrame:
    return state.where(visit_date_is_valid("date")).withColumn("date_id", parse_visit_date("date"))


def refresh_daily_kpis(store: Tables, touched: visit_state.Touched) -> None:
    """Recompute the KPIs of the touched visit dates and replace those days."""
    visits = _valid(store.read(visit_state.STATE, touched.parts))
    store.put(site.daily_site_kpis(visits), KPIS, "date_id", touched.days)


def hourly_channel_traffic(visits: DataFrame) -> DataFrame:
    """Visits per UTC hour of visit start, source and medium, with conversions and revenue."""
    hour = F.window(epoch_seconds_ntz("visitStartTime"), "1 hour")["start"]
    g = visits.groupBy(hour.alias("hour_start"), F.col("trafficSource.source").alias("source"),
                       F.col("trafficSource.medium").alias("medium")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.coalesce(F.col("totals.transactions") > 0, F.lit(False))).alias("converting_sessions"),
        micros_sum("totals.transactionRevenue", zero_when_empty=True).alias("revenue"))
    return g


def refresh_hourly_traffic(store: Tables, touched: visit_state.Touched) -> None:
    """Recompute every hour of the UTC days on which the touched visits start or started.

    All visits of these days count, whatever their visit date. The start times
    also bound what the scan reads, since a partition's files cover few days.
    """
    started = F.to_date(epoch_seconds_ntz("visitStartTime"))
    visits = _valid(store.read(visit_state.STATE)).where(started.isin(touched.utc_days))
    if touched.utc_days:
        seconds = [(day - EPOCH).days * 86_400 for day in (touched.utc_days[0], touched.utc_days[-1])]
        visits = visits.where(F.col("visitStartTime").between(seconds[0], seconds[1] + 86_399))
    hourly = hourly_channel_traffic(visits).withColumn("utc_date", F.to_date("hour_start"))
    store.put(hourly, HOURLY, "utc_date", touched.utc_days)


class VisitStreamJob:
    """``foreachBatch`` handler: merge visits, refresh the requested outputs, publish them together."""

    def __init__(self, root: str, daily_kpis: bool = False, hourly_traffic: bool = False):
        self.root = root
        self.refreshes = [refresh_daily_kpis] * daily_kpis + [refresh_hourly_traffic] * hourly_traffic

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        store = Tables(batch.sparkSession, self.root)
        if epoch_id <= store.notes.get("batch", -1):
            return
        touched = visit_state.upsert_visits(store, batch, COLUMNS)
        for refresh in self.refreshes:
            refresh(store, touched)
        store.notes["batch"] = epoch_id
        store.commit()


def run_visit_stream(stream: DataFrame, root: str, checkpoint: str, daily_kpis: bool = False,
                     hourly_traffic: bool = False, available_now: bool = True):
    """Run the visit stream into tables under ``root``.

    With ``available_now`` the query processes everything landed so far and
    stops (returns the handler, which names the root); otherwise it keeps
    running and the started query is returned.  Rerunning with the same
    ``checkpoint`` resumes after the last committed micro-batch.
    """
    job = VisitStreamJob(root, daily_kpis, hourly_traffic)
    writer = stream.select(*COLUMNS).writeStream.foreachBatch(job).option("checkpointLocation", checkpoint)
    if available_now:
        writer.trigger(availableNow=True).start().awaitTermination()
        return job
    return writer.start()


def final_current_visits(spark: SparkSession, job: VisitStreamJob) -> DataFrame:
    return visit_state.state_as_current_visits(Tables(spark, job.root).read(visit_state.STATE))


def final_daily_kpis(spark: SparkSession, job: VisitStreamJob) -> DataFrame:
    return Tables(spark, job.root).read(KPIS)


def final_hourly_traffic(spark: SparkSession, job: VisitStreamJob) -> DataFrame:
    return Tables(spark, job.root).read(HOURLY).drop("utc_date")
