"""Streaming catalogue ingest: validate, quarantine, decode and keep product state current.

Each micro-batch of API responses adds a partition to three tables:

* ``documents``: every new fetch with its outcome;
* ``rejects``: the non-valid ones with their reason;
* ``decoded``: typed product rows of the valid responses;

and updates the state of the products and stores in it, ``sightings`` and
``stores``. The state is dealt over buckets by store, so that a batch rewrites
only those of its stores. All tables and the number of the batch are published
together: a batch that stopped midway left nothing, and one that the stream
repeats is recognised. Fetches seen in an earlier batch have no effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics import schemas
from shopmetrics.plans import catalog as catalog_plans
from shopmetrics.sources import catalog as catalog_src
from shopmetrics.sources.tables import Tables

BUCKETS = 32


def read_fetch_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.CATALOG_FETCHES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


class CatalogStreamJob:
    """``foreachBatch`` handler that keeps the catalogue tables under ``root`` current."""

    def __init__(self, root: str):
        self.root = root

    def next_batch(self, spark: SparkSession) -> int:
        """Number for a batch applied outside a stream: one past the newest stored."""
        return Tables(spark, self.root).notes.get("batch", -1) + 1

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        store = Tables(batch.sparkSession, self.root)
        if epoch_id <= store.notes.get("batch", -1):
            return
        fetches = batch.dropDuplicates(["fetch_id"])
        if "documents" in store:
            fetches = fetches.join(store.read("documents").select("fetch_id"), "fetch_id", "left_anti")
        classified = catalog_src.classify_documents(fetches).checkpoint()
        valid, known = classified.where("outcome = 'valid'"), ["fetch_id", "url", "status", "fetched_at"]
        decoded = catalog_src.decode_responses(classified.select(*fetches.columns)).checkpoint()
        added = {"documents": classified.select(*known, "outcome", "element_count"),
                 "rejects": classified.where("outcome <> 'valid'").select(*known, F.col("outcome").alias("reason"), "body"), "decoded": decoded}
        for name, rows in added.items():
            store.put(rows.withColumn("epoch", F.lit(epoch_id).cast("long")), name, "epoch", [epoch_id])

        bucket = F.pmod(F.xxhash64("url"), F.lit(BUCKETS)).cast("int")
        touched = [r.bucket for r in valid.select(bucket.alias("bucket")).distinct().collect()]
        for name, rows, merge in (("sightings", catalog_plans.product_sightings(decoded), catalog_plans.merge_sightings),
                                  ("stores", catalog_plans.latest_valid_fetch(valid), catalog_plans.merge_stores)):
            if name in store:
                rows = merge(store.read(name, touched).drop("bucket"), rows)
            store.put(rows.withColumn("bucket", bucket), name, "bucket", touched)
        store.notes["batch"] = epoch_id
        store.commit()


def run_catalog_stream(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    job = CatalogStreamJob(root)
    writer = stream.writeStream.foreachBatch(job).option("checkpointLocation", checkpoint)
    if available_now:
        writer.trigger(availableNow=True).start().awaitTermination()
        return job
    return writer.start()


def final_product_state(spark: SparkSession, job: CatalogStreamJob) -> DataFrame:
    """Current product state (the shape of ``catalog_latest_products``)."""
    store = Tables(spark, job.root)
    return catalog_plans.latest_products(*(store.read(name).drop("bucket") for name in ("sightings", "stores")))


def final_decoded(spark: SparkSession, job: CatalogStreamJob) -> DataFrame:
    return Tables(spark, job.root).read("decoded").drop("epoch")


def final_rejects(spark: SparkSession, job: CatalogStreamJob) -> DataFrame:
    return Tables(spark, job.root).read("rejects").drop("epoch")
