"""Reproducible stratified samples of visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.columns import micros, session_id

_HASH_RANGE = float(2 ** 63)


def stable_uniform(key: F.Column, seed: int) -> F.Column:
    """A number in [0, 1) that depends only on the key and the seed.

    The same visit is in or out of the sample however the data is
    partitioned or re-run.
    """
    h = F.xxhash64(key, F.lit(seed))
    return (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double")) / _HASH_RANGE


def session_sample(visits: DataFrame, per_stratum: int = 1000, seed: int = 42,
                   stratum: str = "trafficSource.medium") -> DataFrame:
    """About ``per_stratum`` visits per traffic medium (all of a smaller one), reproducibly.

    Each medium is sampled with fraction min(1, per_stratum / size); ``weight``
    (1 / fraction) scales sample counts back to the whole.  Only the
    per-medium counts are aggregated; sampling itself is a row-wise filter.
    """
    rows = visits.select(session_id().alias("session_id"), F.col(stratum).alias("medium"),
                         "fullVisitorId", "date_id", F.col("trafficSource.source").alias("source"),
                         F.col("device.deviceCategory").alias("device_category"),
                         F.col("totals.pageviews").alias("pageviews"),
                         F.col("totals.transactions").alias("transactions"),
                         micros("totals.transactionRevenue").alias("revenue"))
    sizes = rows.groupBy("medium").agg(F.count(F.lit(1)).alias("stratum_size"))
    fraction = F.least(F.lit(1.0), F.lit(float(per_stratum)) / F.col("stratum_size"))
    sized = rows.join(sizes, rows["medium"].eqNullSafe(sizes["medium"])).drop(sizes["medium"])
    return (sized.withColumn("sample_fraction", fraction)
            .where(stable_uniform(F.col("session_id"), seed) < F.col("sample_fraction"))
            .withColumn("weight", 1.0 / F.col("sample_fraction"))
            .select("session_id", "medium", "source", "device_category", "date_id", "pageviews",
                    "transactions", "revenue", "stratum_size", "sample_fraction", "weight"))
