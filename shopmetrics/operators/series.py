"""Monthly series helpers: purchases, member totals and period-over-period change."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.columns import exact_sum, growth_pct, year_month
from shopmetrics.operators.star import PURCHASE


def purchases(fact_transactions: DataFrame, since: _dt.date | None = None,
              until: _dt.date | None = None) -> DataFrame:
    """Completed purchases (action ``6``), optionally within [since, until]."""
    cond = F.col("action_type") == PURCHASE
    if since is not None:
        cond = cond & (F.col("date_id") >= F.lit(since))
    if until is not None:
        cond = cond & (F.col("date_id") <= F.lit(until))
    return fact_transactions.where(cond)


def monthly_purchases(fact_transactions: DataFrame, key: str, members: DataFrame,
                      since: _dt.date) -> DataFrame:
    """Monthly purchase totals for the ``key`` values listed in ``members``.

    ``members`` is a small set (a top-k list), so the semi-join broadcasts it;
    a member appears once per month however often it is listed.
    """
    chosen = members.select(key).distinct()
    return (purchases(fact_transactions, since)
            .join(F.broadcast(chosen), key, "left_semi")
            .groupBy(key, year_month("date_id").alias("year_month"))
            .agg(exact_sum("transaction_revenue").alias("monthly_revenue"),
                 F.sum("quantity").alias("monthly_quantity"),
                 F.count_distinct("transaction_id").alias("transaction_count")))


def period_change(df: DataFrame, keys: list[str], order: list[Column], value: str,
                  guard: str = "positive", prefix: str | None = None) -> DataFrame:
    """Add previous value, difference and percent change of ``value`` per ``keys``.

    The previous row is the one before in ``order`` within the key, so missing
    periods are skipped rather than treated as zero.
    """
    p = prefix or value
    w = Window.partitionBy(*keys).orderBy(*order)
    prev = F.lag(value).over(w)
    return (df.withColumn(f"previous_{p}", prev)
            .withColumn(f"{p}_change", F.col(value) - F.col(f"previous_{p}"))
            .withColumn(f"{p}_change_pct", growth_pct(value, f"previous_{p}", guard)))


def product_period_change(fact_transactions: DataFrame) -> DataFrame:
    """Month-over-month change of units sold for every product, over all dates."""
    monthly = (purchases(fact_transactions).where(F.col("product_id").isNotNull())
               .groupBy("product_id", year_month("date_id").alias("year_month"))
               .agg(F.sum("quantity").alias("quantity"), exact_sum("product_revenue").alias("revenue")))
    w = Window.partitionBy("product_id").orderBy("year_month")
    out = (monthly.withColumn("previous_month", F.lag("year_month").over(w))
           .withColumn("previous_quantity", F.lag("quantity").over(w)))
    return out.select(
        "product_id", "year_month", "quantity", "revenue", "previous_month", "previous_quantity",
        (F.col("quantity") - F.col("previous_quantity")).alias("quantity_change"),
        growth_pct("quantity", "previous_quantity").alias("quantity_change_pct"))
