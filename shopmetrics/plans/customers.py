"""Top customers and their monthly spending patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.columns import asc_nf, band, exact_sum, growth_pct, shift_months, year_month
from shopmetrics.operators.series import monthly_purchases, purchases
from shopmetrics.operators.star import Star


def _per_user(bought: DataFrame) -> DataFrame:
    return bought.groupBy("user_id").agg(exact_sum("transaction_revenue").alias("_rev"),
                                         F.count_distinct("transaction_id").alias("_tx"))


def _user_totals(per_user: DataFrame, dim_user: DataFrame, top_n: int) -> DataFrame:
    users = dim_user.select("user_id", "country", "device_category")
    grouped = (per_user.join(users, "user_id", "inner")
               .groupBy("user_id", "country", "device_category")
               .agg(exact_sum("_rev").alias("total_revenue"), F.max("_tx").alias("transaction_count")))
    return (grouped.orderBy(F.col("total_revenue").desc_nulls_last(),
                            *asc_nf("user_id", "country", "device_category"))
            .limit(top_n))


def top_customers(star: Star, as_of, top_n: int = 5, months: int = 12) -> DataFrame:
    """Top (user, country, device) groups by purchase revenue since ``as_of - months``.

    The revenue of a group counts each purchase once per ``dim_user`` row of
    the user in that group.  Purchases are totalled per user *before* the join
    (revenue sum, distinct transactions), so the join sees one row per user and
    a visitor with a huge share of the rows does not skew it; the group total
    is the user's total times the number of matching dimension rows.
    """
    since = shift_months(as_of, -months)
    return _user_totals(_per_user(purchases(star.fact_transactions, since)), star.dim_user, top_n)


def customer_spend_patterns(star: Star, as_of, top_n: int = 5, months: int = 12) -> DataFrame:
    """Monthly spend, seasonality label and month-over-month change of the top customers.

    Purchases of the year are flattened once into per-(user, month,
    transaction) totals, which are checkpointed (far fewer rows than product
    lines); the yearly ranking and the members' months both add them up.
    """
    since = shift_months(as_of, -months)
    per_tx = (purchases(star.fact_transactions, since)
              .groupBy("user_id", year_month("date_id").alias("year_month"), "transaction_id")
              .agg(exact_sum("transaction_revenue").alias("rev"), F.sum("quantity").alias("qty"))
              .checkpoint())
    per_user = per_tx.groupBy("user_id").agg(exact_sum("rev").alias("_rev"),
                                             F.count_distinct("transaction_id").alias("_tx"))
    top = _user_totals(per_user, star.dim_user, top_n)
    monthly = (per_tx.join(F.broadcast(top.select("user_id").distinct()), "user_id", "left_semi")
               .groupBy("user_id", "year_month")
               .agg(exact_sum("rev").alias("monthly_revenue"),
                    F.count_distinct("transaction_id").alias("transaction_count")))
    joined = monthly.join(F.broadcast(top.select("user_id", "country", "device_category",
                                                 F.col("total_revenue").alias("yearly_revenue"))),
                          "user_id")
    w = Window.partitionBy("user_id").orderBy(*asc_nf("year_month", "country", "device_category"))
    prev = F.lag("monthly_revenue").over(w)
    m, y = F.col("monthly_revenue"), F.col("yearly_revenue")
    report = joined.select(
        "user_id", "country", "device_category", "year_month", "monthly_revenue",
        "transaction_count", "yearly_revenue",
        F.try_divide(m, y).alias("pct_of_yearly_spend"),
        band(m, [(lambda v: v > y / months * 1.5, "High Spending Month"),
                 (lambda v: v < y / months * 0.5, "Low Spending Month")],
             "Normal Spending Month").alias("spending_pattern"),
        growth_pct(m, prev, "nonzero").alias("mom_change_pct"))
    return report.orderBy(y.desc_nulls_last(), *asc_nf("user_id", "year_month", "country", "device_category"))


def member_monthly_purchases(star: Star, as_of, top_n: int = 5, months: int = 12) -> DataFrame:
    """Monthly purchase totals of the users listed by :func:`top_customers`.

    The purchases of the year are flattened once, and stored for both steps.
    """
    since = shift_months(as_of, -months)
    bought = (purchases(star.fact_transactions, since)
              .select("user_id", "date_id", "action_type", "transaction_id", "transaction_revenue", "quantity").checkpoint())
    return monthly_purchases(bought, "user_id", _user_totals(_per_user(bought), star.dim_user, top_n), since)
