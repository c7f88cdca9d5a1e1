"""Predictive analyses with Spark ML: propensity, churn risk, clusters, recommendations, forecast.

Features are built with DataFrame expressions (per-visitor history through
the skew-safe sequence helper); models are Spark ML estimators trained and
applied on the cluster.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.columns import (as_date, local_day_of_week, local_hour, month_index, session_id,
                                           shift_months)
from shopmetrics.operators.sequence import hour_bucket, with_previous_and_running
from shopmetrics.operators.tiles import global_rank
from shopmetrics.plans.site import REPORTING_OFFSET_HOURS
from shopmetrics.session import ensure_checkpoint_dir

SCORE_FROM = _dt.date(2026, 1, 1)


def _one_hot_pipeline(categorical: list[str], numeric: list[str], estimator) -> Pipeline:
    indexer = StringIndexer(inputCols=categorical, outputCols=[f"{c}_ix" for c in categorical], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical],
                            outputCols=[f"{c}_oh" for c in categorical], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in categorical] + numeric, outputCol="features",
                                handleInvalid="keep")
    return Pipeline(stages=[indexer, encoder, assembler, estimator])


def visit_start_features(visits: DataFrame) -> DataFrame:
    """What is known when a visit starts: channel, device, place, visit number, local time,
    and the visitor's earlier visits and purchases."""
    base = visits.select(
        session_id().alias("session_id"), "fullVisitorId", "visitId", "visitStartTime", "date_id",
        F.coalesce(F.col("trafficSource.medium"), F.lit("(null)")).alias("medium"),
        F.coalesce(F.col("trafficSource.source"), F.lit("(null)")).alias("source"),
        F.coalesce(F.col("device.deviceCategory"), F.lit("(null)")).alias("device"),
        F.coalesce(F.col("geoNetwork.country"), F.lit("(null)")).alias("country"),
        F.col("visitNumber").cast("double").alias("visit_number"),
        local_hour("visitStartTime", REPORTING_OFFSET_HOURS).cast("string").alias("hour"),
        local_day_of_week("visitStartTime", REPORTING_OFFSET_HOURS).alias("weekday"),
        F.coalesce(F.col("totals.transactions") > 0, F.lit(False)).alias("label"),
        F.lit(1).alias("one"))
    base = base.withColumn("bought", F.col("label").cast("int"))
    seq = with_previous_and_running(base, "fullVisitorId", ["visitStartTime", "visitId"],
                                    hour_bucket("visitStartTime"), ["visitStartTime"], ["one", "bought"])
    gap = (F.col("visitStartTime") - F.col("prev_visitStartTime")).cast("double")
    return seq.select(
        "*", F.log1p("visit_number").alias("log_visit_number"),
        F.log1p(F.col("before_one").cast("double")).alias("log_prior_visits"),
        F.col("before_bought").cast("double").alias("prior_purchases"),
        (F.col("before_bought") > 0).cast("double").alias("has_bought"),
        F.coalesce(F.log1p(gap / 3600.0), F.lit(-1.0)).alias("log_hours_since_last"))


def conversion_propensity(visits: DataFrame, score_from=SCORE_FROM) -> DataFrame:
    """Purchase probability of each visit from start-of-visit facts.

    A logistic regression is trained on visits dated before ``score_from`` and
    scores every visit from that date on.  Features are checkpointed: indexing,
    training and scoring all read them.
    """
    ensure_checkpoint_dir(visits.sparkSession)
    feats = visit_start_features(visits).checkpoint()
    cutoff = F.lit(as_date(score_from))
    train = feats.where(F.col("date_id") < cutoff).withColumn("y", F.col("label").cast("double"))
    score = feats.where(F.col("date_id") >= cutoff)
    lr = LogisticRegression(featuresCol="features", labelCol="y", maxIter=100, regParam=0.01)
    model = _one_hot_pipeline(["medium", "source", "device", "country", "hour", "weekday"],
                              ["log_visit_number", "log_prior_visits", "prior_purchases", "has_bought",
                               "log_hours_since_last"], lr).fit(train)
    scored = model.transform(score)
    return scored.select("session_id", vector_to_array("probability")[1].alias("probability"), "label")


def user_month_activity(fact_sessions: DataFrame) -> DataFrame:
    """Per user and active month: sessions, pageviews, time, transactions, revenue, last day."""
    return fact_sessions.groupBy("user_id", month_index("date_id").alias("m")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("pageviews"), F.lit(0)).alias("pageviews"),
        F.coalesce(F.sum("time_on_site"), F.lit(0)).alias("time_on_site"),
        F.coalesce(F.sum("transactions"), F.lit(0)).alias("transactions"),
        F.coalesce(F.sum("transaction_revenue"), F.lit(0.0)).alias("revenue"),
        F.max("date_id").alias("last_day"))


def churn_risk(fact_sessions: DataFrame, as_of) -> DataFrame:
    """Probability that a user active in the last complete month does not return the next.

    Training rows are (user, month) pairs of earlier months, labelled by
    whether the user was active in the following calendar month; the model
    scores users active in the month before ``as_of``.
    """
    act = user_month_activity(fact_sessions)
    w = Window.partitionBy("user_id").orderBy("m")
    month_end_gap = F.datediff(F.last_day(F.col("last_day")), F.col("last_day")).cast("double")
    rows = act.select(
        "user_id", "m", F.log1p(F.col("sessions").cast("double")).alias("log_sessions"),
        F.log1p(F.col("pageviews").cast("double")).alias("log_pageviews"),
        F.log1p(F.col("time_on_site").cast("double")).alias("log_time"),
        (F.col("transactions") > 0).cast("double").alias("bought"),
        F.log1p(F.col("revenue")).alias("log_revenue"), month_end_gap.alias("days_idle_at_month_end"),
        F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("double").alias("active_months"),
        (F.col("m") - F.min("m").over(Window.partitionBy("user_id"))).cast("double").alias("tenure"),
        (F.lead("m").over(w) != F.col("m") + 1).alias("_gap"), F.lead("m").over(w).isNull().alias("_none"))
    last_month = month_index(F.lit(shift_months(as_of, -1)))
    rows = rows.withColumn("churned", (F.coalesce(F.col("_gap"), F.lit(True))).cast("double"))
    train = rows.where(F.col("m") < last_month)
    target = rows.where(F.col("m") == last_month)
    numeric = ["log_sessions", "log_pageviews", "log_time", "bought", "log_revenue",
               "days_idle_at_month_end", "active_months", "tenure"]
    lr = LogisticRegression(featuresCol="features", labelCol="churned", maxIter=100, regParam=0.01)
    model = Pipeline(stages=[VectorAssembler(inputCols=numeric, outputCol="features"), lr]).fit(train)
    scored = model.transform(target)
    return scored.select("user_id", F.lit(shift_months(as_of, -1).strftime("%Y-%m")).alias("year_month"),
                         vector_to_array("probability")[1].alias("churn_probability"),
                         (vector_to_array("probability")[1] >= 0.5).alias("at_risk"))


def user_clusters(fact_sessions: DataFrame, fact_transactions: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means clusters of users on log-scaled engagement and purchase features."""
    eng = fact_sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.coalesce(F.sum("pageviews"), F.lit(0)).alias("pageviews"),
        F.coalesce(F.avg("time_on_site"), F.lit(0.0)).alias("avg_time"),
        F.count_distinct("date_id").alias("days_active"))
    buy = (fact_transactions.where(F.col("action_type") == "6")
           .groupBy("user_id").agg(F.count_distinct("transaction_id").alias("orders"),
                                   F.coalesce(F.sum("product_revenue"), F.lit(0.0)).alias("spend")))
    users = eng.join(buy, "user_id", "left").fillna({"orders": 0, "spend": 0.0})
    cols = ["sessions", "pageviews", "avg_time", "days_active", "orders", "spend"]
    # Scaling, clustering and assigning all read the features.
    ensure_checkpoint_dir(users.sparkSession)
    logged = users.select("user_id", *cols, *[F.log1p(F.col(c).cast("double")).alias(f"l_{c}") for c in cols]).checkpoint()
    pipe = Pipeline(stages=[VectorAssembler(inputCols=[f"l_{c}" for c in cols], outputCol="raw"),
                            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
                            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed)])
    out = pipe.fit(logged).transform(logged)
    return out.select("user_id", F.col("cluster").cast("int").alias("cluster"), *cols)


def product_recommendations(fact_transactions: DataFrame, top_n: int = 10, seed: int = 7) -> DataFrame:
    """Top products for each buyer by implicit-feedback ALS on views, carts and purchases.

    Interactions weigh detail views 1, cart adds 3 and purchases 5; products
    the user already bought are not recommended.
    """
    weight = (F.when(F.col("action_type") == "6", 5.0).when(F.col("action_type") == "3", 3.0)
              .when(F.col("action_type") == "2", 1.0).otherwise(0.0))
    # Ids, training and the filter of products already bought all read these pairs.
    ensure_checkpoint_dir(fact_transactions.sparkSession)
    pairs = fact_transactions.groupBy("user_id", "product_id").agg(
        F.sum(weight).alias("strength"), (F.count_if(F.col("action_type") == "6") > 0).alias("bought")).checkpoint()
    inter = pairs.where(F.col("strength") > 0).drop("bought")
    # ALS needs integer ids: positions of the distinct keys, ranked without a single-task window.
    users, _ = global_rank(inter.select("user_id").distinct(), [F.col("user_id").asc()], "u")
    items, _ = global_rank(inter.select("product_id").distinct(), [F.col("product_id").asc()], "i")
    users = users.withColumn("u", F.col("u").cast("int"))
    items = items.withColumn("i", F.col("i").cast("int"))
    data = inter.join(users, "user_id").join(items, "product_id")
    als = ALS(userCol="u", itemCol="i", ratingCol="strength", implicitPrefs=True, rank=16, maxIter=10,
              regParam=0.1, alpha=10.0, seed=seed, coldStartStrategy="drop")
    model = als.fit(data)
    bought = pairs.where("bought").select("user_id", "product_id")
    # Buyers of up to 1, 2, 4, ... products: so many of a buyer's candidates can be products already bought.
    buyers = (bought.groupBy("user_id").agg(F.ceil(F.log2(F.count("*"))).cast("int").alias("size"))
              .join(users, "user_id").select("u", "size").checkpoint())
    sizes = sorted(r["size"] for r in buyers.select("size").distinct().collect())
    recs = reduce(DataFrame.union, [model.recommendForUserSubset(buyers.where(F.col("size") == size), top_n + 2 ** size)
                                    for size in sizes or [0]])
    flat = recs.select("u", F.posexplode("recommendations").alias("pos", "r")).select(
        "u", F.col("r.i").alias("i"), F.col("r.rating").alias("score"))
    named = flat.join(users.select("u", "user_id"), "u").join(items.select("i", "product_id"), "i")
    fresh = named.join(bought, ["user_id", "product_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("product_id"))
    return (fresh.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
            .select("user_id", "rank", "product_id", "score"))


def revenue_forecast(visits: DataFrame, as_of) -> DataFrame:
    """Next month's revenue per traffic medium by a least-squares trend on monthly revenue.

    All months before that of ``as_of`` count, from the first one with a visit;
    months with no revenue count as zero.  The fit is closed-form sums per
    medium, so it runs as one aggregation; the forecast is floored at zero.
    """
    target = as_date(as_of).replace(day=1)
    past = visits.where(F.col("date_id") < F.lit(target))
    start = past.agg(F.min("date_id")).first()[0] or target
    history_months = max(1, (target.year - start.year) * 12 + target.month - start.month)
    monthly = (past.groupBy(F.col("trafficSource.medium").alias("medium"), month_index("date_id").alias("m"))
               .agg((F.coalesce(F.sum("totals.transactionRevenue"), F.lit(0)) / 1e6).alias("revenue")))
    first = month_index(F.lit(start))
    x = (F.col("m") - first).cast("double")
    n = float(history_months)
    # Months without a row are zeros: sums over x run over all months 0..n-1.
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    g = monthly.groupBy("medium").agg(F.sum("revenue").alias("sy"), F.sum(x * F.col("revenue")).alias("sxy"),
                                      F.max(F.when(x == n - 1, F.col("revenue"))).alias("last"))
    slope = (n * F.col("sxy") - sx * F.col("sy")) / max(n * sxx - sx * sx, 1.0)
    intercept = (F.col("sy") - slope * sx) / n
    return g.select("medium", F.lit(target.strftime("%Y-%m")).alias("forecast_month"),
                    F.greatest(F.lit(0.0), intercept + slope * n).alias("forecast_revenue"),
                    F.coalesce(F.col("last"), F.lit(0.0)).alias("last_month_revenue"),
                    (F.col("sy") / n).alias("mean_monthly_revenue"), slope.alias("monthly_trend"))
