"""The visitor profile (device and place) that holds at each visit.

``dim_user`` has a row for every profile that a visitor ever had, so joining it
multiplies facts. The history gives each version its time, and every fact
exactly one version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.columns import epoch_seconds_ntz, session_id
from shopmetrics.operators.sequence import hour_bucket, with_previous_and_running
from shopmetrics.operators.star import BUILDERS, visits_for_fact
from shopmetrics.plans.model import stored_rows
from shopmetrics.sources.export import VALID_VISITS_CTE
from shopmetrics.sources.tables import Tables, cluster_for_partitions

PROFILE = ["browser", "operating_system", "is_mobile", "device_category", "country", "city"]
FACT_IDS = {"fact_sessions": "session_id", "fact_pageviews": "pageview_id", "fact_transactions": "transaction_item_id"}


def visit_versions(visits: DataFrame) -> DataFrame:
    """Per valid visit: user_id, session_id, its start, its ``profile`` and the ``version`` that it belongs to.

    A version starts wherever the profile differs from that of the visit
    before. Visitors with very many visits are worked on by the hour.
    """
    device, place = F.col("device"), F.col("geoNetwork")
    values = (device["browser"], device["operatingSystem"], device["isMobile"], device["deviceCategory"], place["country"], place["city"])
    rows = visits.select("fullVisitorId", "visitId", "visitStartTime", F.struct(*(v.alias(n) for v, n in zip(values, PROFILE, strict=True))).alias("profile"))
    order = ["visitStartTime", "visitId"]
    rows = with_previous_and_running(rows, "fullVisitorId", order, hour_bucket(), ["profile"], [])
    rows = rows.withColumn("changed", (~F.col("profile").eqNullSafe(F.col("prev_profile"))).cast("long")).drop("prev_profile", "is_last")
    rows = with_previous_and_running(rows, "fullVisitorId", order, hour_bucket(), [], ["changed"])
    return rows.select(F.col("fullVisitorId").alias("user_id"), session_id().alias("session_id"), "visitStartTime", "profile",
                       (F.col("before_changed") + F.col("changed")).alias("version"))


def profile_history(versions: DataFrame) -> DataFrame:
    """One row per version: its profile, the time from which and until which it holds, and its visits.

    The next version is found by its number, so that no task has to order all versions of one visitor.
    """
    found = versions.groupBy("user_id", "version").agg(F.first("profile").alias("profile"), F.min("visitStartTime").alias("start"),
                                                       F.count(F.lit(1)).alias("visits"))
    following = found.select("user_id", (F.col("version") - 1).alias("version"), F.col("start").alias("end"))
    return found.join(following, ["user_id", "version"], "left").select(
        "user_id", "version", "profile.*", epoch_seconds_ntz("start").alias("valid_from"), epoch_seconds_ntz("end").alias("valid_to"), "visits")


def profile_at_visit(versions: DataFrame) -> DataFrame:
    """Per visit the version that holds at its start: of visits in one second, all take the last one's."""
    together = Window.partitionBy("user_id", "visitStartTime")
    held = F.max(F.struct("version", "profile")).over(together)
    return versions.select("user_id", "session_id", held.alias("held")).select(
        "user_id", "session_id", F.col("held.version").alias("profile_version"), "held.profile.*")


def store_facts_with_profiles(visits: DataFrame, store: Tables) -> None:
    """Publish each fact of the valid visits with all its columns and the profile of its visit.

    Profiles are worked out and joined once per visit, an equality that keeps
    large visitors spread out, before a visit becomes many facts.
    """
    profiles = stored_rows(profile_at_visit(visit_versions(visits)), "visit-profiles")
    for name in FACT_IDS:
        rows = visits_for_fact(visits, name).withColumns({"user_id": F.col("fullVisitorId"), "session_id": session_id()})
        rows = cluster_for_partitions(rows.join(profiles, ["user_id", "session_id"]).drop("user_id", "session_id"), "date_id")
        store.put(BUILDERS[name](rows, keep=("profile_version", *PROFILE)), name, "date_id", clustered=True)
    store.commit()


def facts_with_profiles(store: Tables) -> DataFrame:
    """All stored facts in one table: where each row comes from, its keys and its profile."""
    found = None
    for name, key in FACT_IDS.items():
        rows = store.read(name).select(F.lit(name).alias("fact_table"), F.col(key).alias("fact_id"), "session_id", "user_id", "date_id",
                                       "profile_version", *PROFILE)
        found = rows if found is None else found.union(rows)
    return found


_VERSIONS_SQL = "WITH " + VALID_VISITS_CTE + """,
visits AS (SELECT *, device.browser AS browser, device.operatingSystem AS operating_system, device.isMobile AS is_mobile,
                  device.deviceCategory AS device_category, geoNetwork.country AS country, geoNetwork.city AS city FROM valid_visits),
marked AS (SELECT *, CASE WHEN lag(visitId) OVER w IS NOT NULL AND (browser, operating_system, is_mobile, device_category, country, city)
                  IS NOT DISTINCT FROM lag((browser, operating_system, is_mobile, device_category, country, city)) OVER w THEN 0 ELSE 1 END AS changed
           FROM visits WINDOW w AS (PARTITION BY fullVisitorId ORDER BY visitStartTime, visitId)),
versions AS (SELECT *, CAST(sum(changed) OVER (PARTITION BY fullVisitorId ORDER BY visitStartTime, visitId) AS BIGINT) AS version FROM marked),
history AS (SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY version) AS valid_to
            FROM (SELECT fullVisitorId AS user_id, version, any_value(browser) AS browser, any_value(operating_system) AS operating_system,
                         any_value(is_mobile) AS is_mobile, any_value(device_category) AS device_category, any_value(country) AS country,
                         any_value(city) AS city, make_timestamp(min(visitStartTime) * 1000000) AS valid_from, count(*) AS visits
                  FROM versions GROUP BY ALL))
"""

VISITOR_PROFILE_HISTORY_SQL = _VERSIONS_SQL + """
SELECT user_id, version, browser, operating_system, is_mobile, device_category, country, city, valid_from, valid_to, visits FROM history
"""

#: Session facts alone, joined over the intervals.
SESSION_PROFILES_SQL = _VERSIONS_SQL + """
SELECT concat(v.fullVisitorId, '-', v.visitId) AS session_id, h.version AS profile_version, h.browser, h.city
FROM visits v JOIN history h ON h.user_id = v.fullVisitorId AND h.valid_from <= make_timestamp(v.visitStartTime * 1000000)
 AND (h.valid_to IS NULL OR make_timestamp(v.visitStartTime * 1000000) < h.valid_to)
"""
