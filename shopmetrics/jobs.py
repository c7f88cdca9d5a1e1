"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet`` (``visit_export``,
``catalog_fetches``, ``catalog_lines``, ``sku_listings``).  Reports take their
reporting date as ``as_of``, by default ``AS_OF``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from shopmetrics import schemas
from shopmetrics.operators import series, star as star_ops
from shopmetrics.plans import catalog as catalog_plans
from shopmetrics.plans import (anomalies, approx, attribution, carts, churn, customers, demand, drift, engagement, margin, model,
                               paths, products, profiles, quality, retention, revisions, sample, shopping, site, traffic)
from shopmetrics.plans import models as ml
from shopmetrics.session import scratch_path, table_path
from shopmetrics.sources import catalog as catalog_src
from shopmetrics.sources import export as export_src
from shopmetrics.sources import tables
from shopmetrics.streaming import catalog as catalog_stream

# Reporting date of the scheduled reports.
AS_OF = _dt.date(2026, 3, 1)
# Landing times up to which published star versions know the export; None is all of it.
VERSION_TIMES = [_dt.datetime(2025, 7, 1), _dt.datetime(2025, 10, 1), _dt.datetime(2026, 1, 1), None]
# Reporting dates for which reports are made up for.
BACKFILL_DAYS = [_dt.date(2025, 10, 1), _dt.date(2025, 11, 1), _dt.date(2025, 12, 1), _dt.date(2026, 1, 1), _dt.date(2026, 2, 1), AS_OF]


PAGES = schemas.PAGE_HIT_FIELDS
SHOPPING = schemas.SHOPPING_HIT_FIELDS


def read_export(spark: SparkSession, data_dir: str, hit_fields=None) -> DataFrame:
    return export_src.read_visit_export(spark, table_path(data_dir, "visit_export"), hit_fields)


def load_valid_visits(spark: SparkSession, data_dir: str, hit_fields=None) -> DataFrame:
    """Current, date-valid visits; ``hit_fields`` limits which hit fields are read."""
    return export_src.valid_visits(export_src.current_visits(read_export(spark, data_dir, hit_fields)))


def load_star(spark: SparkSession, data_dir: str) -> star_ops.LazyStar:
    """The star for the reports: the one stored under ``data_dir``, or else built from the export there.

    A star from the export builds each table on first use.
    Each table's scan reads only the hit fields it uses: none for the
    visit-level tables (resolved once and shared), page fields for the page
    dimension and pageview fact, shopping fields for the rest.
    """
    if "fact_sessions" in tables.Tables(spark, data_dir):
        return model.read_star(spark, data_dir)
    return star_ops.LazyStar(lambda: load_valid_visits(spark, data_dir).drop("hits"),
                             lambda: load_valid_visits(spark, data_dir, SHOPPING),
                             lambda: load_valid_visits(spark, data_dir, PAGES))


# --- export resolution -------------------------------------------------------

def current_visits(spark, data_dir):
    return export_src.current_visit_summary(read_export(spark, data_dir))


def quarantine_invalid_visits(spark, data_dir, root=None):
    """Write the quarantined visits to their own table and return it as stored."""
    root = root or scratch_path(spark, "quarantine")
    bad = export_src.quarantine_invalid_visits(export_src.current_visits(read_export(spark, data_dir)))
    tables.replace_table(bad, root, "quarantine_invalid_visits")
    return tables.read_table(spark, root, "quarantine_invalid_visits")


# --- star tables -------------------------------------------------------------

def dim_date(spark, data_dir):
    return star_ops.dim_date(load_valid_visits(spark, data_dir))


def dim_user(spark, data_dir):
    return star_ops.dim_user(load_valid_visits(spark, data_dir))


def dim_traffic_source(spark, data_dir):
    return star_ops.dim_traffic_source(load_valid_visits(spark, data_dir))


def dim_page(spark, data_dir):
    return star_ops.dim_page(load_valid_visits(spark, data_dir, PAGES))


def dim_product(spark, data_dir):
    return star_ops.dim_product(load_valid_visits(spark, data_dir, SHOPPING))


def fact_sessions(spark, data_dir):
    return star_ops.fact_sessions(load_valid_visits(spark, data_dir))


def fact_pageviews(spark, data_dir):
    return star_ops.fact_pageviews(load_valid_visits(spark, data_dir, PAGES))


def fact_transactions(spark, data_dir):
    return star_ops.fact_transactions(load_valid_visits(spark, data_dir, SHOPPING))


# --- the five reports and their stages ----------------------------------------

def customer_spend_patterns(spark, data_dir, as_of=AS_OF):
    return customers.customer_spend_patterns(load_star(spark, data_dir), as_of)


def top_customers(spark, data_dir, as_of=AS_OF):
    return customers.top_customers(load_star(spark, data_dir), as_of)


def monthly_purchases(spark, data_dir, as_of=AS_OF):
    return customers.member_monthly_purchases(load_star(spark, data_dir), as_of)


def product_growth_trends(spark, data_dir, as_of=AS_OF):
    return products.product_growth_trends(load_star(spark, data_dir), as_of)


def top_products(spark, data_dir, as_of=AS_OF):
    return products.top_products(load_star(spark, data_dir), as_of)


def period_change(spark, data_dir):
    return series.product_period_change(load_star(spark, data_dir).fact_transactions)


def traffic_conversion_trends(spark, data_dir, as_of=AS_OF):
    return traffic.traffic_conversion_trends(load_star(spark, data_dir), as_of)


def monthly_conversion(spark, data_dir, as_of=AS_OF):
    return traffic.monthly_conversion(load_star(spark, data_dir), as_of)


def engagement_revenue_summary(spark, data_dir, as_of=AS_OF):
    return engagement.engagement_revenue_summary(load_star(spark, data_dir), as_of)


def user_engagement(spark, data_dir, as_of=AS_OF):
    return engagement.user_engagement(load_star(spark, data_dir), as_of)


def user_revenue(spark, data_dir, as_of=AS_OF):
    return engagement.user_revenue(load_star(spark, data_dir), as_of)


def engagement_segments(spark, data_dir, as_of=AS_OF):
    return engagement.engagement_segments(engagement.user_engagement(load_star(spark, data_dir), as_of))


def monthly_churn(spark, data_dir, as_of=AS_OF):
    return churn.monthly_churn(load_star(spark, data_dir), as_of)


def monthly_retention(spark, data_dir, as_of=AS_OF):
    return churn.monthly_retention(load_star(spark, data_dir), as_of)


def monthly_leaders(spark, data_dir, as_of=AS_OF):
    return churn.monthly_leaders(load_star(spark, data_dir), as_of)


# --- site, funnel and traffic ------------------------------------------------

def daily_site_kpis(spark, data_dir):
    return site.daily_site_kpis(load_valid_visits(spark, data_dir))


def shopping_funnel(spark, data_dir):
    return site.shopping_funnel(load_valid_visits(spark, data_dir, SHOPPING))


def cart_abandonment(spark, data_dir):
    return site.cart_abandonment(load_valid_visits(spark, data_dir, SHOPPING))


def landing_page_performance(spark, data_dir):
    return site.landing_page_performance(load_valid_visits(spark, data_dir, PAGES))


def exit_page_rates(spark, data_dir):
    return site.exit_page_rates(fact_pageviews(spark, data_dir))


def page_section_traffic(spark, data_dir):
    return site.page_section_traffic(fact_pageviews(spark, data_dir))


def site_search_terms(spark, data_dir):
    return site.site_search_terms(load_valid_visits(spark, data_dir, PAGES))


def unmet_search_demand(spark, data_dir):
    export = demand.searches_and_products(read_export(spark, data_dir, tuple(dict.fromkeys(PAGES + SHOPPING))))
    return demand.demand_per_term(export_src.valid_visits(export_src.current_visits(export)))


def device_geo_mix(spark, data_dir):
    return site.device_geo_mix(load_valid_visits(spark, data_dir))


def new_vs_returning(spark, data_dir):
    return site.new_vs_returning(load_valid_visits(spark, data_dir))


def weekday_hour_traffic(spark, data_dir):
    return site.weekday_hour_traffic(load_valid_visits(spark, data_dir))


def session_depth_histogram(spark, data_dir):
    return site.session_depth_histogram(load_valid_visits(spark, data_dir, ("hitNumber",)))


def channel_revenue_share(spark, data_dir):
    return site.channel_revenue_share(load_valid_visits(spark, data_dir))


def time_to_purchase(spark, data_dir):
    return site.time_to_purchase(load_valid_visits(spark, data_dir, SHOPPING))


def traffic_anomalies(spark, data_dir, as_of=AS_OF):
    return anomalies.traffic_anomalies(load_valid_visits(spark, data_dir), as_of)


# --- orders, customers, products ---------------------------------------------

def purchase_orders(spark, data_dir):
    return shopping.purchase_orders(load_valid_visits(spark, data_dir, SHOPPING))


def customer_lifetime_value(spark, data_dir):
    return shopping.customer_lifetime_value(purchase_orders(spark, data_dir))


def category_quarterly_revenue(spark, data_dir):
    return shopping.category_quarterly_revenue(load_valid_visits(spark, data_dir, SHOPPING))


def product_view_to_purchase(spark, data_dir):
    return shopping.product_view_to_purchase(fact_transactions(spark, data_dir))


def refund_summary(spark, data_dir):
    return shopping.refund_summary(load_valid_visits(spark, data_dir, SHOPPING))


def cohort_retention(spark, data_dir):
    return shopping.cohort_retention(fact_sessions(spark, data_dir))


def rfm_scores(spark, data_dir, as_of=AS_OF):
    return shopping.rfm_scores(fact_transactions(spark, data_dir), as_of)


def basket_pairs(spark, data_dir):
    return shopping.basket_pairs(fact_transactions(spark, data_dir))


def open_carts(spark, data_dir):
    return carts.open_carts(load_valid_visits(spark, data_dir, SHOPPING))


def product_margin(spark, data_dir):
    listings = spark.read.schema(schemas.SKU_LISTINGS).parquet(table_path(data_dir, "sku_listings"))
    return margin.product_margin(load_valid_visits(spark, data_dir, SHOPPING), listings, catalog_price_history(spark, data_dir))


# --- navigation ----------------------------------------------------------------

def top_navigation_paths(spark, data_dir):
    return paths.top_navigation_paths(load_valid_visits(spark, data_dir, PAGES))


def page_rank(spark, data_dir):
    return paths.page_rank(load_valid_visits(spark, data_dir, PAGES))


# --- product catalogue -------------------------------------------------------

# Run time of the scheduled catalogue snapshot.
CATALOG_RUN_TS = _dt.datetime(2026, 3, 1, 6, 0, 0)


def read_fetches(spark, data_dir):
    return catalog_src.read_fetches(spark, table_path(data_dir, "catalog_fetches"))


def decoded_products(spark, data_dir):
    return catalog_src.decode_responses(read_fetches(spark, data_dir))


def split_catalog_documents(spark, data_dir):
    return catalog_src.document_summary(read_fetches(spark, data_dir))


def catalog_array_to_ndjson(spark, data_dir):
    valid, _ = catalog_src.split_documents(read_fetches(spark, data_dir))
    return catalog_src.json_array_to_ndjson(valid)


def decode_catalog_responses(spark, data_dir):
    return decoded_products(spark, data_dir)


def read_catalog_snapshots(spark, data_dir):
    lines = catalog_src.read_lines(spark, table_path(data_dir, "catalog_lines"))
    return catalog_src.read_snapshots(lines)


def catalog_schema_drift(spark, data_dir):
    return drift.schema_drift(catalog_src.read_lines(spark, table_path(data_dir, "catalog_lines")))


def write_catalog_snapshot(spark, data_dir, root=None, run_ts=CATALOG_RUN_TS):
    """Publish the decoded products; ``root`` defaults to a new folder under the checkpoint dir."""
    root = root or scratch_path(spark, "catalog")
    path = catalog_src.write_snapshot(decoded_products(spark, data_dir), root, run_ts)
    return catalog_src.read_snapshot(spark, path)


def ingest_catalog(spark, data_dir, root=None, run_ts=CATALOG_RUN_TS):
    root = root or scratch_path(spark, "catalog")
    return catalog_src.ingest(read_fetches(spark, data_dir), root, run_ts)


def catalog_latest_products(spark, data_dir, root=None):
    """Upsert all responses into the product state table under ``root`` and return the state.

    Responses already merged into that state (by fetch id) are skipped, so a
    rerun over the same input leaves the state unchanged.
    """
    root = root or scratch_path(spark, "catalog-state")
    state = catalog_stream.CatalogStreamJob(root)
    state(read_fetches(spark, data_dir), state.next_batch(spark))
    return catalog_stream.final_product_state(spark, state)


def catalog_current_state(spark, data_dir):
    """The same product state computed directly, without a stored table."""
    fetches = read_fetches(spark, data_dir)
    valid, _ = catalog_src.split_documents(fetches)
    sightings = catalog_plans.product_sightings(catalog_src.decode_responses(fetches))
    return catalog_plans.latest_products(sightings, catalog_plans.latest_valid_fetch(valid))


def catalog_price_history(spark, data_dir):
    return catalog_plans.price_history(decoded_products(spark, data_dir))


def catalog_category_summary(spark, data_dir):
    return catalog_plans.category_summary(catalog_current_state(spark, data_dir))


def catalog_quality_report(spark, data_dir):
    return catalog_plans.quality_report(decoded_products(spark, data_dir))


# --- stored model --------------------------------------------------------------

def build_star_schema(spark, data_dir, root=None):
    """Build and store the star; ``root`` defaults to a new folder under the checkpoint dir."""
    root = root or scratch_path(spark, "star")
    return model.build_star_tables(read_export(spark, data_dir), root)


def publish_star_versions(spark, data_dir, root=None):
    """The star as known at the start of three quarters and now, as readable versions, with what changed between them."""
    return model.publish_versions(read_export(spark, data_dir), root or scratch_path(spark, "star-versions"), VERSION_TIMES)


def expire_old_visitors(spark, data_dir, root=None, as_of=AS_OF, months=13):
    """Delete visitors without a visit in the ``months`` before ``as_of`` from a stored export and its star."""
    store = tables.Tables(spark, root or scratch_path(spark, "retention"))
    if retention.EXPORT not in store:
        retention.store_export_and_star(read_export(spark, data_dir), store)
    month = as_of.year * 12 + as_of.month - 1 - months
    start = _dt.datetime(month // 12, month % 12 + 1, min(as_of.day, 28), tzinfo=_dt.timezone.utc)
    return retention.expire_visitors(store, int(start.timestamp()))


def publish_reports(spark, data_dir, root=None, as_of=AS_OF):
    """Build the star once, then store the five reports for ``as_of``."""
    root = root or scratch_path(spark, "reports")
    model.build_star_tables(read_export(spark, data_dir), root)
    return model.publish_reports(model.read_star(spark, root), root, as_of)


def backfill_reports(spark, data_dir, root=None, as_of=BACKFILL_DAYS):
    """The five reports for one or several dates, from the star stored under ``root``; it is built if there is none."""
    root = root or scratch_path(spark, "reports")
    if not tables.Tables(spark, root).version:
        model.build_star_tables(read_export(spark, data_dir), root)
    return model.backfill_reports(spark, root, [as_of] if isinstance(as_of, _dt.date) else as_of)


# --- data quality ----------------------------------------------------------------

def visit_totals_reconciliation(spark, data_dir):
    return quality.visit_totals_reconciliation(load_valid_visits(spark, data_dir, ("type", "transaction")))


def duplicate_fact_ids(spark, data_dir):
    valid = load_valid_visits(spark, data_dir)
    return quality.duplicate_fact_ids(star_ops.fact_pageviews(valid), star_ops.fact_transactions(valid))


def export_landing_audit(spark, data_dir):
    return quality.export_landing_audit(read_export(spark, data_dir))


def star_join_audit(spark, data_dir):
    return quality.star_join_audit(load_star(spark, data_dir))


def kpi_revisions(spark, data_dir):
    return revisions.kpi_revisions(read_export(spark, data_dir))


# --- visitor profiles --------------------------------------------------------------

def visitor_profile_history(spark, data_dir):
    return profiles.profile_history(profiles.visit_versions(load_valid_visits(spark, data_dir)).checkpoint())


def star_profile_join(spark, data_dir, root=None):
    """Store the facts with the profile of their visit, and list them."""
    store = tables.Tables(spark, root or scratch_path(spark, "profiled-facts"))
    current = export_src.compare_repeated_visits(read_export(spark, data_dir))
    profiles.store_facts_with_profiles(model.stored_rows(export_src.valid_visits(current), "valid-visits"), store)
    return profiles.facts_with_profiles(store)


# --- approximate aggregates and samples -----------------------------------------

def approx_monthly_unique_visitors(spark, data_dir):
    return approx.approx_monthly_unique_visitors(load_valid_visits(spark, data_dir))


def approx_duration_percentiles(spark, data_dir):
    return approx.approx_duration_percentiles(load_valid_visits(spark, data_dir))


def approx_top_pages(spark, data_dir):
    return approx.approx_top_pages(fact_pageviews(spark, data_dir))


def approx_engagement_segments(spark, data_dir, as_of=AS_OF):
    return approx.approx_engagement_segments(engagement.user_engagement(load_star(spark, data_dir), as_of))


def monthly_visitor_sketches(spark, data_dir):
    return approx.monthly_visitor_sketches(load_valid_visits(spark, data_dir))


def visitor_sketch_rollup(spark, data_dir, root=None, first="2025-09", last="2026-02"):
    """Store monthly visitor sketches, and answer a range of months from them."""
    store = tables.Tables(spark, root or scratch_path(spark, "visitor-sketches"))
    approx.store_visitor_sketches(load_valid_visits(spark, data_dir), store)
    return approx.visitor_sketch_rollup(store, first, last)


def session_sample(spark, data_dir):
    return sample.session_sample(load_valid_visits(spark, data_dir))


# --- attribution and models --------------------------------------------------------

def channel_attribution(spark, data_dir):
    return attribution.channel_attribution(load_valid_visits(spark, data_dir))


def conversion_propensity(spark, data_dir):
    return ml.conversion_propensity(load_valid_visits(spark, data_dir))


def churn_risk(spark, data_dir, as_of=AS_OF):
    return ml.churn_risk(fact_sessions(spark, data_dir), as_of)


def user_clusters(spark, data_dir):
    star = load_star(spark, data_dir)
    return ml.user_clusters(star.fact_sessions, star.fact_transactions)


def product_recommendations(spark, data_dir):
    return ml.product_recommendations(fact_transactions(spark, data_dir))


def revenue_forecast(spark, data_dir, as_of=AS_OF):
    return ml.revenue_forecast(load_valid_visits(spark, data_dir), as_of)


def catalog_snapshot_diff(spark, data_dir):
    fetches = read_fetches(spark, data_dir)
    valid, _ = catalog_src.split_documents(fetches)
    return catalog_plans.snapshot_diff(catalog_src.decode_responses(fetches), valid)
