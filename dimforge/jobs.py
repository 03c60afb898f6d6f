"""Runnable jobs. Each takes a Spark session and the folder holding the raw
source tables, and returns the job's result as a DataFrame. In place of the
folder it also takes a `Warehouse`, for example one that reads the published
tables or counts recency from today. Jobs that store tables or stream progress
write under the session's shared checkpoint folder (`spark.checkpoint.dir`).
"""

from __future__ import annotations

import secrets
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.plans import (changes, checks, erasure, forecast, history, identity, order_analytics,
                            pseudonyms, quality, refresh, reports, tiers, web)
from dimforge.plans.warehouse import Warehouse
from dimforge.session import materialize
from dimforge.sources.store import job_root, publish_table


def _w(spark: SparkSession, source: str | Warehouse) -> Warehouse:
    return Warehouse.of(spark, source)


# Staging, dimensions, fact and rollups -------------------------------------

def stg_customers(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return _w(spark, source).stg_customers


def stg_orders(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return _w(spark, source).stg_orders


def stg_tier_history(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return _w(spark, source).stg_tier_history


def stg_web_events(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return _w(spark, source).stg_web_events


def dim_date(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return _w(spark, source).dim_date


def scd2_tier_intervals(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return _w(spark, source).scd2_tier_intervals


def guest_members(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return _w(spark, source).guest_members


def dim_customer(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return _w(spark, source).dim_customer


def fct_orders(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return _w(spark, source).fct_orders


def agg_revenue_daily(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return _w(spark, source).agg_revenue_daily


def agg_customer_lifetime(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return _w(spark, source).agg_customer_lifetime


# Data checks ----------------------------------------------------------------

def dq_unique_lifetime_key(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return checks.dq_unique_lifetime_key(_w(spark, source).agg_customer_lifetime)


def dq_not_null_lifetime_key(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return checks.dq_not_null_lifetime_key(_w(spark, source).agg_customer_lifetime)


def dq_accepted_tiers(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return checks.dq_accepted_tiers(_w(spark, source).stg_tier_history)


def dq_unique_tier_change(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return checks.dq_unique_tier_change(_w(spark, source).stg_tier_history)


def _with_fact(w: Warehouse) -> Warehouse:
    """The warehouse with its dimension and fact stored, for jobs that read them twice."""
    for name in ("dim_customer", "fct_orders"):
        if name not in w.stored:
            w = w.reading(**{name: materialize(getattr(w, name))})
    return w


def dq_revenue_totals(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    w = _with_fact(_w(spark, source))
    return checks.dq_revenue_totals(w.agg_revenue_daily, w.fct_orders)


def dq_lifetime_totals(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    w = _with_fact(_w(spark, source))
    return checks.dq_lifetime_totals(w.agg_customer_lifetime, w.fct_orders)


def dq_orphan_orders(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    w = _w(spark, source)
    return reports.dq_orphan_orders(w.fct_orders, w.dim_customer, w.stg_orders)


def dq_duplicate_crm_emails(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return reports.dq_duplicate_crm_emails(_w(spark, source).stg_customers)


def dq_scd2_interval_integrity(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return reports.dq_scd2_interval_integrity(_w(spark, source).dim_customer)


def dq_fact_foreign_keys(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    w = _w(spark, source)
    return reports.dq_fact_foreign_keys(w.fct_orders, w.dim_customer, w.dim_date,
                                        w.calendar_size)


def dq_fact_grain(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    w = _w(spark, source)
    return reports.dq_fact_grain(w.fct_orders, w.stg_orders)


# Reports on the rollups -----------------------------------------------------

def revenue_trend_monthly(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return reports.revenue_trend_monthly(_w(spark, source).agg_revenue_daily)


def tier_distribution(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return reports.tier_distribution(_w(spark, source).agg_customer_lifetime)


def top_customers_by_revenue(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return reports.top_customers_by_revenue(_w(spark, source).agg_customer_lifetime)


def rfm_scores(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return reports.rfm_scores(_w(spark, source).agg_customer_lifetime)


def revenue_running_total(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return reports.revenue_running_total(_w(spark, source).agg_revenue_daily)


def revenue_rollup_cube(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return reports.revenue_rollup_cube(_w(spark, source).agg_revenue_daily)


def revenue_by_tier_at_order(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    w = _w(spark, source)
    return reports.revenue_by_tier_at_order(w.fct_orders, w.dim_customer)


def orphan_revenue_monthly(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return reports.orphan_revenue_monthly(_w(spark, source).fct_orders)


def customer_tier_as_of(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return reports.customer_tier_as_of(_w(spark, source).dim_customer)


def tier_snapshot_monthly(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return reports.tier_snapshot_monthly(_w(spark, source).dim_customer)


def dashboard_refresh(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """Publish both rollups, then the reports of the dashboard, which read nothing
    else. Returns the regional scorecard. Recency counts up to the warehouse's `as_of`."""
    root = job_root(spark, "dashboard")
    w = _with_fact(_w(spark, source))
    daily = publish_table(w.agg_revenue_daily, "agg_revenue_daily", root)
    lifetime = publish_table(w.agg_customer_lifetime, "agg_customer_lifetime", root)
    publish_table(reports.revenue_trend_monthly(daily), "revenue_trend_monthly", root)
    publish_table(reports.tier_distribution(lifetime), "tier_distribution", root)
    return publish_table(reports.regional_scorecard(daily, lifetime), "regional_scorecard", root)


def revenue_forecast_daily(spark: SparkSession, source: str | Warehouse, first: date = date(2024, 1, 1),
                           last: date = date(2026, 4, 30)) -> DataFrame:
    """Daily revenue per order channel for four weeks after `last`, and a backtest."""
    return forecast.revenue_forecast_daily(_w(spark, source).stg_orders, first, last)


# Orders and buyers -----------------------------------------------------------

def monthly_active_customers(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return order_analytics.monthly_active_customers(_w(spark, source).stg_orders)


def approx_monthly_active_customers(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return order_analytics.approx_monthly_active_customers(_w(spark, source).stg_orders)


def cohort_retention(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return order_analytics.cohort_retention(_w(spark, source).stg_orders)


def new_vs_returning_revenue_daily(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return order_analytics.new_vs_returning_revenue_daily(_w(spark, source).stg_orders)


def refund_rate_by_channel(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return order_analytics.refund_rate_by_channel(_w(spark, source).stg_orders)


def approx_order_value_quantiles(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return order_analytics.approx_order_value_quantiles(_w(spark, source).stg_orders)


def identity_match_rate_monthly(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    w = _w(spark, source)
    return order_analytics.identity_match_rate_monthly(w.stg_orders, w.stg_customers)


def dedupe_raw_orders(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return order_analytics.dedupe_orders(_w(spark, source).raw("raw_orders"))


def repeat_guest_buyers(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    w = _w(spark, source)
    return order_analytics.repeat_guest_buyers(w.stg_orders, w.guest_members)


def guest_to_crm_conversions(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    w = _w(spark, source)
    return identity.guest_to_crm_conversions(w.stg_orders, w.stg_customers)


def crm_golden_records(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """One record per CRM customer; the table `crm_crosswalk` leads to it from every record."""
    w, root = _w(spark, source), job_root(spark, "crm_golden_records")
    golden = publish_table(identity.crm_golden_records(w.stg_customers), "crm_golden_records", root)
    publish_table(identity.crm_crosswalk(w.stg_customers, golden), "crm_crosswalk", root)
    return golden


def erase_customer_data(spark: SparkSession, source: str | Warehouse,
                        email: str = "procurement@orvane-supply.example") -> DataFrame:
    """Copies of the raw tables without the person who has this email."""
    return erasure.erase_customer(_w(spark, source), email, job_root(spark, "erase_customer_data"))


def pseudonymize_raw_tables(spark: SparkSession, source: str | Warehouse, key: str | None = None) -> DataFrame:
    """Copies of the raw tables without personal data, for tests; returns that of
    the orders. `key` is a secret; without one, each run draws its own."""
    key = secrets.token_hex(32) if key is None else key
    return pseudonyms.pseudonymize_tables(_w(spark, source), key, job_root(spark, "pseudonymized"))["raw_orders"]


# Tier history -----------------------------------------------------------------

def tier_transition_counts(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return tiers.tier_transition_counts(_w(spark, source).stg_tier_history)


def days_to_first_upgrade(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return tiers.days_to_first_upgrade(_w(spark, source).stg_tier_history)


def tier_upgrade_effect(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    w = _w(spark, source)
    return tiers.tier_upgrade_effect(w.stg_customers, w.stg_tier_history, w.stg_orders)


def dim_customer_backdated(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    w = _w(spark, source)
    return tiers.dim_customer_backdated(w.dim_customer, w.stg_orders)


def fct_orders_backdated(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    from dimforge.plans import marts
    w = _w(spark, source)
    dim = tiers.dim_customer_backdated(w.dim_customer, w.stg_orders)
    return marts.fct_orders(w.stg_orders, dim, w.dim_date, w.calendar_size)


def fct_orders_unknown_member(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """Publish the dimension with its unknown member, then return the fact
    whose orphan rows point at that member."""
    w = _w(spark, source)
    root = job_root(spark, "unknown_member")
    publish_table(tiers.with_unknown_member(w.dim_customer, reports.UNKNOWN_MEMBER_KEY),
                  "dim_customer_with_unknown", root)
    return tiers.fct_orders_unknown_member(w.fct_orders, reports.UNKNOWN_MEMBER_KEY)


# Full customer history ----------------------------------------------------------

def dim_customer_full_history(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    w = _w(spark, source)
    return history.dim_customer_full_history(w.stg_customers, w.stg_tier_history, w.raw("raw_customer_changes"))


def orders_under_former_email(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    w = _w(spark, source)
    return history.orders_under_former_email(w.stg_orders, w.stg_customers, w.raw("raw_customer_changes"))


def regional_revenue_restated(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    w = _w(spark, source)
    versions = materialize(dim_customer_full_history(spark, w))
    return history.regional_revenue_restated(w.stg_orders, versions)


def closed_month_revisions(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    w = _w(spark, source)
    return history.closed_month_revisions(w.raw("raw_orders"), w.raw("raw_order_changes"))


# Order change feed --------------------------------------------------------------

def current_orders_from_changes(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    w = _w(spark, source)
    return changes.current_orders_from_changes(w.raw("raw_orders"), w.raw("raw_order_changes"))


def status_transition_counts(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    w = _w(spark, source)
    return changes.status_transition_counts(w.raw("raw_orders"), w.raw("raw_order_changes"))


def fct_order_fulfilment(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    w = _w(spark, source)
    return changes.fct_order_fulfilment(w.raw("raw_orders"), w.raw("raw_order_changes"))


def _with_stored(w: Warehouse, root: str, *names: str) -> Warehouse:
    """The warehouse with these models stored. Those it lacks are built first."""
    for name in names:
        if name not in w.stored:
            w = w.reading(**{name: publish_table(getattr(w, name), name, root)})
    return w


def fct_orders_upsert(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """The change feed applied to the stored fact, which is built first where the
    warehouse has none. Orders that were loaded repeatedly are counted once from
    then on. Applying the same feed again changes nothing."""
    root = job_root(spark, "fct_orders_upsert")
    w = _with_stored(_w(spark, source), root, "dim_customer", "fct_orders")
    tables = ("dim_customer", "fct_orders")
    return refresh.refresh_warehouse(w, w.stg_tier_history.limit(0), root, tables)["fct_orders"]


def agg_revenue_daily_refresh(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """The fact updated from the change feed, then only the touched days of the
    stored daily rollup recomputed. Tables the warehouse lacks are built first."""
    root = job_root(spark, "agg_revenue_daily_refresh")
    w = _with_stored(_w(spark, source), root, "dim_customer", "fct_orders", "agg_revenue_daily")
    tables = ("dim_customer", "agg_revenue_daily", "fct_orders")
    return refresh.refresh_warehouse(w, w.stg_tier_history.limit(0), root, tables)["agg_revenue_daily"]


def warehouse_incremental_refresh(spark: SparkSession, source: str | Warehouse, since: date) -> DataFrame:
    """Bring the stored dimension, fact and rollups up to date with the tier rows
    that start on `since` or later and with the order change feed. Returns the
    lifetime rollup. Tables the warehouse lacks are built first."""
    root = job_root(spark, "warehouse")
    w = _with_stored(_w(spark, source), root, "dim_customer", "fct_orders", "agg_revenue_daily",
                     "agg_customer_lifetime")
    new_tiers = w.stg_tier_history.where(F.col("valid_from") >= F.lit(since))
    return refresh.refresh_warehouse(w, new_tiers, root)["agg_customer_lifetime"]


# Validation ---------------------------------------------------------------------

def quarantine_invalid_orders(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    w = _w(spark, source)
    root = job_root(spark, "quarantine_invalid_orders")
    clean, failed = quality.validate_orders(w.raw("raw_orders"))
    publish_table(clean, "clean_orders", root)
    return publish_table(failed, "quarantined_orders", root)


def quarantine_invalid_tier_rows(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    w = _w(spark, source)
    root = job_root(spark, "quarantine_invalid_tier_rows")
    clean, failed = quality.validate_tier_rows(w.stg_tier_history, w.raw("raw_customers"))
    publish_table(clean, "clean_tier_history", root)
    return publish_table(failed, "quarantined_tier_rows", root)


# Click stream ---------------------------------------------------------------------

def dedupe_web_events(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return web.dedupe_web_events(_w(spark, source).raw("raw_web_events"))


def web_sessions(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """Build the session fact and publish it as a table."""
    w = _w(spark, source)
    sessions = web.web_sessions(w.raw("raw_web_events"))
    return publish_table(sessions, "web_sessions", job_root(spark, "web_sessions"))


def session_funnel_daily(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return web.session_funnel_daily(_w(spark, source).raw("raw_web_events"))


def stitched_web_events(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return web.stitched_web_events(_w(spark, source).raw("raw_web_events"))


def late_arrival_report(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return web.late_arrival_report(_w(spark, source).raw("raw_web_events"))


def web_event_counts_hourly(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return web.web_event_counts_hourly(_w(spark, source).raw("raw_web_events"))


def approx_distinct_visitors_daily(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return web.approx_distinct_visitors_daily(_w(spark, source).raw("raw_web_events"))


def top_pages_monthly(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return web.top_pages_monthly(_w(spark, source).raw("raw_web_events"))


def page_flow(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return web.page_flow(_w(spark, source).raw("raw_web_events"))


def abandoned_carts(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    w = _w(spark, source)
    return web.abandoned_carts(w.raw("raw_web_events"), w.stg_orders)


def visitor_to_customer_match(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    w = _w(spark, source)
    return web.visitor_to_customer_match(w.raw("raw_web_events"), w.stg_customers)


def order_attribution_last_session(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    w = _w(spark, source)
    return web.order_attribution_last_session(w.stg_orders, web.web_sessions(w.raw("raw_web_events")))


def sessions_by_acquisition_channel(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    w = _w(spark, source)
    return web.sessions_by_acquisition_channel(web.web_sessions(w.raw("raw_web_events")),
                                               w.stg_customers)


def customer_360(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    w = _w(spark, source)
    return identity.customer_360(w.customer_profiles, web.web_sessions(w.raw("raw_web_events")))


def identity_graph_components(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    return identity.identity_graph_components(_w(spark, source).raw("raw_web_events"))


# Whole build ------------------------------------------------------------------

def build_warehouse(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """Build and publish the warehouse; one status row per model and check."""
    from dimforge.plans.build import build_warehouse as build
    return build(spark, source, job_root(spark, "warehouse"))


# Learned scores -----------------------------------------------------------------

def repeat_purchase_propensity(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """Chance of ordering again within 90 days, per current customer."""
    from dimforge.plans import scoring
    w = _w(spark, source)
    return scoring.repeat_purchase_propensity(w.stg_orders, w.customer_profiles, w.as_of)


def customer_value_segments(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """k-means value segments of current customers."""
    from dimforge.plans import scoring
    w = _w(spark, source)
    return scoring.customer_value_segments(w.customer_profiles, web.web_sessions(w.raw("raw_web_events")))
