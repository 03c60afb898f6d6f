"""Plan properties that keep jobs scalable: no nested-loop or cartesian
joins, no Python evaluation in batch plans, and single-partition exchanges
only over inputs bounded by construction. Results do not depend on the
number of shuffle partitions."""

from __future__ import annotations

import pytest

from dimforge import jobs

BATCH_JOBS = [
    "stg_customers", "stg_orders", "stg_tier_history", "stg_web_events", "dim_date",
    "scd2_tier_intervals", "guest_members", "dim_customer", "fct_orders", "agg_revenue_daily",
    "agg_customer_lifetime", "dq_unique_lifetime_key", "dq_not_null_lifetime_key",
    "dq_accepted_tiers", "dq_unique_tier_change", "dq_revenue_totals", "dq_lifetime_totals",
    "dq_orphan_orders", "dq_duplicate_crm_emails", "dq_scd2_interval_integrity",
    "dq_fact_grain", "dq_fact_foreign_keys", "revenue_trend_monthly", "tier_distribution",
    "top_customers_by_revenue", "rfm_scores", "revenue_running_total", "revenue_rollup_cube",
    "revenue_by_tier_at_order", "orphan_revenue_monthly", "customer_tier_as_of",
    "tier_snapshot_monthly", "monthly_active_customers", "approx_monthly_active_customers",
    "cohort_retention", "new_vs_returning_revenue_daily", "refund_rate_by_channel",
    "approx_order_value_quantiles", "identity_match_rate_monthly", "dedupe_raw_orders",
    "repeat_guest_buyers", "tier_transition_counts", "days_to_first_upgrade",
    "dim_customer_backdated", "fct_orders_backdated", "fct_orders_unknown_member",
    "current_orders_from_changes", "status_transition_counts", "dedupe_web_events",
    "session_funnel_daily", "stitched_web_events", "late_arrival_report",
    "web_event_counts_hourly", "approx_distinct_visitors_daily", "top_pages_monthly",
    "visitor_to_customer_match", "order_attribution_last_session", "customer_360",
    "sessions_by_acquisition_channel",
]

# Single-partition exchanges allowed, with the bound they rely on.
SINGLE_PARTITION_OK = {
    "dq_revenue_totals": "global sum of one partial row per task",
    "dq_lifetime_totals": "global sum of one partial row per task",
}

FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython",
             "ArrowEvalPython"]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_shape(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} uses {op}"
    if name not in SINGLE_PARTITION_OK:
        assert "SinglePartition" not in plan, f"{name} gathers rows into one partition"


@pytest.mark.parametrize("name", ["fct_orders", "agg_revenue_daily", "web_sessions",
                                  "status_transition_counts", "rfm_scores"])
def test_partition_count_does_not_change_results(spark, sf001, name):
    results = []
    for partitions in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            df = getattr(jobs, name)(spark, sf001)
            results.append(sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r)
                                   for r in df.collect()), key=str))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


@pytest.mark.parametrize("name", ["session_funnel_daily", "web_event_counts_hourly", "late_arrival_report",
                                  "top_pages_monthly", "stitched_web_events"])
def test_click_reports_read_only_what_they_need(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "session_id" not in plan
    assert ("page_url" in plan) == (name == "top_pages_monthly")


@pytest.mark.parametrize("name, most", [("fct_orders", 2), ("agg_revenue_daily", 3), ("dq_revenue_totals", 2)])
def test_orders_are_scanned_few_times(spark, sf0001, name, most):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("/raw_orders.parquet") <= most
