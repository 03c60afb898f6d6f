"""The hand-made shop of tests/fixtures.py, worked out by hand, plus one
planted defect per check (each check must then report it)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimforge.plans import checks, rollups
from dimforge.plans.warehouse import Warehouse
from tests import fixtures

CAL = dict(calendar_start=dt.date(2024, 1, 1), calendar_end=dt.date(2026, 12, 31),
           as_of=dt.date(2027, 1, 1))


def warehouse(spark, **overrides):
    raw = fixtures.golden(spark)
    raw.update(overrides)
    return Warehouse(spark, "unused", raw_overrides=raw, **CAL)


@pytest.fixture(scope="module")
def w(spark):
    return warehouse(spark)


def test_staging(w):
    emails = {r.crm_id: r.email for r in w.stg_customers.collect()}
    assert emails == {"C1": "ana@x.com", "C2": "bo@x.com", "C3": "cy@x.com"}
    assert sorted(r.order_id for r in w.stg_orders.collect()) == sorted(
        ["O1", "O2", "O3", "O4", "O5", "O6", "O8", "O9"])
    assert {r.crm_id for r in w.stg_tier_history.collect()} == {"C1", "C2", "C3"}
    web = {r.event_id: r.customer_email for r in w.stg_web_events.collect()}
    assert web == {"V1": None, "V2": None, "V3": "ana@x.com", "V4": None}


def test_calendar(w):
    cal = {r.date_day: r for r in w.dim_date.collect()}
    assert len(cal) == 1095
    d = cal[dt.date(2024, 1, 1)]
    assert (d.date_key, d.week_of_year, d.day_of_week, d.day_name, d.is_weekend) == (
        20240101, 0, 2, "Monday", False)
    d = cal[dt.date(2024, 1, 7)]
    assert (d.week_of_year, d.day_of_week, d.day_name, d.is_weekend) == (1, 1, "Sunday", True)
    assert cal[dt.date(2024, 2, 29)].week_of_year == 8
    assert cal[dt.date(2024, 12, 30)].week_of_year == 52
    assert cal[dt.date(2026, 12, 30)].day_name == "Wednesday"
    assert cal[dt.date(2024, 3, 1)].month_name == "March"


def test_dimension(w):
    all_rows = w.dim_customer.collect()
    assert len(all_rows) == 7
    rows = {(r.crm_id, r.tier): r for r in all_rows if not r.is_guest}
    assert rows[("C1", "Bronze")].customer_key.startswith("d56f9528")
    assert rows[("C1", "Bronze")].tier_valid_to == dt.date(2024, 3, 14)
    assert rows[("C1", "Silver")].customer_key.startswith("6fe91e60")
    assert rows[("C1", "Gold")].is_current and rows[("C1", "Gold")].tier_valid_to is None
    guests = {r.email: r.customer_key[:8] for r in w.dim_customer.where("is_guest").collect()}
    assert guests == {"guest@y.com": "dc5f23d6", "refund@y.com": "066c4dc5"}


def test_fact(w):
    fact = {r.order_id: (r.customer_key[:8] if r.customer_key else None, r.date_key)
            for r in w.fct_orders.collect()}
    assert fact == {
        "O1": (None, 20240105), "O2": ("d56f9528", 20240314), "O3": ("6fe91e60", 20240315),
        "O4": ("33e273e3", 20240701), "O5": ("4b0d3529", 20240315),
        "O6": ("dc5f23d6", 20240105), "O8": ("4b0d3529", None), "O9": ("066c4dc5", 20240401),
    }


def test_daily_rollup(w):
    rows = {(r.date_day, r.acquisition_channel, r.region):
            (r.net_revenue, r.order_count, r.customer_count)
            for r in w.agg_revenue_daily.collect()}
    assert rows == {
        (dt.date(2024, 1, 5), None, None): (120.0, 2, 1),
        (dt.date(2024, 3, 14), "email", "West"): (45.0, 1, 1),
        (dt.date(2024, 3, 15), "email", "West"): (160.0, 1, 1),
        (dt.date(2024, 3, 15), "social", "South"): (30.0, 1, 1),
        (None, "social", "South"): (10.0, 1, 1),
    }


def test_lifetime_rollup(w):
    rows = {r.customer_key[:8]: r for r in w.agg_customer_lifetime.collect()}
    assert len(rows) == 5
    ana = rows["33e273e3"]
    assert (ana.current_tier, ana.first_order_date, ana.most_recent_order_date,
            ana.days_since_last_order, ana.lifetime_order_count) == (
        "Gold", dt.date(2024, 1, 5), dt.date(2024, 3, 15), 1022, 3)
    assert ana.lifetime_net_revenue == pytest.approx(305.0)
    assert ana.average_order_value == pytest.approx(305.0 / 3)
    bo = rows["4b0d3529"]
    assert (bo.days_since_last_order, bo.lifetime_order_count, bo.lifetime_net_revenue) == (
        1, 2, 40.0)
    cy = rows["d70c6778"]
    assert (cy.lifetime_order_count, cy.lifetime_net_revenue, cy.average_order_value) == (
        0, 0.0, None)
    assert sum(r.lifetime_net_revenue for r in rows.values()) == pytest.approx(365.0)


def test_all_checks_pass(w):
    assert checks.dq_accepted_tiers(w.stg_tier_history).count() == 0
    assert checks.dq_unique_tier_change(w.stg_tier_history).count() == 0
    assert checks.dq_unique_lifetime_key(w.agg_customer_lifetime).count() == 0
    assert checks.dq_not_null_lifetime_key(w.agg_customer_lifetime).count() == 0
    assert checks.dq_revenue_totals(w.agg_revenue_daily, w.fct_orders).count() == 0
    assert checks.dq_lifetime_totals(w.agg_customer_lifetime, w.fct_orders).count() == 0


def _tiers(spark, rows):
    return fixtures.frame(spark, rows, fixtures.RAW_TIER_HISTORY)


def test_repeated_tier_row_is_reported(spark):
    w2 = warehouse(spark, raw_tier_history=_tiers(spark, fixtures.TIERS + [
        ("C2", "Bronze", dt.date(2024, 2, 1))]))
    bad = checks.dq_unique_tier_change(w2.stg_tier_history).collect()
    assert [(r.crm_id, r.valid_from, r.n_records) for r in bad] == [
        ("C2", dt.date(2024, 2, 1), 2)]


def test_unknown_tier_is_reported_and_null_passes(spark):
    rows = [r if r[0] != "C3" else ("C3", "Platinum", r[2]) for r in fixtures.TIERS]
    rows.append(("C2", None, dt.date(2025, 1, 1)))
    w2 = warehouse(spark, raw_tier_history=_tiers(spark, rows))
    bad = checks.dq_accepted_tiers(w2.stg_tier_history).collect()
    assert [(r.tier, r.n_records) for r in bad] == [("Platinum", 1)]


def test_repeated_customer_is_reported(spark):
    w2 = warehouse(spark, raw_customers=fixtures.frame(
        spark, fixtures.CUSTOMERS + [fixtures.CUSTOMERS[2]], fixtures.RAW_CUSTOMERS))
    bad = checks.dq_unique_lifetime_key(w2.agg_customer_lifetime).collect()
    assert [r.customer_key[:8] for r in bad] == ["d70c6778"]


def test_null_lifetime_key_is_reported(w):
    broken = w.agg_customer_lifetime.withColumn(
        "customer_key", F.when(F.col("crm_id") == "C3", None).otherwise(F.col("customer_key")))
    assert checks.dq_not_null_lifetime_key(broken).count() == 1


def test_missing_daily_row_is_reported(w):
    daily = w.agg_revenue_daily.where(F.col("date_day").isNotNull())
    gap = checks.dq_revenue_totals(daily, w.fct_orders).collect()
    assert [round(r.difference, 2) for r in gap] == [10.0]


def test_tolerance_is_one_cent(w):
    def bump(amount):
        return w.agg_revenue_daily.withColumn(
            "net_revenue", F.when(F.col("date_day") == dt.date(2024, 3, 14),
                                  F.col("net_revenue") + amount).otherwise(F.col("net_revenue")))
    assert checks.dq_revenue_totals(bump(0.005), w.fct_orders).count() == 0
    assert checks.dq_revenue_totals(bump(0.02), w.fct_orders).count() == 1


def test_empty_rollup_passes_unless_strict(w):
    empty = w.agg_revenue_daily.where(F.lit(False))
    assert checks.dq_revenue_totals(empty, w.fct_orders).count() == 0
    strict = checks.dq_revenue_totals(empty, w.fct_orders, strict=True).collect()
    assert [round(r.difference, 2) for r in strict] == [365.0]


def test_grouping_lifetime_by_version_key_is_caught(w):
    wrong = (w.fct_orders.where(F.col("status") != "refunded").groupBy("customer_key")
             .agg(F.sum("net_amount").alias("lifetime_net_revenue"))
             .join(w.dim_customer.where("is_current").select("customer_key"), "customer_key"))
    gap = checks.dq_lifetime_totals(wrong, w.fct_orders).collect()
    assert [round(r.difference, 2) for r in gap] == [305.0]


def test_customer_without_tiers_orphans_their_orders(spark):
    rows = [r for r in fixtures.TIERS if r[0] != "C2"]
    w2 = warehouse(spark, raw_tier_history=_tiers(spark, rows))
    orphans = {r.order_id for r in w2.fct_orders.where("customer_key is null").collect()}
    assert {"O5", "O8"} <= orphans
    gap = checks.dq_lifetime_totals(w2.agg_customer_lifetime, w2.fct_orders).collect()
    assert [round(r.difference, 2) for r in gap] == [40.0]


def test_null_crm_email_removes_all_guests(spark):
    rows = [r if r[0] != "C3" else ("C3", None) + r[2:] for r in fixtures.CUSTOMERS]
    w2 = warehouse(spark, raw_customers=fixtures.frame(spark, rows, fixtures.RAW_CUSTOMERS))
    assert w2.guest_members.count() == 0
    gap = checks.dq_lifetime_totals(w2.agg_customer_lifetime, w2.fct_orders).collect()
    assert [round(r.difference, 2) for r in gap] == [20.0]


def test_recency_moves_only_the_clock(spark):
    w2 = Warehouse(spark, "unused", raw_overrides=fixtures.golden(spark),
                   calendar_start=CAL["calendar_start"], calendar_end=CAL["calendar_end"],
                   as_of=dt.date(2027, 1, 11))
    rows = {r.customer_key[:8]: r.days_since_last_order
            for r in rollups.agg_customer_lifetime(w2.fct_orders, w2.dim_customer,
                                                   dt.date(2027, 1, 11)).collect()}
    assert rows["4b0d3529"] == 11


def test_unknown_fact_keys_are_reported(spark, w):
    from dimforge.plans import reports
    assert reports.dq_fact_foreign_keys(w.fct_orders, w.dim_customer, w.dim_date,
                                        w.calendar_size).count() == 0
    planted = w.fct_orders.withColumn(
        "customer_key", F.when(F.col("order_id") == "O5", F.lit("no-such-key"))
        .otherwise(F.col("customer_key"))).withColumn(
        "date_key", F.when(F.col("order_id") == "O6", F.lit(20300101).cast("long"))
        .otherwise(F.col("date_key")))
    bad = {(r.order_id, r.missing) for r in reports.dq_fact_foreign_keys(
        planted, w.dim_customer, w.dim_date, w.calendar_size).collect()}
    assert bad == {("O5", "customer_key"), ("O6", "date_key")}


def test_revenue_trend_grains(w):
    from dimforge.plans import reports
    by_day = {(r.date_day, r.acquisition_channel): r.net_revenue for r in
              reports.revenue_trend(w.agg_revenue_daily, "day", ("acquisition_channel",))
              .collect()}
    assert by_day[(dt.date(2024, 3, 15), "email")] == pytest.approx(160.0)
    by_year = {r.year_start: (r.net_revenue, r.order_count) for r in
               reports.revenue_trend(w.agg_revenue_daily, "year").collect()}
    assert by_year[dt.date(2024, 1, 1)] == (pytest.approx(355.0), 5)
    assert by_year[None] == (pytest.approx(10.0), 1)


def test_unknown_member_is_one_dimension_row(spark, w):
    from dimforge.plans import reports, tiers
    dim = tiers.with_unknown_member(w.dim_customer, reports.UNKNOWN_MEMBER_KEY)
    assert dim.where(F.col("customer_key") == reports.UNKNOWN_MEMBER_KEY).count() == 1
    fact = tiers.fct_orders_unknown_member(w.fct_orders, reports.UNKNOWN_MEMBER_KEY)
    assert fact.where("customer_key is null").count() == 0
    keys = {r.customer_key for r in dim.select("customer_key").collect()}
    assert {r.customer_key for r in fact.select("customer_key").distinct().collect()} <= keys
