"""Rollups over the star schema: daily revenue and customer lifetime.

Refunds are standalone negative orders; both rollups leave them out rather
than subtracting them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.functions.columns import money, not_refunded, utc_date
from dimforge.operators.joins import bounded_broadcast, left_join_skip_null_keys

AS_OF = dt.date(2026, 5, 1)

DAILY_COLUMNS = ["date_day", "acquisition_channel", "region", "net_revenue",
                 "order_count", "customer_count"]

LIFETIME_COLUMNS = [
    "customer_key", "crm_id", "is_guest", "current_tier", "region",
    "acquisition_channel", "first_order_date", "most_recent_order_date",
    "days_since_last_order", "lifetime_order_count", "lifetime_net_revenue",
    "average_order_value",
]


def agg_revenue_daily(fct: DataFrame, dim_cust: DataFrame, calendar: DataFrame,
                      calendar_size: int) -> DataFrame:
    """Net revenue, orders and distinct customers per day and the customer's
    acquisition channel and region (not the order's channel).

    Orphans and guests share the group with NULL channel and region.

    Plan: the fact is first reduced to one row per (customer_key, date_key)
    with map-side partial aggregation, so the join to the dimension moves
    customers x days rows instead of orders. Joining a pre-aggregated row to
    each dimension row of its key gives the same sums and counts as joining
    every order (a key held twice still doubles its orders). Orders without
    a key skip the join, and the calendar is broadcast (its size is fixed by
    its two dates).
    """
    per_key_day = (fct.where(not_refunded())
                   .groupBy("customer_key", "date_key")
                   .agg(F.sum(money("net_amount")).alias("_net"),
                        F.count("order_id").alias("_orders")))
    attrs = dim_cust.select("customer_key", "acquisition_channel", "region")
    with_attrs = left_join_skip_null_keys(per_key_day, attrs, "customer_key")
    cal = bounded_broadcast(calendar.select(F.col("date_key").alias("_dk"), "date_day"),
                            calendar_size)
    dated = with_attrs.join(cal, F.col("date_key") == F.col("_dk"), "left")
    return (dated.groupBy("date_day", "acquisition_channel", "region")
            .agg(F.sum("_net").cast("double").alias("net_revenue"),
                 F.sum("_orders").cast("long").alias("order_count"),
                 F.count_distinct("customer_key").alias("customer_count"))
            .select(*DAILY_COLUMNS))


def order_metrics_by_email(fct: DataFrame) -> DataFrame:
    """Lifetime order metrics per buyer email over non-refunded fact rows."""
    day = utc_date("order_timestamp")
    return (fct.where(not_refunded())
            .groupBy("customer_email")
            .agg(F.min(day).alias("first_order_date"),
                 F.max(day).alias("most_recent_order_date"),
                 F.count("order_id").alias("lifetime_order_count"),
                 F.sum(money("net_amount")).cast("double").alias("lifetime_net_revenue")))


def agg_customer_lifetime(fct: DataFrame, dim_cust: DataFrame,
                          as_of: dt.date = AS_OF) -> DataFrame:
    """One row per current dimension row with lifetime order metrics."""
    return customer_profiles(fct, dim_cust, as_of).drop("email")


def customer_profiles(fct: DataFrame, dim_cust: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """The rows of the lifetime rollup with the customers' emails.

    Metrics are grouped by email, not by version key, so orders placed under
    earlier versions (and orphan orders of known emails) count toward the
    person. Customers without orders appear with zero counts.
    """
    current = dim_cust.where(F.col("is_current")).select(
        "customer_key", "crm_id", "is_guest", F.col("tier").alias("current_tier"),
        "region", "acquisition_channel", "email")
    metrics = order_metrics_by_email(fct)
    joined = left_join_skip_null_keys(current, metrics, "email", "customer_email")
    return joined.select(
        "customer_key", "crm_id", "is_guest", "current_tier", "region",
        "acquisition_channel", "first_order_date", "most_recent_order_date",
        F.datediff(F.lit(as_of), F.col("most_recent_order_date")).cast("long")
        .alias("days_since_last_order"),
        F.coalesce(F.col("lifetime_order_count"), F.lit(0)).cast("long")
        .alias("lifetime_order_count"),
        F.coalesce(F.col("lifetime_net_revenue"), F.lit(0.0)).alias("lifetime_net_revenue"),
        F.try_divide(F.col("lifetime_net_revenue"),
                     F.col("lifetime_order_count").cast("double")).alias("average_order_value"),
        "email",
    )
