"""Marts: calendar, customer dimension and order fact.

The customer dimension is Type 2 on tier only. Its key identifies one
version of a customer; the normalized email identifies the person across
versions and systems. Buyers without a CRM record get one placeholder
(guest) row each, so every order with an email can find a member.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.columns import (date_key, sunday_week, surrogate_key,
                                        utc_date)
from dimforge.operators.joins import (bounded_broadcast, hot_keys, null_aware_anti_join,
                                      point_in_time_join)
from dimforge.operators.scd2 import scd2_intervals

CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)  # excluded

DIM_CUSTOMER_COLUMNS = [
    "customer_key", "crm_id", "email", "full_name", "signup_date", "region",
    "acquisition_channel", "tier", "tier_valid_from", "tier_valid_to",
    "is_current", "is_guest",
]

FACT_COLUMNS = [
    "order_id", "customer_key", "date_key", "customer_email", "order_timestamp",
    "gross_amount", "discount_amount", "net_amount", "channel", "status",
]


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day in [start, end); the end day is excluded."""
    days = (end - start).days
    return spark.range(0, max(days, 0), numPartitions=1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    """Calendar dimension: integer yyyyMMdd key and calendar attributes.

    Weeks start on Sunday (days before the first Sunday are week 0); day of
    week runs from Sunday = 1 to Saturday = 7.
    """
    d = F.col("date_day")
    return date_spine(spark, start, end).select(
        d,
        date_key(d).alias("date_key"),
        F.year(d).cast("long").alias("year"),
        F.quarter(d).cast("long").alias("quarter"),
        F.month(d).cast("long").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        sunday_week(d).alias("week_of_year"),
        F.dayofweek(d).cast("long").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofmonth(d).cast("long").alias("day_of_month"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def calendar_days(start: dt.date, end: dt.date) -> int:
    return max((end - start).days, 0)


def scd2_tier_intervals(stg_tier_history: DataFrame) -> DataFrame:
    """Validity intervals of the tier log: valid_to and is_current per row."""
    return scd2_intervals(stg_tier_history, key="crm_id", start="valid_from",
                          tie_order=("tier",)).select(
        "crm_id", "tier", "valid_from", "valid_to", "is_current")


def guest_members(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """One placeholder member per order email unknown to the CRM.

    NOT IN semantics: if any CRM email is NULL there are no guests. Test and
    status-less orders are already gone from staging; refunds do create
    guests. The empty string is an email here.
    """
    emails = (stg_orders.select(F.col("customer_email").alias("email"))
              .where(F.col("email").isNotNull()).distinct())
    guests = null_aware_anti_join(emails, stg_customers, "email", "email")
    return guests.select(surrogate_key("email").alias("customer_key"), "email")


def dim_customer(stg_customers: DataFrame, stg_tier_history: DataFrame,
                 stg_orders: DataFrame) -> DataFrame:
    """Type 2 customer dimension plus one guest row per unknown buyer email."""
    crm = crm_versions(stg_customers, scd2_tier_intervals(stg_tier_history))
    return crm.unionByName(guest_rows(guest_members(stg_orders, stg_customers)))


def crm_versions(stg_customers: DataFrame, intervals: DataFrame) -> DataFrame:
    """CRM part of the dimension: each customer paired with its tier intervals."""
    return stg_customers.join(intervals, "crm_id", "inner").select(
        surrogate_key("crm_id", "valid_from").alias("customer_key"),
        "crm_id", "email", "full_name", "signup_date", "region",
        "acquisition_channel", "tier",
        F.col("valid_from").alias("tier_valid_from"),
        F.col("valid_to").alias("tier_valid_to"),
        "is_current",
        F.lit(False).alias("is_guest"),
    )


def guest_rows(guests: DataFrame) -> DataFrame:
    """Pad guest members to the dimension's columns (typed NULLs, both flags true)."""
    return guests.select(
        "customer_key",
        F.lit(None).cast("string").alias("crm_id"),
        "email",
        F.lit(None).cast("string").alias("full_name"),
        F.lit(None).cast("date").alias("signup_date"),
        F.lit(None).cast("string").alias("region"),
        F.lit(None).cast("string").alias("acquisition_channel"),
        F.lit(None).cast("string").alias("tier"),
        F.lit(None).cast("date").alias("tier_valid_from"),
        F.lit(None).cast("date").alias("tier_valid_to"),
        F.lit(True).alias("is_current"),
        F.lit(True).alias("is_guest"),
    )


def lookup_date_key(facts: DataFrame, calendar: DataFrame, day_col: str,
                    max_days: int) -> DataFrame:
    """Attach the calendar's `date_key` for `day_col`; NULL outside the calendar.

    The calendar is built from two dates, so it is broadcast (its size does
    not grow with the facts) and the fact side is never shuffled for it.
    """
    cal = bounded_broadcast(calendar.select(
        F.col("date_key").alias("_cal_key"), F.col("date_day").alias("_cal_day")), max_days)
    return (facts.join(cal, F.col(day_col) == F.col("_cal_day"), "left")
            .withColumnRenamed("_cal_key", "date_key").drop("_cal_day"))


def fct_orders(stg_orders: DataFrame, dim_cust: DataFrame, calendar: DataFrame,
               calendar_size: int = calendar_days(CALENDAR_START, CALENDAR_END),
               salt_hot_emails: bool = True) -> DataFrame:
    """Order fact: every staged order keyed to the customer version valid on
    its UTC order date (guests match on email alone) and to the calendar.

    Orders with no valid version keep a NULL key (orphans). An email shared
    by two CRM customers yields one row per matching version. Buyer emails
    with a large share of the orders (a shared placeholder address, a
    corporate account) are found with a top-k sketch and salted in
    the join.
    """
    orders = stg_orders.withColumn("_day", utc_date("order_timestamp"))
    hot = hot_keys(stg_orders, "customer_email") if salt_hot_emails else {}
    versions = dim_cust.select("customer_key", "email", "tier_valid_from",
                               "tier_valid_to", "is_guest")
    joined = point_in_time_join(orders, versions, fact_key="customer_email",
                                version_key="email", at=F.col("_f._day"),
                                valid_from="tier_valid_from", valid_to="tier_valid_to",
                                bypass="is_guest", spread_by="order_id", hot=hot)
    keyed = joined.withColumnRenamed("v_customer_key", "customer_key")
    dated = lookup_date_key(keyed, calendar, "_day", calendar_size)
    return dated.select(*FACT_COLUMNS)
