"""The full history of CRM customers, and what follows from it for revenue.

The tier log and the attribute change log are two kinds of the same thing: from
some day on, one value of a customer is another. `dim_customer_full_history`
puts them on one time line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions.columns import (money, month_start, normalize_email, not_refunded, surrogate_key,
                                        utc_date, utrim)
from dimforge.operators.joins import salted_join
from dimforge.sources.raw import ORDER_FIELDS

ATTRIBUTES = ["email", "region", "acquisition_channel", "tier"]
FEED_START, FEED_END = dt.date(2026, 4, 30), dt.date(2026, 6, 30)


def _attribute_changes(raw_customer_changes: DataFrame) -> DataFrame:
    """The log with trimmed ids and normalized emails."""
    def value(column: str):
        return F.when(F.col("attribute") == "email", normalize_email(column)).otherwise(F.col(column)).alias(column)
    return raw_customer_changes.select("change_id", utrim("crm_id").alias("crm_id"), "attribute",
                                       value("old_value"), value("new_value"), "changed_at")


def dim_customer_full_history(stg_customers: DataFrame, stg_tier_history: DataFrame,
                              raw_customer_changes: DataFrame) -> DataFrame:
    """One row per customer and period in which email, region, acquisition channel
    and tier all stay the same.

    A day has the last value set on it. Before its first change an attribute has
    that change's old value, and there is no tier yet. The first period has no start
    and the last one no end, so each customer has one version on every day. Windows
    hold the days on which a customer changed.
    """
    log = _attribute_changes(raw_customer_changes)
    last_of_day = log.groupBy("crm_id", "attribute", utc_date("changed_at").alias("day")).agg(
        F.max(F.struct("changed_at", "change_id", "new_value")).getField("new_value").alias("value"))
    oldest = log.groupBy("crm_id", "attribute").agg(
        F.min(F.struct("changed_at", "change_id", "old_value")).getField("old_value").alias("value"))
    tiers = stg_tier_history.groupBy("crm_id", F.col("valid_from").alias("day")).agg(F.min("tier").alias("value"))
    no_day = F.lit(None).cast("date").alias("day")
    changes = (last_of_day.unionByName(oldest.select("*", no_day))
               .unionByName(tiers.select("*", F.lit("tier").alias("attribute"))))

    def on_day(attribute: str):
        return F.max(F.when(F.col("attribute") == attribute, F.struct("value"))).alias(attribute)

    days = changes.groupBy("crm_id", "day").agg(*[on_day(a) for a in ATTRIBUTES])
    # The export gives what the log never mentions.
    first = stg_customers.select("crm_id", no_day, *[
        F.struct((F.lit(None).cast("string") if a == "tier" else F.col(a)).alias("value")).alias(f"_{a}")
        for a in ATTRIBUTES])
    before = (first.join(days.where("day is null").drop("day"), "crm_id", "left")
              .select("crm_id", "day", *[F.coalesce(a, f"_{a}").alias(a) for a in ATTRIBUTES]))
    line = before.unionByName(days.where("day is not null").join(stg_customers.select("crm_id"), "crm_id", "left_semi"))
    by_day = Window.partitionBy("crm_id").orderBy(F.asc_nulls_first("day"))
    values = F.struct(*[F.col(f"{a}.value").alias(a) for a in ATTRIBUTES])
    filled = (line.select("crm_id", "day", *[F.last(a, ignorenulls=True).over(by_day).alias(a) for a in ATTRIBUTES])
              .select("crm_id", "day", values.alias("now")))
    periods = (filled.withColumn("_before", F.lag("now").over(by_day))
               .where(F.col("day").isNull() | ~F.col("now").eqNullSafe(F.col("_before"))))
    end = F.date_sub(F.lead("day").over(by_day), 1)
    return periods.withColumn("valid_to", end).select(
        surrogate_key("crm_id", "day").alias("customer_key"), "crm_id", "now.*", F.col("day").alias("valid_from"),
        "valid_to", F.col("valid_to").isNull().alias("is_current"))


def _orders(staged: DataFrame) -> DataFrame:
    """Orders that count as revenue, once each, with a buyer."""
    return (staged.where(not_refunded() & (F.col("customer_email") != "")).dropDuplicates(["order_id"])
            .withColumnRenamed("customer_email", "email"))


def orders_under_former_email(staged_orders: DataFrame, stg_customers: DataFrame,
                              raw_customer_changes: DataFrame) -> DataFrame:
    """Orders placed under an email that a CRM customer has given up, per customer
    and email. `orders_after_change` came after the customer left it; `holders`
    customers had it at some time, and each of them gets all of its orders."""
    log = _attribute_changes(raw_customer_changes).where("attribute = 'email'").join(
        stg_customers.select("crm_id"), "crm_id", "left_semi")
    left = F.when(~F.col("old_value").eqNullSafe(F.col("new_value")), F.col("changed_at"))
    held = (log.select("crm_id", F.col("old_value").alias("email"), left.alias("left_at"))
            .unionByName(log.select("crm_id", F.col("new_value").alias("email"),
                                    F.lit(None).cast("timestamp").alias("left_at")))
            .where("email != ''").groupBy("crm_id", "email").agg(F.max("left_at").alias("left_at")))
    former = held.join(stg_customers.select("email").where("email is not null"), "email", "left_anti")
    holders = former.groupBy("email").agg(F.count(F.lit(1)).alias("holders"))
    return (salted_join(_orders(staged_orders), former.join(holders, "email"), "email", "inner", "order_id")
            .groupBy("crm_id", F.col("email").alias("former_email"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.coalesce(F.sum(money("net_amount")).cast("double"), F.lit(0.0)).alias("net_revenue"),
                 F.max("order_timestamp").alias("last_order_at"),
                 F.count_if(F.col("order_timestamp") > F.col("left_at")).alias("orders_after_change"),
                 F.first("holders").alias("holders")))


def regional_revenue_restated(staged_orders: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly revenue by the region that the buyer lived in when ordering and the
    region of today.

    An order belongs to a customer who had its email on that day, or else at another
    time; the smallest id decides among several. Orders are summed up per email and
    day before they meet the customers.
    """
    days = (_orders(staged_orders).groupBy("email", utc_date("order_timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum(money("net_amount")).alias("net")))
    holders = history.where("email != ''").select("email", "crm_id").distinct()
    now = history.where("is_current").select("crm_id", F.col("region").alias("region_now"))
    versions = history.select("crm_id", F.col("email").alias("_email"), "region", "valid_from", "valid_to")
    on_day = ((F.col("valid_from").isNull() | (F.col("day") >= F.col("valid_from")))
              & (F.col("valid_to").isNull() | (F.col("day") <= F.col("valid_to"))))
    buyer = F.min(F.struct((~F.coalesce(F.col("_email") == F.col("email"), F.lit(False))).alias("_other"),
                           "crm_id", "region", "region_now"))
    return (days.join(holders, "email").join(versions, "crm_id").where(on_day).join(now, "crm_id")
            .groupBy("email", "day").agg(buyer.alias("_buyer"), F.first("orders").alias("orders"), F.first("net").alias("net"))
            .groupBy(month_start("day").alias("month_start"), F.col("_buyer.region").alias("region_at_order"),
                     F.col("_buyer.region_now").alias("region_now"))
            .agg(F.sum("orders").alias("order_count"),
                 F.coalesce(F.sum("net").cast("double"), F.lit(0.0)).alias("net_revenue")))


def closed_month_revisions(raw_orders: DataFrame, changes: DataFrame, first: dt.date = FEED_START,
                           last: dt.date = FEED_END) -> DataFrame:
    """Revenue of every order month as it was known at the end of each day.

    Each order says on which days its state changed, and by how much its old and its
    new month differ from then on. Those differences are added up by day, so no day's
    orders are put together again.
    """
    state = F.struct(*ORDER_FIELDS)
    extract = raw_orders.dropDuplicates(["order_id"]).select(
        "order_id", F.lit(None).cast("date").alias("day"), state.alias("order"))
    daily = (changes.groupBy("order_id", utc_date("changed_at").alias("day"))
             .agg(F.max(F.struct("changed_at", "change_id", "op", state.alias("order"))).alias("_last"))
             .select("order_id", "day", F.when(F.col("_last.op") != "d", F.col("_last.order")).alias("order")))
    touched = changes.select("order_id").distinct()
    by_day = Window.partitionBy("order_id").orderBy(F.asc_nulls_first("day"))
    changing = extract.join(touched, "order_id", "left_semi").unionByName(daily).select(
        "day", "order", F.lag("order").over(by_day).alias("_before"))
    signed = (extract.join(touched, "order_id", "left_anti").select("day", "order.*", F.lit(1).alias("sign"))
              .unionByName(changing.select("day", "order.*", F.lit(1).alias("sign")))
              .unionByName(changing.select("day", "_before.*", F.lit(-1).alias("sign"))))
    counted = signed.where((F.col("status") != "test") & not_refunded())
    moved = (counted.groupBy(F.greatest("day", F.lit(first)).alias("known_on"),
                             month_start(utc_date("order_timestamp")).alias("order_month"))
             .agg(F.sum("sign").alias("orders"), F.sum(F.col("sign") * money("net_amount")).alias("net"))
             .where(F.col("known_on") <= F.lit(last)))
    # One row for each month and day from here on.
    dates = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("known_on")
    grid = moved.select("order_month").distinct().select("order_month", dates)
    both = grid.unionByName(moved, allowMissingColumns=True).groupBy("order_month", "known_on").agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), F.coalesce(F.sum("net"), F.lit(0)).alias("net"))
    month = Window.partitionBy("order_month")
    so_far = month.orderBy("known_on").rowsBetween(Window.unboundedPreceding, 0)
    return (both.select("known_on", "order_month", F.sum("orders").over(so_far).alias("order_count"),
                        F.sum("net").over(so_far).cast("double").alias("net_revenue"),
                        F.when(F.col("known_on") > F.lit(first), F.col("net")).cast("double").alias("revision"))
            .withColumn("_most", F.max("order_count").over(month)).where("_most > 0").drop("_most"))
