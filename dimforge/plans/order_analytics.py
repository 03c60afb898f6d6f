"""Buyer and order analytics over staged orders.

Buyers are counted by normalized email. Most of these reduce orders to one
row per (buyer, period) with map-side partial aggregation before any join,
so a buyer with a very large number of orders (a shared placeholder email,
a corporate account) collapses early and never forms a hot join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions.columns import month_start, not_refunded, utc_date


def _buyer_orders(stg_orders: DataFrame) -> DataFrame:
    """Non-refunded staged orders with their UTC month and a buyer column
    (the email, NULL when missing or empty)."""
    return (stg_orders.where(not_refunded())
            .withColumn("month_start", month_start(utc_date("order_timestamp")))
            .withColumn("buyer", F.when(F.col("customer_email") != F.lit(""),
                                        F.col("customer_email"))))


def monthly_active_customers(stg_orders: DataFrame) -> DataFrame:
    """Per month: distinct buyers, orders and net revenue (refunds excluded)."""
    return (_buyer_orders(stg_orders).groupBy("month_start")
            .agg(F.count_distinct("buyer").alias("active_buyers"),
                 F.count(F.lit(1)).alias("orders"),
                 F.sum("net_amount").alias("net_revenue")))


def approx_monthly_active_customers(stg_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: HyperLogLog++ estimate of distinct buyers.

    Fixed-size sketches merge map-side, so the cost does not depend on how
    many distinct buyers a month holds; `rsd` 0.01 keeps the estimate well
    inside a few percent.
    """
    return (_buyer_orders(stg_orders).groupBy("month_start")
            .agg(F.approx_count_distinct("buyer", rsd).cast("long").alias("approx_active_buyers")))


def cohort_retention(stg_orders: DataFrame) -> DataFrame:
    """Buyers per first-order month and how many ordered again k months later.

    Each buyer's active months are gathered into a set (bounded by the number
    of months in the data, however many orders the buyer placed), so one
    shuffle by buyer yields the cohort and the offsets.
    """
    months = (_buyer_orders(stg_orders).where(F.col("buyer").isNotNull())
              .groupBy("buyer").agg(F.collect_set("month_start").alias("months")))
    active = months.select(F.array_min("months").alias("cohort_month"),
                           F.explode("months").alias("month"))
    counts = (active.groupBy("cohort_month", F.months_between("month", "cohort_month")
                             .cast("long").alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("active_buyers")))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_buyers"))).over(
        Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "month_offset", size.alias("cohort_size"),
                         "active_buyers")


def new_vs_returning_revenue_daily(stg_orders: DataFrame) -> DataFrame:
    """Daily net revenue split into first orders, repeat orders and orders
    without a buyer email. Ties on the first timestamp are all 'new'.

    An order is new when (buyer, order time) equals (buyer, first order
    time): the join back is keyed by both, so a buyer with a huge share of
    the orders spreads over many tasks by order time instead of forming one
    hot join key.
    """
    orders = _buyer_orders(stg_orders).withColumn("order_date", utc_date("order_timestamp"))
    known = orders.where(F.col("buyer").isNotNull())
    first = (known.groupBy("buyer").agg(F.min("order_timestamp").alias("order_timestamp"))
             .withColumn("_first", F.lit(True)))
    typed = known.join(first, ["buyer", "order_timestamp"], "left").withColumn(
        "buyer_type", F.when(F.col("_first"), F.lit("new")).otherwise(F.lit("returning")))
    unknown = orders.where(F.col("buyer").isNull()).withColumn("buyer_type", F.lit("unknown"))
    cols = ["order_date", "buyer_type", "net_amount"]
    return (typed.select(*cols).unionByName(unknown.select(*cols))
            .groupBy("order_date", "buyer_type")
            .agg(F.sum("net_amount").alias("net_revenue"),
                 F.count(F.lit(1)).alias("order_count")))


def refund_rate_by_channel(stg_orders: DataFrame) -> DataFrame:
    """Orders, refunds, refund rate and refunded net per order channel."""
    is_refund = F.col("status") == F.lit("refunded")
    return (stg_orders.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(is_refund, 1)).alias("refunds"),
                 F.coalesce(F.sum(F.when(is_refund, F.col("net_amount"))), F.lit(0.0))
                 .alias("refunded_net"))
            .select("channel", "orders", "refunds",
                    (F.col("refunds") / F.col("orders").cast("double")).alias("refund_rate"),
                    "refunded_net"))


def approx_order_value_quantiles(stg_orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of order net value per channel.

    `percentile_approx` keeps a mergeable quantile summary per group, so a
    channel with most of the orders is summarized map-side; with accuracy
    10000 the returned values are within 1/10000 of the rank.
    """
    q = F.percentile_approx("net_amount", [0.5, 0.9, 0.99], accuracy)
    return (stg_orders.where(not_refunded() & F.col("net_amount").isNotNull())
            .groupBy("channel").agg(q.alias("_q"))
            .select("channel", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def identity_match_rate_monthly(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Per month: orders matched to a CRM email, to a guest, or without email.

    Orders are first counted per (month, email); only those counts meet the
    distinct CRM emails in the join.
    """
    per_email = (stg_orders.withColumn("month_start", month_start(utc_date("order_timestamp")))
                 .groupBy("month_start", "customer_email").agg(F.count(F.lit(1)).alias("_n")))
    crm = (stg_customers.where(F.col("email").isNotNull()).select(
        F.col("email").alias("customer_email")).distinct().withColumn("_crm", F.lit(True)))
    flagged = per_email.join(crm, "customer_email", "left")
    return (flagged.groupBy("month_start")
            .agg(F.sum("_n").alias("orders"),
                 F.coalesce(F.sum(F.when(F.col("_crm"), F.col("_n"))), F.lit(0)).alias("crm_orders"),
                 F.coalesce(F.sum(F.when(F.col("customer_email").isNotNull() & F.col("_crm").isNull(),
                                         F.col("_n"))), F.lit(0)).alias("guest_orders"),
                 F.coalesce(F.sum(F.when(F.col("customer_email").isNull(), F.col("_n"))),
                            F.lit(0)).alias("no_email_orders"))
            .select("month_start", *[F.col(c).cast("long").alias(c) for c in
                                     ("orders", "crm_orders", "guest_orders", "no_email_orders")]))


def dedupe_orders(raw_orders: DataFrame) -> DataFrame:
    """One row per order id. Copies of an order are identical, so any copy
    will do; the reduction is a partial aggregation keyed by order id."""
    return raw_orders.dropDuplicates(["order_id"])


def repeat_guest_buyers(stg_orders: DataFrame, guests: DataFrame) -> DataFrame:
    """Guest emails with more than one distinct non-refunded order.

    Copies of one order are identical, so orders are deduplicated by id,
    summarized per email, and only the summaries meet the guest list.
    """
    distinct_orders = stg_orders.where(not_refunded()).dropDuplicates(["order_id"])
    per_email = (distinct_orders.groupBy(F.col("customer_email").alias("email"))
                 .agg(F.count(F.lit(1)).alias("orders"),
                      F.sum("net_amount").alias("net_revenue"),
                      F.min("order_timestamp").alias("first_order_at"),
                      F.max("order_timestamp").alias("last_order_at")))
    return (per_email.join(guests.select("email"), "email", "left_semi")
            .where(F.col("orders") > 1)
            .select("email", "orders", "net_revenue", "first_order_at", "last_order_at"))
