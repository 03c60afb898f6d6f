"""Dashboard reports and extra checks on the star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions.columns import active_on, money, month_start, not_refunded, utc_date
from dimforge.operators.joins import (bounded_broadcast, left_join_skip_null_keys,
                                      salted_join)
from dimforge.operators.ranking import rows_below_many

TIER_AS_OF = dt.date(2025, 6, 30)
SNAPSHOT_FIRST_MONTH = dt.date(2024, 1, 1)
SNAPSHOT_MONTHS = 28  # month ends 2024-01-31 .. 2026-04-30
UNKNOWN_MEMBER_KEY = "unknown"


def revenue_trend(daily: DataFrame, grain: str = "month", by: tuple[str, ...] = ()) -> DataFrame:
    """Net revenue and orders per period (`day`, `week`, `month`, `quarter` or
    `year`, starting on the period's first day) and optional attributes of
    the daily rollup (`region`, `acquisition_channel`). A NULL day stays a
    NULL period."""
    period = F.col("date_day") if grain == "day" else F.trunc("date_day", grain)
    name = "date_day" if grain == "day" else f"{grain}_start"
    return (daily.groupBy(period.alias(name), *by)
            .agg(F.sum("net_revenue").alias("net_revenue"),
                 F.sum("order_count").cast("long").alias("order_count")))


def revenue_trend_monthly(daily: DataFrame) -> DataFrame:
    """Net revenue and orders per month and customer region."""
    return revenue_trend(daily, "month", ("region",))


def tier_distribution(lifetime: DataFrame) -> DataFrame:
    """Customers, buyers, orders and lifetime revenue per current tier."""
    return (lifetime.groupBy("current_tier")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count(F.when(F.col("lifetime_order_count") > 0, 1)).alias("buyers"),
                 F.sum("lifetime_order_count").cast("long").alias("lifetime_order_count"),
                 F.sum("lifetime_net_revenue").alias("lifetime_net_revenue")))


def top_customers_by_revenue(lifetime: DataFrame, k: int = 100) -> DataFrame:
    """The k current customers with the highest lifetime net revenue.

    `orderBy(...).limit(k)` runs as a per-partition top-k plus a merge of
    k rows per partition; the rank window then sees at most k rows.
    """
    order = [F.round("lifetime_net_revenue", 2).desc(), F.col("customer_key").asc()]
    top = lifetime.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
                      "customer_key", "crm_id", "is_guest", "lifetime_order_count",
                      "lifetime_net_revenue")


def rfm_scores(lifetime: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 for customers with orders.

    score = 1 + floor(5 * w / n), w = rows with a strictly worse value and
    n = customers with orders. Ranks come from `rows_below_many`, which
    never sorts all rows in one task; recency is negated so that "worse"
    (older) means "smaller" for all three.
    """
    buyers = lifetime.where(F.col("lifetime_order_count") > 0).select(
        "customer_key",
        (-F.col("days_since_last_order")).alias("r"),
        F.col("lifetime_order_count").alias("f"),
        F.round("lifetime_net_revenue", 2).alias("m"))
    ranked = rows_below_many(buyers, "customer_key", ["r", "f", "m"])

    def score(metric: str):
        return (F.lit(1) + F.floor(F.lit(5) * F.col(f"{metric}_below")
                                   / F.col(f"{metric}_n"))).cast("long")

    return ranked.select("customer_key", score("r").alias("recency_score"),
                         score("f").alias("frequency_score"),
                         score("m").alias("monetary_score"))


def revenue_running_total(daily: DataFrame) -> DataFrame:
    """Cumulative net revenue per region, day by day.

    The window is partitioned by region over rows already reduced to one per
    (region, day), so a partition holds at most the number of days.
    """
    per_day = (daily.where(F.col("date_day").isNotNull())
               .groupBy("region", "date_day").agg(F.sum("net_revenue").alias("daily_net_revenue")))
    w = Window.partitionBy("region").orderBy("date_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return per_day.select("region", "date_day", "daily_net_revenue",
                          F.sum("daily_net_revenue").over(w).alias("running_net_revenue"))


def revenue_rollup_cube(daily: DataFrame) -> DataFrame:
    """Revenue by (month, region, channel) with rollup subtotals.

    level 0 is the finest grouping, 1 drops the channel, 2 keeps the month
    only, 3 is the grand total; `grouping()` tells a subtotal's NULL from a
    NULL group value.
    """
    m = month_start("date_day").alias("month_start")
    rolled = (daily.select(m, "region", "acquisition_channel", "net_revenue", "order_count")
              .rollup("month_start", "region", "acquisition_channel")
              .agg(F.sum("net_revenue").alias("net_revenue"),
                   F.sum("order_count").cast("long").alias("order_count"),
                   (F.grouping("month_start") + F.grouping("region")
                    + F.grouping("acquisition_channel")).cast("long").alias("level")))
    return rolled.select("level", "month_start", "region", "acquisition_channel",
                         "net_revenue", "order_count")


def revenue_by_tier_at_order(fct: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Net revenue, orders and average order value per month by the tier held
    when ordering ('Guest' for guests, NULL for orphans).

    Facts are reduced to (month, customer_key) before meeting the dimension,
    which is reduced to one row per key.
    """
    per_key = (fct.where(not_refunded())
               .groupBy(month_start(utc_date("order_timestamp")).alias("month_start"),
                        "customer_key")
               .agg(F.sum("net_amount").alias("_net"), F.count(F.lit(1)).alias("_n")))
    key_tier = (dim_cust.groupBy("customer_key")
                .agg(F.max(F.col("is_guest").cast("int")).alias("_guest"),
                     F.min("tier").alias("_tier"))
                .select("customer_key", F.when(F.col("_guest") == 1, F.lit("Guest"))
                        .otherwise(F.col("_tier")).alias("tier_at_order")))
    joined = left_join_skip_null_keys(per_key, key_tier, "customer_key")
    return (joined.groupBy("month_start", "tier_at_order")
            .agg(F.sum("_net").alias("net_revenue"), F.sum("_n").cast("long").alias("order_count"))
            .select("month_start", "tier_at_order", "net_revenue", "order_count",
                    (F.col("net_revenue") / F.col("order_count")).alias("average_order_value")))


def orphan_revenue_monthly(fct: DataFrame) -> DataFrame:
    """Per month: orders and revenue, and how much of it has no customer version."""
    orphan = F.col("customer_key").isNull()
    return (fct.where(not_refunded())
            .groupBy(month_start(utc_date("order_timestamp")).alias("month_start"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(orphan, 1)).alias("orphan_orders"),
                 F.sum("net_amount").alias("net_revenue"),
                 F.coalesce(F.sum(F.when(orphan, F.col("net_amount"))), F.lit(0.0))
                 .alias("orphan_net_revenue")))


def dq_orphan_orders(fct: DataFrame, dim_cust: DataFrame,
                     stg_orders: DataFrame | None = None) -> DataFrame:
    """Fact rows without a customer key and why: no_email, no_member or
    not_covered (the email has versions, none valid on the order date).

    Emails with many orders are looked up in the staged orders where given,
    which are cheaper to read than a fact that is not stored."""
    orphans = fct.where(F.col("customer_key").isNull())
    members = (dim_cust.where(F.col("email").isNotNull())
               .select(F.col("email").alias("customer_email")).distinct()
               .withColumn("_member", F.lit(True)))
    flagged = (salted_join(orphans.where(F.col("customer_email").isNotNull()), members,
                           "customer_email", "left", spread_by="order_id", detect_on=stg_orders)
               .unionByName(orphans.where(F.col("customer_email").isNull())
                            .withColumn("_member", F.lit(None).cast("boolean"))))
    reason = (F.when(F.col("customer_email").isNull(), F.lit("no_email"))
              .when(F.col("_member").isNull(), F.lit("no_member"))
              .otherwise(F.lit("not_covered")))
    return flagged.select("order_id", "customer_email", "order_timestamp", "net_amount",
                          "status", reason.alias("reason"))


def dq_fact_foreign_keys(fct: DataFrame, dim_cust: DataFrame, calendar: DataFrame,
                         calendar_size: int) -> DataFrame:
    """Referential check: fact rows whose non-NULL customer_key has no
    dimension row, or whose non-NULL date_key is not in the calendar.

    NULL keys are orphans, reported by `dq_orphan_orders`. The calendar is
    bounded by its two dates and is broadcast; the dimension side is reduced
    to its distinct keys before the shuffled anti join.
    """
    keys = dim_cust.select("customer_key").where(F.col("customer_key").isNotNull()).distinct()
    dates = bounded_broadcast(calendar.select("date_key"), calendar_size)
    bad_customer = (fct.where(F.col("customer_key").isNotNull())
                    .join(keys, "customer_key", "left_anti")
                    .withColumn("missing", F.lit("customer_key")))
    bad_date = (fct.where(F.col("date_key").isNotNull())
                .join(dates, "date_key", "left_anti")
                .withColumn("missing", F.lit("date_key")))
    cols = ["order_id", "customer_key", "date_key", "missing"]
    return bad_customer.select(*cols).unionByName(bad_date.select(*cols))


def dq_fact_grain(fct: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Orders with more than one fact row, with their staged row counts."""
    fact_rows = (fct.groupBy("order_id").agg(F.count(F.lit(1)).alias("fact_rows"))
                 .where(F.col("fact_rows") > 1))
    staged = stg_orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("staged_rows"))
    return fact_rows.join(staged, "order_id", "left").select(
        "order_id", "fact_rows", F.coalesce("staged_rows", F.lit(0)).alias("staged_rows"))


def dq_duplicate_crm_emails(stg_customers: DataFrame) -> DataFrame:
    """Normalized emails held by more than one CRM record, with their ids."""
    return (stg_customers.where(F.col("email").isNotNull()).groupBy("email")
            .agg(F.count(F.lit(1)).alias("crm_count"),
                 F.array_sort(F.collect_list("crm_id")).alias("crm_ids"))
            .where(F.col("crm_count") > 1))


def dq_scd2_interval_integrity(dim_cust: DataFrame) -> DataFrame:
    """Per CRM customer: empty intervals, overlapping non-empty intervals and
    a current-version count other than one.

    Overlap is found without pairing versions: ordered by start, a
    non-empty interval overlaps an earlier one exactly when it starts on or
    before the latest end seen so far (an open end counts as infinite).
    """
    crm = dim_cust.where(~F.col("is_guest"))
    far = F.lit(dt.date(9999, 12, 31))
    non_empty = crm.where(F.col("tier_valid_to").isNull()
                          | (F.col("tier_valid_to") >= F.col("tier_valid_from")))
    w = (Window.partitionBy("crm_id").orderBy("tier_valid_from", "tier_valid_to")
         .rowsBetween(Window.unboundedPreceding, -1))
    overlaps = (non_empty.withColumn("_prev_end", F.max(F.coalesce("tier_valid_to", far)).over(w))
                .groupBy("crm_id")
                .agg(F.max((F.col("tier_valid_from") <= F.col("_prev_end")).cast("int")).alias("_ov")))
    stats = crm.groupBy("crm_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max((F.col("tier_valid_to") < F.col("tier_valid_from")).cast("int")).alias("_empty"),
        F.count(F.when(F.col("is_current"), 1)).alias("_current"))
    s = stats.join(overlaps, "crm_id", "left")
    issues = F.array_compact(F.array(
        F.when(F.col("_empty") == 1, F.lit("empty_interval")),
        F.when(F.col("_ov") == 1, F.lit("overlap")),
        F.when(F.col("_current") != 1, F.lit("current_count"))))
    return s.select("crm_id", F.explode(issues).alias("issue"), "versions")


def customer_tier_as_of(dim_cust: DataFrame, as_of: dt.date = TIER_AS_OF) -> DataFrame:
    """Each CRM customer's version valid on `as_of`."""
    day = F.lit(as_of)
    return (dim_cust.where(~F.col("is_guest")
                           & active_on(day, "tier_valid_from", "tier_valid_to"))
            .select("crm_id", "email", "tier", "tier_valid_from"))


def tier_snapshot_monthly(dim_cust: DataFrame, first_month: dt.date = SNAPSHOT_FIRST_MONTH,
                          months: int = SNAPSHOT_MONTHS) -> DataFrame:
    """CRM customers per tier on the last day of each month.

    Each version covers a contiguous run of month ends. Instead of pairing
    versions with snapshot days, every version adds +1 at its first covered
    month end and -1 after its last; a running sum per tier over the month
    ends (at most `months` rows per tier) gives the counts.
    """
    base = F.lit(first_month)
    crm = dim_cust.where(~F.col("is_guest"))
    idx_from = F.months_between(F.trunc("tier_valid_from", "month"), base).cast("int")
    to = F.col("tier_valid_to")
    idx_to = (F.months_between(F.trunc(to, "month"), base).cast("int")
              - F.when(to == F.last_day(to), F.lit(0)).otherwise(F.lit(1)))
    first = F.greatest(idx_from, F.lit(0))
    last = F.least(F.coalesce(idx_to, F.lit(months - 1)), F.lit(months - 1))
    spans = crm.select("tier", first.alias("_a"), last.alias("_b")).where(F.col("_a") <= F.col("_b"))
    deltas = (spans.select("tier", F.col("_a").alias("_k"), F.lit(1).alias("_d"))
              .unionByName(spans.where(F.col("_b") < months - 1)
                           .select("tier", (F.col("_b") + 1).alias("_k"), F.lit(-1).alias("_d")))
              .groupBy("tier", "_k").agg(F.sum("_d").alias("_d")))
    w = Window.partitionBy("tier").orderBy("_k").rowsBetween(Window.unboundedPreceding, 0)
    # Fill every (tier, month) so the running sum is read at each month end.
    ks = deltas.select("tier").distinct().select(
        "tier", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("_k"), F.lit(0).alias("_d"))
    filled = ks.unionByName(deltas).groupBy("tier", "_k").agg(F.sum("_d").alias("_d"))
    counts = filled.select("tier", "_k", F.sum("_d").over(w).alias("customers"))
    snap = F.last_day(F.add_months(base, F.col("_k")))
    return (counts.where(F.col("customers") > 0)
            .select(snap.alias("snapshot_date"), "tier", F.col("customers").cast("long")))


def regional_scorecard(daily: DataFrame, lifetime: DataFrame) -> DataFrame:
    """Revenue, orders, customers, buyers and their mean days since the last order
    for every region in either rollup; NULL is one of them."""
    sales = daily.groupBy("region").agg(F.sum(money("net_revenue")).alias("net"), F.sum("order_count").alias("orders"))
    buys = F.col("lifetime_order_count") > 0
    people = lifetime.groupBy("region").agg(
        F.count(F.lit(1)).alias("people"), F.count_if(buys).alias("buying"),
        F.sum(F.when(buys, F.col("days_since_last_order"))).alias("days"))
    # Both have one row a region, so they are put under each other and added up.
    both = sales.unionByName(people, allowMissingColumns=True)
    return both.groupBy("region").agg(
        F.coalesce(F.sum("net"), F.lit(0)).cast("double").alias("net_revenue"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("order_count"),
        F.coalesce(F.sum("people"), F.lit(0)).alias("customers"),
        F.coalesce(F.sum("buying"), F.lit(0)).alias("buyers"),
        F.try_divide(F.sum("days"), F.sum("buying")).alias("average_days_since_last_order"))
