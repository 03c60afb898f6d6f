"""Tier history analytics and variants of the customer dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions.columns import money, not_refunded, utc_date
from dimforge.plans import marts

UPGRADE_TIERS = ["Silver", "Gold"]
RANKS = {"Bronze": 1, "Silver": 2, "Gold": 3}


def tier_transition_counts(stg_tier_history: DataFrame) -> DataFrame:
    """Counts of (from_tier, to_tier) over consecutive change dates.

    Identical rows count once. For each customer's consecutive distinct
    dates, every distinct tier of the earlier date pairs with every distinct
    tier of the later one (NULL is a tier value). The "next date" window runs
    over distinct (customer, date) rows, at most one per calendar day.
    """
    rows = stg_tier_history.select("crm_id", "tier", "valid_from").distinct()
    dates = (rows.select("crm_id", "valid_from").distinct()
             .withColumn("_next", F.lead("valid_from").over(
                 Window.partitionBy("crm_id").orderBy("valid_from")))
             .where(F.col("_next").isNotNull()))
    src = rows.select("crm_id", "valid_from", F.col("tier").alias("from_tier"))
    dst = rows.select("crm_id", F.col("valid_from").alias("_next"), F.col("tier").alias("to_tier"))
    pairs = dates.join(src, ["crm_id", "valid_from"]).join(dst, ["crm_id", "_next"])
    return pairs.groupBy("from_tier", "to_tier").agg(F.count(F.lit(1)).alias("transitions"))


def days_to_first_upgrade(stg_tier_history: DataFrame) -> DataFrame:
    """Days from a customer's first Bronze row to the first later Silver or
    Gold row (Gold when both start that day)."""
    bronze = (stg_tier_history.where(F.col("tier") == F.lit("Bronze"))
              .groupBy("crm_id").agg(F.min("valid_from").alias("first_bronze")))
    ups = (stg_tier_history.where(F.col("tier").isin(UPGRADE_TIERS))
           .groupBy("crm_id", "valid_from")
           .agg(F.max((F.col("tier") == F.lit("Gold")).cast("int")).alias("_gold")))
    later = ups.join(bronze, "crm_id").where(F.col("valid_from") > F.col("first_bronze"))
    first = (later.groupBy("crm_id", "first_bronze")
             .agg(F.min(F.struct(F.col("valid_from"), (-F.col("_gold")).alias("_g"))).alias("_u")))
    return first.select(
        "crm_id", "first_bronze", F.col("_u.valid_from").alias("first_upgrade"),
        F.when(F.col("_u._g") == -1, F.lit("Gold")).otherwise(F.lit("Silver")).alias("upgrade_tier"),
        F.datediff(F.col("_u.valid_from"), F.col("first_bronze")).cast("long").alias("days_to_upgrade"))


def dim_customer_backdated(dim_cust: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Stretch each CRM customer's first non-empty version back to the
    customer's first order (refunds included), repairing orphan orders.

    Keys stay those of the original start dates.
    """
    crm = dim_cust.where(~F.col("is_guest"))
    guests = dim_cust.where(F.col("is_guest"))
    first_version = crm.groupBy("crm_id").agg(F.min("tier_valid_from").alias("_m"))
    first_order = (stg_orders.where(F.col("customer_email").isNotNull())
                   .groupBy(F.col("customer_email").alias("email"))
                   .agg(F.min(utc_date("order_timestamp")).alias("_f")))
    j = crm.join(first_version, "crm_id", "left").join(first_order, "email", "left")
    stretch = ((F.col("tier_valid_from") == F.col("_m"))
               & (F.col("tier_valid_to").isNull() | (F.col("tier_valid_to") >= F.col("_m"))))
    new_from = F.when(stretch, F.least(F.col("_m"), F.coalesce(F.col("_f"), F.col("_m")))) \
        .otherwise(F.col("tier_valid_from"))
    repaired = j.withColumn("tier_valid_from", new_from).select(*marts.DIM_CUSTOMER_COLUMNS)
    return repaired.unionByName(guests.select(*marts.DIM_CUSTOMER_COLUMNS))


def with_unknown_member(dim_cust: DataFrame, key: str) -> DataFrame:
    """The dimension plus one unknown-member row carrying `key`."""
    spark = dim_cust.sparkSession
    row = spark.range(1).select(
        F.lit(key).alias("customer_key"), F.lit(None).cast("string").alias("crm_id"),
        F.lit(None).cast("string").alias("email"), F.lit(None).cast("string").alias("full_name"),
        F.lit(None).cast("date").alias("signup_date"), F.lit(None).cast("string").alias("region"),
        F.lit(None).cast("string").alias("acquisition_channel"),
        F.lit(None).cast("string").alias("tier"), F.lit(None).cast("date").alias("tier_valid_from"),
        F.lit(None).cast("date").alias("tier_valid_to"), F.lit(True).alias("is_current"),
        F.lit(False).alias("is_guest"))
    return dim_cust.unionByName(row)


def fct_orders_unknown_member(fct: DataFrame, key: str) -> DataFrame:
    """The order fact with orphan rows pointing at the unknown member."""
    return fct.withColumn("customer_key", F.coalesce(F.col("customer_key"), F.lit(key))).select(
        *marts.FACT_COLUMNS)


def merge_tier_changes(stored_dim: DataFrame, new_tier_rows: DataFrame,
                       stg_customers: DataFrame) -> DataFrame:
    """Merge newly logged tier changes into a stored Type 2 dimension.

    Only customers named by the new rows are touched: their stored versions
    are turned back into log rows, combined with the new rows and re-derived
    (closing the previously open version, adding the new ones, same tie
    rule as a full build). Every other row, guests included, is kept as
    stored.
    """
    touched = new_tier_rows.select("crm_id").distinct()
    crm = stored_dim.where(~F.col("is_guest"))
    affected = crm.join(touched, "crm_id", "left_semi")
    # Guests have no crm_id; they go around the join, which would gather them in one task.
    guests = stored_dim.where(F.col("is_guest"))
    untouched = crm.join(touched, "crm_id", "left_anti").unionByName(guests)
    log = (affected.select("crm_id", "tier", F.col("tier_valid_from").alias("valid_from"))
           .unionByName(new_tier_rows.select("crm_id", "tier", "valid_from")))
    customers = stg_customers.join(touched, "crm_id", "left_semi")
    rebuilt = marts.crm_versions(customers, marts.scd2_tier_intervals(log))
    return untouched.select(*marts.DIM_CUSTOMER_COLUMNS).unionByName(rebuilt)


def tier_upgrade_effect(stg_customers: DataFrame, stg_tier_history: DataFrame, stg_orders: DataFrame,
                        first: dt.date = dt.date(2024, 4, 1), last: dt.date = dt.date(2026, 1, 31),
                        days: int = 90) -> DataFrame:
    """What customers spend in the `days` days after a tier upgrade and before it,
    compared with customers who stayed in the old tier around the same day.

    Upgrades fall on `first` to `last`. The gain of those who stayed is needed for
    every tier and day. An order raises it for the days up to its own and lowers it
    for the days after, so it adds a step up and down at the ends of both stretches;
    a running sum over the calendar gives the gains. No customer is paired with days.
    """
    rank = F.coalesce(*[F.when(F.col("tier") == tier, n) for tier, n in RANKS.items()])
    by_start = Window.partitionBy("crm_id").orderBy("start")
    starts = stg_tier_history.groupBy("crm_id", F.col("valid_from").alias("start")).agg(F.min("tier").alias("tier"))
    changes = (starts.withColumns({"_first": F.row_number().over(by_start) == 1, "before": F.lag("tier").over(by_start)})
               .where(F.col("_first") | ~F.col("tier").eqNullSafe(F.col("before"))))
    periods = (changes.withColumns({"end": F.date_sub(F.lead("start").over(by_start), 1), "rank": rank})
               .withColumn("_rank_before", F.lag("rank").over(by_start))
               .join(stg_customers.select("crm_id", "email"), "crm_id"))
    spent = (stg_orders.where(not_refunded() & F.col("customer_email").isNotNull()).dropDuplicates(["order_id"])
             .groupBy(F.col("customer_email").alias("email"), utc_date("order_timestamp").alias("day"))
             .agg(F.sum(money("net_amount")).alias("net")))

    upgrades = periods.where((F.col("rank") > F.col("_rank_before")) & F.col("start").between(first, last)).select(
        "crm_id", "email", F.col("before").alias("from_tier"), F.col("tier").alias("to_tier"), F.col("start").alias("at"))
    distance = F.datediff("day", "at")
    own = (upgrades.join(spent, "email").where((distance >= -days) & (distance < days)).groupBy("crm_id", "at")
           .agg(F.sum(F.when(distance < 0, F.col("net"))).alias("before"),
                F.sum(F.when(distance >= 0, F.col("net"))).alias("after")))

    # Days on which a customer has been, and will be, in the tier for long enough.
    stays = (periods.where("rank is not null").select(
        "email", "tier", F.greatest(F.date_add("start", days), F.lit(first)).alias("lo"),
        F.least(F.date_sub("end", days - 1), F.lit(last)).alias("hi")).where("lo <= hi"))

    def step(at, up, people) -> Column:
        return F.struct(at.alias("at"), up.cast("decimal(38,2)").alias("gain"), F.lit(people).cast("long").alias("people"))

    nothing, net = F.lit(0), F.col("net")
    steps = [stays.select("tier", F.inline(F.array(step(F.col("lo"), nothing, 1), step(F.date_add("hi", 1), nothing, -1))))]
    for sign, begin, end in ((1, 1 - days, 0), (-1, 1, days)):
        lo = F.greatest("lo", F.date_add("day", begin))
        hi = F.least("hi", F.date_add("day", end))
        steps.append(stays.join(spent, "email").where(lo <= hi).select(
            "tier", F.inline(F.array(step(lo, net * sign, 0), step(F.date_add(hi, 1), -net * sign, 0)))))
    calendar = stays.select("tier").distinct().select(
        "tier", F.inline(F.transform(F.sequence(F.lit(first), F.lit(last)), lambda d: step(d, nothing, 0))))
    summed = (steps[0].unionByName(steps[1]).unionByName(steps[2]).unionByName(calendar)
              .groupBy("tier", "at").agg(F.sum("gain").alias("gain"), F.sum("people").alias("people")))
    so_far = Window.partitionBy("tier").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    expected = summed.select(F.col("tier").alias("from_tier"), "at", F.sum("gain").over(so_far).alias("gain"),
                             F.sum("people").over(so_far).alias("people")).where("people > 0")

    def mean(column: str) -> Column:
        return F.avg(F.coalesce(F.col(column).cast("double"), F.lit(0.0)))

    return (upgrades.join(own, ["crm_id", "at"], "left").join(expected, ["from_tier", "at"])
            .groupBy("from_tier", "to_tier")
            .agg(F.count(F.lit(1)).alias("upgrades"), mean("before").alias("revenue_before"),
                 mean("after").alias("revenue_after"),
                 F.avg(F.col("gain").cast("double") / F.col("people")).alias("expected_gain"))
            .withColumn("effect", F.col("revenue_after") - F.col("revenue_before") - F.col("expected_gain")))
