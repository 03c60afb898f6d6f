"""Validation with quarantine: rows that break a rule are set aside with the
first rule they break; passing rows form the clean table, one per key.

Copies are counted, not ranked: passing rows are grouped by their identity
and every copy beyond the first is reported as 'duplicate', so no window
gathers the copies of a hot key in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions.columns import utrim

ORDER_STATUSES = ["completed", "shipped", "delivered", "refunded", "test"]
TIERS = ["Bronze", "Silver", "Gold"]


def _first_failure(rules: list[tuple[str, Column]]) -> Column:
    expr = None
    for name, broken in rules:
        expr = F.when(broken, F.lit(name)) if expr is None else expr.when(broken, F.lit(name))
    return expr


def _extra_copies(passing: DataFrame, identity: list[str]) -> DataFrame:
    """One 'duplicate' row per copy beyond the first of each identity."""
    counted = passing.groupBy(*identity).agg(F.count(F.lit(1)).alias("_copies"))
    return counted.where(F.col("_copies") > 1).select(
        *identity, F.explode(F.array_repeat(F.lit("duplicate"), (F.col("_copies") - 1).cast("int")))
        .alias("reason"))


def validate_orders(raw_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the order extract into (clean orders, quarantine).

    Rules in order: missing_email, bad_status, missing_amount,
    amount_mismatch, duplicate. The clean table holds one row per passing
    order id; the quarantine holds (order_id, reason) per failing raw row.
    """
    g, d, n = F.col("gross_amount"), F.col("discount_amount"), F.col("net_amount")
    status = F.col("status")
    refunded = status == F.lit("refunded")
    rules = [
        ("missing_email", F.col("customer_email").isNull()
         | (utrim("customer_email") == F.lit(""))),
        ("bad_status", status.isNull() | ~status.isin(ORDER_STATUSES)),
        ("missing_amount", g.isNull() | d.isNull() | n.isNull()),
        ("amount_mismatch", F.when(refunded, (g > 0) | (n > 0) | (d != 0))
         .otherwise(F.abs(g - d - n) > F.lit(0.005))),
    ]
    checked = raw_orders.withColumn("reason", _first_failure(rules))
    passing = checked.where(F.col("reason").isNull()).drop("reason")
    clean = passing.dropDuplicates(["order_id"])
    extra = _extra_copies(passing, ["order_id"])
    failed = checked.where(F.col("reason").isNotNull()).select("order_id", "reason")
    return clean, failed.unionByName(extra.select("order_id", "reason"))


def validate_tier_rows(stg_tier_history: DataFrame, raw_customers: DataFrame
                       ) -> tuple[DataFrame, DataFrame]:
    """Split the tier log into (clean log, quarantine).

    Rules in order: bad_tier, unknown_customer, conflict (another row of
    the same customer and day carries a different tier, NULL being a
    value), duplicate (identical to a kept row).
    """
    tier = F.col("tier")
    known = raw_customers.select("crm_id").distinct().withColumn("_known", F.lit(True))
    day_tiers = (stg_tier_history.groupBy("crm_id", "valid_from")
                 .agg(F.min("tier").alias("_lo"), F.max("tier").alias("_hi"),
                      F.max(tier.isNull().cast("int")).alias("_null"),
                      F.max(tier.isNotNull().cast("int")).alias("_value")))
    conflict = ((F.col("_lo") != F.col("_hi"))
                | ((F.col("_null") == 1) & (F.col("_value") == 1)))
    rows = (stg_tier_history.join(known, "crm_id", "left")
            .join(day_tiers, ["crm_id", "valid_from"], "left"))
    rules = [
        ("bad_tier", tier.isNull() | ~tier.isin(TIERS)),
        ("unknown_customer", F.col("_known").isNull()),
        ("conflict", conflict),
    ]
    checked = rows.withColumn("reason", _first_failure(rules)).select(
        "crm_id", "tier", "valid_from", "reason")
    passing = checked.where(F.col("reason").isNull()).drop("reason")
    clean = passing.distinct()
    extra = _extra_copies(passing, ["crm_id", "tier", "valid_from"])
    failed = checked.where(F.col("reason").isNotNull())
    return clean, failed.unionByName(extra)
