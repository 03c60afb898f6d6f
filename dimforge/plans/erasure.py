"""Remove one person from the raw tables.

The CRM record, its tier log and the person's clicks go. Orders and their change
feed stay, as revenue must still add up, but no longer say who bought.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.functions.columns import normalize_email, utrim
from dimforge.plans.warehouse import Warehouse
from dimforge.sources.store import publish_table


def erased(w: Warehouse, email: str) -> dict[str, tuple[DataFrame, DataFrame, str]]:
    """For each raw table its rows with `_hit`, whether they belong to the person,
    the cleaned copy, and what happens to the hits: `deleted` or `anonymized`."""
    wanted = normalize_email(F.lit(email))

    def marked(name: str, column: str) -> DataFrame:
        return w.raw(name).withColumn("_hit", F.coalesce(normalize_email(column) == wanted, F.lit(False)))

    customers = marked("raw_customers", "email")
    events = marked("raw_web_events", "customer_email")
    ids = customers.where("_hit").select(utrim("crm_id").alias("_id"), F.lit(True).alias("_found")).distinct()
    tiers = w.raw("raw_tier_history")
    tiers = (tiers.withColumn("_id", utrim("crm_id")).join(ids, "_id", "left")
             .select(*tiers.columns, F.col("_found").isNotNull().alias("_hit")))
    found = {name: (df, df.where("not _hit").drop("_hit"), "deleted") for name, df in
             (("raw_customers", customers), ("raw_tier_history", tiers), ("raw_web_events", events))}
    for name in ("raw_orders", "raw_order_changes"):
        df = marked(name, "customer_email")
        nameless = df.withColumn("customer_email", F.when(~F.col("_hit"), F.col("customer_email"))).drop("_hit")
        found[name] = (df, nameless, "anonymized")
    return found


def erase_customer(w: Warehouse, email: str, root: str) -> DataFrame:
    """Store a copy of the five raw tables without the person who has `email`, in
    any letter case and with any white space around it. The tables read stay as they
    are. Returns how many rows each had, and how many were deleted or anonymized."""
    counts = []
    for name, (rows, clean, fate) in erased(w, email).items():
        total, hits = rows.agg(F.count(F.lit(1)), F.count_if("_hit")).first()
        publish_table(clean, f"{name}_erased", root)
        counts.append((name, total, hits if fate == "deleted" else 0, hits if fate == "anonymized" else 0))
    return w.spark.createDataFrame(
        counts, "table_name string, rows_before long, rows_deleted long, rows_anonymized long")
