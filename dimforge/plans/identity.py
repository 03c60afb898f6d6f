"""Identity resolution across cookies and emails, and the customer profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.functions.columns import email_or_null, money, not_refunded, utc_date
from dimforge.operators.graph import connected_components
from dimforge.operators.joins import left_join_skip_null_keys, salted_join


def identity_graph_components(raw_web_events: DataFrame) -> DataFrame:
    """Connected groups of visitors and emails linked by logged-in clicks.

    Nodes are cookies ('visitor') and normalized emails ('email'); each
    event with an email links its cookie to the email. A component is named
    by its smallest email. Emails carry the node prefix that sorts first, so
    the smallest node of a component is that email.
    """
    edges = (raw_web_events.select(
        F.concat(F.lit("v:"), F.col("anonymous_id")).alias("src"),
        F.concat(F.lit("e:"), email_or_null("customer_email")).alias("dst")).dropna().distinct())
    comp = connected_components(edges)
    sized = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    # A giant component makes its name a hot key of the join back.
    out = salted_join(comp, sized, "component", "inner", spread_by="node")
    return out.select(
        F.substring(F.col("node"), 3, 1 << 30).alias("node"),
        F.when(F.col("node").startswith("v:"), F.lit("visitor")).otherwise(F.lit("email"))
        .alias("node_type"),
        F.substring(F.col("component"), 3, 1 << 30).alias("component_id"),
        F.col("component_size").cast("long"))


def customer_profiles(lifetime: DataFrame, dim_cust: DataFrame) -> DataFrame:
    """Lifetime rollup rows with the email of their current dimension row."""
    emails = (dim_cust.where(F.col("is_current")).groupBy("customer_key")
              .agg(F.min("email").alias("email")))
    return lifetime.join(emails, "customer_key", "left")


def customer_360(profiles: DataFrame, sessions: DataFrame) -> DataFrame:
    """One profile per current customer: lifetime order metrics plus web
    session activity of the customer's email. `profiles` is the lifetime rollup
    with each customer's email.

    Sessions are summarized per email before they meet the customers.
    """
    web = (sessions.where(F.col("customer_email").isNotNull())
           .groupBy(F.col("customer_email").alias("email"))
           .agg(F.count(F.lit(1)).alias("session_count"),
                F.count(F.when(F.col("converted"), 1)).alias("converted_sessions"),
                F.max("session_end").alias("last_session_end")))
    base = profiles.select("customer_key", "email", "lifetime_order_count", "lifetime_net_revenue")
    j = left_join_skip_null_keys(base, web, "email")
    return j.select("customer_key", "email", "lifetime_order_count", "lifetime_net_revenue",
                    F.coalesce("session_count", F.lit(0)).cast("long").alias("session_count"),
                    F.coalesce("converted_sessions", F.lit(0)).cast("long")
                    .alias("converted_sessions"),
                    "last_session_end")


def _mailbox(crm_id: str = "crm_id"):
    """Who a CRM record belongs to: its email, or the record alone if it has none."""
    return F.when(F.col("email") != "", F.concat(F.lit("email "), "email")).otherwise(
        F.concat(F.lit("record "), crm_id))


def crm_golden_records(stg_customers: DataFrame) -> DataFrame:
    """One customer for all CRM records that share a mailbox.

    Records are ordered by signup date (unknown ones last), then id. The first gives
    the id and the date; name, region and channel each come from the first record
    that has one.
    """
    order = [F.col("signup_date").isNull().alias("_undated"), "signup_date", "crm_id"]

    def first(column: str):
        known = F.struct(*order, F.col(column).alias("_value"))
        return F.min(F.when(F.col(column).isNotNull(), known)).getField("_value").alias(column)

    master = F.min(F.struct(*order))
    return (stg_customers.groupBy(_mailbox().alias("_mailbox"))
            .agg(master.alias("_master"), F.max("email").alias("email"), first("full_name"), first("region"),
                 first("acquisition_channel"), F.count(F.lit(1)).alias("record_count"))
            .select(F.col("_master.crm_id").alias("master_crm_id"), "email", "full_name",
                    F.col("_master.signup_date").alias("signup_date"), "region", "acquisition_channel", "record_count"))


def crm_crosswalk(stg_customers: DataFrame, golden: DataFrame) -> DataFrame:
    """The master record of every CRM record."""
    masters = golden.select(_mailbox("master_crm_id").alias("_mailbox"), "master_crm_id")
    return stg_customers.select("crm_id", _mailbox().alias("_mailbox")).join(masters, "_mailbox").select(
        "crm_id", "master_crm_id")


def guest_to_crm_conversions(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Buyers who ordered before they registered in the CRM, with their orders and
    revenue up to the day before. Orders loaded repeatedly count once."""
    registered = (stg_customers.where((F.col("email") != "") & F.col("signup_date").isNotNull())
                  .groupBy("email").agg(F.min(F.struct("signup_date", "crm_id")).alias("_first"))
                  .select("email", "_first.crm_id", F.col("_first.signup_date").alias("registered_on")))
    # One row per buyer and day, so that a frequent buyer meets the CRM few times.
    days = (stg_orders.where(not_refunded() & F.col("customer_email").isNotNull()).dropDuplicates(["order_id"])
            .groupBy(F.col("customer_email").alias("email"), utc_date("order_timestamp").alias("_day"))
            .agg(F.min("order_timestamp").alias("_at"), F.count(F.lit(1)).alias("_orders"),
                 F.sum(money("net_amount")).alias("_net")))
    return (days.join(registered, "email").where(F.col("_day") < F.col("registered_on"))
            .groupBy("email", "crm_id", "registered_on")
            .agg(F.min("_at").alias("first_order_at"), F.sum("_orders").alias("guest_orders"),
                 F.coalesce(F.sum("_net").cast("double"), F.lit(0.0)).alias("guest_net_revenue"))
            .withColumn("days_to_registration",
                        F.datediff("registered_on", utc_date("first_order_at")).cast("long")))
