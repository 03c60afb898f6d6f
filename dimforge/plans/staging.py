"""Staging models: one cleanup step per source.

Staging never reads another source and keeps every row except the order
filter below; everything downstream reads staging, never raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.functions.columns import email_or_null, normalize_email, utrim


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """CRM export with the email normalized for matching across systems.

    No row is dropped or merged, and crm_id is kept as exported.
    """
    return raw_customers.select(
        "crm_id",
        normalize_email("email").alias("email"),
        "full_name",
        F.col("signup_date").cast("date").alias("signup_date"),
        "region",
        "acquisition_channel",
    )


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Order extract without test orders and orders lacking a status.

    `status != 'test'` is case-sensitive and drops NULL statuses; refunds
    stay. Amounts are copied as stored; net is never recomputed.
    """
    return raw_orders.where(F.col("status") != F.lit("test")).select(
        "order_id",
        normalize_email("customer_email").alias("customer_email"),
        F.col("order_timestamp").cast("timestamp").alias("order_timestamp"),
        "gross_amount",
        "discount_amount",
        "net_amount",
        "channel",
        "status",
    )


def stg_tier_history(raw_tier_history: DataFrame) -> DataFrame:
    """Tier change log with crm_id Unicode-trimmed; every row kept."""
    return raw_tier_history.select(
        utrim("crm_id").alias("crm_id"),
        "tier",
        F.col("valid_from").cast("date").alias("valid_from"),
    )


def stg_web_events(raw_web_events: DataFrame) -> DataFrame:
    """Click events with the email normalized and blanks turned into NULL."""
    return raw_web_events.select(
        "event_id",
        "anonymous_id",
        email_or_null("customer_email").alias("customer_email"),
        "event_type",
        F.col("event_timestamp").cast("timestamp").alias("event_timestamp"),
        "session_id",
        "page_url",
        "received_at",
    )
