"""A tiny hand-made shop: three CRM customers, a tier log, ten orders and
four clicks. All names, emails and amounts are made up for the tests.
Spaces inside the strings are deliberate (white-space handling)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dimforge.sources.raw import (RAW_CUSTOMERS, RAW_ORDER_CHANGES, RAW_ORDERS,
                                  RAW_TIER_HISTORY, RAW_WEB_EVENTS)

D = dt.date
T = dt.datetime


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


CUSTOMERS = [
    ("C1", " Ana@X.com ", "Ana A", D(2024, 1, 10), "West", "email"),
    ("C2", "BO@X.COM", "Bo B", D(2024, 2, 1), "South", "social"),
    ("C3", "cy@x.com", "Cy C", D(2024, 3, 1), "West", "direct"),
]

TIERS = [
    ("C1", "Bronze", D(2024, 1, 10)),
    (" C1", "Silver", D(2024, 3, 15)),
    ("C1", "Gold", D(2024, 6, 1)),
    ("C2", "Bronze", D(2024, 2, 1)),
    ("C3", "Bronze", D(2024, 3, 1)),
]

ORDERS = [
    ("O1", "ana@x.com", ts("2024-01-05T09:00:00"), 100.0, 0.0, 100.0, "direct", "completed"),
    ("O2", "ANA@X.COM", ts("2024-03-14T23:59:59"), 50.0, 5.0, 45.0, "email", "shipped"),
    ("O3", "Ana@x.com", ts("2024-03-15T00:00:00"), 200.0, 40.0, 160.0, "social", "delivered"),
    ("O4", "ana@x.com", ts("2024-07-01T12:00:00"), -80.0, 0.0, -72.0, "direct", "refunded"),
    ("O5", "bo@x.com", ts("2024-03-15T08:00:00"), 30.0, 0.0, 30.0, "direct", "completed"),
    ("O6", "Guest@Y.com", ts("2024-01-05T10:00:00"), 20.0, 0.0, 20.0, "referral", "completed"),
    ("O7", "tester@y.com", ts("2024-03-15T10:00:00"), 99.0, 0.0, 99.0, "direct", "test"),
    ("O8", "bo@x.com", ts("2026-12-31T10:00:00"), 10.0, 0.0, 10.0, "direct", "completed"),
    ("O9", "refund@y.com", ts("2024-04-01T10:00:00"), -15.0, 0.0, -15.0, "email", "refunded"),
    ("O10", "bo@x.com", ts("2024-04-02T10:00:00"), 5.0, 0.0, 5.0, "direct", None),
]

EVENTS = [
    ("V1", "A1", None, "page_view", ts("2024-05-01T10:00:00"), "s1", "/deals/new",
     ts("2024-05-01T10:00:01")),
    ("V2", "A1", "  ", "search", ts("2024-05-01T10:30:00"), "s2", "/search/sale",
     ts("2024-05-01T10:30:01")),
    ("V3", "A1", "Ana@X.com", "add_to_cart", ts("2024-05-01T10:45:00"), "s3", "/cart/new",
     ts("2024-05-01T10:45:01")),
    ("V4", "A1", None, "page_view", ts("2024-05-01T11:15:01"), "s4", "/blog/guide",
     ts("2024-05-01T11:15:02")),
]


def frame(spark: SparkSession, rows, schema) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def golden(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "raw_customers": frame(spark, CUSTOMERS, RAW_CUSTOMERS),
        "raw_tier_history": frame(spark, TIERS, RAW_TIER_HISTORY),
        "raw_orders": frame(spark, ORDERS, RAW_ORDERS),
        "raw_web_events": frame(spark, EVENTS, RAW_WEB_EVENTS),
        "raw_order_changes": frame(spark, [], RAW_ORDER_CHANGES),
    }
