"""Raw source tables: declared schemas and readers.

Each source is one Parquet table (or a folder of files) named after the
source under a data folder. Readers select columns explicitly so the scan
reads only what a plan needs (`ReadSchema` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_CUSTOMERS = T.StructType([
    T.StructField("crm_id", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("region", T.StringType()),
    T.StructField("acquisition_channel", T.StringType()),
])

RAW_TIER_HISTORY = T.StructType([
    T.StructField("crm_id", T.StringType()),
    T.StructField("tier", T.StringType()),
    T.StructField("valid_from", T.DateType()),
])

ORDER_COLUMNS = [
    T.StructField("customer_email", T.StringType()),
    T.StructField("order_timestamp", T.TimestampType()),
    T.StructField("gross_amount", T.DoubleType()),
    T.StructField("discount_amount", T.DoubleType()),
    T.StructField("net_amount", T.DoubleType()),
    T.StructField("channel", T.StringType()),
    T.StructField("status", T.StringType()),
]

RAW_ORDERS = T.StructType([T.StructField("order_id", T.StringType())] + ORDER_COLUMNS)

RAW_WEB_EVENTS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("anonymous_id", T.StringType()),
    T.StructField("customer_email", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

RAW_ORDER_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
] + ORDER_COLUMNS)

RAW_CUSTOMER_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("crm_id", T.StringType()),
    T.StructField("attribute", T.StringType()),
    T.StructField("old_value", T.StringType()),
    T.StructField("new_value", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
])

SCHEMAS = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_tier_history": RAW_TIER_HISTORY,
    "raw_orders": RAW_ORDERS,
    "raw_web_events": RAW_WEB_EVENTS,
    "raw_order_changes": RAW_ORDER_CHANGES,
    "raw_customer_changes": RAW_CUSTOMER_CHANGES,
}

ORDER_FIELDS = [f.name for f in RAW_ORDERS.fields]


def table_path(data_dir: str, name: str) -> str:
    """Location of source `name` under `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw source with its declared column order and types.

    The schema is declared, not inferred, so no file footer is read to plan
    the query; Parquet maps columns by name.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
