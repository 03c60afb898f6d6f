"""The star schema of one data folder, built lazily in dependency order.

`Warehouse` wires the staging models, calendar, customer dimension, order
fact and rollups together. Each property is a lazy DataFrame; nothing runs
until an action, and plans that share a model share its definition. Models
that are stored already can be given as tables and are then read, not built.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dimforge.plans import identity, marts, rollups, staging
from dimforge.session import use_utc
from dimforge.sources.raw import read_raw

STORED_MODELS = ("dim_date", "dim_customer", "fct_orders", "agg_revenue_daily", "agg_customer_lifetime")


class Warehouse:
    def __init__(self, spark: SparkSession, data_dir: str,
                 calendar_start: dt.date = marts.CALENDAR_START,
                 calendar_end: dt.date = marts.CALENDAR_END,
                 as_of: dt.date = rollups.AS_OF,
                 raw_overrides: dict[str, DataFrame] | None = None,
                 stored: dict[str, DataFrame] | None = None):
        use_utc(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end
        self.as_of = as_of
        self.raw_overrides = dict(raw_overrides or {})
        self.stored = dict(stored or {})
        vars(self).update(self.stored)  # a cached property that is set is not computed

    @classmethod
    def published(cls, spark: SparkSession, data_dir: str, **settings) -> Warehouse:
        """The warehouse whose marts and rollups are the published tables."""
        return cls(spark, data_dir, stored={name: spark.table(name) for name in STORED_MODELS}, **settings)

    @classmethod
    def of(cls, spark: SparkSession, source: str | Warehouse) -> Warehouse:
        """A warehouse as it is, or the one to build from a folder."""
        return source if isinstance(source, cls) else cls(spark, source)

    def reading(self, **tables: DataFrame) -> Warehouse:
        """The same warehouse with more models read from tables."""
        return Warehouse(self.spark, self.data_dir, self.calendar_start, self.calendar_end, self.as_of,
                         self.raw_overrides, {**self.stored, **tables})

    def raw(self, name: str) -> DataFrame:
        if name in self.raw_overrides:
            return self.raw_overrides[name]
        return read_raw(self.spark, self.data_dir, name)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw("raw_customers"))

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw("raw_orders"))

    @cached_property
    def stg_tier_history(self) -> DataFrame:
        return staging.stg_tier_history(self.raw("raw_tier_history"))

    @cached_property
    def stg_web_events(self) -> DataFrame:
        return staging.stg_web_events(self.raw("raw_web_events"))

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.spark, self.calendar_start, self.calendar_end)

    @property
    def calendar_size(self) -> int:
        return marts.calendar_days(self.calendar_start, self.calendar_end)

    @cached_property
    def scd2_tier_intervals(self) -> DataFrame:
        return marts.scd2_tier_intervals(self.stg_tier_history)

    @cached_property
    def guest_members(self) -> DataFrame:
        return marts.guest_members(self.stg_orders, self.stg_customers)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return marts.dim_customer(self.stg_customers, self.stg_tier_history, self.stg_orders)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return marts.fct_orders(self.stg_orders, self.dim_customer, self.dim_date,
                                self.calendar_size)

    @cached_property
    def agg_revenue_daily(self) -> DataFrame:
        return rollups.agg_revenue_daily(self.fct_orders, self.dim_customer, self.dim_date,
                                         self.calendar_size)

    @cached_property
    def agg_customer_lifetime(self) -> DataFrame:
        return rollups.agg_customer_lifetime(self.fct_orders, self.dim_customer, self.as_of)

    @cached_property
    def customer_profiles(self) -> DataFrame:
        """The lifetime rollup with the customers' emails, from the stored rollup if
        there is one."""
        if "agg_customer_lifetime" in self.stored:
            return identity.customer_profiles(self.agg_customer_lifetime, self.dim_customer)
        return rollups.customer_profiles(self.fct_orders, self.dim_customer, self.as_of)
