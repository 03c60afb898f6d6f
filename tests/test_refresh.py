"""Refreshed tables equal a full build, also when a run is repeated or was
stopped between two tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimforge import jobs
from dimforge.plans.warehouse import Warehouse
from dimforge.session import materialize
from tests import fixtures

TABLES = ("dim_customer", "fct_orders", "agg_revenue_daily", "agg_customer_lifetime")
SINCE, AS_OF = dt.date(2025, 7, 1), dt.date(2026, 7, 1)


def rows(df):
    return sorted((tuple(round(v, 2) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def stored_before(spark, folder) -> Warehouse:
    """Tables built before the newer tier rows and the change feed arrived."""
    raw = Warehouse(spark, folder)
    log = raw.raw("raw_tier_history").where(F.col("valid_from") < F.lit(SINCE))
    w = Warehouse(spark, folder, raw_overrides={"raw_tier_history": log})
    for name in TABLES:
        w = w.reading(**{name: materialize(getattr(w, name))})
    return Warehouse(spark, folder, as_of=AS_OF, stored=w.stored)


def open_tier(name, df):
    """Rows to compare. Which of several tier rows of one day stays open is not
    defined, so tiers are left out."""
    return rows(df.drop("tier", "current_tier", "tier_valid_to", "is_current")
                if name == "dim_customer" else df.drop("current_tier"))


def test_upsert_counts_orders_loaded_repeatedly_once(spark, tmp_path):
    raw = fixtures.golden(spark)
    raw["raw_orders"] = raw["raw_orders"].union(raw["raw_orders"].where("order_id = 'O3'"))
    for name, df in raw.items():
        df.write.parquet(f"{tmp_path}/data/{name}.parquet")
    w = Warehouse(spark, f"{tmp_path}/data")
    w = w.reading(**{n: materialize(getattr(w, n)) for n in TABLES[:3]})
    assert w.fct_orders.where("order_id = 'O3'").count() == 2
    fact = jobs.fct_orders_upsert(spark, w)
    assert fact.where("order_id = 'O3'").count() == 1 and fact.count() == 8
    day = F.col("date_day") == F.lit(dt.date(2024, 3, 15))
    assert w.agg_revenue_daily.where(day).agg(F.sum("order_count")).first()[0] == 3
    assert jobs.agg_revenue_daily_refresh(spark, w).where(day).agg(F.sum("order_count")).first()[0] == 2
