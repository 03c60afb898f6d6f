"""Approximate queries stay within their promised error of the exact
answer, and the identity graph equals a brute-force union-find."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dimforge import jobs
from tests.test_operators import _components


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_monthly_buyers_within_5_percent(spark, request, folder):
    data = request.getfixturevalue(folder)
    exact = {r.month_start: r.active_buyers
             for r in jobs.monthly_active_customers(spark, data).collect()}
    approx = {r.month_start: r.approx_active_buyers
              for r in jobs.approx_monthly_active_customers(spark, data).collect()}
    assert exact.keys() == approx.keys()
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_daily_visitors_within_5_percent(spark, request, folder):
    data = request.getfixturevalue(folder)
    raw = spark.read.parquet(f"{data}/raw_web_events.parquet")
    exact = {r.d: r.n for r in raw.groupBy(F.to_date("event_timestamp").alias("d"))
             .agg(F.count_distinct("anonymous_id").alias("n")).collect()}
    approx = {r.event_date: r.approx_visitors
              for r in jobs.approx_distinct_visitors_daily(spark, data).collect()}
    assert exact.keys() == approx.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def _quantile(values, q):
    values = sorted(values)
    n = len(values)
    for v in values:
        if sum(1 for x in values if x <= v) >= q * n:
            return v
    return values[-1]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_order_value_quantiles_within_one_percent_rank(spark, request, folder):
    data = request.getfixturevalue(folder)
    orders = jobs.stg_orders(spark, data).where(
        (F.col("status") != "refunded") & F.col("net_amount").isNotNull())
    groups = {}
    for r in orders.select("channel", "net_amount").collect():
        groups.setdefault(r.channel, []).append(r.net_amount)
    got = {r.channel: r for r in jobs.approx_order_value_quantiles(spark, data).collect()}
    assert got.keys() == groups.keys()
    for channel, values in groups.items():
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = _quantile(values, q - 0.01)
            hi = _quantile(values, min(q + 0.01, 1.0))
            v = getattr(got[channel], col)
            assert v in values and lo <= v <= hi


def test_identity_components_match_union_find(spark, sf001):
    from dimforge.functions.columns import email_or_null
    raw = spark.read.parquet(f"{sf001}/raw_web_events.parquet")
    links = {(r.anonymous_id, r.email) for r in raw.select(
        "anonymous_id", email_or_null("customer_email").alias("email"))
        .where("email is not null").collect()}
    edges = [("v:" + a, "e:" + e) for a, e in links]
    expect = {}
    for group in _components(edges).values():
        name = min(n[2:] for n in group if n.startswith("e:"))
        for n in group:
            expect[(n[2:], "visitor" if n.startswith("v:") else "email")] = (name, len(group))
    got = {(r.node, r.node_type): (r.component_id, r.component_size)
           for r in jobs.identity_graph_components(spark, sf001).collect()}
    assert got == expect
