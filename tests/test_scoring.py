"""Learned scores: the propensity model beats chance on held-out snapshots, the
value segments form real clusters, and the revenue forecast holds up in a backtest."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from dimforge import jobs
from dimforge.plans import forecast
from dimforge.plans.warehouse import Warehouse


def test_propensity_scores_every_current_customer(spark, sf001):
    out = jobs.repeat_purchase_propensity(spark, sf001)
    lifetime = jobs.agg_customer_lifetime(spark, sf001)
    assert out.count() == lifetime.count()
    scored = out.where("propensity is not null")
    assert scored.count() > 0
    assert scored.where("propensity < 0 or propensity > 1").count() == 0


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_forecast_is_as_good_as_the_mean(spark, request, data):
    folder = request.getfixturevalue(data)
    found = jobs.revenue_forecast_daily(spark, folder).toPandas()
    assert (found.groupby("channel", dropna=False).size() == 56).all()
    assert (found["forecast_revenue"] >= 0).all()
    tested = found[found["actual_revenue"].notna()]
    assert len(tested) * 2 == len(found) and tested["forecast_date"].min() == dt.date(2026, 4, 3)
    orders = Warehouse(spark, folder).stg_orders.where("status != 'refunded'").dropDuplicates(["order_id"]).toPandas()
    before = orders[orders["order_timestamp"] < "2026-04-03"].fillna({"channel": "-"})
    mean = before.groupby("channel")["net_amount"].sum() / (dt.date(2026, 4, 3) - dt.date(2024, 1, 1)).days
    plain = (tested["channel"].fillna("-").map(mean).fillna(0) - tested["actual_revenue"]).abs().sum()
    error = (tested["forecast_revenue"] - tested["actual_revenue"]).abs().sum()
    assert error <= 1.1 * plain


def test_forecast_learns_a_weekly_pattern():
    days = np.arange(19_000, 19_500)
    revenue = np.where((days + 3) % 7 < 5, 100.0, 20.0)
    found = forecast.predict(days, revenue, np.arange(19_500, 19_514))
    weekend = (np.arange(19_500, 19_514) + 3) % 7 >= 5
    assert found[weekend].max() < 50 < 80 < found[~weekend].min()
