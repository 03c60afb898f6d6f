"""Forecast of daily revenue per order channel.

Each channel has a level, a slope, a weekly and a yearly pattern, fitted to its
daily revenue by penalized least squares: older days weigh less, and a pattern
only shows as far as the days support it. A last-weeks backtest tells how far
such a forecast can be trusted.

Spark sums the orders; what is left for a channel is one number a day, so each
channel is fitted in a task of its own.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.functions.columns import money, not_refunded, utc_date

HALF_LIFE_DAYS = 365
#: Strength of the penalty on slope, weekly and yearly patterns, in days of data.
PENALTY_DAYS = 20


def _features(days: np.ndarray, origin: int) -> np.ndarray:
    """One row for each day (counted from 1970-01-01)."""
    weekday = np.eye(7)[(days + 3) % 7] - 1 / 7
    year = 2 * np.pi * days / 365.25
    return np.column_stack([np.ones(len(days)), (days - origin) / 365.25, weekday,
                            np.sin(year), np.cos(year), np.sin(2 * year), np.cos(2 * year)])


def predict(days: np.ndarray, revenue: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    """Revenue of the days `ahead`, learned from `days`; never negative."""
    x = _features(days, days[-1])
    weight = 0.5 ** ((days[-1] - days) / HALF_LIFE_DAYS)
    penalty = np.full(x.shape[1], float(PENALTY_DAYS))
    penalty[0] = 0
    fitted = np.linalg.solve((x.T * weight) @ x + np.diag(penalty), (x.T * weight) @ revenue)
    return np.maximum(_features(ahead, days[-1]) @ fitted, 0)


def revenue_forecast_daily(stg_orders: DataFrame, first: dt.date, last: dt.date, horizon: int = 28) -> DataFrame:
    """Forecast net revenue per order channel for `horizon` days after `last`, and
    for the `horizon` days up to `last`, learned from the days before them.

    Orders loaded repeatedly count once, refunded ones do not; days without orders
    count as 0. Returns `channel, forecast_date, forecast_revenue` and
    `actual_revenue`, which the days after `last` lack. A NULL channel is one too.
    """
    daily = (stg_orders.where(not_refunded()).dropDuplicates(["order_id"])
             .groupBy("channel", utc_date("order_timestamp").alias("day"))
             .agg(F.coalesce(F.sum(money("net_amount")), F.lit(0)).cast("double").alias("revenue"))
             .where(F.col("day").between(first, last)))
    epoch = dt.date(1970, 1, 1)
    days = np.arange((first - epoch).days, (last - epoch).days + 1)

    def forecast(channel: pd.DataFrame) -> pd.DataFrame:
        revenue = np.zeros(len(days))
        revenue[[(d - first).days for d in channel["day"]]] = channel["revenue"]
        ahead = np.arange(days[-1] + 1, days[-1] + 1 + horizon)
        parts = [(days[-horizon:], predict(days[:-horizon], revenue[:-horizon], days[-horizon:]), revenue[-horizon:]),
                 (ahead, predict(days, revenue, ahead), [None] * horizon)]
        return pd.concat([pd.DataFrame({
            "channel": channel["channel"].iloc[0], "forecast_date": [epoch + dt.timedelta(int(d)) for d in at],
            "forecast_revenue": found, "actual_revenue": actual}) for at, found, actual in parts])

    return daily.groupBy("channel").applyInPandas(
        forecast, "channel string, forecast_date date, forecast_revenue double, actual_revenue double")
