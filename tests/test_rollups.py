"""The two rollups against plain loops over the fact and the dimension."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from dimforge.plans.warehouse import Warehouse
from dimforge.session import materialize


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def built(spark, request):
    w = Warehouse(spark, request.getfixturevalue(request.param))
    w = w.reading(dim_customer=materialize(w.dim_customer))
    w = w.reading(fct_orders=materialize(w.fct_orders))
    orders = [r for r in w.fct_orders.collect() if r.status != "refunded"]
    return w, w.dim_customer.collect(), orders


def rounded(rows):
    return sorted((tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in rows), key=str)


def test_daily_revenue(built):
    w, members, orders = built
    by_key = defaultdict(list)
    for m in members:
        by_key[m.customer_key].append((m.acquisition_channel, m.region))
    groups = defaultdict(list)
    for o in orders:
        day = o.date_key and dt.datetime.strptime(str(o.date_key), "%Y%m%d").date()
        for channel, region in by_key.get(o.customer_key) or [(None, None)]:
            groups[day, channel, region].append(o)
    expect = []
    for group, some in groups.items():
        amounts = [o.net_amount for o in some if o.net_amount is not None]
        expect.append((*group, float(sum(amounts)) if amounts else None, len(some),
                       len({o.customer_key for o in some} - {None})))
    assert rounded(w.agg_revenue_daily.collect()) == rounded(expect)


def test_lifetime_revenue(built):
    w, members, orders = built
    by_email = defaultdict(list)
    for o in orders:
        by_email[o.customer_email].append(o)
    expect = []
    for m in members:
        if m.is_current:
            some = by_email[m.email] if m.email is not None else []
            days = sorted(o.order_timestamp.date() for o in some) or [None]
            amounts = [o.net_amount for o in some if o.net_amount is not None]
            spent = float(sum(amounts))
            expect.append((m.customer_key, m.crm_id, m.is_guest, m.tier, m.region, m.acquisition_channel, days[0], days[-1],
                           days[-1] and (w.as_of - days[-1]).days, len(some), spent,
                           spent / len(some) if amounts else None))
    assert rounded(w.agg_customer_lifetime.collect()) == rounded(expect)
