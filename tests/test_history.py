"""The full customer history day by day, and the revenue that rests on it."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from dimforge import jobs
from dimforge.plans import history_sql as H
from dimforge.plans.warehouse import Warehouse
from tests.compare import assert_same, duck

ATTRIBUTES = ("email", "region", "acquisition_channel")


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_every_day_has_the_values_of_the_logs(spark, request, data):
    w = Warehouse(spark, request.getfixturevalue(data))
    versions = defaultdict(list)
    for r in jobs.dim_customer_full_history(spark, w).collect():
        versions[r.crm_id].append(r)
    customers = w.stg_customers.collect()
    assert set(versions) == {c.crm_id for c in customers}
    log, tiers = defaultdict(list), defaultdict(list)
    for r in sorted(w.raw("raw_customer_changes").collect(), key=lambda r: (r.changed_at, r.change_id)):
        clean = [v and v.strip().lower() if r.attribute == "email" else v for v in (r.old_value, r.new_value)]
        log[r.crm_id.strip(), r.attribute].append((r.changed_at.date(), *clean))
    for r in w.stg_tier_history.collect():
        tiers[r.crm_id].append((r.valid_from, r.tier))
    keys = [v.customer_key for some in versions.values() for v in some]
    assert None not in keys and len(keys) == len(set(keys))
    for c in customers:
        own = sorted(versions[c.crm_id], key=lambda v: v.valid_from or dt.date.min)
        assert [v.is_current for v in own] == [False] * (len(own) - 1) + [True]
        changes = {a: log[c.crm_id, a] for a in ATTRIBUTES}
        days = {d for some in (*changes.values(), tiers[c.crm_id]) for d, *_ in some}
        for day in {dt.date(2020, 1, 1), *days, *(d - dt.timedelta(1) for d in days)}:
            now, = [v for v in own if (v.valid_from or dt.date.min) <= day <= (v.valid_to or dt.date.max)]
            for a, some in changes.items():
                past = [new for d, _, new in some if d <= day]
                assert now[a] == (past[-1] if past else some[0][1] if some else c[a]), (c.crm_id, a, day)
            start = max((d for d, _ in tiers[c.crm_id] if d <= day), default=None)
            named = sorted(t for d, t in tiers[c.crm_id] if d == start and t is not None)
            assert now.tier == (named[0] if named else None)
        for one, other in zip(own, own[1:]):
            assert one[2:6] != other[2:6] and other.valid_from - one.valid_to == dt.timedelta(1)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_revenue_by_history_matches_sql(spark, request, data):
    folder = request.getfixturevalue(data)
    con = duck(folder)
    con.register("dim_customer_full_history", jobs.dim_customer_full_history(spark, folder).toArrow())
    for job, sql in ((jobs.orders_under_former_email, H.ORDERS_UNDER_FORMER_EMAIL_SQL),
                     (jobs.regional_revenue_restated, H.REGIONAL_REVENUE_RESTATED_SQL),
                     (jobs.closed_month_revisions, H.CLOSED_MONTH_REVISIONS_SQL)):
        found = job(spark, folder)
        assert found.count()
        assert_same(found, con, sql)


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_upgrades_are_compared_with_customers_who_stayed(spark, request, data):
    w = Warehouse(spark, request.getfixturevalue(data))
    log, spent = defaultdict(dict), defaultdict(lambda: defaultdict(float))
    for r in sorted(w.stg_tier_history.collect(), key=lambda r: (r.tier is None, r.tier or "")):
        log[r.crm_id].setdefault(r.valid_from, r.tier)
    for r in w.stg_orders.where("status != 'refunded'").dropDuplicates(["order_id"]).collect():
        spent[r.customer_email][r.order_timestamp.date()] += r.net_amount or 0
    day, window = dt.timedelta(1), range(90)

    def tier(crm_id, at):
        return log[crm_id].get(max((d for d in log[crm_id] if d <= at), default=None))

    def revenue(email, at):
        return sum(spent[email].get(at + k * day, 0) for k in window) if email is not None else 0

    customers = w.stg_customers.collect()
    ranks = {"Bronze": 1, "Silver": 2, "Gold": 3}
    groups = defaultdict(list)
    for c in customers:
        for d in log[c.crm_id]:
            old, new = tier(c.crm_id, d - day), tier(c.crm_id, d)
            if dt.date(2024, 4, 1) <= d <= dt.date(2026, 1, 31) and 0 < ranks.get(old, 9) < ranks.get(new, 0):
                stayed = [x for x in customers if tier(x.crm_id, d - 90 * day) == old
                          and all(tier(x.crm_id, s) == old for s in log[x.crm_id] if abs((s - d).days) <= 90 and s < d + 90 * day)]
                gains = [revenue(x.email, d) - revenue(x.email, d - 90 * day) for x in stayed]
                if gains:
                    groups[old, new].append((revenue(c.email, d - 90 * day), revenue(c.email, d), sum(gains) / len(gains)))
    found = {(r.from_tier, r.to_tier): r[2:] for r in jobs.tier_upgrade_effect(spark, w).collect()}
    assert found.keys() == groups.keys() and found
    for key, some in groups.items():
        before, after, gain = (sum(x) / len(some) for x in zip(*some))
        assert found[key] == pytest.approx((len(some), before, after, gain, after - before - gain), abs=1e-6)
