"""Shared copies of the raw tables: nobody can be recognized, every join still meets."""

from __future__ import annotations

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from dimforge import jobs
from dimforge.plans.pseudonyms import keyed_hash, pseudonymized
from dimforge.plans.warehouse import Warehouse
from dimforge.sources.raw import SCHEMAS


@pytest.mark.parametrize("key", ["k", "schlüssel" * 20])
def test_keyed_hash_is_hmac(spark, key):
    values = ["", "a", "é b" * 50]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", keyed_hash(key, F.col("v"))).collect()
    assert {v: h for v, h in rows} == {
        v: hmac.new(key.encode(), v.encode(), hashlib.sha256).hexdigest() for v in values}


def _small(spark) -> Warehouse:
    """Made-up people whose emails and ids are written in several ways."""
    def table(name: str, *rows: dict):
        names = SCHEMAS[name].fieldNames()
        return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], SCHEMAS[name])

    return Warehouse(spark, "", raw_overrides={
        "raw_customers": table("raw_customers", {"crm_id": "C1", "email": "\tAnn@X.example ", "full_name": "Ann"},
                               {"crm_id": "C2", "email": "  ", "full_name": " "}, {"crm_id": "c1"}),
        "raw_tier_history": table("raw_tier_history", {"crm_id": " C1\t", "tier": "Gold"}, {"crm_id": "C9"}),
        "raw_orders": table("raw_orders", *[{"order_id": "1", "customer_email": "ann@x.EXAMPLE"}] * 2,
                            {"order_id": "2"}, {"order_id": "3", "customer_email": ""}),
        "raw_web_events": table("raw_web_events", {
            "event_id": "1", "anonymous_id": "v", "session_id": "s", "page_url": "/a?mail=ann@x.example?b",
            "customer_email": "bob@x.example"}, {"event_id": "2", "anonymous_id": "v ", "session_id": "", "page_url": "/"}),
        "raw_order_changes": table("raw_order_changes", {"change_id": 1, "customer_email": "ANN@x.example\n"}),
        "raw_customer_changes": table("raw_customer_changes", {
            "change_id": 1, "crm_id": "C1", "attribute": "email", "old_value": "bob@x.example",
            "new_value": "Ann@x.example"}, {"change_id": 2, "crm_id": "C1", "attribute": "region", "new_value": "Plains"},
            {"change_id": 3, "crm_id": "C2", "new_value": "Central"})})


def test_equal_people_stay_equal_in_every_table(spark):
    new = {name: df.orderBy(df.columns[0], df.columns[1]).collect() for name, df in pseudonymized(_small(spark), "k").items()}
    people = {r.full_name: r for r in new["raw_customers"]}
    ann = next(r for r in new["raw_customers"] if r.email and r.email.strip())
    blank = people[" "]
    assert len({r.crm_id for r in new["raw_customers"]}) == 3 and blank.email == "  "
    assert ann.email[0] == "\t" and ann.email[-1] == " " and ann.full_name.startswith("Customer ")
    email = ann.email.strip()
    assert email == email.lower() and email.endswith("@copy1.invalid")
    assert [r.customer_email for r in new["raw_orders"]] == [email, email, None, ""]
    assert new["raw_order_changes"][0].customer_email == email + "\n"
    assert new["raw_tier_history"][0].crm_id == f" {ann.crm_id}\t"
    first, second = new["raw_web_events"]
    moved, region, unnamed = new["raw_customer_changes"]
    assert moved.new_value == email != moved.old_value == first.customer_email
    assert (region.new_value, unnamed.new_value, moved.crm_id) == ("Plains", "Central", ann.crm_id)
    assert (first.page_url, second.page_url, second.session_id) == ("/a", "/", "")
    assert len({first.anonymous_id, second.anonymous_id, first.session_id, "v", "v ", "s"}) == 6


def test_copies_of_copies_use_new_addresses(spark):
    w = _small(spark)
    orders = w.raw("raw_orders")
    both = Warehouse(spark, "", raw_overrides=w.raw_overrides | {
        "raw_orders": orders.unionAll(pseudonymized(w, "k")["raw_orders"])})
    copy = pseudonymized(both, "k")["raw_orders"].select("customer_email").where("customer_email <> ''")
    assert copy.distinct().count() == 2
    assert copy.intersect(both.raw("raw_orders").select("customer_email")).isEmpty()


def test_warehouse_of_the_copies_has_the_same_revenue(spark, odd):
    w = Warehouse(spark, odd)
    orders = jobs.pseudonymize_raw_tables(spark, odd, "k")
    copies = {name: spark.table(f"{name}_pseudonymized") for name in SCHEMAS}
    new = Warehouse(spark, odd, raw_overrides=copies)
    for name, copy in copies.items():
        assert copy.dtypes == w.raw(name).dtypes and copy.count() == w.raw(name).count()
    rest = [c for c in orders.columns if c != "customer_email"]
    assert orders.select(rest).exceptAll(w.raw("raw_orders").select(rest)).isEmpty()
    assert sorted(new.agg_revenue_daily.collect(), key=str) == sorted(w.agg_revenue_daily.collect(), key=str)

    old = {r[0] for r in w.raw("raw_customers").select(F.lower(F.trim("email"))).collect()} - {None, ""}
    assert not old & {r[0] for r in orders.select(F.lower(F.trim("customer_email"))).collect()}
    again = jobs.pseudonymize_raw_tables(spark, odd, "k")
    assert again.exceptAll(orders).isEmpty()
    drawn = jobs.pseudonymize_raw_tables(spark, odd)
    assert drawn.select("customer_email").where("trim(customer_email) <> ''").intersect(
        orders.select("customer_email")).isEmpty()
    with pytest.raises(ValueError):
        jobs.pseudonymize_raw_tables(spark, odd, "")
