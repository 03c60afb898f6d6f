"""Operators against brute-force Python versions on small generated rows,
including a hot key, ties, NULLs and gaps of exactly the threshold."""

from __future__ import annotations

import datetime as dt
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from dimforge import session
from dimforge.operators import graph
from dimforge.operators.checks import totals_match
from dimforge.operators.dedupe import first_per_key
from dimforge.operators.graph import connected_components
from dimforge.operators.joins import left_join_skip_null_keys, null_aware_anti_join
from dimforge.operators.ranking import rows_below
from dimforge.operators.scd2 import scd2_intervals
from dimforge.operators.sequences import previous_value

BASE = dt.datetime(2024, 1, 1)


def _events(seed: int):
    rng = random.Random(seed)
    rows = []
    n = 0
    for visitor in ["hot"] * 6 + [f"v{i}" for i in range(12)]:
        t = BASE + dt.timedelta(minutes=rng.randint(0, 5000))
        for _ in range(rng.randint(1, 40)):
            step = rng.choice([0, 1, 5, 29, 30, 30, 31, 45, 60 * 5, 60 * 30])
            t = t + dt.timedelta(minutes=step, seconds=rng.choice([0, 0, 1]) if step else 0)
            rows.append((visitor, f"e{n:05d}", t))
            n += 1
    return rows


def _brute_sessions(rows, gap=dt.timedelta(minutes=30)):
    out = {}
    by_visitor = {}
    for v, e, t in rows:
        by_visitor.setdefault(v, []).append((t, e))
    for v, evs in by_visitor.items():
        evs.sort()
        start = prev = None
        count = 0
        for t, _ in evs:
            if prev is None or t - prev > gap:
                if start is not None:
                    out[(v, start)] = (prev, count)
                start, count = t, 0
            count += 1
            prev = t
        out[(v, start)] = (prev, count)
    return out


def test_previous_value_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [("k" if i % 3 else f"k{i % 7}", BASE + dt.timedelta(hours=rng.randint(0, 400)), i,
             rng.choice(["a", "b", None])) for i in range(300)]
    df = spark.createDataFrame(rows, "key string, ts timestamp, tie long, v string")
    got = {r.tie: (r.previous, r._has_previous)
           for r in previous_value(df, "key", "ts", "tie", "v", bucket_seconds=3600 * 24).collect()}
    expect = {}
    for key in {r[0] for r in rows}:
        seq = sorted([r for r in rows if r[0] == key], key=lambda r: (r[1], r[2]))
        for i, r in enumerate(seq):
            expect[r[2]] = (seq[i - 1][3], True) if i else (None, False)
    assert got == expect


def test_rows_below_matches_brute_force(spark):
    rng = random.Random(3)
    values = [rng.choice([1.0, 2.0, 2.0, 2.0, 3.5]) if i % 2 else rng.uniform(-5, 5)
              for i in range(400)] + [None, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double")
    got = {r.id: r.below for r in rows_below(df, "v", "below", buckets=16).collect()}
    for i, v in enumerate(values):
        expect = None if v is None else sum(1 for w in values if w is not None and w < v)
        assert got[i] == expect


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), set()).add(node)
    return groups


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    edges = [(f"v{rng.randint(0, 40)}", f"e{rng.randint(0, 30):02d}") for _ in range(60)]
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(320)]  # a long chain
    edges += [("hub", f"leaf{i}") for i in range(3000)] + [("self", "self")]
    df = spark.createDataFrame(edges + [("v1", None), (None, None)], "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    for group in _components(edges).values():
        assert {got.pop(n) for n in group} == {min(group)}
    assert not got


def test_connected_components_split_hubs(spark, monkeypatch):
    monkeypatch.setattr(graph, "HUB_SHARE", 10)
    edges = [("hub", f"leaf{i}") for i in range(400)] + [("x", "y"), ("leaf7", "x")]
    df = spark.createDataFrame(edges, "src string, dst string")
    assert {r.component for r in connected_components(df).collect()} == {"hub"}


def test_storing_on_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    cluster = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError):
        session.materialize(SimpleNamespace(sparkSession=cluster))


def test_scd2_intervals_ties_and_repeats(spark):
    d = dt.date
    log = spark.createDataFrame([
        ("A", "Bronze", d(2024, 1, 1)), ("A", "Gold", d(2024, 2, 1)),
        ("A", "Silver", d(2024, 2, 1)), ("A", "Gold", d(2024, 5, 1)),
        ("B", "Bronze", d(2024, 1, 1)), ("B", "Bronze", d(2024, 1, 1)),
        ("C", None, d(2024, 3, 1)),
    ], "crm_id string, tier string, valid_from date")
    rows = sorted(((r.crm_id, r.tier or "", r.valid_from, r.valid_to, r.is_current)
                   for r in scd2_intervals(log).collect()), key=str)
    assert rows == sorted([
        ("A", "Bronze", d(2024, 1, 1), d(2024, 1, 31), False),
        ("A", "Gold", d(2024, 2, 1), d(2024, 1, 31), False),
        ("A", "Silver", d(2024, 2, 1), d(2024, 4, 30), False),
        ("A", "Gold", d(2024, 5, 1), None, True),
        ("B", "Bronze", d(2024, 1, 1), d(2023, 12, 31), False),
        ("B", "Bronze", d(2024, 1, 1), None, True),
        ("C", "", d(2024, 3, 1), None, True),
    ], key=str)


def test_null_aware_anti_join(spark):
    cands = spark.createDataFrame([("a",), ("b",), (None,)], "email string")
    ref = spark.createDataFrame([("a",)], "email string")
    assert [r.email for r in null_aware_anti_join(cands, ref, "email").collect()] == ["b"]
    with_null = spark.createDataFrame([("a",), (None,)], "email string")
    assert null_aware_anti_join(cands, with_null, "email").count() == 0


def test_left_join_skip_null_keys_keeps_every_left_row(spark):
    left = spark.createDataFrame([("k1", 1), (None, 2), ("k2", 3), ("k1", 4)], "k string, x long")
    right = spark.createDataFrame([("k1", "A"), ("k1", "B")], "k string, attr string")
    got = [(r.k, r.x, r.attr) for r in left_join_skip_null_keys(left, right, "k").collect()]
    assert sorted(got, key=str) == sorted([("k1", 1, "A"), ("k1", 1, "B"), ("k1", 4, "A"),
                                           ("k1", 4, "B"), (None, 2, None), ("k2", 3, None)],
                                          key=str)


def test_first_per_key_is_deterministic(spark):
    df = spark.createDataFrame([("a", 2, "x"), ("a", 1, "z"), ("a", 1, "y"), ("b", 5, None)],
                               "k string, t long, v string")
    got = {r.k: (r.t, r.v) for r in first_per_key(df, ["k"], ["t"]).collect()}
    assert got == {"a": (1, "y"), "b": (5, None)}
    last = {r.k: (r.t, r.v) for r in first_per_key(df, ["k"], ["t"], descending=True).collect()}
    assert last == {"a": (2, "x"), "b": (5, None)}


def test_salted_join_equals_plain_join(spark):
    from dimforge.operators.joins import hot_keys, salted_join
    rows = [("hot" if i % 3 == 0 else f"k{i % 50}", i) for i in range(3000)] + [(None, -1)]
    left = spark.createDataFrame(rows, "k string, id long")
    right = spark.createDataFrame([("hot", "H1"), ("hot", "H2"), ("k1", "A"), ("zz", "Z")],
                                  "k string, attr string")
    assert hot_keys(left, "k", 0.1) == {"hot": 4}  # a third of the rows, in shares under a tenth
    assert hot_keys(left.where("k is null"), "k") == {}
    for how in ("left", "inner"):
        got = sorted(salted_join(left, right, "k", how, spread_by="id", support=0.1)
                     .select("k", "id", "attr").collect(), key=str)
        expect = sorted(left.join(right, "k", how).select("k", "id", "attr").collect(), key=str)
        assert got == expect


def test_totals_are_compared_to_the_cent_whatever_their_size(spark):
    large = spark.range(2000).select(F.lit(75_000_000_000.01).alias("v"))
    plus = lambda cents: large.unionByName(spark.createDataFrame([(cents / 100,)], "v double"))
    assert totals_match(plus(1), "v", large, "v", "a", "b").count() == 0
    row = totals_match(plus(2), "v", large, "v", "a", "b").first()
    assert row.difference == 0.02


def test_left_join_spreads_rows_without_a_key(spark):
    left = spark.range(4000).select(F.when(F.col("id") % 100 == 0, F.col("id")).alias("k"), "id")
    right = spark.createDataFrame([(0, "x"), (100, "y"), (100, "z"), (None, "n")], "k long, v string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = left_join_skip_null_keys(left, right, "k")
        assert joined.count() == 4001
        assert {(r.k, r.v) for r in joined.where("v is not null").collect()} == {(0, "x"), (100, "y"), (100, "z")}
        tasks = joined.groupBy(F.spark_partition_id()).count().collect()
        assert max(r["count"] for r in tasks) < 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_a_mailbox_shared_by_most_visitors(spark):
    from dimforge.plans.web import sessions_by_acquisition_channel, visitor_to_customer_match
    customers = spark.createDataFrame([("C2", "a@x.org", "ads"), ("C1", "a@x.org", "search"), ("C3", "b@x.org", "ads")],
                                      "crm_id string, email string, acquisition_channel string")
    visits = spark.range(600).selectExpr(
        "concat('v', id) as anonymous_id", "concat('e', id) as event_id",
        "timestamp'2025-03-01 08:00:00' as event_timestamp",
        "case when id % 3 > 0 then 'a@x.org' when id % 2 = 0 then 'b@x.org' end as customer_email")
    found = visitor_to_customer_match(visits, customers).groupBy("crm_id").count().collect()
    assert sorted(map(tuple, found)) == [("C1", 400), ("C3", 100)]
    sessions = visits.selectExpr("event_timestamp as session_start", "customer_email",
                                 "customer_email is null as converted")
    found = sessions_by_acquisition_channel(sessions, customers).drop("session_date").collect()
    assert sorted(map(tuple, found), key=str) == [("ads", 100, 0, 0.0), ("search", 400, 0, 0.0), (None, 100, 100, 1.0)]
