"""Streaming jobs replay a table file by file in arrival order, are stopped
half way and restarted, and must end equal to their batch counterparts."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from dimforge.plans import web
from dimforge.sources.raw import RAW_WEB_EVENTS, read_raw
from dimforge.streaming.deltas import write_batch
from dimforge.streaming.event_dedupe import clean_events, new_first_copies, run_event_dedupe
from dimforge.streaming.hourly_counts import refresh_windows, run_hourly_counts, stored_hourly
from dimforge.streaming.sessions import merge_batch, run_session_stream, stored_sessions


def arrival_files(df, order_col, folder, files=6):
    """Write `df` as `files` parquet files, one per consecutive range of
    `order_col`, with increasing modification times; returns their paths."""
    numeric = (F.col(order_col).cast("double") if dict(df.dtypes)[order_col] == "bigint"
               else F.unix_micros(order_col).cast("double"))
    b = df.agg(F.min(numeric).alias("lo"), F.max(numeric).alias("hi")).first()
    span = (b.hi - b.lo) or 1.0
    staged = df.withColumn("_k", F.least(F.floor((numeric - b.lo) / span * files),
                                         F.lit(files - 1)))
    paths = []
    for k in range(files):
        out = f"{folder}/stage-{k}"
        staged.where(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(out)
        part = next(f for f in os.listdir(out) if f.endswith(".parquet"))
        paths.append((f"{out}/{part}", k))
    return paths


def feed(paths, target, upto):
    os.makedirs(target, exist_ok=True)
    for path, k in paths[:upto]:
        dst = f"{target}/{k:04d}.parquet"
        if not os.path.exists(dst):
            shutil.copy(path, dst)
            os.utime(dst, (1_700_000_000 + k, 1_700_000_000 + k))


def same(a, b):
    assert sorted(a.collect(), key=str) == sorted(b.select(*a.columns).collect(), key=str)


@pytest.fixture()
def folder(tmp_path):
    return str(tmp_path)


@pytest.mark.parametrize("run, batch_job", [(run_event_dedupe, web.dedupe_web_events),
                                            (run_session_stream, web.web_sessions),
                                            (run_hourly_counts, web.web_event_counts_hourly)])
def test_reused_event_ids_count_once(spark, odd, folder, run, batch_job):
    events = read_raw(spark, odd, "raw_web_events")
    paths = arrival_files(events, "received_at", f"{folder}/prep")
    feed(paths, f"{folder}/in", 3)
    run(spark, f"{folder}/in", f"{folder}/job")
    feed(paths, f"{folder}/in", len(paths))
    same(run(spark, f"{folder}/in", f"{folder}/job"), batch_job(events))


def test_replayed_batch_stores_nothing_twice(spark, sf0001, folder):
    """A batch whose rows were written before its progress was saved comes again."""
    events = read_raw(spark, sf0001, "raw_web_events")
    write_batch(new_first_copies(spark, events, folder), folder, 0)
    assert new_first_copies(spark, events, folder).isEmpty()
    same(clean_events(spark, folder), web.dedupe_web_events(events))


def test_event_dedupe_stream_restarts(spark, sf0001, folder):
    events = read_raw(spark, sf0001, "raw_web_events")
    paths = arrival_files(events, "received_at", f"{folder}/prep")
    feed(paths, f"{folder}/in", 2)
    run_event_dedupe(spark, f"{folder}/in", f"{folder}/job")
    feed(paths, f"{folder}/in", len(paths))
    got = run_event_dedupe(spark, f"{folder}/in", f"{folder}/job")
    same(got, web.dedupe_web_events(events))


def test_session_stream_restarts(spark, sf0001, folder):
    events = read_raw(spark, sf0001, "raw_web_events")
    paths = arrival_files(events, "received_at", f"{folder}/prep")
    feed(paths, f"{folder}/in", 4)
    run_session_stream(spark, f"{folder}/in", f"{folder}/job")
    feed(paths, f"{folder}/in", len(paths))
    got = run_session_stream(spark, f"{folder}/in", f"{folder}/job")
    same(got, web.web_sessions(events))


def test_hourly_stream_restarts(spark, sf0001, folder):
    events = read_raw(spark, sf0001, "raw_web_events")
    paths = arrival_files(events, "received_at", f"{folder}/prep")
    feed(paths, f"{folder}/in", 3)
    run_hourly_counts(spark, f"{folder}/in", f"{folder}/job")
    feed(paths, f"{folder}/in", len(paths))
    got = run_hourly_counts(spark, f"{folder}/in", f"{folder}/job")
    same(got, web.web_event_counts_hourly(events))


def clicks(spark, *rows):
    """Clicks made up for the test, from (id, visitor, minute, type, email)."""
    start = dt.datetime(2025, 3, 1, 10, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [dict(event_id=i, anonymous_id=v, customer_email=e, event_type=t,
              event_timestamp=start + dt.timedelta(minutes=m), received_at=start + dt.timedelta(minutes=m))
         for i, v, m, t, e in rows], RAW_WEB_EVENTS)


FIRST = [("e1", "a", 0, "page_view", None), ("e2", "a", 50, "add_to_cart", "x@shop.example"),
         ("e3", "b", 55, "page_view", None), ("e4", "b", 85, "page_view", None),
         ("e5", None, 5, "search", None)]
# The first click joins both sessions of visitor a; the last one is a new session.
SECOND = [("e6", "a", 25, "checkout_complete", "y@shop.example"), ("e7", "b", 116, "search", None)]
TOO_LATE = [("e9", "a", -60, "page_view", None)]
FIVE_DAYS_ON = [("e8", "c", 5 * 24 * 60, "page_view", None)]


def test_sessions_merge_across_batches(spark, folder):
    merge_batch(spark, clicks(spark, *FIRST), folder, 0)
    for _ in range(2):  # the second time as after a stop before progress was saved
        merge_batch(spark, clicks(spark, *SECOND), folder, 1)
    merge_batch(spark, clicks(spark, *FIVE_DAYS_ON), folder, 2)
    merge_batch(spark, clicks(spark, *TOO_LATE), folder, 3)
    got = stored_sessions(spark, folder).select(
        "anonymous_id", (F.minute("session_start") + 60 * F.hour("session_start") - 600).alias("start"),
        ((F.unix_micros("session_end") - F.unix_micros("session_start")) / 60_000_000).alias("minutes"),
        "event_count", "customer_email", "converted")
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("a", 0, 50.0, 3, "y@shop.example", True), ("b", 55, 30.0, 2, None, False),
        ("b", 116, 0.0, 1, None, False), ("c", 0, 0.0, 1, None, False),
        (None, 5, 0.0, 1, None, False)], key=str)


def test_hourly_counts_add_up_across_batches(spark, folder):
    refresh_windows(spark, clicks(spark, *FIRST), folder, 0)
    again = [("e10", "b", 56, "page_view", None), ("e11", "c", 57, "page_view", None)]
    for _ in range(2):  # the second time as after a stop before progress was saved
        refresh_windows(spark, clicks(spark, *again), folder, 1)
    refresh_windows(spark, clicks(spark, *FIVE_DAYS_ON), folder, 2)
    refresh_windows(spark, clicks(spark, *TOO_LATE), folder, 3)
    got = stored_hourly(spark, folder).select(F.dayofmonth("window_start"), F.hour("window_start"),
                                              "event_type", "event_count", "visitors")
    assert sorted(map(tuple, got.collect())) == [
        (1, 10, "add_to_cart", 1, 1), (1, 10, "page_view", 4, 3), (1, 10, "search", 1, 1),
        (1, 11, "page_view", 1, 1), (6, 10, "page_view", 1, 1)]


@pytest.mark.parametrize("run", [run_session_stream, run_hourly_counts])
def test_streams_keep_no_state_per_visitor(spark, folder, run):
    """What is known of each visitor is in the stored tables, not in executors' memory."""
    clicks(spark, *FIRST).write.parquet(f"{folder}/in")
    assert run(spark, f"{folder}/in", f"{folder}/job").count() > 0
    assert not os.path.exists(f"{folder}/job/checkpoint/state")


def test_clean_events_are_read_as_stored(spark, folder):
    batch = clicks(spark, *FIRST, (None, "a", 1, "search", None))
    for epoch in range(2):
        write_batch(new_first_copies(spark, batch, folder), folder, epoch)
    clean = clean_events(spark, folder)
    assert clean.count() == 6
    assert "Exchange" not in clean._jdf.queryExecution().executedPlan().toString()
