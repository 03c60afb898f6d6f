"""Continuous sessionization of the click stream.

Events first go through the clean table, which holds every event id once; its
new rows are merged into the stored sessions batch by batch. Merging needs no
earlier raw events: a session's summary (start, end, count, first email,
flags) is enough, and every session within `gap` of an event joins it. A click
is a session of one event, so the same merge first joins the clicks of each
visitor and hour, which spreads a cookie with a large share of the traffic over
many tasks, and then the sessions of each visitor.

Each batch stores the sessions it created or changed and a delete marker for
sessions absorbed into others as a delta folder; the stored table is the latest
row per (visitor, start), delete markers removed. Events later than `lateness`
are left out, so only the latest sessions can still change and are read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions.columns import email_or_null
from dimforge.session import use_utc
from dimforge.sources.raw import RAW_WEB_EVENTS
from dimforge.streaming.deltas import latest_rows, read_deltas, write_batch
from dimforge.streaming.event_dedupe import clean_files, run_event_dedupe

GAP = dt.timedelta(minutes=30)
LATENESS = dt.timedelta(days=3)
# Client clocks run slightly ahead of the collector; sessions stay open a little
# longer than the lateness promise so such events do not close them early.
CLOCK_SKEW_ALLOWANCE = dt.timedelta(hours=1)

OUTPUT_SCHEMA = T.StructType([
    T.StructField("anonymous_id", T.StringType()),
    T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()),
    T.StructField("event_count", T.LongType()),
    T.StructField("email_ts", T.TimestampType()),
    T.StructField("customer_email", T.StringType()),
    T.StructField("converted", T.BooleanType()),
    T.StructField("has_cart", T.BooleanType()),
    T.StructField("has_checkout_start", T.BooleanType()),
    T.StructField("deleted", T.BooleanType()),
])

SESSION_COLUMNS = ["anonymous_id", "session_start", "session_end", "event_count",
                   "customer_email", "converted"]


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def single_events(events: DataFrame) -> DataFrame:
    """Every event as a session of its own."""
    ts, typ, email = F.col("event_timestamp"), F.col("event_type"), email_or_null("customer_email")
    return events.where(ts.isNotNull()).select(
        "anonymous_id", ts.alias("session_start"), ts.alias("session_end"),
        F.lit(1).cast("long").alias("event_count"),
        F.when(email.isNotNull(), ts).alias("email_ts"), email.alias("customer_email"),
        typ.eqNullSafe("checkout_complete").alias("converted"),
        typ.eqNullSafe("add_to_cart").alias("has_cart"),
        typ.eqNullSafe("checkout_start").alias("has_checkout_start"),
        F.lit(True).alias("fresh"))


def _with_merged_start(sessions: DataFrame, keys: list[str], gap: dt.timedelta) -> DataFrame:
    """Add `merged_start`: the start of the session each one becomes part of."""
    w = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    reached = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = reached.isNull() | (F.unix_micros("session_start") - F.unix_micros(reached)
                                > F.lit(_micros(gap)))
    return (sessions.withColumn("_opened", F.when(opens, F.col("session_start")))
            .withColumn("merged_start", F.max("_opened").over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow))).drop("_opened"))


def _merge(linked: DataFrame, keys: list[str]) -> DataFrame:
    """One row per merged session; the email of the earliest event carrying one
    wins, ties by the smaller email."""
    first = F.min(F.when(F.col("customer_email").isNotNull(),
                         F.struct("email_ts", "customer_email")))
    flags = ["converted", "has_cart", "has_checkout_start", "fresh"]
    merged = linked.groupBy(*keys, "merged_start").agg(
        F.max("session_end").alias("session_end"), F.sum("event_count").alias("event_count"),
        first.alias("_first"), *[F.max(c).alias(c) for c in flags])
    return merged.select(*keys, F.col("merged_start").alias("session_start"), "session_end",
                         "event_count", "_first.email_ts", "_first.customer_email", *flags)


def changed_sessions(events: DataFrame, stored: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """Sessions that `events` create or change, given the `stored` ones that may
    still change, and delete markers for stored ones absorbed into others."""
    hourly = single_events(events).withColumn("_hour", F.date_trunc("hour", "session_start"))
    by_hour = ["anonymous_id", "_hour"]
    fresh = _merge(_with_merged_start(hourly, by_hour, gap), by_hour).drop("_hour")
    known = stored.drop("deleted").withColumn("fresh", F.lit(False))
    linked = _with_merged_start(fresh.unionByName(known), ["anonymous_id"], gap)
    changed = _merge(linked, ["anonymous_id"]).where("fresh")
    absorbed = linked.where(~F.col("fresh") & (F.col("session_start") != F.col("merged_start")))
    columns = [f.name for f in OUTPUT_SCHEMA.fields if f.name != "deleted"]
    return changed.select(*columns, F.lit(False).alias("deleted")).unionByName(
        absorbed.select(*columns, F.lit(True).alias("deleted")))


def merge_batch(spark: SparkSession, events: DataFrame, root: str, epoch_id: int,
                gap: dt.timedelta = GAP, lateness: dt.timedelta = LATENESS) -> None:
    """Store what a batch of events changes. Only earlier batches are read, so a
    batch that comes again stores the same rows again."""
    earlier = read_deltas(spark, root, OUTPUT_SCHEMA).where(F.col("batch") < F.lit(epoch_id))
    newest = earlier.agg(F.max(F.unix_micros("session_end"))).first()[0]
    if newest is None:
        # Nothing can be absorbed yet.
        stored = spark.createDataFrame([], OUTPUT_SCHEMA)
    else:
        closed = newest - _micros(lateness + CLOCK_SKEW_ALLOWANCE)
        events = events.where(F.col("event_timestamp") > F.timestamp_micros(F.lit(closed)))
        still_open = F.col("session_end") >= F.timestamp_micros(F.lit(closed - _micros(gap)))
        stored = latest_rows(earlier.where(still_open), ["anonymous_id", "session_start"],
                             []).where(~F.col("deleted"))
    write_batch(changed_sessions(events, stored, gap), root, epoch_id)


def stored_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The stored session table: latest row per (visitor, start), deletes removed."""
    deltas = read_deltas(spark, root, OUTPUT_SCHEMA)
    latest = latest_rows(deltas, ["anonymous_id", "session_start"], [])
    return latest.where(~F.col("deleted")).select(*SESSION_COLUMNS)


def run_session_stream(spark: SparkSession, events_dir: str, root: str,
                       gap: dt.timedelta = GAP, lateness: dt.timedelta = LATENESS,
                       max_files_per_trigger: int = 1000) -> DataFrame:
    """Consume all available event files (restartable from `root`) and
    return the stored session table."""
    use_utc(spark)
    run_event_dedupe(spark, events_dir, f"{root}/events", max_files_per_trigger)
    events = (spark.readStream.schema(RAW_WEB_EVENTS)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(clean_files(f"{root}/events")))
    delta_root = f"{root}/sessions"
    query = (events.writeStream
             .foreachBatch(lambda df, epoch: merge_batch(spark, df, delta_root, epoch, gap, lateness))
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return stored_sessions(spark, delta_root)
