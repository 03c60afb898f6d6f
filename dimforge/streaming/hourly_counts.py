"""Hourly click counts per event type, maintained from the click stream.

Events first go through the clean table, which holds every event id once. Each
batch of its new rows is counted per (hour, event type, visitor), and these
counts are stored as a delta folder with a mark on visitors that the hour and
event type did not have before. Their sums are then added to the stored hourly
rows of just the windows the batch touched. The stored hourly table is the latest
row per (window, event type). Windows older than `lateness` no longer change, so
only the visitors of later ones are looked up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.session import use_utc
from dimforge.sources.raw import RAW_WEB_EVENTS
from dimforge.streaming.deltas import latest_rows, read_deltas, write_batch
from dimforge.streaming.event_dedupe import clean_files, run_event_dedupe

LATENESS = dt.timedelta(days=3)
CLOCK_SKEW_ALLOWANCE = dt.timedelta(hours=1)

VISITOR_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("anonymous_id", T.StringType()),
    T.StructField("events", T.LongType()),
    T.StructField("is_new", T.BooleanType()),
])

HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_count", T.LongType()),
    T.StructField("visitors", T.LongType()),
])


def stored_hourly(spark: SparkSession, root: str) -> DataFrame:
    """The stored hourly table: latest row per (window, event type)."""
    return latest_rows(read_deltas(spark, f"{root}/hourly", HOURLY_SCHEMA),
                       ["window_start", "event_type"], []).select(
        "window_start", "event_type", "event_count", "visitors")


def visitor_counts(events: DataFrame, known: DataFrame) -> DataFrame:
    """Events per (window, event type, visitor), and whether the visitor is new
    there, given the stored counts `known`."""
    keys = ["window_start", "event_type", "anonymous_id"]
    clicks = events.select(F.window("event_timestamp", "1 hour")["start"].alias("window_start"),
                           "event_type", "anonymous_id", F.lit(1).cast("long").alias("events"),
                           F.lit(True).alias("is_new"))
    before = known.select(*keys, F.lit(0).cast("long").alias("events"), F.lit(False).alias("is_new"))
    return (clicks.unionByName(before).groupBy(*keys)
            .agg(F.sum("events").alias("events"), F.min("is_new").alias("is_new"))
            .where(F.col("events") > 0))


def refresh_windows(spark: SparkSession, events: DataFrame, root: str, epoch_id: int,
                    lateness: dt.timedelta = LATENESS) -> None:
    """Store the batch's visitor counts, then the new rows of its windows.

    Only earlier batches are read, so a batch that comes again stores the same
    rows again."""
    earlier = F.col("batch") < F.lit(epoch_id)
    hourly = read_deltas(spark, f"{root}/hourly", HOURLY_SCHEMA).where(earlier)
    known = read_deltas(spark, f"{root}/visitors", VISITOR_SCHEMA).where(earlier)
    newest = hourly.agg(F.max(F.unix_micros("window_start"))).first()[0]
    if newest is not None:
        closed = F.timestamp_micros(F.lit(
            newest - (lateness + CLOCK_SKEW_ALLOWANCE) // dt.timedelta(microseconds=1)))
        first_open = F.date_trunc("hour", closed)
        events = events.where(F.col("event_timestamp") >= first_open)
        known = known.where(F.col("window_start") >= first_open)
        hourly = hourly.where(F.col("window_start") >= first_open)
    stored = write_batch(visitor_counts(events, known), f"{root}/visitors", epoch_id)
    added = stored.groupBy("window_start", "event_type").agg(
        F.sum("events").alias("event_count"), F.count_if("is_new").alias("visitors"),
        F.lit(True).alias("touched"))
    before = latest_rows(hourly, ["window_start", "event_type"], []).withColumn("touched", F.lit(False))
    write_batch(added.unionByName(before).groupBy("window_start", "event_type")
                .agg(F.sum("event_count").alias("event_count"), F.sum("visitors").alias("visitors"),
                     F.max("touched").alias("touched"))
                .where("touched").drop("touched"), f"{root}/hourly", epoch_id)


def run_hourly_counts(spark: SparkSession, events_dir: str, root: str,
                      lateness: dt.timedelta = LATENESS,
                      max_files_per_trigger: int = 1000) -> DataFrame:
    """Consume all available event files (restartable from `root`) and
    return the stored hourly table."""
    use_utc(spark)
    run_event_dedupe(spark, events_dir, f"{root}/events", max_files_per_trigger)
    events = (spark.readStream.schema(RAW_WEB_EVENTS)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(clean_files(f"{root}/events")))
    query = (events.writeStream
             .foreachBatch(lambda df, epoch: refresh_windows(spark, df, root, epoch, lateness))
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return stored_hourly(spark, root)
