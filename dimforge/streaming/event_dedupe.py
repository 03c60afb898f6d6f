"""Streaming ingest of click events into a clean table without retries.

Files arrive in collector order (received_at). Each micro-batch keeps the
first received copy of every event id it holds, drops ids already stored,
and appends the rest, so the clean table holds every id once and is read as it
is. An id counts as stored however long ago it came, so the lookup reads the id
column of the whole clean table, and nothing else of it; the ids are matched
against the batch first, which keeps the history out of the shuffle when the
batch is small enough to be sent to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.dedupe import first_per_key
from dimforge.session import use_utc
from dimforge.sources.raw import RAW_WEB_EVENTS
from dimforge.streaming.deltas import read_deltas, write_batch

EVENT_COLUMNS = [f.name for f in RAW_WEB_EVENTS.fields]


def clean_events(spark: SparkSession, clean_root: str) -> DataFrame:
    """The clean table: of every event the copy received first."""
    return read_deltas(spark, clean_root, RAW_WEB_EVENTS).select(*EVENT_COLUMNS)


def clean_files(root: str) -> str:
    """Where `run_event_dedupe` on `root` leaves the files of the clean table."""
    return f"{root}/clean/batch=*/run=*"


def new_first_copies(spark: SparkSession, batch: DataFrame, clean_root: str) -> DataFrame:
    """First copies in `batch` of events not yet stored."""
    first = first_per_key(batch.select(*EVENT_COLUMNS), ["event_id"], ["received_at"])
    stored = read_deltas(spark, clean_root, RAW_WEB_EVENTS).select(F.col("event_id").alias("_id"))
    if stored.isEmpty():
        return first
    # Null-safe, as events without an id count as one event.
    same_id = F.col("event_id").eqNullSafe(F.col("_id"))
    seen = stored.join(batch.select("event_id"), same_id, "left_semi")
    return first.join(seen, same_id, "left_anti")


def run_event_dedupe(spark: SparkSession, events_dir: str, root: str,
                     max_files_per_trigger: int = 1000) -> DataFrame:
    """Consume all available event files (restartable from `root`) and
    return the clean events table."""
    use_utc(spark)
    clean_root = f"{root}/clean"

    def ingest(batch: DataFrame, epoch_id: int) -> None:
        write_batch(new_first_copies(spark, batch, clean_root), clean_root, epoch_id)

    stream = (spark.readStream.schema(RAW_WEB_EVENTS)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(events_dir))
    query = (stream.writeStream.foreachBatch(ingest)
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return clean_events(spark, clean_root)
