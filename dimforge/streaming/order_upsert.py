"""Continuously merge the order change feed into the current-orders table.

The change feed is read as a stream of files. Every micro-batch reduces its
changes to the latest per order and appends them, with their version
(changed_at, change_id) and a delete flag, as a delta folder. The current
table starts from a seed (the order extract of the first run, one row per
order, older than any change), stored as the first delta, so a newer extract
never changes history. It is all deltas reduced to the greatest version per order, deletes
removed. Because the reduction compares versions, late, replayed and
reprocessed changes never override newer state, and the outcome does not
depend on where the stream was stopped and restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.operators.dedupe import first_per_key
from dimforge.session import use_utc
from dimforge.sources.raw import ORDER_FIELDS, RAW_ORDER_CHANGES, RAW_ORDERS
from dimforge.streaming.deltas import latest_rows, read_deltas, write_batch

SEED_VERSION = "0001-01-01 00:00:00"
SEED_BATCH = -1
SEEDED_SCHEMA = T.StructType([T.StructField("seeded", T.BooleanType())])

STATE_SCHEMA = T.StructType(list(RAW_ORDERS.fields) + [
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("change_id", T.LongType()),
    T.StructField("deleted", T.BooleanType()),
])


def _state_rows(changes: DataFrame) -> DataFrame:
    return changes.select(*ORDER_FIELDS, "changed_at", "change_id",
                          (F.col("op") == F.lit("d")).alias("deleted"))


def seed_rows(orders: DataFrame) -> DataFrame:
    """The order extract as state rows older than every change."""
    return orders.dropDuplicates(["order_id"]).select(
        *ORDER_FIELDS, F.lit(SEED_VERSION).cast("timestamp").alias("changed_at"),
        F.lit(-1).cast("long").alias("change_id"), F.lit(False).alias("deleted"))


def store_seed(spark: SparkSession, orders: DataFrame, root: str) -> None:
    """Store the seed once. The mark `seeded` is written after it, so a
    run that was stopped half way stores it again."""
    done = f"{root}/seeded"
    if read_deltas(spark, done, SEEDED_SCHEMA).isEmpty():
        write_batch(seed_rows(orders), f"{root}/deltas", SEED_BATCH)
        write_batch(spark.createDataFrame([(True,)], SEEDED_SCHEMA), done, SEED_BATCH)


def current_orders(spark: SparkSession, delta_root: str) -> DataFrame:
    """All deltas, latest version per order, deletes removed."""
    latest = latest_rows(read_deltas(spark, delta_root, STATE_SCHEMA), ["order_id"],
                         ["changed_at", "change_id"])
    return latest.where(~F.col("deleted")).select(*ORDER_FIELDS)


def run_order_upsert(spark: SparkSession, seed: DataFrame, changes_dir: str, root: str,
                     max_files_per_trigger: int = 1000) -> DataFrame:
    """Consume all available change files (restartable from `root`) and
    return the current orders table. `seed` counts in the first run only."""
    use_utc(spark)
    delta_root = f"{root}/deltas"
    store_seed(spark, seed, root)

    def merge_batch(batch: DataFrame, epoch_id: int) -> None:
        latest = first_per_key(_state_rows(batch), ["order_id"], ["changed_at", "change_id"],
                               descending=True)
        write_batch(latest, delta_root, epoch_id)

    stream = (spark.readStream.schema(RAW_ORDER_CHANGES)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(changes_dir))
    query = (stream.writeStream.foreachBatch(merge_batch)
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_orders(spark, delta_root)
