"""Merge-on-read delta folders for streaming sinks.

Each micro-batch writes the rows it changed into its own folder
`<root>/batch=<epoch id>/run=<run id>`; the file committer makes a folder
appear only once complete. A replayed batch (after a stop between writing
and committing progress) writes a second, identical folder, which readers
absorb because they always reduce to the latest row per key. Nothing is
ever deleted or rewritten in place, so a stop at any moment leaves a
consistent table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dimforge.operators.dedupe import first_per_key
from dimforge.session import run_id


def write_batch(df: DataFrame, root: str, epoch_id: int) -> DataFrame:
    """Append one micro-batch's rows as a new delta folder; returns the stored
    rows, so that later steps don't compute the batch again."""
    path = f"{root.rstrip('/')}/batch={int(epoch_id)}/run={run_id()}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_deltas(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All delta rows with their `batch` number (empty before the first batch)."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType()),
                                               T.StructField("run", T.StringType())])
    try:
        df = spark.read.schema(full).option("basePath", root).parquet(f"{root}/batch=*/run=*")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise
    return df


def latest_rows(deltas: DataFrame, keys: Sequence[str], version: Sequence[str]) -> DataFrame:
    """The latest row per key by `version` columns (the batch number last)."""
    picked = first_per_key(deltas.drop("run"), list(keys), list(version) + ["batch"],
                           descending=True)
    return picked.drop("batch")
