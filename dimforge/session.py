"""Session settings the jobs rely on.

All dates in the warehouse are UTC calendar dates, so every job pins the
session time zone to UTC before it builds a plan (Spark resolves the zone of
timestamp-to-date casts when the plan is analysed).
"""

from __future__ import annotations

import re
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings for a cluster run: adaptive execution re-plans joins from real
# shuffle sizes, coalesces small partitions and splits skewed ones.
SCALE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; dates of instants are UTC dates."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "dimforge", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse's settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SCALE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    Read from the session (``spark.checkpoint.dir`` or the SparkContext's
    checkpoint directory). A session that runs on this machine alone gets a
    new temporary folder when none is set; on a cluster that raises, as
    executors would not see each other's files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local($|\[)", spark.sparkContext.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that store tables or "
                "stream progress need a shared folder (set it on the session)")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    return str(root).rstrip("/")


def run_id() -> str:
    """A unique, time-ordered id for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def materialize(df):
    """Store a DataFrame that feeds several jobs and return the stored copy.

    It is written as Parquet under the session's shared checkpoint folder, so
    its lineage ends there and a lost executor costs no recomputation.
    Raises on a cluster without such a folder.
    """
    path = f"{checkpoint_root(df.sparkSession)}/stored/{run_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
