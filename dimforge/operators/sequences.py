"""Previous value along an ordered sequence per key, balanced under hot keys.

Same idea as the sessionizer: the `lag` window is partitioned by (key,
time bucket) so no task holds all rows of a key; the first row of each
bucket takes the last value of the key's previous non-empty bucket from a
summary with one row per (key, bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_value(df: DataFrame, key: str, ts: str, tie: str, value: str,
                   out: str = "previous", bucket_seconds: int = 86400) -> DataFrame:
    """Add `out`: `value` of the row before this one in (ts, tie) order
    within `key` (NULL for the first row), plus `_has_previous`."""
    e = df.withColumn("_b", F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000)))
    w = Window.partitionBy(key, "_b").orderBy(F.col(ts), F.col(tie))
    e = (e.withColumn("_prev_in", F.lag(F.struct(F.col(value).alias("v"))).over(w))
         .withColumn("_pos", F.row_number().over(w)))
    last = (e.groupBy(key, "_b")
            .agg(F.max(F.struct(F.col(ts).alias("t"), F.col(tie).alias("k"),
                                F.col(value).alias("v"))).alias("_last")))
    wb = Window.partitionBy(key).orderBy("_b")
    carried = last.select(key, "_b", F.lag("_last").over(wb).alias("_carried"))
    joined = e.join(carried, [key, "_b"])
    prev = F.when(F.col("_pos") == 1, F.col("_carried").getField("v")).otherwise(
        F.col("_prev_in").getField("v"))
    has = F.when(F.col("_pos") == 1, F.col("_carried").isNotNull()).otherwise(F.lit(True))
    return (joined.withColumn(out, prev).withColumn("_has_previous", has)
            .drop("_b", "_prev_in", "_pos", "_carried"))
