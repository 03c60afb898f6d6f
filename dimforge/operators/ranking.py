"""Distributed ranking without a global sort into one task.

`rows_below` answers, for every row, "how many rows hold a strictly smaller
value?" A plain `rank()` over an unpartitioned window moves every row into
a single task. Here rows are first collapsed to distinct values with their
multiplicities (partial aggregation absorbs heavily repeated values), the
distinct values are cut into buckets at approximate quantiles, prefix sums
run within each bucket, and a tiny per-bucket offset table (one row per
bucket) supplies the counts of all lower buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.operators.joins import salted_join
from dimforge.session import materialize


def rows_below(df: DataFrame, value: str, out: str = "rows_below",
               buckets: int = 256) -> DataFrame:
    """Add `out`: the number of rows of `df` whose `value` is strictly smaller.

    NULL values are not counted and get NULL. `value` must be numeric.
    """
    counts = (df.where(F.col(value).isNotNull()).groupBy(value)
              .agg(F.count(F.lit(1)).alias("_c")))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(b for b in counts.approxQuantile(value, probs, 0.001) if b is not None))
    if bounds:
        arr = F.array(*[F.lit(float(b)) for b in bounds])
        bucket = F.size(F.filter(arr, lambda b: b <= F.col(value).cast("double")))
    else:
        bucket = F.lit(0)
    counts = counts.withColumn("_b", bucket)
    per_bucket = counts.groupBy("_b").agg(F.sum("_c").alias("_bc"))
    # At most `buckets` rows: the offset window over them is bounded.
    offsets = per_bucket.select(
        "_b", F.coalesce(F.sum("_bc").over(
            Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_off"))
    within = counts.withColumn("_in", F.coalesce(F.sum("_c").over(
        Window.partitionBy("_b").orderBy(value)
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ranks = within.join(F.broadcast(offsets), "_b").select(
        F.col(value).alias("_v"), (F.col("_off") + F.col("_in")).cast("long").alias(out))
    return df.join(ranks, F.col(value) == F.col("_v"), "left").drop("_v")


def rows_below_many(df: DataFrame, key: str, values: list[str], buckets: int = 256
                    ) -> DataFrame:
    """For several numeric columns at once: per row of `df` (identified by
    `key`) the number of rows with a strictly smaller value of each column
    (`<column>_below`) and the number of non-NULL values (`<column>_n`).

    All columns share one plan: rows are unpivoted to (column, value),
    collapsed to distinct values with counts, bucketed at approximate
    quantiles (one sampling job for all columns), and prefix-summed per
    (column, bucket) with per-column bucket offsets.
    """
    df = materialize(df)
    bounds = df.approxQuantile(values, [i / buckets for i in range(1, buckets)], 0.001)
    long = df.select(key, F.explode(F.array(*[
        F.struct(F.lit(i).alias("m"), F.col(v).cast("double").alias("v"))
        for i, v in enumerate(values)])).alias("_mv")).select(key, "_mv.m", "_mv.v").where(
        F.col("v").isNotNull())
    counts = long.groupBy("m", "v").agg(F.count(F.lit(1)).alias("_c"))
    bucket = F.lit(0)
    for i, b in enumerate(bounds):
        cuts = sorted(set(x for x in b if x is not None))
        if cuts:
            arr = F.array(*[F.lit(float(x)) for x in cuts])
            bucket = F.when(F.col("m") == i, F.size(F.filter(arr, lambda x: x <= F.col("v")))) \
                .otherwise(bucket)
    counts = counts.withColumn("_b", bucket)
    per_bucket = counts.groupBy("m", "_b").agg(F.sum("_c").alias("_bc"))
    # At most `buckets` rows per column: these windows are bounded.
    offsets = per_bucket.select(
        "m", "_b",
        F.coalesce(F.sum("_bc").over(Window.partitionBy("m").orderBy("_b").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_bc").over(Window.partitionBy("m")).alias("_n"))
    within = counts.withColumn("_in", F.coalesce(F.sum("_c").over(
        Window.partitionBy("m", "_b").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)))
    ranks = within.join(F.broadcast(offsets), ["m", "_b"]).select(
        F.concat_ws(":", F.col("m").cast("string"), F.col("v").cast("string")).alias("_mv"),
        (F.col("_off") + F.col("_in")).cast("long").alias("_below"),
        F.col("_n").cast("long").alias("_n"))
    # A value shared by a large share of the rows is a hot key of the join back.
    keyed = long.withColumn(
        "_mv", F.concat_ws(":", F.col("m").cast("string"), F.col("v").cast("string")))
    ranked = salted_join(keyed, ranks, "_mv", "inner", spread_by=key)
    aggs = []
    for i, v in enumerate(values):
        aggs.append(F.max(F.when(F.col("m") == i, F.col("_below"))).alias(f"{v}_below"))
        aggs.append(F.max(F.when(F.col("m") == i, F.col("_n"))).alias(f"{v}_n"))
    return ranked.groupBy(key).agg(*aggs)
