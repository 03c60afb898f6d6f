"""Shards of bounded size by extendible hashing.

A document belongs to the shard named by the first bits of its hash. Only
shards over the byte limit split on one more bit, so their names have
different lengths and form a directory: every hash starts with exactly one of
them. Adding documents later splits the shards that overflow and leaves the
others as they are.

The directory is found on byte totals for `STEP` bits at a time, not on the
documents. Documents with the same hash cannot be parted by bits; where they
exceed the limit together, their shard is filled up to it in numbered volumes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.session import materialize

#: Bits that are looked at in one pass over the documents still to be placed.
STEP = 12
BITS = 60


def _prefix(code: Column, bits: Column | int) -> Column:
    """The first bits of a hash as text, such as 0110."""
    return F.substr(code, F.lit(1), F.lit(bits) if isinstance(bits, int) else bits)


def directory(sizes: DataFrame, limit: int) -> DataFrame:
    """`shard, shard_bytes` for `sizes(code, bytes)`: the shortest prefixes
    whose documents fit the limit, and full codes that do not."""
    done, left, at = None, sizes, 0
    while at < BITS:
        deep = min(at + STEP, BITS)
        cells = left.groupBy(_prefix(F.col("code"), deep).alias("cell")).agg(F.sum("bytes").alias("bytes"))
        # Totals of every prefix between the last pass and this one.
        nodes = (cells.select(F.explode(F.sequence(F.lit(at), F.lit(deep))).alias("depth"), "cell", "bytes")
                 .groupBy(_prefix(F.col("cell"), F.col("depth")).alias("shard"))
                 .agg(F.sum("bytes").alias("shard_bytes")))
        nodes = materialize(nodes)
        fits = nodes.where(F.col("shard_bytes") <= limit)
        over = nodes.where(F.col("shard_bytes") > limit)
        # A shard fits, and the one it was split from did not.
        parent = over.select(F.col("shard").alias("parent"))
        new = fits.join(parent, _prefix(F.col("shard"), F.length("shard") - 1) == F.col("parent"), "left_semi")
        if at == 0:
            new = new.unionByName(fits.where(F.col("shard") == ""))
        done = new if done is None else done.unionByName(new)
        rest = over.where(F.length("shard") == deep)
        at = deep
        if at == BITS:
            return done.unionByName(rest)
        if rest.isEmpty():
            return done
        left = materialize(left.join(rest.select("shard"), _prefix(F.col("code"), deep) == F.col("shard"),
                                     "left_semi"))
    return done


def shard_documents(docs: DataFrame, limit: int = 64 << 20) -> DataFrame:
    """`docs` with the shard of every document.

    Takes `doc_id` and `text`. Adds `doc_bytes` (UTF-8 bytes of the text, 0 for
    NULL), `shard` (its hash prefix; empty when everything fits one shard),
    `volume` (from 0; above 0 only where rows with equal hashes exceed the
    limit together) and `shard_bytes` (of the volume). No volume exceeds
    `limit`, except one that holds a single document that does. Repeated rows,
    and rows without doc_id, are placed like any other. Columns of `docs` named
    like the added ones are replaced.
    """
    docs = docs.drop("doc_bytes", "shard", "volume", "shard_bytes")
    code = F.substr(F.lpad(F.bin(F.xxhash64("doc_id", "text")), 64, "0"), F.lit(1), F.lit(BITS))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    sizes = materialize(docs.select(code.alias("code"), size.alias("bytes"))
                        .groupBy("code", "bytes").agg(F.count(F.lit(1)).alias("n"))
                        .select("code", (F.col("bytes") * F.col("n")).alias("bytes")))
    shards = materialize(directory(sizes, limit))
    depths = [r[0] for r in shards.select(F.length("shard")).distinct().orderBy(F.length("shard")).collect()]
    # A document looks its prefixes of the existing lengths up; one of them is a shard.
    placed = (sizes.select("code").distinct()
              .select("code", F.explode(F.array(*[_prefix(F.col("code"), d) for d in depths])
                                        if depths else F.lit([]).cast("array<string>")).alias("shard"))
              .join(shards, "shard"))
    rows = docs.select("*", code.alias("_code"), size.alias("doc_bytes")).join(
        placed.withColumnRenamed("code", "_code"), "_code")
    full = F.greatest(F.floor(F.lit(limit) / F.greatest("doc_bytes", F.lit(1))), F.lit(1))
    within = F.col("shard_bytes") <= limit
    settled = rows.where(within).withColumn("volume", F.lit(0).cast("long"))
    # Equal rows have equal sizes, so counting them fills volumes exactly.
    nth = F.row_number().over(Window.partitionBy("_code").orderBy("doc_bytes")) - 1
    overflow = (rows.where(~within).withColumn("volume", F.floor(nth / full))
                .withColumn("shard_bytes", F.sum("doc_bytes").over(Window.partitionBy("_code", "volume"))))
    return settled.unionByName(overflow).select(*docs.columns, "doc_bytes", "shard", "volume", "shard_bytes")


def write_shards(docs: DataFrame, path: str, limit: int = 64 << 20) -> None:
    """Write documents as one Parquet folder per shard and volume."""
    placed = shard_documents(docs, limit).drop("doc_bytes", "shard_bytes")
    placed.repartition("shard", "volume").write.partitionBy("shard", "volume").parquet(path)
