"""Interleave data sources so that every stretch of the stream has the target
weights, by proportionate fair (Pfair) scheduling.

Each source is cut into blocks of equal size. Block k of a source with weight
w may not come before slot floor(k/w) and is due by slot ceil((k+1)/w); taking
the released block with the earliest deadline at every slot meets all of
these, so no source is ever a whole block ahead of or behind its weight.
Releases and deadlines follow from the weights as given, in whole numbers, so
nothing adds up however long the stream is. The schedule takes a few
microseconds for each block, not for each document, and is written to a table
as it grows, so memory does not depend on its length.

When a source runs out, the others share its slots in proportion to their
weights, in a new phase. No document is repeated, dropped or moved between
sources.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.session import materialize

#: Parts that the weights of a phase are measured in.
PARTS = 1 << 62
#: Runs that a source is cut into for its running total.
RUNS = 4096
#: Blocks whose slots share a row of the schedule.
ROW = 1024
#: Rows of the schedule that are held in memory before they are written.
WRITTEN = 8192


def schedule(blocks: dict[str | None, int], weights: dict[str | None, float]
             ) -> Iterator[tuple[str | None, int, array]]:
    """The slot of every block of each source, earliest deadline first.

    Yields `source, row, slots` whenever ROW blocks of a source have theirs, and
    what is left when it ends, so that no more than a row for each source waits.
    """
    left = {s: n for s, n in blocks.items() if n > 0}
    waiting = {s: array("q") for s in left}
    rows = dict.fromkeys(left, 0)
    slot = 0
    while left:
        active = sorted(left, key=lambda s: (s is None, s))
        heaviest = max(weights[s] for s in active)
        shares = [weights[s] / heaviest for s in active]
        parts = [max(1, int(x / sum(shares) * PARTS)) for x in shares]
        whole = sum(parts)
        own, due = [waiting[s] for s in active], [left[s] for s in active]
        start, done = slot, [0] * len(active)
        # A source has one block at a time, either released or still to come.
        released = [(-(-whole // n), i) for i, n in enumerate(parts)]
        heapq.heapify(released)
        coming: list[tuple[int, int]] = []
        while True:
            while coming and coming[0][0] <= slot - start:
                i = heapq.heappop(coming)[1]
                heapq.heappush(released, (-(-(done[i] + 1) * whole // parts[i]), i))
            i = heapq.heappop(released)[1]
            own[i].append(slot)
            slot += 1
            done[i] += 1
            if len(own[i]) == ROW or done[i] == due[i]:
                s = active[i]
                yield s, rows[s], own[i]
                rows[s] += 1
                waiting[s] = own[i] = array("q")
                if done[i] == due[i]:
                    break
            heapq.heappush(coming, (done[i] * whole // parts[i], i))
        left = {s: n - d for s, n, d in zip(active, due, done) if n > d}


def _stored(spark: SparkSession, rows: Iterator[tuple[str | None, int, array]]) -> DataFrame:
    """`_source, _row, _slots`: the schedule, written while it is made."""
    parts = []
    while (some := list(islice(rows, WRITTEN))) or not parts:
        source, row, slots = zip(*some) if some else ((), (), ())
        ends = np.cumsum([0, *map(len, slots)]).astype(np.int32)
        values = pa.array(np.concatenate(slots) if slots else [], pa.int64())
        parts.append(materialize(spark.createDataFrame(pa.table({
            "_source": pa.array([None if s is None else str(s) for s in source], pa.string()),
            "_row": pa.array(row, pa.int64()), "_slots": pa.ListArray.from_arrays(pa.array(ends), values)}))))
    return reduce(DataFrame.unionAll, parts)


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None,
                block_bytes: int = 65_536) -> DataFrame:
    """`docs` with its place in the mixed stream: sort by `mix_slot, mix_offset`.

    `weights` names a positive weight for every value of `source`, NULL
    included if it occurs; by default a source weighs the square root of its
    bytes, which raises small sources. Adds `mix_block` (number of the
    document's first block within its source), `mix_slot` and `mix_offset`
    (bytes of the block before the document). Within a source documents come
    in hashed order. A document longer than a block fills the next ones too;
    NULL and empty texts count as one byte. Repeated rows all get a place.
    Columns of `docs` with the names of the added ones are replaced.
    """
    docs = docs.drop("mix_block", "mix_slot", "mix_offset")
    order = F.xxhash64("doc_id", F.length("text"))
    sized = docs.select("*", F.greatest(F.coalesce(F.octet_length("text"), F.lit(0)), F.lit(1))
                        .cast("long").alias("_bytes"), order.alias("_order"))
    sized = sized.withColumn("_run", F.shiftrightunsigned("_order", 64 - (RUNS.bit_length() - 1)))
    runs = sized.groupBy("source", "_run").agg(F.sum("_bytes").alias("_total"))
    before = runs.select(F.col("source").alias("_s"), F.col("_run").alias("_r"), F.coalesce(
        F.sum("_total").over(Window.partitionBy("source").orderBy("_run")
                             .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    totals = {r["source"]: r["n"] for r in
              runs.groupBy("source").agg(F.sum("_total").alias("n")).collect()}
    weights = weights or {s: n ** 0.5 for s, n in totals.items()}
    if missing := set(totals) - set(weights):
        raise ValueError(f"no weight for sources {missing}")
    table = _stored(docs.sparkSession, schedule({s: -(-n // block_bytes) for s, n in totals.items()}, weights))
    within = F.sum("_bytes").over(Window.partitionBy("source", "_run").orderBy("_order", "doc_id")
                                  .rowsBetween(Window.unboundedPreceding, -1))
    placed = (sized.withColumn("_within", F.coalesce(within, F.lit(0)))
              .join(before, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_run") == F.col("_r")))
              .withColumn("_at", F.col("_before") + F.col("_within"))
              .withColumn("mix_block", F.floor(F.col("_at") / block_bytes)))
    slot = F.element_at("_slots", (F.col("mix_block") % ROW + 1).cast("int"))
    return (placed.join(table, F.col("source").cast("string").eqNullSafe(F.col("_source"))
                        & (F.floor(F.col("mix_block") / ROW) == F.col("_row")))
            .select(*docs.columns, "mix_block", slot.alias("mix_slot"),
                    (F.col("_at") % block_bytes).alias("mix_offset")))
