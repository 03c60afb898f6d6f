"""Compare the rows of a group with each other inside tasks of bounded size.

A group of any size is cut into blocks by a hash. Every pair of blocks is one
piece of work, so two rows of a group always meet, no task holds more than
two blocks, and the pairs themselves are never rows of a table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_block_pairs(df: DataFrame, key: str, spread_by: Column, most: int,
                   weight: Column | None = None) -> DataFrame:
    """Deal the rows of each `key` to block pairs.

    Blocks hold about `most` rows (or that much `weight`). Adds `block`, the
    row's own block, and `work`, a number for the block pair; a row is
    repeated once for every block of its group. Rows are returned partitioned
    and sorted by `work`, ready for `per_group`.
    """
    size = F.count(F.lit(1)) if weight is None else F.sum(weight)
    large = (df.groupBy(F.col(key).alias("_key")).agg(size.alias("_size"))
             .where(F.col("_size") > most)
             .select("_key", F.ceil(F.col("_size") / most).cast("int").alias("_blocks")))
    n = F.coalesce("_blocks", F.lit(1))
    other = F.explode(F.sequence(F.lit(0), n - 1)).alias("_other")
    return (df.join(large, F.col(key) == F.col("_key"), "left")
            .withColumn("block", F.pmod(F.xxhash64(spread_by, F.lit(7)), n).cast("int"))
            .select("*", other)
            # Rows of one block meet in their own piece of work alone.
            .withColumn("work", F.xxhash64(key, F.least("block", "_other"),
                                           F.greatest("block", "_other")))
            .drop("_key", "_blocks", "_other")
            .repartition("work").sortWithinPartitions("work"))


def per_group(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut batches sorted by the integer column `key` into one table per value."""
    waiting: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(keys)) + 1
        bounds = [0, *cuts.tolist(), len(keys)]
        for a, b in zip(bounds[:-1], bounds[1:]):
            if waiting and keys[a] != current:
                yield pa.Table.from_batches(waiting)
                waiting = []
            current = keys[a]
            waiting.append(batch.slice(a, b - a))
    if waiting:
        yield pa.Table.from_batches(waiting)


def linked_to_first(sets: list[np.ndarray],
                    links: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of some sorted sets, the number of the first set that a chain
    of links reaches.

    `links(i, others, shared)` says which of `others` set i links with, given
    how many elements each shares with it. Sets already reached are not
    compared again, so a dense group costs little more than its size.
    """
    n = len(sets)
    lengths = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(n), lengths)
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    begin = np.flatnonzero(new)
    stop = np.append(begin[1:], len(values))
    number = np.empty(len(values), np.int64)
    number[order] = np.cumsum(new) - 1
    holders = owner[order]
    at = np.concatenate(([0], np.cumsum(lengths)))
    first = np.full(n, -1)
    for root in range(n):
        if first[root] >= 0:
            continue
        first[root] = root
        queue = [root]
        while queue:
            i = queue.pop()
            mine = number[at[i]:at[i + 1]]
            a, size = begin[mine], stop[mine] - begin[mine]
            steps = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            shared = np.bincount(holders[np.repeat(a, size) + steps], minlength=n)
            others = np.flatnonzero((first < 0) & (shared > 0))
            if len(others):
                reached = others[links(i, others, shared[others])]
                first[reached] = root
                queue.extend(reached.tolist())
    return first
