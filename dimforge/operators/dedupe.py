"""Keep one row per key.

`first_per_key` picks, for each key, the row with the smallest ordering
value (ties broken by the remaining columns, so the choice is
deterministic). It is an aggregation of `min(struct(...))`, which Spark
combines map-side: a key repeated millions of times is reduced before the
shuffle, unlike a `row_number()` window that gathers the key in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  descending: bool = False) -> DataFrame:
    """One row per `keys`: the row with the smallest (or, with `descending`,
    largest) `order` columns, all columns kept in their original order."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest]).alias("_row")
    pick = F.max if descending else F.min
    reduced = df.groupBy(*keys).agg(pick(packed).alias("_row"))
    return reduced.select(*[F.col(k) for k in keys],
                          *[F.col(f"_row.{c}").alias(c) for c in list(order) + rest]
                          ).select(*df.columns)
