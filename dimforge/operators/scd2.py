"""Type 2 slowly changing dimension operators.

A change log holds only start dates. `scd2_intervals` turns it into closed
day intervals: a version ends the day before the next version of the same
key starts, and the last version is open (NULL end) and current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def scd2_intervals(log: DataFrame, key: str = "crm_id", start: str = "valid_from",
                   tie_order: tuple[str, ...] = ("tier",), end: str = "valid_to",
                   current: str = "is_current") -> DataFrame:
    """Add `end` and `current` columns to a start-date change log.

    One output row per input row; repeats are kept. Rows of one key tied on
    the same start date are ordered among themselves by `tie_order`
    (ascending, NULL first); all but the last of them get an empty interval
    (end = start - 1 day) and only the last carries the real end.

    Plan: the distinct start dates of a key are collapsed first
    (partial aggregation), and the "next start" window runs over those
    distinct dates, so a key with very many log rows only contributes its
    number of distinct days to one window partition. The tie ranking runs on
    (key, start), which shares that shuffle.
    """
    starts = (log.where(F.col(start).isNotNull())
              .groupBy(key, start).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_next", F.lead(start).over(
                  Window.partitionBy(key).orderBy(start)))
              .select(key, start, "_next"))
    tie_window = Window.partitionBy(key, start).orderBy(
        *[F.col(c).asc_nulls_first() for c in tie_order])
    ranked = (log
              .withColumn("_tie", F.row_number().over(tie_window))
              .withColumn("_ties", F.count(F.lit(1)).over(Window.partitionBy(key, start))))
    joined = ranked.join(starts, [key, start], "left")
    last_of_day = F.col("_tie") == F.col("_ties")
    end_col = F.when(last_of_day, F.date_sub(F.col("_next"), 1)).otherwise(
        F.date_sub(F.col(start), 1))
    return (joined
            .withColumn(end, end_col)
            .withColumn(current, F.col(end).isNull())
            .drop("_tie", "_ties", "_next"))
