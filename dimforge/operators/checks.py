"""Data-quality checks. Each returns its violations as a DataFrame; an empty
result means the check passes. Only counts ever need to reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions.columns import money


def unique_violations(df: DataFrame, column: str, count_name: str = "n_records") -> DataFrame:
    """Non-NULL values of `column` held by more than one row."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows whose `column` is NULL, with all their columns."""
    return df.where(F.col(column).isNull())


def accepted_values_violations(df: DataFrame, column: str, accepted: Sequence[str],
                               count_name: str = "n_records") -> DataFrame:
    """Distinct non-NULL values outside `accepted` (case-sensitive) and their
    row counts; NULL passes."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
            .groupBy(column).agg(F.count(F.lit(1)).alias(count_name)))


def unique_combination_violations(df: DataFrame, columns: Sequence[str],
                                  count_name: str = "n_records") -> DataFrame:
    """Combinations of `columns` held by more than one row; NULLs group together."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def total(df: DataFrame, value: str | Column, where: Column | None = None) -> DataFrame:
    """One-row DataFrame with the exact ungrouped sum of an amount (NULL on
    empty input)."""
    src = df if where is None else df.where(where)
    v = F.col(value) if isinstance(value, str) else value
    return src.agg(F.sum(money(v)).alias("total"))


def totals_match(left: DataFrame, left_value: str, right: DataFrame, right_value: str,
                 left_name: str, right_name: str, tolerance: float = 0.01,
                 right_filter: Column | None = None, strict: bool = False) -> DataFrame:
    """Reconcile two totals: one row (left total, right total, difference) when
    both are non-NULL and differ by more than `tolerance`, else no rows.

    Totals are summed and compared as decimals, so the size of the totals does
    not blur the difference. With `strict`, a NULL total counts as 0 instead of passing. The two
    one-row totals are combined by a union and a global aggregate, not a
    cross join.
    """
    a = total(left, left_value).select(F.col("total").alias("_a"),
                                       F.lit(None).cast("decimal(38,2)").alias("_f"))
    f = total(right, right_value, right_filter).select(
        F.lit(None).cast("decimal(38,2)").alias("_a"), F.col("total").alias("_f"))
    both = a.unionByName(f).agg(F.max("_a").alias(left_name), F.max("_f").alias(right_name))
    if strict:
        both = both.select(F.coalesce(F.col(left_name), F.lit(0)).alias(left_name),
                           F.coalesce(F.col(right_name), F.lit(0)).alias(right_name))
    diff = F.abs(F.col(left_name) - F.col(right_name))
    return (both.where(diff > F.lit(Decimal(str(tolerance))))
            .select(F.col(left_name).cast("double").alias(left_name),
                    F.col(right_name).cast("double").alias(right_name),
                    diff.cast("double").alias("difference")))
