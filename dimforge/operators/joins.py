"""Join operators: as-of (interval) join, null-aware anti join, a left
join that keeps NULL keys out of the shuffle, and salting of hot keys.

None of these broadcasts a side whose size grows with the data; Spark's
adaptive execution may still turn a join into a broadcast at run time when
the measured shuffle size is under `spark.sql.adaptive.autoBroadcastJoinThreshold`,
and splits skewed partitions of the preserved (left) side. Keys known to
be hot are salted explicitly (`salt_hot_keys`, `salted_join`).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def left_join_skip_null_keys(left: DataFrame, right: DataFrame, left_key: str,
                             right_key: str | None = None) -> DataFrame:
    """Left outer equi join that spreads left rows with a NULL key.

    A NULL key never matches, yet a plain left join shuffles all such rows
    into one partition; when many rows lack a key (orders without a customer
    version, say) that partition is a hot spot. A second join key, which is 0
    for every row with a key and a hash of the row otherwise, deals them out
    without evaluating the left side twice. Output columns are the left
    columns followed by the right columns (without the right key when both
    keys have the same name).
    """
    right_key = right_key or left_key
    hashed = [F.col(f.name) for f in left.schema.fields if not isinstance(f.dataType, T.MapType)]
    keyed = left.withColumn("_spread", F.when(
        F.col(left_key).isNull(), F.xxhash64(*hashed)).otherwise(F.lit(0)))
    other = right.select(F.col(right_key).alias("_right_key"),
                         F.when(F.col(right_key).isNull(), 1).otherwise(0).cast("long").alias("_zero"),
                         *[c for c in right.columns if c != right_key])
    joined = keyed.join(other, (F.col(left_key) == F.col("_right_key"))
                        & (F.col("_spread") == F.col("_zero")), "left")
    found = [F.col("_right_key").alias(c) if c == right_key else F.col(c)
             for c in right.columns if c != right_key or right_key != left_key]
    return joined.select(*left.columns, *found)


def hot_keys(df: DataFrame, key: str, support: float | None = None) -> dict:
    """Keys that hold more than `support` of the rows of `df`, each with the
    number of tasks to spread it over, so that none gets more than that share.

    `support` is one shuffle partition's share of the rows, and 1 % at most.
    One pass of Spark's top-k sketch (map-side, no shuffle of rows) finds the
    keys and their approximate counts. There are fewer than 1/support of them,
    and their tasks add up to at most 2/support, however large the data.
    """
    if support is None:
        support = min(0.01, 1 / int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    k = math.ceil(1 / support)
    found = df.select(F.col(key).alias("_k")).where("_k is not null").agg(
        F.expr(f"approx_top_k(_k, {k}, {8 * k})").alias("top"), F.count("_k").alias("rows")).first()
    share = support * found["rows"]
    return {item: 2 ** math.ceil(math.log2(count / share))
            for item, count in found["top"] or [] if count > share}


def _tasks(key: str, hot: dict) -> Column:
    """Over how many tasks the rows of a key spread: 1 unless it is hot."""
    found = F.when(F.lit(False), 1)
    for n in sorted(set(hot.values())):
        found = found.when(F.col(key).isin([k for k, tasks in hot.items() if tasks == n]), n)
    return found.otherwise(1)


def salt_hot_keys(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  hot: dict, spread_by: str) -> tuple[DataFrame, DataFrame]:
    """Add a `_salt` column to both sides so that rows of the keys in `hot`
    spread over as many join tasks as it says.

    Left rows of a hot key get a salt from a hash of `spread_by`; right rows
    of a hot key are repeated once per salt value (hot keys have few right
    rows, e.g. the versions of one customer). Other keys get salt 0, so the
    join on (key, _salt) returns exactly the rows of the join on key.
    """
    if not hot:
        return (left.withColumn("_salt", F.lit(0)), right.withColumn("_salt", F.lit(0)))
    salted_left = left.withColumn(
        "_salt", F.pmod(F.xxhash64(F.col(spread_by)), _tasks(left_key, hot)).cast("int"))
    salted_right = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), _tasks(right_key, hot) - 1)))
    return salted_left, salted_right


def salted_join(left: DataFrame, right: DataFrame, key: str, how: str, spread_by: str,
                support: float | None = None, hot: dict | None = None,
                detect_on: DataFrame | None = None) -> DataFrame:
    """Equi join on `key` (same name on both sides) that salts the keys
    holding more than `support` of the left rows, as found by `hot_keys`.

    Use it where the left side is large and a few keys may hold a big share
    of it while the right side has few rows per key. Returns the same rows
    as `left.join(right, key, how)`. Hot keys can be given (`hot`) or found
    on a cheaper DataFrame with the same key distribution (`detect_on`, for
    instance the raw table under a deduplicating aggregation).
    """
    if hot is None:
        hot = hot_keys(detect_on if detect_on is not None else left, key, support)
    if not hot:
        return left.join(right, key, how)
    salted_left, salted_right = salt_hot_keys(left, right, key, key, hot, spread_by)
    return salted_left.join(salted_right, [key, "_salt"], how).drop("_salt")


def point_in_time_join(facts: DataFrame, versions: DataFrame, fact_key: str,
                       version_key: str, at: Column, valid_from: str,
                       valid_to: str, spread_by: str, bypass: str | None = None,
                       hot: dict | None = None) -> DataFrame:
    """Left as-of join: each fact row meets every version of its key that is
    valid at `at` (closed interval, NULL end open), or a row with NULL
    version columns when none is.

    `bypass` names a boolean column of `versions`; rows where it is true
    match on the key alone (guest rows that carry no interval).

    The key equality stays outside the OR of the residual, so Spark plans an
    equi join (sort-merge or hash) with a filter rather than a nested loop.
    Fact rows with a NULL key match nothing and are dealt out by a hash of
    `spread_by`. So are the rows of the keys in `hot`, over several tasks, so a
    key holding a large share of the facts does not land in one.
    """
    facts_s, versions_s = salt_hot_keys(facts, versions, fact_key, version_key, hot or {}, spread_by)
    facts_s = facts_s.withColumn("_salt", F.when(
        F.col(fact_key).isNull(), F.xxhash64(F.col(spread_by))).otherwise(F.col("_salt")))
    v = versions_s.alias("_v")
    f = facts_s.alias("_f")
    in_interval = (at >= F.col(f"_v.{valid_from}")) & (
        F.col(f"_v.{valid_to}").isNull() | (at <= F.col(f"_v.{valid_to}")))
    if bypass is not None:
        in_interval = F.col(f"_v.{bypass}") | in_interval
    joined = f.join(v, (F.col(f"_f.{fact_key}") == F.col(f"_v.{version_key}"))
                    & (F.col("_f._salt") == F.col("_v._salt")) & in_interval, "left")
    return joined.select(*[F.col(f"_f.{c}").alias(c) for c in facts.columns],
                         *[F.col(f"_v.{c}").alias(f"v_{c}") for c in versions.columns])


def null_aware_anti_join(candidates: DataFrame, excluded: DataFrame, key: str,
                         excluded_key: str | None = None) -> DataFrame:
    """`candidates.key NOT IN (SELECT excluded_key FROM excluded)`.

    SQL's NOT IN yields nothing when the subquery holds a NULL, and nothing
    for a NULL candidate. Spark plans a null-aware NOT IN by broadcasting the
    whole subquery; here the set difference is a shuffled left anti join and
    the NULL guard is a single scalar probe (`limit(1)`), so no side of
    unbounded size is broadcast.
    """
    excluded_key = excluded_key or key
    has_null = len(excluded.where(F.col(excluded_key).isNull()).select(
        F.lit(1)).limit(1).take(1)) > 0
    if has_null:
        return candidates.where(F.lit(False))
    ref = excluded.select(F.col(excluded_key).alias("_ref_key")).where(
        F.col("_ref_key").isNotNull())
    return (candidates.where(F.col(key).isNotNull())
            .join(ref, F.col(key) == F.col("_ref_key"), "left_anti"))


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast hint for a side whose row count is bounded by construction
    (a calendar built from two dates, a top-k list, a one-row total).

    The caller passes the bound it relies on; it must not grow with the data.
    """
    if max_rows > 5_000_000:
        raise ValueError("refusing to broadcast a side bounded only above 5M rows")
    return F.broadcast(df)

