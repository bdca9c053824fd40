"""Ordered computations: latest-row-wins, positions within a group, ranks, streaks and top-k.

Positions and running sums over a large group are computed without sending the
group to one task: rows are cut into ranges of the ordering column (range
bounds from one approximate-quantile pass), each (group, range) block is
numbered on its own, and per-block counts — a table of groups times ranges —
give each block its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], count_as: str | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (later fields break ties).

    A hash aggregate with ``max(struct(...))``, so rows are combined map-side
    before the shuffle and a hot key never gathers its rows in one task.
    """
    others = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])).alias("__best")
    aggs = [best] + ([F.count(F.lit(1)).alias(count_as)] if count_as else [])
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"__best.{c}").alias(c) for c in df.columns if c not in keys]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple, combined map-side like ``latest_per_key``."""
    others = [c for c in df.columns if c not in keys and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])).alias("__best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(k) for k in keys], *[F.col(f"__best.{c}").alias(c) for c in df.columns if c not in keys])


def range_bounds(df: DataFrame, split: Column, buckets: int) -> list:
    """Approximate quantile cut points of ``split`` (at most ``buckets - 1`` distinct values)."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(split, probs, 10000).alias("q")).first()
    qs = row["q"] if row and row["q"] is not None else []
    return sorted(set(q for q in qs if q is not None))


def sampled_bounds(df: DataFrame, split: str, buckets: int = 64, per_bucket: int = 30) -> list:
    """Cut points for a column of any ordered type, from a random sample of ``buckets * per_bucket`` rows."""
    sample = df.where(F.col(split).isNotNull()).select(split).orderBy(F.rand()).limit(buckets * per_bucket)
    return sorted({r[0] for r in sample.collect()})[per_bucket::per_bucket]


def bucket_of(split: Column, bounds: list) -> Column:
    """The number of ``bounds`` up to ``split``, so buckets follow its order."""
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(b) for b in bounds])
    return F.size(F.filter(arr, lambda b: b <= split)).cast("int")


def ordered_position(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], split: Column, buckets: int = 64, name: str = "position"
) -> DataFrame:
    """Numbers rows 1, 2, ... within each key by ``order`` (which must make rows unique).

    ``split`` is a numeric expression that does not decrease along ``order``
    (for example the first ordering column as a number). Equal ``split`` values
    share a block, so ties in the ordering are resolved inside one block.
    """
    bounds = range_bounds(df, split, buckets)
    blocked = df.withColumn("__blk", bucket_of(split, bounds))
    inner = Window.partitionBy(*keys, "__blk").orderBy(*order)
    numbered = blocked.withColumn("__local", F.row_number().over(inner))
    counts = blocked.groupBy(*keys, "__blk").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*keys).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    # The offsets have one row per (group, block); adaptive execution broadcasts them at run time when small.
    joined = numbered.join(offsets, [*keys, "__blk"], "inner") if keys else numbered.join(offsets, ["__blk"], "inner")
    return joined.withColumn(name, (F.col("__off") + F.col("__local")).cast("bigint")).drop("__blk", "__local", "__off")


def global_running_sum(df: DataFrame, order: str, value: str, name: str, buckets: int = 64,
                       inclusive: bool = False) -> DataFrame:
    """Running sum of ``value`` in ascending ``order`` over the whole table, computed block-wise."""
    bounds = range_bounds(df, F.col(order).cast("double"), buckets)
    blocked = df.withColumn("__blk", bucket_of(F.col(order).cast("double"), bounds))
    frame_end = Window.currentRow if inclusive else -1
    inner = Window.partitionBy("__blk").orderBy(order).rowsBetween(Window.unboundedPreceding, frame_end)
    local = blocked.withColumn("__local", F.coalesce(F.sum(value).over(inner), F.lit(0)))
    totals = blocked.groupBy("__blk").agg(F.sum(value).alias("__t"))
    before = Window.orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)  # one row per block
    offsets = totals.withColumn("__off", F.coalesce(F.sum("__t").over(before), F.lit(0))).drop("__t")
    return (local.join(F.broadcast(offsets), "__blk")
            .withColumn(name, F.col("__off") + F.col("__local")).drop("__blk", "__local", "__off"))


def rank_in_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], dense: bool = True,
                  name: str = "rank") -> DataFrame:
    """Rank (dense by default) within each key group."""
    w = Window.partitionBy(*keys).orderBy(*order)
    fn = F.dense_rank() if dense else F.rank()
    return df.withColumn(name, fn.over(w).cast("int"))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k.

    Spark plans ``row_number() <= k`` as a window group limit that keeps only k
    rows per group in each partition before the shuffle, so a hot group ships
    at most k rows per partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k).withColumn(name, F.col(name).cast("int"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The ``k`` first rows overall, numbered 1..k (planned as a take-ordered over partial top-k)."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)  # at most k rows
    return top.withColumn(name, F.row_number().over(w).cast("int"))


def consecutive_day_streaks(df: DataFrame, key: str, day: str, min_days: int = 1) -> DataFrame:
    """Maximal runs of consecutive calendar days per key, with at least ``min_days`` days.

    Days are made distinct per key first, so a key's window holds at most one
    row per calendar day of the data's span, whatever its row count.
    """
    days = df.select(key, day).distinct()
    w = Window.partitionBy(key).orderBy(day)
    grouped = days.withColumn("__grp", F.date_sub(F.col(day), F.row_number().over(w).cast("int")))
    runs = grouped.groupBy(key, "__grp").agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))
    runs = runs.withColumn("n_days", (F.datediff("last_day", "first_day") + 1).cast("int"))
    return runs.where(F.col("n_days") >= min_days).select(key, "first_day", "last_day", "n_days")
