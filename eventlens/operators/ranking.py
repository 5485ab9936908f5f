"""Top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered 1..k in ``rank_col``.

    ``order`` must be a total order within a group (add the key as a tie-breaker). A
    ``row_number() <= k`` filter is planned as a group limit that also runs before the shuffle,
    so each task forwards at most ``k`` rows per group and a hot group cannot flood one task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_counts(df: DataFrame, group_col: str, count_col: str, key_col: str, k: int) -> DataFrame:
    """The ``k`` keys with the largest counts of each group, like :func:`top_k`; equal counts go to the smaller key.

    Sorting the counts of all keys costs more than counting them. Here each group's ``k``-th largest count is found
    first, from how often each count occurs, and only keys that reach it are sorted. ``df`` is evaluated twice up to
    its last shuffle. One row per group is broadcast, so groups should be few, such as windows of time.
    """
    larger = Window.partitionBy(group_col).orderBy(F.col(count_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    often = df.groupBy(group_col, count_col).agg(F.count("*").alias("_n")).withColumn("_above", F.sum("_n").over(larger))
    least = often.where(F.coalesce("_above", F.lit(0)) < k).groupBy(group_col).agg(F.min(count_col).alias("_least"))
    reached = df.join(F.broadcast(least), group_col).where(F.col(count_col) >= F.col("_least")).drop("_least")
    return top_k(reached, [group_col], [F.col(count_col).desc(), F.col(key_col).asc()], k)
