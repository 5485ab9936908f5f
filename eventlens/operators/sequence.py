"""Ordered per-key sequences that stay distributed when one key is huge.

Detectors compare each event with the previous event of the same key, or keep running totals
per key. Written as a window partitioned by the key, all rows of a hot key (one sensor, one
bot) land in a single task. Here each key is additionally cut into time buckets:

* the window runs per ``(key, bucket)``, so a hot key is spread over many tasks;
* a small per-``(key, bucket)`` summary (last row, bucket totals) is carried forward with a
  window over buckets, which is bounded by the time span, not by the row count;
* the carry is joined back on ``(key, bucket)``, the same partitioning as the row window, so
  the large side is shuffled once.

``bucket`` is any Column that is non-decreasing in the order (typically ``time div width``).
Finer buckets split hot keys further at the price of a larger summary table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_seq_bucket"
_SHIFT = "18446744073709551616"  # 2**64
_OFFSET = "9223372036854775808"  # 2**63


def order_key(order: Sequence[str]) -> Column:
    """One sortable numeric key for an order of one or two BIGINT columns.

    Two columns ``(a, b)`` pack exactly into ``a * 2**64 + (b + 2**63)`` as DECIMAL(38,0) for
    ``|a| < 5e18`` (any epoch time). A numeric key keeps ``max_by`` / ``min_by`` on hash
    aggregation; an ordering struct would fall back to sort-based aggregation.
    """
    order = list(order)
    if len(order) == 1:
        return F.col(order[0])
    if len(order) == 2:
        a, b = order
        return F.expr(f"cast(`{a}` as decimal(38,0)) * cast({_SHIFT} as decimal(38,0)) "
                      f"+ (cast(`{b}` as decimal(38,0)) + cast({_OFFSET} as decimal(38,0)))")
    return F.struct(*[F.col(o) for o in order])


def with_history(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, previous: Sequence[str] = (),
                 sums: Mapping[str, Column] | None = None, first: Sequence[str] = (), latest: Sequence[str] = ()) -> DataFrame:
    """Add what came before each row of its key, with one shuffle of the rows for all of it:

    * ``prev_<c>`` for each ``c`` in ``previous``: the value on the row before, NULL on the first row;
    * one column per entry of ``sums``: the running sum of its expression up to and including the row,
      NULL while it has met only NULLs;
    * ``first_<c>`` for each ``c`` in ``first``: the value on the key's first row;
    * ``latest_<c>`` for each ``c`` in ``latest``: the last value that is not NULL, up to and including the row.

    ``order`` lists ascending column names forming a total order within a key. Keys must not be NULL. Sum exact
    types (integers, decimals), so that the result does not depend on the order of additions.
    """
    keys, order, sums = list(keys), list(order), dict(sums or {})
    values = {n: f"_sum{i}" for i, n in enumerate(sums)}
    rows = df.withColumns({_B: bucket, **{v: sums[n] for n, v in values.items()}}).repartition(*keys, _B)
    key = order_key(order)
    last = [F.max_by(c, key).alias(f"_last{i}") for i, c in enumerate(previous)]
    start = [F.min_by(c, key).alias(f"_first{i}") for i, c in enumerate(first)]
    recent = [F.max_by(c, F.when(F.col(c).isNotNull(), key)).alias(f"_latest{i}") for i, c in enumerate(latest)]
    summary = rows.groupBy(*keys, _B).agg(F.count("*").alias("_rows"), *last, *start, *recent, *[F.sum(v).alias(v) for v in values.values()])
    in_key = Window.partitionBy(*keys).orderBy(_B)
    earlier = in_key.rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys, _B, *[F.lag(f"_last{i}").over(in_key).alias(f"_last{i}") for i in range(len(previous))],
        *[F.first(f"_first{i}").over(in_key).alias(f"first_{c}") for i, c in enumerate(first)],
        *[F.last(f"_latest{i}", ignorenulls=True).over(earlier).alias(f"_latest{i}") for i in range(len(latest))],
        *[F.sum(v).over(earlier).alias(f"{v}_before") for v in values.values()])
    in_bucket = Window.partitionBy(*keys, _B).orderBy(*order)
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({
        "_place": F.row_number().over(in_bucket), **{f"prev_{c}": F.lag(c).over(in_bucket) for c in previous},
        **{f"latest_{c}": F.last(c, ignorenulls=True).over(upto) for c in latest},
        **{f"{v}_here": F.sum(v).over(upto) for v in values.values()}})
    out = rows.join(carry, [*keys, _B], "left")
    out = out.withColumns({f"prev_{c}": F.when(F.col("_place") == 1, F.col(f"_last{i}")).otherwise(F.col(f"prev_{c}"))
                           for i, c in enumerate(previous)}) if previous else out
    out = out.withColumns({f"latest_{c}": F.coalesce(f"latest_{c}", f"_latest{i}") for i, c in enumerate(latest)}) if latest else out
    for n, v in values.items():
        here, before = F.col(f"{v}_here"), F.col(f"{v}_before")
        total = F.coalesce(here, F.lit(0)) + F.coalesce(before, F.lit(0))
        out = out.withColumn(n, F.when(here.isNotNull() | before.isNotNull(), total).cast(rows.schema[f"{v}_here"].dataType))
    return out.drop(_B, "_place", *[f"_last{i}" for i in range(len(previous))], *[f"_latest{i}" for i in range(len(latest))],
                    *[v + end for v in values.values() for end in ("", "_here", "_before")])


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str], bucket: Column) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``cols``; see :func:`with_history`."""
    return with_history(df, keys, order, bucket, previous=cols)


def with_running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[str], sums: Mapping[str, Column], bucket: Column) -> DataFrame:
    """Add the running sums of the expressions in ``sums``; see :func:`with_history`."""
    return with_history(df, keys, order, bucket, sums=sums)
