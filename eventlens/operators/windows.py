"""Event-time windows on epoch integers.

Windows are ``[end - size, end)`` with ``end`` a multiple of ``slide``; an event at ``t`` falls
in every window with ``t < end <= t + size``. Lateness is expressed as an exclusive lower bound
on the window end (``end > bound``), computed per row from the arrival order
(see :mod:`eventlens.operators.arrival`).

``F.window`` builds one projection per overlapping window, which is slow for fine slides
(720 windows per event for one hour sliding by five seconds). These plans instead:

* for counts and sums with a large overlap, turn each row into a +1 at its first window end and
  a -1 one slide past its last, sum per key and window end (partial aggregation combines a
  hot key map-side), take a running sum per key over the window ends, and expand only the
  ranges with a non-zero value. The work is proportional to rows plus distinct window ends
  per key plus output rows, not rows times overlap;
* for small overlaps, or non-invertible aggregates such as ``min``, first combine rows into
  pane groups (rows of one key sharing their first and last window), expand each group to its
  window ends and aggregate again. A hot key collapses to one row per pane before expansion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import floor_to, smallest_multiple_above

_DELTA_MIN_OVERLAP = 12


def window_range(t: Column, size: int, slide: int, lower_bound: Column | None = None
                 ) -> tuple[Column, Column]:
    """First and last window end an event at ``t`` counts in (empty when first > last)."""
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    first = smallest_multiple_above(t, slide)
    if lower_bound is not None:
        first = F.greatest(first, F.coalesce(smallest_multiple_above(lower_bound, slide), first))
    last = floor_to(t + F.lit(size), slide)
    return first, last


def tumbling_start(t: Column, size: int) -> Column:
    """Start of the tumbling window of length ``size`` holding ``t``."""
    return floor_to(t, size)


def _ranges(df: DataFrame, time_col: str, size: int, slide: int, lower_bound: Column | None) -> DataFrame:
    first, last = window_range(F.col(time_col), size, slide, lower_bound)
    rows = df.withColumn("_w_first", first).withColumn("_w_last", last)
    # Without a lateness bound every event falls in size / slide windows.
    return rows if lower_bound is None else rows.where(F.col("_w_first") <= F.col("_w_last"))


def _pane_groups(df: DataFrame, time_col: str, keys: Sequence[str], size: int, slide: int,
                 lower_bound: Column | None, aggs: list[Column]) -> DataFrame:
    """Rows of one key sharing their first and last window end, aggregated (partial, then final).
    A hot key collapses to one row per pane before any expansion. Without a lateness bound the
    last window follows from the first, so the pane alone is the grouping key."""
    rows = _ranges(df, time_col, size, slide, lower_bound)
    if lower_bound is None:
        panes = rows.groupBy(*keys, "_w_first").agg(*aggs)
        return panes.withColumn("_w_last", F.col("_w_first") + F.lit(size - slide))
    return rows.groupBy(*keys, "_w_first", "_w_last").agg(*aggs)


def sliding_count(df: DataFrame, time_col: str, keys: Sequence[str], size: int, slide: int,
                  lower_bound: Column | None = None, out_col: str = "count",
                  weight: Column | None = None, method: str = "auto") -> DataFrame:
    """Rows (or the sum of ``weight``) per key and sliding window.

    Returns ``(*keys, window_end, out_col)`` for every window with a non-zero value.
    ``method`` is ``"expand"``, ``"delta"`` or ``"auto"`` (delta from 12 windows per event).

    ``expand`` first combines rows into pane groups (one row per key and pane), expands each to
    its window ends and sums per ``(key, window_end)``; ``delta`` emits two points per row and
    sums per ``(key, point)`` (combined map-side), then one window per key turns points into
    values.
    """
    keys = list(keys)
    w = F.lit(1).cast("long") if weight is None else weight
    step = F.lit(slide).cast("long")
    overlap = size // slide
    if method == "expand" or (method == "auto" and overlap < _DELTA_MIN_OVERLAP):
        panes = _pane_groups(df, time_col, keys, size, slide, lower_bound, [F.sum(w).alias("_w_n")])
        ends = panes.select(*keys, F.explode(F.sequence("_w_first", "_w_last", step)).alias("window_end"), "_w_n")
        return ends.groupBy(*keys, "window_end").agg(F.sum("_w_n").alias(out_col))
    rows = _ranges(df, time_col, size, slide, lower_bound)
    deltas = rows.select(*keys, w.alias("_w_n"), F.explode(F.array(
        F.struct(F.col("_w_first").alias("p"), F.lit(1).alias("s")),
        F.struct((F.col("_w_last") + step).alias("p"), F.lit(-1).alias("s")),
    )).alias("_w_pt"))
    points = deltas.groupBy(*keys, F.col("_w_pt.p").alias("_w_p")).agg(
        F.sum(F.col("_w_n") * F.col("_w_pt.s")).alias("_w_d"))
    # Per key the points are bounded by (time span / slide), whatever the row count.
    by_key = Window.partitionBy(*keys).orderBy("_w_p")
    points = (points
              .withColumn("_w_v", F.sum("_w_d").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_w_next", F.lead("_w_p").over(by_key)))
    live = points.where(F.col("_w_v") != 0)
    return live.select(*keys,
                       F.explode(F.sequence("_w_p", F.col("_w_next") - step, step)).alias("window_end"),
                       F.col("_w_v").alias(out_col))


def sliding_agg(df: DataFrame, time_col: str, keys: Sequence[str], size: int, slide: int,
                value: Column, kind: str, out_col: str, lower_bound: Column | None = None) -> DataFrame:
    """``min``/``max``/``sum`` of ``value`` per key and sliding window, by pane groups."""
    fn = {"min": F.min, "max": F.max, "sum": F.sum}[kind]
    keys = list(keys)
    panes = _pane_groups(df.where(value.isNotNull()), time_col, keys, size, slide, lower_bound,
                         [fn(value).alias("_w_v")])
    step = F.lit(slide).cast("long")
    ends = panes.select(*keys, F.explode(F.sequence("_w_first", "_w_last", step)).alias("window_end"), "_w_v")
    return ends.groupBy(*keys, "window_end").agg(fn("_w_v").alias(out_col))
