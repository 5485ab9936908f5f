"""Hooks for user functions, for logic that column expressions cannot state.

All of them move data to Python in Arrow batches (never row by row) and let Spark partition
and shuffle the work:

* :func:`map_values` - a vectorised one-to-one function of columns (``pandas_udf``);
* :func:`flat_map_values` - a function returning a list per row, exploded to rows;
* :func:`apply_groups` - a function over every row of a key (``applyInPandas``);
* :func:`apply_windows` - a function over every row of a key and tumbling window, given the
  window bounds;
* :func:`map_partitions` - a function over batches of a partition with per-task setup and
  teardown (``mapInPandas``);
* :func:`process_keyed` - a stateful function with event-time timers over a stream
  (``applyInPandasWithState``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from eventlens.operators.windows import tumbling_start


def map_values(fn: Callable[..., pd.Series], return_type: str, *cols: str | Column) -> Column:
    """A column computed by ``fn`` from pandas Series of ``cols``."""
    return F.pandas_udf(fn, return_type)(*cols)


def flat_map_values(df: DataFrame, fn: Callable[[pd.Series], pd.Series], element_type: str, col: str,
                    out_col: str) -> DataFrame:
    """One output row per element of the list ``fn`` returns for each value of ``col``."""
    lists = F.pandas_udf(fn, f"array<{element_type}>")(F.col(col))
    return df.withColumn(out_col, F.explode(lists))


def apply_groups(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                 schema: str) -> DataFrame:
    """``fn`` over all rows of each key, returning rows of ``schema``.

    A key's rows are held in one task: use it for keys that are bounded (a window, a session),
    and prefer built-in aggregates for unbounded ones.
    """
    return df.groupBy(*keys).applyInPandas(fn, schema)


def apply_windows(df: DataFrame, time_col: str, size: int, keys: Sequence[str],
                  fn: Callable[[tuple, int, int, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``fn(key, window_start, window_end, rows)`` for every key and tumbling window of
    ``size`` (same unit as the integer ``time_col``)."""
    with_window = df.withColumn("_uw_start", tumbling_start(F.col(time_col), size))

    def run(key, pdf):
        *k, start = key
        return fn(tuple(k), int(start), int(start) + size, pdf.drop(columns=["_uw_start"]))

    return with_window.groupBy(*keys, "_uw_start").applyInPandas(run, schema)


def map_partitions(df: DataFrame, fn: Callable[[object, pd.DataFrame], pd.DataFrame], schema: str,
                   setup: Callable[[], object] | None = None,
                   teardown: Callable[[object], None] | None = None) -> DataFrame:
    """``fn(resource, batch)`` over the Arrow batches of each partition; ``setup`` runs once
    per task before the first batch (opening a client, loading a model) and ``teardown`` after
    the last."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup() if setup else None
        try:
            for batch in batches:
                yield fn(resource, batch)
        finally:
            if teardown:
                teardown(resource)

    return df.mapInPandas(run, schema)


def process_keyed(stream: DataFrame, keys: Sequence[str], fn: Callable, output_schema: str, state_schema: str,
                  output_mode: str = "append") -> DataFrame:
    """A stateful function per key of a watermarked stream, with event-time timeouts:
    ``fn(key, batches, state)`` yields pandas DataFrames of ``output_schema``."""
    return stream.groupBy(*keys).applyInPandasWithState(fn, output_schema, state_schema, output_mode,
                                                        GroupStateTimeout.EventTimeTimeout)
