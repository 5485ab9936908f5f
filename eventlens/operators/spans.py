"""Time spans that an event opens, later events join or stop, and only then another one may open.

Whether an event opens a span depends on the span before it, and so on back to a key's first event.
To spread a busy key over tasks all the same, its time is cut into buckets:

1. each bucket works out which span it leaves open, for every span that could be open on entry;
2. per key, these small tables are chained from bucket to bucket, which gives the real entries;
3. each bucket then cuts its own events, and parts of spans that cross a border are added up.

Numpy handles all buckets of an Arrow batch at once, so the time grows with the number of events.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tasks receive this module with each job, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: An entry before every event: nothing is open.
NONE = np.iinfo(np.int64).min


def _whole_buckets(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows with the positions where a bucket of a key starts; no bucket is cut."""
    def starts(rows: pa.Table) -> np.ndarray:
        new = np.zeros(max(0, len(rows) - 1), bool)
        for c in (*keys, "_bucket"):
            column = rows[c].combine_chunks()
            new |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        return np.append(0, np.flatnonzero(new) + 1)

    held: list = []
    for batch in batches:
        if not len(batch):
            continue
        # Compare with the row before the batch to see whether it begins a bucket.
        before = [held[-1].slice(len(held[-1]) - 1)] if held else []
        last = int(starts(pa.Table.from_batches([*before, batch]))[-1]) - len(before)
        if last > 0 or (last == 0 and held):
            rows = pa.Table.from_batches([*held, batch.slice(0, last)])
            yield rows, starts(rows)
            held = []
        held.append(batch.slice(max(last, 0)))
    if held:
        rows = pa.Table.from_batches(held)
        yield rows, starts(rows)


class _Buckets:
    """Buckets of events, sorted by time, as one array each for times, openers and stops."""

    def __init__(self, rows: pa.Table, starts: np.ndarray, span: int, width: int):
        self.starts, self.n, self.span = starts, len(rows), span
        self.group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, self.n)))
        self.begin = rows["_bucket"].to_numpy() * width
        self.time, self.end = rows["_time"].to_numpy(), self.begin + width
        # One line of time for all buckets, with more than a span between two of them.
        self.line = (self.time - self.begin) + self.group * (width + span + 1)
        self.opens = np.flatnonzero(rows["_opens"].to_numpy(zero_copy_only=False))
        self.stops = np.append(np.flatnonzero(rows["_stops"].to_numpy(zero_copy_only=False)), self.n)
        until, self.stopped = self.over(self.opens + 1, self.line[self.opens] + span)
        self.until = until
        self.next = self.opener(until, self.group[self.opens])

    def over(self, at: np.ndarray, until: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where spans end that are open from row ``at`` and until a point of the line, and whether a stop ends them."""
        stop = self.stops[np.searchsorted(self.stops, at)]
        late = np.searchsorted(self.line, until, "right")
        return np.minimum(stop, late), stop < late

    def opener(self, at: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Number of the first opener from row ``at`` on in the same bucket, or -1."""
        found = np.searchsorted(self.opens, at)
        row = np.append(self.opens, self.n)[found]
        return np.where((row < self.n) & (np.append(self.group, -1)[row] == group), found, -1)

    def left_open(self) -> np.ndarray:
        """For each opener, the row of the last one that follows from it in its bucket if its span reaches beyond, or -1."""
        last = np.where(self.next < 0, np.arange(len(self.opens)), self.next)
        while len(last) and (last[last] != last).any():
            last = last[last]
        at = self.opens[last]
        return np.where(self.stopped[last] | (self.time[at] + self.span < self.end[at]), -1, at)


def _exits(keys: Sequence[str], span: int, width: int) -> Callable:
    """Per bucket, the span left open for each span open on entry: ``exits[i]`` if the entry reaches ``times[:i]``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in _whole_buckets(batches, keys):
            b = _Buckets(rows, starts, span, width)
            found = b.opener(np.arange(b.n), b.group)
            exits = np.where(found < 0, -1, np.append(b.left_open(), -1)[found])
            ends = np.append(starts[1:], b.n)
            # An entry ends at a stop or within one span, so only the rows up to there matter.
            early = np.searchsorted(b.line, b.line[starts] - (b.time - b.begin)[starts] + span, "right")
            stop = b.stops[np.searchsorted(b.stops, starts)]
            cut = np.minimum(early, stop)
            n = cut - starts + 1
            at = np.repeat(starts - np.cumsum(n) + n, n) + np.arange(n.sum())
            beyond = at >= np.repeat(ends, n)
            at = np.where(beyond, 0, at)
            leaves, reaches = np.where(beyond, -1, exits[at]), b.time[at]
            offsets = np.append(0, np.cumsum(n)).astype(np.int32)
            some = np.logical_or.reduceat(leaves >= 0, offsets[:-1])
            opened = np.where(leaves < 0, NONE, b.time[leaves]), rows["_id"].to_numpy()[leaves]
            lists = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(x)) for x in (reaches, *opened)]
            out = pa.table([*(rows[c].take(pa.array(starts)) for c in (*keys, "_bucket")), *lists], names=[*keys, "_bucket", "times", "exits", "ids"])
            yield from out.filter(pa.array(some)).combine_chunks().to_batches()
    return run


def _chain(keys: Sequence[str], span: int, width: int) -> Callable:
    """The span that is really open when a bucket begins, for one key; buckets that leave nothing open are not needed."""
    def run(buckets: pa.Table) -> pa.Table:
        buckets = buckets.sort_by("_bucket")
        entry, entries, after = NONE, [], None
        for bucket, times, exits, ids in zip(buckets["_bucket"].to_pylist(), buckets["times"], buckets["exits"], buckets["ids"]):
            if bucket != after:
                entry = NONE
            times, exits = times.values.to_numpy(), exits.values.to_numpy()
            reached = 0 if entry == NONE else int(np.searchsorted(times[:-1], entry + span, "right"))
            entry, after = int(exits[reached]), bucket + 1
            if entry != NONE:
                entries.append((after, entry, ids[reached].as_py()))
        first = [buckets[c].combine_chunks().take(pa.array([0] * len(entries), pa.int64())) for c in keys]
        return pa.table([*first, *(pa.array([e[i] for e in entries], pa.int64()) for i in range(3))], names=[*keys, "_bucket", "_entry", "_entry_id"])
    return run


def _cut(keys: Sequence[str], span: int, width: int) -> Callable:
    """Spans, or their parts, in each bucket, given the span that is open when it begins."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in _whole_buckets(batches, keys):
            b = _Buckets(rows, starts, span, width)
            entry = pc.fill_null(rows["_entry"], NONE).to_numpy()[starts]
            entry_id = pc.fill_null(rows["_entry_id"], 0).to_numpy()[starts]
            has_entry = np.flatnonzero(entry != NONE)
            until, stopped = b.over(starts[has_entry], (entry - b.begin[starts])[has_entry] + span + (b.line - b.time + b.begin)[starts][has_entry])
            at = starts.copy()
            at[has_entry] = until
            active, now = np.zeros(len(b.opens), bool), b.opener(at, np.arange(len(starts)))
            while (now := now[now >= 0]).size:
                active[now] = True
                now = b.next[now]
            opened = np.flatnonzero(active)
            first = np.concatenate([starts[has_entry], b.opens[opened]])
            ends = np.concatenate([until, b.until[opened]])
            low, high = np.searchsorted(b.opens, first), np.searchsorted(b.opens, ends)
            count = high - low
            last = b.time[np.append(b.opens, 0)[np.maximum(high - 1, 0)]]
            out = pa.table([*(rows[c].take(pa.array(first)) for c in keys),
                            pa.array(np.concatenate([entry[has_entry], b.time[b.opens[opened]]])),
                            pa.array(np.concatenate([entry_id[has_entry], rows["_id"].to_numpy()[b.opens[opened]]])), pa.array(last, mask=count == 0), pa.array(count.astype(np.int64)),
                            pa.array(np.concatenate([stopped, b.stopped[opened]]))],
                           names=[*keys, "span_start", "span_start_id", "span_last", "span_events", "stopped"])
            yield from out.combine_chunks().to_batches()
    return run


def timed_spans(events: DataFrame, keys: Sequence[str], time_col: str, id_col: str, opens: Column, stops: Column, span: int,
                width: int) -> DataFrame:
    """One row per span: ``*keys, span_start, span_start_id, span_last, span_events, stopped``.

    In ``(time, id)`` order, an event that ``opens`` starts a span ``[time, time + span]`` if none is open and
    joins it otherwise; one that ``stops`` ends an open span at once. ``span_events`` counts the openers in a span.
    Times, ids, ``span`` and ``width`` (of a bucket) are whole numbers, and keys are not NULL.
    """
    keys, width = list(keys), max(int(width), int(span) + 1)
    rows = events.select(*keys, F.expr(f"`{time_col}` div {width}").alias("_bucket"), F.col(time_col).alias("_time"), F.col(id_col).alias("_id"),
                         F.coalesce(opens, F.lit(False)).alias("_opens"), F.coalesce(stops, F.lit(False)).alias("_stops"))
    rows = rows.where("_opens or _stops").repartition(*keys, "_bucket")
    order = [*keys, "_bucket", "_time", "_id"]
    types = ", ".join(f"`{c}` {events.schema[c].dataType.simpleString()}" for c in keys)
    exits = rows.sortWithinPartitions(*order).mapInArrow(
        _exits(keys, span, width), f"{types}, _bucket long, times array<long>, exits array<long>, ids array<long>")
    entries = exits.groupBy(*keys).applyInArrow(_chain(keys, span, width), f"{types}, _bucket long, _entry long, _entry_id long")
    parts = rows.join(entries, [*keys, "_bucket"], "left").sortWithinPartitions(*order).mapInArrow(
        _cut(keys, span, width), f"{types}, span_start long, span_start_id long, span_last long, span_events long, stopped boolean")
    return parts.groupBy(*keys, "span_start", "span_start_id").agg(
        F.max("span_last").alias("span_last"),
        F.sum("span_events").alias("span_events"), F.max("stopped").alias("stopped"))
