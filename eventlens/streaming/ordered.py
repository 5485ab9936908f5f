"""Keyed detectors that see a stream's events in event-time order, with timers.

Events wait in the state of their key until the watermark has passed them, and then reach the
detector in ``(time, seq)`` order, however the input is cut into batches and however late rows
arrive within the watermark's delay. A detector may set a deadline, which later events can move
or cancel. State and timers live in the checkpoint, so a restarted query goes on where it stopped.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import IntegralType, StructType


STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
#: Keys are dealt into so many groups, each with one state value. What a group holds must fit into a task's memory.
KEY_GROUPS = 1024


class Detector:
    """What to do with the events of one key.

    ``memory`` is a dict of the columns in ``remembers``, all None at first, which outlives batches
    and restarts. Setting ``memory["deadline"]`` (epoch ms) asks for a call of :meth:`expire` once all
    events up to that time have been handled; events at exactly the deadline still come first. The
    memory of a key is dropped when everything in it is None.
    """

    #: Columns of an event, after its time (epoch ms) and its position in the source.
    reads: Sequence[str] = ()
    remembers: str
    emits: str

    def event(self, key: tuple, memory: dict, time: int, seq: int, *values) -> Iterable[tuple]:
        """Rows that this event gives."""
        return ()

    def expire(self, key: tuple, memory: dict, deadline: int) -> Iterable[tuple]:
        """Rows that a deadline gives that no event has moved or cancelled; it is unset before the call."""
        return ()


class _OrderedEvents:
    """Spark's side of a detector: one state value and one timer for a group of keys.

    Handing a state value to Python takes far longer than an event, so the keys of a group share it. Rows have the
    columns ``keys`` and those of ``event``; the columns ``numbers`` hold whole numbers as text (see :func:`detect`)."""

    def __init__(self, detector: Detector, event: StructType, keys: Sequence[str] = (), numbers: Sequence[str] = ()):
        self.detector = detector
        self.keys, self.events, self.numbers = list(keys), event.names, set(numbers)
        self.names = ["deadline", *StructType.fromDDL(detector.remembers).names]
        self.output = StructType.fromDDL(detector.emits).names

    def _tuples(self, rows: pd.DataFrame, columns: list[str]) -> Iterator[tuple]:
        return zip(*[[None if v is None else int(v) for v in rows[c].tolist()] if c in self.numbers else rows[c].tolist()
                     for c in columns])

    def handleInputRows(self, key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """Add new events to those that wait, and handle all that the watermark has passed."""
        known = pickle.loads(bytes(state.get[0])) if state.exists else {}
        nothing = (None,) * len(self.names)
        if not state.hasTimedOut:
            for rows in batches:
                for one, event in zip(self._tuples(rows, self.keys), self._tuples(rows, self.events)):
                    known.setdefault(one, (nothing, []))[1].append(event)
        passed = state.getCurrentWatermarkMs()
        found, left, times = [], {}, []
        for one, (values, waiting) in known.items():
            due = sorted((e for e in waiting if e[0] <= passed), key=lambda e: e[:2])
            if due or (values[0] is not None and values[0] <= passed):
                memory = dict(zip(self.names, values))
                for event in due:
                    self._expire(one, memory, event[0] - 1, found)
                    found.extend(self.detector.event(one, memory, *event))
                self._expire(one, memory, passed, found)
                values, waiting = tuple(memory[n] for n in self.names), [e for e in waiting if e[0] > passed]
            if waiting or any(v is not None for v in values):
                left[one] = values, waiting
                times += [e[0] for e in waiting] + [t for t in values[:1] if t is not None]
        if left:
            state.update((pickle.dumps(left, pickle.HIGHEST_PROTOCOL),))
            if times:
                state.setTimeoutTimestamp(min(times))
        elif state.exists:
            state.remove()
        if found:
            yield pd.DataFrame(found, columns=self.output, dtype=object)

    def _expire(self, key, memory: dict, until: int, found: list) -> None:
        while memory["deadline"] is not None and memory["deadline"] <= until:
            deadline, memory["deadline"] = memory["deadline"], None
            found.extend(self.detector.expire(key, memory, deadline))


def key_group(keys: Sequence[str], groups: int = KEY_GROUPS) -> Column:
    """The group whose state holds a key. A checkpoint needs the same number of ``groups`` whenever it is used."""
    return F.pmod(F.xxhash64(*keys), F.lit(groups)).cast("int")


def timed(events: DataFrame, keys: Sequence[str], time_ms: Column, seq: Column, columns: Sequence[str], delay: str) -> DataFrame:
    """Keys, time, position and other columns of a stream whose rows arrive at most ``delay`` late."""
    return (events.select(*keys, time_ms.alias("_time"), seq.alias("_seq"), *columns)
            .withColumn("_event_ts", F.timestamp_millis("_time")).withWatermark("_event_ts", delay))


def detect(timed_events: DataFrame, keys: Sequence[str], detector: Detector, groups: int = KEY_GROUPS) -> DataFrame:
    """Run ``detector`` over each key of a stream made by :func:`timed`, or of a union of several.

    The session uses Spark's RocksDB state store from then on for queries that start anew, so that state may exceed memory."""
    timed_events.sparkSession.conf.set(*STATE_STORE)
    event = StructType([timed_events.schema[c] for c in ("_time", "_seq", *detector.reads)])
    # pandas turns whole numbers with NULLs among them into floats, which are not exact.
    numbers = [c for c in (*keys, *event.names[1:]) if isinstance(timed_events.schema[c].dataType, IntegralType)]
    columns = [F.col(c).cast("string").alias(c) if c in numbers else F.col(c) for c in (*keys, *event.names)]
    rows = timed_events.select(*columns, "_event_ts", key_group(keys, groups).alias("_group"))
    return rows.groupBy("_group").applyInPandasWithState(_OrderedEvents(detector, event, keys, numbers).handleInputRows, detector.emits,
                                                         "keys BINARY", "append", GroupStateTimeout.EventTimeTimeout)
