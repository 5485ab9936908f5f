"""Results that a stream keeps up to date: every micro-batch hands on the rows that changed.

The jobs read a table folder as a stream, take in all files that are there, and return the latest row
per key. Run again with the same ``work`` folder, they read only new files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.plans import basics, payments, sensors
from eventlens.sinks.outputs import deliver, new_folder
from eventlens.sources.tables import stream_table
from eventlens.streaming.runner import batch_folder_writer, run_available, state_partitions


def latest_rows(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Of the rows written by :func:`batch_folder_writer`, the one of the latest batch per key."""
    values = [c for c in updates.columns if c not in (*keys, "batch_id")]
    found = updates.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in values])
    return found.select(*[c for c in updates.columns if c != "batch_id"])


def follow(stream: DataFrame, keys: Sequence[str], label: str, work: str | None = None) -> DataFrame:
    """Bring an aggregation up to date with all files now in its input, and return its rows."""
    work = work or new_folder(stream, label)
    with state_partitions(stream.sparkSession):
        run_available(stream, f"{work}/checkpoint", "update", batch_folder_writer(f"{work}/updates"))
    return latest_rows(stream.sparkSession.read.parquet(f"{work}/updates"), keys)


def sensor_continuous_avg_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Average temperature and number of readings per sensor, by SQL over a streaming view."""
    return follow(sensors.sensor_continuous_avg(stream_table(spark, folder, "sensor_readings")), ["sensor_id"], "averages", work)


def windowed_word_count_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Words per ten seconds of receive time. Lines more than an hour late are dropped, and their windows forgotten."""
    lines = stream_table(spark, folder, "socket_lines").withWatermark("received_at", "1 hour")
    return follow(basics.windowed_word_count(lines), ["window_start", "word"], "word-windows", work)


def order_pay_status_job(spark: SparkSession, folder: str, work: str | None = None, out: str | None = None) -> DataFrame:
    """Outcome of every order so far. The stream keeps its first create and pay; timeouts and each other outcome
    are written to a folder of their own."""
    times = follow(payments.first_times(stream_table(spark, folder, "order_events")), ["order_id"], "order-times", work)
    return deliver(payments.outcomes(times), "status", "order-outcomes", out)
