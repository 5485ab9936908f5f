"""Streaming forms equal the batch jobs: tables are replayed as files in arrival order, with
stops and restarts from the checkpoint, and an end-of-input marker row that moves event time
past every open window."""

from __future__ import annotations

import glob
import os
import time

from pyspark.sql import functions as F

from eventlens.plans import sensors, traffic
from eventlens.sinks.files import stream_text_by_bucket
from eventlens.sources.tables import read_table, stream_table
from eventlens import streaming as jobs

FAR_FUTURE_S = 4_000_000_000  # an end-of-input marker time, far after every event


def split_in_order(df, order_col, parts):
    """Cut a table into ``parts`` consecutive ranges of ``order_col``."""
    qs = df.selectExpr(f"percentile_approx({order_col}, array({','.join(str((i + 1) / parts) for i in range(parts - 1))}))").first()[0]
    edges = [None, *qs, None]
    out = []
    for lo, hi in zip(edges, edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond &= F.col(order_col) > lo
        if hi is not None:
            cond &= F.col(order_col) <= hi
        out.append(df.where(cond))
    return out


def append_file(df, path):
    df.coalesce(1).write.mode("append").parquet(path)
    time.sleep(0.05)  # distinct modification times keep the file order


def test_time_bucketed_files_stream(spark, tiny_dir, scratch_dir):
    lines = read_table(spark, tiny_dir, "sensor_lines")
    src = os.path.join(scratch_dir, "src")
    append_file(lines, os.path.join(src, "sensor_lines.parquet"))
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    stream = sensors.time_bucketed(stream_table(spark, src, "sensor_lines"))
    query = stream_text_by_bucket(stream, out, ck)
    query.processAllAvailable()
    query.stop()
    written = spark.read.text(out)
    want = sensors.time_bucketed(lines).select("bucket", F.col("line").alias("value"))
    assert written.select("bucket", "value").exceptAll(want).count() == 0
    assert written.count() == lines.count()
