"""The general-purpose surface: delimited parsing, user-function hooks, sources and tagged outputs."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from eventlens.functions.parsing import parse_delimited
from eventlens.operators import udf
from eventlens.plans import basics, sensors, traffic
from eventlens.sources.tables import read_table
from eventlens.sources.text import collection, with_processing_time


def test_parse_delimited_types_and_rejects(spark):
    # made-up raw lines, some malformed on purpose
    lines = collection(spark, [(1, "7,1001,12,pv,1700000000"), (2, " 8 ,1002,,cart,1700000001"),
                               (3, "x,1,2,pv,3"), (4, "9,1003,13,pv"), (5, "")], "line_id BIGINT, line STRING")
    parsed = parse_delimited(lines, "user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, epoch_s BIGINT",
                             ",", keep=("line_id",))
    rows = {r.line_id: r for r in parsed.collect()}
    assert rows[1].valid and rows[1].behavior == "pv" and rows[1].epoch_s == 1700000000
    assert not rows[2].valid and rows[2].user_id == 8  # empty category is not a number
    assert not rows[3].valid and not rows[4].valid and not rows[5].valid


def test_map_and_flat_map_hooks(spark, tiny_dir):
    lines = read_table(spark, tiny_dir, "socket_lines")
    lengths = lines.select(udf.map_values(lambda s: s.str.len(), "bigint", "value").alias("n"), F.length("value").alias("m"))
    assert lengths.where("n != m").count() == 0
    words = udf.flat_map_values(lines, lambda s: s.str.split(), "string", "value", "word")
    assert words.groupBy("word").count().count() == basics.word_count(lines).count()


def test_group_and_window_hooks_match_builtins(spark, tiny_dir):
    readings = read_table(spark, tiny_dir, "sensor_readings").where(F.col("temperature").isNotNull())

    def mean(key, start, end, pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"sensor_id": [key[0]], "window_start": [start], "n": [len(pdf)]})

    got = udf.apply_windows(readings, "epoch_ms", 10_000, ["sensor_id"], mean,
                            "sensor_id STRING, window_start BIGINT, n BIGINT")
    want = (readings.withColumn("window_start", F.col("epoch_ms") - F.pmod("epoch_ms", F.lit(10_000)))
            .groupBy("sensor_id", "window_start").agg(F.count(F.lit(1)).alias("n")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

    sums = udf.apply_groups(readings, ["sensor_id"],
                            lambda pdf: pd.DataFrame({"sensor_id": [pdf.sensor_id.iloc[0]], "n": [len(pdf)]}),
                            "sensor_id STRING, n BIGINT")
    assert sums.exceptAll(readings.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n"))).count() == 0


def test_partition_hook_runs_setup_once_per_task(spark, tiny_dir):
    ub = read_table(spark, tiny_dir, "user_behavior").repartition(3)

    def tag(resource, batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"item_id": batch["item_id"], "token": resource})

    out = udf.map_partitions(ub, tag, "item_id BIGINT, token STRING", setup=lambda: "opened", teardown=lambda r: None)
    assert out.count() == ub.count() and out.where(F.col("token") != "opened").count() == 0


def test_processing_time_and_routing(spark, tiny_dir):
    ub = read_table(spark, tiny_dir, "user_behavior")
    stamped = with_processing_time(ub)
    assert stamped.where(F.col("ts").isNull()).count() == 0
    routed = traffic.modulo_route(ub, buckets=3)
    assert {r.bucket for r in routed.select("bucket").distinct().collect()} <= {0, 1, 2}
    summary = traffic.route_summary(routed)
    assert summary.agg(F.sum("rows")).first()[0] == ub.count()


def test_rejects_are_set_aside(spark, odd_dir):
    from eventlens.plans import weblog

    access = read_table(spark, odd_dir, "access_lines")
    assert weblog.access_rejects(access).count() + weblog.ingest_access_log(access).count() == access.count()
    cdn = read_table(spark, odd_dir, "cdn_lines")
    assert weblog.cdn_rejects(cdn).count() + weblog.parse_cdn_lines(cdn).where("valid").count() == cdn.count()
    lines = read_table(spark, odd_dir, "sensor_lines")
    assert sensors.sensor_rejects(lines).count() + sensors.ingest_sensor_lines(lines).count() == lines.count()
    students = read_table(spark, odd_dir, "student_lines")
    assert basics.student_rejects(students).count() + basics.students(students).count() == students.count()


def test_pairwise_integer_mean_example(spark):
    from eventlens.plans.weblog import count_window_avg

    df = spark.createDataFrame([(1, i, v) for i, v in enumerate([3, 5, 7, 4, 2])], "k BIGINT, pos BIGINT, v BIGINT")
    got = sorted((r.k, r.group_no, r.avg_v) for r in count_window_avg(df, "k", "pos", "v", 2).collect())
    assert got == [(1, 1, 4), (1, 2, 5)]


def test_broadcast_string_and_table_chain_examples(spark):
    rows = collection(spark, [(i,) for i in range(1, 6)], "n INT")
    small = collection(spark, [(c,) for c in "edcba"], "r_name STRING")
    got = basics.broadcast_enrich(rows, small, "r_name", "regions").collect()
    assert len(got) == 5 and all(r.regions == "a b c d e " for r in got)
    # made-up student lines for the test
    lines = collection(spark, [(1, "1 a 10"), (2, "2 b 20"), (3, "3 c 30")], "line_id BIGINT, line STRING")
    assert [tuple(r) for r in basics.table_api_chain(lines).collect()] == [(2, "b", 20)]


def test_utc_text_ignores_session_time_zone(spark):
    from eventlens.functions.time import utc_text

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([(1780272300,), (0,)], "e BIGINT")
        got = [r.s for r in df.select(utc_text(F.col("e")).alias("s")).collect()]
        bucket = [r.s for r in df.select(utc_text(F.col("e"), "--", "", False).alias("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == ["2026-06-01 00:05:00", "1970-01-01 00:00:00"]
    assert bucket == ["2026-06-01--0005", "1970-01-01--0000"]


def test_command_line_runs_a_job(spark, tiny_dir, scratch_dir):
    import os

    from eventlens import cli

    assert {"hot_items", "order_pay_status", "temperature_rising"} <= set(cli.jobs())
    out = os.path.join(scratch_dir, "cli-out")
    assert cli.main(["page_views", tiny_dir, out]) == 0
    assert spark.read.parquet(out).count() == traffic.page_views_job(spark, tiny_dir).count()


def test_time_and_document_helpers(spark):
    import json

    from eventlens.functions.text import document_json
    from eventlens.functions.time import next_utc_midnight

    df = spark.createDataFrame([("s1", 35.8, 1780272300)], "sensor_id STRING, temperature DOUBLE, epoch_s BIGINT")
    row = df.select(next_utc_midnight(F.col("epoch_s")).alias("m"),
                    document_json("sensor_id", "temperature").alias("doc")).first()
    assert row.m == 1780358400
    assert json.loads(row.doc) == {"sensor_id": "s1", "temperature": "35.8"}
