"""Results written by hand for values at the edge of what the parsers, sums and writers accept."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from eventlens.functions.parsing import is_decimal_text, is_integer_text
from eventlens.functions.text import double_text
from eventlens.plans.sensors import parse_sensor_lines, sensor_running_sum
from eventlens.plans.traffic import integer_average_time
from eventlens.sinks.files import write_csv
from eventlens.sinks.jdbc import upsert_statement
from eventlens.sources.text import read_compressed_text


def test_mean_time_is_rounded_down_for_millions_of_views(spark):
    views = spark.range(3_000_000).select(F.lit(7).alias("item_id"), F.when(F.col("id") == 0, 1_780_000_000)
                                          .otherwise(1_780_000_001).cast("long").alias("epoch_s"))
    assert integer_average_time(views).first().mean_epoch_s == 1_780_000_000.0


def test_numbers_end_with_the_text(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("12\r",), ("1.5\n",)], "t string")
    got = rows.select(is_integer_text(F.col("t")), is_decimal_text(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False), (False, False), (False, False)]


def test_doubles_as_plain_decimals(spark):
    values = [35.8, 30.0, 12345678.9, 0.0001, -2.5e-5, 0.0]
    got = spark.createDataFrame([(v,) for v in values], "v double").select(double_text(F.col("v"))).collect()
    assert [r[0] for r in got] == ["35.8", "30.0", "12345678.9", "0.0001", "-0.000025", "0.0"]


def test_infinite_temperatures_are_invalid(spark):
    lines = spark.createDataFrame([("s,1," + "9" * 400,), ("s,1,9.5",)], "line string")
    assert [r.valid for r in parse_sensor_lines(lines).collect()] == [False, True]


def test_running_sum_keeps_all_decimals(spark):
    rows = spark.createDataFrame([(1, "s", 1000, 20.25), (2, "s", 2000, 0.5)],
                                 "seq long, sensor_id string, epoch_ms long, temperature double")
    assert [r.running_sum for r in sensor_running_sum(rows).orderBy("seq").collect()] == [20.25, 20.75]


def test_files_keep_spaces_and_carriage_returns(spark, scratch_dir):
    write_csv(spark.createDataFrame([(" Wallet ", 1)], "a string, b int"), os.path.join(scratch_dir, "csv"))
    assert spark.read.text(os.path.join(scratch_dir, "csv")).first()[0] == " Wallet ,1"
    path = os.path.join(scratch_dir, "text")
    spark.createDataFrame([("a\rb",)], "value string").write.option("compression", "gzip").text(path)
    assert [r.value for r in read_compressed_text(spark, path).collect()] == ["a\rb"]


def test_upsert_statements():
    call = lambda url: upsert_statement(url, "temps", "stage", "sensor", ["sensor", "temp", "ver"], "ver", lambda c: f"`{c}`")
    assert call("jdbc:mysql://db/x") == (
        "INSERT INTO temps (sensor, temp, ver) SELECT s.`sensor`, s.`temp`, s.`ver` FROM stage s ON DUPLICATE KEY UPDATE "
        "temps.temp = IF(s.`ver` > temps.ver, s.`temp`, temps.temp), temps.ver = IF(s.`ver` > temps.ver, s.`ver`, temps.ver)")
    assert call("jdbc:postgresql://db/x") == (
        "MERGE INTO temps t USING stage s ON t.sensor = s.`sensor` WHEN MATCHED AND s.`ver` > t.ver THEN UPDATE SET "
        "temp = s.`temp`, ver = s.`ver` WHEN NOT MATCHED THEN INSERT (sensor, temp, ver) VALUES (s.`sensor`, s.`temp`, s.`ver`)")
