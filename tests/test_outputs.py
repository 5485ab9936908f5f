"""Jobs with several outputs write each kind of row to its own folder and return what they wrote."""

from __future__ import annotations

import os

import pytest

from eventlens.plans import basics, marketing, sensors, traffic, weblog
from eventlens.sources.tables import read_table


@pytest.mark.parametrize("job,table,rejects", [
    (weblog.ingest_access_log_job, "access_lines", weblog.access_rejects), (weblog.ingest_cdn_log_job, "cdn_lines", weblog.cdn_rejects),
    (sensors.ingest_sensor_lines_job, "sensor_lines", sensors.sensor_rejects),
    (basics.student_jdbc_append_job, "student_lines", basics.student_rejects)])
def test_invalid_lines_are_set_aside(spark, tiny_dir, scratch_dir, job, table, rejects):
    out = os.path.join(scratch_dir, "out")
    valid = job(spark, tiny_dir, out).count()
    want = rejects(read_table(spark, tiny_dir, table))
    got = spark.read.parquet(os.path.join(out, "output=rejected")).select(*want.columns)
    assert valid == spark.read.parquet(os.path.join(out, "output=valid")).count() > 0
    assert want.count() > 0 and sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_warnings_stand_next_to_passing_clicks(spark, tmp_path):
    clicks = [(i, 7, 5, "north", None, 1000 + i) for i in range(103)] + [(200, 8, 5, "south", None, 1500)]
    spark.createDataFrame(clicks, "seq long, user_id long, ad_id long, province string, city string, epoch_s long").write.parquet(
        f"{tmp_path}/ad_clicks.parquet")
    warned = marketing.click_blacklist_job(spark, str(tmp_path), f"{tmp_path}/warnings").collect()
    assert [(r.user_id, r.ad_id, r.seq, r.msg) for r in warned] == [(7, 5, 100, "Click over 100 times today.")]
    counts = marketing.ad_clicks_by_province_job(spark, str(tmp_path), f"{tmp_path}/provinces")
    assert {r.province: r["max(clicks)"] for r in counts.groupBy("province").max("clicks").collect()} == {"north": 100, "south": 1}
    for out in ("warnings", "provinces"):
        assert [spark.read.parquet(f"{tmp_path}/{out}/output={o}").count() for o in ("pass", "blacklist")] == [101, 1]


def test_buckets_minutes_and_csv_are_written(spark, tiny_dir, scratch_dir):
    out = {n: os.path.join(scratch_dir, n) for n in ("routes", "minutes", "csv")}
    summary = traffic.modulo_route_job(spark, tiny_dir, out["routes"]).count()
    assert summary == 2 == sum(f.startswith("bucket=") for f in os.listdir(out["routes"]))
    tagged = sensors.time_bucketed_files_job(spark, tiny_dir, out["minutes"])
    assert spark.read.text(out["minutes"]).select("value").exceptAll(tagged.select("line")).isEmpty()
    assert sum(f.startswith("bucket=") for f in os.listdir(out["minutes"])) == tagged.select("bucket").distinct().count()
    joined = basics.full_outer_join_job(spark, tiny_dir, out["csv"])
    assert spark.read.csv(out["csv"]).count() == joined.count()
