"""Jobs without reference SQL on the odd tables (NULLs, repeats, repeated keys), checked against
plain-Python models or the laws their results must satisfy."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from eventlens.plans import basics, security, sensors, traffic
from eventlens.sources.tables import read_table
from models import login_bursts, rising_alerts


def test_login_bursts_on_odd_tables(spark, odd_dir):
    events = read_table(spark, odd_dir, "login_events")
    rows = [(r.seq, r.user_id, r.event_type, r.epoch_s) for r in events.collect()]
    got = sorted(tuple(r) for r in security.login_fail_burst(events).collect())
    assert got == login_bursts(rows)


def test_rising_alerts_on_odd_tables(spark, odd_dir):
    readings = read_table(spark, odd_dir, "sensor_readings")
    rows = [(r.seq, r.sensor_id, r.epoch_ms, r.temperature) for r in readings.collect()]
    got = sorted(tuple(r) for r in sensors.temperature_rising(readings).collect())
    assert got == rising_alerts(rows)


def _java_double(x: float) -> str:
    text = repr(float(x))
    return text if "." in text or "e" in text else text + ".0"


def test_topic_messages_on_odd_tables(spark, odd_dir):
    lines = read_table(spark, odd_dir, "sensor_lines")
    want = {}
    for r in lines.collect():
        fields = r.line.split(",")
        if len(fields) < 3:
            continue
        sid, sec, temp = (re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", f) for f in fields[:3])
        if not sid or not re.fullmatch(r"[+-]?[0-9]+", sec) or not re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", temp):
            continue
        want[r.msg_offset] = f"SensorReading({sid},{int(sec)},{_java_double(float(temp))})"
    got = {r.msg_offset: r.value for r in sensors.sensor_topic_etl(lines).collect()}
    assert got == want


def test_latest_values_on_odd_tables(spark, odd_dir):
    readings = read_table(spark, odd_dir, "sensor_readings")
    latest = {}
    for r in sorted(readings.collect(), key=lambda r: (r.epoch_ms, r.seq)):
        if r.temperature is not None:
            latest[r.sensor_id] = r.temperature
    assert {r.field: r.value for r in sensors.sensor_kv_hash(readings).collect()} == {
        k: _java_double(v) for k, v in latest.items()}
    docs = sensors.sensor_documents(readings)
    assert docs.count() == readings.where(F.col("temperature").isNotNull()).count()
    assert docs.select("doc_id").distinct().count() == docs.count()


def test_distinct_students_law(spark, odd_dir):
    lines = read_table(spark, odd_dir, "student_lines")
    valid = {(r.id, r.name, r.age) for r in basics.students(lines).collect()}
    got = basics.student_distinct_by_name(lines).collect()
    assert len({r.name for r in got}) == len(got) == len({name for _, name, _ in valid})
    assert all((r.id, r.name, r.age) in valid for r in got)
    chain = basics.table_api_chain(lines).collect()
    assert len(chain) <= 1 and all(r.value == 20 and (r.id, r.name, 20) in valid for r in chain)


def test_approximate_visitors_within_five_percent(spark, odd_dir):
    v = traffic.views(read_table(spark, odd_dir, "user_behavior"))
    exact = {r.window_start: r.visitors for r in traffic.unique_visitors(v).collect()}
    approx = {r.window_start: r.visitors for r in traffic.unique_visitors_approx(v).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
