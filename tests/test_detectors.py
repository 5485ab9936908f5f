"""Boundary cases of the windowed and order-sensitive jobs, and random inputs checked against
plain-Python models."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventlens.functions.hashing import bitmap_offset
from eventlens.plans import marketing, security, sensors, traffic, weblog
from models import login_bursts, rising_alerts

BASE = 1_779_998_400  # a non-zero base on the hour (multiple of 3600)


def ub(spark, rows):
    return spark.createDataFrame(rows, "user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, epoch_s BIGINT")


def logins(spark, rows):
    return spark.createDataFrame(rows, "seq BIGINT, user_id BIGINT, ip STRING, event_type STRING, epoch_s BIGINT")


def readings(spark, rows):
    return spark.createDataFrame(rows, "seq BIGINT, sensor_id STRING, epoch_ms BIGINT, temperature DOUBLE")


def orders(spark, rows):
    return spark.createDataFrame(rows, "seq BIGINT, order_id BIGINT, event_type STRING, tx_id STRING, epoch_s BIGINT")


def test_page_views_hour_edges(spark):
    v = traffic.views(ub(spark, [(1, 1, 1, "pv", BASE), (1, 1, 1, "pv", BASE + 3599), (1, 1, 1, "pv", BASE + 3600),
                                 (1, 1, 1, "PV", BASE)]))
    got = sorted(tuple(r) for r in traffic.page_views(v).collect())
    assert got == [(BASE, BASE + 3600, 2), (BASE + 3600, BASE + 7200, 1)]


def test_one_view_falls_in_twelve_windows(spark):
    got = traffic.item_view_counts(traffic.views(ub(spark, [(1, 7, 1, "pv", BASE)]))).collect()
    assert sorted(r.window_end for r in got) == [BASE + 300 * i for i in range(1, 13)]


def test_hot_items_ties_go_to_smaller_item(spark):
    v = traffic.views(ub(spark, [(1, i, 1, "pv", BASE) for i in (4, 3, 2, 1)]))
    got = traffic.hot_items(v).where(F.col("window_end") == BASE + 300).orderBy("rank").collect()
    assert [(r.item_id, r.rank) for r in got] == [(1, 1), (2, 2), (3, 3)]


def test_bitmap_offsets(spark):
    df = spark.createDataFrame([(543462,), (1,), (9,)], "u BIGINT")
    got = [r.o for r in df.select(bitmap_offset(F.col("u")).alias("o")).collect()]
    assert got[0] == 398203944
    small = [r.o for r in df.select(bitmap_offset(F.col("u"), bits=3).alias("o")).collect()]
    assert small[1] == small[2] == 1


def test_cdn_traffic_sums_error_level(spark):
    lines = spark.createDataFrame([
        (1, f"acme\tCN\tE\t2026-06-01 00:00:05\t1.2.3.4\td1\t10"),
        (2, f"acme\tCN\tE\t2026-06-01 00:00:42\t1.2.3.4\td1\t20"),
        (3, f"acme\tCN\tM\t2026-06-01 00:00:50\t1.2.3.4\td1\t99"),
        (4, f"acme\tCN\tE\t0000-00-00 00:00:00\t1.2.3.4\td1\t5"),
        (5, f"acme\tCN\tE\t2026-06-01 00:00:43\t1.2.3.4\td1\t-"),
    ], "line_id BIGINT, line STRING")
    got = weblog.cdn_traffic(weblog.ingest_cdn_log(lines)).collect()
    assert len(got) == 1 and got[0].traffic == 30 and got[0].events == 2
    assert got[0].last_event_time - got[0].window_start == 42


def test_click_cap_and_blacklist(spark):
    day = 86_400 * 20_600  # midnight UTC
    rows = [(i, 7, 55, "north", None, day + i) for i in range(1, 103)] + [(500, 7, 55, "north", "x", day + 86_400)]
    clicks = spark.createDataFrame(rows, "seq BIGINT, user_id BIGINT, ad_id BIGINT, province STRING, city STRING, epoch_s BIGINT")
    assert marketing.click_cap_filter(clicks).count() == 101
    warn = marketing.click_blacklist(clicks).collect()
    assert len(warn) == 1 and warn[0].seq == 101 and warn[0].msg == "Click over 100 times today."


def test_login_consecutive_and_pattern(spark):
    ev = logins(spark, [(i, 1, "ip", "fail", BASE + t) for i, t in enumerate([0, 1, 3, 6])])
    cons = security.login_fail_consecutive(ev).collect()
    assert [(r.first_fail_time - BASE, r.last_fail_time - BASE) for r in cons] == [(0, 1)]
    pat = sorted((r.first_fail_time - BASE, r.second_fail_time - BASE) for r in security.login_fail_pattern(ev).collect())
    assert pat == [(0, 1), (1, 3)]
    broken = logins(spark, [(1, 1, "ip", "fail", BASE), (2, 1, "ip", "success", BASE), (3, 1, "ip", "fail", BASE + 1)])
    assert security.login_fail_consecutive(broken).count() == 0
    assert security.login_fail_pattern(broken).count() == 0


def test_login_burst_example(spark):
    ev = logins(spark, [(i, 1, "ip", "fail", BASE + t) for i, t in enumerate([0, 1, 2, 5])])
    got = [(r.first_fail_time - BASE, r.last_fail_time - BASE, r.fails) for r in security.login_fail_burst(ev).collect()]
    assert got == [(0, 2, 3)]


def _orders_case(spark):
    c = BASE
    return orders(spark, [
        (1, 1, "create", "", c), (2, 1, "pay", "t1", c + 899),
        (3, 2, "create", None, c), (4, 2, "pay", "t2", c + 900),
        (5, 3, "create", "", c),
        (6, 4, "pay", "t4", c + 10),
    ])


def test_temperature_jump_and_initial(spark):
    r = readings(spark, [(1, "s", 0, 35.0), (2, "s", 1000, 45.0), (3, "s", 2000, 55.5)])
    got = [(x.previous_temperature, x.temperature) for x in sensors.temperature_jump(r).collect()]
    assert got == [(45.0, 55.5)]
    with_init = sorted((x.previous_temperature, x.temperature) for x in sensors.temperature_jump(r, initial=0.0).collect())
    assert with_init == [(0.0, 35.0), (45.0, 55.5)]


def test_temperature_jump_uses_exact_decimals(spark):
    r = readings(spark, [(1, "s", 0, 35.1), (2, "s", 1000, 45.1)])
    assert sensors.temperature_jump(r).count() == 0


def test_temperature_rising_example(spark):
    r = readings(spark, [(1, "s", 0, 10.0), (2, "s", 1000, 11.0), (3, "s", 3000, 11.0), (4, "s", 7000, 12.0),
                         (5, "s", 8000, 9.0)])
    assert [(x.armed_at, x.fired_at) for x in sensors.temperature_rising(r).collect()] == [(1000, 6000)]


def test_freezing_outputs(spark):
    r = readings(spark, [(1, "s", 0, 31.0), (2, "s", 1, 32.0), (3, "s", 2, 42.0)])
    copy = sensors.freezing_alert_copy(r).groupBy("output").count().collect()
    assert {x.output: x["count"] for x in copy} == {"main": 3, "alert": 1}
    divert = sensors.freezing_alert_divert(r).groupBy("output").count().collect()
    assert {x.output: x["count"] for x in divert} == {"main": 1, "alert": 2}


def test_retract_changelog_example(spark):
    r = readings(spark, [(1, "s", 0, 10.0), (2, "s", 1000, 20.0)])
    got = sorted((x.seq, x.is_add, x.avg_temperature, x.readings) for x in sensors.sensor_retract_changelog(r).collect())
    assert got == [(1, True, 10.0, 1), (2, False, 10.0, 1), (2, True, 15.0, 2)]


def test_split_select_labels(spark):
    r = readings(spark, [(1, "sensor_1", 0, 35.8), (2, "sensor_6", 0, 15.4), (3, "sensor_7", 0, 6.7),
                         (4, "sensor_10", 0, 38.1), (5, "sensor_2", 0, None)])
    got = {x.sensor_id: x.label for x in sensors.temperature_split_select(r).collect()}
    assert got == {"sensor_1": "high", "sensor_6": "low", "sensor_7": "low", "sensor_10": "high"}
    assert sensors.temperature_split_select(r, select=["high"]).count() == 2


def test_topic_etl_format(spark):
    # made-up topic messages for the test
    lines = spark.createDataFrame([(1, None, " sensor_7, 1780272148 , 35.8"), (2, None, "sensor_1,1780272148,30"),
                                   (3, None, "sensor_2,1780272148,n/a"), (4, None, "sensor_3,1780272148")],
                                  "msg_offset BIGINT, published_at TIMESTAMP, line STRING")
    got = sorted(tuple(r) for r in sensors.sensor_topic_etl(lines).collect())
    assert got == [(1, "SensorReading(sensor_7,1780272148,35.8)"), (2, "SensorReading(sensor_1,1780272148,30.0)")]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_login_burst_matches_model(spark, seed):
    rnd = random.Random(seed)
    rows, seq = [], 0
    for user in range(4):
        t = BASE
        for _ in range(rnd.randint(5, 60)):
            t += rnd.choice([0, 0, 1, 1, 2, 3, 5])
            seq += 1
            rows.append((seq, user, "ip", rnd.choice(["fail", "fail", "fail", "success", "logout"]), t))
    rnd.shuffle(rows)
    ev = logins(spark, rows)
    # Small buckets force carries between buckets of one user.
    got = sorted(tuple(r) for r in security.login_fail_burst(ev, bucket_seconds=7).collect())
    want = login_bursts([(s, u, k, t) for s, u, _ip, k, t in rows])
    assert got == want


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_temperature_rising_matches_model(spark, seed):
    rnd = random.Random(seed)
    rows, seq = [], 0
    for sensor in ("a", "b", "c"):
        t, temp = 0, 20.0
        for _ in range(rnd.randint(5, 80)):
            t += rnd.choice([0, 500, 1000, 2000, 4000, 5000, 7000])
            temp = round(temp + rnd.choice([-0.3, 0.0, 0.1, 0.2, 0.5]), 1)
            seq += 1
            rows.append((seq, sensor, t, rnd.choice([temp, temp, temp, None])))
    ev = readings(spark, rows)
    got = sorted(tuple(r) for r in sensors.temperature_rising(ev, bucket_ms=9000).collect())
    assert got == rising_alerts(rows)


@pytest.mark.parametrize("seed", [4, 5])
def test_bucketed_running_sums_match_plain_window(spark, seed):
    rnd = random.Random(seed)
    rows = [(i, rnd.choice(["x", "y"]), rnd.randint(0, 100_000), rnd.choice([None, 1.5, 2.5, -3.0]))
            for i in range(300)]
    ev = readings(spark, rows)
    got = {r.seq: r.running_sum for r in sensors.sensor_running_sum(ev, bucket_ms=5000).collect()}
    want, acc = {}, {}
    for seq, sensor, t, temp in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        if temp is not None:
            acc[sensor] = acc.get(sensor, 0.0) + temp
        want[seq] = acc.get(sensor)
    assert got == want
