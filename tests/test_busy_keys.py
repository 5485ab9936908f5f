"""One user, buyer or sensor with most of the rows: results equal plain walks over the same rows."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from eventlens.plans import marketing, security, sensors, traffic
from eventlens.sources.tables import SCHEMAS


def test_a_user_failing_every_second_for_a_day(spark):
    day = spark.range(86_400).selectExpr("id as seq", "7L as user_id", "'ip' as ip", "'fail' as event_type", "id as epoch_s")
    bursts = security.login_fail_burst(day)
    got = bursts.selectExpr("count(*)", "sum(fails)", "sum(first_fail_time % 3)", "min(last_fail_time - first_fail_time)").first()
    assert tuple(got) == (28_800, 86_400, 0, 2)


def test_a_user_with_a_third_of_all_installs(spark):
    pick = random.Random(2)
    rows = [("busy" if i % 3 == 0 else f"u{i % 40}", pick.choice(["CLICK", "INSTALL", "UNINSTALL"]),
             pick.choice(["a", "b", "c", None]), pick.randrange(0, 3_000_000, 500)) for i in range(3000)]
    want, last = Counter(), {}
    for user, behavior, channel, _ in sorted(rows, key=lambda r: (r[3], r[1] != "CLICK", r[1], [-ord(c) for c in r[2] or "z"])):
        if behavior == "CLICK" and channel:
            last[user] = channel
        elif behavior == "INSTALL":
            want[last.get(user), channel] += 1
    got = marketing.install_attribution(spark.createDataFrame(rows, SCHEMAS["app_marketing"]), bucket_ms=60_000).collect()
    assert {(r.click_channel, r.install_channel): r.installs for r in got} == want


@pytest.mark.parametrize("share", [1000, 5])
def test_a_heavy_buyer_meets_all_items(spark, share):
    pick = random.Random(3)
    bought = [(1, i) for i in range(60)] + [(pick.randrange(2, 30), pick.randrange(80)) for _ in range(300)] + [(None, 3)]
    table = spark.createDataFrame([(u, i, None, "buy", 0) for u, i in bought + bought[:50]], SCHEMAS["user_behavior"])
    pairs = Counter()
    for user in range(1, 30):
        for a, b in combinations(sorted({i for u, i in bought if u == user}), 2):
            pairs.update([(a, b), (b, a)])
    want = set()
    for item in {a for a, _ in pairs}:
        best = sorted((-n, b) for (a, b), n in pairs.items() if a == item)[:3]
        want |= {(item, rank, b, -n) for rank, (n, b) in enumerate(best, 1)}
    assert {tuple(r) for r in traffic.items_bought_together(table, share=share).collect()} == want


def test_a_silence_of_several_days_is_filled(spark):
    hour = 3_600_000
    rows = [(1, "s", hour + 5, 20.0), (2, "s", hour + 5, 21.0), (3, "s", 80 * hour, 22.0), (4, "s", 90 * hour, None)]
    got = sorted(tuple(r)[1:] for r in sensors.sensor_hourly_series(spark.createDataFrame(rows, SCHEMAS["sensor_readings"])).collect())
    assert got == [(hour, 21.0, 2)] + [(h * hour, 21.0, 0) for h in range(2, 80)] + [(80 * hour, 22.0, 1)]


def test_sessions_that_last_over_many_hours(spark):
    pick = random.Random(6)
    rows = [(user, pick.choice([1, 2, 3, 4]), None, pick.choice(["pv", "PV", "buy", "cart"]), pick.randrange(0, 400_000))
            for user, n in ((1, 1200), (2, 250), (3, 20), (None, 9)) for _ in range(n)]
    rows += rows[:40] + [(4, 1, None, "pv", t) for t in (0, 1800, 3601, 3600 * 5 - 1, 3600 * 5 + 1799)]
    want, last = {}, {}
    for user, item, _, kind, at in sorted((r for r in rows if r[0]), key=lambda r: (r[0], r[4])):
        if user not in last or at - last[user][1] > 1800:
            last[user] = (at, at)
        last[user] = (last[user][0], at)
        want.setdefault((user, last[user][0]), []).append((at, item, kind))
    got = {tuple(r) for r in traffic.visitor_sessions(spark.createDataFrame(rows, SCHEMAS["user_behavior"])).collect()}
    assert got == {(*key, max(x[0] for x in of), len(of), sum(x[2] == "pv" for x in of), len({x[1] for x in of}),
                    sum(x[2] == "buy" for x in of)) for key, of in want.items()}
