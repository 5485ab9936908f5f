"""Password spraying equals a plain walk over each address's events. All logins are made up for the test."""

from __future__ import annotations

import random

import pytest

from eventlens.plans.security import password_spraying


def walk(events, gap, min_users):
    out = []
    for ip in {e[0] for e in events if e[0] is not None}:
        mine = sorted((t, seq, user, kind) for i, user, t, seq, kind in events if i == ip)
        runs = []
        for e in (e for e in mine if e[3] == "fail"):
            if not runs or e[0] - runs[-1][-1][0] > gap:
                runs.append([])
            runs[-1].append(e)
        for run in runs:
            first = {}
            for e in run:
                first.setdefault(e[2], e[:2])
            entered = {u for t, seq, u, kind in mine if kind == "success" and u in first and (t, seq) > first[u] and t <= run[-1][0] + gap}
            if len(first) >= min_users:
                out.append((ip, run[0][0], run[-1][0], len(run), len(first), len(entered)))
    return sorted(out)


@pytest.mark.parametrize("bucket_seconds", [3, 60])
def test_runs_of_random_logins(spark, bucket_seconds):
    pick = random.Random(4)
    events = [(pick.choice(["a", "b", "A", None]), pick.randrange(6), pick.randrange(600), seq, pick.choice(["fail", "fail", "success", "Fail", None]))
              for seq in range(500)]
    table = spark.createDataFrame(events, "ip string, user_id long, epoch_s long, seq long, event_type string")
    got = sorted(tuple(r) for r in password_spraying(table, gap=5, min_users=2, bucket_seconds=bucket_seconds).collect())
    assert got == walk(events, 5, 2) and len(got) > 10
