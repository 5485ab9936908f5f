"""Plain-Python models of the order-sensitive detectors, written from their definitions.

They walk each key's events one by one, exactly as a single-threaded stream processor would,
and serve as brute-force references for the distributed plans.
"""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal


def login_bursts(events, min_fails=2, span=2):
    """events: (seq, user_id, event_type, epoch_s). Returns sorted
    (user_id, first_seq, first_fail_time, last_fail_time, fails)."""
    by_user = defaultdict(list)
    for seq, user, kind, t in events:
        by_user[user].append((t, seq, kind))
    out = []
    for user, evs in by_user.items():
        evs.sort()
        burst = None  # [start, first_seq, last, n]
        for t, seq, kind in evs:
            if burst is not None and t > burst[0] + span:
                if burst[3] >= min_fails:
                    out.append((user, burst[1], burst[0], burst[2], burst[3]))
                burst = None
            if kind == "fail":
                if burst is None:
                    burst = [t, seq, t, 1]
                else:
                    burst[2], burst[3] = t, burst[3] + 1
            elif burst is not None:
                burst = None  # a non-failure inside the span cancels
        if burst is not None and burst[3] >= min_fails:
            out.append((user, burst[1], burst[0], burst[2], burst[3]))
    return sorted(out)


def rising_alerts(readings, delay=5000):
    """readings: (seq, sensor_id, epoch_ms, temperature). Returns sorted
    (sensor_id, armed_at, fired_at)."""
    by_sensor = defaultdict(list)
    for seq, sensor, t, temp in readings:
        if temp is not None:
            by_sensor[sensor].append((t, seq, Decimal(str(temp))))
    out = []
    for sensor, rs in by_sensor.items():
        rs.sort()
        prev, armed = None, None
        for t, _seq, temp in rs:
            if armed is not None and armed + delay < t:
                out.append((sensor, armed, armed + delay))
                armed = None
            if prev is not None:
                if temp > prev and armed is None:
                    armed = t
                elif temp < prev:
                    armed = None
            prev = temp
        if armed is not None:
            out.append((sensor, armed, armed + delay))
    return sorted(out)
