"""Property tests: generated event lists (ties, repeats, NULLs) give the same results as the
plain-Python models, whatever the bucket size."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from eventlens.plans import security, sensors
from models import login_bursts, rising_alerts

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

login_event = st.tuples(st.integers(0, 2), st.sampled_from(["fail", "fail", "success", "logout"]), st.integers(0, 40))
reading = st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 30_000),
                    st.one_of(st.none(), st.integers(150, 260).map(lambda x: x / 10)))


@SETTINGS
@given(events=st.lists(login_event, min_size=1, max_size=60), bucket=st.integers(1, 20))
def test_login_bursts_property(spark, events, bucket):
    rows = [(i, user, "ip", kind, 1_780_000_000 + t) for i, (user, kind, t) in enumerate(events)]
    df = spark.createDataFrame(rows, "seq BIGINT, user_id BIGINT, ip STRING, event_type STRING, epoch_s BIGINT")
    got = sorted(tuple(r) for r in security.login_fail_burst(df, bucket_seconds=bucket).collect())
    assert got == login_bursts([(s, u, k, t) for s, u, _ip, k, t in rows])


@SETTINGS
@given(values=st.lists(reading, min_size=1, max_size=60), bucket=st.integers(500, 20_000))
def test_rising_alerts_property(spark, values, bucket):
    rows = [(i, sensor, t, temp) for i, (sensor, t, temp) in enumerate(values)]
    df = spark.createDataFrame(rows, "seq BIGINT, sensor_id STRING, epoch_ms BIGINT, temperature DOUBLE")
    got = sorted(tuple(r) for r in sensors.temperature_rising(df, bucket_ms=bucket).collect())
    assert got == rising_alerts(rows)
