"""Order outcomes on a stream: no order is reported as new twice."""

from __future__ import annotations

import pandas as pd

from eventlens.streaming.orders import _order_processor


class State:
    """The state of one group, kept in memory."""

    def __init__(self):
        self.value, self.hasTimedOut, self.watermark = None, False, 0

    exists = property(lambda self: self.value is not None)
    get = property(lambda self: self.value)

    def getCurrentWatermarkMs(self):
        return self.watermark

    def update(self, value):
        self.value = value

    def remove(self):
        self.value = None

    def setTimeoutTimestamp(self, timestamp):
        assert timestamp > self.watermark


def test_a_pay_long_after_the_timeout_is_no_new_order():
    process, state, found = _order_processor(900, 60), State(), []
    for watermark, events in [(0, [(1, "create", 100), (2, "create", 100), (2, "pay", 200)]), (5_000_000, []),
                              (9_000_000, [(1, "pay", 9500), (2, "pay", 9500)]), (20_000_000, [])]:
        state.watermark, state.hasTimedOut = watermark, not events
        batch = pd.DataFrame(events, columns=["order_id", "event_type", "epoch_s"])
        found += [tuple(row)[:2] for part in process((0,), iter([batch] if events else []), state) for row in part.itertuples(index=False)]
    assert found == [(2, "paid"), (1, "timeout"), (1, "pay_after_timeout")]
