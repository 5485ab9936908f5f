"""Order outcomes on a stream, with a payment deadline and a grace period."""

from __future__ import annotations

import pickle

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from eventlens.streaming.ordered import KEY_GROUPS, key_group


# Order outcomes with a grace period ----------------------------------------------------------

ORDER_OUT = "order_id BIGINT, status STRING, create_time BIGINT, pay_time BIGINT"
ORDER_STATE = "orders BINARY"
#: An order whose outcome was reported is known as such for this long after its deadline.
REMEMBERED_S = 30 * 86400


def _order_processor(timeout: int, grace: int):
    """Handles a group of orders, which share one state value: first and last calls per order would take
    far longer than its events."""
    remembered = max(grace, REMEMBERED_S)

    def process(key, batches, state):
        # Per order its create and pay time, what was reported, and when to look at it again (ms).
        orders = pickle.loads(bytes(state.get[0])) if state.exists else {}
        watermark = state.getCurrentWatermarkMs()
        new = set()
        if not state.hasTimedOut:
            for pdf in batches:
                for order_id, kind, t in zip(pdf["order_id"].tolist(), pdf["event_type"].tolist(), pdf["epoch_s"].tolist()):
                    c, p, reported, look = orders.get(order_id, (None, None, None, None))
                    if kind == "create":
                        c = t if c is None else min(c, t)
                    elif kind == "pay":
                        p = t if p is None else min(p, t)
                    else:
                        continue
                    orders[order_id] = c, p, reported, look
                    new.add(order_id)
        out = []
        for order_id in new.union(o for o, order in orders.items() if order[3] is not None and order[3] < watermark):
            c, p, reported, _ = orders[order_id]
            deadline = ((p if c is None else c) + timeout + grace) * 1000
            status = None
            if reported is None and c is not None and p is not None:
                status, reported = "paid" if p < c + timeout else "paid_late", "paid"
            elif reported == "timeout" and p is not None:
                status, reported = "pay_after_timeout", "paid"
            elif reported is None and deadline <= watermark:
                status = reported = "pay_without_create" if c is None else "timeout"
            if status:
                out.append((order_id, status, c, p))
            expiry = deadline + remembered * 1000
            if expiry <= watermark:
                del orders[order_id]
            else:
                orders[order_id] = c, p, reported, deadline if reported is None else expiry
        if orders:
            state.update((pickle.dumps(orders, pickle.HIGHEST_PROTOCOL),))
            state.setTimeoutTimestamp(max(watermark + 1, min(order[3] for order in orders.values())))
        elif state.exists:
            state.remove()
        if out:
            yield pd.DataFrame(out, columns=["order_id", "status", "create_time", "pay_time"])

    return process


def order_status_stream(order_events: DataFrame, timeout: int = 900, grace: int = 60,
                        delay: str = "1 minute", groups: int = KEY_GROUPS) -> DataFrame:
    """Streaming order outcomes: ``paid`` / ``paid_late`` as soon as both events are seen, and
    ``timeout`` once event time passes ``create + timeout + grace`` without a pay. A pay that
    arrives after its timeout was reported gives ``pay_after_timeout``. An order with a pay and no
    create by its deadline, counted from the pay, gives ``pay_without_create``. An order is forgotten
    ``REMEMBERED_S`` after its deadline, so until then none is reported as new again."""
    timed = order_events.withColumn("event_ts", F.timestamp_seconds("epoch_s")).withWatermark("event_ts", delay)
    return (timed.select("order_id", "event_type", "epoch_s", "event_ts", key_group(["order_id"], groups).alias("_group")).groupBy("_group")
            .applyInPandasWithState(_order_processor(timeout, grace), ORDER_OUT, ORDER_STATE, "append",
                                    GroupStateTimeout.EventTimeTimeout))
