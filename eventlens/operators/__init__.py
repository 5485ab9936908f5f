"""Reusable DataFrame operators."""
from eventlens.operators.joins import band_join
from eventlens.operators.ranking import top_k
from eventlens.operators.sequence import with_history, with_previous, with_running_sums
from eventlens.operators.spans import timed_spans
from eventlens.operators import udf
from eventlens.operators.windows import sliding_agg, sliding_count, tumbling_start, window_range

__all__ = [
    "band_join",
    "top_k",
    "timed_spans",
    "with_history",
    "with_previous",
    "with_running_sums",
    "sliding_agg",
    "sliding_count",
    "tumbling_start",
    "window_range",
    "udf",
]
