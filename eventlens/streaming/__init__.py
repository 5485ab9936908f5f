"""Structured Streaming forms of the jobs and helpers to run them exactly once.

Each form takes streaming DataFrames (for example from :func:`eventlens.sources.stream_table`) and
returns one, or a ``foreachBatch`` function, so the caller chooses trigger, checkpoint and sink.
"""

import sys

from pyspark import cloudpickle
from eventlens.streaming.orders import order_status_stream
from eventlens.streaming.revisions import changed_url_counts_stream, read_revisions, revise_rankings
from eventlens.streaming.topics import sensor_topic_etl_stream
from eventlens.streaming.visitors import count_visitors, first_views_stream, read_visitors
from eventlens.streaming.windows import (
    PASSING_CLICKS,
    capped_province_counts_stream,
    cdn_traffic_stream,
    continuous_avg_stream,
    item_window_counts_stream,
    marketing_by_channel_stream,
    page_views_stream,
    punctuated_window_min_stream,
    rank_each_batch,
    sensor_window_avg_stream,
    sensor_window_min_stream,
    sliding_count_stream,
    unique_visitors_stream,
    url_view_counts_stream,
    windowed_word_count_stream,
)

# Tasks receive this package's code with each query, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "PASSING_CLICKS",
    "capped_province_counts_stream",
    "cdn_traffic_stream",
    "changed_url_counts_stream",
    "continuous_avg_stream",
    "count_visitors",
    "first_views_stream",
    "item_window_counts_stream",
    "marketing_by_channel_stream",
    "order_status_stream",
    "page_views_stream",
    "punctuated_window_min_stream",
    "rank_each_batch",
    "read_revisions",
    "read_visitors",
    "revise_rankings",
    "sensor_topic_etl_stream",
    "sensor_window_avg_stream",
    "sensor_window_min_stream",
    "sliding_count_stream",
    "unique_visitors_stream",
    "url_view_counts_stream",
    "windowed_word_count_stream",
]
