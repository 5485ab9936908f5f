"""Readers: event tables, text and CSV files, and table replay as a stream."""

from eventlens.sources.tables import SCHEMAS, read_table, stream_table
from eventlens.sources.text import (
    collection,
    read_compressed_text,
    read_csv_columns,
    read_text,
    socket_stream,
    stream_text,
    with_processing_time,
)

__all__ = [
    "SCHEMAS",
    "read_table",
    "stream_table",
    "read_text",
    "stream_text",
    "read_compressed_text",
    "read_csv_columns",
    "socket_stream",
    "collection",
    "with_processing_time",
]
