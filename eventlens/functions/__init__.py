"""Column expressions shared by the jobs. All run inside the JVM (no Python UDF)."""

from eventlens.functions.hashing import bitmap_offset
from eventlens.functions.parsing import (
    field,
    is_decimal_text,
    is_integer_text,
    parse_delimited,
    split_fields,
    strip_control,
)
from eventlens.functions.text import document_json, double_text, ranking_report
from eventlens.functions.time import (
    epoch_to_ts,
    floor_to,
    next_utc_midnight,
    parse_utc,
    smallest_multiple_above,
    ts_to_epoch,
    utc_day,
    utc_text,
)

__all__ = [
    "bitmap_offset",
    "field",
    "is_decimal_text",
    "is_integer_text",
    "parse_delimited",
    "split_fields",
    "strip_control",
    "document_json",
    "double_text",
    "ranking_report",
    "epoch_to_ts",
    "floor_to",
    "next_utc_midnight",
    "parse_utc",
    "smallest_multiple_above",
    "ts_to_epoch",
    "utc_day",
    "utc_text",
]
