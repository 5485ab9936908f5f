"""Text rendering of values and rankings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.time import utc_text


def double_text(value: Column) -> Column:
    """A DOUBLE as the shortest decimal that reads back to it, with at least one digit after
    the point (``35.8``, ``30.0``, ``12345678.9``); without an exponent up to 20 digits before and
    18 after the point."""
    text = value.cast("double").cast("string")
    plain = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.[0-9]+?)0*$", "$1")
    return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)


def ranking_report(window_end: Column, ranked: Column, key_label: str, count_label: str) -> Column:
    """Render one window's ranking as text.

    ``ranked`` is an array of structs ``(rank, key, count)`` sorted by rank. The first line is
    ``window end: yyyy-MM-dd HH:mm:ss`` (UTC) and each entry adds a line
    ``No<rank>: <key_label>=<key> <count_label>=<count>``; lines are joined by a newline.
    """
    header = F.concat(F.lit("window end: "), utc_text(window_end))
    lines = F.transform(
        ranked,
        lambda r: F.concat(F.lit("No"), r["rank"].cast("string"), F.lit(f": {key_label}="),
                           r["key"].cast("string"), F.lit(f" {count_label}="), r["count"].cast("string")),
    )
    return F.array_join(F.concat(F.array(header), lines), "\n")


def document_json(*cols: str) -> Column:
    """A record as a JSON object of string fields (``{"sensor_id": "s1", "temperature": "35.8"}``),
    the document form used by search indexes; NULL fields are left out."""
    pairs = []
    for c in cols:
        pairs += [F.lit(c), F.col(c).cast("string")]
    return F.to_json(F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull()))
