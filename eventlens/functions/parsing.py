"""Parsing helpers for raw delimited lines."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions evaluated by Spark.
_CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+$"
_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def split_fields(line: Column | str, sep: str) -> Column:
    """Split at every occurrence of the literal ``sep``; empty and trailing fields are kept."""
    return F.split(F.col(line) if isinstance(line, str) else line, re.escape(sep), -1)


def field(fields: Column, index: int) -> Column:
    """0-based field of a split line, NULL when the line is shorter."""
    return F.get(fields, index)


def strip_control(text: Column) -> Column:
    """Remove characters U+0000 to U+0020 from both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(text, _CONTROL_EDGES, "")


def is_integer_text(text: Column) -> Column:
    """True when ``text`` is a plain decimal integer with an optional sign."""
    return F.coalesce(text.rlike(_INTEGER), F.lit(False))


def is_decimal_text(text: Column) -> Column:
    """True when ``text`` is a finite decimal number (digits with an optional point and sign)."""
    return F.coalesce(text.rlike(_DECIMAL), F.lit(False))


def parse_delimited(lines, schema: str, sep: str, col: str = "line", strip: bool = True, keep: tuple = ()):
    """Typed rows from delimited text lines, driven by a DDL ``schema`` (``"a BIGINT, b STRING"``).

    Fields are taken by position after splitting at every ``sep``; with ``strip`` each field
    loses U+0000..U+0020 at both ends. Returns the typed columns, the ``keep`` columns of the
    input, and ``valid``: at least as many fields as the schema and every field converted
    (``try_cast``; integers must be plain decimal text). Invalid lines are left for the caller
    to set aside or drop.
    """
    from pyspark.sql.types import IntegralType, StructType

    struct = StructType.fromDDL(schema)
    fields = split_fields(col, sep)
    parsed = lines.select(*keep, fields.alias("_fields"))
    out, checks = [], [F.size("_fields") >= len(struct.fields)]
    for i, f in enumerate(struct.fields):
        text = field(F.col("_fields"), i)
        if strip:
            text = strip_control(text)
        if isinstance(f.dataType, IntegralType):
            value = F.when(is_integer_text(text), text.try_cast(f.dataType))
        elif f.dataType.typeName() == "string":
            value = text
        else:
            value = text.try_cast(f.dataType)
        out.append(value.alias(f.name))
        checks.append(value.isNotNull() if f.dataType.typeName() != "string" else text.isNotNull())
    valid = checks[0]
    for c in checks[1:]:
        valid = valid & c
    return parsed.select(*keep, *out, valid.alias("valid"))
