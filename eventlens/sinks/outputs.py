"""Jobs with several outputs: every kind of row goes to a folder of its own, in one pass."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import work_folder
from eventlens.sinks.files import write_outputs


def new_folder(df: DataFrame, label: str) -> str:
    """A fresh folder for results below the shared work folder."""
    return f"{work_folder(df.sparkSession)}/{label}-{uuid.uuid4().hex}"


def deliver(df: DataFrame, tag_col: str, label: str, path: str | None = None) -> DataFrame:
    """Write ``df`` to ``<path>/<tag_col>=<tag>``, one folder per tag, and return all rows as written.

    Without ``path`` they go to a new folder ``<label>-...`` below the shared work folder. Consumers of one
    kind of row read only its folder."""
    path = path or new_folder(df, label)
    write_outputs(df, tag_col, path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def set_aside(parsed: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """Write parsed lines to ``output=valid`` and the others to ``output=rejected`` with their text; return the
    valid ones. ``parsed`` has the columns ``valid`` and ``line``."""
    valid = F.coalesce("valid", F.lit(False))
    tagged = parsed.withColumns({"output": F.when(valid, "valid").otherwise("rejected"), "line": F.when(~valid, F.col("line"))})
    return deliver(tagged.drop("valid"), "output", label, path).where("output = 'valid'").drop("output", "line")
