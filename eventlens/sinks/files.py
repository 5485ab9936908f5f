"""File sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def write_text(df: DataFrame, path: str, col: str = "value", mode: str = "overwrite",
               compression: str | None = None) -> None:
    """Write one text line per row of ``col``."""
    writer = df.select(col).write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", header: bool = False) -> None:
    """Write rows as CSV; NULL becomes an empty field, and spaces around text stay."""
    (df.write.mode(mode).option("header", str(header).lower()).option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def write_outputs(df: DataFrame, tag_col: str, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Fan a tagged result out to one folder per tag (``<path>/<tag_col>=<tag>``) in a single
    pass over the data, instead of one job per output."""
    df.write.mode(mode).partitionBy(tag_col).format(fmt).save(path)


def stream_text_by_bucket(stream: DataFrame, path: str, checkpoint: str, bucket_col: str = "bucket",
                          line_col: str = "line", roll_seconds: int = 2) -> StreamingQuery:
    """Write a stream of lines under one folder per bucket value; every trigger (each
    ``roll_seconds``) rolls over to new files. The checkpoint makes restarts exactly-once."""
    out = stream.select(bucket_col, stream[line_col].alias("value"))
    return (out.writeStream.format("text").partitionBy(bucket_col)
            .option("checkpointLocation", checkpoint).trigger(processingTime=f"{roll_seconds} seconds")
            .start(path))
