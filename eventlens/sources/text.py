"""Text, CSV and compressed-text readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``, column ``value``."""
    return spark.read.text(path)


def stream_text(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files of a folder as a finite or growing stream, one row per line."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def read_compressed_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a folder holding gzip, bzip2 or plain text files.

    The Hadoop codec is chosen per file by its extension (``.gz``, ``.bz2``). Bzip2 files are
    splittable, so large ones are read by several tasks; a gzip file is read by one task.
    Only line feeds end a line, so carriage returns within a text stay.
    """
    return spark.read.option("lineSep", "\n").text(path)


def read_csv_columns(spark: SparkSession, path: str, columns: dict[int, tuple[str, str]],
                     width: int, sep: str = ",", header: bool = False) -> DataFrame:
    """Read chosen positions of a headerless CSV with a typed schema.

    ``columns`` maps a 0-based position to ``(name, type)``; ``width`` is the number of fields per
    line. Unused positions are declared as strings and pruned by Catalyst, so the CSV parser
    only converts the chosen ones. An empty field reads as NULL.
    """
    fields = []
    for pos in range(width):
        name, dtype = columns.get(pos, (f"_unused_{pos}", "STRING"))
        fields.append(f"`{name}` {dtype}")
    df = (spark.read.schema(", ".join(fields))
          .option("sep", sep).option("header", str(header).lower())
          .option("mode", "PERMISSIVE").option("nullValue", "")
          .csv(path))
    return df.select(*[F.col(columns[pos][0]) for pos in sorted(columns)])


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines arriving on a TCP socket as a stream (column ``value``), e.g. for a live feed."""
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()


def collection(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A small DataFrame from literal rows with a DDL schema (lookup lists, fixtures)."""
    return spark.createDataFrame(rows, schema)


def with_processing_time(df: DataFrame, col: str = "ts") -> DataFrame:
    """Stamp rows with the wall clock, for windows on arrival time instead of event time."""
    return df.withColumn(col, F.current_timestamp())
