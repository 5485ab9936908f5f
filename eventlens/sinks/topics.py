"""Message-topic sources and sinks (Kafka)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def topic_records(df: DataFrame, value_col: str = "value", key_col: str | None = None) -> DataFrame:
    """Shape rows as topic records: string ``value`` and optional ``key``."""
    cols = [F.col(value_col).cast("string").alias("value")]
    if key_col:
        cols.insert(0, F.col(key_col).cast("string").alias("key"))
    return df.select(*cols)


def publish(df: DataFrame, topic: str, bootstrap_servers: str, options: dict[str, str] | None = None) -> None:
    """Publish a batch of records to ``topic`` (at-least-once)."""
    writer = df.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def publish_stream(stream: DataFrame, topic: str, bootstrap_servers: str, checkpoint: str) -> StreamingQuery:
    """Publish a stream of records to ``topic``; the checkpoint tracks progress."""
    return (stream.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic).option("checkpointLocation", checkpoint).start())


def read_topic(spark: SparkSession, topic: str, bootstrap_servers: str, group_id: str | None = None,
               starting_offsets: str = "earliest") -> DataFrame:
    """A topic as a stream of ``msg_offset, published_at, line`` strings."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    return reader.load().select(F.col("offset").alias("msg_offset"), F.col("timestamp").alias("published_at"),
                                F.col("value").cast("string").alias("line"))
